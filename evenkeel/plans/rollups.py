"""Plan aggregations across all accounts."""

from pyspark.sql import DataFrame

from evenkeel.functions import first_match, named
from evenkeel.functions.clock import kst_date
from evenkeel.functions.numbers import share, sum_if
from evenkeel.operators.pick import earliest_per_key, latest
from evenkeel.operators.reuse import checkpoint
from evenkeel.plans.lines import build_plan_lines
from evenkeel.sources.schemas import REQUEST_ORDER

IS_BUY = "required_quantity > 0 AND required_transaction = 'buy'"
IS_SELL = "required_quantity > 0 AND required_transaction = 'sell'"


def newest_plans(worksheets: DataFrame) -> DataFrame:
    """Build plan lines for each account's latest ready request, without planning the other requests."""
    return build_plan_lines(
        latest(worksheets.filter("status = 'ready'"), ["account_id"], REQUEST_ORDER)
    )


def exposure_by_category(plan: DataFrame) -> DataFrame:
    """Roll up current and target value by both category levels, with subtotals and a grand total."""
    level_conditions = {"all": "category_1 IS NULL", "category": "category_2 IS NULL"}
    category_columns = ("category_1", "category_2")
    rolled_up = checkpoint(
        plan.select(
            "account_id",
            "current_value",
            "target_value",
            *named(
                **{name: f"coalesce(trim({name}), '')" for name in category_columns}
            ),
        )
        .rollup(*category_columns)
        .agg(
            *named(
                accounts="count(DISTINCT account_id)",
                plan_rows="count(*)",
                current_value="sum(current_value)",
                target_value="sum(target_value)",
            )
        )
    )
    grand_total = (
        rolled_up.filter(level_conditions["all"]).select("current_value").scalar()
    )
    return rolled_up.withColumn("grand_total", grand_total).select(
        *named(group_level=first_match(level_conditions, "detail")),
        *named(**{name: f"coalesce({name}, '')" for name in category_columns}),
        "accounts",
        "plan_rows",
        "current_value",
        "target_value",
        *named(current_share=share("current_value", "grand_total")),
    )


def demand_by_day(worksheets: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Aggregate planned buys and sells by day and ticker, using each account's first live run of the day."""
    live_runs = (
        worksheets.filter("status = 'ready' AND NOT is_test")
        .join(eligibility.filter("should_run").select("request_id"), "request_id")
        .select("*", *named(plan_date=kst_date("requested_at")))
    )
    return (
        build_plan_lines(
            earliest_per_key(live_runs, ["account_id", "plan_date"], REQUEST_ORDER)
        )
        .filter("required_quantity > 0")
        .groupBy("plan_date", "ticker")
        .agg(
            *named(
                buyers=f"count_if({IS_BUY})",
                sellers=f"count_if({IS_SELL})",
                buy_quantity=sum_if(IS_BUY, "required_quantity"),
                sell_quantity=sum_if(IS_SELL, "required_quantity"),
                net_quantity="buy_quantity - sell_quantity",
                liquidation_quantity=sum_if("is_liquidation", "required_quantity"),
            )
        )
    )


def summarize_plan_volumes(plan: DataFrame) -> DataFrame:
    """Return one row per plan with its line count and the count and value of its buys and sells."""
    return plan.groupBy("account_id", "request_id", "requested_at").agg(
        *named(
            plan_rows="count(*)",
            buys=f"count_if({IS_BUY})",
            sells=f"count_if({IS_SELL})",
            buy_value=sum_if(IS_BUY, "required_quantity * current_price"),
            sell_value=sum_if(IS_SELL, "required_quantity * current_price"),
        )
    )
