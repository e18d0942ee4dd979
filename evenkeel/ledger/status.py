"""Per-account status derived from the rebalancing job's trade log."""

from pyspark.sql import DataFrame

from evenkeel.functions import named
from evenkeel.functions.numbers import sum_if
from evenkeel.ledger.runs import (
    classify_runs,
    summarise_runs,
    find_unrecovered_accounts,
)
from evenkeel.ledger.trades import clean_trades


def summarise_account_status(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each account's run counts by state, latest unrecovered crash, and total value bought and sold."""
    accounts = log.groupBy("account_id").agg(
        *named(
            account_type="max_by(account_type, IF(request_id IS NULL, NULL, struct(update_dt, request_id)))",
            own_runs="count(DISTINCT request_id)",
        )
    )
    state_aggs = {
        f"{state}_runs": f"count_if(run_state = '{state}')"
        for state in ("finished", "running", "stale")
    }
    run_counts = (
        classify_runs(summarise_runs(log), log)
        .groupBy("account_id")
        .agg(*named(**state_aggs))
    )
    crashes = find_unrecovered_accounts(log, calendar).select(
        "account_id", *named(restart_action="action", crashed_at="started_at")
    )
    value_aggs = {
        "bought_value": sum_if("direction = 1", "traded_value"),
        "sold_value": sum_if("direction = -1", "traded_value"),
    }
    trade_totals = clean_trades(log).groupBy("account_id").agg(*named(**value_aggs))
    return (
        accounts.join(run_counts, "account_id", "left")
        .join(crashes, "account_id", "left")
        .join(trade_totals, "account_id", "left")
        .fillna(0, [*state_aggs, *value_aggs])
    )
