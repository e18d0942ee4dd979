"""Aggregate broker fill notices and reconcile them with the orders in the trade log."""

from pyspark.sql import DataFrame

from evenkeel.functions import first_match, named
from evenkeel.functions.clock import MINUTE, add_minutes
from evenkeel.functions.numbers import sum_if
from evenkeel.ledger.gate import DEFAULT_RULE, GateRule
from evenkeel.market.quotes import usable_quotes, with_quote_as_of
from evenkeel.operators.asof import join_next
from evenkeel.operators.reuse import checkpoint, checkpoint_partitioned
from evenkeel.operators.scan import min_after, prefix_scan_by_time
from evenkeel.operators.spans import interval_join

MAX_DELAY_MINUTES = 30
TRADE_KEY = ["account_id", "ticker", "side"]
ORDER_KEY = ["account_id", "order_no", "ticker", "side"]
IS_FILL = "notice_kind = 'filled' AND fill_quantity > 0"

ORDER_STATES = {
    "filled": "filled_quantity > 0 AND filled_quantity >= order_quantity",
    "partial": "filled_quantity > 0",
    "refused": "is_refused",
}
RECONCILIATION_STATUSES = {
    "no_notice": "broker_orders = 0",
    "short": "confirmed_quantity < logged_quantity",
    "over": "confirmed_quantity > logged_quantity",
}


def aggregate_order_fills(notices: DataFrame) -> DataFrame:
    """Return the fill totals and state of each broker order, from a table or stream of deduplicated notices."""
    is_priced = f"{IS_FILL} AND fill_price > 0"
    total_cost = sum_if(is_priced, "double(fill_quantity) * fill_price")
    return (
        notices.groupBy(*ORDER_KEY)
        .agg(
            *named(
                order_quantity="max(order_quantity)",
                filled_quantity=sum_if(IS_FILL, "fill_quantity"),
                average_price=f"try_divide({total_cost}, {sum_if(is_priced, 'fill_quantity')})",
                placed_at="min(noticed_at)",
                last_notice_at="max(noticed_at)",
                is_refused="bool_or(notice_kind = 'refused')",
            )
        )
        .select("*", *named(order_state=first_match(ORDER_STATES, "open")))
        .drop("is_refused")
    )


def reconcile_fills(
    trades: DataFrame, notices: DataFrame, max_delay_minutes: int = MAX_DELAY_MINUTES
) -> DataFrame:
    """Compare each logged order's filled quantity with the quantity confirmed by the broker.

    The two sources share no order ID. A run logs its orders when it ends, so a broker order is matched to
    the next logged order with the same account, ticker and side within ``max_delay_minutes``.
    """
    logged_orders = _get_logged_orders(trades)
    broker_orders = (
        notices.select(
            "notice_id", *ORDER_KEY, "noticed_at", "notice_kind", "fill_quantity"
        )
        .distinct()
        .groupBy(*ORDER_KEY)
        .agg(
            *named(
                instant="min(noticed_at)",
                confirmed=sum_if("notice_kind = 'filled'", "fill_quantity"),
            )
        )
    )
    timeline = checkpoint(
        logged_orders.unionByName(broker_orders, allowMissingColumns=True)
        .groupBy(*TRADE_KEY, "instant")
        .agg(
            *named(
                logged="sum(logged)",
                orders="count(order_no)",
                confirmed="sum(confirmed)",
            )
        )
        .select("*", *named(logged_at="IF(logged IS NULL, NULL, instant)"))
    )
    return (
        prefix_scan_by_time(
            timeline, TRADE_KEY, ["instant"], next_logged_at=min_after("logged_at")
        )
        .select("*", *named(update_dt="coalesce(logged_at, next_logged_at)"))
        .filter(f"update_dt <= {add_minutes('instant', max_delay_minutes)}")
        .groupBy("account_id", "update_dt", "ticker", "side")
        .agg(
            *named(
                logged_quantity="sum(logged)",
                broker_orders="sum(orders)",
                confirmed_quantity="coalesce(sum(confirmed), 0)",
            )
        )
        .select("*", *named(status=first_match(RECONCILIATION_STATUSES, "agreed")))
    )


def find_unlogged_orders(
    trades: DataFrame,
    runs: DataFrame,
    notices: DataFrame,
    rule: GateRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the broker orders that ``reconcile_fills`` cannot match, each with the latest run active at the time.

    An order outside any run was placed manually. An order from an unfinished run would be duplicated by a retry.
    """
    orders = aggregate_order_fills(notices.distinct()).select(
        *ORDER_KEY, "placed_at", "filled_quantity", "order_state"
    )
    unmatched = checkpoint(_find_unmatched_orders(orders, _get_logged_orders(trades)))
    active_until = f"coalesce(finished_at, timestamp_micros(unix_micros({rule.stale_at('started_at')}) - 1))"
    run_intervals = runs.filter("run_id IS NOT NULL").select(
        "account_id",
        "started_at",
        "run_id",
        "finished_at",
        *named(under_way_until=active_until),
    )
    findings = {
        "outside_run": "run_id IS NULL",
        "unfinished_run": "finished_at IS NULL",
    }
    return interval_join(
        unmatched,
        run_intervals,
        ["account_id"],
        "placed_at",
        "started_at",
        "under_way_until",
    ).select(
        *ORDER_KEY,
        "placed_at",
        "filled_quantity",
        "order_state",
        "run_id",
        *named(finding=first_match(findings, "missing_rows")),
    )


def _find_unmatched_orders(orders: DataFrame, logged: DataFrame) -> DataFrame:
    """Return ``orders`` not followed within the maximum delay by a ``logged`` order with the same ``TRADE_KEY``.

    Timestamps are bucketed by the maximum delay. An equi-join resolves orders that match within their own
    bucket. Only the rest need an as-of join, and only against the first logged order of the next bucket.
    """

    def time_bucket(timestamp_col: str) -> str:
        return f"floor(unix_seconds({timestamp_col}) / {MAX_DELAY_MINUTES * MINUTE})"

    bucket_key = [*TRADE_KEY, "slot"]
    logged_buckets = checkpoint_partitioned(
        logged.groupBy(*TRADE_KEY, *named(slot=time_bucket("instant"))).agg(
            *named(first_logged_at="min(instant)", last_logged_at="max(instant)")
        )
    )
    unresolved = checkpoint(
        orders.select("*", *named(slot=time_bucket("placed_at")))
        .join(logged_buckets.hint("merge"), bucket_key, "left")
        .filter("(placed_at <= last_logged_at) IS NOT TRUE")
        .select(*orders.columns)
    )
    next_buckets = unresolved.select(
        *TRADE_KEY, *named(slot=f"{time_bucket('placed_at')} + 1")
    ).distinct()
    candidates = logged_buckets.join(next_buckets, bucket_key, "left_semi").select(
        *TRADE_KEY, "first_logged_at"
    )
    return (
        join_next(
            unresolved,
            checkpoint(candidates),
            TRADE_KEY,
            "placed_at",
            ["first_logged_at"],
        )
        .filter(
            f"(first_logged_at <= {add_minutes('placed_at', MAX_DELAY_MINUTES)}) IS NOT TRUE"
        )
        .select(*orders.columns)
    )


def _get_logged_orders(trades: DataFrame) -> DataFrame:
    # Referencing ``direction`` only once lets Spark skip deduplicating these rows when they feed a min or max.
    side = "IF(direction = 1, 'buy', 'sell')"
    return trades.filter("requested_quantity > 0 AND direction != 0").select(
        "account_id",
        "ticker",
        *named(side=side, instant="update_dt", logged="filled_quantity"),
    )


def compute_slippage(
    notices: DataFrame, quotes: DataFrame, max_quote_age_minutes: int = 24 * 60
) -> DataFrame:
    """Return fill slippage against the latest non-stale quote, per ticker and side. Positive values are losses."""
    fills = (
        notices.filter(f"{IS_FILL} AND fill_price > 0 AND side IN ('buy', 'sell')")
        .select(
            "notice_id", "ticker", "side", "noticed_at", "fill_quantity", "fill_price"
        )
        .distinct()
    )
    has_fresh_quote = f"noticed_at <= {add_minutes('quoted_at', max_quote_age_minutes)}"
    slippage = "IF(side = 'buy', 1, -1) * fill_quantity * (fill_price - current_price)"
    return (
        with_quote_as_of(fills, usable_quotes(quotes), "noticed_at")
        .groupBy("ticker", "side")
        .agg(
            *named(
                fills="count(*)",
                priced_fills=f"count_if({has_fresh_quote})",
                quoted_value=sum_if(has_fresh_quote, "fill_quantity * current_price"),
                slippage_cost=sum_if(has_fresh_quote, slippage),
                slippage_bps="try_divide(slippage_cost, quoted_value) * 10000",
            )
        )
    )
