"""Account drift from target weights, measured at the start of each run."""

from pyspark.sql import DataFrame

from evenkeel.functions import named
from evenkeel.functions.clock import month_start
from evenkeel.ledger.trades import LOAD_KEY
from evenkeel.operators.scan import max_before, prefix_scan_by_time

# Absolute difference between a position's actual and target weight, in percentage points.
ABS_DRIFT = "abs(current_pct - weight * 100)"

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_drift_per_load(trades: DataFrame) -> DataFrame:
    """Return the total and maximum drift of each load, with the total drift of the account's previous load."""
    loads = trades.groupBy(*LOAD_KEY, "trade_date").agg(
        *named(
            drift=f"""struct(count(*) AS line_count, sum({ABS_DRIFT}) AS total_drift,
                max({ABS_DRIFT}) AS max_drift, min_by(ticker, struct(-{ABS_DRIFT}, ticker)) AS worst_ticker)"""
        )
    )
    previous_load = max_before("struct(update_dt, trade_date, drift)")
    return prefix_scan_by_time(
        loads, ["account_id"], ["update_dt"], previous=previous_load
    ).select(
        *LOAD_KEY,
        "drift.*",
        *named(
            previous_drift="previous.drift.total_drift",
            days_since_previous="datediff(trade_date, previous.trade_date)",
        ),
    )


def compute_drift_quantiles(trades: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return approximate drift quantiles per month and category, with a rank error of at most ``1 / accuracy``.

    Tasks shuffle small mergeable sketches, so no category has to be sorted in a single partition.
    """
    probabilities = ", ".join(map(str, QUANTILES.values()))
    return (
        trades.groupBy(
            *named(
                month_start=month_start("trade_date"),
                category_1="coalesce(trim(category_1), '')",
            )
        )
        .agg(
            *named(
                row_count="count(*)",
                max_gap=f"max({ABS_DRIFT})",
                quantiles=f"percentile_approx({ABS_DRIFT}, array({probabilities}), {accuracy})",
            )
        )
        .select(
            "*", *named(**{name: f"quantiles[{i}]" for i, name in enumerate(QUANTILES)})
        )
        .drop("quantiles")
    )
