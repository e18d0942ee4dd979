"""Determine the outcome of each run request."""

from pyspark.sql import DataFrame

from evenkeel.functions import first_match, named
from evenkeel.ledger.gate import (
    DEFAULT_RULE,
    GateRule,
    admit_sequentially,
    with_eligibility,
)
from evenkeel.operators.reuse import checkpoint
from evenkeel.plans.worksheets import SETUP_CHECKS

OUTCOMES = {
    "rejected": f"status IN {tuple(SETUP_CHECKS)}",
    "skipped": "NOT should_run",
    "failed": "status != 'ready' OR lacks_capacity",
    "planned": "is_irp",
    "tested": "is_test",
}
OUTCOMES_SCHEMA = """
    request_id BIGINT, account_id BIGINT, outcome STRING, reason STRING, rows_logged BIGINT,
    orders_sent BIGINT, orders_filled BIGINT"""


def decide_outcomes(
    worksheets: DataFrame,
    results: DataFrame,
    calendar: DataFrame,
    log: DataFrame,
    rule: GateRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each request's outcome, as if every account's requests had run sequentially.

    A request's plan and orders do not depend on other requests; only its eligibility does. All requests
    are therefore evaluated independently first, then those that would write to the log are admitted in order.
    """
    requests = worksheets.select(
        "request_id",
        "account_id",
        "account_type",
        "requested_at",
        "is_test",
        "is_force",
        "is_irp",
        "status",
    ).fillna({"is_irp": False})
    order_stats = results.groupBy("request_id").agg(
        *named(
            plan_rows="count(*)",
            sent="count_if(requested_quantity > 0)",
            filled="count_if(filled_quantity > 0)",
            lacks_capacity="bool_or(skipped_reason = 'no_capacity')",
        )
    )
    evaluated = checkpoint(
        with_eligibility(requests, calendar, log, rule)
        .join(order_stats, "request_id", "left")
        .select("*", *named(outcome_alone=first_match(OUTCOMES, "completed")))
        .select(
            "*",
            *named(
                takes_turn="writes_log AND outcome_alone IN ('failed', 'completed')"
            ),
        )
    )
    attempts = evaluated.filter("takes_turn").select(
        "*", *named(finishes="outcome_alone = 'completed'")
    )
    admitted = admit_sequentially(attempts, rule).select(
        "*", *named(is_admitted="true")
    )
    reason = """CASE
        WHEN outcome = 'skipped' THEN IF(should_run, 'already_run', reason)
        WHEN outcome IN ('rejected', 'failed') THEN IF(status = 'ready', 'no_capacity', status) END"""
    return evaluated.join(admitted, "request_id", "left").select(
        "request_id",
        "account_id",
        "account_type",
        "requested_at",
        *named(
            outcome="IF(takes_turn AND is_admitted IS NULL, 'skipped', outcome_alone)",
            reason=reason,
            rows_logged="IF(outcome = 'completed', plan_rows + 2, IF(is_admitted, 1, 0))",
            orders_sent="IF(outcome = 'completed', sent, 0)",
            orders_filled="IF(outcome = 'completed', filled, 0)",
        ),
    )
