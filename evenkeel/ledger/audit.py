"""Data quality checks for the trade log."""

from pyspark.sql import DataFrame

from evenkeel.functions import all_matches, named
from evenkeel.functions.clock import kst_date
from evenkeel.ledger.log import IS_KNOWN_TYPE

LOG_VALIDATION_RULES = {
    "repeated": "occurrences > 1",
    "unknown_type": f"NOT {IS_KNOWN_TYPE}",
    "wrong_partition": f"reg_date != {kst_date('update_dt')}",
    "filled_over_requested": "filled_quantity > requested_quantity",
    "requested_over_allowed": "requested_quantity > least(required_quantity, enable_quantity)",
    "alias_differs": "transaction_quantity != filled_quantity",
    "negative_quantity": "least(requested_quantity, filled_quantity) < 0",
    "filled_without_success": "filled_quantity > 0 AND is_success IS NOT TRUE",
}


def find_invalid_rows(log: DataFrame) -> DataFrame:
    """Return the distinct log rows that fail validation, with the violated rules in ``rule_names``."""
    return (
        log.groupBy(*log.columns)
        .agg(*named(occurrences="count(*)"))
        .filter(" OR ".join(LOG_VALIDATION_RULES.values()))
        .select("*", *named(rule_names=all_matches(LOG_VALIDATION_RULES)))
    )


def count_violations_by_partition(invalid_rows: DataFrame) -> DataFrame:
    """Count rows and distinct accounts per date and rule in the output of ``find_invalid_rows``."""
    return (
        invalid_rows.selectExpr(
            "reg_date", "account_id", "explode(rule_names) AS rule_name"
        )
        .groupBy("reg_date", "rule_name")
        .agg(*named(bad_rows="count(*)", accounts="count(DISTINCT account_id)"))
    )
