"""Queries and jobs for allocation sheets."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.allocations.sheets import (
    LABEL_COLUMNS,
    parse_sheets,
    sheet_lines,
    summarize_sheet_validation,
)
from evenkeel.allocations.store import TargetHistory, TargetStore, validate_sheets
from evenkeel.operators.periods import split_into_periods
from evenkeel.sources.landing import Landing
from evenkeel.sources.workspace import Workspace


def allocation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sheet lines, with the ticker as a string and the weight parsed as a number."""
    lines = sheet_lines(parse_sheets(Landing(spark, data_dir)["allocation_sheets"]))
    return lines.select(
        "sheet_id",
        "line_no",
        "account_id",
        "ticker",
        "weight_text",
        "weight",
        *LABEL_COLUMNS
    )


def allocation_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid sheets and return the validation result for every sheet."""
    sheets = Landing(spark, data_dir)["allocation_sheets"]
    validate_sheets(sheets, Workspace(spark, out_dir))
    return summarize_sheet_validation(parse_sheets(sheets))


def allocation_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Upsert the sheets into the current target weights table and return its contents."""
    store = TargetStore(Workspace(spark, out_dir))
    sheets = Landing(spark, data_dir)["allocation_sheets"]
    for batch in split_into_periods(sheets, "saved_at", num_batches):
        store.merge(batch)
    return store.read()


def allocation_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the sheets into the target weight history table and return its contents."""
    history = TargetHistory(Workspace(spark, out_dir))
    history.merge(Landing(spark, data_dir)["allocation_sheets"])
    return history.read()
