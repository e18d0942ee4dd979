"""Pagination helpers for domestic and overseas balances: retried, missing and trailing pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenkeel.functions import named
from evenkeel.operators.scan import min_overall, prefix_scan

IS_LAST_PAGE = "(tr_cont IN ('D', 'E')) IS TRUE"

# Pages per block. Blocks spread runaway pagination across tasks to avoid skew.
PAGE_BLOCK_SIZE = 256


def deduplicate_pages(
    calls: DataFrame, key: Sequence[str], usable: str, **extra_fields: str
) -> DataFrame:
    """Return one row per ``key`` and ``page_no``, with the latest usable call in a ``page`` struct.

    ``page`` holds ``call_id``, ``is_last`` and ``extra_fields``, and is null if every call failed.
    """
    fields = {"call_id": "call_id", "is_last": IS_LAST_PAGE, **extra_fields}
    page_struct = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in fields.items()) + ")"
    )
    return (
        calls.select(
            *key,
            "page_no",
            *named(page=f"IF({usable} AND page_no >= 1, {page_struct}, NULL)"),
        )
        .groupBy(*key, "page_no")
        .agg(*named(page="max_by(page, page.call_id)"))
    )


def truncate_at_last_page(pages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``last_page``, the first page flagged as last (null if none is), and drop later pages."""
    last_page_no = min_overall("IF(page.is_last, page_no, NULL)")
    return prefix_scan(
        pages, key, f"page_no DIV {PAGE_BLOCK_SIZE}", [], last_page=last_page_no
    ).filter("last_page IS NULL OR page_no <= last_page")
