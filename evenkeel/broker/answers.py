"""Validate broker API responses and parse their payloads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from evenkeel.functions import first_match, named
from evenkeel.functions.clock import kst_date
from evenkeel.functions.payloads import (
    parse_json_object,
    get_member_records,
    get_member_text,
)
from evenkeel.operators.columns import evaluate_once

# A holding's ticker, name, quantity, price and value.
HOLDING_FIELDS = ("pdno", "prdt_name", "hldg_qty", "prpr", "evlu_amt")
HOLDING_ENTRIES = get_member_records("body", "output1", HOLDING_FIELDS)

MIN_HTTP_ERROR_STATUS = 400
CALL_ERROR_RULES = {
    "network": "http_status IS NULL",
    "http": f"http_status >= {MIN_HTTP_ERROR_STATUS}",
    "bad_json": "body IS NULL",
    "bad_code": "rt_cd IS DISTINCT FROM '0'",
    "no_tr_cont": "tr_cont IS NULL",
}

# The id and timestamp columns of each landing table of API calls.
CALL_TABLES = {
    "balance_pages": ("call_id", "fetched_at"),
    "order_capacity": ("call_id", "fetched_at"),
    "order_responses": ("call_id", "fetched_at"),
    "oversea_pages": ("call_id", "fetched_at"),
    "price_quotes": ("quote_id", "quoted_at"),
}


def validate_calls(balance_pages: DataFrame) -> DataFrame:
    """Add the parsed ``body``, its ``rt_cd`` and ``msg1``, and the validation result as ``verdict``.

    ``body`` is null unless the HTTP call succeeded and returned a single, complete JSON object.
    """
    body_expr = parse_json_object(
        f"IF(http_status < {MIN_HTTP_ERROR_STATUS}, payload, NULL)"
    )
    return evaluate_once(balance_pages, body=body_expr).select(
        "*",
        *named(
            rt_cd=get_member_text("body", "rt_cd"),
            msg1=get_member_text("body", "msg1"),
            verdict=first_match(CALL_ERROR_RULES, "ok"),
        ),
    )


def select_call_statuses(calls: DataFrame) -> DataFrame:
    """Select status columns safe to show operators, omitting the payload because it holds account data."""
    return calls.select(
        "call_id", "request_id", "tr_id", "http_status", "verdict", "rt_cd", "msg1"
    )


def extract_holding_entries(calls: DataFrame) -> DataFrame:
    """Deduplicate successful calls and return one row per holding entry, with its fields as strings."""
    page_key = ("request_id", "phase", "page_no")
    return (
        calls.filter("verdict = 'ok'")
        .select("call_id", *page_key, *named(entries=HOLDING_ENTRIES))
        .distinct()
        .selectExpr("call_id", *page_key, "posexplode(entries) AS (i, entry)")
        .selectExpr("call_id", "i + 1 AS entry_no", *page_key, "entry.*")
    )


def compute_daily_failure_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count calls, duplicates and failures per table and KST date; ``tables`` is keyed by ``CALL_TABLES`` name."""
    daily_counts = [_count_daily_calls(name, df) for name, df in tables.items()]
    return reduce(DataFrame.union, daily_counts).select(
        "*", *named(failure_rate="failed_calls / calls")
    )


def _count_daily_calls(table_name: str, df: DataFrame) -> DataFrame:
    id_column, timestamp_column = CALL_TABLES[table_name]
    if table_name == "balance_pages":
        df = validate_calls(df)
        failure_condition = "verdict != 'ok'"
    else:
        failure_condition = CALL_ERROR_RULES["bad_code"]
    return (
        df.groupBy(
            id_column,
            *named(call_date=kst_date(timestamp_column), failed=failure_condition),
        )
        .agg(*named(copies="count(*) - 1"))
        .groupBy(*named(source_table=f"'{table_name}'"), "call_date")
        .agg(
            *named(
                calls="count(*)", copies="sum(copies)", failed_calls="count_if(failed)"
            )
        )
    )
