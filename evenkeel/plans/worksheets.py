"""Assemble the planning inputs for each run request.

The joins on account, sheet and ticker need skew handling and are checkpointed. All downstream
steps are keyed by request only, so the worksheets can be stored with that partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.allocations.sheets import LABEL_COLUMNS, parse_sheets
from evenkeel.functions import first_match, named
from evenkeel.market.quotes import QUOTE_ORDER, successful_quotes, with_quote_as_of
from evenkeel.operators.asof import asof_join
from evenkeel.operators.reuse import checkpoint

# Errors in the account owner's configuration. These block a request before its run starts.
SETUP_CHECKS = {
    "bad_account": "account_type IS NULL OR problem IS NOT NULL",
    "bad_policy": "NOT is_valid",
    "no_sheet": "sheet_id IS NULL",
    "bad_sheet": "verdict != 'ok'",
}
# Errors in broker responses. These can only be detected after a run has started.
RESPONSE_CHECKS = {
    "bad_balance": "total_value IS NULL",
    "below_buffer": "total_value <= buffer_cash",
    "bad_price": "size(unpriced) > 0",
}

READINESS_COLUMNS = (
    "request_id",
    "account_id",
    "sheet_id",
    "total_value",
    "status",
    "detail",
)


def join_effective_sheets(requests: DataFrame, sheets: DataFrame) -> DataFrame:
    """Join each request to its account's latest sheet as of the request time, even if that sheet is invalid."""
    request_sheets = asof_join(
        requests.select("request_id", "account_id", "requested_at"),
        sheets.select("account_id", "saved_at", "sheet_id"),
        key=["account_id"],
        at="requested_at",
        order=["saved_at", "sheet_id"],
    )
    fields = ", ".join(f"line.{name}" for name in ("ticker", "weight", *LABEL_COLUMNS))
    lines_expr = f"transform(lines, line -> struct({fields}))"
    return request_sheets.select("request_id", "requested_at", "sheet_id").join(
        parse_sheets(sheets).select("sheet_id", "verdict", *named(lines=lines_expr)),
        "sheet_id",
    )


def _with_prices(lines: DataFrame, requests: DataFrame, quotes: DataFrame) -> DataFrame:
    min_requested_at = requests.agg(F.min("requested_at")).scalar()
    return with_quote_as_of(
        lines, successful_quotes(quotes), "requested_at", since=min_requested_at
    )


def get_allocated_prices(
    requests: DataFrame, sheets: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return the latest quote, as of the request time, for every ticker on each request's sheet.

    The price is null if it cannot be parsed, since falling back to an older quote would mask the error.
    """
    tickers = (
        join_effective_sheets(requests, sheets)
        .selectExpr("*", "explode(array_distinct(lines.ticker)) AS ticker")
        .filter("ticker != ''")
    )
    return _with_prices(tickers, requests, quotes).select(
        "request_id", "ticker", "sheet_id", "quote_id", "quoted_at", "current_price"
    )


def build_priced_targets(
    requests: DataFrame, sheets: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return one row per request that has a sheet; ``targets`` holds the priced lines if the sheet is valid."""
    lines = join_effective_sheets(requests, sheets).selectExpr(
        "request_id",
        "requested_at",
        "sheet_id",
        "verdict",
        "inline_outer(IF(verdict = 'ok', lines, NULL))",
    )
    target_struct = f"struct(ticker, weight, current_price, {', '.join(LABEL_COLUMNS)})"
    return (
        checkpoint(
            _with_prices(lines, requests, quotes).drop("requested_at", *QUOTE_ORDER)
        )
        .repartition("request_id")
        .groupBy("request_id")
        .agg(
            *named(
                sheet_id="max(sheet_id)",
                verdict="max(verdict)",
                targets=f"collect_list(IF(ticker IS NULL, NULL, {target_struct}))",
                unpriced="collect_list(IF(current_price > 0, NULL, ticker))",
            )
        )
    )


def build_worksheets(
    requests: DataFrame, accounts: DataFrame, targets: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return one row per request with its account, policy, targets, holdings and ``status``.

    ``status`` is 'ready' or the name of the first failed check. Failed checks never raise,
    so one invalid request cannot block the other accounts.
    """
    valid_balances = balances.filter("problem IS NULL").select(
        "request_id", "cash", "total_value", "holdings"
    )
    detail = """CASE status WHEN 'bad_sheet' THEN verdict
                            WHEN 'bad_price' THEN array_join(sort_array(unpriced), ',') END"""
    # Force sort-merge joins: targets and balances scale with requests, but Spark underestimates
    # the size of their array columns and would broadcast them.
    return (
        checkpoint(requests.join(accounts, "account_id", "left"))
        .join(targets.hint("merge"), "request_id", "left")
        .join(valid_balances.hint("merge"), "request_id", "left")
        .select(
            "*",
            *named(
                status=first_match(SETUP_CHECKS | RESPONSE_CHECKS, "ready"),
                detail=detail,
            ),
        )
        .drop("problem", "is_valid", "verdict", "unpriced")
    )
