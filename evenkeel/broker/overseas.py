"""Overseas holdings and cash, valued in won.

An inquiry is one request's balance on one exchange: pages of holdings and one page of cash.
"""

from pyspark.sql import DataFrame

from evenkeel.broker.balances import CASH_NAME, CASH_TICKER, PAGINATION_ERROR_RULES
from evenkeel.broker.paging import (
    IS_LAST_PAGE,
    PAGE_BLOCK_SIZE,
    deduplicate_pages,
    truncate_at_last_page,
)
from evenkeel.functions import first_match, named
from evenkeel.functions.numbers import decimal_text, integer_text
from evenkeel.operators.scan import max_overall, prefix_scan, sum_before, sum_overall

INQUIRY_KEY = ["request_id", "exchange_code"]

_HOLDING_LINES = f"""transform(output1, entry -> named_struct(
    'ticker', entry.ovrs_pdno, 'stock_nm', entry.ovrs_item_name,
    'quantity', {integer_text("entry.ovrs_cblc_qty")},
    'amount', {decimal_text("entry.now_pric2")}))"""
_CASH_LINES = f"""transform(output2, entry -> named_struct(
    'ticker', '{CASH_TICKER}', 'stock_nm', '{CASH_NAME}', 'quantity', 0L,
    'amount', {decimal_text("entry.frcr_evlu_amt2")}))"""
_EXCHANGE_RATE = f"""IF(is_cash AND size(output2) > 0, named_struct(
    'won_per_unit', {decimal_text("output2[0].frst_bltn_exrt")},
    'currency', output2[0].crcy_cd), NULL)"""

INQUIRY_ERROR_RULES = {
    **PAGINATION_ERROR_RULES,
    "no_cash": "rate IS NULL",
    "bad_number": "is_unreadable OR rate.won_per_unit IS NULL",
}


def select_inquiry_pages(oversea_pages: DataFrame) -> DataFrame:
    """Return deduplicated pages up to the last page, each with its inquiry's ``rate`` and ``problem``.

    The exchange rate comes from the first cash entry, regardless of its currency.
    """
    pages = deduplicate_pages(
        oversea_pages.select("*", *named(is_cash="call_kind = 'cash'")),
        [*INQUIRY_KEY, "is_cash"],
        usable="rt_cd = '0' AND IF(is_cash, page_no = 1, call_kind = 'holdings')",
        is_last=f"NOT is_cash AND {IS_LAST_PAGE}",
        lines=f"coalesce(IF(is_cash, {_CASH_LINES}, {_HOLDING_LINES}), array())",
        rate=_EXCHANGE_RATE,
    )
    has_invalid_number = (
        "exists(page.lines, line -> line.quantity IS NULL OR line.amount IS NULL)"
    )
    return prefix_scan(
        truncate_at_last_page(pages, INQUIRY_KEY),
        INQUIRY_KEY,
        block=f"struct(is_cash, page_no DIV {PAGE_BLOCK_SIZE})",
        order=["page_no"],
        lines_before=sum_before("array_size(page.lines)"),
        page_count=sum_overall("int(page IS NOT NULL AND NOT is_cash)"),
        is_unreadable=max_overall(has_invalid_number),
        rate=max_overall("page.rate"),
    ).select("*", *named(problem=first_match(INQUIRY_ERROR_RULES)))


def find_failed_inquiries(pages: DataFrame) -> DataFrame:
    """Return one row per incomplete or unparseable inquiry in the output of ``select_inquiry_pages``."""
    return (
        pages.filter("problem IS NOT NULL").select(*INQUIRY_KEY, "problem").distinct()
    )


def extract_overseas_lines(pages: DataFrame) -> DataFrame:
    """Explode each valid inquiry from ``select_inquiry_pages`` into lines, numbering holdings before cash."""
    return (
        pages.filter("problem IS NULL")
        .selectExpr(
            *INQUIRY_KEY,
            "is_cash",
            "rate",
            "lines_before",
            "posexplode(page.lines) AS (i, line)",
        )
        .select(
            *INQUIRY_KEY,
            *named(
                line_no="int(coalesce(lines_before, 0) + i + 1)",
                ticker="line.ticker",
                stock_nm="line.stock_nm",
                current_quantity="line.quantity",
                current_price="IF(is_cash, 0D, line.amount * rate.won_per_unit)",
                # The broker has already converted cash to won.
                current_value="IF(is_cash, line.amount, current_price * current_quantity)",
                currency_type="'oversea'",
                rate_currency="rate.currency",
            ),
            "is_cash",
        )
    )
