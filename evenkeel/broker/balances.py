"""Assemble domestic balances from paginated broker responses."""

from pyspark.sql import DataFrame

from evenkeel.broker.answers import HOLDING_ENTRIES, validate_calls
from evenkeel.broker.paging import (
    PAGE_BLOCK_SIZE,
    deduplicate_pages,
    truncate_at_last_page,
)
from evenkeel.functions import first_match, named
from evenkeel.functions.numbers import decimal_text, integer_or_zero, integer_text
from evenkeel.functions.payloads import get_member_records
from evenkeel.operators.reuse import (
    broadcast_if_small,
    checkpoint,
    checkpoint_partitioned,
)
from evenkeel.operators.scan import with_totals

# Cash by settlement day (D+0, D+1, D+2), total holdings value and total account value.
REQUIRED_SUMMARY_FIELDS = (
    "dnca_tot_amt",
    "nxdy_excc_amt",
    "prvs_rcdl_excc_amt",
    "scts_evlu_amt",
    "tot_evlu_amt",
)
# Today's buy and sell amounts. D+2 cash already reflects both.
OPTIONAL_SUMMARY_FIELDS = ("thdt_buy_amt", "thdt_sll_amt")

CASH_TICKER = "CASH"
CASH_NAME = "WON_DEPOSIT"

BALANCE_KEY = ["request_id", "phase"]
PAGINATION_ERROR_RULES = {
    "no_end": "last_page IS NULL",
    "gap": "page_count < last_page",
}
_FIRST_INVALID_FIELD = first_match(
    {name: f"figures.{name} IS NULL" for name in REQUIRED_SUMMARY_FIELDS}
)


def select_balance_pages(balance_pages: DataFrame, *phases: str) -> DataFrame:
    """Deduplicate batch or streaming input to one page per request, phase and page number.

    ``page`` contains the holding ``entries`` and, on page 1, the summary amounts as ``figures``.
    """
    summaries_expr = get_member_records(
        "body", "output2", REQUIRED_SUMMARY_FIELDS + OPTIONAL_SUMMARY_FIELDS
    )
    amount_exprs = [
        f"{integer_text(f'summary.{name}')} AS {name}"
        for name in REQUIRED_SUMMARY_FIELDS
    ]
    amount_exprs += [
        f"{integer_or_zero(f'summary.{name}')} AS {name}"
        for name in OPTIONAL_SUMMARY_FIELDS
    ]
    calls = validate_calls(balance_pages.filter(balance_pages["phase"].isin(*phases)))
    return deduplicate_pages(
        calls.select(
            "*", *named(summary=f"IF(page_no = 1, get({summaries_expr}, 0), NULL)")
        ),
        BALANCE_KEY,
        usable="verdict = 'ok'",
        entries=HOLDING_ENTRIES,
        figures=f"IF(page_no = 1, struct({', '.join(amount_exprs)}), NULL)",
    )


def check_pagination(pages: DataFrame) -> DataFrame:
    """Check each balance from ``select_balance_pages`` for missing pages; if complete, list its tickers in order."""
    # Count pages first so that the pages of an incomplete balance are never collected into one row.
    pages_with_counts = with_totals(
        checkpoint(truncate_at_last_page(pages, BALANCE_KEY)),
        BALANCE_KEY,
        ["page_no"],
        page_count="int(page IS NOT NULL)",
    )
    page_tickers = "IF(page_count = last_page AND page IS NOT NULL, struct(page_no, page.entries.pdno), NULL)"
    return (
        pages_with_counts.groupBy(*BALANCE_KEY, "last_page", "page_count")
        .agg(*named(tickers=f"flatten(sort_array(collect_list({page_tickers})).pdno)"))
        .select(
            *BALANCE_KEY,
            *named(
                status=first_match(PAGINATION_ERROR_RULES, "complete"),
                last_page="last_page",
                entries="IF(status = 'complete', bigint(size(tickers)), NULL)",
                tickers="IF(status = 'complete', array_join(tickers, ',', ''), NULL)",
            ),
        )
    )


def extract_cash_summary(balance_pages: DataFrame, *phases: str) -> DataFrame:
    """Return the seven summary amounts for each balance that has a first page.

    Required amounts never default to zero: if one cannot be parsed, ``bad_field`` names
    it and all seven are null.
    """
    amount_exprs = {
        name: f"IF(bad_field IS NULL, figures.{name}, NULL)"
        for name in REQUIRED_SUMMARY_FIELDS + OPTIONAL_SUMMARY_FIELDS
    }
    return (
        select_balance_pages(balance_pages.filter("page_no = 1"), *phases)
        .filter("page IS NOT NULL")
        .select(
            *BALANCE_KEY, *named(figures="page.figures", bad_field=_FIRST_INVALID_FIELD)
        )
        .select(*BALANCE_KEY, *named(**amount_exprs), "bad_field")
    )


def assemble_balances(pages: DataFrame, few_pages: bool = False) -> DataFrame:
    """Aggregate the ``select_balance_pages`` output for a single phase into one row per request.

    ``problem`` gives the reason a balance is invalid. When it is null, ``holdings`` has one element
    per ticker plus one for cash, so its size is bounded by the number of listed securities.

    Set ``few_pages`` when every balance is known to be small, to repartition by request once and
    aggregate within partitions. Otherwise pages stay distributed across tasks, at the cost of one
    shuffle per step.
    """
    if few_pages:
        pages = checkpoint_partitioned(
            truncate_at_last_page(pages.repartition("request_id"), ["request_id"])
        )
    else:
        pages = truncate_at_last_page(pages, ["request_id"])
    error_rules = {
        **PAGINATION_ERROR_RULES,
        "bad_field": f"{_FIRST_INVALID_FIELD} IS NOT NULL",
        "bad_holding": "is_unreadable",
    }
    holding_struct = "struct(ticker, first_lot.stock_nm, current_quantity, first_lot.current_price, current_value)"
    cash_struct = (
        f"named_struct('ticker', '{CASH_TICKER}', 'stock_nm', '{CASH_NAME}', "
        "'current_quantity', 0D, 'current_price', 0D, 'current_value', double(cash))"
    )
    return (
        _aggregate_lots(pages)
        .groupBy("request_id")
        .agg(
            *named(
                last_page="max(last_page)",
                page_count="sum(page_count)",
                figures="max(figures)",
                is_unreadable="bool_or(is_unreadable)",
                stock_value="coalesce(sum(current_value), 0)",
                stocks=f"collect_list(IF(ticker IS NULL, NULL, {holding_struct}))",
            )
        )
        .select(
            "request_id",
            "last_page",
            "figures",
            "stock_value",
            *named(
                problem=first_match(error_rules),
                cash="figures.prvs_rcdl_excc_amt",
                total_value="stock_value + cash",
                holdings=f"array_append(stocks, {cash_struct})",
            ),
        )
    )


def _aggregate_lots(pages: DataFrame) -> DataFrame:
    """Aggregate lots by request and ticker. The null-ticker row carries the page count and summary amounts."""
    entries_expr = "coalesce(IF(last_page IS NULL, NULL, page.entries), array())"
    lots = pages.selectExpr(
        "request_id",
        "last_page",
        "page_no",
        "page IS NOT NULL AS is_present",
        "page.figures",
        f"posexplode(array_prepend({entries_expr}, NULL)) AS (entry_no, entry)",
    ).select(
        "*",
        *named(
            ticker="entry.pdno",
            quantity=decimal_text("entry.hldg_qty"),
            value=decimal_text("entry.evlu_amt"),
            stock_nm="entry.prdt_name",
            # The broker returns no price for pension savings accounts.
            current_price=f"coalesce({decimal_text('entry.prpr')}, 0)",
        ),
    )
    is_valid_lot = f"ticker NOT IN ('', '{CASH_TICKER}') AND quantity IS NOT NULL AND value IS NOT NULL"
    return lots.groupBy("request_id", "last_page", "ticker").agg(
        *named(
            page_count="count_if(entry_no = 0 AND is_present)",
            figures="max(IF(entry_no = 0, figures, NULL))",
            is_unreadable=f"bool_or(entry_no > 0 AND ({is_valid_lot}) IS NOT TRUE)",
            current_quantity="sum(quantity)",
            current_value="sum(value)",
            first_lot="min(struct(page_no, entry_no, stock_nm, current_price))",
        )
    )


def assemble_opening_balances(balance_pages: DataFrame) -> DataFrame:
    """Run ``assemble_balances`` on the balances fetched before any order was placed."""
    skewed_requests = balance_pages.filter(
        f"phase = 'before' AND page_no NOT BETWEEN 0 AND {PAGE_BLOCK_SIZE}"
    ).select("request_id")
    if skewed_requests.isEmpty():
        return assemble_balances(
            select_balance_pages(balance_pages, "before"), few_pages=True
        )
    skewed_requests = broadcast_if_small(skewed_requests.distinct())
    regular_pages = select_balance_pages(
        balance_pages.join(skewed_requests, "request_id", "left_anti"), "before"
    )
    skewed_pages = select_balance_pages(
        balance_pages.join(skewed_requests, "request_id", "left_semi"), "before"
    )
    return assemble_balances(regular_pages, few_pages=True).union(
        assemble_balances(skewed_pages)
    )


def explode_balance_lines(balances: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each valid balance into one row per holding plus one for cash."""
    return balances.filter("problem IS NULL").selectExpr(
        "request_id", *extra_columns, "inline(holdings)", "'domestic' AS currency_type"
    )
