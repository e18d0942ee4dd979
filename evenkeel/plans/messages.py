"""Build the Korean-language chat messages that notify account owners about their runs."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from evenkeel.functions import named
from evenkeel.functions.clock import kst_date, format_kst
from evenkeel.functions.formats import (
    amount,
    format_template,
    format_fixed,
    format_signed,
)
from evenkeel.plans.reports import (
    IS_STOCK,
    with_manual_actions,
    with_allocation_percentages,
)

# Templates for the report on an executed run.
RUN_TITLE = "[{account_type}] 리밸런싱 완료"
RUN_HEADER = (
    "*[{account_type}] 리밸런싱 완료* · {time} KST\n"
    "전 총자산: *{before_total}원* (현금 {cash_before})\n"
    "후 총자산: *{after_total}원* (현금 {cash_after})"
)
RUN_TICKER_LINE = (
    "• *{display_name}* ({ticker})\n"
    "  목표 {target_pct}%\n"
    "  전 {before_pct}% ({before_gap}) → 후 {after_pct}% ({after_gap})"
)
GAP_MINUS = "−"

# Templates for the notification about a manually traded plan.
PLAN_TITLE = "[{account_type}] IRP 리밸런싱 플랜 생성"
PLAN_HEADER = "📌 {account_type} 리밸런싱 플랜: {date}"
PLAN_UNCHANGED = "변동 없음 (현재 비중 = 목표)"
PLAN_COUNTS = "총 {total}건\n🟢 매수 {buys}건 · 🔴 매도 {sells}건"
PLAN_DIVIDER = "━━━━━━━━━━━━━━"
PLAN_SIDES = {"sell": "🔴 SELL", "buy": "🟢 BUY"}
PLAN_ACTION = "[{ticker}] {display_name}\n{quantity}주\n{current_pct}% → {target_pct}% ({delta_pct}%)"

MESSAGE_SCHEMA = """
    request_id BIGINT, account_id BIGINT, account_type STRING, requested_at TIMESTAMP,
    message_kind STRING, title STRING, message STRING, run_date DATE"""
_MESSAGE_METADATA_COLUMNS = ("request_id", "account_id", "account_type", "requested_at")
_RUN_DATE = kst_date("requested_at")


class Link(NamedTuple):
    """A message link. Both fields accept ``{account_id}``, ``{account_type}`` and ``{request_id}`` placeholders."""

    url: str
    label: str | None = None


def _collect_sorted_texts(condition: str, order: str, text: str) -> str:
    """Build an aggregate expression that collects ``text`` from rows matching ``condition``, sorted by ``order``."""
    return f"sort_array(collect_list(IF({condition}, struct({order}, {text} AS text), NULL))).text"


def _format_link(link: Link | None) -> str:
    return (
        "NULL" if link is None else format_template(f"<{'|'.join(filter(None, link))}>")
    )


def build_run_messages(lines: DataFrame, log_link: Link | None = None) -> DataFrame:
    """Build one report per request with known closing cash, from the output of ``with_run_totals``."""
    amount_cols = ("before_total", "cash_before", "after_total", "cash_after")
    header = format_template(
        RUN_HEADER,
        time=format_kst("requested_at"),
        **{name: amount(name) for name in amount_cols},
    )
    ticker_block = format_template(
        RUN_TICKER_LINE,
        **{
            name: format_fixed(name)
            for name in ("target_pct", "before_pct", "after_pct")
        },
        **{
            name: format_signed(name, minus=GAP_MINUS)
            for name in ("before_gap", "after_gap")
        },
    )
    message = rf"concat_ws('\n', {header}, {_format_link(log_link)}, '', blocks)"
    return (
        with_allocation_percentages(lines.filter("after_total IS NOT NULL"))
        .select("*", *named(block=ticker_block))
        .groupBy(*_MESSAGE_METADATA_COLUMNS, *amount_cols)
        .agg(*named(blocks=_collect_sorted_texts(IS_STOCK, "ticker", "block")))
        .select(
            *_MESSAGE_METADATA_COLUMNS,
            *named(
                message_kind="'report'",
                title=format_template(RUN_TITLE),
                message=message,
                run_date=_RUN_DATE,
            ),
        )
    )


def build_manual_plan_messages(
    plan: DataFrame, plan_link: Link | None = None
) -> DataFrame:
    """Build one notification per request in ``plan``, listing its sells and buys or reporting no changes."""
    action = format_template(
        PLAN_ACTION,
        quantity="concat(IF(signed_quantity < 0, '', '+'), signed_quantity)",
        current_pct=format_fixed("current_pct"),
        target_pct=format_fixed("target_pct"),
        delta_pct=format_signed("delta_pct"),
    )
    action_aggs = {
        f"{s}_actions": _collect_sorted_texts(f"side = '{s}'", "action_no", "action")
        for s in PLAN_SIDES
    }
    paragraphs = [
        format_template(PLAN_HEADER, date=_RUN_DATE),
        f"IF(buys + sells = 0, {format_template(PLAN_UNCHANGED)}, {format_template(PLAN_COUNTS, total='buys + sells')})",
    ]
    for side, title in PLAN_SIDES.items():
        heading = format_template(f"{PLAN_DIVIDER}\n{title}\n{PLAN_DIVIDER}")
        paragraphs += [f"IF({side}s > 0, {heading}, NULL)", f"{side}_actions"]
    message = rf"concat_ws('\n\n', {', '.join(paragraphs)}, {_format_link(plan_link)})"
    return (
        with_manual_actions(plan)
        .select("*", *named(action=action))
        .groupBy(*_MESSAGE_METADATA_COLUMNS)
        .agg(
            *named(
                buys="count_if(side = 'buy')",
                sells="count_if(side = 'sell')",
                **action_aggs,
            )
        )
        .select(
            *_MESSAGE_METADATA_COLUMNS,
            "buys",
            "sells",
            *named(
                message_kind="'plan'",
                title=format_template(PLAN_TITLE),
                message=message,
                run_date=_RUN_DATE,
            ),
        )
    )
