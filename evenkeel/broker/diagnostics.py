"""Diagnostics for empty balances, incomplete balances and pagination loops."""

from pyspark.sql import DataFrame

from evenkeel.broker.answers import HOLDING_ENTRIES, validate_calls
from evenkeel.broker.paging import IS_LAST_PAGE
from evenkeel.functions import first_match, named
from evenkeel.functions.numbers import integer_or_zero, integer_text
from evenkeel.functions.payloads import (
    JSON_OBJECT_TYPE,
    resolve_reference,
    parse_json_parts,
    depth_upper_bound,
    get_member_records,
    get_member_text,
    get_root_members,
    reference_key,
)
from evenkeel.operators.columns import evaluate_once
from evenkeel.operators.links import traverse_links

PROBE_PARAMETERS = ("acnt_prdt_cd", "acca_dvsn_cd", "inqr_dvsn")
PROBE_SUMMARY_FIELDS = (
    "dnca_tot_amt",
    "prvs_rcdl_excc_amt",
    "scts_evlu_amt",
    "tot_evlu_amt",
)

_AS_OBJECT = f"try_cast(node.value AS {JSON_OBJECT_TYPE})"
_AS_LIST = "try_cast(node.value AS ARRAY<VARIANT>)"
_LEAF_TEXT = "try_cast(node.value AS STRING)"


def find_app_amounts(balance_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Find every JSON member, at any depth of a request's payloads, that equals its ``app_amount``.

    Each payload is traversed breadth-first within its row, keeping only matches and nested
    objects or arrays at each level.
    """

    def node_struct(path: str, value: str, is_member: bool) -> str:
        resolved_value = resolve_reference(value, "parts", "reference")
        return f"named_struct('path', {path}, 'value', {resolved_value}, 'is_member', {is_member})"

    root_nodes = f"transform(map_entries({get_root_members('parts')}), member -> {node_struct('member.key', 'member.value', True)})"
    children = f"""coalesce(
        transform(map_entries({_AS_OBJECT}),
                  member -> {node_struct("concat(node.path, '.', member.key)", "member.value", True)}),
        transform({_AS_LIST}, (element, i) -> {node_struct("concat(node.path, '[', i, ']')", "element", False)}),
        array(node))"""
    is_match = f"node.is_member AND {integer_text(_LEAF_TEXT)} = app_amount"
    matching_nodes = f"""aggregate(sequence(1, {depth_upper_bound("payload")}), {root_nodes}, (nodes, level) -> filter(
        flatten(transform(nodes, node -> {children})),
        node -> {_AS_OBJECT} IS NOT NULL OR {_AS_LIST} IS NOT NULL OR {is_match}))"""
    app_amounts = requests.filter("app_amount IS NOT NULL").select(
        "request_id", "app_amount"
    )
    calls = (
        balance_pages.join(app_amounts, "request_id")
        .select("call_id", "request_id", "app_amount", "payload")
        .distinct()
    )
    return (
        evaluate_once(
            calls, parts=parse_json_parts("payload"), reference=reference_key("payload")
        )
        .selectExpr("call_id", "request_id", f"explode({matching_nodes}) AS node")
        .select(
            "call_id",
            *named(json_path="node.path"),
            "request_id",
            *named(leaf_text=_LEAF_TEXT),
        )
    )


def compare_probes(balance_pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarise the response to each probe call and flag whether it contains the ``app_amount``."""
    probes = balance_pages.filter("phase = 'probe'")
    hits = (
        find_app_amounts(probes, requests)
        .select("call_id", *named(is_hit="true"))
        .distinct()
    )
    response_fields = {
        "rt_cd": "coalesce(rt_cd, '?')",
        "msg_cd": f"coalesce({get_member_text('body', 'msg_cd')}, '?')",
        "holdings": f"bigint(size({HOLDING_ENTRIES}))",
        **{name: integer_or_zero(f"summary.{name}") for name in PROBE_SUMMARY_FIELDS},
    }
    return (
        validate_calls(probes)
        .select(
            "*",
            *named(
                summary=f"get({get_member_records('body', 'output2', PROBE_SUMMARY_FIELDS)}, 0)"
            ),
        )
        .select(
            "call_id",
            "request_id",
            *PROBE_PARAMETERS,
            *named(
                answered="body IS NOT NULL",
                **{
                    name: f"IF(answered, {sql}, NULL)"
                    for name, sql in response_fields.items()
                },
            ),
        )
        .distinct()
        .join(hits, "call_id", "left")
        .select("*", *named(hit="IF(answered, is_hit IS TRUE, NULL)"))
        .drop("is_hit")
    )


def trace_pagination_cursors(balance_pages: DataFrame) -> DataFrame:
    """Follow each opening balance's pagination cursors and report how pagination ended."""
    opening_pages = balance_pages.filter("phase = 'before'")
    page_struct = f"""struct(
        call_id, {IS_LAST_PAGE} AS is_last, size({HOLDING_ENTRIES}) AS entries,
        IF({IS_LAST_PAGE}, NULL, {get_member_text("body", "ctx_area_nk100")}) AS next_node)"""
    nodes = (
        validate_calls(opening_pages)
        .filter("verdict = 'ok'")
        .groupBy("request_id", *named(node="ctx_area_nk100"))
        .agg(*named(page=f"max({page_struct})"))
        .select("request_id", "node", "page.*", *named(is_start="node = ''"))
    )
    traversals = (
        traverse_links(nodes, "request_id")
        .groupBy("request_id")
        .agg(
            *named(
                is_complete="bool_or(is_last)",
                # There is a cycle if a cursor points to the first page, or two point to the same page.
                is_loop="bool_or(next_node = '') OR count(DISTINCT next_node) < count(next_node)",
                pages_visited="count(*)",
                entries="sum(entries)",
                last_call_id="max_by(call_id, step)",
            )
        )
    )
    status_rules = {
        "no_start": "last_call_id IS NULL",
        "complete": "is_complete",
        "loop": "is_loop",
    }
    return (
        opening_pages.select("request_id")
        .distinct()
        .join(traversals, "request_id", "left")
        .select(
            "request_id",
            *named(
                status=first_match(status_rules, "broken"),
                pages_visited="coalesce(pages_visited, 0)",
                entries="coalesce(entries, 0)",
            ),
            "last_call_id",
        )
    )
