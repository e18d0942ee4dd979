"""Storage for current target weights and their change history."""

from pyspark.sql import DataFrame

from evenkeel.allocations.sheets import (
    parse_sheets,
    sheet_lines,
    summarize_sheet_validation,
)
from evenkeel.functions import first_match, named
from evenkeel.operators.pick import latest
from evenkeel.operators.reuse import broadcast_if_small
from evenkeel.operators.scan import max_before, min_after, prefix_scan_by_time
from evenkeel.sources.tables import AppendTable, KeyedTable
from evenkeel.sources.workspace import Workspace

TARGETS_SCHEMA = """
    account_id BIGINT, ticker STRING, weight DOUBLE, stock_nm STRING, category_1 STRING,
    category_2 STRING, sheet_id BIGINT, saved_at TIMESTAMP"""
SHEET_VERSIONS_SCHEMA = """
    sheet_id BIGINT, account_id BIGINT, saved_at TIMESTAMP,
    weights ARRAY<STRUCT<ticker: STRING, weight: DOUBLE>>"""
WEIGHT_INTERVALS_SCHEMA = """
    account_id BIGINT, ticker STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, weight DOUBLE,
    ended_by STRING"""
WEIGHT_INTERVAL_KEY = ["account_id", "ticker", "valid_from"]


def validate_sheets(sheets: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse raw ``sheets``, quarantine the invalid ones and return the valid ones."""
    parsed_sheets = parse_sheets(sheets)
    workspace.quarantine(
        "sheets",
        summarize_sheet_validation(parsed_sheets.filter("verdict != 'ok'")),
        ["sheet_id"],
    )
    return parsed_sheets.filter("verdict = 'ok'")


def get_current_targets(valid_sheets: DataFrame) -> DataFrame:
    """Return the lines of each account's latest sheet in ``valid_sheets``."""
    return sheet_lines(latest(valid_sheets, ["account_id"], ["saved_at", "sheet_id"]))


def build_weight_intervals(sheet_versions: DataFrame) -> DataFrame:
    """Return one row per validity interval of an account's weight for a ticker (SCD Type 2).

    Each sheet is compared with the previous version, and each change stays valid until the next
    change to the same ticker.
    """
    with_previous = prefix_scan_by_time(
        latest(sheet_versions, ["account_id", "saved_at"], ["sheet_id"]),
        ["account_id"],
        ["saved_at"],
        previous=max_before("struct(saved_at, weights)"),
    )
    weight_pairs = """map_zip_with(
        map_from_entries(coalesce(previous.weights, array())), map_from_entries(weights),
        (ticker, was, now) -> named_struct('was', was, 'now', now))"""
    changes = (
        with_previous.selectExpr(
            "account_id", "saved_at", f"explode({weight_pairs}) AS (ticker, change)"
        )
        .filter("change.was IS DISTINCT FROM change.now")
        .select(
            "account_id", "ticker", *named(valid_from="saved_at", weight="change.now")
        )
    )
    end_reason_rules = {
        "changed": "ending.weight IS NOT NULL",
        "removed": "ending IS NOT NULL",
    }
    return (
        prefix_scan_by_time(
            changes,
            ["account_id", "ticker"],
            ["valid_from"],
            ending=min_after("struct(valid_from, weight)"),
        )
        .filter("weight IS NOT NULL")
        .select(
            *WEIGHT_INTERVAL_KEY,
            *named(
                valid_to="ending.valid_from",
                weight="weight",
                ended_by=first_match(end_reason_rules),
            ),
        )
    )


class TargetStore:
    """Current target weights per account. Merges are idempotent and tolerate out-of-order batches."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.table = KeyedTable(
            workspace.spark,
            workspace.path("target_weights"),
            TARGETS_SCHEMA,
            key=["account_id"],
            newest=["saved_at", "sheet_id"],
        )

    def merge(self, sheets: DataFrame) -> None:
        """Validate and upsert raw sheets; invalid or stale sheets never overwrite stored weights."""
        self.table.merge(get_current_targets(validate_sheets(sheets, self.workspace)))

    def read(self) -> DataFrame:
        return self.table.read()


class TargetHistory:
    """History of when each target weight was set, changed or removed."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.editions = AppendTable(
            workspace.spark,
            workspace.path("accepted_sheets"),
            SHEET_VERSIONS_SCHEMA,
            key=["sheet_id"],
        )
        self.stretches = KeyedTable(
            workspace.spark,
            workspace.path("weight_history"),
            WEIGHT_INTERVALS_SCHEMA,
            key=WEIGHT_INTERVAL_KEY,
            deleted="weight IS NULL",
        )

    def merge(self, sheets: DataFrame) -> None:
        """Ingest raw sheets and recompute their accounts' intervals, which late-arriving sheets may split."""
        valid_sheets = validate_sheets(sheets, self.workspace)
        weights_expr = "transform(lines, line -> struct(line.ticker AS ticker, line.weight AS weight))"
        self.editions.append_new(
            valid_sheets.select(
                "sheet_id", "account_id", "saved_at", *named(weights=weights_expr)
            )
        )
        affected_accounts = broadcast_if_small(sheets.select("account_id").distinct())
        recomputed = build_weight_intervals(
            self.editions.read().join(affected_accounts, "account_id", "left_semi")
        )
        existing = self.stretches.read().join(
            affected_accounts, "account_id", "left_semi"
        )
        # Existing intervals with no recomputed match get a null weight, which marks them for deletion.
        self.stretches.merge(
            recomputed.join(
                existing.select(*WEIGHT_INTERVAL_KEY), WEIGHT_INTERVAL_KEY, "full"
            )
        )

    def read(self) -> DataFrame:
        return self.stretches.read()
