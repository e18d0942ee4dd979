"""Streaming jobs for the trade log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from evenkeel.functions import first_match, named
from evenkeel.ledger.gate import DEFAULT_RULE, GateRule
from evenkeel.ledger.log import IS_FINISH, IS_KNOWN_TYPE, IS_START
from evenkeel.ledger.runs import RUN_KEY
from evenkeel.operators.reuse import checkpoint
from evenkeel.sources.landing import Landing
from evenkeel.sources.schemas import LANDING_SCHEMAS
from evenkeel.sources.tables import AppendTable, SnapshotTable
from evenkeel.sources.workspace import Workspace
from evenkeel.streaming.job import (
    SUPERSEDED_VERSIONS_TO_RETAIN,
    StreamJob,
    foreach_changed_batch,
)

_RUN_SCHEMA = """
    account_id BIGINT, run_id STRING, started_at TIMESTAMP, deadline TIMESTAMP,
    finished_at TIMESTAMP"""

ALERT_CONDITIONS = {
    "stale": "deadline <= now AND finished_at IS NULL",
    "finished_late": "finished_at > deadline",
}


class StaleRunAlerts(StreamJob):
    """Emits an alert for each run that missed its deadline, measured in the log's event time.

    A run can become overdue without receiving a new row, so runs with a future deadline
    are stored in a small state table and re-evaluated on every batch.
    """

    def __init__(
        self, landing: Landing, workspace: Workspace, rule: GateRule = DEFAULT_RULE
    ):
        super().__init__(landing, workspace)
        self.rule = rule
        self.alerts = self.keyed_table(
            "stale_run_alerts",
            f"{_RUN_SCHEMA}, alert_kind STRING",
            key=RUN_KEY,
            deleted="alert_kind IS NULL",
        )
        self.watched = SnapshotTable(
            workspace.spark,
            workspace.path("watched_runs"),
            f"{_RUN_SCHEMA}, last_at TIMESTAMP",
            keep_superseded=SUPERSEDED_VERSIONS_TO_RETAIN,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        # Rows that belong to no run are not filtered out, because they also advance event time.
        is_run_row = f"run_id IS NOT NULL AND {IS_KNOWN_TYPE}"
        runs = (
            self.landing.stream("trade_log")
            .groupBy(*RUN_KEY)
            .agg(
                *named(
                    started_at=f"min(IF({is_run_row} AND {IS_START}, update_dt, NULL))",
                    deadline=self.rule.stale_at("started_at"),
                    finished_at=f"min(IF({is_run_row} AND {IS_FINISH}, update_dt, NULL))",
                    last_at="max(update_dt)",
                )
            )
        )
        return {"stale_run_alerts": foreach_changed_batch(runs, self._update_alerts)}

    def _update_alerts(self, changed_runs: DataFrame) -> None:
        changed_runs = checkpoint(changed_runs)
        watched_runs = self.watched.read()
        event_times = watched_runs.selectExpr(
            "last_at AS before", "last_at AS now"
        ).union(changed_runs.selectExpr("NULL AS before", "last_at AS now"))
        max_times = event_times.agg(
            *named(before="unix_micros(max(before))", now="unix_micros(max(now))")
        ).first()
        runs = (
            watched_runs.join(changed_runs, RUN_KEY, "left_anti")
            .unionByName(changed_runs)
            .withColumns(
                {
                    name: F.timestamp_micros(F.lit(ts).cast("long"))
                    for name, ts in max_times.asDict().items()
                }
            )
            .select("*", *named(alert_kind=first_match(ALERT_CONDITIONS)))
        )
        # Only runs whose deadline passed before this batch can have an alert to retract.
        self.alerts.merge(runs.filter("alert_kind IS NOT NULL OR deadline <= before"))
        # Also keep the run with the latest row, to carry the max event time into the next batch.
        self.watched.replace(runs.filter("deadline > now OR last_at = now"))

    def read(self) -> DataFrame:
        return self.alerts.read()


class LedgerIngest(StreamJob):
    """Deduplicates and stores trade log rows, quarantining those with an unknown row type.

    Duplicates share the same ``reg_date`` and ``update_dt``, so each batch is only compared with
    stored rows in nearby time ranges, and the stream itself is stateless.
    """

    def __init__(self, landing: Landing, workspace: Workspace):
        super().__init__(landing, workspace)
        self.log = self._table("trade_log")
        self.quarantine = self._table("quarantine", "log_rows")

    def _table(self, *path_parts: str) -> AppendTable:
        spark = self.workspace.spark
        path = self.workspace.path(*path_parts)
        return AppendTable(
            spark,
            path,
            LANDING_SCHEMAS["trade_log"],
            partition_by="reg_date",
            sorted_by="update_dt",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "ledger_ingest": foreach_changed_batch(
                self.landing.stream("trade_log"), self._store
            )
        }

    def _store(self, batch: DataFrame) -> None:
        deduplicated_df = checkpoint(batch.distinct())
        self.log.append_new(deduplicated_df.filter(IS_KNOWN_TYPE))
        self.quarantine.append_new(deduplicated_df.filter(f"NOT {IS_KNOWN_TYPE}"))

    def read(self) -> DataFrame:
        """Return the stored row counts by type for each partition."""
        return (
            self.log.read()
            .union(self.quarantine.read())
            .groupBy("reg_date")
            .agg(
                *named(
                    marker_rows="count_if(row_type = 'run_marker')",
                    trade_rows="count_if(row_type = 'trade')",
                    legacy_rows="count_if(row_type IS NULL)",
                    quarantined_rows=f"count_if(NOT {IS_KNOWN_TYPE})",
                )
            )
        )
