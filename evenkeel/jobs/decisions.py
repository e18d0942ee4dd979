"""Write-ahead log of the job's decisions.

Broker responses and requests can arrive late, so replanning a request may produce different orders. Each batch
therefore writes its plan lines first, then commits by writing its outcomes in a single write. Every step reads
only these stored decisions, and a restart replays them.
"""

import itertools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.jobs.outcomes import OUTCOMES_SCHEMA
from evenkeel.sources.files import list_child_names, exists, join_path, make_folder
from evenkeel.sources.tables import KeyedTable
from evenkeel.sources.workspace import Workspace


class DecisionBatch(NamedTuple):
    """The requests decided in one batch and the plan lines of those that run, both with an ``outcome`` column.

    ``is_replay`` is false only if the current step cannot have written any of these rows yet.
    """

    all_requests: DataFrame
    all_lines: DataFrame
    is_replay: bool = True

    def requests(self, *outcomes: str) -> DataFrame:
        return self.all_requests.filter(F.col("outcome").isin(*outcomes))

    def lines(self, *outcomes: str) -> DataFrame:
        return self.all_lines.filter(F.col("outcome").isin(*outcomes))


class DecisionStore:
    """Store a workspace's committed decision batches and track which steps have processed each one."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.folder = workspace.path("passes")
        schema = f"{OUTCOMES_SCHEMA}, account_type STRING, requested_at TIMESTAMP, pass_name STRING"
        self.outcomes = KeyedTable(
            self.spark, workspace.path("outcomes"), schema, key=["request_id"]
        )
        self._opened: dict[str, DecisionBatch | None] = {}
        self._begun: set[tuple[str, str]] = set()

    def commit(self, outcomes: DataFrame, lines: DataFrame) -> None:
        """Commit a batch atomically. A partially written batch is ignored."""
        batch_id = f"{max(map(int, list_child_names(self.spark, self.folder)), default=0) + 1:010d}"
        lines_path = join_path(self.folder, batch_id, "lines")
        lines.write.parquet(lines_path)
        self.outcomes.merge(outcomes.withColumn("pass_name", F.lit(batch_id)))
        self._opened[batch_id] = DecisionBatch(
            outcomes,
            self.spark.read.schema(lines.schema).parquet(lines_path),
            is_replay=False,
        )

    def carry_out(self, step: str, handler: Callable[[DecisionBatch], None]) -> None:
        """Call ``handler``, which must be idempotent, on each batch that ``step`` has not completed, oldest first."""
        newest_first = reversed(list_child_names(self.spark, self.folder))
        pending_ids = itertools.takewhile(
            lambda batch_id: not exists(self.spark, self._mark(batch_id, step)),
            newest_first,
        )
        for batch_id in sorted(pending_ids):
            if batch := self._open(batch_id):
                is_replay = batch.is_replay or (batch_id, step) in self._begun
                self._begun.add((batch_id, step))
                handler(batch._replace(is_replay=is_replay))
            make_folder(self.spark, self._mark(batch_id, step))

    def _mark(self, batch_id: str, step: str) -> str:
        return join_path(self.folder, batch_id, "done", step)

    def _open(self, batch_id: str) -> DecisionBatch | None:
        if batch_id not in self._opened:
            requests = (
                self.outcomes.read()
                .filter(F.col("pass_name") == batch_id)
                .drop("pass_name")
            )
            lines_path = join_path(self.folder, batch_id, "lines")
            self._opened[batch_id] = (
                None
                if requests.isEmpty()
                else DecisionBatch(requests, self.spark.read.parquet(lines_path))
            )
        return self._opened[batch_id]
