"""Stream deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from evenkeel.functions import named
from evenkeel.functions.clock import kst_date
from evenkeel.sources.landing import Landing
from evenkeel.sources.tables import AppendTable
from evenkeel.sources.workspace import Workspace
from evenkeel.streaming.job import StreamJob, foreach_changed_batch


class StreamDeduplicator(StreamJob):
    """Deduplicates the ``rows`` stream into a table that a downstream query can read.

    ``dropDuplicates`` would keep every ID in state indefinitely and send all duplicates of a row
    to one task. Here duplicates are combined before the shuffle. Because they share the same event
    time (column ``at``), each batch is only compared with stored rows in nearby time ranges.
    """

    def __init__(
        self,
        landing: Landing,
        workspace: Workspace,
        name: str,
        rows: DataFrame,
        id_col: str,
        at: str,
    ):
        super().__init__(landing, workspace)
        self.name = name
        self.rows = rows.select("*", *named(day=kst_date(at)))
        self.table = AppendTable(
            workspace.spark,
            workspace.path(name),
            self.rows.schema,
            partition_by="day",
            sorted_by=at,
            key=[id_col],
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {self.name: foreach_changed_batch(self.rows, self._store)}

    def _store(self, batch: DataFrame) -> None:
        self.table.append_new(batch.distinct())

    def read(self) -> DataFrame:
        return self.table.read()
