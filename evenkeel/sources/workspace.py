"""The working directory where a job stores its tables, outboxes and quarantined rows."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.session import get_shared_dir
from evenkeel.sources.compaction import CompactingTable
from evenkeel.sources.files import JSON, join_path
from evenkeel.sources.schemas import LOG_SCHEMA
from evenkeel.sources.tables import AppendTable, SnapshotTable


class Workspace:
    """A job's working directory. Reusing the same ``folder`` resumes the job.

    If ``folder`` is omitted, the job starts from scratch in a new directory under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or join_path(
            get_shared_dir(spark), f"evenkeel-{uuid.uuid4().hex}"
        )

    def path(self, *parts: str) -> str:
        return join_path(self.folder, *parts)

    def log_table(self) -> CompactingTable:
        """Return the rebalancing job's trade log table in this workspace."""
        key = ["request_id", "entry_no"]
        return CompactingTable(
            self.spark,
            self.path("trade_log"),
            LOG_SCHEMA,
            partition_by="reg_date",
            key=key,
        )

    def quarantine(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Quarantine ``df`` for operator review. Reruns skip any row or ``key`` that is already stored."""
        path = self.path("quarantine", name)
        AppendTable(self.spark, path, df.schema, key=key).append_new(df)

    def outbox(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> AppendTable:
        """Return a JSON outbox table, partitioned by ``run_date`` so deduplication scans only the relevant dates."""
        return AppendTable(
            self.spark,
            self.path("outbox", name),
            schema,
            JSON,
            partition_by="run_date",
            key=key,
        )

    def post(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append rows with a new ``key`` to a JSON outbox and return the outbox's full contents."""
        outbox = self.outbox(name, df.schema, key)
        outbox.append_new(df)
        return outbox.read().drop("run_date")

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the contents of table ``name`` with ``df`` and read it back."""
        table = SnapshotTable(
            self.spark, self.path(name), df.schema, partition_by=partition_by
        )
        table.replace(df)
        return table.read()
