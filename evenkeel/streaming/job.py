"""Base class and helpers for starting, draining and resuming streaming queries."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenkeel.sources.landing import Landing
from evenkeel.sources.tables import KeyedTable
from evenkeel.sources.workspace import Workspace

_LOG = logging.getLogger(__name__)
# How many of its own superseded table versions a running job retains for slow readers.
SUPERSEDED_VERSIONS_TO_RETAIN = 32


class StreamJob(ABC):
    """A set of streaming queries whose checkpoints and output tables are stored in the workspace.

    ``fed_by`` is an upstream job whose table this job reads. It runs whenever this job does.
    """

    def __init__(
        self, landing: Landing, workspace: Workspace, fed_by: "StreamJob | None" = None
    ):
        self.landing = landing
        self.workspace = workspace
        self.fed_by = fed_by

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint directory name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def prepare(self) -> None:
        """Run setup each time the job starts. Does nothing by default."""

    def start(self, trigger_interval: str) -> list[StreamingQuery]:
        """Start or resume the job with a processing-time trigger, such as ``"1 minute"``."""
        upstream_queries = self.fed_by.start(trigger_interval) if self.fed_by else []
        return upstream_queries + self._start(processingTime=trigger_interval)

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run, then stop and return the result."""
        if self.fed_by:
            self.fed_by.catch_up()
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _start(self, **trigger: str | bool) -> list[StreamingQuery]:
        self.prepare()
        return [
            writer.option(
                "checkpointLocation", self.workspace.path("checkpoints", name)
            )
            .trigger(**trigger)
            .start()
            for name, writer in self.writers().items()
        ]

    def keyed_table(self, name: str, schema: str, **options) -> KeyedTable:
        path = self.workspace.path(name)
        return KeyedTable(
            self.workspace.spark,
            path,
            schema,
            keep_superseded=SUPERSEDED_VERSIONS_TO_RETAIN,
            **options
        )

    def quarantine_writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that quarantines ``df`` using Spark's exactly-once file sink."""
        return df.writeStream.format("parquet").option(
            "path", self.workspace.path("quarantine", name)
        )


def foreach_changed_batch(
    df: DataFrame, handle: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return an update-mode writer that passes each micro-batch's new or changed rows to ``handle``."""
    return df.writeStream.outputMode("update").foreachBatch(
        partial(handle_batch, handle)
    )


def handle_batch(
    handle: Callable[[DataFrame], None], batch: DataFrame, batch_id: int
) -> None:
    """Run a sink on one micro-batch. Sinks are idempotent, so they do not need the batch ID."""
    _LOG.info("%s: batch %d", handle.__qualname__, batch_id)
    handle(batch)
