"""Append-only, snapshot and keyed tables, all stored as plain directories written by Spark.

Files are never overwritten, so a failed write cannot corrupt existing data and every write
can be retried. Each table assumes a single writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from evenkeel.functions import named
from evenkeel.operators.columns import quoted
from evenkeel.operators.ranges import build_range_filter
from evenkeel.operators.reuse import BROADCAST_ROWS, checkpoint
from evenkeel.sources import files
from evenkeel.sources.files import (
    PARQUET,
    FileFormat,
    list_child_names,
    exists,
    join_path,
    empty_dataframe,
)


@dataclass
class _Table:
    """Base table. ``sorted_by`` names a non-null integer or timestamp column, used for data skipping."""

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: FileFormat = PARQUET
    partition_by: str | None = None
    sorted_by: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def _load(
        self, base_path: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = (
            self.file_format.reader(self.spark)
            .schema(schema)
            .option("basePath", base_path)
        )
        return reader.load(list(folders)).selectExpr(*map(quoted, schema.names))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self.file_format.writer(rows, self.partition_by, self.sorted_by)


@dataclass
class AppendTable(_Table):
    """An append-only table with additive schema evolution, used for logs, outboxes and quarantines.

    Rows with the same ``key`` must have the same ``partition_by`` and ``sorted_by`` values.
    """

    key: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the declared columns and any added later. Columns missing from a file are read as null."""
        return self._load(
            self.path, [self.path] if self.exists() else [], self._grown_schema()
        )

    def stream(self) -> DataFrame:
        """Stream the table's rows as they are appended, without the partition column."""
        files.make_folder(self.spark, self.path)
        file_schema = StructType(
            [column for column in self.schema if column.name != self.partition_by]
        )
        reader = self.spark.readStream.format(self.file_format.name).options(
            **self.file_format.options
        )
        return (
            reader.schema(file_schema)
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, adding any new columns to the schema. Existing columns keep their types."""
        existing_names = {name.lower() for name in self._grown_schema().names}
        new_columns = StructType(
            [
                column
                for column in rows.schema
                if column.name.lower() not in existing_names
            ]
        )
        if new_columns.fields:
            empty_dataframe(self.spark, new_columns).write.mode("append").parquet(
                self._columns_folder
            )
        self._writer(self._in_stored_types(rows)).mode("append").save(self.path)

    def append_new(self, rows: DataFrame, check_duplicates: bool = True) -> None:
        """Append rows whose ``key`` (default: all declared columns) is not yet stored, using null-safe equality.

        Set ``check_duplicates`` to False to skip the anti-join when all rows are known to be new.
        """
        if check_duplicates and list_child_names(self.spark, self.path):
            key = self.key or self.schema.names
            rows = self._in_stored_types(rows)
            if self.partition_by is None:
                stored_df = self.read()
            else:
                rows = checkpoint(rows)
                stored_df = self._possible_repeats(rows, key)
            join_condition = " AND ".join(
                f"new.{name} <=> stored.{name}" for name in key
            )
            rows = rows.alias("new").join(
                stored_df.alias("stored"), F.expr(join_condition), "left_anti"
            )
        self.append(rows)

    @property
    def _columns_folder(self) -> str:
        """Sidecar directory that holds an empty Parquet file for each append that added columns."""
        return f"{self.path.rstrip('/')}_columns"

    def _grown_schema(self) -> StructType:
        if not any(
            name.startswith("part-")
            for name in list_child_names(self.spark, self._columns_folder)
        ):
            return self.schema
        return StructType(
            [
                *self.schema,
                *self.spark.read.parquet(self._columns_folder, mergeSchema=True).schema,
            ]
        )

    def _in_stored_types(self, rows: DataFrame) -> DataFrame:
        stored_types = {
            column.name.lower(): column.dataType.simpleString()
            for column in self._grown_schema()
        }
        mismatched = [
            name
            for name, dtype in rows.dtypes
            if stored_types.get(name.lower(), dtype) != dtype
        ]
        return rows.withColumns(
            {
                name: F.col(quoted(name)).cast(stored_types[name.lower()])
                for name in mismatched
            }
        )

    def _possible_repeats(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return candidate duplicates: stored rows in the date partitions and ``sorted_by`` ranges of ``rows``.

        For a small batch, also filter by a broadcast semi-join on the key hash to avoid a large shuffle.
        """
        counts_by_date = dict(rows.groupBy(self.partition_by).count().collect())
        batch_partitions = {f"{self.partition_by}={date}" for date in counts_by_date}
        partitions = [
            name
            for name in list_child_names(self.spark, self.path)
            if name in batch_partitions
        ]
        stored_df = self._load(
            self.path, [join_path(self.path, name) for name in partitions], self.schema
        )
        if partitions and self.sorted_by:
            stored_df = stored_df.filter(build_range_filter(rows, self.sorted_by))
        if sum(counts_by_date.values()) > BROADCAST_ROWS:
            return stored_df
        key_hash = f"xxhash64({', '.join(key)}) AS _digest"
        return stored_df.selectExpr("*", key_hash).join(
            F.broadcast(rows.selectExpr(key_hash)), "_digest", "left_semi"
        )


@dataclass
class _VersionedTable(_Table):
    """A table stored as numbered version directories, each committed by Spark's ``_SUCCESS`` marker.

    A version is a snapshot (``full``), a delta (``changes``), or a compaction of all versions from N on (``from<N>``).
    If ``keep_superseded`` is set, the instance retains that many of its own superseded versions
    for slow readers and deletes the older ones. It never deletes versions written by another run.
    """

    keep_superseded: int | None = None
    _written: list[str] = field(default_factory=list, init=False, repr=False)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, "full")

    def live_folders(self) -> list[str]:
        """Return the version directories that make up the current table, newest first."""
        live, covered_from = [], None
        for name in reversed(self._versions()):
            version, kind = _parse_version(name)
            is_covered = covered_from is not None and version >= covered_from
            if not is_covered and exists(
                self.spark, join_path(self.path, name, "_SUCCESS")
            ):
                live.append(join_path(self.path, name))
                if kind == "full":
                    break
                covered_from = _first_covered_version(name)
        return live

    def superseded_folders(self) -> list[str]:
        """Return the version directories that new readers no longer need, which an operator may delete."""
        live = self.live_folders()
        folders = (join_path(self.path, name) for name in self._versions())
        return [
            folder
            for folder in folders
            if live and folder < live[0] and folder not in live
        ]

    def _versions(self) -> list[str]:
        return [
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith("version=")
        ]

    def _write(self, rows: DataFrame, kind: str) -> None:
        next_version = (
            max((_parse_version(name)[0] for name in self._versions()), default=0) + 1
        )
        folder = join_path(self.path, f"version={next_version:010d}-{kind}")
        writer = self._writer(rows.selectExpr(*self.schema.names))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            folder
        )
        if self.keep_superseded is not None:
            self._written.append(folder)
            if kind != "changes":
                self._expire_own_versions()

    def _expire_own_versions(self) -> None:
        live = self.live_folders()
        superseded = [
            folder for folder in reversed(self._written) if folder not in live
        ]
        for folder in superseded[self.keep_superseded :]:
            files.remove_folder(self.spark, folder)
            self._written.remove(folder)


@dataclass
class SnapshotTable(_VersionedTable):
    """A table that is fully replaced on each write."""

    def read(self) -> DataFrame:
        folders = self.live_folders()
        return self._load(folders[0] if folders else self.path, folders, self.schema)


@dataclass
class KeyedTable(_VersionedTable):
    """A merge-on-read table that supports upserts and deletes by ``key``.

    For each key, readers see the rows that rank highest by the ``newest`` expressions, with ties going
    to the latest merge. A key may have several rows, such as an account's plan lines, which are
    replaced together. A row that matches ``deleted`` is a tombstone: it hides itself and earlier rows.

    A merge writes only the incoming rows. Once there are more than ``compact_after`` live versions,
    size-tiered compaction combines the newest ones with each older one that does not exceed their
    cumulative size. A row is therefore rewritten roughly once each time the table doubles in size.
    """

    key: Sequence[str] = ()
    newest: Sequence[str] = ()
    deleted: str = "false"
    compact_after: int = 16

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must contain only one revision of each key."""
        self._write(rows, "changes")
        live = self.live_folders()
        if len(live) > self.compact_after:
            self._compact(live)

    def read(self) -> DataFrame:
        return self._without_deleted(self._winners(self.live_folders()))

    def read_matching(self, wanted: DataFrame, column: str) -> DataFrame:
        """Read rows whose key ``column`` value appears in ``wanted``, using a range filter to skip files."""
        return (
            self.read()
            .filter(build_range_filter(wanted, column))
            .join(wanted, column, "left_semi")
        )

    def _compact(self, live: list[str]) -> None:
        sizes = [files.size_in_bytes(self.spark, folder) for folder in live]
        num_to_compact = next(
            (i for i in range(2, len(live)) if sizes[i] > sum(sizes[:i])), len(live)
        )
        latest_df = self._winners(live[:num_to_compact])
        if num_to_compact < len(live):
            self._write(
                latest_df,
                f"from{_first_covered_version(live[num_to_compact - 1]):010d}",
            )
        else:
            # Tombstones are only needed if an older revision can still arrive after the delete.
            self.replace(latest_df if self.newest else self._without_deleted(latest_df))

    def _without_deleted(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"({self.deleted}) IS NOT TRUE")

    def _winners(self, folders: list[str]) -> DataFrame:
        versioned_schema = StructType(
            [*self.schema, StructField("version", StringType())]
        )
        rows = self._load(self.path, folders, versioned_schema)
        if len(folders) > 1:
            order_by = ", ".join(f"{expr} DESC" for expr in [*self.newest, "version"])
            rank_expr = (
                f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {order_by})"
            )
            rows = rows.select("*", *named(_rank=rank_expr)).filter("_rank = 1")
        return rows.drop("version", "_rank")


def _parse_version(folder: str) -> tuple[int, str]:
    version, kind = folder.rpartition("version=")[2].split("-")
    return int(version), kind


def _first_covered_version(folder: str) -> int:
    version, kind = _parse_version(folder)
    return int(kind.removeprefix("from")) if kind.startswith("from") else version
