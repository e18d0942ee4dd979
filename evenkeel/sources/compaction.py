"""Small-file compaction for append-only tables, safe under concurrent reads and appends.

Merged files are written to a staging directory and then moved into their partitions, where readers initially
ignore them. Committing a new version of a small manifest then makes them live and hides the files they replace.
If a compaction is interrupted, readers therefore see each partition either unchanged or fully compacted.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row
from pyspark.sql import functions as F

from evenkeel.functions import named
from evenkeel.operators.columns import quoted
from evenkeel.session import default_setting
from evenkeel.sources import files
from evenkeel.sources.files import list_child_names, join_path, empty_dataframe
from evenkeel.sources.tables import AppendTable, SnapshotTable

# Include the partition directory, since a task uses the same file name in every partition it writes to.
_RELATIVE_PATH_SQL = "substring_index(_metadata.file_path, '/', -2)"
_MERGED_PREFIX = "merged-"
_FLOAT_TYPES = ("float", "double")

FilesByDay = dict[date, list[Row]]


@dataclass
class CompactingTable(AppendTable):
    """A date-partitioned ``AppendTable`` whose past partitions can be compacted and deduplicated.

    Supports one compaction at a time, concurrently with one appending job. Only file metadata is collected
    to the driver. ``stream`` redelivers the rows of merged files, and a plain Parquet reader sees them twice
    until the ``superseded_files`` are deleted.

    Regardless of table size, each task deduplicates about ``task_rows`` distinct rows or sorts one merged file.
    """

    file_bytes: int = 128 << 20
    task_rows: int = 200_000
    # Writer ID included in the name of every file this instance writes, identifying the files it may delete.
    _mark: str = field(default_factory=lambda: uuid.uuid4().hex, init=False, repr=False)

    def read(self) -> DataFrame:
        """Read the live files. Other files are pruned without being opened."""
        if not self._record.exists():
            return super().read()
        is_live = _is_live_file_sql(self._verdicts())
        return super().read().filter(is_live)

    def sizes(self) -> DataFrame:
        """Return the number of ``rows`` and ``files`` visible to readers in each partition."""
        if not self._has_partitions():
            return empty_dataframe(
                self.spark, f"{self.partition_by} DATE, rows BIGINT, files BIGINT"
            )
        rows_per_file = (
            self.read()
            .groupBy(self.partition_by, *named(name=_RELATIVE_PATH_SQL))
            .count()
        )
        return rows_per_file.groupBy(self.partition_by).agg(
            *named(rows="sum(count)", files="count(*)")
        )

    def superseded_files(self) -> DataFrame:
        """Return the ``path`` of each file that new readers do not need. Do not call during a compaction."""
        if not self._has_partitions():
            return empty_dataframe(self.spark, "path STRING")
        return self._listing(self._verdicts()).filter("NOT is_live").select("path")

    def compact(self, is_closed: Column, order: Sequence[str] = ()) -> None:
        """Rewrite the partitions that match ``is_closed`` and have duplicates or too many files, sorted by ``order``.

        A partition that has already been checked is not read again until it gains a file. Replaced files
        are deleted if this instance wrote them; files from other runs are only hidden from readers.
        """
        if not self._has_partitions():
            return
        manifest = self._verdicts()
        all_files = self._listing(manifest).withColumn("is_closed", is_closed).collect()
        closed: FilesByDay = defaultdict(list)
        for file in all_files:
            if file.is_live and file.is_closed:
                closed[file[self.partition_by]].append(file)
        changed = {
            day: day_files
            for day, day_files in closed.items()
            if any(file.name not in manifest for file in day_files)
        }
        if not changed:
            return

        # A task may buffer its whole split for the shuffle, and rows expand to about 20x their on-disk size.
        with default_setting(self.spark, "spark.sql.files.maxPartitionBytes", "16m"):
            to_compact = self._untidy(changed)
            merged_names = self._merge(to_compact, order) if to_compact else []
        manifest = {
            file.name: manifest[file.name]
            for file in all_files
            if file.name in manifest
        }
        manifest |= dict.fromkeys(
            [*_file_names(changed), *merged_names], True
        ) | dict.fromkeys(_file_names(to_compact), False)
        self._record.replace(
            self.spark.createDataFrame(
                list(manifest.items()), self._record.schema
            ).coalesce(1)
        )
        for name in _file_names(to_compact):
            if self._mark in name:
                files.remove_file(self.spark, join_path(self.path, name))

    @property
    def _record(self) -> SnapshotTable:
        """The manifest, stored next to the table: each file checked or written by a compaction and whether it is live."""
        return SnapshotTable(
            self.spark,
            f"{self.path.rstrip('/')}_compactions",
            "name STRING, is_live BOOLEAN",
        )

    def _verdicts(self) -> dict[str, bool]:
        return dict(self._record.read().collect())

    def _has_partitions(self) -> bool:
        return any(
            name.startswith(f"{self.partition_by}=")
            for name in list_child_names(self.spark, self.path)
        )

    def _listing(self, manifest: dict[str, bool]) -> DataFrame:
        files_df = self.spark.read.load(self.path, "binaryFile")
        day = F.col(self.partition_by).cast("date")
        return files_df.select(
            day,
            "path",
            "length",
            *named(name=_RELATIVE_PATH_SQL, is_live=_is_live_file_sql(manifest)),
        )

    def _rows_of(self, files_by_day: FilesByDay) -> DataFrame:
        """Read only the given files, ignoring any appended since they were listed."""
        return super().read().filter(_file_in_sql(_file_names(files_by_day)))

    def _shares_of(self, files_by_day: FilesByDay) -> DataFrame:
        """Read the given files, repartitioned by the hash bucket ``_share`` so that duplicates land in the same task.

        Aggregating directly after the scan would hold all rows of a split in memory, regardless of their number.
        Grouping the result by columns that include ``_share`` requires no additional shuffle.
        """
        df = self._rows_of(files_by_day)
        num_buckets = max(
            math.ceil(df.count() / self.task_rows),
            self.spark.sparkContext.defaultParallelism,
        )
        hashable_columns = [
            quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        bucket_id = F.pmod(F.xxhash64(*hashable_columns), F.lit(num_buckets)).cast(
            "int"
        )
        return df.withColumn("_share", bucket_id).repartitionById(num_buckets, "_share")

    def _files_needed(self, day_files: list[Row]) -> int:
        return math.ceil(sum(file.length for file in day_files) / self.file_bytes)

    def _untidy(self, files_by_day: FilesByDay) -> FilesByDay:
        """Return the partitions that have duplicate rows or more files than their size requires."""
        within_limit = {
            day: day_files
            for day, day_files in files_by_day.items()
            if len(day_files) <= self._files_needed(day_files)
        }
        days_to_skip = set(within_limit)
        if within_limit:
            df = self._shares_of(within_limit)
            duplicates = (
                df.groupBy(*map(quoted, df.columns))
                .agg(*named(_copies="count(*)"))
                .filter("_copies > 1")
            )
            days_to_skip -= {
                day
                for (day,) in duplicates.select(self.partition_by).distinct().collect()
            }
        return {
            day: day_files
            for day, day_files in files_by_day.items()
            if day not in days_to_skip
        }

    def _merge(self, files_by_day: FilesByDay, order: Sequence[str]) -> list[str]:
        """Write the deduplicated rows to their partitions as uncommitted files and return the file names."""
        df = _distinct_preserving_signed_zero(self._shares_of(files_by_day)).drop(
            "_share"
        )
        file_counts = [
            self._files_needed(day_files) for day_files in files_by_day.values()
        ]
        # Hash the entire row so that a skewed key cannot produce an oversized file.
        bucket_id = F.pmod(
            F.xxhash64(F.struct("*").cast("string")),
            self._by_day(files_by_day, file_counts),
        )
        file_index = (
            self._by_day(files_by_day, accumulate(file_counts, initial=0)) + bucket_id
        ).cast("int")
        repartitioned_df = df.withColumn("_file", file_index).repartitionById(
            sum(file_counts), "_file"
        )
        sorted_df = repartitioned_df.drop("_file").sortWithinPartitions(
            self.partition_by, *order
        )

        staging_dir = join_path(self._record.path, f"merging-{uuid.uuid4().hex}")
        self._marked(self.file_format.writer(sorted_df)).partitionBy(
            self.partition_by
        ).save(staging_dir)
        merged_names = []
        for partition_dir in (f"{self.partition_by}={day}" for day in files_by_day):
            for name in list_child_names(
                self.spark, join_path(staging_dir, partition_dir)
            ):
                merged_names.append(join_path(partition_dir, _MERGED_PREFIX + name))
                files.move_file(
                    self.spark,
                    join_path(staging_dir, partition_dir, name),
                    join_path(self.path, merged_names[-1]),
                )
        files.remove_folder(self.spark, staging_dir)
        return merged_names

    def _by_day(self, days: Iterable[date], values: Iterable[int]) -> Column:
        """Return a column that maps each row's partition date in ``days`` to the corresponding item of ``values``."""
        map_entries = ", ".join(
            f"DATE '{day}', {value}" for day, value in zip(days, values)
        )
        return F.expr(f"map({map_entries})[{self.partition_by}]")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._marked(super()._writer(rows))

    def _marked(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.option("mapreduce.output.basename", f"part-{self._mark}")


def _file_names(files_by_day: FilesByDay) -> list[str]:
    return [file.name for day_files in files_by_day.values() for file in day_files]


def _file_in_sql(names: Iterable[str]) -> str:
    quoted_names = ", ".join(map(repr, names))
    return f"{_RELATIVE_PATH_SQL} IN ({quoted_names})" if quoted_names else "false"


def _is_live_file_sql(manifest: dict[str, bool]) -> str:
    """Build a predicate for live files: merged files once committed, and appended files until superseded."""
    is_committed = _file_in_sql(name for name, is_live in manifest.items() if is_live)
    is_superseded = _file_in_sql(
        name for name, is_live in manifest.items() if not is_live
    )
    return f"IF(contains({_RELATIVE_PATH_SQL}, '/{_MERGED_PREFIX}'), {is_committed}, NOT ({is_superseded}))"


def _distinct_preserving_signed_zero(df: DataFrame) -> DataFrame:
    """Deduplicate rows while preserving -0.0, which plain ``distinct`` would normalize to 0.0."""
    keyed_df = df.withColumn(
        "_floats",
        F.struct(*(quoted(name) for name, dtype in df.dtypes if dtype in _FLOAT_TYPES)),
    )
    return keyed_df.dropDuplicates(
        [name for name, dtype in keyed_df.dtypes if dtype not in _FLOAT_TYPES]
    ).drop("_floats")
