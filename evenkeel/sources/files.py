"""Path and file format utilities for any Hadoop-compatible file system."""

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed to round-trip data through it."""

    name: str
    options: dict[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.options)

    def writer(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        sorted_by: str | None = None,
    ) -> DataFrameWriter:
        """Return a writer. Partitioned writes are rebalanced to coalesce small partitions and split large ones."""
        if partition_by:
            rows = rows.hint("rebalance", partition_by)
        if sorted_by:
            rows = rows.sortWithinPartitions(*filter(None, (partition_by, sorted_by)))
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        return writer.format(self.name).options(**self.options)


PARQUET = FileFormat("parquet")
JSON = FileFormat("json", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
# CSV options that preserve values exactly, including spaces, quotes, line feeds and carriage returns.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories the caller created in the current run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete a file. Use only for files the caller created in the current run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, False)


def move_file(spark: SparkSession, path: str, target: str) -> None:
    """Move a fully written file to ``target`` on the same file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def has_few_splits(
    spark: SparkSession, path: str, pieces: int, piece_bytes: int
) -> bool:
    """Return whether the files at ``path`` yield fewer than ``pieces`` splits at a split size of ``piece_bytes``."""
    fs, hadoop_path = _resolve_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while pieces > 0 and files.hasNext():
        pieces -= math.ceil(files.next().getLen() / piece_bytes)
    return pieces > 0


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter("false")
