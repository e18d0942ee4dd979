"""The ``warc`` data source.

    read_records(spark, path, where="record_type = 'response' AND target_uri LIKE 'https:%'")

The reader bin-packs whole files into partitions. Filters on header columns are pushed down and evaluated
before a record's block is read, so filtered-out payloads are neither decompressed nor copied. A schema
without ``payload`` and ``http_head`` skips every block. A corrupt archive raises an error naming the file.

The path is a file or directory on any file system PyArrow supports. Read options: ``partitionBytes`` and
``pushFilters``. Write options: ``compression`` (``gzip`` or ``none``), ``level`` and ``fileBytes``.

Spark 4.1 caches the filters last pushed to a Python source on the loaded DataFrame and applies them to every other
query on it. ``pushFilters`` is therefore only safe for a DataFrame loaded for one filter, as in ``read_records``.
"""

import io
import itertools
import operator
import os
import uuid
import weakref
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.llm.warc.records import encode_record, encode_gzip_member, scan_records

# String columns that each map to a single WARC header.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in COLUMN_TO_HEADER),
        "content_length long",
        "headers map<string, string>",
        "file string",
    ]
)
SCHEMA = f"{HEADER_SCHEMA}, http_head binary, payload binary"

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_NULL_SAFE_FILTERS = (api.IsNull, api.IsNotNull, api.EqualNullSafe)
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_OPEN_COST_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_REGISTERED_SESSIONS: weakref.WeakSet[SparkSession] = weakref.WeakSet()


def register(spark: SparkSession) -> None:
    """Register the data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if spark not in _REGISTERED_SESSIONS:
        spark.dataSource.register(WarcDataSource)
        _REGISTERED_SESSIONS.add(spark)


def read_records(
    spark: SparkSession, path: str, where: Column | str = "true", payloads: bool = True
) -> DataFrame:
    """Read the records matching ``where``, with filter pushdown. The result is safe to reuse across queries."""
    register(spark)
    records = spark.read.load(
        path, "warc", SCHEMA if payloads else HEADER_SCHEMA, pushFilters=True
    ).where(where)
    # Pushdown barrier: this predicate is always true, but Spark cannot prove it and pushes no later filter past it.
    return records.where(F.spark_partition_id() >= 0)


class WarcDataSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        pushdown_enabled = self.options.get("pushFilters", "false").lower() == "true"
        partition_bytes = int(self.options.get("partitionBytes", 16 << 20))
        return WarcReader(
            self.options["path"], schema, partition_bytes, pushdown_enabled
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "archives are written in mode 'append', with compression 'gzip' or 'none'"
            )
        level = int(self.options.get("level", 1)) if compression == "gzip" else None
        return WarcWriter(
            self.options["path"], level, int(self.options.get("fileBytes", 1 << 30))
        )


@dataclass
class FileGroup(api.InputPartition, api.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        pushdown_enabled: bool = True,
    ):
        self.file_system, self.path = _resolve_path(path)
        self.schema = to_arrow_schema(schema)
        self.partition_bytes = partition_bytes
        self.takes_filters = pushdown_enabled
        self.filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.filters = [
            condition
            for condition in filters
            if self.takes_filters and _is_header_filter(condition)
        ]
        return [condition for condition in filters if condition not in self.filters]

    def partitions(self) -> list[FileGroup]:
        root_info = self.file_system.get_file_info(self.path)
        if root_info.type == FileType.File:
            return [FileGroup([root_info.path])]
        entries = self.file_system.get_file_info(
            FileSelector(self.path, recursive=True)
        )
        archives = [
            file for file in entries if file.is_file and file.path.endswith(_SUFFIXES)
        ]
        partitions, remaining_bytes = [], 0
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if file.size >= remaining_bytes:
                partitions.append(FileGroup([]))
                remaining_bytes = self.partition_bytes
            partitions[-1].paths.append(file.path)
            remaining_bytes -= file.size + _OPEN_COST_BYTES
        return partitions or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in itertools.chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        fields = [(name, header.lower()) for name, header in COLUMN_TO_HEADER.items()]
        try:
            with io.BufferedReader(
                self.file_system.open_input_file(path), 1 << 18
            ) as file:
                for record in scan_records(file):
                    row = {name: record.headers.get(header) for name, header in fields}
                    row.update(
                        content_length=record.unread, headers=record.headers, file=path
                    )
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        if needs_block:
                            row["http_head"], row["payload"] = record.read()
                        yield row
        except (ValueError, EOFError, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with any of the reader's columns; ``record_type``, ``record_id`` and ``date`` are required.

    Each task attempt writes to uniquely named temporary files that readers ignore, and only files from
    committed attempts are renamed. Losing an executor therefore cannot duplicate or truncate a record.
    """

    _PENDING = ".pending"

    def __init__(self, path: str, gzip_level: int | None, file_bytes: int):
        self.file_system, self.folder = _resolve_path(path)
        self.gzip_level = gzip_level
        self.file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        self.file_system.create_dir(self.folder)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        suffix = ".warc" if self.gzip_level is None else ".warc.gz"
        paths = []
        for first_record in records:
            paths.append(
                f"{self.folder}/part-{uuid.uuid4().hex}{suffix}{self._PENDING}"
            )
            with self.file_system.open_output_stream(
                paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return FileGroup(paths)

    def commit(self, messages: list[FileGroup]) -> None:
        self.file_system.create_dir(self.folder)
        for path in (path for message in messages for path in message.paths):
            self.file_system.move(path, path.removesuffix(self._PENDING))

    def abort(self, messages: list[FileGroup | None]) -> None:
        for path in (path for message in messages if message for path in message.paths):
            self.file_system.delete_file(path)

    def _encode(self, row: dict) -> bytes:
        if not (row.get("record_type") and row.get("record_id") and row.get("date")):
            raise ValueError("every record needs record_type, record_id and date")
        column_headers = {
            header: row[name]
            for name, header in COLUMN_TO_HEADER.items()
            if name in row
        }
        reserved_names = {"content-length", *map(str.lower, column_headers)}
        extra_headers = {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        http_head = row["http_head"] + b"\r\n\r\n" if row.get("http_head") else b""
        record = encode_record(
            column_headers | extra_headers, http_head + (row.get("payload") or b"")
        )
        return (
            record
            if self.gzip_level is None
            else encode_gzip_member(record, self.gzip_level)
        )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in _COMPARISONS or isinstance(
        condition, _NULL_SAFE_FILTERS
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in (*COLUMN_TO_HEADER, "content_length")
    )


def _evaluate_filter(condition: api.Filter, row: dict) -> bool | None:
    """Evaluate the filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_SAFE_FILTERS):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
