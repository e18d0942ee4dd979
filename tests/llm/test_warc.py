"""Tests for the WARC data source on hand-written archives and for page round trips. All records are synthetic."""

import gzip
import io
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from evenkeel.llm.warc.pages import read_pages, write_pages
from evenkeel.llm.warc.records import encode_record, encode_gzip_member, scan_records
from evenkeel.llm.warc.source import (
    HEADER_SCHEMA,
    SCHEMA,
    WarcReader,
    WarcWriter,
    read_records,
)
from tests.compare import get_physical_plan, collect_sorted
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# The response payload itself looks like the start of a WARC record.
RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: folded\r\n  line\r\nx-note: again\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.1\r\nwarc-type: response\r\nWARC-Target-URI: https://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 35\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\nWARC-Type: request\nWARC-Target-URI: http://b.example/\nContent-Length: 0\n\n\n\n",
]
ARCHIVES = {
    "plain.warc": b"".join(RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "sized.warc.gz": b"".join(encode_gzip_member(record, 6) for record in RECORDS),
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    for name, content in {
        **ARCHIVES,
        "empty.warc": b"",
        "notes.txt": b"no archive",
    }.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


def read_without_spark(path, schema=SCHEMA, filters=()) -> list[dict]:
    reader = WarcReader(str(path), StructType.fromDDL(schema), partition_bytes=1)
    assert reader.pushFilters(list(filters)) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("name", ARCHIVES)
def test_all_compression_layouts_yield_same_records(name):
    assert [
        (record.headers.get("x-note"), record.read())
        for record in scan_records(io.BytesIO(ARCHIVES[name]))
    ] == [
        ("folded line, again", (None, b"hi")),
        (None, (b"HTTP/1.1 200 OK", b"\r\n\r\nWARC/1.0\r\n\r\n")),
        (None, (None, b"")),
    ]
    unread_records = scan_records(io.BytesIO(ARCHIVES[name]))
    assert [record.headers["warc-type"] for record in unread_records] == [
        "warcinfo",
        "response",
        "request",
    ]


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(ARCHIVES["sized.warc.gz"]) == ARCHIVES["plain.warc"]


def test_header_predicate_pushdown_matches_spark_semantics(spark, folder):
    for condition, expected_types in {
        "record_type IN ('request', 'warcinfo') AND content_length > 0": ["warcinfo"],
        "target_uri NOT LIKE 'https:%'": ["request"],
        "NOT target_uri <=> 'http://b.example/' AND content_type IS NULL": ["warcinfo"],
    }.items():
        filtered_df = read_records(spark, folder, condition)
        assert re.findall(r"Filter \((.*)\)", get_physical_plan(filtered_df)) == [
            "SPARK_PARTITION_ID() >= 0"
        ]
        assert [
            row.record_type for row in filtered_df.collect()
        ] == expected_types * len(ARCHIVES)
    partial_pushdown_df = read_records(
        spark, folder, "record_type != 'response' AND length(payload) > 0"
    )
    assert collect_sorted(partial_pushdown_df, "record_type") == [("warcinfo",)] * len(
        ARCHIVES
    )


def test_filters_do_not_leak_between_queries(spark, folder):
    for records_df in (
        read_records(spark, folder, "content_length >= 0"),
        spark.read.format("warc").load(folder),
    ):
        requests_df, warcinfo_df = (
            records_df.filter(f"record_type = '{record_type}'")
            for record_type in ("request", "warcinfo")
        )
        assert (
            collect_sorted(requests_df.union(warcinfo_df), "record_type")
            == [("request",)] * 4 + [("warcinfo",)] * 4
        )
        assert len(records_df.collect()) == 12


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # Corrupt the end of the first gzip member, so the read fails only if that member is fully decompressed.
    corrupt_member = bytearray(
        encode_gzip_member(
            encode_record(
                {"WARC-Type": "resource"}, random.Random(1).randbytes(200_000)
            ),
            1,
        )
    )
    corrupt_member[1000:] = bytes(len(corrupt_member) - 1000)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + ARCHIVES["sized.warc.gz"])
    assert (
        len(
            read_without_spark(
                tmp_path, filters=[api.Not(api.EqualTo(("record_type",), "resource"))]
            )
        )
        == 3
    )
    assert len(read_without_spark(tmp_path, HEADER_SCHEMA)) == 4
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_without_spark(tmp_path)


@pytest.mark.parametrize("name", ARCHIVES)
def test_truncated_archive_raises(spark, tmp_path, name):
    (tmp_path / name).write_bytes(ARCHIVES[name][:-20])
    with pytest.raises(ValueError, match="is damaged"):
        read_without_spark(tmp_path, HEADER_SCHEMA)


def test_small_files_share_partitions(folder):
    def count_files_per_partition(partition_bytes):
        return [
            len(partition.paths)
            for partition in WarcReader(
                folder, StructType(), partition_bytes
            ).partitions()
        ]

    assert (
        count_files_per_partition(2 << 20) == [2, 2, 1]
        and count_files_per_partition(1) == [1] * 5
    )


def test_only_committed_attempts_are_read_and_full_files_roll_over(spark, tmp_path):
    record_ids = [f"<urn:x:{n}>" for n in range(5)]
    rows = [
        {
            "record_type": "resource",
            "record_id": record_id,
            "date": "2025",
            "payload": b"x" * 100,
        }
        for record_id in record_ids
    ]
    writer = WarcWriter(str(tmp_path), gzip_level=None, file_bytes=300)
    uncommitted_attempt, retry_attempt = (
        writer.write(iter([pa.RecordBatch.from_pylist(rows)])) for _ in range(2)
    )
    assert read_without_spark(tmp_path) == []
    writer.commit([retry_attempt])
    assert (
        len(uncommitted_attempt.paths) == 3
        and sorted(row["record_id"] for row in read_without_spark(tmp_path))
        == record_ids
    )


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path
):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    rows = [
        (1, None, None),
        (2, "a\r\nWARC-Type: x", ""),
        (3, "u", below_threshold),
        (4, "u", below_threshold),
        (None, "u", at_threshold),
    ]
    rows += [
        (5, "u", at_threshold),
        (6, "u", at_threshold),
        (6, "u", at_threshold),
        (7, "ü", LONG_TEXT),
    ]
    write_pages(
        with_conflicting_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr("*", "1 AS payload")
        ),
        str(tmp_path),
    )
    pages_df = read_pages(spark, str(tmp_path), lambda payload: payload.cast("string"))
    assert collect_sorted(pages_df) == [
        (None, "u", "revisit", 6, at_threshold),
        (1, None, "response", None, ""),
        (2, "a%0D%0AWARC-Type: x", "response", None, ""),
        (3, "u", "response", None, below_threshold),
        (4, "u", "response", None, below_threshold),
        (5, "u", "revisit", 6, at_threshold),
        *[(6, "u", "response", None, at_threshold)] * 2,
        (7, "ü", "response", None, LONG_TEXT),
    ]
    stored_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(tmp_path).iterdir()
    )
    assert stored_bytes.count(at_threshold.encode()) == 2


def test_handles_empty_input(spark, tmp_path):
    write_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new folder"))
    assert read_pages(spark, str(tmp_path / "new folder")).collect() == []
