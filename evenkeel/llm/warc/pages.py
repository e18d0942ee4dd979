"""Read and write pages as WARC records, deduplicating large payloads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.documents import null_to_empty
from evenkeel.llm.warc.source import read_records, register
from evenkeel.operators.reuse import broadcast_if_small

PAGE_ID_HEADER = "Page-ID"
# Values defined by the WARC standard.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Append one record per row of ``pages`` (``page_id``, ``url``, ``html``) to the archives in ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the
    ``response``, and the others are ``revisit`` records that refer to it. ``date`` is every record's capture time.

    Null HTML is written as an empty payload. A null url or id omits that header, and null ids sort
    first. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces an empty directory.
    """
    payload = null_to_empty("html").cast("binary")
    # Deduplicate on SHA-256, because SHA-1, the conventional WARC digest, has known collisions.
    payloads = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    extra_headers = {
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    records = payloads.join(broadcast_if_small(originals), "content", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(date).alias("date"),
        F.make_valid_utf8("url").alias("target_uri"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.lit(_HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
        F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ).alias("headers"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    register(pages.sparkSession)
    records.write.format("warc").mode("append").save(output_dir)


def read_pages(
    spark: SparkSession,
    input_dir: str,
    transform_payload: Callable[[Column], Column] = lambda payload: payload,
) -> DataFrame:
    """Read each page's ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id) and full ``payload``.

    A revisit resolves to the payload of its response, or null if that response is not in ``input_dir``.
    ``transform_payload`` is applied before any shuffle, so it can reduce payloads to what the caller needs.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long")
    is_revisit = F.col("record_type") == "revisit"
    captures = read_records(
        spark, input_dir, "record_type IN ('response', 'revisit')", payloads=False
    ).select(
        page_id.alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        F.when(is_revisit, F.col("refers_to"))
        .otherwise(F.col("record_id"))
        .alias("record_id"),
    )
    responses = (
        read_records(spark, input_dir, "record_type = 'response'")
        .select(
            "record_id",
            page_id.alias("original"),
            transform_payload(F.col("payload")).alias("payload"),
        )
        .dropDuplicates(["record_id", "original"])
    )
    return captures.join(responses, "record_id", "left").select(
        "page_id",
        "url",
        "record_type",
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        "payload",
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic name-based UUID, so that task retries and revisits derive the same response id."""
    hex_digest = F.md5(F.concat_ws(":", "content", page_id_col))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
