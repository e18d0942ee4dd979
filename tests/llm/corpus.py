"""Small synthetic corpora for the tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "before cell claim code copies document draw fingerprint fraction holder identity keep_id kept length n_chars "
    "piece repeat_no root row row_key score shard size slot target total toxic verdict winner"
).split()


def vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(size)
    ]


WORDS = vocabulary(3000)


def prose(words: int, seed: int) -> str:
    """Generate sentences of random words from the synthetic vocabulary."""
    sampled = random.Random(seed).choices(WORDS, k=words)
    return " ".join(
        " ".join(sampled[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


LONG_TEXT = prose(70_000, seed=-1)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, "Same words, twice over.", "b"),
    (4, "Same words, twice over.", "b"),
    (None, "Same words, twice over.", None),
    (None, "Nobody owns this text.", "b"),
    (5, "Ünïcode 한글 😀 and more", "é"),
    (5, "Another text under a shared id", "a"),
    (-(2**63), LONG_TEXT, "a"),
    (2**63 - 1, LONG_TEXT, "b"),
]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from row tuples or plain texts. Plain texts get their index as the ID."""
    full_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, to check that they are not mixed up."""
    names = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("clash").alias(name) for name in names))


def make_partial_duplicates(spark: SparkSession) -> DataFrame:
    """Create rows with the same ID and text that differ only in the source or in an extra column."""
    rows = [
        (None, "two words", source, {"crawl": crawl})
        for source in ("a", "b")
        for crawl in (1, 2)
    ]
    return spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, origin map<string, int>")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
