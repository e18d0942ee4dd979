"""Queries that run the corpus operators with production settings on full tables in a data directory.

Where a result can be expressed in SQL, a DuckDB reference query, not tuned for scale, is defined alongside.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.documents import null_to_empty, read_table
from evenkeel.llm.exact_dedup import group_exact_duplicates
from evenkeel.llm.html_extraction import extract_pages, fit_content_weights
from evenkeel.llm.mixing import plan_mix, build_cyclic_weights, sampled_word_count
from evenkeel.llm.packing import chunk_documents, pack_chunks
from evenkeel.llm.quality import fit_quality, score_quality
from evenkeel.llm.sharding import assign_shards
from evenkeel.llm.simhash import group_near_duplicates
from evenkeel.llm.toxicity import fit_toxicity, score_toxicity

DEDUP_KEEP_POLICY = "largest"
NEAR_DUPLICATE_PARAMS = {"shingle_words": 4, "max_distance": 4}
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PARAMS = {"budget_share": 1.5, "max_repeats": 2}
NUM_SHARDS = 24
NUM_FOLDS = 5
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as kept."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), DEDUP_KEEP_POLICY
    ).drop("row_key")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), **NEAR_DUPLICATE_PARAMS
    ).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing sources at their target weights."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count().alias("taken"),
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_pages(pages, fit_content_weights(pages))


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with balanced row counts, stratified by source."""
    text_bytes = null_to_empty("text").cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passage count, holding out one fold of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("passage_count"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a weakly supervised classifier."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into as few training sequences as possible and return each chunk's position."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of ``docs``, with their token ids replaced by a checksum."""
    chunks = chunk_documents(docs, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
