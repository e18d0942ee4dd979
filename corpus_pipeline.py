"""From raw documents to packed training sequences: filter, deduplicate twice, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the ``documents`` schema; a document sampled twice during mixing appears as two rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from evenkeel.llm.documents import read_table
from evenkeel.llm.exact_dedup import drop_exact_duplicates
from evenkeel.llm.mixing import mix_documents, build_cyclic_weights
from evenkeel.llm.quality import drop_low_quality, fit_quality
from evenkeel.llm.queries import (
    DEDUP_KEEP_POLICY,
    MIX_PARAMS,
    NEAR_DUPLICATE_PARAMS,
    SOURCE_WEIGHTS,
    build_packing_manifest,
)
from evenkeel.llm.simhash import drop_near_duplicates
from evenkeel.session import build_session
from evenkeel.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those rejected by a classifier trained on heuristic labels for ``docs``."""
    return drop_low_quality(docs, fit_quality(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, DEDUP_KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights."""
    return mix_documents(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output.

    Each stage's output is written to ``<stage>.parquet`` and read back. Outputs go to ``out_dir``,
    where they must not already exist, or by default to a new directory under ``spark.checkpoint.dir``.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.path(f"{name}.parquet"))
        docs = read_table(spark, workspace.folder, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
