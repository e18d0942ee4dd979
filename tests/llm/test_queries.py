"""Test the queries and the end-to-end pipeline on the sample corpus."""

import html
import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from evenkeel.llm import queries
from evenkeel.llm.simhash import simhash
from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpus import documents, make_edge_case_documents


@pytest.fixture(scope="module")
def data_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def labels(spark, data_dir) -> dict:
    return collect_by_key(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")


def test_exact_copies_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert_same_rows(queries.exact_copies(spark, data_dir).collect(), expected)


def test_quality_scores_agree_with_unseen_labels(spark, data_dir, labels):
    scores = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    confusion = Counter(
        (label.quality, scores[doc_id].kept) for doc_id, label in labels.items()
    )
    assert confusion[1, False] == 0 and confusion[0, False] > 0.95 * (
        confusion[0, False] + confusion[0, True]
    )


def test_toxicity_predictions_are_accurate_on_held_out_fold(spark, data_dir, labels):
    held_out = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id].toxic, row.predicted)
        for row in held_out
        if row.doc_id in labels
    )
    assert (
        confusion[1, 1] > 4 * confusion[1, 0] and confusion[0, 0] > 50 * confusion[0, 1]
    )


def test_page_texts_match_article_content(spark, data_dir):
    texts = collect_by_key(queries.page_texts(spark, data_dir), "page_id")
    for page in spark.read.parquet(f"{data_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert texts[page.page_id].text == "\n".join(filter(None, blocks))


def test_source_mix_approximates_target_sizes(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    targets = {row.source: row.target for row in rows}
    sampled_sizes = Counter()
    for row in rows:
        assert row.taken <= 2 * row.size and row.target <= 2 * row.source_size
        sampled_sizes[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.005)


def test_shards_have_balanced_row_counts(spark, data_dir):
    counts = Counter(
        row.shard for row in queries.stratified_shards(spark, data_dir).collect()
    )
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_pipeline_applies_every_stage(spark, data_dir, tmp_path):
    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    raw = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    filtered, exact_deduped, near_deduped, mixed = (
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(
        mixed
    ) and len(mixed) > len(near_deduped)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    hashes = [simhash(row.text.encode()) % 2**64 for row in near_deduped]
    assert all(
        (left ^ right).bit_count() > 4
        for index, left in enumerate(hashes)
        for right in hashes[:index]
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, is_empty):
    docs_df = documents(spark, []) if is_empty else make_edge_case_documents(spark)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).isEmpty() == is_empty
    )
    assert spark.read.parquet(str(tmp_path / "mixing.parquet")).dtypes == docs_df.dtypes
