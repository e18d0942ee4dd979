"""Test exact deduplication against a plain group-by."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from evenkeel.llm import exact_dedup
from evenkeel.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.compare import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 4)]
)
def test_groups_are_independent_of_tree_fan_in(spark, keep, choose, fan_in):
    rng = random.Random(3)
    texts = [
        rng.choice(["hot", "hot", "Hot", "hot ", f"text {rng.randrange(90)}"])
        for _ in range(500)
    ]
    ids = {
        text: [doc_id for doc_id, other in enumerate(texts) if other == text]
        for text in set(texts)
    }
    grouped_df = group_exact_duplicates(
        documents(spark, texts, partitions=11), keep, fan_in, lane_rows=100
    )
    assert collect_sorted(grouped_df.drop("row_key")) == [
        (
            n,
            choose(ids[text]),
            len(ids[text]),
            n == choose(ids[text]),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    grouped_df = group_exact_duplicates(make_edge_case_documents(spark), "largest")
    assert collect_sorted(grouped_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (-(2**63), 2**63 - 1, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (5, 5, 1, True),
        (2**63 - 1, 2**63 - 1, 2, True),
    ]


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(deduped_df.collect()) <= set(
        docs_df.collect()
    )
    assert collect_sorted(deduped_df, "doc_id") == [
        (None,),
        (-(2**63),),
        (1,),
        (3,),
        (4,),
        (5,),
        (5,),
    ]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_sha256_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: F.lit("00"))
    grouped_df = group_exact_duplicates(documents(spark, ["one", "two", "one"]))
    assert collect_sorted(grouped_df, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_identity",
        lambda: F.struct(F.lit(b"0").alias("digest")).alias("identity"),
    )
    with pytest.raises(ValueError, match="different texts share"):
        group_exact_duplicates(documents(spark, ["one", "two"]))
