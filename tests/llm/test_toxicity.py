"""Tests for toxic passage detection on synthetic texts, using invented words as insults."""

import random

import pytest

from evenkeel.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.compare import collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = [
    "zog",
    "blarth",
    *(f"grunk{suffix}" for suffix in ("er", "ing", "ish", "ly", "ness", "oid")),
]


def insulting(words: int, seed: int) -> str:
    rng = random.Random(seed)
    tokens = prose(words, seed).split()
    for position in rng.sample(range(words), 2 + words // 50):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    toxic = [insulting(150, seed) for seed in range(60)]
    # Benign words must not be learned as toxic from repetition within one text or across near-duplicates.
    toxic += [
        insulting(100, 60) + " harmless" * 500,
        *(f"{insulting(300, 61)} bystander {n}" for n in range(50)),
    ]
    clean = [f"{prose(150, seed)} blarney" for seed in range(100, 500)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic) + len(clean))
    ]
    return fit_toxicity(
        documents(spark, toxic + clean), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_texts(spark, model):
    texts = [
        make_text(num_words, 1000 + num_words)
        for num_words in range(10, 800, 20)
        for make_text in (prose, insulting)
    ]
    scored_rows = score_toxicity(documents(spark, texts), model).collect()
    assert all((row.score >= 0.5) == bool(row.doc_id % 2) for row in scored_rows)


def test_benign_words_are_not_flagged(model):
    score, passages = model.verdict(b"harmless bystander blarney " * 20)
    assert score < 0.1 and passages == []


def test_finds_all_passages_in_long_text_including_unseen_word_forms(model):
    first = "ZOG and grunkism, blarth"
    last = "Grunkest zog grunkly"
    text = f"İ😀 {LONG_TEXT} {first} {LONG_TEXT} {last}"
    score, passages = model.verdict(text.encode())
    assert score > 0.5 and [text[start:stop] for start, stop, _, _ in passages] == [
        first,
        last,
    ]


def test_same_passage_is_less_significant_in_longer_text(model):
    short, long = (
        model.verdict(f"zog blarth zog {filler}".encode())[1][0][-1]
        for filler in ("", LONG_TEXT)
    )
    assert 0 < short < long / 1000


def test_handles_edge_case_rows(spark, model):
    scored_rows = collect_sorted(
        score_toxicity(make_edge_case_documents(spark), model), "score", "passages"
    )
    assert (
        scored_rows == [(model.verdict(b"")[0], [])] * len(EDGE_CASE_ROWS)
        and 0 < scored_rows[0][0] < 0.1
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (4, 0), (None, 1), (1, None), (2, 0), (77, 1)], [(5, 0)]]
)
def test_uninformative_labels_give_constant_score(spark, labels):
    docs = make_edge_case_documents(spark)
    model = fit_toxicity(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    (score,) = {row.score for row in score_toxicity(docs, model).collect()}
    assert 0 < score < 0.5


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )
