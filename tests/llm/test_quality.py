"""Test the label model on simulated votes, and the quality classifier on clean and corrupted synthetic text."""

import numpy as np
import pytest

from evenkeel.llm.label_model import fit_label_model
from evenkeel.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from evenkeel.llm.text_profile import ABSTAIN, BAD, GOOD, TextProfile, votes
from tests.compare import get_physical_plan, collect_sorted
from tests.llm.corpus import LONG_TEXT, documents, make_edge_case_documents, prose

CORRUPTIONS = [
    lambda words: " ".join(f"{word}#$%" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:6] for _ in range(len(words) // 6)),
]


def make_corrupted_text(seed: int) -> str:
    return CORRUPTIONS[seed % len(CORRUPTIONS)](prose(60 + seed % 200, seed).split())


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    texts = [prose(1 + seed, seed) for seed in range(400)] + [
        make_corrupted_text(seed) for seed in range(80)
    ]
    return fit_quality(documents(spark, texts), max_examples=300)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.92, 0.97, 0.93])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.3, 0.8])
    true_labels = np.where(rng.random((50_000, 1)) < 0.8, GOOD, BAD)
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels == GOOD, accuracy_on_good, accuracy_on_bad
    )
    vote_matrix = np.where(
        rng.random((50_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct, true_labels, -true_labels),
    )
    label_model = fit_label_model(*np.unique(vote_matrix, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.8, abs=0.01)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert label_model.posterior(np.zeros(5)) == pytest.approx(label_model.good_share)


def test_labeling_functions_abstain_on_short_text_and_tolerate_long_or_unspaced_text():
    assert set(votes(TextProfile(b"OK!!"))) == {ABSTAIN}
    assert BAD not in votes(
        TextProfile("これは句読点のある普通の文章です。".encode() * 20)
    )
    assert votes(TextProfile(LONG_TEXT.encode())).count(BAD) <= 1
    assert all(
        votes(TextProfile(make_corrupted_text(seed).encode())).count(BAD) >= 3
        for seed in range(8)
    )


def test_separates_held_out_prose_of_any_length_from_corrupted_text(model):
    assert all(
        model.score(prose(words, 1000 + words).encode()) > 0.5
        for words in [*range(1, 40), 500, 5000, 50_000]
    )
    assert all(
        model.score(make_corrupted_text(seed).encode()) < 0.5
        for seed in range(1000, 1060)
    )


def test_detects_corruption_after_clean_prefix(model):
    assert (
        model.score(
            f"{prose(300, 1)} {CORRUPTIONS[0](prose(5000, 2).split())}".encode()
        )
        < 0.5
    )


def test_keeps_all_rows_of_clean_corpus(spark):
    docs_df = documents(spark, [prose(1 + 3 * seed, seed) for seed in range(100)])
    assert drop_low_quality(docs_df, fit_quality(docs_df)).count() == 100


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    quality_model = fit_quality(docs_df)
    non_blank_df = docs_df.filter(r"text RLIKE '\\S'")
    assert collect_sorted(score_quality(docs_df, quality_model).filter("NOT kept")) == [
        (1, 0.0, False),
        (2, 0.0, False),
        (3, 0.0, False),
    ]
    assert collect_sorted(drop_low_quality(docs_df, quality_model)) == collect_sorted(
        non_blank_df
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert score_quality(docs_df, fit_quality(docs_df)).collect() == []


def test_filter_plan_has_no_shuffle(spark, model):
    assert "Exchange" not in get_physical_plan(
        drop_low_quality(spark.range(3).selectExpr("string(id) AS text"), model)
    )
