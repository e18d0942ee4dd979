"""Toxic passage detection and document scoring using maximum-scoring segment search.

Each token is scored by its log-odds of being toxic, and a single scan finds all maximal segments of a text.
Chance segment scores follow an extreme-value distribution (Karlin and Altschul, 1990), which is fitted to
the segments of non-toxic texts. It gives the expected number of segments scoring at least as high in a
non-toxic text of the same length, so long texts are not penalized and short passages are not diluted.
The surprisals of unexpected segments are summed and calibrated to a probability by logistic regression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import bounded_sample, null_to_empty, apply_text_udf
from evenkeel.llm.fingerprints import order_minhash
from evenkeel.llm.segments import Segment, find_maximal_segments
from evenkeel.llm.toxic_lexicon import TOKEN_PATTERN, Lexicon, fit_lexicon
from evenkeel.operators.reuse import checkpoint

# Maximum p-value of a reported passage: the probability that a non-toxic text of the same length scores as high.
SIGNIFICANCE_LEVEL = 0.01
# True log-odds give a tail decay rate of 1. This pseudo-count of peaks shrinks the fit toward that rate.
_PRIOR_PEAKS = 20
_TOXICITY_SCHEMA = "score double, passages array<struct<start: long, stop: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer that expects ``exp(log_rate - decay * s)`` segments scoring >= s per non-toxic token."""

    lexicon: Lexicon
    log_rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    def evidence(self, text: bytes) -> float:
        """Return the combined surprisal of the text's segments, or 0 if all are expected by chance."""
        return _combine_surprisals(
            [
                surprisal
                for _, surprisal in self._surprises(text.decode(errors="replace"))
            ]
        )

    def verdict(self, text: bytes) -> tuple[float, list[tuple]]:
        """Return the probability that the text is toxic and its statistically significant passages."""
        decoded = text.decode(errors="replace")
        candidates = list(self._surprises(decoded))
        spans = (
            [token.span() for token in TOKEN_PATTERN.finditer(decoded)]
            if candidates
            else []
        )
        passages = [
            (
                spans[segment.start][0],
                spans[segment.stop - 1][1],
                segment.score,
                p_value,
            )
            for segment, surprisal in candidates
            if (p_value := -math.expm1(-math.exp(-surprisal))) <= SIGNIFICANCE_LEVEL
        ]
        logit = self.intercept + self.slope * _combine_surprisals(
            [surprisal for _, surprisal in candidates]
        )
        return (1 + math.tanh(logit / 2)) / 2, passages

    def _surprises(self, text: str) -> Iterator[tuple[Segment, float]]:
        """Yield each segment with an expected count (E-value) below 1, along with its surprisal, ``-log(E)``."""
        num_tokens, segments = _find_toxic_segments(self.lexicon, text)
        for segment in segments:
            surprisal = (
                self.decay * segment.score - self.log_rate - math.log(num_tokens)
            )
            if surprisal > 0:
                yield segment, surprisal


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``) and their texts.

    Null labels and labels without a document are dropped, and an id with conflicting labels counts as toxic.
    Duplicate and near-duplicate texts are approximately deduplicated. Unless both classes are present, the
    model finds no passages and gives every text the same score.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample = (
        bounded_sample(valid_labels, "doc_id", max_examples)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    examples = checkpoint(
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy(
            F.col("toxic").cast("boolean").alias("toxic"),
            order_minhash("text", tuple_size=1, slots=2),
        )
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )
    lexicon = fit_lexicon(examples)
    model = ToxicityModel(lexicon, *_fit_tail(lexicon, examples.filter("NOT toxic")))
    evidence = apply_text_udf(model.evidence, "text", "double").alias("evidence")
    intercept, slope = _fit_logistic_regression(examples.select(evidence, "toxic"))
    return replace(model, intercept=intercept, slope=slope)


def toxicity_column(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of ``score`` and ``passages``, with ``start`` and ``stop`` as 0-based code point offsets."""
    return apply_text_udf(model.verdict, text, _TOXICITY_SCHEMA)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row independently on its full text, returning ``doc_id``, ``score`` (0 to 1) and ``passages``.

    Null or empty text gets no passages and the lowest score. Rows with null or duplicate ids are
    all scored. Other columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", toxicity_column("text", model).alias("verdict")
    ).select("doc_id", "verdict.*")


def _find_toxic_segments(lexicon: Lexicon, text: str) -> tuple[int, list[Segment]]:
    """Return the token count and maximal segments. Each run of background tokens is collapsed into one score."""
    tokens = TOKEN_PATTERN.findall(text)
    hits = lexicon.hits(tokens)
    scores, position = [], 0
    for index, log_odds in hits:
        scores += [(index - position) * lexicon.background, log_odds]
        position = index + 1
    segments = find_maximal_segments(scores)
    offsets = [index for index, _ in hits]
    return len(tokens), [
        Segment(offsets[start // 2], offsets[stop // 2 - 1] + 1, score)
        for start, stop, score in segments
    ]


def _combine_surprisals(surprisals: list[float]) -> float:
    """Sum the surprisals and apply ``log1p`` so that extremely toxic texts do not dominate the logistic fit."""
    return math.log1p(sum(surprisals))


def _compute_peak_stats(lexicon: Lexicon, text: bytes) -> tuple[int, int, float]:
    num_tokens, segments = _find_toxic_segments(lexicon, text.decode())
    return num_tokens, len(segments), math.fsum(segment.score for segment in segments)


def _fit_tail(lexicon: Lexicon, non_toxic_df: DataFrame) -> tuple[float, float]:
    """Fit the log rate and decay of non-toxic segments by peaks-over-threshold, at the minimum possible score."""
    peak_stats = apply_text_udf(
        partial(_compute_peak_stats, lexicon),
        "text",
        "tokens long, peaks long, score double",
    )
    stats_df = non_toxic_df.select(peak_stats.alias("of"))
    num_tokens, num_peaks, total_score = (
        total or 0 for total in stats_df.select("of.*").groupBy().sum().first()
    )
    threshold = min(lexicon.log_odds.values(), default=0.0)
    decay = (num_peaks + _PRIOR_PEAKS) / (
        round(total_score, 6) - num_peaks * threshold + _PRIOR_PEAKS
    )
    # Smooth with one pseudo-peak and its theoretical token count to keep the rate above zero.
    tokens_per_peak = (
        math.exp(threshold) / -lexicon.background if lexicon.background < 0 else 1.0
    )
    return (
        math.log((num_peaks + 1) / (num_tokens + tokens_per_peak)) + decay * threshold,
        decay,
    )


def _fit_logistic_regression(
    scored_df: DataFrame, l2_penalty: float = 0.1, num_iterations: int = 50
) -> tuple[float, float]:
    """Fit the intercept and slope of a logistic regression by Newton's method on a histogram of the evidence."""
    histogram = (
        scored_df.groupBy(F.round("evidence", 2), F.col("toxic").cast("double"))
        .count()
        .collect()
    )
    # Add a non-toxic pseudo-observation with zero evidence so that the fit is defined for empty input.
    evidence, toxic, count = np.array([(0.0, 0.0, 1), *sorted(histogram)]).T
    design = np.column_stack([np.ones(len(evidence)), evidence])
    coefs = np.zeros(2)
    for _ in range(num_iterations):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (
            count * probs * (1 - probs)
        ) @ design + l2_penalty * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design.T @ (count * (toxic - probs)) - l2_penalty * coefs
        )
    return float(coefs[0]), float(coefs[1])
