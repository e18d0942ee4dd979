"""Learn a toxicity lexicon from the log-odds between toxic and clean texts, with a Dirichlet prior.

Based on Monroe, Colaresi and Quinn, "Fightin' words" (2008). Counts are pooled by stem, so that
inflected forms of a word share evidence in any language. Each word is counted once per text
(document frequency), so repetition within a text does not inflate confidence.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.reuse import checkpoint

TOKEN_PATTERN = re.compile(r"\w+")
# Stems are prefixes of the word with an end marker appended, so a whole word is a distinct stem.
END_MARK = "$"
STEM_LENGTHS = range(4, 13)
# Prior pseudo-count per stem, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0
# A stem is included if its log-odds minus this many standard errors is at least LOG_ODDS_FLOOR.
STANDARD_ERRORS = 2.0
LOG_ODDS_FLOOR = 1.5
MAX_STEMS = 100_000


@dataclass(frozen=True)
class Lexicon:
    """The log-odds of the toxic stems, and the negative background log-odds shared by all other tokens."""

    log_odds: dict[str, float]
    background: float
    heads: frozenset[str]

    @classmethod
    def of(cls, log_odds: dict[str, float], background: float) -> "Lexicon":
        prefixes = frozenset(
            stem[: STEM_LENGTHS[0]].removesuffix(END_MARK) for stem in log_odds
        )
        return cls(log_odds, background, prefixes)

    def hits(self, tokens: list[str]) -> list[tuple[int, float]]:
        """Return the index and log-odds of each token with a toxic stem, using the longest match."""
        prefixes = self.heads
        prefix_length = STEM_LENGTHS[0]
        candidates = [
            index
            for index, token in enumerate(tokens)
            if token.lower()[:prefix_length] in prefixes
        ]
        return [
            (index, log_odds)
            for index in candidates
            if (log_odds := self._odds(tokens[index].lower() + END_MARK))
        ]

    def _odds(self, terminated_word: str) -> float | None:
        stems = (terminated_word[:length] for length in reversed(STEM_LENGTHS))
        return next(
            (self.log_odds[stem] for stem in stems if stem in self.log_odds), None
        )


def fit_lexicon(examples: DataFrame) -> Lexicon:
    """Fit a lexicon on ``text`` and the boolean ``toxic``. Counting runs in Spark; only the top ``MAX_STEMS`` are collected."""
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    word_counts = checkpoint(_sum_counts(partial_counts, "word"))
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return Lexicon.of({}, 0.0)

    def select_significant_stems(stemmed: DataFrame) -> DataFrame:
        toxic_fraction = toxic_total / (toxic_total + clean_total)
        smoothed_toxic = F.col("toxic") + PRIOR_COUNT * toxic_fraction
        smoothed_clean = F.col("clean") + PRIOR_COUNT * (1 - toxic_fraction)
        log_odds = F.log(smoothed_toxic / toxic_total) - F.log(
            smoothed_clean / clean_total
        )
        lower_bound = log_odds - STANDARD_ERRORS * F.sqrt(
            1 / smoothed_toxic + 1 / smoothed_clean
        )
        stems = _sum_counts(stemmed, "stem").withColumns(
            {"log_odds": log_odds, "assured": lower_bound}
        )
        return (
            stems.filter(F.col("assured") >= LOG_ODDS_FLOOR)
            .orderBy(F.desc("assured"), "stem")
            .limit(MAX_STEMS)
        )

    terminated_word = F.concat("word", F.lit(END_MARK))
    stemmed = word_counts.withColumn(
        "stem",
        F.explode(
            F.array_distinct(
                F.array(*(terminated_word[1:length] for length in STEM_LENGTHS))
            )
        ),
    )
    # Attribute each word only to its top-scoring stem, so a benign stem does not inherit counts from a longer toxic one.
    best_stem_per_word = (
        stemmed.join(
            F.broadcast(select_significant_stems(stemmed).select("stem", "assured")),
            "stem",
        )
        .groupBy("word", "toxic", "clean")
        .agg(F.max(F.struct("assured", "stem"))["stem"].alias("stem"))
    )
    stems = select_significant_stems(best_stem_per_word).collect()
    toxic_background = 1 - sum(stem.toxic for stem in stems) / (
        toxic_total + PRIOR_COUNT
    )
    clean_background = 1 - sum(stem.clean for stem in stems) / (
        clean_total + PRIOR_COUNT
    )
    return Lexicon.of(
        {stem.stem: stem.log_odds for stem in stems},
        math.log(toxic_background / clean_background),
    )


def _sum_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic_counts, clean_counts = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"], batch["toxic"].to_pylist(), strict=True
        ):
            (toxic_counts if is_toxic else clean_counts).update(
                set(map(str.lower, TOKEN_PATTERN.findall(text.as_py())))
            )
        if words := list(toxic_counts.keys() | clean_counts.keys()):
            counts = {
                "toxic": [toxic_counts[word] for word in words],
                "clean": [clean_counts[word] for word in words],
            }
            yield pa.record_batch({"word": words, **counts})
