"""Language-agnostic text statistics, exposed as labeling function votes and hashed features."""

import math
import unicodedata
import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1
# Ratios are unreliable for texts below these word and character counts.
MIN_WORDS, MIN_CHARACTERS = 20, 100
NUM_FEATURES = 1 << 15

SPACE, LETTER, CAPITAL, DIGIT, PUNCTUATION, SYMBOL = _KINDS = range(6)
_CHAR_NGRAM_LENGTH = 4
_NUM_CHAR_NGRAMS = len(_KINDS) ** _CHAR_NGRAM_LENGTH
_NUM_GAP_BUCKETS = 8


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category == "Lu":
        return CAPITAL
    if character in "#%&*@\\_":
        return SYMBOL
    return {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], SYMBOL
    )


# Code points outside the Basic Multilingual Plane are clipped to the last entry, which is SYMBOL.
_CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


class TextProfile:
    """The character classes and word hashes of a text."""

    def __init__(self, text: bytes):
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        self.kinds = _CHAR_CLASS_TABLE.take(code_points, mode="clip")
        self.words = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
        self.pairs = (self.words[:-1] << 31) ^ self.words[1:]
        self.vocabulary, self.word_counts = np.unique(self.words, return_counts=True)
        self.kind_counts = np.bincount(self.kinds, minlength=len(_KINDS)).tolist()
        self.visible = len(code_points) - self.kind_counts[SPACE]

    def share(self, *char_classes: int) -> float:
        """Return the fraction of non-whitespace characters in the given classes."""
        return (
            sum(self.kind_counts[char_class] for char_class in char_classes)
            / self.visible
        )

    def marks_in_runs(self) -> float:
        is_punct_or_symbol = self.kinds >= PUNCTUATION
        return (
            np.count_nonzero(is_punct_or_symbol[1:] & is_punct_or_symbol[:-1])
            / self.visible
        )

    def words_led_by_marks(self) -> float:
        return np.count_nonzero(
            (self.kinds[1:] >= PUNCTUATION) & (self.kinds[:-1] == SPACE)
        ) / len(self.words)

    def marks_per_word(self) -> float:
        return (self.kind_counts[PUNCTUATION] + self.kind_counts[SYMBOL]) / max(
            len(self.words), self.visible / 8
        )

    def stutter(self) -> float:
        return np.count_nonzero(self.words[1:] == self.words[:-1]) / len(self.words)

    def top_word_share(self) -> float:
        return self.word_counts.max() / len(self.words)

    def repeated_pairs(self) -> float:
        sorted_bigrams = np.sort(self.pairs)
        return np.count_nonzero(sorted_bigrams[1:] == sorted_bigrams[:-1]) / len(
            sorted_bigrams
        )

    def vocabulary_shortfall(self) -> float:
        """Return one minus the Heaps' law exponent, which, unlike the type-token ratio, is stable for long texts."""
        return 1 - math.log(len(self.vocabulary)) / math.log(len(self.words))


class LabelingFunction(NamedTuple):
    """A heuristic that votes GOOD if its measure is at most ``good``, BAD if at least ``bad``, and otherwise abstains."""

    name: str
    measure: Callable[[TextProfile], float]
    good: float
    bad: float
    needs_words: bool = True

    def vote(self, profile: TextProfile) -> int:
        if (
            len(profile.words) < MIN_WORDS
            if self.needs_words
            else profile.visible < MIN_CHARACTERS
        ):
            return ABSTAIN
        value = self.measure(profile)
        return GOOD if value <= self.good else BAD if value >= self.bad else ABSTAIN


# The overlap is intentional: the label model estimates each function's accuracy from their agreement.
LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols", lambda profile: profile.share(SYMBOL), 0.02, 0.06, needs_words=False
    ),
    LabelingFunction(
        "few_letters",
        lambda profile: profile.share(DIGIT, PUNCTUATION, SYMBOL),
        0.10,
        0.25,
        needs_words=False,
    ),
    LabelingFunction(
        "shouting",
        lambda profile: profile.share(CAPITAL),
        0.15,
        0.40,
        needs_words=False,
    ),
    LabelingFunction(
        "marks_in_runs", TextProfile.marks_in_runs, 0.02, 0.08, needs_words=False
    ),
    LabelingFunction("words_led_by_marks", TextProfile.words_led_by_marks, 0.08, 0.25),
    LabelingFunction("marks_per_word", TextProfile.marks_per_word, 0.30, 0.50),
    LabelingFunction("stutter", TextProfile.stutter, 0.08, 0.30),
    LabelingFunction("top_word", TextProfile.top_word_share, 0.15, 0.30),
    LabelingFunction("repeated_pairs", TextProfile.repeated_pairs, 0.30, 0.55),
    LabelingFunction("small_vocabulary", TextProfile.vocabulary_shortfall, 0.18, 0.28),
)


def votes(profile: TextProfile) -> list[int]:
    """Return the vote of each function in ``LABELING_FUNCTIONS``."""
    return [labeling_fn.vote(profile) for labeling_fn in LABELING_FUNCTIONS]


def extract_hashed_features(profile: TextProfile) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices (below ``NUM_FEATURES``, possibly duplicated) and their values.

    The feature groups are character-class n-grams, repeat distances of words and bigrams, and hashed words.
    Values are square roots of relative frequencies, so each group has unit L2 norm regardless of text length.
    """
    ngram_ids = np.zeros(max(0, len(profile.kinds) - _CHAR_NGRAM_LENGTH + 1), np.uint16)
    for offset in range(_CHAR_NGRAM_LENGTH):
        ngram_ids = (
            ngram_ids * len(_KINDS) + profile.kinds[offset : offset + len(ngram_ids)]
        )
    new, *near, distant = _repeat_gap_histogram(profile.words)
    # Any long text eventually reuses words, so count distant repeats as first occurrences.
    histograms = [
        np.bincount(ngram_ids, minlength=_NUM_CHAR_NGRAMS),
        np.array([new + distant, *near]),
        _repeat_gap_histogram(profile.pairs),
    ]
    freqs = np.concatenate([counts / max(1, counts.sum()) for counts in histograms])
    nonzero_indices = np.flatnonzero(freqs)
    word_indices = len(freqs) + profile.vocabulary % (NUM_FEATURES - len(freqs))
    word_freqs = profile.word_counts / max(1, len(profile.words))
    return np.concatenate([nonzero_indices, word_indices]), np.sqrt(
        np.concatenate([freqs[nonzero_indices], word_freqs])
    )


def _repeat_gap_histogram(items: np.ndarray) -> np.ndarray:
    """Count first occurrences, then repeats bucketed by distance to the previous occurrence (1, 2-3, 4-7, ...)."""
    order = np.argsort(items, kind="stable")
    sorted_items = items[order]
    gaps = (order[1:] - order[:-1])[sorted_items[1:] == sorted_items[:-1]]
    counts = np.bincount(
        np.minimum(np.frexp(gaps)[1], _NUM_GAP_BUCKETS - 1), minlength=_NUM_GAP_BUCKETS
    )
    counts[0] = len(items) - len(gaps)
    return counts
