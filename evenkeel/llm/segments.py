"""Find maximum-scoring contiguous segments of a score sequence in linear time."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The half-open index range ``[start, stop)`` and the sum of its scores."""

    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    """A segment, the prefix sums at its ends, and the index of the nearest earlier candidate with a smaller ``low``."""

    start: int
    stop: int
    low: float
    high: float
    lower: int


def find_best_segment(scores: Iterable[float]) -> Segment:
    """Return the first, shortest maximum-sum segment (Kadane's algorithm), or an empty one if no score is positive."""
    best = Segment(0, 0, 0.0)
    start, total = 0, 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best.score:
            best = Segment(start, index + 1, total)
    return best


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Find all maximal segments in one pass: the best segment and, recursively, the best on either side of it.

    Based on Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences" (1999).
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        start, low = index, total
        total += score
        if score <= 0:
            continue
        prev_idx = len(candidates) - 1
        while prev_idx >= 0 and not (
            candidates[prev_idx].low < low and candidates[prev_idx].high >= total
        ):
            candidate = candidates[prev_idx]
            if candidate.low < low:
                start, low = candidate.start, candidate.low
                del candidates[prev_idx:]
            prev_idx = candidate.lower
        candidates.append(_Candidate(start, index + 1, low, total, prev_idx))
    return [
        Segment(segment.start, segment.stop, segment.high - segment.low)
        for segment in candidates
    ]
