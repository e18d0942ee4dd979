"""Plan the bin packing of chunks into sequences from a histogram of chunk lengths.

Each sequence starts with the longest available length, and its remaining capacity is looked up in an
index of sums of one, two and three lengths. An exact fit is used as many times as the counts allow.
If there is none, the best-fitting chunk is added and the lookup is repeated for the remainder.
Identical sequences are planned in bulk, so the running time and plan size depend on the capacity,
not on the number of chunks.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingLayout(NamedTuple):
    """A combination of chunk ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


class _LengthInventory:
    """Remaining chunk counts by length, with pairs and triples of lengths indexed by their sum.

    A pair or triple is stored as its longest length; the others are looked up under the remaining sum.
    Entries are built lazily on the first lookup of a sum and pruned once their lengths are exhausted.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.singles = Counter(counts)
        self.pairs: dict[int, list[int]] = {}
        self.triples: dict[int, list[int]] = {}

    def sets_of(self, lengths: tuple[int, ...]) -> int:
        """Return how many complete sets of ``lengths`` are available."""
        return min(
            self.singles[length] // needed
            for length, needed in Counter(lengths).items()
        )

    def take_all(self, lengths: tuple[int, ...]) -> PackingLayout:
        layout = PackingLayout(lengths, self.sets_of(lengths))
        for length in lengths:
            self.singles[length] -= layout.sequences
        return layout

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations summing to ``gap``, fewest chunks first. Prefer balanced pairs to save short chunks for small gaps."""
        if self.singles[gap]:
            yield (gap,)
        for longest in self._pairs(gap):
            yield longest, gap - longest
        for longest in self._triples(gap):
            for middle in self._pairs(gap - longest):
                yield longest, middle, gap - longest - middle

    def _pairs(self, total: int) -> list[int]:
        candidates = self.pairs.get(total, range((total + 1) // 2, total))
        self.pairs[total] = [
            longest
            for longest in candidates
            if self.singles[longest] and self.singles[total - longest]
        ]
        return self.pairs[total]

    def _triples(self, total: int) -> list[int]:
        candidates = self.triples.get(
            total, reversed(range((total + 2) // 3, total - 1))
        )
        self.triples[total] = [
            longest for longest in candidates if self.singles[longest]
        ]
        return self.triples[total]


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts that together hold exactly ``counts[length]`` chunks of each length."""
    inventory = _LengthInventory(counts)
    layouts = []
    for longest in sorted(counts, reverse=True):
        while inventory.singles[longest]:
            lengths = (longest,)
            while fill_lengths := _find_fill_lengths(
                inventory, lengths, capacity - sum(lengths)
            ):
                lengths += fill_lengths
            layouts.append(inventory.take_all(lengths))
    return layouts


def _find_fill_lengths(
    inventory: _LengthInventory, lengths: tuple[int, ...], gap: int
) -> tuple[int, ...]:
    """Return the next lengths to add to ``lengths``: an exact fit, else the best fit, else an empty tuple."""
    best_fits = (
        (length,) for length in range(gap - 1, 0, -1) if inventory.singles[length]
    )
    candidates = itertools.chain(inventory.complements(gap), best_fits)
    return next(
        (
            candidate
            for candidate in candidates
            if inventory.sets_of(lengths + candidate)
        ),
        (),
    )
