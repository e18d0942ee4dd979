"""Budget allocation across sources, using exact rational arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over a cap to the other sources."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    active_indices = [index for index, weight in enumerate(weights) if weight > 0]
    for index in sorted(active_indices, key=lambda index: caps[index] / weights[index]):
        shares[index] = min(
            Fraction(caps[index]), budget * weights[index] / remaining_weight
        )
        budget -= shares[index]
        remaining_weight -= weights[index]
    return shares


def apportion_sainte_lague(
    votes: Sequence[Fraction], seats: int, limits: Sequence[int]
) -> list[int]:
    """Apportion ``seats`` by the Sainte-Laguë method: each goes to the highest quotient ``votes / (2 * held + 1)``.

    Ties go to the earlier party, and no party exceeds its limit. Increasing ``seats`` never reduces a
    party's allocation. Guaranteed seats are assigned up front, so the running time depends only on the
    number of parties.
    """
    if not any(votes):
        return [0] * len(votes)
    base_ratio = Fraction(max(0, seats - len(votes))) / sum(votes)
    held = [
        min(math.floor(vote * base_ratio + Fraction(1, 2)), cap)
        for vote, cap in zip(votes, limits, strict=True)
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * held[party] + 1), party

    heap = sorted(
        make_heap_entry(party) for party, vote in enumerate(votes) if vote > 0
    )
    remaining_seats = seats - sum(held)
    while heap and remaining_seats:
        _, party = heapq.heappop(heap)
        if held[party] < limits[party]:
            held[party] += 1
            remaining_seats -= 1
            heapq.heappush(heap, make_heap_entry(party))
    return held
