"""Fractional and integer apportionment of a budget among a small number of parties."""

import heapq
from collections.abc import Sequence
from fractions import Fraction
from math import floor


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess until no share exceeds its cap."""
    weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_parties = [party for party, weight in enumerate(weights) if weight]
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(
            Fraction(caps[party]), total * weights[party] / remaining_weight
        )
        total = total - shares[party]
        remaining_weight = remaining_weight - weights[party]
    return shares


def apportion_sainte_lague(
    votes: Sequence[Fraction], seats: int, caps: Sequence[int]
) -> list[int]:
    """Apportion `seats` using the Sainte-Laguë method, subject to per-party caps.

    Each seat goes to the party with the highest quotient, votes / (2 * allocated seats + 1), among
    those below their cap. Ties go to the earlier party. Rounding the shares of a slightly smaller
    total awards exactly the quotients above a common threshold, so only the last few seats are
    assigned individually. No party loses a seat when `seats` increases.
    """
    initial_shares = allocate_capped_shares(
        Fraction(max(seats - len(votes), 0)), votes, caps
    )
    allocated = [floor(share + Fraction(1, 2)) for share in initial_shares]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = sorted(make_heap_entry(party) for party, vote in enumerate(votes) if vote)
    remaining_seats = seats - sum(allocated)
    while heap and remaining_seats:
        _, party = heapq.heappop(heap)
        if allocated[party] < caps[party]:
            allocated[party], remaining_seats = (
                allocated[party] + 1,
                remaining_seats - 1,
            )
            heapq.heappush(heap, make_heap_entry(party))
    return allocated
