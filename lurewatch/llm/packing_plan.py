"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

The plan lists patterns and their repeat counts, so its size and cost depend on the sequence
capacity rather than the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of pieces combined to fill a gap exactly.
MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """`repeats` sequences that each hold `lengths[n]` pieces of length n."""

    lengths: Counter
    repeats: int


class ComplementIndex:
    """A subset-sum index over combinations of up to three available pieces.

    `_ways[k, total]` counts the ways to choose k pieces whose lengths sum to `total`, considering
    at most three pieces of each length. It is updated incrementally as `stock` changes.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.stock = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        self.add(counts)

    def add(self, lengths: Mapping[int, int], multiplier: int = 1) -> None:
        """Add pieces to the index, or remove them if `multiplier` is negative."""
        for length, count in lengths.items():
            old_count = min(self.stock[length], MAX_COMPLEMENT)
            self.stock[length] += count * multiplier
            new_count = min(self.stock[length], MAX_COMPLEMENT)
            for _ in range(old_count, new_count):
                for k in range(MAX_COMPLEMENT, 0, -1):
                    self._ways[k, length:] += self._ways[k - 1, :-length]
            for _ in range(new_count, old_count):
                for k in range(1, MAX_COMPLEMENT + 1):
                    self._ways[k, length:] -= self._ways[k - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to `max_length`, or 0 if there is none."""
        return int(np.flatnonzero(self.stock[: max_length + 1]).max(initial=0))

    def complement(self, gap: int) -> Counter | None:
        """Return the fewest available pieces (at most three) that fill `gap` exactly, or None."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._choose(int(sizes[0]), gap) if len(sizes) else None

    def _choose(self, n_pieces: int, gap: int) -> Counter | None:
        """Pick pieces that sum to `gap`, preferring common lengths to keep more sums reachable."""
        if not self._ways[n_pieces, gap]:
            return None
        if n_pieces == 0:
            return Counter()
        lengths = np.arange(-(-gap // n_pieces), gap + 1)
        lengths = lengths[
            (self.stock[lengths] > 0) & (self._ways[n_pieces - 1, gap - lengths] > 0)
        ]
        available = self.stock[lengths]
        if n_pieces == 2:
            available = np.minimum(available, self.stock[gap - lengths])
        for length in lengths[np.argsort(-available, kind="stable")].tolist():
            self.add({length: 1}, -1)
            rest = self._choose(n_pieces - 1, gap - length)
            self.add({length: 1})
            if rest is not None:
                return rest + Counter([length])
        return None


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns covering exactly the given pieces: full sequences first, then best fit."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}")
    index = ComplementIndex(counts, capacity)
    full_patterns, residual = [], Counter()
    while index.longest(capacity):
        lengths, gap = _fill_sequence(index, capacity)
        repeats = 1 + min(
            int(index.stock[length]) // count for length, count in lengths.items()
        )
        index.add(lengths, 1 - repeats)
        if gap:
            residual.update(
                {length: count * repeats for length, count in lengths.items()}
            )
        else:
            full_patterns.append(PackingPattern(lengths, repeats))
    return full_patterns + pack_best_fit(residual, capacity)


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Run best-fit decreasing, assigning equal-length pieces to identical sequences in bulk."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                (gap for gap, patterns in by_gap.items() if patterns and gap >= length),
                default=None,
            )
            target = by_gap[gap].pop() if gap else PackingPattern(Counter(), remaining)
            free_space = gap or capacity
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(target.repeats, remaining // per_sequence)
            extended = PackingPattern(
                target.lengths + Counter({length: per_sequence}), n_sequences
            )
            by_gap[free_space - per_sequence * length].append(extended)
            if gap and n_sequences < target.repeats:
                by_gap[gap].append(
                    PackingPattern(target.lengths, target.repeats - n_sequences)
                )
            remaining -= per_sequence * n_sequences
    return [pattern for gap in sorted(by_gap) for pattern in by_gap[gap]]


def _fill_sequence(index: ComplementIndex, capacity: int) -> tuple[Counter, int]:
    """Greedily take the longest pieces until a complement fills the gap or nothing fits."""
    lengths, gap = Counter(), capacity
    while length := index.longest(gap):
        index.add({length: 1}, -1)
        lengths[length] += 1
        gap -= length
        if (complement := index.complement(gap)) is not None:
            index.add(complement, -1)
            return lengths + complement, 0
    return lengths, gap
