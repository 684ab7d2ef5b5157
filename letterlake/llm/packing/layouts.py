"""Bin packing of pieces into sequences, planned from a histogram of piece lengths.

There are at most `capacity` distinct lengths, so neither the runtime nor the plan size grows with the corpus.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingStrategy:
    """Heuristic settings: the maximum pieces used to fill a gap, and whether evenly sized combinations come first.

    A gap with no exact complement is filled by best fit, immediately if `eager` and otherwise in a final pass.
    """

    max_pieces: int = 3
    even_first: bool = True
    eager: bool = False


# Evenly sized triples save the shortest pieces for last and suit most corpora. The others help when those are scarce.
STRATEGIES = (
    PackingStrategy(),
    PackingStrategy(even_first=False, eager=True),
    PackingStrategy(max_pieces=1, eager=True),
)


@dataclass(frozen=True)
class SequenceLayout:
    """A layout shared by `sequences` sequences, each containing `pieces[length]` pieces of each length."""

    pieces: Counter
    sequences: int


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Plan layouts that use every piece exactly once: exact fits first, then best fit for the remainder.

    Each sequence starts with the longest piece, and its gap is filled by up to three pieces that sum to it exactly.
    Until such a complement exists, the longest piece that fits is added. Returns the plan with the fewest sequences,
    breaking ties by `STRATEGIES` order and stopping early once a plan reaches the lower bound.
    """
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    plans = {}
    for strategy in STRATEGIES:
        plan = _plan_from_inventory(_PieceInventory(counts, capacity, strategy))
        plans.setdefault(sum(layout.sequences for layout in plan), plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


class _PieceInventory:
    """Available piece counts, with a hash index from (number of pieces, total length) to length combinations.

    An entry stores the longest length of each combination; the rest is found in an entry with one piece fewer.
    Entries are built lazily. Counts only decrease, so anything no longer `possible` is pruned permanently.
    """

    def __init__(
        self, counts: Mapping[int, int], capacity: int, strategy: PackingStrategy
    ):
        self.capacity, self.strategy = capacity, strategy
        self.available = np.zeros(capacity + 1, np.int64)
        self.available[list(counts)] = list(counts.values())
        self.index: dict[tuple[int, int], np.ndarray] = {}
        self.possible = np.ones((strategy.max_pieces + 1, capacity + 1), bool)
        self.possible[0, 1:], self.possible[1] = False, self.available > 0

    def next_sequence(self, longest: int) -> Counter | None:
        """Select available pieces for a sequence starting with length `longest`, or return None to defer it."""
        pieces = Counter()
        gap = self.capacity
        remaining = self.available.copy()
        copies_to_add = self._opening_copies(longest)
        while longest:
            pieces[longest] += copies_to_add
            remaining[longest] -= copies_to_add
            gap -= copies_to_add * longest
            for size in range(self.strategy.max_pieces + 1):
                for complement in map(Counter, self._combinations(size, gap)):
                    if all(
                        remaining[length] >= copies
                        for length, copies in complement.items()
                    ):
                        return pieces + complement
            longest = int(
                np.flatnonzero(remaining[: min(gap, longest) + 1]).max(initial=0)
            )
            copies_to_add = 1
        return pieces if self.strategy.eager else None

    def consume(self, pieces: Counter) -> SequenceLayout:
        """Deduct a combination from the inventory as many times as possible and return the resulting layout."""
        num_sequences = min(
            int(self.available[length]) // copies for length, copies in pieces.items()
        )
        for length, copies in pieces.items():
            self.available[length] -= copies * num_sequences
            self.possible[1, length] = self.available[length] > 0
        return SequenceLayout(pieces, num_sequences)

    def _opening_copies(self, length: int) -> int:
        """Return how many pieces of this length must share a sequence so that shorter pieces can fill every gap."""
        count = int(self.available[length])
        total_tokens = int(self.available[: length + 1] @ np.arange(length + 1))
        return min(
            math.ceil(count * self.capacity / total_tokens),
            self.capacity // length,
            count,
        )

    def _combinations(
        self, size: int, total: int, max_length: float = math.inf
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-increasing tuples of `size` available lengths, each at most `max_length`, that sum to `total`."""
        if not self.possible[size, total]:
            return
        if size == 0:
            yield ()
            return
        candidates = self.index.get((size, total))
        if candidates is None:
            candidates = np.arange(math.ceil(total / size), total + 1, dtype=np.int32)
        candidates = self.index[size, total] = candidates[
            self.possible[1, candidates] & self.possible[size - 1, total - candidates]
        ]
        self.possible[size, total] = len(candidates) > 0
        for first in map(
            int,
            candidates[candidates <= max_length][
                :: 1 if self.strategy.even_first else -1
            ],
        ):
            for rest in self._combinations(size - 1, total - first, first):
                yield first, *rest


def _plan_from_inventory(inventory: _PieceInventory) -> list[SequenceLayout]:
    lengths = np.flatnonzero(inventory.available).tolist()
    layouts = []
    for longest in reversed(lengths):
        while inventory.available[longest] and (
            pieces := inventory.next_sequence(longest)
        ):
            layouts.append(inventory.consume(pieces))
    remaining_counts = {
        length: int(inventory.available[length])
        for length in lengths
        if inventory.available[length]
    }
    return layouts + _best_fit_decreasing(remaining_counts, inventory.capacity)


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each piece, longest first, to the fullest sequence it fits. Identical sequences are filled in bulk."""
    layouts_by_gap = defaultdict(
        list, {capacity: [SequenceLayout(Counter(), sum(counts.values()))]}
    )
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                gap
                for gap, layouts in layouts_by_gap.items()
                if gap >= length and layouts
            )
            best_fit = layouts_by_gap[gap].pop()
            copies = min(gap // length, remaining)
            num_filled = min(best_fit.sequences, remaining // copies)
            layouts_by_gap[gap - copies * length].append(
                SequenceLayout(best_fit.pieces + Counter({length: copies}), num_filled)
            )
            if num_filled < best_fit.sequences:
                layouts_by_gap[gap].append(
                    SequenceLayout(best_fit.pieces, best_fit.sequences - num_filled)
                )
            remaining -= num_filled * copies
    return [
        layout
        for layouts in layouts_by_gap.values()
        for layout in layouts
        if layout.pieces
    ]
