"""Multiway number partitioning: Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# Each failed attempt increases the window count by at least this fraction, which bounds the number of retries.
_MIN_GROWTH_RATE = 0.002


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into a small number of balanced windows within ``capacity`` and return each window's item indices.

    Starts from the lower bound on the window count and adds windows until none exceeds the capacity.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Every size must lie between 1 and the capacity, {capacity}")
    num_windows = math.ceil(sum(sizes) / capacity)
    while True:
        windows = partition(sizes, num_windows)
        excess = sum(load - capacity for load, _ in windows if load > capacity)
        if not excess:
            return [sorted(items) for _, items in windows]
        num_windows += math.ceil(max(excess / capacity, _MIN_GROWTH_RATE * num_windows))


def partition(sizes: Sequence[int], num_windows: int) -> list[tuple[int, list[int]]]:
    """Partition items into ``num_windows`` balanced windows and return (load, item indices) for each non-empty one.

    Each item starts as its own partial partition. The two with the greatest imbalance are merged, pairing the heaviest
    window of one with the lightest of the other and so on, until one is left. A partial partition is a heap of only
    its non-empty windows, so the cost of a merge scales with the size of the smaller one.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapify(partials)
    while len(partials) > 1:
        (_, partial_id, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            partials
        ), heappop(partials)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)
        # Each side's heaviest windows pair with the other's empty windows, so only the lightest need merging.
        num_merges = max(0, len(larger) + len(smaller) - num_windows)
        smaller.sort()
        lightest = [heappop(larger) for _ in range(num_merges)]
        for (load, items), (other_load, other_items) in zip(
            lightest, reversed(smaller[:num_merges])
        ):
            heappush(larger, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        for window in smaller[num_merges:]:
            heappush(larger, window)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(partials, (min_load - max_load, partial_id, max_load, larger))
    return partials[0][3] if partials else []
