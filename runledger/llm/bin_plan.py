"""Bin packing on a size histogram: Martello and Toth's reduction, then best fit decreasing.

Items of the same size are interchangeable, as are bins with the same contents. Running time and
plan size therefore depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

# The dominance checks consider one item plus at most three others.
_MAX_COPIES_PER_SIZE = 4


class BinGroup(NamedTuple):
    """A group of `count` identical bins, each holding items of `sizes` in descending order."""

    sizes: tuple[int, ...]
    count: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack `counts[size]` items of each size into bins. Sizes range from 1 to `capacity`."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining counts.

    Set A dominates set B if B can be partitioned so that each subset is no larger than a distinct
    item of A. A set that dominates every set with the same first item can safely be fixed as a bin.
    Removing items preserves dominance, so the bin is repeated as often as the counts allow.
    """
    remaining, fixed_bins = +Counter(counts), []
    while True:
        num_fixed_before = len(fixed_bins)
        items = _expand_sorted_items(remaining)
        for size in sorted(remaining, reverse=True):
            while remaining[size]:
                candidates = items.copy()
                del candidates[bisect_left(candidates, size)]
                completion = _find_dominant_completion(candidates, capacity - size)
                if completion is None:
                    break
                sizes = tuple(sorted((size, *completion), reverse=True))
                count = min(
                    remaining[item_size] // sizes.count(item_size)
                    for item_size in sizes
                )
                fixed_bins.append(BinGroup(sizes, count))
                for item_size in sizes:
                    remaining[item_size] -= count
                    size_slice = slice(
                        bisect_left(items, item_size), bisect_right(items, item_size)
                    )
                    items[size_slice] = [item_size] * min(
                        remaining[item_size], _MAX_COPIES_PER_SIZE
                    )
        if len(fixed_bins) == num_fixed_before:
            return fixed_bins, +remaining


def _expand_sorted_items(counts: Counter) -> list[int]:
    return [
        size
        for size in sorted(counts)
        for _ in range(min(counts[size], _MAX_COPIES_PER_SIZE))
    ]


def _find_dominant_completion(
    items: list[int], free_space: int
) -> tuple[int, ...] | None:
    """Return up to two of the ascending `items` that dominate all other completions, or None."""
    items = items[: bisect_right(items, free_space)]
    if not items:
        return ()
    largest = items[-1]
    if largest == free_space:
        return (largest,)
    if len(items) >= 3 and sum(items[:3]) <= free_space:
        return None

    # Past this point, at most two items fit together.
    num_pairable = min(bisect_right(items, free_space - largest), len(items) - 1)
    if num_pairable == 0:
        return (largest,) if _max_pair_sum(items, free_space) <= largest else None
    # Any pair with an item no larger than `second` is dominated element-wise.
    second = items[num_pairable - 1]
    larger_items = items[num_pairable:-1]
    return (
        (largest, second)
        if _max_pair_sum(larger_items, free_space) <= largest
        else None
    )


def _max_pair_sum(items: list[int], limit: int) -> int:
    """Return the largest sum of two of the ascending `items` within `limit`, or 0 if none fits."""
    best, low, high = 0, 0, len(items) - 1
    while low < high and best < limit:
        total = items[low] + items[high]
        if total > limit:
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, in descending size order, to the fullest bin that can hold it.

    A bin that receives an item remains the best fit for that size until it runs out of space.
    Groups of identical bins can therefore be filled in bulk, and each size splits one group.
    """
    # Sorted (free_space, sizes, count) tuples, initialized with one empty bin per item.
    groups = [(capacity, (), sum(counts.values()))]
    for size in sorted(counts, reverse=True):
        remaining = counts[size]
        while remaining:
            free_space, sizes, count = groups.pop(bisect_left(groups, (size,)))
            per_bin = min(free_space // size, remaining)
            num_filled = min(count, remaining // per_bin)
            insort(
                groups,
                (free_space - per_bin * size, sizes + (size,) * per_bin, num_filled),
            )
            if num_filled < count:
                insort(groups, (free_space, sizes, count - num_filled))
            remaining -= per_bin * num_filled
    return [BinGroup(sizes, count) for _, sizes, count in groups if sizes]
