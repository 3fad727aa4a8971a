"""Bin packing on a histogram of item sizes. Time and memory depend only on the bin capacity."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, each holding the (size, item count) pairs in ``runs``."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def compute_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    if any(not 0 < size <= capacity for size in histogram):
        raise ValueError(f"sizes must lie between 1 and the capacity of {capacity}")
    fixed_patterns, remaining = dominance_reduction(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def dominance_reduction(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins that belong to an optimal packing, and a histogram of the remaining items.

    Follows Martello and Toth (1990). A set that dominates every other feasible set containing a
    given item stays dominant as items are removed, so it is fixed as many times as counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns: list[BinPattern] = []
    prev_num_patterns = -1
    while len(patterns) > prev_num_patterns:
        prev_num_patterns = len(patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (
                dominant := Counter(_find_dominant_set(size, counts, capacity))
            ):
                num_bins = int(
                    min(counts[item_size] // n for item_size, n in dominant.items())
                )
                counts[list(dominant)] -= np.array(list(dominant.values())) * num_bins
                patterns.append(BinPattern(tuple(dominant.items()), num_bins))
    return patterns, {
        size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
    }


def _find_dominant_set(size: int, counts: np.ndarray, capacity: int) -> list[int]:
    """Return a dominant set of up to three sizes including ``size``, or [] if none is proven."""
    residual = capacity - size
    available = counts[: residual + 1] - (np.arange(residual + 1) == size)
    # The checks below need at most four items of each size.
    candidates = np.repeat(np.arange(residual + 1), np.minimum(available, 4))
    if not len(candidates):
        return [size]
    largest = int(candidates[-1])
    max_extra_items = np.searchsorted(np.cumsum(candidates[:3]), residual, "right")
    if largest == residual or max_extra_items == 1:
        return [size, largest]
    if max_extra_items > 2:
        return []

    # Pair each candidate with the largest earlier one that also fits, then find the maximum load.
    num_fitting = np.searchsorted(candidates, residual - candidates, "right")
    pair_indices = np.minimum(num_fitting, np.arange(len(candidates))) - 1
    pair_loads = np.where(pair_indices >= 0, candidates + candidates[pair_indices], 0)
    if largest >= pair_loads.max():
        return [size, largest]
    # The largest item's pair must also dominate pairs whose items both exceed its second item.
    second = int(candidates[pair_indices[-1]])
    alternative = candidates[:-1][candidates[:-1] > second][:2]
    if pair_loads[-1] == pair_loads.max() and (
        len(alternative) < 2 or alternative.sum() > residual
    ):
        return [size, largest, second]
    return []


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack items with best-fit decreasing, processing identical bins as a group.

    The best-fit bin for an item remains the best fit for further items of that size until no more
    fit, so each size adds at most two patterns.
    """
    by_residual: defaultdict[int, list[BinPattern]] = defaultdict(list)
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            residual = next(
                (r for r in range(size, capacity) if by_residual[r]), capacity
            )
            per_bin = residual // size
            runs, num_bins = (
                by_residual[residual].pop()
                if residual < capacity
                else ((), -(-remaining // per_bin))
            )
            while num_bins and remaining:
                count = min(per_bin, remaining)
                bins_used = min(num_bins, remaining // count)
                by_residual[residual - count * size].append(
                    BinPattern((*runs, (size, count)), bins_used)
                )
                num_bins -= bins_used
                remaining -= bins_used * count
            if num_bins:
                by_residual[residual].append(BinPattern(runs, num_bins))
    return [
        pattern for residual in sorted(by_residual) for pattern in by_residual[residual]
    ]
