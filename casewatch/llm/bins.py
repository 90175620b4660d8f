"""Best-fit decreasing bin packing for one partition of items, and lower bounds on the optimal bin count."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Maximum number of steps in the staircase functions tried for the lower bound.
MAX_STEPS = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index. Items are placed longest first, each in the fullest bin it fits."""
    bins = np.empty(len(lengths), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if (pos := bisect_left(free_spaces, length)) == len(free_spaces):
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[pos]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[pos]
        bins[item] = bin_id
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual-feasible function transforms lengths so that items that fit in a bin still fit, so the transformed total
    also gives a bound. This returns the best bound from two families by Fekete and Schepers (2001).
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    n_below, total_below = (
        np.append(0, np.cumsum(values)) for values in (counts, counts * sizes)
    )

    # Items shorter than the cutoff count as zero; items that leave less free space than the cutoff count as a full bin.
    low = np.arange(capacity // 2 + 1)
    high = capacity - low + 1
    cutoff_bounds = (
        len(lengths)
        - n_below[high]
        + _ceil_div(total_below[high] - total_below[low], capacity)
    )

    # With k steps, each full 1/(k + 1) of a bin in a length counts as 1/k of a bin. Exact multiples are unchanged.
    steps = np.arange(1, MAX_STEPS + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    staircase_bounds = _ceil_div(
        np.where(remainder == 0, sizes * steps, quotient * capacity) @ counts,
        capacity * steps[:, 0],
    )
    return int(max(cutoff_bounds.max(), staircase_bounds.max()))


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray | int) -> np.ndarray:
    return -(-dividend // divisor)
