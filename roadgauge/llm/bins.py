"""Bin packing within a single task: best fit decreasing, improved by local search.

The search exchanges items between underfull bins whenever that increases the sum of squared bin
loads. This shifts load from light bins to heavy ones until some are empty (see Loh, Golden and
Wasil, "Solving the one-dimensional bin packing problem with a weight annealing heuristic", 2008).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def pack_best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the tightest-fitting bin and return each item's bin id."""
    bin_ids = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids[item] = bin_id
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids


def improve_packing(
    sizes: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Exchange items until reaching a local optimum or the lower bound on the number of bins.

    Each underfull bin in turn exchanges up to two items for one item from another underfull bin,
    choosing the highest gain. Every exchange increases a bounded integer, so the search terminates.
    """
    bin_ids = bin_ids.copy()
    loads = np.bincount(bin_ids, sizes).astype(np.int64)
    min_bins = -(-sizes.sum() // capacity)
    changed = loads > 0
    while changed.any() and np.count_nonzero(loads) > min_bins:
        movable = np.flatnonzero(loads[bin_ids] < capacity)
        movable = movable[np.argsort(sizes[movable], kind="stable")]
        item_sizes = sizes[movable]
        item_bins = bin_ids[movable]
        # A pair of bins with no improving exchange only needs rechecking after one of them changes.
        pending = np.flatnonzero(changed)
        changed = np.zeros(len(loads), bool)
        for bin_id in pending[np.argsort(loads[pending], kind="stable")]:
            while exchange := _find_best_exchange(
                bin_id, item_sizes, item_bins, loads, capacity
            ):
                removed, added = exchange
                other_bin = item_bins[added]
                delta = item_sizes[added] - item_sizes[removed].sum()
                item_bins[removed], item_bins[added] = other_bin, bin_id
                loads[bin_id] += delta
                loads[other_bin] -= delta
                changed[other_bin] = True
        bin_ids[movable] = item_bins
    return bin_ids


def _find_best_exchange(
    bin_id: int,
    sizes: np.ndarray,
    item_bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> tuple[list[int], int] | None:
    """Return a bin's best (items to remove, item to add), or None. ``sizes`` must be ascending."""
    if not 0 < loads[bin_id] < capacity:
        return None
    items = np.flatnonzero(item_bins == bin_id)
    item_sizes = sizes[items]
    # Keep at most two items of each size; more would only produce equivalent subsets.
    items = items[np.arange(len(items)) - np.searchsorted(item_sizes, item_sizes) < 2]
    size_by_item = dict(zip(items.tolist(), sizes[items].tolist()))
    subsets_by_size = {
        sum(map(size_by_item.get, subset)): subset
        for n in (2, 1, 0)
        for subset in combinations(size_by_item, n)
    }
    other_loads = loads[item_bins]
    free_space = capacity - other_loads
    is_candidate = (item_bins != bin_id) & (free_space > 0)
    best_exchange, best_gain = None, 0
    for subset_size, subset in subsets_by_size.items():
        n_fitting = np.searchsorted(
            sizes, subset_size + capacity - loads[bin_id], "right"
        )
        deltas = sizes[:n_fitting] - subset_size
        feasible = np.flatnonzero(
            is_candidate[:n_fitting] & (-deltas <= free_space[:n_fitting])
        )
        gains = deltas[feasible] * (
            deltas[feasible] + loads[bin_id] - other_loads[feasible]
        )
        if gains.max(initial=0) > best_gain:
            best_exchange = (list(subset), feasible[gains.argmax()])
            best_gain = gains.max()
    return best_exchange
