"""Configuration linear program (LP) for bin packing with few sizes (Gilmore and Gomory, 1961).

A *configuration* is a multiset of item sizes that fits in one bin. The LP chooses how many bins of
each configuration to use so that all demands are met with the fewest bins. The size of the LP
depends only on the number of distinct item sizes.
"""

import numpy as np

_TOLERANCE = 1e-7
# Every basis is a feasible packing, so it is safe to stop early.
_MAX_PIVOTS_PER_SIZE = 100


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the LP by column generation and return ``(configuration, bin count)`` pairs.

    Each configuration is a list of indices into ``sizes``. Bin counts are rounded down, which
    leaves at most one bin's worth of items per size unpacked.
    """
    num_sizes = len(sizes)
    basis = np.eye(num_sizes)
    basis_inverse = np.eye(num_sizes)
    # Perturb the demands so that the simplex method does not stall on degenerate pivots.
    bin_counts = demands + np.random.default_rng(0).uniform(0, 1e-4, num_sizes)
    config_pool = np.empty((0, capacity // sizes.min()), np.int64)
    for _ in range(_MAX_PIVOTS_PER_SIZE * num_sizes):
        dual_prices = np.append(basis_inverse.sum(axis=0), 0)
        if dual_prices[config_pool].sum(axis=1).max(initial=0) <= 1 + _TOLERANCE:
            config_pool = np.vstack(
                [config_pool, _solve_pricing_knapsack(sizes, dual_prices, capacity)]
            )
        config_values = dual_prices[config_pool].sum(axis=1)
        if config_values.max() <= 1 + _TOLERANCE:
            break
        entering = np.bincount(
            config_pool[config_values.argmax()], minlength=num_sizes + 1
        )[:num_sizes]
        direction = basis_inverse @ entering
        ratios = np.divide(
            bin_counts,
            direction,
            np.full(num_sizes, np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts -= ratios[leaving] * direction
        basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return [
        (
            np.repeat(np.arange(num_sizes), item_counts.astype(int)).tolist(),
            int(bin_count + 0.01),
        )
        for item_counts, bin_count in zip(basis, bin_counts)
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using dynamic programming.

    Index ``len(sizes)`` has a price of 0 and represents an empty slot.
    """
    padded_sizes = np.append(sizes, 0)
    capacity_after_item = np.arange(capacity - sizes.min() + 1)[:, None] - padded_sizes
    gain = np.where(capacity_after_item >= 0, dual_prices, -np.inf)
    best_values = np.zeros(len(capacity_after_item))
    choices = []
    for _ in range(capacity // sizes.min() - 1):
        values = best_values.take(capacity_after_item, mode="clip") + gain
        choices.append(values.argmax(axis=1))
        best_values = values.max(axis=1)

    size_indices = [np.arange(len(sizes))]
    remaining_capacity = capacity - sizes
    for choice in reversed(choices):
        size_indices.append(choice[remaining_capacity])
        remaining_capacity = remaining_capacity - padded_sizes[size_indices[-1]]
    return np.column_stack(size_indices)
