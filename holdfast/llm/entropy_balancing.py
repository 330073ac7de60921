"""Entropy balancing of sampling rates to meet word count targets (Hainmueller, 2012).

The rates minimise relative entropy from uniform sampling under three constraints: no rate exceeds
``max_rate``, each source meets its target, and each stratum (e.g. a language) keeps its share of
the words. The solution has the form ``min(max_rate, scale[source] * exp(tilt[stratum]))``, and its
parameters minimise a convex dual.

Source targets are hard constraints. Stratum shares may conflict with them, so they are relaxed with
a ridge term in the dual. There may be millions of sources, but their block of the Hessian is
diagonal. Each task therefore solves for its own sources' scales and returns only the gradient and
the Schur complement for the few tilts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.tasks import Columns, to_list_array, map_batches, to_matrix

_MAX_NEWTON_STEPS = 50
# The solver has converged when a step would change no rate by more than this fraction.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class _DualEvaluation:
    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def newton_step(self) -> np.ndarray:
        return -np.linalg.solve(self.hessian, self.gradient)


def compute_balanced_rates(
    sources: DataFrame, stratum_targets: np.ndarray, max_rate: float, slack: float
) -> DataFrame:
    """Return each ``source_key`` with its per-stratum sampling ``rates``.

    ``sources`` provides each source's ``target`` and its per-stratum word counts in ``words``.
    A stratum's relative deviation from its target is ``slack`` times its tilt.
    """
    sources = sources.select("source_key", "words", "target")
    tilts = np.zeros(len(stratum_targets))
    if np.count_nonzero(stratum_targets) > 1:
        # Round to remove floating-point noise that depends on summation order.
        tilts = _minimise_dual(sources, stratum_targets, max_rate, slack).round(6)

    def compute_partition_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            uncapped_rates = _compute_uncapped_rates(
                to_matrix(batch["words"]), batch["target"].to_numpy(), tilts, max_rate
            )
            rates = to_list_array(
                np.minimum(uncapped_rates, max_rate).ravel(),
                np.full(len(uncapped_rates), len(tilts)),
            )
            yield batch["source_key"], rates

    return map_batches(
        sources, compute_partition_rates, "source_key string, rates array<double>"
    )


def _minimise_dual(
    sources: DataFrame, stratum_targets: np.ndarray, max_rate: float, slack: float
) -> np.ndarray:
    """Find the tilts that minimise the dual using Newton's method with backtracking."""
    tilts = np.zeros(len(stratum_targets))
    dual = _evaluate_dual(tilts, sources, stratum_targets, max_rate, slack)
    step = dual.newton_step
    for _ in range(_MAX_NEWTON_STEPS):
        if np.abs(step).max() < _TOLERANCE:
            break
        step /= max(1, np.abs(step).max() / 4)
        trial = _evaluate_dual(tilts + step, sources, stratum_targets, max_rate, slack)
        if trial.value < dual.value:
            tilts = tilts + step
            dual = trial
            step = trial.newton_step
        else:
            step /= 2
    return tilts


def _evaluate_dual(
    tilts: np.ndarray,
    sources: DataFrame,
    stratum_targets: np.ndarray,
    max_rate: float,
    slack: float,
) -> _DualEvaluation:
    """Compute the dual's value, gradient and Hessian in one pass, collecting one row per task."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        value = 0.0
        sampled_words = np.zeros(len(tilts))
        hessian = np.zeros((len(tilts), len(tilts)))
        for batch in batches:
            word_counts = to_matrix(batch["words"])
            source_targets = batch["target"].to_numpy()
            uncapped_rates = _compute_uncapped_rates(
                word_counts, source_targets, tilts, max_rate
            )
            rates = np.minimum(uncapped_rates, max_rate)
            log_rates = np.log(rates, np.zeros_like(rates), where=rates > 0)
            value += (word_counts * rates * (1 + tilts - log_rates)).sum()
            sampled_words += (word_counts * rates).sum(axis=0)
            words_below_cap = np.where(
                uncapped_rates < max_rate, word_counts * uncapped_rates, 0
            )
            shares = words_below_cap / np.maximum(
                words_below_cap.sum(axis=1, keepdims=True), 1e-300
            )
            hessian += np.diag(words_below_cap.sum(axis=0)) - words_below_cap.T @ shares
        yield [value], [sampled_words], [hessian.ravel()]

    schema = "value double, taken array<double>, hessian array<double>"
    partial_sums = map_batches(sources, aggregate_partition, schema).collect()
    value, sampled_words, hessian = (
        np.sum(column, axis=0) for column in zip(*partial_sums)
    )
    ridge = slack * np.maximum(stratum_targets, 1)
    return _DualEvaluation(
        value - stratum_targets @ tilts + ridge @ tilts**2 / 2,
        sampled_words - stratum_targets + ridge * tilts,
        hessian.reshape(len(tilts), -1) + np.diag(ridge),
    )


def _compute_uncapped_rates(
    word_counts: np.ndarray,
    source_targets: np.ndarray,
    tilts: np.ndarray,
    max_rate: float,
) -> np.ndarray:
    """Scale each source to meet its target and return the rates before clipping to ``max_rate``.

    The sampled word count is concave and piecewise linear in the scale, so Newton's method,
    started at zero, is exact after at most one step per stratum.
    """
    tilt_factors = np.exp(tilts)
    scales = np.zeros(len(word_counts))
    is_capped = np.zeros(word_counts.shape, bool)
    while True:
        slope = np.where(is_capped, 0, word_counts * tilt_factors).sum(axis=1)
        remaining_targets = source_targets - max_rate * (word_counts * is_capped).sum(
            axis=1
        )
        scales = np.maximum(
            scales, np.divide(remaining_targets, slope, scales.copy(), where=slope > 0)
        )
        rates = np.outer(scales, tilt_factors)
        if np.array_equal(is_capped, rates >= max_rate):
            return rates
        is_capped = rates >= max_rate
