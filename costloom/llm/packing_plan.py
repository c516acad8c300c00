"""Build a sequence packing plan from a histogram of piece lengths.

A pattern is a small combination of lengths that fills a sequence exactly. Non-negative least squares determines
how often to repeat each pattern to cover the histogram (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). Repeat counts are rounded, and the remaining pieces are packed by best-fit decreasing.

Running time and plan size depend only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_MAX_PIECES_PER_PATTERN = 8
_PATTERNS_PER_LENGTH = 24
_SOLVER_ITERATIONS = 60

# Each refit retains the patterns that account for this fraction of the repeats. Fewer patterns reduce rounding loss.
_RETAINED_FRACTION = 0.8
_NUM_REFITS = 4


class Pattern(NamedTuple):
    """A sequence layout used `repeats` times. `parts` lists its pieces in order as (length, copies) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns with exactly `histogram[n]` slots for each length n >= 1. The last index is the capacity."""
    candidates = enumerate_patterns(histogram)
    repeats = fit_repeats(candidates, histogram)
    for _ in range(_NUM_REFITS):
        keep_mask = _select_top_patterns(candidates[:, 0], repeats)
        candidates = candidates[keep_mask]
        repeats = fit_repeats(candidates, histogram, repeats[keep_mask])
    fitted_patterns, residual = _round_repeats(candidates, repeats, histogram)
    return fitted_patterns + pack_best_fit_decreasing(residual)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return rows of observed lengths that sum to the capacity, each sorted descending and zero-padded.

    All patterns of one or two pieces are included. Three-piece patterns alone would exceed a million at a capacity
    of 4096, so each length seeds a fixed number of larger patterns, with other lengths sampled from the histogram.
    """
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    is_observed = histogram > 0
    cumulative_counts = np.cumsum(histogram)
    seed_lengths = np.repeat(np.flatnonzero(is_observed), _PATTERNS_PER_LENGTH)
    pattern_sizes = (
        2
        + np.arange(len(seed_lengths))
        % _PATTERNS_PER_LENGTH
        * (_MAX_PIECES_PER_PATTERN - 1)
        // _PATTERNS_PER_LENGTH
    )
    patterns = np.zeros((len(seed_lengths), _MAX_PIECES_PER_PATTERN), np.int64)
    patterns[:, 0] = seed_lengths
    for slot in range(1, _MAX_PIECES_PER_PATTERN - 1):
        n_eligible = cumulative_counts[capacity - patterns.sum(axis=1)]
        sampled_lengths = np.searchsorted(
            cumulative_counts, rng.random(len(patterns)) * n_eligible, "right"
        )
        patterns[:, slot] = np.where(
            (slot < pattern_sizes - 1) & (n_eligible > 0), sampled_lengths, 0
        )
    patterns[:, -1] = capacity - patterns.sum(axis=1)
    return np.unique(
        -np.sort(
            -patterns[is_observed[patterns[:, -1]] | (patterns[:, -1] == 0)], axis=1
        ),
        axis=0,
    )


def fit_repeats(
    patterns: np.ndarray,
    histogram: np.ndarray,
    initial_repeats: np.ndarray | None = None,
    steps: int = _SOLVER_ITERATIONS,
) -> np.ndarray:
    """Fit non-negative repeat counts that best match the histogram, weighting each error by piece length.

    Uses accelerated projected gradient descent, which never materializes the full pattern-by-length matrix.
    """
    weights = np.arange(len(histogram), dtype=np.float64)

    def compute_gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        slot_counts = np.bincount(
            patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram)
        )
        return (weights * (slot_counts - target))[patterns].sum(axis=1)

    repeats = lookahead = (
        np.zeros(len(patterns)) if initial_repeats is None else initial_repeats
    )
    step_sizes = 1 / compute_gradient(np.ones(len(patterns)), 0)
    for step in range(steps):
        previous, repeats = repeats, np.maximum(
            lookahead - step_sizes * compute_gradient(lookahead, histogram), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _select_top_patterns(
    leading_lengths: np.ndarray, repeats: np.ndarray
) -> np.ndarray:
    """Return a mask of the most used patterns that cover `_RETAINED_FRACTION` of each leading length's repeats."""
    order = np.lexsort((-repeats, leading_lengths))
    totals = np.bincount(leading_lengths, repeats)
    repeats_before = np.empty(len(order))
    repeats_before[order] = np.cumsum(repeats[order]) - repeats[order]
    return (repeats > 0) & (
        repeats_before - (np.cumsum(totals) - totals)[leading_lengths]
        < _RETAINED_FRACTION * totals[leading_lengths]
    )


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], np.ndarray]:
    """Round the repeat counts, capped by the available pieces, and return the plan and the residual histogram."""
    residual, plan = histogram.copy(), []
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        parts = tuple(Counter(filter(None, patterns[idx].tolist())).items())
        n_sequences = min(
            round(repeats[idx]),
            *(int(residual[length]) // copies for length, copies in parts)
        )
        if n_sequences:
            plan.append(Pattern(parts, n_sequences))
            for length, copies in parts:
                residual[length] -= n_sequences * copies
    return plan, residual


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are batched."""
    capacity = len(histogram) - 1
    bins_by_free_space = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            idx = bisect_left(bins_by_free_space, (length,))
            free_space, parts, repeats = (
                bins_by_free_space.pop(idx)
                if idx < len(bins_by_free_space)
                else (capacity, (), n_remaining)
            )
            copies = min(free_space // length, n_remaining)
            n_sequences = min(repeats, n_remaining // copies)
            insort(
                bins_by_free_space,
                (free_space - copies * length, (*parts, (length, copies)), n_sequences),
            )
            if parts and n_sequences < repeats:
                insort(bins_by_free_space, (free_space, parts, repeats - n_sequences))
            n_remaining -= n_sequences * copies
    return [Pattern(parts, repeats) for _, parts, repeats in bins_by_free_space]
