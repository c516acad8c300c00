"""Count pairs of frequency-ranked ids.

The co-occurrence matrix is split into 256 x 256 tiles. Since frequent ids are small, most occurrences fall into
a few dense tiles near the origin. These are counted by direct addressing, with no hashing or sorting. The remaining
tiles are sparse and are counted as sorted coordinate lists.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SIDE_BITS = 8
_CELL_BITS = 2 * _SIDE_BITS
_SIDE_MASK = (1 << _SIDE_BITS) - 1

# A tile is dense if it has at least one occurrence per 4 cells, so dense tiles use at most 4 cells per occurrence.
DENSE_THRESHOLD = 1 << _CELL_BITS >> 2


class PairCounts(NamedTuple):
    """Distinct pairs and their counts. `slots` maps each input occurrence to the index of its pair."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    slots: np.ndarray


def count_pairs(
    left: np.ndarray,
    right: np.ndarray,
    weights: np.ndarray,
    dense_threshold: int = DENSE_THRESHOLD,
) -> PairCounts:
    """Sum `weights` per distinct pair. Weights must be positive, and ids may be up to 2**39."""
    n_columns = (right.max(initial=0) >> _SIDE_BITS) + 1
    tile_keys = (left >> _SIDE_BITS) * n_columns + (right >> _SIDE_BITS)
    tiles = pa.array(tile_keys).dictionary_encode().indices.to_numpy()
    cells = ((left & _SIDE_MASK) << _SIDE_BITS | right & _SIDE_MASK).astype(np.int32)
    is_dense = np.bincount(tiles) >= dense_threshold
    slots = np.empty(len(left), np.int32)

    dense = np.flatnonzero(is_dense[tiles])
    addresses = (np.cumsum(is_dense) - 1)[tiles[dense]] << _CELL_BITS | cells[dense]
    histogram = np.bincount(addresses, weights[dense])
    slots[dense] = np.cumsum(histogram > 0, dtype=np.int32)[addresses] - 1
    dense_counts = histogram[histogram > 0].astype(np.int64)

    sparse = np.flatnonzero(~is_dense[tiles])
    addresses = tiles[sparse].astype(np.int64) << _CELL_BITS | cells[sparse]
    order = np.argsort(addresses)
    sparse = sparse[order]
    is_first = np.diff(addresses[order], prepend=-1) > 0
    slots[sparse] = len(dense_counts) + np.cumsum(is_first) - 1
    counts = np.concatenate(
        [dense_counts, np.add.reduceat(weights[sparse], np.flatnonzero(is_first))]
    )

    unique_indices = np.empty(len(counts), np.int64)
    unique_indices[slots] = np.arange(len(left))
    return PairCounts(left[unique_indices], right[unique_indices], counts, slots)
