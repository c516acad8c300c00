"""Wu-Manber search for multiple equal-length patterns ("A fast algorithm for multi-pattern searching", 1994).

Symbols are integers, such as word ids. The search hashes the last block of symbols in its window and looks up
how far the window can shift without skipping a match. When the shift is zero, the hash selects the candidate
patterns that end in that block, which are then verified against the text.
"""

import numpy as np

from costloom.llm.texts import extend_hash, high_bits

_MAX_BLOCK_LENGTH = 3

# Keep the shift table sparse so that hash collisions rarely shorten a shift.
_CELLS_PER_SYMBOL = 6

# The text is split into lanes of this many positions. Each lane has one window, and all advance in lockstep.
_LANE_SIZE = 256


class WuManber:
    """Shift and hash tables for distinct patterns, given as slices of `length` `symbols` at ascending `starts`.

    Patterns may overlap, so indexing every window of a text stores no more symbols than the text itself.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.symbols = symbols
        self.starts = starts.astype(np.int32)
        self.length = length
        self.block = min(_MAX_BLOCK_LENGTH, (self.length + 1) // 2)
        n_covered = int(np.minimum(np.diff(starts), length).sum() + length)
        self.table_bits = (_CELLS_PER_SYMBOL * n_covered).bit_length()

        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            1 << self.table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self.shifts[
                high_bits(self._hash(symbols, starts + offset), self.table_bits)
            ] = (max_shift - 1 - offset)

        keys = self._bucket_keys(symbols, starts)
        self.by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_key]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping ones."""
        starts = self._stops(text)
        keys = self._bucket_keys(text, starts)
        cursors = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, side="right")
        matches = np.full(len(starts), -1)
        pending = np.arange(len(starts))
        while len(pending := pending[cursors[pending] < bucket_ends[pending]]):
            pattern_ids = self.by_key[cursors[pending]]
            text_pos = starts[pending]
            pattern_pos = self.starts[pattern_ids]
            is_equal = np.ones(len(pattern_ids), bool)
            for offset in range(self.length):
                is_equal &= (
                    text[text_pos + offset] == self.symbols[pattern_pos + offset]
                )
            matches[pending[is_equal]] = pattern_ids[is_equal]
            pending = pending[~is_equal]
            cursors[pending] += 1
        return starts[matches >= 0], matches[matches >= 0]

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate matches, which are the windows with a zero shift."""
        n_windows = max(len(text) - self.length + 1, 0)
        starts = np.arange(0, n_windows, _LANE_SIZE)
        lane_ends = np.minimum(starts + _LANE_SIZE, n_windows)
        candidates = [starts[:0]]
        while len(starts):
            shifts = self.shifts[
                high_bits(
                    self._hash(text, starts + self.length - self.block), self.table_bits
                )
            ]
            candidates.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            starts, lane_ends = (
                starts[starts < lane_ends],
                lane_ends[starts < lane_ends],
            )
        return np.sort(np.concatenate(candidates))

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects the bucket, with the prefix hash, which filters within it."""
        suffix = self._hash(symbols, starts + self.length - self.block)
        prefix = self._hash(symbols, starts)
        return high_bits(suffix, 31) << 32 | high_bits(prefix, 32)

    def _hash(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.uint64(0)
        for offset in range(self.block):
            hashes = extend_hash(hashes, symbols[starts + offset])
        return hashes
