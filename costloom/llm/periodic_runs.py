"""Detect and collapse periodic runs in text, such as a phrase repeated many times in a row.

A run is a span of words with minimal period q and length at least 2q that cannot be extended in either direction.
Texts are first compressed into a grammar. Every run crosses the boundary between the two symbols of the lowest
nonterminal that derives all of it, so each nonterminal is searched once, however often it is used (I et al.,
"Detecting regularities on grammar-compressed strings", 2015; Main and Lorentz, 1984). Its runs are then copied to
each of its occurrences, and partial runs found in lower nonterminals are merged into the run that contains them.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from costloom.llm.grammar import Grammar, re_pair
from costloom.llm.texts import (
    sizes_to_offsets,
    map_texts,
    offsets_to_segment_ids,
    expand_ranges,
    make_struct_array,
    split_on_separators,
)

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)

_PERIODS_PER_BATCH = 1 << 20

# Store IDs for blocks of 1, 4, 16, ... words, which uses half the memory of storing every power of two.
_BLOCK_GROWTH = 4


class Runs(NamedTuple):
    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray


def periodic_runs(text: Column | str, min_words: int = 12) -> Column:
    """Return a struct of the `runs` of at least `min_words` words and the text `collapsed` to one period per run.

    Words are split on ASCII whitespace and compared exactly. Each run has a `start` (zero-based word index),
    a `length` and a `period`. Runs may overlap and are sorted by start, then period. `collapsed` drops every word
    that falls in a run after its first period and joins the rest with single spaces. A null, empty or blank text
    has no runs and collapses to an empty string. Each text is processed whole, using about 100 bytes of memory
    per word, or a few times that for a single long run.
    """
    return map_texts(
        text, partial(_compute_run_structs, min_words=min_words), _RESULT_SCHEMA
    )


def _compute_run_structs(texts: pa.Array, min_words: int) -> pa.StructArray:
    words, text_offsets = split_on_separators(texts)[:2]
    runs = find_runs(
        words.dictionary_encode().indices.to_numpy(), text_offsets, min_words
    )
    run_offsets = np.searchsorted(runs.starts, text_offsets)
    relative_starts = runs.starts - text_offsets[offsets_to_segment_ids(run_offsets)]
    run_structs = make_struct_array(
        start=relative_starts, length=runs.stops - runs.starts, period=runs.periods
    )

    start_counts, stop_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (runs.starts + runs.periods, runs.stops)
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    retained_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[text_offsets],
        words.filter(keep_mask).cast(pa.string()),
    )
    return make_struct_array(
        runs=pa.ListArray.from_arrays(run_offsets, run_structs),
        collapsed=pc.binary_join(retained_words, " "),
    )


def find_runs(word_ids: np.ndarray, text_offsets: np.ndarray, min_words: int) -> Runs:
    """Find the runs in the texts delimited by `text_offsets`, sorted by start and period."""
    grammar = re_pair(word_ids, text_offsets, max(min_words, 2))
    grammar = grammar.where(np.argsort(grammar.rules, kind="stable"))
    _, first_uses, n_uses = np.unique(
        grammar.rules, return_index=True, return_counts=True
    )
    rule_indices, relative_runs = _find_crossing_runs(
        grammar.where(first_uses), _Matcher(word_ids, text_offsets), min_words
    )

    copies = n_uses[rule_indices]
    shifts = grammar.starts[expand_ranges(first_uses[rule_indices], copies)]
    starts, stops, periods = (np.repeat(column, copies) for column in relative_runs)
    return _merge_contained_runs(Runs(starts + shifts, stops + shifts, periods))


def _find_crossing_runs(
    nonterminals: Grammar, matcher: "_Matcher", min_words: int
) -> tuple[np.ndarray, Runs]:
    """Find runs crossing each nonterminal's boundary. Return rule indices and runs relative to each rule's expansion.

    A crossing run repeats the word after the boundary one period earlier or later, so the only candidate
    periods are the distances to that word's other occurrences.
    """
    first_indices, counts = matcher.occurrences(
        nonterminals.middles, nonterminals.starts, nonterminals.stops
    )
    candidate_offsets = sizes_to_offsets(counts)
    run_batches = [np.zeros((4, 0), np.int64)]
    for batch_start in range(0, candidate_offsets[-1], _PERIODS_PER_BATCH):
        candidates = np.arange(
            batch_start, min(batch_start + _PERIODS_PER_BATCH, candidate_offsets[-1])
        )
        rule_idx = np.searchsorted(candidate_offsets, candidates, "right") - 1
        match_pos = matcher.by_word[
            first_indices[rule_idx] + candidates - candidate_offsets[rule_idx]
        ]
        is_other_occurrence = match_pos != nonterminals.middles[rule_idx]
        rule_idx = rule_idx[is_other_occurrence]
        match_pos = match_pos[is_other_occurrence]
        _, rule_start, boundary, rule_stop = nonterminals.where(rule_idx)
        left = np.minimum(match_pos, boundary)
        right = np.maximum(match_pos, boundary)
        start = left - matcher.behind(left, right, left - rule_start)
        stop = right + matcher.ahead(left, right, rule_stop - right)
        is_run = stop - start >= np.maximum(min_words, 2 * (right - left))
        run_batches.append(
            _keep_minimal_periods(
                np.stack(
                    [rule_idx, start - rule_start, stop - rule_start, right - left]
                )[:, is_run]
            )
        )
    rule_indices, *runs = _keep_minimal_periods(np.concatenate(run_batches, axis=1))
    return rule_indices, Runs(*runs)


def _keep_minimal_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate (rule index, start, stop, period) columns that differ only in period, keeping the smallest.

    By the Fine-Wilf theorem, any other period that fits twice is a multiple of it and yields the same span.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _merge_contained_runs(runs: Runs) -> Runs:
    """Merge each interval into the enclosing interval with the same period."""
    order = np.lexsort((-runs.stops, runs.starts, runs.periods))
    running_max = np.maximum.accumulate((runs.periods << 32 | runs.stops)[order])
    maximal_indices = order[np.diff(running_max, prepend=-1) > 0]
    maximal_indices = maximal_indices[
        np.lexsort((runs.periods[maximal_indices], runs.starts[maximal_indices]))
    ]
    return Runs(*(column[maximal_indices] for column in runs))


class _Matcher:
    """Answers exact longest common extension (LCE) queries between two word positions in logarithmic time.

    Prefix doubling assigns equal IDs to equal blocks of words (Karp, Miller and Rosenberg, 1972). A block that is
    unique within its text gets no ID and is excluded from later passes, so ordinary prose needs only two or three.
    """

    def __init__(self, word_ids: np.ndarray, text_offsets: np.ndarray):
        self.size = len(word_ids) + 1
        positions = np.arange(len(word_ids))
        sorted_keys = np.sort(word_ids.astype(np.int64) << 32 | positions)
        self.word_ids = word_ids
        self.in_order = sorted_keys
        self.by_word = sorted_keys.astype(np.int32)
        self.levels: list[tuple[int, np.ndarray]] = []
        width = 1
        block_keys = offsets_to_segment_ids(text_offsets) << 32 | word_ids
        while len(positions):
            codes = pa.array(block_keys).dictionary_encode().indices.to_numpy()
            is_repeated = np.bincount(codes)[codes] > 1
            positions = positions[is_repeated]
            block_ids = np.full(self.size, -1, np.int32)
            block_ids[positions] = codes[is_repeated]
            if width == _BLOCK_GROWTH ** len(self.levels):
                self.levels.append((width, block_ids))
            positions = positions[block_ids[positions + width] >= 0]
            width, block_keys = (
                2 * width,
                block_ids[positions].astype(np.int64) << 32
                | block_ids[positions + width],
            )

    def occurrences(
        self, positions: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each word at `positions`, return the first `by_word` index and count of its occurrences in [start, stop)."""
        word_keys = self.word_ids[positions].astype(np.int64) << 32
        lower, upper = np.searchsorted(
            self.in_order, [word_keys | starts, word_keys | stops]
        )
        return lower, upper - lower

    def ahead(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        return self._agreement(left, right, limit, backwards=False)

    def behind(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        return self._agreement(left, right, limit, backwards=True)

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, backwards: bool
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)

        def extend_matches(
            active: np.ndarray, width: int, block_ids: np.ndarray
        ) -> np.ndarray:
            active = active[lengths[active] + width <= limit[active]]
            shift = -lengths[active] - width if backwards else lengths[active]
            left_ids = block_ids[left[active] + shift]
            active = active[
                (left_ids >= 0) & (left_ids == block_ids[right[active] + shift])
            ]
            lengths[active] += width
            return active

        # In the ascending pass, most queries stop at the first word. The descending pass finds exact lengths for the rest.
        active, active_by_level = np.arange(len(left)), []
        for level in self.levels:
            active_by_level.append(active := extend_matches(active, *level))
        for level, active in zip(reversed(self.levels), reversed(active_by_level)):
            while len(active):
                active = extend_matches(active, *level)
        return lengths
