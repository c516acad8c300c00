"""Re-Pair grammars of word sequences.

Re-Pair replaces the most frequent pair of adjacent symbols with a new symbol until no pair occurs twice (Larsson
and Moffat, "Off-line dictionary-based compression", 2000). Non-overlapping pairs can be replaced in parallel,
so each pass here replaces every occurrence that outranks the two pairs it overlaps.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from costloom.llm.texts import extend_hash, high_bits, offsets_to_segment_ids


class Grammar(NamedTuple):
    """Derivation trees for a batch of texts, with one entry per nonterminal occurrence.

    Nonterminal `rules[i]` expands to the words from `starts[i]` up to `stops[i]`, and its right child begins at
    `middles[i]`. Entries with the same rule expand to the same words.
    """

    rules: np.ndarray
    starts: np.ndarray
    middles: np.ndarray
    stops: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Grammar":
        return Grammar(*(column[selector] for column in self))


def re_pair(word_ids: np.ndarray, bounds: np.ndarray, min_words: int = 2) -> Grammar:
    """Build one grammar for the texts delimited by `bounds`, omitting nonterminals shorter than `min_words` words."""
    # Pairs cannot cross the start or end of a text.
    is_boundary = np.zeros(len(word_ids) + 1, bool)
    is_boundary[bounds] = True
    is_symbol_start = np.ones_like(is_boundary)
    symbols = word_ids.astype(np.int64)
    starts = np.arange(len(word_ids), dtype=np.int32)
    stops = starts + 1
    n_symbols = int(word_ids.max(initial=0)) + 1
    passes = []
    while len(left := np.flatnonzero(~is_boundary[stops])):
        pairs = (
            pa.array(symbols[left] * n_symbols + symbols[left + 1])
            .dictionary_encode()
            .indices.to_numpy()
        )
        counts = np.bincount(pairs)
        # A pair that occurs only once cannot be part of a later repeat, so exclude it from all remaining passes.
        is_repeated = counts[pairs] > 1
        is_boundary[stops[left[~is_repeated]]] = True
        left = left[is_repeated]
        pairs = pairs[is_repeated]
        is_selected = _select_pairs_to_replace(left, pairs, counts)
        left = left[is_selected]
        rules = pairs[is_selected] + np.int64(n_symbols)
        derived = Grammar(rules, starts[left], stops[left], stops[left + 1])
        passes.append(derived.where(derived.stops - derived.starts >= min_words))

        is_symbol_start[derived.middles] = False
        symbols[left], stops[left], n_symbols = (
            rules,
            derived.stops,
            n_symbols + len(counts),
        )
        is_active = is_symbol_start[starts] & ~(
            is_boundary[starts] & is_boundary[stops]
        )
        symbols = symbols[is_active]
        starts = starts[is_active]
        stops = stops[is_active]
    start_rules = _build_start_rules(np.flatnonzero(is_symbol_start), bounds, n_symbols)
    return Grammar(
        *map(
            np.concatenate,
            zip(
                *passes,
                start_rules.where(start_rules.stops - start_rules.starts >= min_words),
            ),
        )
    )


def _select_pairs_to_replace(
    left: np.ndarray, pairs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a mask of non-overlapping pairs to replace in this pass. `left` indexes each pair's first symbol."""
    # Break ties by hash. Breaking them by position would shrink a long repeat by only one symbol per pass.
    ranks = (
        counts << 31 | high_bits(extend_hash(np.uint64(0), np.arange(len(counts))), 31)
    )[pairs]
    overlaps = np.diff(left) == 1
    is_local_max = np.ones(len(left), bool)
    continues_run = np.zeros(len(left), bool)
    is_local_max[1:] &= ~overlaps | (ranks[1:] >= ranks[:-1])
    is_local_max[:-1] &= ~overlaps | (ranks[:-1] >= ranks[1:])
    # In a run of identical symbols, select every second pair.
    continues_run[1:] = overlaps & (ranks[1:] == ranks[:-1])
    index = np.arange(len(left))
    return is_local_max & (
        (index - np.maximum.accumulate(np.where(continues_run, 0, index))) & 1 == 0
    )


def _build_start_rules(
    symbol_bounds: np.ndarray, text_bounds: np.ndarray, first_rule: int
) -> Grammar:
    """Build a balanced tree of binary rules over each text's remaining symbols, delimited by `symbol_bounds`."""
    text_offsets = np.searchsorted(symbol_bounds, text_bounds)
    text_ids = offsets_to_segment_ids(text_offsets)
    middle = np.arange(len(symbol_bounds) - 1)
    position = middle - text_offsets[text_ids]
    half_width = position & -position
    stop = np.minimum(middle + half_width, text_offsets[text_ids + 1])
    return Grammar(
        first_rule + middle,
        symbol_bounds[middle - half_width],
        symbol_bounds[middle],
        symbol_bounds[stop],
    )
