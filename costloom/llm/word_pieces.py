"""Count greedy WordPiece tokens in linear time without materializing them.

Longest-match-first tokenization normally backtracks after each piece, so it reads characters many times.
Here the vocabulary is a trie in which each node stores how many pieces are emitted ("popped") when the next
character does not match, and a failure link to the node where matching resumes. Each character is then read
only once (Song et al., "Fast WordPiece tokenization", 2021).
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from costloom.llm.texts import (
    sizes_to_offsets,
    code_points,
    map_texts,
    find_true_runs,
    make_struct_array,
    sum_segments,
    utf8_bytes,
)
from costloom.llm.vocabularies import CONTINUATION_PREFIX

# Words are split on whitespace. Each punctuation mark and ASCII symbol counts as a separate word.
_SPACE, _MARK = r"\s", r"[\p{P}!-/:-@\[-`{-~]"

_FIRST_ROOT, _LATER_ROOT, _NO_LINK = 0, 1, -1

# Below this many active words, the overhead of vectorization outweighs its benefit.
_MIN_VECTORIZED_WORDS = 256


class WordPieceCounter:
    """Counts tokens using a trie automaton built from a vocabulary whose continuation pieces start with `##`."""

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in sorted(pieces)}
        self.failure = [_NO_LINK] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_FIRST_ROOT, _LATER_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _LATER_ROOT, 1
                else:
                    self.failure[node], extra_pops = self._read(
                        self.failure[parent], character
                    )
                    self.popped[node] = self.popped[parent] + extra_pops
                queue.append(node)
        edges = {
            child: parent << 32 | ord(character)
            for parent, children in enumerate(self.children)
            for character, child in children.items()
        }
        # Entry i is the incoming edge of node i. Roots have no incoming edge and get a negative sentinel.
        self.edges = pd.Index(
            [edges.get(node, ~node) for node in range(len(self.children))], np.int64
        )

    def _insert(self, piece: str) -> int:
        node = _LATER_ROOT if piece.startswith(CONTINUATION_PREFIX) else _FIRST_ROOT
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            if character not in self.children[node]:
                self.children[node][character] = len(self.children)
                self.children.append({})
            node = self.children[node][character]
        return node

    def _read(self, node: int, characters: str) -> tuple[int, int]:
        """Consume `characters` starting at `node`. Return the final node and the number of pieces popped."""
        popped, children = 0, self.children
        for character in characters:
            while node != _NO_LINK and character not in children[node]:
                popped += self.popped[node]
                node = self.failure[node]
            if node == _NO_LINK:
                break
            node = children[node][character]
        return node, popped

    def pieces_in(self, word: str) -> int | None:
        """Return the number of pieces in a word of any length, or None if greedy matching cannot tokenize it."""
        node, popped = self._read(_FIRST_ROOT, word)
        while node > _LATER_ROOT:
            popped += self.popped[node]
            node = self.failure[node]
        return None if node == _NO_LINK else popped

    def pieces_between(
        self, codepoints: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Vectorized `pieces_in` for words given as ranges of code points. Returns 0 instead of None.

        In each iteration, every active word follows one edge or one failure link.
        """
        failure = np.array(self.failure)
        popped = np.array(self.popped)
        piece_counts = np.zeros(len(starts), np.int64)
        active_words = np.arange(len(starts))
        pos = starts
        stop = ends
        node = np.full(len(starts), _FIRST_ROOT)
        while len(active_words) >= _MIN_VECTORIZED_WORDS:
            child = self.edges.get_indexer(
                node << 32 | codepoints.take(pos, mode="clip")
            )
            is_match = (child >= 0) & (pos < stop)
            piece_counts[active_words] += np.where(is_match, 0, popped[node])
            pos = pos + is_match
            node = np.where(is_match, child, failure[node])
            piece_counts[active_words[node == _NO_LINK]] = 0
            remaining = np.flatnonzero(
                (node > _LATER_ROOT) | (node == _LATER_ROOT) & (pos < stop)
            )
            active_words = active_words[remaining]
            pos = pos[remaining]
            stop = stop[remaining]
            node = node[remaining]
        for i in active_words:
            piece_counts[i] = (
                self.pieces_in(
                    codepoints[starts[i] : ends[i]].tobytes().decode("utf-32-le")
                )
                or 0
            )
        return piece_counts

    def count(self, text: Column | str) -> Column:
        """Return a struct of `n_words`, `n_tokens` and `n_unknown`, all 0 for a null or empty text.

        A word that cannot be tokenized with the vocabulary counts as one token and as one unknown word.
        """
        return map_texts(
            text, self._count_texts, "n_words long, n_tokens long, n_unknown long"
        )

    def _count_texts(self, texts: pa.Array) -> pa.StructArray:
        spans = pc.ascii_split_whitespace(texts)
        dict_encoded = spans.flatten().dictionary_encode()
        codepoints = code_points(
            utf8_bytes(dict_encoded.dictionary)[0].tobytes().decode()
        )
        span_offsets = sizes_to_offsets(
            pc.utf8_length(dict_encoded.dictionary).to_numpy()
        )
        starts, ends = _find_words(codepoints, span_offsets)
        piece_counts = self.pieces_between(codepoints, starts, ends)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            span_sums = sum_segments(word_values, np.searchsorted(starts, span_offsets))
            return sum_segments(
                span_sums[dict_encoded.indices.to_numpy()], spans.offsets.to_numpy()
            )

        n_words, n_tokens, n_unknown = map(
            sum_per_text,
            (
                np.ones_like(piece_counts),
                np.maximum(piece_counts, 1),
                piece_counts == 0,
            ),
        )
        return make_struct_array(
            n_words=n_words, n_tokens=n_tokens, n_unknown=n_unknown
        )


def _find_words(
    codepoints: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of the words in `codepoints`, treating `offsets` as word boundaries."""
    counts = np.bincount(codepoints)
    alphabet = "".join(map(chr, np.flatnonzero(counts)))

    def matches_class(character_class: str) -> np.ndarray:
        is_member = np.zeros(len(counts), bool)
        is_member[code_points("".join(regex.findall(character_class, alphabet)))] = True
        return is_member[codepoints]

    punct_positions = np.flatnonzero(matches_class(_MARK))
    return find_true_runs(
        ~matches_class(_SPACE),
        np.concatenate([offsets, punct_positions, punct_positions + 1]),
    )
