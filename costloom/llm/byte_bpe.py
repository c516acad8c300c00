"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

Text is pre-tokenized into pieces with a regex. Within a piece, the adjacent pair of tokens whose concatenation has
the lowest rank is merged, leftmost first, until no mergeable pair remains. A segment tree over the byte positions
keeps that pair at its root. Each merge updates three leaves, so a piece of n bytes takes O(n log n) time.
"""

from array import array
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.llm.texts import (
    sizes_to_offsets,
    map_texts,
    expand_ranges,
    make_struct_array,
)

# The pre-tokenization pattern used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tree nodes pack the rank into the high 32 bits and the position into the low 32, so the leftmost pair wins ties.
_LOW_32_BITS_MASK = (1 << 32) - 1
_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << 32
_TOMBSTONE = -1

# Below this many pieces of the same tree width, the overhead of vectorization outweighs the speedup.
_MIN_VECTORIZED_SIZE = 24
# Cap the batch size so that its segment trees fit in the CPU cache.
_MAX_VECTORIZED_SIZE = 4096
_DECODE_BATCH_SIZE = 512


class ByteBpe:
    """BPE tokenizer that uses `ranks` as token IDs. Special-token strings are encoded as plain text."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = dict(ranks), pattern
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(pairs), np.int64)
        self.pair_ranks = np.array([*pairs.values(), _NO_RANK])

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs. Null or empty text yields an empty array."""
        return map_texts(text, self.encode_texts, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Returns null if the array is null or contains a null or unknown ID."""

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_ids(id_lists)

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token `ids` and their `decoded` bytes, using a single Python UDF."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_texts(texts)
            return make_struct_array(ids=ids, decoded=self.decode_ids(ids))

        return map_texts(text, encode_and_decode, "ids array<int>, decoded binary")

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        matches = list(map(regex.compile(self.pattern).findall, texts.to_pylist()))
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.string()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(
                sizes_to_offsets([len(text_matches) for text_matches in matches])
            ),
            ids.values,
        )

    def decode_ids(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        decoded = [pa.array([], pa.binary())]
        for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
            batch = id_lists[start : start + _DECODE_BATCH_SIZE]
            ids = batch.flatten()
            is_in_range = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))
            )
            tokens = self.tokens.take(pc.if_else(is_in_range, ids, None))
            offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            decoded.append(
                pc.binary_join(
                    pa.ListArray.from_arrays(offsets, tokens, mask=batch.is_null()), b""
                )
            )
        return pa.concat_arrays(decoded)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece as token IDs. Pieces already in the vocabulary skip merging."""
        piece_bytes = pieces.to_pylist()
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = sizes_to_offsets(lengths)
        ids = self.byte_ids[np.frombuffer(b"".join(piece_bytes), np.uint8)]
        piece_ranks = np.array(
            [self.ranks.get(piece, _NO_RANK) for piece in piece_bytes], np.int64
        )
        is_token = piece_ranks != _NO_RANK
        ids[np.repeat(is_token, lengths)] = _TOMBSTONE
        ids[offsets[:-1][is_token]] = piece_ranks[is_token]
        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths[~is_token]).tolist():
            piece_indices = np.flatnonzero((widths == width) & ~is_token)
            if len(piece_indices) >= _MIN_VECTORIZED_SIZE:
                for batch in np.array_split(
                    piece_indices, len(piece_indices) // _MAX_VECTORIZED_SIZE + 1
                ):
                    positions = expand_ranges(offsets[batch], lengths[batch])
                    ids[positions] = self._merge_in_lockstep(
                        ids[positions], lengths[batch], width
                    )
            else:
                for index in piece_indices:
                    ids[offsets[index] : offsets[index + 1]] = self._merge(
                        piece_bytes[index], width
                    )
        is_live = ids != _TOMBSTONE
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_live)[offsets], ids[is_live].astype(np.int32)
        )

    def _merge(self, piece: bytes, width: int) -> array:
        """Merge one piece using a tree of `width` leaves. Return IDs at token start positions, tombstones elsewhere."""
        end = len(piece)
        ids = array("i", map(self.byte_ids.tolist().__getitem__, piece))
        prev_pos = array("i", range(-1, end))
        next_pos = array("i", range(1, end + 1))
        tree = array("q", [_NO_PAIR]) * (2 * width)

        def update_tree(position: int) -> None:
            has_pair = ids[position] != _TOMBSTONE and next_pos[position] < end
            rank = (
                self.ranks.get(piece[position : next_pos[next_pos[position]]], _NO_RANK)
                if has_pair
                else _NO_RANK
            )
            node = width + position
            min_key = rank << 32 | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for position in range(end):
            update_tree(position)
        while tree[1] < _NO_PAIR:
            left = tree[1] & _LOW_32_BITS_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> 32, _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_tree(position)
        return ids

    def _merge_in_lockstep(
        self, byte_ids: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Run a vectorized `_merge` with one row per piece. Each iteration applies one merge per unfinished row."""
        is_byte = np.arange(width + 1) < lengths[:, None]
        padded_ids = np.full(is_byte.shape, _TOMBSTONE)
        padded_ids[is_byte] = byte_ids
        trees = np.empty((len(lengths), 2 * width), np.int64)
        trees[:, width:] = self._rank_pairs(
            padded_ids[:, :-1], padded_ids[:, 1:]
        ) << 32 | np.arange(width)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        # Use flattened, row-major views from here on.
        ids, tree = padded_ids.ravel(), trees.ravel()
        prev_pos = np.arange(-1, len(ids) - 1)
        next_pos = np.arange(1, len(ids) + 1)
        rows = np.arange(len(lengths))
        while len(rows := rows[trees[rows, 1] < _NO_PAIR]):
            row_start = rows * (width + 1)
            tree_start = rows * 2 * width
            root = trees[rows, 1]
            left = row_start + (root & _LOW_32_BITS_MASK)
            right = next_pos[left]
            ids[left], ids[right] = root >> 32, _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for flat_pos in (right, left, np.maximum(prev_pos[left], row_start)):
                position = flat_pos - row_start
                node = width + position
                min_key = (
                    self._rank_pairs(ids[flat_pos], ids[next_pos[flat_pos]]) << 32
                    | position
                )
                tree[tree_start + node] = min_key
                while node[0] > 1:
                    node, min_key = node >> 1, np.minimum(
                        min_key, tree[tree_start + (node ^ 1)]
                    )
                    tree[tree_start + node] = min_key
        return padded_ids[is_byte]

    def _rank_pairs(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids << 32 | right_ids
        ranks = np.full(keys.shape, _NO_RANK)
        both_live = keys >= 0
        ranks[both_live] = self.pair_ranks[self.pairs.get_indexer(keys[both_live])]
        return ranks
