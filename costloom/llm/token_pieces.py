"""Tokenize documents and split the token ids into chunks that each fit in a training sequence."""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer
from tokenizers.models import BPE

from costloom.llm.texts import (
    ASCII_WHITESPACE,
    sizes_to_offsets,
    is_any_of,
    map_texts,
    offsets_to_segment_ids,
    find_true_runs,
    utf8_bytes,
)

ID_BYTES = 4

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20

# Words are joined with this separator so that one tokenizer call encodes a whole batch.
_WORD_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256

# Limit the input per call: the tokenizer uses over 100 bytes of memory per input character.
_WINDOW_CHARS = 1 << 16
_OVERLAP_TOKENS = 16

_PROBE_TEXT = (
    " It's  two\twords,\r\n(é) 4.2 a.m.,b \x0b\x0c" + _WORD_SEPARATOR + " end... "
)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and before a period or comma that follows a-z. Return the words and per-text offsets."""
    data, offsets = utf8_bytes(texts)
    punct_positions = np.flatnonzero(is_any_of(data, b".,"))
    in_word = ~is_any_of(data, ASCII_WHITESPACE)
    starts, ends = find_true_runs(
        in_word,
        np.append(
            offsets,
            punct_positions[data[punct_positions - 1] - np.uint8(ord("a")) < 26],
        ),
    )
    return _to_binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode_in_windows(
    tokenizer: Tokenizer, text: str, window: int
) -> Iterator[list[int]]:
    """Yield the byte-pair encoding (BPE) token ids of a long text, one window at a time.

    A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of its own text.
    Each window therefore starts at a token near the end of the previous one, and the overlapping tokens must match.
    On a mismatch, the previous window is widened.
    """

    def encode_window(start: int, width: int) -> Encoding:
        return tokenizer.encode(text[start : start + width], add_special_tokens=False)

    start, width, encoding = 0, window, encode_window(0, window)
    while start + width < len(text):
        ids, span = encoding.ids, encoding.token_to_chars
        # A window cannot start inside a character or among combining marks that normalization may reorder.
        candidates = (
            i
            for i in range(len(ids) - 2 * _OVERLAP_TOKENS, 0, -1)
            if 0 < span(i - 1)[1] <= span(i)[0]
        )
        split_idx = next(
            (
                i
                for i in candidates
                if not unicodedata.combining(text[start + span(i)[0]])
            ),
            0,
        )
        next_encoding = (
            encode_window(start + span(split_idx)[0], window) if split_idx else None
        )
        if (
            next_encoding
            and next_encoding.ids[:_OVERLAP_TOKENS]
            == ids[split_idx : split_idx + _OVERLAP_TOKENS]
        ):
            yield ids[:split_idx]
            start, width, encoding = start + span(split_idx)[0], window, next_encoding
        else:
            width, encoding = 2 * width, encode_window(start, 2 * width)
    yield encoding.ids


class Encoder:
    """Encodes texts with a `tokenizers` tokenizer loaded from the JSON string `description`.

    If the tokenizer drops whitespace and splits letters from punctuation, a text's token ids are the concatenated
    ids of its words. Each distinct word is then encoded once and cached, up to 64 MB, which is several times faster
    than encoding full texts. Other tokenizers receive the full texts. With a BPE model, a long word or text is
    encoded in overlapping windows of `window` characters, which produces identical ids.
    """

    def __init__(self, description: str, window: int = _WINDOW_CHARS):
        self.description = description
        self.window = window
        self.words = pa.array([], pa.large_binary())
        self.word_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def goes_by_words(self) -> bool:
        per_word_ids, _ = self._one_by_one(
            _split_words(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
        )
        return (
            np.array_equal(per_word_ids, self._ids(_PROBE_TEXT))
            and len(self._ids(_WORD_SEPARATOR)) == 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if not self.goes_by_words:
            ids, sizes = self._one_by_one(texts.to_pylist())
            return ids, sizes_to_offsets(sizes)
        words, offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _of_words(self, words: pa.Array) -> pa.LargeListArray:
        # Build the hash table on the input slice, which has fewer words than the cache.
        input_indices = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))
        uncached_words = words.take(misses)
        strings = uncached_words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        encoded = [
            self._together(strings[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        word_ids = pa.concat_arrays([self.word_ids, *encoded])
        if self.words.nbytes + uncached_words.nbytes + word_ids.nbytes <= _CACHE_BYTES:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, uncached_words]),
                word_ids,
            )
        return word_ids.take(cache_indices[:-1])

    def _together(self, words: Sequence[str]) -> pa.LargeListArray:
        ids = self._ids(f" {_WORD_SEPARATOR} ".join(words) + f" {_WORD_SEPARATOR}")
        separator_positions = np.flatnonzero(ids == ids[-1])
        if len(separator_positions) == len(words):
            ids = ids[ids != ids[-1]]
            sizes = np.diff(separator_positions, prepend=-1) - 1
        else:
            ids, sizes = self._one_by_one(words)
        return pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), ids)

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, list[int]]:
        id_lists = list(map(self._ids, texts))
        return np.concatenate([np.zeros(0, np.uint32), *id_lists]), list(
            map(len, id_lists)
        )

    def _ids(self, text: str) -> np.ndarray:
        if len(text) > self.window and isinstance(self.tokenizer.model, BPE):
            id_chunks = _encode_in_windows(self.tokenizer, text, self.window)
            return np.concatenate([np.array(ids, np.uint32) for ids in id_chunks])
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and split into pieces of at most `capacity` tokens.

    Each row has `doc_id`, the zero-based `piece` index, its `start` token offset in the document, its `length`, and
    its `ids` packed as little-endian uint32. Every piece of a document except the last is full. A null or empty text
    yields only `end_id`. Duplicate rows and rows with a null id each get their own pieces; other columns are ignored.
    The tokenizer adds no special tokens, but recognizes those that appear in the text. No shuffle is required.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"description": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_and_split(texts: pa.Array) -> pa.ListArray:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        ids, offsets = broadcast_state.value.setdefault(
            "encoder", Encoder(broadcast_state.value["description"])
        ).encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
        text_indices = offsets_to_segment_ids(piece_offsets)
        starts = (
            offsets[text_indices]
            + (np.arange(len(text_indices)) - piece_offsets[text_indices]) * capacity
        )
        return pa.ListArray.from_arrays(
            piece_offsets,
            _to_binary_array(ids, np.append(starts, len(ids))).cast(pa.binary()),
        )

    pieces = F.posexplode(
        map_texts("text", encode_and_split, "array<binary>", _SLICE_BYTES)
    ).alias("piece", "ids")
    start = F.col("piece").cast("long") * capacity
    length = (F.length("ids") / ID_BYTES).cast("long")
    return docs.select("doc_id", pieces).select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )
