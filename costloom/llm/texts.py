"""Vectorized NumPy helpers for processing text columns in size-bounded slices."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A task's working memory is tens of times this size or the size of its longest text, whichever is larger.
SLICE_BYTES = 2 * 1024 * 1024

ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def valid_utf8_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF. It receives slices of whole, non-null texts and returns one value per text."""

    # Stream results slice by slice, so neither Python nor the JVM buffers the output of a whole batch.
    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(chunk)
            for texts in batches
            for chunk in iter_text_slices(texts, slice_bytes)
        )

    return map_slices(valid_utf8_or_empty(text))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, min_text_bytes: int = 1
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, up to `slice_bytes` plus one text. Each text counts as at least `min_text_bytes`."""
    sizes = np.maximum(np.diff(utf8_bytes(texts)[1]), min_text_bytes)
    return (texts[chunk] for chunk in chunk_by_size(sizes, slice_bytes))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most `limit` plus one item."""
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *split_points, len(sizes)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of True values, splitting runs at the segment `offsets`."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    is_boundary = ~(before & after)
    is_boundary[offsets] = True
    return np.flatnonzero(after & is_boundary), np.flatnonzero(before & is_boundary)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def extend_hash(hashes: np.ndarray | np.uint64, symbols: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one symbol. Only the high bits are well mixed."""
    return (
        (hashes ^ (hashes >> np.uint64(32))) + symbols.astype(np.uint64) + np.uint64(1)
    ) * _GOLDEN_RATIO


def high_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words(NamedTuple):
    """Flattened words of a batch of texts. The words of text `i` span `bounds[i]` to `bounds[i + 1]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on non-alphanumeric ASCII characters and lowercase A to Z.

    `starts` and `ends` are offsets into the bytes returned by `utf8_bytes`.
    """
    data, offsets = utf8_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    word_mask = is_letter | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    return _extract_words(data | (is_letter.view(np.uint8) << 5), offsets, word_mask)


def split_on_separators(texts: pa.Array, separators: bytes = ASCII_WHITESPACE) -> Words:
    """Split on the given ASCII separators without normalizing the text."""
    data, offsets = utf8_bytes(texts)
    return _extract_words(data, offsets, ~is_any_of(data, separators))


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == character for character in characters))


def _extract_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = find_true_runs(word_mask, offsets)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(data[word_mask]),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return Words(values, np.searchsorted(starts, offsets), starts, ends)
