"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

A window is a sequence of consecutive words from a benchmark item. An item shorter than the window size forms a
single window if it has any words. Words are split on non-alphanumeric ASCII characters, with A to Z lowercased.
The search index is sent to the executors, so the corpus is read once without a shuffle. A benchmark too large for
that is searched in size-bounded chunks.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.llm.arrays import let
from costloom.llm.rows import document_key, wrap_with_key
from costloom.llm.texts import (
    sizes_to_offsets,
    map_texts,
    valid_utf8_or_empty,
    expand_ranges,
    find_true_runs,
    split_words,
    make_struct_array,
    utf8_bytes,
)
from costloom.llm.wu_manber import WuManber
from costloom.operators.lookup import Lookup

WINDOW_WORDS = 10

# Every task holds a chunk's search index in memory, which takes about five times the chunk size.
CHUNK_BYTES = 16 << 20

_SPANS_SCHEMA = (
    "array<struct<start_word: long, end_word: long, start_byte: long, end_byte: long>>"
)
_SPAN_UNITS = ("word", "byte")
_BUCKETS_PER_CHUNK = 16


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace a `contamination` column by matching `docs` (doc_id, text) against `benchmark` (item_id, text).

    The struct has `n_words`; `spans`, the maximal runs of words covered by matching windows, as 0-based half-open
    word and UTF-8 byte ranges; and `item_ids`, the distinct ids of the matching items, as sorted strings.
    A null text has no words. An item with a null id contributes to `spans` but not to `item_ids`.
    All other columns are preserved.
    """
    chunks = _iter_benchmark_chunks(benchmark, portion_bytes)
    search_first_chunk = _WindowIndex(next(chunks), window_words).search
    match_dfs = []
    for chunk in chunks:
        chunk_results = docs.select(
            document_key().alias("key"),
            F.inline(F.array(_WindowIndex(chunk, window_words).search())),
        )
        match_dfs.append(materialize(chunk_results.where(F.size("spans") > 0)))
    if not match_dfs:
        return docs.withColumn("contamination", search_first_chunk())

    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
    ]
    match_lookup = Lookup(
        reduce(DataFrame.union, match_dfs).groupBy("key").agg(*agg_exprs), ["key"]
    )
    joined = match_lookup.attach(
        wrap_with_key(docs.drop("contamination")), spread_by="key"
    ).withColumn("own", search_first_chunk("row.text"))
    spans, item_ids = (
        F.flatten(F.array_compact(F.array(name, f"own.{name}")))
        for name in ("spans", "item_ids")
    )
    contamination = F.col("own").withField("spans", _merge_spans(spans))
    contamination = contamination.withField(
        "item_ids", F.sort_array(F.array_distinct(item_ids))
    )
    return joined.select("row.*", contamination.alias("contamination"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows that match no benchmark window, unchanged. Rows with null or empty text are kept."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = with_contamination(wrapped, benchmark, window_words, portion_bytes)
    return annotated.where(F.size("contamination.spans") == 0).select("row.*")


def count_span_words(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["start_word"],
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently. There is a gap wherever `starts[i]` is greater than `ends[i - 1]`.
    """

    def sort_endpoints(side: str) -> Column:
        endpoints = F.transform(
            spans,
            lambda span: F.struct(
                *[span[f"{side}_{unit}"].alias(unit) for unit in _SPAN_UNITS]
            ),
        )
        return F.sort_array(endpoints)

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: ~(start["word"] <= F.get(ends, i - 1)["word"]).eqNullSafe(
                True
            ),
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: ~(F.get(starts, i + 1)["word"] <= end["word"]).eqNullSafe(
                True
            ),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(
                *[endpoint[unit] for unit in _SPAN_UNITS for endpoint in (a, b)]
            ),
        )

    merged = let(
        sort_endpoints("start"),
        lambda starts: let(sort_endpoints("end"), lambda ends: merge(starts, ends)),
    )
    return merged.cast(_SPANS_SCHEMA)


def _iter_benchmark_chunks(
    benchmark: DataFrame, portion_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items in one or more chunks. Only items close to `portion_bytes` in size can make a chunk exceed it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), valid_utf8_or_empty("text").alias("text")
    )
    size_expr = F.sum(
        F.octet_length("text") + F.octet_length(valid_utf8_or_empty("item_id")) + 1
    )
    total_bytes = items.agg(size_expr).first()[0] or 0
    if total_bytes <= portion_bytes:
        yield items.toArrow()
        return
    bucket = F.pmod(
        F.xxhash64("item_id", "text"),
        F.lit(_BUCKETS_PER_CHUNK * math.ceil(total_bytes / portion_bytes)),
    )
    items = materialize(items.distinct().withColumn("lot", bucket))
    bucket_ids, remaining_bytes = [], portion_bytes
    for bucket_id, bucket_bytes in sorted(
        items.groupBy("lot").agg(size_expr).collect()
    ):
        if bucket_ids and bucket_bytes > remaining_bytes:
            yield items.where(F.col("lot").isin(bucket_ids)).toArrow()
            bucket_ids, remaining_bytes = [], portion_bytes
        bucket_ids.append(bucket_id)
        remaining_bytes -= bucket_bytes
    yield items.where(F.col("lot").isin(bucket_ids)).toArrow()


class _WindowIndex:
    """Search index over the distinct windows of a set of benchmark items.

    Each window length has its own Wu-Manber tables, so short items do not reduce the shift distance for the rest.
    """

    def __init__(self, items: pa.Table, window_words: int):
        item_ids = items["item_id"].combine_chunks()
        self.item_ids = item_ids.drop_null().unique().sort()
        item_indices = pc.index_in(item_ids, self.item_ids).fill_null(-1).to_numpy()
        words = split_words(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()

        n_words = np.diff(words.bounds)
        lengths = np.minimum(n_words, window_words)
        self.searches: list[tuple[WuManber, pa.ListArray]] = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_rows = np.flatnonzero(lengths == length)
            window_counts = n_words[item_rows] - length + 1
            starts = expand_ranges(words.bounds[item_rows], window_counts)
            unique_starts, window_ids = np.unique(
                _find_first_occurrences(symbols, starts, length), return_inverse=True
            )
            items_by_window = _collect_distinct_by_group(
                window_ids,
                np.repeat(item_indices[item_rows], window_counts),
                len(unique_starts),
            )
            self.searches.append(
                (WuManber(symbols, unique_starts, length), items_by_window)
            )

    def search(self, text_col: str = "text") -> Column:
        return map_texts(
            text_col,
            self._search_texts,
            f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>",
        )

    def _search_texts(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        symbols = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        is_match = np.zeros(len(symbols), bool)
        matched_texts = [np.zeros(0, np.int64)]
        matched_items = [np.zeros(0, np.int64)]
        for matcher, items_by_window in self.searches:
            starts, window_ids = matcher.find(symbols)
            text_ids = np.searchsorted(words.bounds, starts, side="right") - 1
            in_one_text = starts + matcher.length <= words.bounds[text_ids + 1]
            is_match[starts[in_one_text, None] + np.arange(matcher.length)] = True
            windows_by_text = _collect_distinct_by_group(
                text_ids[in_one_text], window_ids[in_one_text], len(texts)
            )
            items = items_by_window.take(windows_by_text.values)
            matched_texts.append(
                windows_by_text.value_parent_indices()
                .take(items.value_parent_indices())
                .to_numpy()
            )
            matched_items.append(items.values.to_numpy())
        items = _collect_distinct_by_group(
            np.concatenate(matched_texts), np.concatenate(matched_items), len(texts)
        )

        starts, ends = find_true_runs(is_match, words.bounds)
        text_ids = np.searchsorted(words.bounds, starts, side="right") - 1
        first_word = words.bounds[text_ids]
        first_byte = utf8_bytes(texts)[1][text_ids]
        spans = make_struct_array(
            start_word=starts - first_word,
            end_word=ends - first_word,
            start_byte=words.starts[starts] - first_byte,
            end_byte=words.ends[ends - 1] - first_byte,
        )
        return make_struct_array(
            n_words=np.diff(words.bounds),
            spans=pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds), spans
            ),
            item_ids=pa.ListArray.from_arrays(
                items.offsets, self.item_ids.take(items.values)
            ),
        )


def _find_first_occurrences(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Map each window start to that of the first identical window, refining equivalence classes one symbol at a time."""
    first_starts = starts.copy()
    candidates = np.arange(len(starts))
    classes = np.zeros(len(starts), np.int64)
    for offset in range(length):
        prefix_keys = classes << 32 | symbols[starts[candidates] + offset]
        _, classes, sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        candidates = candidates[sizes[classes] > 1]
        classes = classes[sizes[classes] > 1]
    _, first_indices, classes = np.unique(
        classes, return_index=True, return_inverse=True
    )
    first_starts[candidates] = starts[candidates[first_indices]][classes]
    return first_starts


def _collect_distinct_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Return each group's distinct values in ascending order, excluding negative values."""
    group_ids, values = np.divmod(
        np.unique((group_ids.astype(np.int64) << 32 | values)[values >= 0]), 1 << 32
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(group_ids, minlength=n_groups)),
        values.astype(np.int32),
    )
