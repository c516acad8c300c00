"""Compute exact counts of all frequent phrases (n-grams) in a corpus, one phrase length at a time.

The corpus is read once and stored as blocks of IDs, with gaps for rare words and punctuation. Adjacent pairs are
counted in tiles, first within each block and then within hash-partitioned bins. Frequent pairs are ranked, and
their IDs replace the word IDs. Two adjacent pairs form a three-word phrase, so the same step counts those next,
considering only phrases whose prefix and suffix are both frequent.

The vocabulary is never broadcast or collected. Each block sends each bin one packed row of its distinct words or
pairs and receives their IDs in response. This limits skew: even a pair that dominates the corpus adds only one entry
per block to its bin. When there are too many bins, rows are routed through `relays`, which pre-aggregate equal entries.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize, materialize_with_metrics
from costloom.llm.numbering import with_row_number
from costloom.llm.packed import pack, pack_strings, unpack, unpack_strings
from costloom.llm.relays import (
    RESPONSE_SCHEMA,
    FAN_OUT,
    MergedEntries,
    ShufflePlan,
    unpack_response_ids,
    pack_responses,
    pack_rows_by_bin,
)
from costloom.llm.texts import (
    SLICE_BYTES,
    sizes_to_offsets,
    extend_hash,
    high_bits,
    is_any_of,
    valid_utf8_or_empty,
    chunk_by_size,
    make_struct_array,
    utf8_bytes,
    split_on_separators,
)
from costloom.llm.tiles import PairCounts, count_pairs
from costloom.settings import shuffle_partitions

BLOCK_BYTES = SLICE_BYTES

# Phrases never cross these delimiters.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_WORD_DELIMITERS = b" \t"

# Sentinel for a phrase boundary or an infrequent word or phrase. Real IDs start at 1.
_GAP_ID = 0

_WORDS_PER_BIN = 600_000

_BLOCK_SCHEMA = """
    n_words long, totals array<struct<lang: string, n: long>>, ids binary,
    hashes binary, entries binary, counts binary"""
_BIN_SCHEMA = """
    bin long, frequent array<struct<id: long, prefix: long, suffix: long, count: long>>,
    answers array<struct<block: long, ids: binary>>"""


class PhraseCounts:
    """Counts of the words and phrases that occur at least `min_count` times within a language.

    ASCII letters are lowercased. Words are split on spaces, tabs and phrase delimiters (line breaks and `.,;:!?`).
    A task holds one block of about `block_bytes` of whole texts, or one bin of at most about 600,000 entries.
    Each block is shuffled as at most `fan_out` rows. Neither setting affects the counts.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        lang: Column,
        text: Column,
        min_count: int,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ):
        texts_df = docs_df.select(
            valid_utf8_or_empty(lang).alias("lang"),
            valid_utf8_or_empty(text).alias("text"),
        )
        blocks_df = texts_df.mapInArrow(
            partial(_split_into_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
        )
        # Materializing the blocks keeps their generated IDs stable.
        numbered_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
        self._blocks, n_words = materialize_with_metrics(numbered_df, F.sum("n_words"))
        self._route = ShufflePlan(
            max(
                shuffle_partitions(docs_df.sparkSession),
                (n_words or 0) // _WORDS_PER_BIN,
            ),
            fan_out,
        )
        self.min_count = min_count

    def totals(self) -> DataFrame:
        """Return the total word count `n` for each `lang`, including rare words."""
        return (
            self._blocks.select(F.inline("totals"))
            .groupBy("lang")
            .agg(F.sum("n").alias("n"))
        )

    def levels(self, max_words: int) -> Iterator[DataFrame]:
        """Yield one DataFrame per length up to `max_words`, with each phrase's `id` (unique per length) and `count`.

        Single words also have `lang` and `word`. Longer phrases have `prefix` and `suffix` IDs that reference the
        previous level: the phrase without its last word and without its first word, respectively.
        """
        vocabulary, blocks_df = self._ranked_words()
        word, lang = (F.split("entry", " ", 2)[idx] for idx in (0, 1))
        yield vocabulary.select("id", "count", lang.alias("lang"), word.alias("word"))
        for n_words in range(2, max_words + 1):
            frequent_df, blocks_df = self._ranked_pairs(
                blocks_df, goes_on=n_words < max_words
            )
            yield frequent_df

    def _ranked_words(self) -> tuple[DataFrame, DataFrame]:
        """Return the frequent words with their ranks as IDs, and the blocks re-encoded with those IDs."""
        partition_fn = partial(_partition_words, n_bins=self._route.branches)
        min_count = self.min_count
        block_counts_df = self._blocks.select("block", "hashes", "entries", "counts")
        requests_df = block_counts_df.mapInArrow(
            partition_fn, "bin long, block long, entries binary, counts binary"
        )
        requests_by_bin, route_responses = self._route.carry(
            requests_df, _merge_word_counts
        )
        counts_df = requests_by_bin.applyInArrow(
            lambda sent: _filter_frequent_words(sent, min_count),
            "bin long, entry string, count long",
        )
        frequent_df = materialize(counts_df.withColumn("corpus", F.lit(0)))
        vocabulary = materialize(
            with_row_number(
                frequent_df, "id", "corpus", [F.desc("count"), F.asc("entry")]
            )
        )
        responses_df = route_responses(
            requests_by_bin.cogroup(vocabulary.groupBy("bin")).applyInArrow(
                _lookup_word_ids, RESPONSE_SCHEMA
            )
        )
        return vocabulary, _remap_block_ids(
            self._blocks,
            responses_df,
            lambda local_ids, ids: np.append(_GAP_ID, ids)[local_ids],
        )

    def _ranked_pairs(
        self, blocks_df: DataFrame, goes_on: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the frequent pairs of adjacent IDs and the blocks re-encoded with pair IDs (valid only if `goes_on`)."""
        # Materialize even if the blocks are read only once, to avoid a second Python process per task.
        blocks_df = materialize(blocks_df)
        shuffle_plan = self._route
        requests_df = blocks_df.mapInArrow(
            partial(_partition_pairs, n_bins=shuffle_plan.branches),
            "bin long, block long, pairs binary",
        )
        requests_by_bin, route_responses = shuffle_plan.carry(
            requests_df, _merge_pair_counts
        )
        assign_ids = partial(
            _assign_frequent_pair_ids,
            n_bins=shuffle_plan.n_bins,
            min_count=self.min_count,
            with_answers=goes_on,
        )
        bins_df = materialize(
            requests_by_bin.applyInArrow(lambda sent: assign_ids(sent), _BIN_SCHEMA)
        )
        responses_df = route_responses(bins_df.select("bin", F.inline("answers")))
        remap_fn = partial(_map_to_pair_ids, n_bins=shuffle_plan.branches)
        return bins_df.select(F.inline("frequent")), _remap_block_ids(
            blocks_df, responses_df, remap_fn
        )


def _remap_block_ids(
    blocks_df: DataFrame, told: DataFrame, remap_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Re-encode each block by applying `remap_fn` to its current IDs and its response IDs from `told`, in bin order."""

    def remap_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ids = remap_fn(unpack(block["ids"][0].as_py()), unpack_response_ids(responses))
        return pa.table({"block": block["block"], "ids": [pack(ids)]})

    by_block = blocks_df.select("block", "ids").groupBy("block")
    return by_block.cogroup(told.groupBy("block")).applyInArrow(
        remap_block, "block long, ids binary"
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        # Use small chunks to limit how far a block can exceed its target size.
        for chunk in chunk_by_size(sizes, block_bytes // 16 + 1):
            buffer.append(batch[chunk])
            buffered_bytes += sizes[chunk].sum()
            if buffered_bytes >= block_bytes:
                yield _encode_block(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _encode_block(pa.concat_batches(buffer))


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a block as one row: distinct `entries` sorted by hash, and the texts as 1-based indices.

    Each entry is a word and its language, separated by a space.
    """
    docs = docs.sort_by("lang")
    langs = pc.run_end_encode(docs["lang"].cast(pa.string()))
    encoded_by_lang = [
        _encode_language_words(docs[start:stop])
        for start, stop in pairwise([0, *langs.run_ends.to_numpy()])
    ]
    entries, counts, indices = zip(*encoded_by_lang)
    entry_offsets = sizes_to_offsets(list(map(len, entries)))
    entries = pa.concat_arrays(entries)
    totals = np.array([lang_counts.sum() for lang_counts in counts])

    hashes = _hash_words(entries)
    order = np.argsort(hashes)
    local_ids = np.empty(len(order), np.int32)
    local_ids[order] = np.arange(len(order)) + 1
    ids = [
        np.append(_GAP_ID, local_ids[start:stop])[lang_indices]
        for lang_indices, (start, stop) in zip(indices, pairwise(entry_offsets))
    ]
    return pa.record_batch(
        {
            "n_words": [totals.sum()],
            "totals": _to_single_list_array(
                make_struct_array(lang=langs.values, n=totals)
            ),
            "ids": [pack(np.concatenate(ids))],
            "hashes": [pack(np.diff(hashes[order], prepend=0))],
            "entries": [pack_strings(entries.take(order))],
            "counts": [pack(np.concatenate(counts)[order])],
        }
    )


def _encode_language_words(
    docs: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode texts in one language, returning the distinct entries, their counts and 1-based indices."""
    texts = pc.ascii_lower(docs["text"])
    words = split_on_separators(texts, _PHRASE_DELIMITERS + _WORD_DELIMITERS)
    encoded = words.values.dictionary_encode()
    lang, space = pa.array([docs["lang"][0].as_py(), " "], pa.large_binary())
    indices = encoded.indices.to_numpy()
    delimiter_positions = np.flatnonzero(
        is_any_of(utf8_bytes(texts)[0], _PHRASE_DELIMITERS)
    )
    gap_positions = np.flatnonzero(
        np.bincount(
            np.append(np.searchsorted(words.starts, delimiter_positions), words.bounds)
        )
    )
    entries = pc.binary_join_element_wise(encoded.dictionary, lang, space)
    return entries, np.bincount(indices), np.insert(indices + 1, gap_positions, _GAP_ID)


def _hash_words(entries: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, entries.to_numpy(zero_copy_only=False)), np.int64
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(idx, 1).to_pylist()[0]
        for batch in batches
        for idx in range(batch.num_rows)
    )


def _partition_words(
    batches: Iterable[pa.RecordBatch], n_bins: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        entries, counts = unpack_strings(row["entries"]), unpack(row["counts"])
        packers = {
            "entries": lambda bin_slice: pack_strings(entries[bin_slice]),
            "counts": lambda bin_slice: pack(counts[bin_slice]),
        }
        yield pack_rows_by_bin(
            row["block"], np.cumsum(unpack(row["hashes"])) * n_bins >> 32, **packers
        )


def _sum_word_counts(
    sent: pa.Table,
) -> tuple[pa.DictionaryArray, np.ndarray, list[int]]:
    """Return all rows' entries as a dictionary array, the total count per distinct entry, and the entries per row."""
    row_entries = list(map(unpack_strings, sent["entries"].to_pylist()))
    encoded = pa.concat_arrays(row_entries).dictionary_encode()
    counts = np.concatenate(list(map(unpack, sent["counts"].to_pylist())))
    return (
        encoded,
        np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64),
        list(map(len, row_entries)),
    )


def _merge_word_counts(sent: pa.Table) -> MergedEntries:
    encoded, counts, sizes = _sum_word_counts(sent)
    entries = encoded.dictionary
    packers = {
        "entries": lambda indices: pack_strings(entries.take(indices)),
        "counts": lambda indices: pack(counts[indices]),
    }
    return MergedEntries(
        _hash_words(entries), packers, encoded.indices.to_numpy(), sizes
    )


def _filter_frequent_words(sent: pa.Table, min_count: int) -> pa.Table:
    encoded, counts, _ = _sum_word_counts(sent)
    frequent_idx = np.flatnonzero(counts >= min_count)
    entries = encoded.dictionary.take(frequent_idx).cast(pa.string())
    return pa.table(
        {
            "bin": pa.repeat(sent["bin"][0], len(frequent_idx)),
            "entry": entries,
            "count": counts[frequent_idx],
        }
    )


def _lookup_word_ids(sent: pa.Table, vocabulary: pa.Table) -> pa.Table:
    row_entries = list(map(unpack_strings, sent["entries"].to_pylist()))
    indices = pc.index_in(
        pa.concat_arrays(row_entries), vocabulary["entry"].cast(pa.large_binary())
    )
    ids = vocabulary["id"].take(indices).fill_null(_GAP_ID).to_numpy()
    return pa.table(
        {
            "bin": sent["bin"],
            "block": sent["block"],
            "ids": pack_responses(ids, list(map(len, row_entries))),
        }
    )


def _hash_pairs(tally: PairCounts) -> np.ndarray:
    return high_bits(
        extend_hash(extend_hash(np.uint64(0), tally.left), tally.right), 32
    )


def _pack_pairs(tally: PairCounts, chosen: np.ndarray) -> bytes:
    return pack([column[chosen] for column in tally[:3]])


def _group_pairs_by_bin(
    ids: np.ndarray, n_bins: int
) -> tuple[np.ndarray, PairCounts, np.ndarray, np.ndarray]:
    """Return a block's pair positions, the pair counts, the send order of the distinct pairs, and their sorted bins.

    The result is deterministic given the IDs, so it is recomputed when the responses arrive rather than stored.
    """
    positions = np.flatnonzero((ids[:-1] != _GAP_ID) & (ids[1:] != _GAP_ID))
    pair_counts = count_pairs(
        ids[positions], ids[positions + 1], np.ones(len(positions), np.int32)
    )
    bins = _hash_pairs(pair_counts) * n_bins >> 32
    sorted_keys = np.sort(bins << 32 | np.arange(len(bins)))
    return positions, pair_counts, sorted_keys.astype(np.int32), sorted_keys >> 32


def _partition_pairs(
    batches: Iterable[pa.RecordBatch], n_bins: int
) -> Iterator[pa.RecordBatch]:
    def partition_block(row: dict) -> pa.RecordBatch:
        _, pair_counts, order, bins = _group_pairs_by_bin(unpack(row["ids"]), n_bins)
        return pack_rows_by_bin(
            row["block"],
            bins,
            pairs=lambda bin_slice: _pack_pairs(pair_counts, order[bin_slice]),
        )

    return map(partition_block, _iter_rows(batches))


def _sum_pair_counts(sent: pa.Table) -> tuple[PairCounts, list[int]]:
    """Return the pair counts aggregated over all rows, and the number of pairs in each row."""
    row_pairs = [unpack(pairs).reshape(3, -1) for pairs in sent["pairs"].to_pylist()]
    return count_pairs(*np.concatenate(row_pairs, axis=1)), [
        pairs.shape[1] for pairs in row_pairs
    ]


def _merge_pair_counts(sent: pa.Table) -> MergedEntries:
    pair_counts, sizes = _sum_pair_counts(sent)
    return MergedEntries(
        _hash_pairs(pair_counts),
        {"pairs": partial(_pack_pairs, pair_counts)},
        pair_counts.slots,
        sizes,
    )


def _assign_frequent_pair_ids(
    sent: pa.Table, n_bins: int, min_count: int, with_answers: bool
) -> pa.Table:
    """Return one row with the bin's frequent pairs and, if `with_answers`, each block's new pair IDs in request order.

    Bins have similar count distributions, so interleaving the per-bin ranks approximates a global ranking.
    """
    (pair_counts, sizes), bin_id = _sum_pair_counts(sent), sent["bin"][0].as_py()
    frequent_idx = np.flatnonzero(pair_counts.counts >= min_count)
    frequent_idx = frequent_idx[
        np.lexsort(
            (
                pair_counts.right[frequent_idx],
                pair_counts.left[frequent_idx],
                -pair_counts.counts[frequent_idx],
            )
        )
    ]
    ids = np.full(len(pair_counts.counts), _GAP_ID)
    ids[frequent_idx] = np.arange(len(frequent_idx)) * n_bins + bin_id + 1
    frequent_pairs = make_struct_array(
        id=ids[frequent_idx],
        prefix=pair_counts.left[frequent_idx],
        suffix=pair_counts.right[frequent_idx],
        count=pair_counts.counts[frequent_idx],
    )

    packed_ids = pack_responses(ids[pair_counts.slots], sizes if with_answers else [])
    responses = make_struct_array(
        block=sent["block"].to_numpy()[: len(packed_ids)], ids=packed_ids
    )
    return pa.table(
        {
            "bin": [bin_id],
            "frequent": _to_single_list_array(frequent_pairs),
            "answers": _to_single_list_array(responses),
        }
    )


def _map_to_pair_ids(ids: np.ndarray, told: np.ndarray, n_bins: int) -> np.ndarray:
    positions, pair_counts, order, _ = _group_pairs_by_bin(ids, n_bins)
    ids_by_slot = np.empty(len(order), np.int64)
    pair_ids = np.full(len(ids), _GAP_ID)
    ids_by_slot[order] = told
    pair_ids[positions] = ids_by_slot[pair_counts.slots]
    return pair_ids


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
