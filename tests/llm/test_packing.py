import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from costloom.llm.packing import place_pieces, assemble_sequences
from costloom.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_packing,
)
from costloom.llm.queries import TOKENIZER_FILE, packing_manifest
from costloom.llm.token_pieces import tokenize_documents
from costloom.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
)
from tests.support import rows_of

RNG = np.random.default_rng(0)
LENGTHS = {
    "none": [],
    "full": [512] * 7,
    "tiny": [1] * 5000,
    "over half": [257] * 100,
    "few": RNG.integers(1, 513, 40),
    "thirds": RNG.integers(120, 230, 30_000),
    "skewed": np.minimum(RNG.lognormal(4.5, 1, 100_000).astype(int) + 1, 512),
}


def make_histogram(name: str) -> np.ndarray:
    return np.bincount(np.array(LENGTHS[name], np.int64), minlength=513)


def count_sequences(plan) -> int:
    return sum(pattern.repeats for pattern in plan)


def reference_pieces(
    docs: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    pieces = []
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(docs, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for piece_index, chunk in enumerate(
            np.split(token_ids, range(capacity, len(token_ids), capacity))
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    piece_index * capacity,
                    len(chunk),
                    chunk.tobytes(),
                )
            )
    return sorted(pieces)


def assert_contiguous(placements: list, capacity: int) -> int:
    """Assert that pieces are packed contiguously within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("scale", [1, 10**9])
@pytest.mark.parametrize("name", LENGTHS)
def test_plan_allocates_exactly_one_slot_per_piece(name, scale):
    histogram = make_histogram(name) * scale
    slot_counts = np.zeros(513, np.int64)
    for parts, repeats in plan_packing(histogram):
        assert repeats > 0 and sum(length * copies for length, copies in parts) <= 512
        for length, copies in parts:
            slot_counts[length] += repeats * copies
    assert (slot_counts == histogram).all()


def test_fit_repeats_satisfies_least_squares_optimality_conditions():
    histogram = np.bincount(np.random.default_rng(1).integers(3, 25, 500), minlength=33)
    patterns = enumerate_patterns(histogram)
    matrix = np.stack(
        [np.bincount(pattern, minlength=33) for pattern in patterns], axis=1
    )
    repeats = fit_repeats(patterns, histogram, steps=5000)
    gradient = matrix.T @ (np.arange(33) * (matrix @ repeats - histogram))
    assert (patterns.sum(axis=1) == 32).all() and (repeats >= 0).all()
    assert gradient.min() > -0.01 and np.abs(gradient[repeats > 0]).max() < 0.01


def test_histogram_best_fit_matches_per_piece_best_fit():
    lengths = sorted(LENGTHS["skewed"][:2000], reverse=True)
    remaining_capacities = []
    for length in lengths:
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or 512) - length)
    actual = Counter()
    for parts, repeats in pack_best_fit_decreasing(np.bincount(lengths, minlength=513)):
        actual[512 - sum(length * copies for length, copies in parts)] += repeats
    assert actual == Counter(remaining_capacities)


def test_plan_approaches_lower_bound_and_beats_best_fit_on_hard_input():
    assert (
        count_sequences(plan_packing(make_histogram("skewed")))
        < 1.001 * LENGTHS["skewed"].sum() / 512
    )
    assert count_sequences(
        plan_packing(make_histogram("thirds"))
    ) < 0.95 * count_sequences(pack_best_fit_decreasing(make_histogram("thirds")))


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, file):
    texts = [
        *EDGE_CASE_TEXTS,
        "a \x01 b\x01 ́é J̌ ΟΔΟΣ İ",
        "a " * 63,
        "a " * 64,
        generate_text(1, 3000),
    ] * 2
    pieces = tokenize_documents(
        make_documents(spark, texts).repartition(3),
        resolve_tokenizer_path(file),
        end_id=1,
        capacity=64,
    )
    assert rows_of(pieces) == reference_pieces(list(enumerate(texts)), file, 64)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, "", *(generate_text(seed, seed * 3) for seed in range(30))]
    pieces = tokenize_documents(
        make_documents(spark, texts),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=1,
        capacity=64,
    )
    unpacked = [
        (
            doc_id,
            piece_index,
            piece_index * 64,
            length,
            bytes(row.ids[4 * offset : 4 * (offset + length)]),
        )
        for row in assemble_sequences(place_pieces(pieces, 64)).collect()
        for offset, length, doc_id, piece_index in row.segments
    ]
    assert sorted(unpacked) == reference_pieces(
        list(enumerate(texts)), TOKENIZER_FILE, 64
    )


def test_place_pieces_handles_skew_duplicates_nulls_and_column_collisions(spark):
    rows = [(None, 3, "clash", "kept")] * 6000 + [
        (n, 1 + n % 16, None, None) for n in range(500)
    ]
    pieces = spark.createDataFrame(
        rows, "doc_id long, length int, offset string, row string"
    )
    placements = place_pieces(pieces, 16).collect()
    assert Counter(row[:3] for row in placements) == Counter(
        (doc_id, length, row) for doc_id, length, _, row in rows
    )
    assert_contiguous(placements, 16)
    assert place_pieces(pieces.limit(0), 16).collect() == []
    with pytest.raises(ValueError, match="31 pieces"):
        place_pieces(pieces, 15)


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    placements = packing_manifest(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(docs, TOKENIZER_FILE, 4096)
    ]
    assert sorted(row[:5] for row in placements) == expected
    assert (
        assert_contiguous(placements, 4096)
        <= sum(row.length for row in placements) // 4096 + 2
    )
