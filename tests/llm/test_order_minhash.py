import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from costloom.llm.neighbours import measure_edit_similarity
from costloom.llm.order_minhash import (
    signature_to_hex,
    signature_similarity,
    with_signature,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    values_by_id,
)
from tests.support import get_executed_plan, rows_of


def reference_tuples(
    text: str | None, k: int, tuple_size: int, n_slots: int
) -> list[list[bytes]]:
    """Return the k-mers with the smallest hash values for each signature slot, ordered by position in the text."""
    data = (text or "").encode()
    kmer_counts = Counter()
    elements = []
    for pos in range(max(len(data) - k + 1, 1)):
        value = kmer_hash = xxhash.xxh64_intdigest(data[pos : pos + k], 42) >> 31 << 31
        if occurrence := kmer_counts[kmer_hash]:
            value ^= (
                xxhash.xxh64_intdigest(struct.pack("<i", occurrence - 1), 42)
                >> 31
                << 31
            )
        kmer_counts[kmer_hash] += 1
        elements.append((value, pos))
    tuples = []
    for slot in range(n_slots):
        offset = 2**63 + slot * 2**64 // n_slots
        smallest = (
            sorted(((value - offset) % 2**64, pos) for value, pos in elements)
            * tuple_size
        )[:tuple_size]
        tuples.append(
            [data[pos : pos + k] for pos in sorted(pos for _, pos in smallest)]
        )
    return tuples


def similarity_to_first(spark, texts: list[str], **signature_kwargs) -> list[float]:
    signature_df = with_signature(
        make_documents(spark, texts), "text", **signature_kwargs
    )
    paired_df = with_signature(
        signature_df, F.lit(texts[0]), "first", **signature_kwargs
    )
    return values_by_id(paired_df, signature_similarity("signature", "first"))


@pytest.mark.parametrize("shape", [(10, 2, 8), (3, 3, 5)])
def test_signatures_match_reference_implementation(spark, shape):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300), "0123456789", "0123456789a"]
    tuples = [
        (doc_id, reference_tuples(text, *shape)) for doc_id, text in enumerate(texts)
    ]
    expected_df = spark.createDataFrame(
        tuples, "doc_id long, tuples array<array<binary>>"
    )
    signatures = values_by_id(
        with_signature(make_documents(spark, texts), "text", "signature", *shape),
        "signature",
    )
    assert signatures == values_by_id(
        expected_df, F.transform("tuples", lambda kmers: F.hash(kmers))
    )


@pytest.mark.parametrize(
    ("shape", "chunk_bytes"), [((10, 2, 64), 4), ((3, 3, 5), 1000)]
)
def test_chunked_and_unchunked_signatures_match(spark, shape, chunk_bytes):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 3000),
            generate_text(1, 3000),
            "0123456789",
            "0123456789abcd",
        ],
    )
    chunked_df, unchunked_df = (
        with_signature(docs, "text", "signature", *shape, size)
        for size in (chunk_bytes, None)
    )
    assert "Union" in get_executed_plan(chunked_df) and rows_of(chunked_df) == rows_of(
        unchunked_df
    )


def test_compares_each_document_with_edited_copy_and_next_document(spark):
    def reference_similarity(*texts: str) -> float:
        return (
            sum(
                left == right
                for left, right in zip(
                    *(reference_tuples(text, 10, 2, 64) for text in texts)
                )
            )
            / 64
        )

    ids = [9, 4, 4, -1, None]
    texts = [
        generate_text(1, 90),
        generate_text(1, 70),
        generate_text(1, 50),
        "",
        generate_text(2, 60),
    ]
    docs = spark.createDataFrame(
        [(n, text or None) for n, text in zip(ids, texts)][::-1],
        "doc_id long, text string",
    )
    result_df = measure_edit_similarity(docs, F.concat).select(
        "doc_id", "n_chars", "near_edited", "near_next"
    )
    assert set(result_df.collect()) == {
        (
            doc_id,
            len(text),
            reference_similarity(text, text + next_text),
            reference_similarity(text, next_text),
        )
        for doc_id, text, next_text in zip(ids, texts, texts[1:] + texts[:1])
    }


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1, 1000)
    replacement = generate_text(2, 1000, "be du fa gi ho")
    texts = [
        text[: len(text) - n_replaced] + replacement[:n_replaced]
        for n_replaced in (0, 300, 2000, len(text))
    ]
    identical, small_edit, large_edit, unrelated = similarity_to_first(spark, texts)
    assert 1 == identical > small_edit > 0.6 > large_edit > 0.1 > unrelated


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(spark):
    passages = [
        generate_text(seed, 200, "ka lo mi ne su ra to vi be du fa gi ho")
        for seed in range(10)
    ]
    texts = [" ".join(passages), " ".join(reversed(passages)), " ".join(passages * 3)]
    assert max(similarity_to_first(spark, texts)[1:]) < 0.3


def test_preserves_columns_and_duplicate_rows_without_udfs_or_shuffle(spark):
    docs = spark.createDataFrame(
        [(None, None, "x", "y")] * 2,
        "doc_id long, text string, signature string, col string",
    )
    signature_df = with_signature(docs, "text")
    assert signature_df.columns == docs.columns and signature_df.count() == 2
    assert re.fullmatch(
        "[0-9a-f]{512}", signature_df.select(signature_to_hex("signature")).first()[0]
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(signature_df))
    assert with_signature(docs.limit(0), "text").collect() == []
