import pickle
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from costloom.llm.decontamination import drop_contaminated, with_contamination
from costloom.llm.queries import benchmark_overlap
from costloom.llm.wu_manber import WuManber
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    values_by_id,
)
from tests.support import get_executed_plan, rows_of

ITEMS_SCHEMA = "item_id long, text string"


def reference_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_matches(
    texts: list[str | None], items: list[tuple]
) -> list[tuple[int, set[int], list[str]]]:
    """Return the word count, matched word positions and matched benchmark item IDs for each text."""
    ngram_index = {}
    for item_id, words in ((item_id, reference_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for words in map(reference_words, texts):
        matches = [
            (pos, n)
            for n in lengths
            for pos in range(len(words) - n + 1)
            if words[pos : pos + n] in ngram_index
        ]
        item_ids = {
            item_id
            for pos, n in matches
            for item_id in ngram_index[words[pos : pos + n]]
        } - {None}
        results.append(
            (
                len(words),
                {pos + offset for pos, n in matches for offset in range(n)},
                sorted(map(str, item_ids)),
            )
        )
    return results


@pytest.mark.parametrize("length", [1, 2, 3, 7, 10])
def test_wu_manber_finds_all_matches_with_small_alphabet(length):
    rng = np.random.default_rng(length)
    text = rng.integers(3, size=20_000) % 2
    patterns = np.unique(rng.integers(2, size=(4 * length, length)), axis=0)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    expected = [
        (pos, pattern_ids[window])
        for pos in range(len(text))
        if (window := tuple(text[pos : pos + length])) in pattern_ids
    ]
    matcher = WuManber(patterns.ravel(), np.arange(len(patterns)) * length, length)
    assert list(zip(*matcher.find(text))) == expected and expected


def test_overlapping_patterns_share_symbol_storage():
    symbols = np.random.default_rng(0).permutation(100_000).astype(np.int32)
    matcher = WuManber(symbols, np.arange(len(symbols) - 49), 50)
    assert len(pickle.dumps(matcher)) < 10 * symbols.nbytes
    assert list(zip(*matcher.find(symbols[700:752]))) == [(0, 700), (1, 701), (2, 702)]


@pytest.mark.parametrize("portion_bytes", [10**6, 400], ids=["at once", "in portions"])
def test_contamination_matches_brute_force(spark, portion_bytes):
    rng = random.Random(0)
    long_items = [generate_text(seed, 25).split() for seed in range(6)]
    items = [(i * 7, " ".join(words)) for i, words in enumerate(long_items)]
    items += [
        (2, "two, WORDS"),
        (10, "école non breaking"),
        (None, "a nul"),
        (11, None),
        (12, "?!"),
        items[0],
    ]
    items += [(13, " ".join(long_items[1][3:15])), (15, "ab " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_items[0][:5]),
        " ".join(long_items[0][5:14]),
    ]
    for seed in range(60):
        excerpts = [
            rng.choice(long_items)[rng.randrange(10) :][: rng.randint(8, 15)]
            for _ in range(3)
        ]
        texts.append(
            f"{generate_text(99 + seed, seed % 3)} ".join(
                "-\n".join(words).title() + "." for words in excerpts
            )
        )
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    results = values_by_id(
        with_contamination(
            make_documents(spark, texts), benchmark_df, 10, portion_bytes
        ),
        "contamination",
    )

    matched_positions = [
        {pos for span in result.spans for pos in range(span.start_word, span.end_word)}
        for result in results
    ]
    assert [
        (result.n_words, positions, result.item_ids)
        for result, positions in zip(results, matched_positions)
    ] == brute_force_matches(texts, items)
    for text, result in zip(texts, results):
        assert all(
            left.end_word < right.start_word
            for left, right in zip(result.spans, result.spans[1:])
        )
        for span in result.spans:
            span_text = text.encode()[span.start_byte : span.end_byte].decode()
            assert (
                reference_words(span_text)
                == reference_words(text)[span.start_word : span.end_word]
            )


def test_merges_many_spans_across_benchmark_shards(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "one two"), (2, "two three"), (3, "four"), (4, "two")], ITEMS_SCHEMA
    )
    docs = make_documents(spark, ["one two three four gap " * 30_000])
    [result] = values_by_id(
        with_contamination(docs, benchmark_df, portion_bytes=5), "contamination"
    )
    assert result.spans == [
        (5 * n, 5 * n + 4, 23 * n, 23 * n + 18) for n in range(30_000)
    ]
    assert result.item_ids == ["1", "2", "3", "4"]


def test_preserves_clean_rows_without_shuffle(spark):
    rows = [
        (None, "fine", "x", "y"),
        (None, "fine", "x", "y"),
        (1, None, None, None),
        (1, "The answer!", "x", "y"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, contamination string, row string"
    )
    clean_df = drop_contaminated(
        docs, spark.createDataFrame([(1, "the answer")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns and rows_of(clean_df) == rows[:3]
    assert "Exchange" not in get_executed_plan(clean_df)


def test_empty_tables(spark):
    docs = make_documents(spark, ["some words", None])
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert values_by_id(
        with_contamination(docs, empty_benchmark_df), "contamination"
    ) == [(2, [], []), (0, [], [])]
    assert (
        drop_contaminated(
            docs.limit(0), spark.createDataFrame([(1, "some")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc["doc_id"],
            n_words,
            len(positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc, (n_words, positions, item_ids) in zip(
            docs, brute_force_matches([doc["text"] for doc in docs], items)
        )
    ]
    assert rows_of(benchmark_overlap(spark, sample_dir)) == sorted(expected) and any(
        row[-1] for row in expected
    )
