import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from costloom.llm.collocations import (
    association_score,
    find_collocations,
    select_top_collocations,
)
from costloom.llm.packed import pack, unpack
from costloom.llm.queries import top_collocations
from costloom.llm.relays import ShufflePlan
from costloom.llm.tiles import count_pairs
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_table_rows
from tests.support import rows_of, override_settings


def reference_collocations(
    docs: list[tuple], max_words: int, min_count: int, top_k: int
) -> list[tuple]:
    """Return the top phrases per language from (lang, text) rows, using brute-force n-gram counts."""
    counts, ranked = defaultdict(Counter), []
    for lang, text in docs:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, freq in counts.items():
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subphrase_pairs = (
            (phrase, phrase[i:j])
            for phrase in candidates
            for j in range(len(phrase) + 1)
            for i in range(j)
        )
        subsumed = {
            subphrase
            for phrase, subphrase in subphrase_pairs
            if subphrase != phrase and 100 * freq[phrase] >= 50 * freq[subphrase]
        }
        rows = []
        for phrase in set(candidates) - subsumed:
            phrase_count = freq[phrase]
            score, k = min(
                (
                    10**6
                    * phrase_count
                    * phrase_count
                    // (freq[phrase[:k]] * freq[phrase[k:]]),
                    k,
                )
                for k in range(1, len(phrase))
            )
            rows.append(
                (
                    b" ".join(phrase).decode(),
                    phrase_count,
                    freq[phrase[:k]],
                    freq[phrase[k:]],
                    n_words,
                    score,
                )
            )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(rows[:top_k], start=1)]
    return sorted(ranked)


@pytest.mark.parametrize("dense_from", [10, 1000, 10**9])
def test_dense_and_sparse_tiles_produce_same_counts(dense_from):
    rng = np.random.default_rng(0)
    left, right = np.minimum(rng.zipf(1.2, (2, 20_000)), 2**39 - 1)
    weights = rng.integers(1, 10**9, 20_000)
    expected = Counter()
    for *pair, weight in zip(left, right, weights):
        expected[tuple(pair)] += weight
    result = count_pairs(left, right, weights, dense_from)
    assert sorted(zip(zip(result.left, result.right), result.counts)) == sorted(
        expected.items()
    )
    assert (result.left[result.slots] == left).all() and (
        result.right[result.slots] == right
    ).all()


@pytest.mark.parametrize("numbers", [[], [0], [-1, 2**62, 5, 5]])
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers


def test_edge_case_rows_across_blocks_match_brute_force(spark, without_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        "New York\tCity. new york, NEW\nYORK; É É é 🙂 ￿ " * 3,
        "a a a a a",
        "x y",
        "z",
    ] * 2
    texts += [generate_text(seed, 150, "ka lo .") for seed in range(12)]
    docs = [
        (lang, text)
        for lang in ("en", "", None, "und")
        for text in texts[len(lang or "") :]
    ]
    docs_df = spark.createDataFrame(docs, "lang string, text string").withColumns(
        {"n": F.lit(1), "block": F.lit("x")}
    )
    result_df = select_top_collocations(
        find_collocations(docs_df, max_words=4, min_count=3, block_bytes=2000), 40
    )
    assert rows_of(result_df) == reference_collocations(docs, 4, 3, 40)


@pytest.mark.parametrize(
    ("least_bins", "n_hops"),
    [(1, 1), (1024, 1), (1025, 2), (1024**2, 2), (45_000_000, 3)],
)
def test_shuffle_plan_minimizes_hops_and_limits_extra_bins(least_bins, n_hops):
    plan = ShufflePlan(least_bins)
    assert plan.n_hops == n_hops and plan.branches <= 1024
    assert least_bins <= plan.n_bins <= 1.1 * least_bins


def test_multi_hop_shuffle_bounds_fan_out_and_preserves_counts(spark, monkeypatch):
    def carry_spy(plan, binned_df, merge):
        shuffled_df, return_route = original_carry(plan, binned_df, merge)
        sender_dfs.extend(
            [
                binned_df.select("block"),
                shuffled_df.agg(F.explode(F.collect_list("block")).alias("block")),
            ]
        )
        return shuffled_df, return_route

    original_carry, sender_dfs = ShufflePlan.carry, []
    monkeypatch.setattr(ShufflePlan, "carry", carry_spy)
    texts = [
        None,
        "",
        "a " * 900,
        *(generate_text(seed, 200, "ka lo mi .") for seed in range(30)),
        "." * 3000,
        "z",
    ]
    docs = [(lang, text) for lang in ("en", None) for text in texts]
    docs_df = spark.createDataFrame(docs, "lang string, text string")
    with override_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        result_df = select_top_collocations(
            find_collocations(docs_df, min_count=3, block_bytes=2000, fan_out=2), 10**6
        )
    assert rows_of(result_df) == reference_collocations(docs, 3, 3, 10**6)
    assert [
        df.groupBy("block").count().agg(F.max("count")).first()[0]
        for df in sender_dfs[-2:]
    ] == [2, 2]


def test_phrase_is_subsumed_by_longer_phrase_with_at_least_half_its_count(spark):
    text = "a b c. a b. " * 10 + "d e f. d e. " * 10 + "d e"
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    assert rows_of(find_collocations(docs), "phrase", "a", "l", "r", "n", "score") == [
        ("a b c", 10, 20, 10, 102, 500_000),
        ("d e", 21, 21, 21, 102, 1_000_000),
        ("d e f", 10, 21, 10, 102, 476_190),
    ]


def test_empty_input_returns_no_phrases(spark):
    assert (
        select_top_collocations(
            find_collocations(spark.createDataFrame([], "lang string, text string")), 5
        ).collect()
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**14 + 7
    left_count = 3 * 10**14 + 1
    right_count = 10**14 + 9
    (score,) = (
        spark.range(1)
        .select(association_score(*map(F.lit, (phrase_count, left_count, right_count))))
        .first()
    )
    assert score == 10**6 * phrase_count * phrase_count // (left_count * right_count)


def test_collocations_match_brute_force_on_sample_data(spark, sample_dir):
    docs = [
        (doc["lang"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    result_df = top_collocations(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<lang:string,rank:bigint,phrase:string,a:bigint,l:bigint,r:bigint,n:bigint,score:bigint>"
    )
    assert rows_of(result_df) == reference_collocations(docs, 3, 10, 2000)
