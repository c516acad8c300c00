import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm import toxicity
from costloom.llm.queries import toxicity_scores
from costloom.llm.sampling import sample_labelled_docs
from costloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    values_by_id,
)

# Mild insults used as synthetic test data.
INSULTS = ["blockhead", "nincompoop", "dunderwhelp"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, insult: str, n_words: int = 30) -> str:
    return (
        f"{generate_text(seed, n_words)} {insult} {generate_text(-seed - 1, n_words)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n, INSULTS[n % 3]) if n % 4 == 0 else generate_text(n, 60)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(401)] + [(None, 1), (3, None), (0, 1)]
    return fit_toxicity(
        make_documents(spark, [*texts, None]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def reference_score(model: toxicity.ToxicityModel, text: str) -> float:
    """Compute the forward pass one n-gram, word and passage at a time."""
    embeddings = dict(zip(model.buckets, model.embeddings))
    zero = np.zeros(len(model.weights))

    def embed_ngram(ngram: str) -> np.ndarray:
        state = 0
        for character in ngram:
            state = (
                ((state ^ state >> 32) + ord(character) + 1)
                * 0x9E3779B97F4A7C15
                % 2**64
            )
        return embeddings.get(state >> 44, zero)

    word_vectors = [
        np.mean(
            [
                embed_ngram(f"<{word}>"[i : i + n])
                for n in range(3, 7)
                for i in range(len(word) + 3 - n)
            ],
            axis=0,
        )
        for word in text.lower().split()
    ]
    logits = model.bias.copy()
    for stride in (16, 64, 256):
        starts = range(0, max(len(word_vectors) - stride, 1), stride)
        passages = [
            sum(word_vectors[start : start + 2 * stride], zero) / (2 * stride)
            for start in starts
        ]
        logits += (
            max((passage @ model.weights for passage in passages), key=np.diff)
            * (stride / 16) ** 0.5
        )
    return np.exp(logits[1]) / np.exp(logits).sum()


@pytest.mark.parametrize("block_chars", [1000, 12])
def test_scores_match_reference_forward_pass(model, monkeypatch, block_chars):
    monkeypatch.setattr(toxicity, "_BLOCK_CHARS", block_chars)
    texts = [
        "",
        "Nincompoop",
        "kalo " + "blockheadé" * 5,
        generate_text(1, 700),
        generate_toxic_text(2, "dund"),
        generate_toxic_text(3, "poop", 400),
    ]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-5
    )


def test_pooling_gradient_matches_finite_differences():
    bags = toxicity._SubwordBags(
        pa.array([generate_text(seed, 200) for seed in range(3)])
    )
    rng = np.random.default_rng(0)
    n_buckets = len(bags.keep_buckets(np.bincount(bags.buckets, minlength=2**20) > 0))
    (values, direction), errors = rng.normal(size=(2, n_buckets)) * [
        [1000],
        [0.01],
    ], rng.normal(size=3)
    margins, passages = bags.worst_passages(values)
    finite_difference = (bags.worst_passages(values + direction)[0] - margins) @ errors
    assert bags.spread(errors, passages, n_buckets) @ direction == pytest.approx(
        finite_difference, rel=1e-3
    )


def test_scoring_eight_megabyte_word_uses_bounded_memory(model):
    tracemalloc.start()
    (score,) = model.probabilities(pa.array(["nincompoop" * 800_000]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        score == pytest.approx(reference_score(model, "nincompoop" * 2000), rel=0.01)
        and peak < 150 << 20
    )


def test_classifies_unseen_texts(spark, model):
    texts = [
        (
            generate_toxic_text(1000 + n, INSULTS[n % 3])
            if n % 2
            else generate_text(1000 + n, 80)
        )
        for n in range(40)
    ]
    scores = values_by_id(make_documents(spark, texts), model.score("text"))
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        bool(n % 2) for n in range(40)
    ]


def test_subword_embeddings_generalize_to_unseen_misspellings(spark, model):
    misspellings = [
        "BLOCKHEADS blokhead",
        "nincompooop n1ncompoop",
        "dunderwelp dunderwhelps",
    ]
    texts = [generate_toxic_text(7, words) for words in misspellings]
    assert (
        min(values_by_id(make_documents(spark, texts), model.score("text")))
        >= TOXICITY_THRESHOLD
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean_text = generate_text(5, 100_000)
    scores = values_by_id(
        make_documents(spark, [clean_text, f"{clean_text} nincompoop"]),
        model.score("text"),
    )
    assert scores[0] < TOXICITY_THRESHOLD <= scores[1]


def test_weak_signals_accumulate_beyond_smallest_pooling_window(spark, model):
    weak_signal = f"{generate_text(3, 40)} block {generate_text(4, 40)}"
    clean_text = f"{generate_text(3, 40)} {generate_text(4, 41)}"
    texts = [" ".join([weak_signal] * n + [clean_text] * (6 - n)) for n in (1, 6)]
    single_score, repeated_score = values_by_id(
        make_documents(spark, texts), model.score("text")
    )
    assert repeated_score / (1 - repeated_score) > 10 * single_score / (
        1 - single_score
    )


def test_edge_case_texts_score_as_clean_regardless_of_adjacent_rows(spark, model):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2)
    scores = values_by_id(docs, model.score("text"))
    assert all(0 <= score < 0.5 for score in scores)
    assert scores[0] == scores[1] and scores[: len(EDGE_CASE_TEXTS)] * 2 == scores
    assert docs.limit(0).select(model.score("text")).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(9, 1)]], ids=["none", "only clean", "no such document"]
)
def test_scores_are_near_zero_without_toxic_training_examples(spark, labels):
    docs = make_documents(spark, ["blockhead", None])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert max(values_by_id(docs, model.score("text"))) < 0.01


def test_training_handles_examples_without_words(spark):
    docs = make_documents(spark, ["", "!"])
    model = fit_toxicity(docs, spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA))
    assert values_by_id(docs, model.score("text")) == pytest.approx([0.5, 0.5], abs=0.1)


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    docs = make_documents(
        spark, ["x" * 5000] + [f"text {n:04}" for n in range(1, 1000)]
    )
    labels = spark.createDataFrame(
        [(n, int(n < 10)) for n in range(1000)], LABELS_SCHEMA
    )
    sample = sample_labelled_docs(docs, labels, "toxic", max_rows=50, max_bytes=400)
    assert sample.num_rows == 44 and sum(sample["label"].to_pylist()) == 9
    assert sample == sample_labelled_docs(
        docs.repartition(7), labels.repartition(3), "toxic", max_rows=50, max_bytes=400
    )


def test_held_out_accuracy_on_sample_tables(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = {row.doc_id: row for row in toxicity_scores(spark, data_dir).collect()}
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    for doc_id, row in rows.items():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(b"%d" % doc_id) % 3 == 1,
            int(row.score >= 0.7),
        )
    held_out = [
        label
        for label in read_table_rows(data_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    clean_preds, toxic_preds = (
        [
            rows[label["doc_id"]].predicted
            for label in held_out
            if label["toxic"] == true_class
        ]
        for true_class in (0, 1)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) > 0.8
        and sum(clean_preds) / len(clean_preds) < 0.01
    )
