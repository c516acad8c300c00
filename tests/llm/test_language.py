import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm.language import (
    fit_language_model,
    compute_kernel,
    fit_kernel_ridge,
    train,
)
from costloom.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    values_by_id,
)

# Three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ung ei tz ör", "cc": "да не ко ры жи"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_case_rows = [
        (None, "text", "aa"),
        (100, None, "zz"),
        (101, "text", None),
        (102, "", "aa"),
        rows[0],
    ]
    return fit_language_model(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA), n_landmarks=40
    )


def reference_regression(
    texts: list[str], labels: list[str], test_texts: list[str]
) -> np.ndarray:
    """Score the test texts using exact kernel ridge regression on explicit character n-gram sets."""
    padded = {text: f" {text} " for text in texts + test_texts}
    ngrams = {
        text: {t[i : i + n] for n in range(1, 5) for i in range(len(t) + 1 - n)}
        for text, t in padded.items()
    }
    gram, cross_kernel = (
        np.array(
            [
                [
                    len(ngrams[a] & ngrams[b])
                    / math.sqrt(len(ngrams[a]) * len(ngrams[b]))
                    for b in texts
                ]
                for a in rows
            ]
        )
        for rows in (texts, test_texts)
    )
    return cross_kernel @ np.linalg.solve(
        gram + 0.1 * np.eye(len(texts)), np.equal.outer(labels, sorted(set(labels)))
    )


def generate_cjk_text(lang: str, seed: int, n_chars: int) -> str:
    """Generate synthetic text from 3000 Han or Hangul characters with a Zipf-like frequency distribution."""
    alphabet = [chr({"han": 0x4E00, "hangul": 0xAC00}[lang] + n) for n in range(3000)]
    return "".join(
        random.Random(seed).choices(
            alphabet, [1 / (n + 5) for n in range(3000)], k=n_chars
        )
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks():
    labels = list(SYLLABLES) * 5
    texts, test_texts = (
        [generate_text(seed + n, 6, SYLLABLES[lang]) for n, lang in enumerate(labels)]
        for seed in (0, 99)
    )
    for lang in ("han", "hangul"):
        texts, labels = (
            texts + [generate_cjk_text(lang, seed, 500) for seed in range(3)],
            labels + [lang] * 3,
        )
        test_texts.append(generate_cjk_text(lang, 99, 100_000))
    test_texts.append(generate_text(7, 100_000))
    fitted_model = fit_kernel_ridge(
        pa.array(texts), labels, pa.array(texts + texts[:2]), ridge=0.1
    )
    expected = reference_regression(texts, labels, test_texts)
    assert compute_kernel(
        pa.array(test_texts), fitted_model.weighted_landmarks
    ) == pytest.approx(expected, abs=1e-5)


def test_identifies_language_of_long_cjk_texts():
    labels = [*SYLLABLES, "han", "hangul"] * 30
    texts = [
        (
            generate_text(n, 100, SYLLABLES[lang])
            if lang in SYLLABLES
            else generate_cjk_text(lang, n, 600)
        )
        for n, lang in enumerate(labels)
    ]
    cases = [
        (lang, n_chars)
        for lang in ("han", "hangul")
        for n_chars in (100, 100_000, 1_000_000)
    ]
    predictions = train(texts, labels, 100).predict(
        pa.array([generate_cjk_text(lang, 999, size) for lang, size in cases])
    )
    assert predictions.field("language").to_pylist() == [lang for lang, _ in cases]
    assert min(predictions.field("score").to_pylist()) > 0.4


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (lang, generate_text(500 + size, size, SYLLABLES[lang]).upper())
        for lang in SYLLABLES
        for size in (3, 50, 50_000)
    ]
    predictions = values_by_id(
        make_documents(spark, [text for _, text in cases]), model.identify("text")
    )
    assert [prediction.language for prediction in predictions] == [
        lang for lang, _ in cases
    ]
    assert min(prediction.score for prediction in predictions) > 0.9


def test_long_texts_are_not_truncated(spark, model):
    texts = [
        "0 " * 200_000 + generate_text(1, 30, syllables)
        for syllables in SYLLABLES.values()
    ]
    assert values_by_id(
        make_documents(spark, texts), model.identify("text")["language"]
    ) == list(SYLLABLES)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    predictions = values_by_id(docs, model.identify("text"))
    assert [tuple(prediction) for prediction in predictions[:4]] == [("und", 0.0)] * 4
    assert all(
        prediction.language in SYLLABLES and 0 < prediction.score <= 1
        for prediction in predictions[4:]
    )
    assert (
        predictions[EDGE_CASE_TEXTS.index("没有空格的文字没有空格的文字")].score < 0.4
    )
    assert docs.limit(0).select(model.identify("text")).collect() == []


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert values_by_id(make_documents(spark, ["words"]), model.identify("text")) == [
        ("und", 0.0)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )
