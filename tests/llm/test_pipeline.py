from hashlib import sha256

import pytest

import corpus_pipeline
from costloom.files import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(9000, 30)

# Documents that each filtering stage should drop. All are synthetic, including the mild insult.
CASES_BY_STAGE = {
    "language_id": {300: None, 301: "12345 !!!"},
    "toxicity": {n: f"{generate_text(n, 40)} nincompoop" for n in range(0, 200, 4)},
    "near_dedup": {302: generate_text(1, 60).upper(), 303: generate_text(1, 60)},
    "decontamination": {304: f"{generate_text(304, 60)} {BENCHMARK_ITEM}"},
}
TEXTS = {n: generate_text(n, 60) for n in range(200)} | {
    n: text for cases in CASES_BY_STAGE.values() for n, text in cases.items()
}


def write_corpus(spark, folder, texts: dict) -> str:
    tables = {
        "documents": (
            [(n, text, "aa", "web", len(text or "")) for n, text in texts.items()],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(n, int(n in CASES_BY_STAGE["toxicity"])) for n in texts],
            "doc_id long, toxic int",
        ),
        "benchmark": (
            [(1, BENCHMARK_ITEM)] if texts else [],
            "item_id long, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


def test_each_stage_drops_only_its_target_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, corpus_dir))
        assert filtered.dtypes == docs.dtypes
        assert rows_of(filtered) == [
            row for row in rows_of(docs) if row[0] not in CASES_BY_STAGE[name]
        ]
        docs = filtered


def test_pipeline_encodes_exactly_the_clean_documents(spark, corpus_dir):
    clean_ids = sorted(set(TEXTS).difference(*CASES_BY_STAGE.values()))
    expected = [
        (doc_id, sha256(TEXTS[doc_id].encode()).hexdigest()) for doc_id in clean_ids
    ]
    assert (
        rows_of(corpus_pipeline.run(spark, corpus_dir), "doc_id", "decoded_sha256")
        == expected
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("language_id", 16),
        ("toxicity", 24),
        ("near_dedup", 10),
        ("decontamination", 24),
        ("byte_bpe", 24),
    ],
)
def test_stages_handle_edge_cases_duplicates_and_column_collisions(
    spark, corpus_dir, name, n_kept
):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    extra_columns = [
        f"'{column}' AS {column}"
        for column in ("score", "language", "key", "row", "contamination", "coded")
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr("*", *extra_columns)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir).collect()
    assert len(result) == n_kept
    assert name == "byte_bpe" or set(result) <= set(docs.collect())


def test_empty_tables_produce_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []
