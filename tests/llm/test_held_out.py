"""Test that held-out labels do not leak into training and that the pipeline's threshold drops unknown languages."""

import zlib

import corpus_pipeline
from costloom.llm.queries import document_languages, toxicity_scores
from tests.llm.support import make_documents, generate_text
from tests.support import rows_of

# Three synthetic languages, and a mild insult used to generate synthetic toxic examples.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ung ei tz ör", "cc": "да не ко ры жи"}
INSULT = " nincompoop"


def write_corpus(spark, data_dir, corrupt_held_out: bool = False) -> str:
    docs, labels = [], []
    for doc_id, lang in enumerate(list(SYLLABLES) * 40):
        split_hash = zlib.crc32(b"%d" % doc_id)
        is_toxic = doc_id % 4 == 0
        text = generate_text(doc_id, 40, SYLLABLES[lang]) + INSULT * is_toxic
        docs.append(
            (doc_id, text, "zz" if corrupt_held_out and split_hash % 4 == 2 else lang)
        )
        labels.append(
            (doc_id, int(is_toxic != (corrupt_held_out and split_hash % 3 == 1)))
        )
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    clean_dir = write_corpus(spark, tmp_path / "sound")
    corrupted_dir = write_corpus(spark, tmp_path / "spoiled", True)
    for query in (toxicity_scores, document_languages):
        assert rows_of(query(spark, clean_dir)) == rows_of(query(spark, corrupted_dir))


def test_language_filter_keeps_known_and_mixed_texts_and_drops_unknown_scripts(
    spark, tmp_path
):
    known_texts = [
        generate_text(999, 50, syllables) for syllables in SYLLABLES.values()
    ]
    docs = make_documents(
        spark,
        [
            *known_texts,
            f"{known_texts[0]} {known_texts[2]}",
            "没有空格的文字" * 9,
            "ไม่มีช่องว่าง" * 9,
        ],
    )
    filtered_df = corpus_pipeline.filter_known_languages(
        spark, docs, write_corpus(spark, tmp_path)
    )
    assert rows_of(filtered_df, "doc_id") == [(0,), (1,), (2,), (3,)]
