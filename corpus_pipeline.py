"""Corpus preprocessing pipeline: language and toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the data directory. The directory contains
the labelled training documents for the classifiers, and the benchmark.

Filter stages only drop rows; values and schema, including extra columns, are preserved. They evaluate only the text,
always in full, so nulls in other columns have no effect. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from costloom.files import materialize
from costloom.llm.decontamination import drop_contaminated
from costloom.llm.queries import (
    encode_documents,
    train_language_model,
    read_table,
    train_toxicity_model,
)
from costloom.llm.simhash import drop_near_duplicates
from costloom.llm.toxicity import TOXICITY_THRESHOLD

# Low enough to keep a text that mixes two known languages evenly.
MIN_LANGUAGE_SCORE = 0.4


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no language known to the model.

    If the data directory has no language-labelled training documents, the input is returned unchanged.
    """
    model = train_language_model(spark, sf_dir)
    return (
        docs.where(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)
        if model.languages
        else docs
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    return docs.where(
        train_toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, token ids and digests for round-trip validation. Null text yields no tokens."""
    return encode_documents(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
