"""Full-table queries for each operator. Each takes a SparkSession and a data directory and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.files import materialize, create_scratch_dir
from costloom.llm.byte_bpe import ByteBpe
from costloom.llm.collocations import find_collocations, select_top_collocations
from costloom.llm.decontamination import with_contamination, count_span_words
from costloom.llm.language import LanguageModel, fit_language_model
from costloom.llm.packing import place_pieces
from costloom.llm.periodic_runs import periodic_runs
from costloom.llm.sharding import ShardTree, assign_shards
from costloom.llm.simhash import find_near_duplicate_groups
from costloom.llm.token_pieces import tokenize_documents
from costloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from costloom.llm.vocabularies import (
    resolve_tokenizer_path,
    read_ranks,
    read_word_pieces,
)
from costloom.llm.warc import read_warc, resolve_revisits, write_warc
from costloom.llm.word_pieces import WordPieceCounter

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "word_bpe_49k.json"

# Storage per document in addition to its text: the size of its id.
_ROW_OVERHEAD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _is_language_holdout() -> Column:
    return _in_fold(2, of=4)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on documents with a `lang`, holding out a quarter for evaluation."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").where(~_is_language_holdout())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and `held_out` flag."""
    score = train_toxicity_model(spark, data_dir).score("text")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocab_file: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and out-of-vocabulary words in each document."""
    counter = WordPieceCounter(
        read_word_pieces(vocab_file or resolve_tokenizer_path(PIECE_FILE))
    )
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id", counter.count("text").alias("counts")
    )
    return counts.select("doc_id", "counts.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, prediction `score` and `held_out` flag."""
    prediction = train_language_model(spark, data_dir).identify("text")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", _is_language_holdout().alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return each row's `token_ids`, token count, and digests of the ids and the decoded bytes.

    Null text produces no tokens. `decoded_sha256` matches the digest of the text if the round trip is lossless.
    """
    tokenizer = ByteBpe(read_ranks(rank_file or resolve_tokenizer_path(RANK_FILE)))
    return docs.select("doc_id", tokenizer.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        F.col("coded.ids").alias("token_ids"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return encode_documents(read_table(spark, data_dir, "documents"), rank_file).drop(
        "token_ids"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_bytes: int = 8192,
) -> DataFrame:
    """Write all pages as WARC to a new `output_dir`, deduplicating payloads, then read back and index the records."""
    output_dir = output_dir or f"{create_scratch_dir(spark)}/archives"
    write_warc(
        read_table(spark, data_dir, "pages"),
        output_dir,
        segment_bytes=segment_bytes,
        chunk_bytes=4096,
    )
    index = resolve_revisits(read_warc(spark, output_dir))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: the overlapping word count and the matched items."""
    annotated = with_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return annotated.select(
        "doc_id",
        "contamination.n_words",
        count_span_words("contamination.spans").alias("n_hit"),
        F.size("contamination.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.item_ids"), 256).alias("items_sha256"),
        (F.size("contamination.spans") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after scaling out by one shard.

    The sharding strategy (`law`) is `key`: the shard depends only on id and shard count. Null text counts as empty.
    """
    tree = ShardTree.even(n_shards)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents")
    entries = materialize(
        docs.select(
            "doc_id", size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
        )
    )
    sharded = assign_shards(
        entries.withColumn("law", F.lit("key")), tree, ties=["text_crc32"]
    )
    return sharded.withColumn("grown_shard", tree.grown().shard_of("doc_id"))


def compute_periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each row's periodic run count, longest run, and digests of all runs and the collapsed text.

    Ties on length are broken by earliest start, then shortest period. With no runs, the four run columns are null.
    """
    doc_runs = docs.select("doc_id", periodic_runs("text").alias("found")).select(
        "doc_id", "found.*"
    )
    longest_index = F.array_position("runs.length", F.array_max("runs.length")).cast(
        "int"
    )
    lines = F.transform(
        "runs",
        lambda run: F.printf(
            F.lit("%s,%s,%s\n"), run["start"], run["length"], run["period"]
        ),
    )
    return doc_runs.withColumn(
        "longest", F.try_element_at("runs", longest_index)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def top_collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return the top-scoring bigrams and trigrams per language, with the counts used to score them."""
    return select_top_collocations(
        find_collocations(read_table(spark, data_dir, "documents")), per_language
    )


def packing_manifest(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
    max_seq_len: int = 4096,
) -> DataFrame:
    """Return the training sequence, offset and token id checksum of each document chunk."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_documents(
        docs,
        tokenizer_file or resolve_tokenizer_path(TOKENIZER_FILE),
        eos_id,
        max_seq_len,
    )
    return place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_seq_len
    )
