"""Pair each document with the next one and measure their fingerprint similarity."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.llm.arrays import count_below
from costloom.llm.order_minhash import (
    CHUNK_BYTES,
    signature_to_hex,
    signature_similarity,
    with_signature,
)
from costloom.settings import shuffle_partitions

_RANGES_PER_TASK = 16


def measure_edit_similarity(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute each document's fingerprint similarity to its edited text and to the next document.

    `edit_fn` takes the current and next texts and must return a text no longer than the two combined. Documents are
    ordered by descending id, then text, with null ids last, and the last wraps around to the first. Null text is
    treated as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chunk_bytes = (
        None
        if docs.where(2 * F.octet_length("text") > CHUNK_BYTES).isEmpty()
        else CHUNK_BYTES
    )
    fingerprinted = with_signature(
        _partition_by_id_range(docs), "text", chunk_bytes=chunk_bytes
    )
    current = F.struct("text", "signature")
    range_window = Window.partitionBy("range").orderBy(
        "is_guest", F.desc("doc_id"), F.desc("text")
    )
    paired = fingerprinted.withColumn(
        "next", F.coalesce(F.lead(current).over(range_window), current)
    ).where(~F.col("is_guest"))
    edited = paired.select(
        "doc_id",
        "signature",
        F.length("text").cast("long").alias("n_chars"),
        edit_fn(F.col("text"), F.col("next.text")).alias("edited"),
        signature_similarity("signature", "next.signature").alias("near_next"),
    )
    edited = materialize(edited) if chunk_bytes else edited
    return with_signature(
        edited, "edited", "edited_signature", chunk_bytes=chunk_bytes
    ).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        signature_to_hex("signature").alias("fingerprint"),
        signature_to_hex("edited_signature").alias("edited_fingerprint"),
        signature_similarity("signature", "edited_signature").alias("near_edited"),
        "near_next",
    )


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Partition documents by id range to avoid a window over the whole table.

    Each range's upper bound is an existing id. That document is replicated into the next higher range, flagged
    `is_guest`, where it serves as the next document for the lowest id. The maximum id wraps around to the lowest range.
    """
    n_partitions = shuffle_partitions(docs.sparkSession)
    n_ranges = n_partitions * _RANGES_PER_TASK
    probabilities = F.expr(
        f"array({', '.join(f'{n / n_ranges}D' for n in range(1, n_ranges))})"
    )
    quantiles, max_id = docs.agg(
        F.percentile_approx("doc_id", probabilities, 4 * n_ranges), F.max("doc_id")
    ).first()
    upper_bounds = sorted({*quantiles, max_id}) if quantiles else [0]
    bounds = F.expr(f"array({', '.join(f'{bound}L' for bound in upper_bounds)})")
    bucketed = docs.withColumn("home", count_below(bounds, F.col("doc_id")))
    is_upper_bound = F.get(bounds, F.col("home")) == F.col("doc_id")
    replicated = bucketed.withColumn(
        "is_guest",
        F.explode(
            F.when(is_upper_bound, F.lit([False, True])).otherwise(F.lit([False]))
        ),
    )
    replicated = replicated.withColumn(
        "range", (F.col("home") + F.col("is_guest").cast("int")) % len(upper_bounds)
    )
    return replicated.repartition(n_partitions, "range")
