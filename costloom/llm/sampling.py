"""Deterministic, size-bounded sampling of labelled texts for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.llm.texts import valid_utf8_or_empty
from costloom.operators.lookup import Lookup


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to `max_rows` rows of `text` and `label`, with at most `max_bytes` of untruncated text in total.

    `docs` has `doc_id` and `text`; `labels` has `doc_id` and the column named by `label_col`. The sample is
    balanced across labels as far as their row counts allow. Sampling uses a hash of the id, so it is independent
    of partitioning, and runs on the labels alone, so only sampled texts are shuffled. Rows with a null id, label
    or text are excluded, and duplicate rows count once.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    label_counts = Lookup(valid_labels.groupBy("label").count(), ["label"])
    # Estimate each row's rank in hash order within its label.
    rank = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52 * F.col("count")
    ranked = label_counts.attach(valid_labels, spread_by="doc_id").select(
        "doc_id", "label", rank.alias("place")
    )
    sampled_ids = (
        ranked.where(F.col("place") < max_rows)
        .distinct()
        .orderBy("place", "doc_id", "label")
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sampled_ids), "doc_id")
    )
    texts = texts.withColumn("text", valid_utf8_or_empty("text")).distinct()
    sample = materialize(texts.withColumn("row", F.xxhash64("doc_id", "label", "text")))

    # An id can match multiple texts, so reapply the row limit after the join.
    sizes = (
        sample.select("place", "row", F.octet_length("text").alias("size"))
        .orderBy("place", "row")
        .limit(max_rows)
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for _, row_hash, size in sizes.collect():
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    selected = docs.sparkSession.createDataFrame(
        pa.table({"row": np.array(selected_hashes, np.int64)})
    )
    sort_keys = [("place", "ascending"), ("row", "ascending")]
    return (
        sample.join(F.broadcast(selected), "row", "left_semi")
        .toArrow()
        .sort_by(sort_keys)
        .select(["text", "label"])
    )
