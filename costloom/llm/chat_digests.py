"""Counts and digests of conversations parsed from their formatted text, to verify that formatting is lossless."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from costloom.llm.chat import ChatTemplate, format_conversations

TURNS_PER_PART = 4096


def compute_conversation_digests(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation with counts and SHA-256 digests of its turns and the text in its loss spans.

    `turns_sha256` covers each turn's role and text, each followed by a newline.
    """
    parsed = format_conversations(turns, template, turns_per_part).withColumn(
        "turns", template.turns("formatted")
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = parsed.select(
        *("conv_id", "part", "n_parts"),
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        template.loss_text("formatted", "loss_spans").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    single_part = parts.where(F.col("n_parts") == 1).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    # Partial digests cannot be merged, so multi-part conversations are hashed incrementally in part order.
    multi_part = (
        parts.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = to_arrow_schema(single_part.schema)
    return single_part.union(
        multi_part.mapInArrow(
            lambda batches: _digest_parts(batches, schema), single_part.schema
        )
    )


def _digest_parts(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
    for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            formatted_chars += part["formatted_chars"]
        row = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in row], schema=schema)
