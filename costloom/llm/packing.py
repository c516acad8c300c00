"""Pack document pieces into as few training sequences as possible, without splitting them further."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.llm.arrays import count_below
from costloom.llm.numbering import with_row_number
from costloom.llm.packing_plan import Pattern, plan_packing
from costloom.llm.texts import make_struct_array


def place_pieces(pieces_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add or replace each row's `sequence_id` (consecutive from 0) and its `offset` within that sequence.

    Each row is a piece with a `length` between 1 and `capacity`; any other length, or null, raises ValueError.
    Other columns are preserved and may be null. They break ties between pieces of equal length, so the result
    does not depend on partitioning. Duplicate rows each get their own slot.

    Only the length histogram is collected to the driver. The resulting plan has one row per length, with the row
    size bounded by the capacity. The n-th piece of a given length is assigned the plan's n-th slot for that length.
    """
    length = F.col("length").cast("long")
    rows_df = materialize(pieces_df.select(length, F.struct("*").alias("row")))
    histogram = np.zeros(capacity + 1, np.int64)
    for valid_length, count in (
        rows_df.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    ):
        if valid_length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[valid_length] = count
    slots_df = pieces_df.sparkSession.createDataFrame(
        _index_slots_by_length(plan_packing(histogram))
    )

    numbered_df = with_row_number(rows_df, "number", "length", [F.col("row")]).join(
        F.broadcast(slots_df), "length"
    )
    group_idx = count_below(F.col("places_before"), F.col("number")) - 1
    assigned_df = numbered_df.select(
        "row", "length", "number", "places", "places_before", group_idx.alias("at")
    )
    slot_group = F.col("places")[F.col("at")]
    slot_idx = F.col("number") - 1 - F.col("places_before")[F.col("at")]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pieces_df.drop("sequence_id", "offset").columns
    ]
    return assigned_df.select(
        *passthrough_cols,
        (
            slot_group["first_sequence"]
            + F.call_function("div", slot_idx, slot_group["copies"])
        ).alias("sequence_id"),
        (
            slot_group["offset"] + slot_idx % slot_group["copies"] * F.col("length")
        ).alias("offset"),
    )


def _index_slots_by_length(plan: list[Pattern]) -> pa.Table:
    """Return one row per length with its slot groups (`places`) and the slot count before each (`places_before`)."""
    entries, sequence_id = [], 0
    for parts, repeats in plan:
        offset = 0
        for length, copies in parts:
            entries.append((length, sequence_id, offset, copies, repeats))
            offset += length * copies
        sequence_id += repeats
    lengths, sequence_ids, offsets, copies, repeats = (
        np.array(sorted(entries), np.int64).reshape(-1, 5).T
    )
    unique_lengths, first_indices, length_indices = np.unique(
        lengths, return_index=True, return_inverse=True
    )
    list_offsets = np.append(first_indices, len(lengths))
    slots_before = np.cumsum(copies * repeats) - copies * repeats
    slot_groups = make_struct_array(
        first_sequence=sequence_ids, offset=offsets, copies=copies
    )
    return pa.table(
        {
            "length": unique_lengths,
            "places": pa.ListArray.from_arrays(list_offsets, slot_groups),
            "places_before": pa.ListArray.from_arrays(
                list_offsets, slots_before - slots_before[first_indices][length_indices]
            ),
        }
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Aggregate placed token pieces into one row per `sequence_id`, with concatenated `ids` and their `segments`.

    Each segment holds the `offset`, `length`, `doc_id` and `piece` that a trainer needs to build its attention mask.
    A sequence cannot have more pieces than tokens, so every group is small.
    """
    segment = F.struct("offset", "length", "doc_id", "piece").alias("segment")
    grouped_df = placed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(segment, "ids"))).alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("parts.segment").alias("segments")
    )
