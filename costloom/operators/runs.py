"""Collapse timestamped observations into validity intervals (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costloom.files import materialize


def build_validity_intervals(
    observations: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    days_per_chunk: int = 7,
) -> DataFrame:
    """Return one row per key and run of consecutive equal values, with `version_no`, `valid_from` and `valid_to`.

    `observations` must have no nulls and at most one row per key and timestamp. A key's timeline may be too
    large for one task, so runs are detected in chunks of a few days. One summary row per chunk is then used
    to merge runs across chunk boundaries and to compute version number offsets.
    """
    chunk_window = Window.partitionBy(key_col, "chunk").orderBy(time_col)
    run_starts = materialize(
        observations.withColumn(
            "chunk", F.floor(F.unix_date(F.col(time_col).cast("date")) / days_per_chunk)
        )
        .withColumn(
            "is_change",
            ~F.col(value_col).eqNullSafe(F.lag(value_col).over(chunk_window)),
        )
        .where("is_change")
        .withColumns(
            {
                "position": F.row_number().over(chunk_window),
                "next_start": F.lead(time_col).over(chunk_window),
            }
        )
    )
    chunk_summaries = run_starts.groupBy(key_col, "chunk").agg(
        F.count("*").alias("runs"),
        F.min_by(value_col, time_col).alias("first_value"),
        F.max_by(value_col, time_col).alias("last_value"),
        F.min(time_col).alias("first_start"),
        F.min("next_start").alias("second_start"),
    )
    key_window = Window.partitionBy(key_col).orderBy("chunk")
    later_chunks_window = (
        Window.partitionBy(key_col)
        .orderBy(F.desc("chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_runs = F.col("carried")
    first_new_start = F.when(carried_runs == 1, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    continues_previous_run = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(key_window)
    )
    offsets = chunk_summaries.withColumn(
        "carried", continues_previous_run.cast("int")
    ).select(
        key_col,
        "chunk",
        carried_runs,
        (F.sum(F.col("runs") - carried_runs).over(key_window) - F.col("runs")).alias(
            "offset"
        ),
        F.min(first_new_start).over(later_chunks_window).alias("later_start"),
    )
    return (
        run_starts.join(offsets, [key_col, "chunk"])
        .where(F.col("position") > carried_runs)
        .select(
            key_col,
            (F.col("offset") + F.col("position")).cast("int").alias("version_no"),
            value_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce("next_start", "later_start").alias("valid_to"),
        )
    )
