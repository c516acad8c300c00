"""Skew-tolerant row numbering that avoids processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.operators.lookup import Lookup
from costloom.settings import shuffle_partitions

ROWS_PER_CHUNK = 4096


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_col: str,
    order_by: Sequence[Column],
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add `output_col`, a 1-based row number (long) per `group_col`, ordered by `order_by`. Duplicates each get a number.

    Groups of up to `rows_per_chunk` rows use a window function. Larger groups are range-partitioned, then each range
    is numbered separately and offset. Both paths give the same result if `order_by` has no ties between distinct rows.
    """
    # Join on a hash so null groups match. A small group whose hash collides with a large one takes the large-group path.
    hashed = df.withColumn("_group", F.xxhash64(group_col))
    sizes = hashed.groupBy("_group").agg(F.count("*").alias("_size"))
    large_groups = Lookup(sizes.where(F.col("_size") > rows_per_chunk), ["_group"])
    row_number = (
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .cast("long")
        .alias(output_col)
    )
    if large_groups.is_empty:
        return df.select("*", row_number)
    with_sizes = large_groups.attach(
        hashed.withColumn("_row", F.struct(*df.columns)), spread_by="_row"
    )
    small_df, large_df = (
        with_sizes.where(predicate("_size")).select(df.columns)
        for predicate in (F.isnull, F.isnotnull)
    )
    return small_df.select("*", row_number).union(
        _with_row_number_by_range(
            large_df, output_col, group_col, order_by, rows_per_chunk
        )
    )


def _with_row_number_by_range(
    df: DataFrame,
    output_col: str,
    group_col: str,
    order_by: Sequence[Column],
    rows_per_chunk: int,
) -> DataFrame:
    # Range partitioning cannot split identical rows, so collapse them into counts first.
    # Spark samples the range boundaries, so materialize the result to keep them stable.
    distinct = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    partitioned = distinct.repartitionByRange(
        shuffle_partitions(df.sparkSession), group_col, *order_by
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))

    # Wrap the group in a struct to make the join null-safe.
    partitioned = partitioned.withColumn(
        "_range",
        F.struct(F.col(group_col).alias("group"), F.col("_range").alias("number")),
    )
    sizes = partitioned.groupBy("_range").agg(F.sum("_copies").alias("size"))
    offset = F.sum("size").over(
        Window.partitionBy("_range.group").orderBy("_range.number")
    ) - F.col("size")
    with_offsets = Lookup(
        sizes.select("_range", offset.alias("_ahead")), ["_range"]
    ).attach(partitioned, spread_by="_copies")

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = with_offsets.withColumn(
        "_last", F.col("_ahead") + F.sum("_copies").over(running_window)
    )
    first = F.col("_last") - F.col("_copies") + 1
    return explode_range(
        with_offsets, output_col, first, F.col("_last"), rows_per_chunk
    ).select(*df.columns, output_col)


def explode_range(
    df: DataFrame,
    output_col: str,
    first: Column,
    last: Column,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Explode each row into one row per `output_col` value from `first` to `last`, inclusive.

    Long ranges are split into chunks and distributed across tasks.
    """
    chunks = df.withColumn(
        output_col,
        F.explode(F.sequence(first.cast("long"), last, F.lit(rows_per_chunk))),
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(
        output_col,
        F.explode(
            F.sequence(
                output_col, F.least(F.col(output_col) + rows_per_chunk - 1, last)
            )
        ),
    )
