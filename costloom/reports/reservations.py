"""Reserved capacity utilization and purchase recommendations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.files import materialize_with_metrics
from costloom.fleet.inventory import deduplicate_reservations
from costloom.functions.cells import substring_after, sum_or_zero
from costloom.functions.times import epoch_hours
from costloom.functions.usage import is_instance_hour
from costloom.layout import UNITS_TOTAL_TYPE
from costloom.operators.allocation import POOL_COLUMNS, compute_pool_rates
from costloom.operators.classify import aggregate_and_classify, classify
from costloom.sources.inputs import Inputs


def pool_effective_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's fees, reserved usage and effective unit rate. `stranded` flags pools with fees but no usage."""
    group_cols = [F.isnotnull("resource_id").alias("is_usage"), "reserved_instance"]
    is_reserved = F.col("is_usage") & (F.col("reserved_instance") == "Y")
    reserved_units = sum_or_zero(
        F.when(is_reserved, F.col("instance_usage")), UNITS_TOTAL_TYPE
    ).alias("reserved_units")
    pools = compute_pool_rates(
        aggregate_and_classify(Inputs(spark, data_dir).raw_bill(), group_cols),
        F.col("is_usage"),
        [reserved_units],
    )
    is_stranded = (F.col("usage_units") == 0) & (F.col("fee_cost") != 0)
    metric_cols = (
        "usage_cost",
        "fee_cost",
        "usage_units",
        "reserved_units",
        "pool_rate",
    )
    return pools.select(
        "source_month", *POOL_COLUMNS, *metric_cols, is_stranded.alias("stranded")
    )


def _compute_hourly_load(
    lines: DataFrame, group_cols: Sequence[str], load_agg: Column
) -> tuple[DataFrame, range]:
    """Aggregate `load` by `group_cols` and epoch `hour`. Also return the range from the first to the last hour."""
    hourly_load = lines.groupBy(
        *group_cols, epoch_hours(F.col("usage_start")).alias("hour")
    ).agg(load_agg.alias("load"))
    hourly_load, (min_hour, max_hour) = materialize_with_metrics(
        hourly_load.dropna(), F.array(F.min("hour"), F.max("hour"))
    )
    return hourly_load, range(0) if min_hour is None else range(min_hour, max_hour + 1)


def _compute_capacity_changes(reservations: DataFrame, hour_range: range) -> DataFrame:
    """Return the reserved capacity deltas (`step`) within `hour_range`, with their instance type and hour."""

    def ceil_to_hour(timestamp_col: str) -> Column:
        return epoch_hours(F.timestamp_add("MICROSECOND", F.lit(-1), timestamp_col)) + 1

    paid_reservations = reservations.where(
        F.col("reservation_state").isin("active", "retired")
    )
    start_hour = F.greatest(ceil_to_hour("start_time"), F.lit(hour_range.start))
    end_hour = F.least(ceil_to_hour("end_time"), F.lit(hour_range.stop))
    count = F.col("instance_count").cast("long")
    overlapping = paid_reservations.dropna(
        subset=["instance_type", "start_time", "end_time"]
    ).where(start_hour < end_hour)
    return overlapping.select(
        "instance_type",
        F.explode(F.create_map(start_hour, count, end_hour, -count)).alias(
            "hour", "step"
        ),
    )


def reservation_hourly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used, reserved and covered (both used and reserved) hours per day and instance type.

    To avoid an hourly explode or a range join, each reservation becomes a positive delta at its start and a
    negative delta at its end. A running sum over at most one row per instance type and hour gives the capacity.
    """
    inputs = Inputs(spark, data_dir)
    lines = inputs.raw_bill().where(is_instance_hour())
    lines = lines.withColumn("instance_type", substring_after(F.col("usage_type"), ":"))
    usage, hour_range = _compute_hourly_load(
        lines, ["instance_type"], sum_or_zero("usage_quantity")
    )
    capacity_changes = _compute_capacity_changes(
        deduplicate_reservations(inputs.table("reservation_listing")), hour_range
    )

    hour = F.col("hour")
    end_hour = F.col("until")
    day = F.col("day")
    capacity = F.col("capacity")
    hour_window = Window.partitionBy("instance_type").orderBy(hour)
    intervals = (
        usage.unionByName(capacity_changes, allowMissingColumns=True)
        .groupBy("instance_type", hour)
        .agg(
            sum_or_zero("load").alias("load"), sum_or_zero("step", "long").alias("step")
        )
        .withColumn("capacity", F.sum("step").over(hour_window))
        .withColumn("until", F.coalesce(F.lead(hour).over(hour_window), hour + 1))
    )
    first_day = F.floor(hour / 24)
    last_day = F.when(capacity == 0, first_day).otherwise(F.floor((end_hour - 1) / 24))
    overlap_hours = F.least(end_hour, day * 24 + 24) - F.greatest(hour, day * 24)
    # Only the first hour of an interval has usage.
    used_hours = F.when(day == first_day, F.col("load")).otherwise(0)
    covered_hours = F.least(used_hours, capacity) + (overlap_hours - 1) * F.least(
        F.lit(0), capacity
    )
    return (
        intervals.withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .groupBy(
            F.date_from_unix_date(day.cast("int")).alias("usage_day"), "instance_type"
        )
        .agg(
            sum_or_zero(used_hours).alias("used_hours"),
            F.sum(capacity * overlap_hours).alias("reserved_hours"),
            sum_or_zero(covered_hours).alias("covered_hours"),
        )
        .where((F.col("used_hours") != 0) | (F.col("reserved_hours") != 0))
    )


def reservation_purchase_advice(
    spark: SparkSession,
    data_dir: str,
    break_even_percents: Sequence[int] = (20, 40, 60),
) -> DataFrame:
    """Recommend the capacity to reserve per platform, instance series and break-even percentage.

    A reservation breaks even when used for that percentage of hours, so recommend the highest load reached that often.
    """
    group_cols = ["platform", "instance_series"]
    lines = classify(Inputs(spark, data_dir).raw_bill().where(is_instance_hour()))
    hourly_load, hour_range = _compute_hourly_load(
        lines, group_cols, sum_or_zero("instance_usage", UNITS_TOTAL_TYPE)
    )
    active_hours = hourly_load.groupBy(*group_cols, "load").agg(
        F.count("*").alias("hours"), F.sum("load").alias("units")
    )
    idle_hours = hourly_load.groupBy(*group_cols).agg(
        F.lit(0).alias("load"), (len(hour_range) - F.count("*")).alias("hours")
    )
    load_histogram = active_hours.unionByName(
        idle_hours.where(F.col("hours") > 0), allowMissingColumns=True
    )

    load = F.col("load")
    percent = F.col("break_even_percent")
    advised_units = F.col("advised_units")
    meets_break_even = F.col("hours_reached") * 100 >= percent.cast("long") * len(
        hour_range
    )
    recommendations = (
        load_histogram.withColumn(
            "hours_reached",
            F.sum("hours").over(Window.partitionBy(*group_cols).orderBy(load.desc())),
        )
        .withColumn("break_even_percent", F.explode(F.lit(list(break_even_percents))))
        .withColumn(
            "advised_units",
            F.max(F.when(meets_break_even, load)).over(
                Window.partitionBy(*group_cols, percent)
            ),
        )
        .groupBy(*group_cols, percent, advised_units)
    )
    # Limit operand precision so the product fits in 38 digits and retains a scale of 10.
    capped_units = advised_units.cast("decimal(28,10)") * sum_or_zero(
        F.when(load > advised_units, F.col("hours")), "decimal(8,0)"
    )
    return recommendations.agg(
        F.max(load).alias("peak_units"),
        sum_or_zero("units", UNITS_TOTAL_TYPE).alias("total_units"),
        (
            sum_or_zero(F.when(load <= advised_units, F.col("units")), UNITS_TOTAL_TYPE)
            + capped_units
        )
        .cast(UNITS_TOTAL_TYPE)
        .alias("covered_units"),
    )
