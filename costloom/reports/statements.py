"""Monthly cost statements issued by finance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions.cells import (
    allocated_cost_aggs,
    is_estimated,
    merged_count_and_cost_aggs,
    sum_or_zero,
    map_lookup,
)
from costloom.functions.times import (
    SECONDS_PER_DAY,
    month_to_index,
    index_to_month,
    seconds_between,
)
from costloom.layout import ESTIMATED
from costloom.operators.attribution import deduplicate_cost_centres
from costloom.operators.classify import aggregate_and_classify
from costloom.operators.ledger import Ledger
from costloom.operators.period import (
    compute_bill_periods,
    month_end_projection_factor,
    period_aggregates,
)
from costloom.sources.inputs import Inputs


def bill_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly bill's start, end, billed-through time and remaining hours."""
    aggregated = aggregate_and_classify(
        Inputs(spark, data_dir).raw_bill(), measures=period_aggregates()
    )
    return compute_bill_periods(aggregated).drop("delivery_id", "status")


def division_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chargeback statement: monthly cost per project, with subtotals per group, division and month.

    `rollup_level` distinguishes subtotals from unmapped and untagged rows, which also contain nulls.
    """
    inputs = Inputs(spark, data_dir)
    repaired = Ledger.for_allocation(inputs.raw_bill()).trace(inputs.overrides)
    costs = repaired.allocate(deduplicate_cost_centres(inputs.cost_centre_map)).digest
    hierarchy = ["source_month", "cost_division", "project_group", "project"]
    rollup_level = map_lookup(
        F.grouping_id(),
        {0b000: "project", 0b001: "group", 0b011: "division", 0b111: "month"},
    )
    statement = (
        costs.withColumnRenamed("tag_project", "project")
        .groupingSets([hierarchy[:depth] for depth in range(1, 5)], *hierarchy)
        .agg(
            rollup_level.alias("rollup_level"),
            *merged_count_and_cost_aggs(),
            *allocated_cost_aggs()
        )
    )
    return statement.select(
        "source_month",
        "rollup_level",
        *statement.drop("source_month", "rollup_level").columns
    )


def project_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's monthly allocated cost, previous month's cost, year-to-date cost and share of the bill.

    Missing months between a project's first month and the last billed month are filled with zero cost.
    """
    inputs = Inputs(spark, data_dir)
    ledger = Ledger.for_allocation(inputs.raw_bill())
    month_index = month_to_index("source_month").alias("month")
    monthly_totals = ledger.digest.groupBy(month_index).agg(
        sum_or_zero("unblended_cost", "double").alias("billed")
    )
    costs = (
        ledger.trace(inputs.overrides)
        .allocate()
        .digest.where(F.isnotnull("tag_project"))
        .groupBy(F.col("tag_project").alias("project"), month_index)
        .agg(sum_or_zero("total_cost", "double").alias("cost"))
    )
    project_window = Window.partitionBy("project").orderBy("month")
    end_month = F.coalesce(
        F.lead("month").over(project_window) - 1,
        monthly_totals.agg(F.max("month")).scalar(),
    )
    month_ranges = costs.withColumn("months", F.sequence("month", end_month))
    gap_filled = month_ranges.select(
        "project", "cost", F.posexplode("months").alias("months_idle", "month")
    ).withColumn(
        "total_cost", F.when(F.col("months_idle") == 0, F.col("cost")).otherwise(0.0)
    )
    ytd_window = Window.partitionBy("project", F.floor(F.col("month") / 12)).orderBy(
        "month"
    )
    # Safe to broadcast: `monthly_totals` has one row per calendar month.
    return gap_filled.join(F.broadcast(monthly_totals), "month", "left").select(
        "project",
        index_to_month(F.col("month")).alias("source_month"),
        "total_cost",
        F.lag("total_cost").over(project_window).alias("previous_cost"),
        F.sum("total_cost").over(ytd_window).alias("year_to_date_cost"),
        F.try_divide("total_cost", "billed").alias("month_share"),
    )


def month_end_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each project's month-end cost at its current run rate, for months whose bill is still estimated."""
    inputs = Inputs(spark, data_dir)
    open_months = (
        inputs.raw_bill(export=inputs.export.where(is_estimated()))
        .select("source_month")
        .distinct()
    )
    bill = inputs.raw_bill(
        inputs.months_from([row[0] for row in open_months.collect()])
    )
    ledger = Ledger.for_allocation(bill, measures=period_aggregates())
    estimated_periods = compute_bill_periods(ledger.digest).where(
        F.col("status") == ESTIMATED
    )
    costs = (
        ledger.trace(inputs.overrides)
        .allocate()
        .digest.where(F.isnotnull("tag_project"))
        .groupBy("source_month", F.col("tag_project").alias("project"))
        .agg(sum_or_zero("total_cost", "double").alias("cost_to_date"))
    )
    projected_cost = (F.col("cost_to_date") * month_end_projection_factor()).alias(
        "projected_cost"
    )
    # Safe to broadcast: `estimated_periods` has at most one row per calendar month.
    open_month_costs = costs.join(F.broadcast(estimated_periods), "source_month")
    return open_month_costs.select(
        "source_month", "project", "cost_to_date", projected_cost, "hours_remaining"
    )


def prorate_by_day(bill: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate cost by day and `group_cols`, prorating each line item by its overlap with each day.

    Line items with the same date range are aggregated before exploding to days, so a million
    month-long fees expand to no more rows than a single fee.
    """
    start = F.col("usage_start")
    end = F.col("usage_end")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    inclusive_end = F.when(
        end > start, F.timestamp_add("MICROSECOND", F.lit(-1), end)
    ).otherwise(start)
    bill_with_dates = bill.withColumns(
        {"first_day": start.cast("date"), "last_day": inclusive_end.cast("date")}
    )

    cost = F.col("unblended_cost")
    is_multi_day = last_day > first_day
    cost_per_second = F.when(
        is_multi_day, cost.cast("double") / seconds_between(start, end).cast("double")
    )
    first_day_seconds = seconds_between(
        start, F.date_add(first_day, 1).cast("timestamp_ntz")
    )
    last_day_seconds = seconds_between(last_day.cast("timestamp_ntz"), end)
    date_ranges = bill_with_dates.groupBy(*group_cols, first_day, last_day).agg(
        F.count("*").alias("line_count"),
        F.sum(cost).cast("double").alias("whole_cost"),
        F.sum(cost_per_second * first_day_seconds).alias("first_share"),
        F.sum(cost_per_second * SECONDS_PER_DAY).alias("daily_share"),
        F.sum(cost_per_second * last_day_seconds).alias("last_share"),
    )
    # Explode each range in one-year chunks so a far-future end date does not create a huge array.
    last_offset = F.datediff(last_day, first_day)
    year_offset = F.col("year_offset")
    yearly_chunks = date_ranges.withColumn(
        "year_offset", F.explode_outer(F.sequence(F.lit(0), last_offset, F.lit(365)))
    )
    daily_rows = yearly_chunks.withColumn(
        "offset",
        F.explode_outer(
            F.sequence(year_offset, F.least(year_offset + 364, last_offset))
        ),
    )
    day = F.date_add(first_day, "offset")
    prorated_cost = F.when(day == first_day, F.col("first_share")).when(
        day == last_day, F.col("last_share")
    )
    prorated_cost = F.when(
        is_multi_day, prorated_cost.otherwise(F.col("daily_share"))
    ).otherwise(F.col("whole_cost"))
    return daily_rows.groupBy(day.alias("usage_day"), *group_cols).agg(
        F.sum("line_count").alias("line_count"),
        sum_or_zero(prorated_cost, "double").alias("prorated_cost"),
    )


def daily_prorated_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost per account, prorating fees, tax and other multi-day charges over the days they cover."""
    return prorate_by_day(Inputs(spark, data_dir).raw_bill(), "linked_account_id")
