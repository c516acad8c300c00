"""Reports that explain bill changes month over month, day over day, and between consecutive deliveries."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.functions.cells import (
    blank_to_null,
    has_record_id,
    is_charge,
    parse_amount,
    sum_or_zero,
)
from costloom.functions.times import shift_month
from costloom.layout import ACCOUNT_TOTAL, CHARGE_TYPES, TOTAL_TYPE
from costloom.operators.ledger import Ledger
from costloom.operators.lookup import Lookup
from costloom.settings import shuffle_partitions
from costloom.sources.inputs import Inputs

_RECORDS_PER_TASK = 500_000

# Dimensions for breaking down cost changes, each with its one-letter code in the `slicing` column.
DIMENSION_CODES = {"linked_account_id": "a", "product_name": "p", "project": "j"}


def stack_with_previous_month(
    totals: DataFrame, billed: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Emit each row for its own month, and again for the next month with its measures as `previous_<measure>`.

    Aggregating the result by month compares consecutive months without a self-join. A month is kept only if
    both it and the previous month appear in `billed`.
    """
    months = billed.select("source_month").distinct()
    comparable_months = months.intersect(months.select(shift_month("source_month", 1)))
    both_months = F.array("source_month", shift_month("source_month", 1))
    exploded = totals.select("*", F.posexplode(both_months).alias("age", "month"))
    is_current_month = F.col("age") == 0
    exploded = exploded.withColumns(
        {"source_month": F.col("month")}
        | {measure: F.when(is_current_month, F.col(measure)) for measure in measures}
        | {
            f"previous_{measure}": F.when(~is_current_month, F.col(measure))
            for measure in measures
        }
    )
    # Safe to broadcast: `comparable_months` has at most one row per calendar month.
    return exploded.drop("age", "month").join(
        F.broadcast(comparable_months), "source_month", "left_semi"
    )


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the month-over-month cost change per usage type into volume and price variance.

    The difference between `previous_cost` and `cost_at_previous_rate` is due to volume, and the remainder to price.
    """
    group_keys = ["product_name", "usage_type"]
    grouped = Inputs(spark, data_dir).raw_bill().groupBy("source_month", *group_keys)
    totals = materialize(
        grouped.agg(
            F.sum("usage_quantity").alias("quantity"),
            F.sum("unblended_cost").alias("cost"),
        )
    )
    compared = (
        stack_with_previous_month(
            totals.dropna(subset=group_keys), totals, ["quantity", "cost"]
        )
        .groupBy("source_month", *group_keys)
        .agg(
            *[
                sum_or_zero(measure).alias(measure)
                for measure in (
                    "quantity",
                    "cost",
                    "previous_quantity",
                    "previous_cost",
                )
            ]
        )
    )
    previous_rate = F.try_divide(
        F.col("previous_cost").cast("double"), F.col("previous_quantity").cast("double")
    )
    return compared.withColumn(
        "cost_at_previous_rate", F.col("quantity").cast("double") * previous_rate
    )


def cost_change_drivers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each month's largest cost changes by account, product, project and every combination of them."""
    inputs = Inputs(spark, data_dir)
    ledger = Ledger.of(inputs.raw_bill(), by=["linked_account_id", "product_name"])
    traced = ledger.trace(inputs.overrides).digest.withColumnRenamed(
        "tag_project", "project"
    )
    dimensions = list(DIMENSION_CODES)
    totals = traced.groupBy("source_month", *dimensions).agg(
        F.sum("unblended_cost").alias("cost")
    )

    grouping_sets = [
        ["source_month", *subset]
        for size in (1, 2, 3)
        for subset in combinations(dimensions, size)
    ]
    codes = [
        F.when(F.grouping(column) == 0, code)
        for column, code in DIMENSION_CODES.items()
    ]
    slices = (
        stack_with_previous_month(totals, ledger.digest, ["cost"])
        .groupingSets(grouping_sets, "source_month", *dimensions)
        .agg(
            F.concat_ws("", *codes).alias("slicing"),
            *[sum_or_zero(c).alias(c) for c in ("cost", "previous_cost")],
        )
    )
    abs_change = F.abs(F.col("cost") - F.col("previous_cost"))
    rank = F.row_number().over(
        Window.partitionBy("source_month", "slicing").orderBy(
            abs_change.desc(), *dimensions
        )
    )
    ranked = (
        slices.where(abs_change > 0)
        .withColumn("change_rank", rank)
        .where(F.col("change_rank") <= top)
    )
    return ranked.select(
        "source_month", "slicing", "change_rank", *dimensions, "cost", "previous_cost"
    )


def find_spikes(
    daily_costs: DataFrame, baseline_days: int = 21, deviations: int = 6
) -> DataFrame:
    """Return the (project, usage_day, day_cost) rows more than `deviations` MADs above the trailing median.

    The median and median absolute deviation (MAD) are used because an earlier spike would inflate a mean and
    mask the next one.
    """
    if baseline_days % 2 == 0:
        raise ValueError(
            "baseline_days must be odd, so that the median is one of the daily costs"
        )

    def median(values: Column) -> Column:
        return F.sort_array(values)[baseline_days // 2].cast(TOTAL_TYPE)

    project_window = Window.partitionBy("project").orderBy(F.unix_date("usage_day"))
    with_history = daily_costs.withColumns(
        {
            "billed": F.collect_list("day_cost").over(
                project_window.rangeBetween(-baseline_days, -1)
            ),
            "age": F.datediff("usage_day", F.first("usage_day").over(project_window)),
        }
    ).where(F.col("age") >= baseline_days)
    baseline = F.concat(
        "billed",
        F.array_repeat(F.lit(0).cast(TOTAL_TYPE), baseline_days - F.size("billed")),
    )
    median_cost = F.col("median_cost")
    median_deviation = F.col("median_deviation")
    abs_deviations = F.zip_with(
        baseline,
        F.array_repeat(median_cost, baseline_days),
        lambda cost, med: F.abs(cost - med),
    )
    return (
        with_history.withColumn("median_cost", median(baseline))
        .withColumn("median_deviation", median(abs_deviations))
        .where(
            (median_deviation > 0)
            & (F.col("day_cost") > median_cost + median_deviation * deviations)
        )
        .drop("billed", "age")
    )


def daily_cost_spikes(
    spark: SparkSession, data_dir: str, baseline_days: int = 21, deviations: int = 6
) -> DataFrame:
    """Return the days on which a project's cost spiked above its trailing baseline (three weeks by default)."""
    inputs = Inputs(spark, data_dir)
    bill = inputs.raw_bill().withColumn("usage_day", F.col("usage_start").cast("date"))
    daily_costs = (
        Ledger.of(bill, by=["usage_day"])
        .trace(inputs.overrides)
        .digest.dropna(subset=["tag_project", "usage_day"])
        .groupBy(F.col("tag_project").alias("project"), "usage_day")
        .agg(sum_or_zero("unblended_cost").alias("day_cost"))
    )
    return find_spikes(daily_costs, baseline_days, deviations)


def account_total_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: str = "0.01"
) -> DataFrame:
    """Reconcile each delivery's charges per account against the total reported by the provider."""
    records = Inputs(spark, data_dir).export.where(
        F.col("record_type").isin(*CHARGE_TYPES, ACCOUNT_TOTAL)
    )
    records = records.withColumn(
        "cost", F.coalesce(parse_amount(F.col("unblended_cost")), F.lit(0))
    )
    totals = records.groupBy(
        "delivery_id", blank_to_null("linked_account_id").alias("linked_account_id")
    ).agg(
        F.sum(F.when(is_charge(), F.col("cost"))).alias("line_cost"),
        F.sum(F.when(~is_charge(), F.col("cost"))).alias("stated_cost"),
    )
    cost_diff = (F.col("line_cost") - F.col("stated_cost")).cast(TOTAL_TYPE)
    match_status = (
        F.when(F.isnull("stated_cost"), "no_total")
        .when(F.isnull("line_cost"), "no_lines")
        .when(F.abs(cost_diff) <= Decimal(str(tolerance)), "match")
        .otherwise("mismatch")
    )
    return totals.withColumns({"cost_gap": cost_diff, "verdict": match_status})


def _group_by_record(df: DataFrame, max_rows: int) -> GroupedData:
    """Group by delivery and record, repartitioning first to bound the task size.

    A record has only one or two lines, so map-side aggregation would hold a whole split in memory for little gain.
    """
    keys = ("delivery_id", "record_id")
    num_partitions = max_rows // _RECORDS_PER_TASK
    is_large = num_partitions > shuffle_partitions(df.sparkSession)
    return (
        df.repartition(num_partitions, *keys) if is_large else df.repartition(*keys)
    ).groupBy(*keys)


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges added, removed or changed between consecutive deliveries of the same month.

    Each line is emitted as the new side of its own delivery's diff and the old side of the next delivery's, so a
    single aggregation compares all consecutive pairs.
    """
    inputs = Inputs(spark, data_dir)
    month_window = Window.partitionBy("source_month").orderBy(
        "created_at", "delivery_id"
    )
    adjacent_deliveries = inputs.deliveries.select(
        "delivery_id",
        F.lag("delivery_id").over(month_window).alias("previous_delivery_id"),
        F.lead("delivery_id").over(month_window).alias("next_delivery_id"),
        "source_month",
    )
    delivery_lookup = Lookup(adjacent_deliveries, ["delivery_id"])
    comparison_ids = F.array(
        "next_delivery_id",
        F.when(F.isnotnull("previous_delivery_id"), F.col("delivery_id")),
    )
    exploded = (
        delivery_lookup.attach(inputs.export.where(is_charge() & has_record_id()))
        .withColumns(
            {
                "quantity": parse_amount(F.col("usage_quantity")),
                "cost": parse_amount(F.col("unblended_cost")),
            }
        )
        .select(
            "record_id",
            "quantity",
            "cost",
            F.posexplode(comparison_ids).alias("side", "delivery_id"),
        )
        .where(F.isnotnull("delivery_id"))
    )
    is_new = F.col("side") == 1
    cost = F.coalesce("cost", F.lit(0))
    records = _group_by_record(exploded, 2 * inputs.export.count()).agg(
        F.sum(F.when(~is_new, cost)).alias("old_cost"),
        F.sum(F.when(is_new, cost)).alias("new_cost"),
        F.sum(F.when(is_new, 1).otherwise(-1)).alias("added_lines"),
        sum_or_zero(
            F.when(is_new, F.col("quantity")).otherwise(-F.col("quantity"))
        ).alias("added_quantity"),
    )
    is_changed = (
        (F.col("old_cost") != F.col("new_cost"))
        | (F.col("added_lines") != 0)
        | (F.col("added_quantity") != 0)
    )
    change_kind = (
        F.when(F.isnull("old_cost"), "added")
        .when(F.isnull("new_cost"), "removed")
        .when(is_changed, "changed")
    )
    changes = records.withColumn("change_kind", change_kind).where(
        F.isnotnull("change_kind")
    )
    return delivery_lookup.attach(changes, spread_by="record_id").select(
        "delivery_id",
        "record_id",
        "previous_delivery_id",
        "source_month",
        "change_kind",
        "old_cost",
        "new_cost",
    )
