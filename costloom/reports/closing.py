"""Reports that support the month-end close before the invoice arrives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions.cells import count_and_cost_aggs, sum_or_zero
from costloom.functions.times import month_to_index, to_month
from costloom.layout import ESTIMATED, FINAL
from costloom.operators.classify import aggregate_and_classify
from costloom.operators.normalize import build_all_raw_bills
from costloom.operators.period import (
    compute_bill_periods,
    month_end_projection_factor,
    mark_best_versions,
    period_aggregates,
)
from costloom.sources.inputs import Inputs


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each estimate's month-end projection with the invoice, to show the margin of error on accruals.

    `relative_error` is positive when the projection was too high. Months without an invoice are excluded.
    """
    inputs = Inputs(spark, data_dir)
    aggregated = aggregate_and_classify(
        build_all_raw_bills(inputs.export, inputs.deliveries),
        measures=period_aggregates(),
    )
    bills = compute_bill_periods(
        aggregated, [sum_or_zero("unblended_cost").alias("estimated_cost")]
    )
    bills = mark_best_versions(
        bills.join(inputs.deliveries.select("delivery_id", "created_at"), "delivery_id")
    )

    cost = F.col("estimated_cost")
    status = F.col("status")
    invoiced_cost = F.max(F.when(F.col("is_best") & (status == FINAL), cost)).over(
        Window.partitionBy("source_month")
    )
    estimates = bills.withColumns(
        {
            "projected_cost": cost * month_end_projection_factor(),
            "invoiced_cost": invoiced_cost,
        }
    )
    relative_error = (F.try_divide("projected_cost", "invoiced_cost") - 1).alias(
        "relative_error"
    )
    return estimates.where((status == ESTIMATED) & F.isnotnull("invoiced_cost")).select(
        "delivery_id",
        "source_month",
        "hours_remaining",
        cost,
        "projected_cost",
        "invoiced_cost",
        relative_error,
    )


def out_of_period_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's charges billed outside their usage month, so that they can be rebooked.

    `months_late` is negative for charges billed in advance.
    """
    grouped = (
        Inputs(spark, data_dir)
        .raw_bill()
        .groupBy(
            "source_month",
            to_month(F.col("usage_start")).alias("usage_month"),
            "linked_account_id",
        )
    )
    months_late = (
        month_to_index("source_month") - month_to_index("usage_month")
    ).alias("months_late")
    return (
        grouped.agg(*count_and_cost_aggs())
        .select("*", months_late)
        .where(F.col("usage_month") != F.col("source_month"))
    )
