"""Derive billing periods and invoice status, and select the best bill version for each month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.cells import is_estimated
from costloom.functions.times import to_month, month_start, seconds_between, shift_month
from costloom.functions.usage import SUPPORT, TAX
from costloom.layout import BILL_KEY, ESTIMATED, FINAL


def invoice_status(any_estimated: Column) -> Column:
    """Return `ESTIMATED` if any of the bill's lines is estimated, otherwise `FINAL`."""
    return F.when(any_estimated, ESTIMATED).otherwise(FINAL)


def period_aggregates() -> list[Column]:
    """Return the aggregate expressions that `compute_bill_periods` requires for each group of lines."""
    return [
        F.min("usage_start").alias("first_start"),
        F.max("usage_start").alias("last_start"),
        F.max("usage_end").alias("last_end"),
        F.bool_or(is_estimated()).alias("any_estimated"),
    ]


def compute_bill_periods(
    line_groups: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per bill from classified line groups that include the `period_aggregates` columns.

    The period runs from `bill_start` to `bill_terminate` and covers the span of the tax lines, falling back to
    the calendar month. Usage is billed up to `bill_stop`, and `bill_cycle` is the last billed month. Both
    exclude support charges, which are billed in advance.
    """
    is_tax = F.col("charge_label") == TAX
    next_month = shift_month("source_month", 1)
    last_start = F.max(
        F.when(~F.col("platform").eqNullSafe(SUPPORT), F.col("last_start"))
    )
    tax_period_end = F.timestamp_add(
        "SECOND", F.lit(1), F.max(F.when(is_tax, F.col("last_end")))
    )
    periods = line_groups.groupBy(*BILL_KEY).agg(
        F.coalesce(
            F.min(F.when(is_tax, F.col("first_start"))), month_start("source_month")
        ).alias("bill_start"),
        F.timestamp_add("HOUR", F.lit(1), last_start).alias("bill_stop"),
        F.coalesce(tax_period_end, month_start(next_month)).alias("bill_terminate"),
        to_month(last_start).alias("bill_cycle"),
        invoice_status(F.bool_or("any_estimated")).alias("status"),
        *extra_aggs,
    )
    unbilled_seconds = seconds_between(F.col("bill_stop"), F.col("bill_terminate"))
    return periods.withColumn(
        "hours_remaining", F.floor(unbilled_seconds / 3600).cast("long")
    )


def month_end_projection_factor() -> Column:
    """Return the factor that linearly extrapolates the cost billed so far to the full billing period."""
    billed_secs = seconds_between(F.col("bill_start"), F.col("bill_stop")).cast(
        "double"
    )
    period_secs = seconds_between(F.col("bill_start"), F.col("bill_terminate")).cast(
        "double"
    )
    return F.when(
        (billed_secs > 0) & (billed_secs < period_secs), period_secs / billed_secs
    ).otherwise(1.0)


def mark_best_versions(bills: DataFrame) -> DataFrame:
    """Given one row per bill, set `is_best` on each month's latest final bill, falling back to its latest estimate."""
    priority_window = Window.partitionBy("source_month").orderBy(
        F.desc(F.col("status") == FINAL), F.desc("created_at"), F.desc("delivery_id")
    )
    return bills.withColumn("is_best", F.row_number().over(priority_window) == 1)
