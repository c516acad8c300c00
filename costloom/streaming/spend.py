"""Streaming spend aggregations. Running totals are held in Spark's state store, and updates are upserted into tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costloom.functions.cells import count_and_cost_aggs, sum_or_zero
from costloom.functions.times import truncate_to_hour, to_month, shift_month
from costloom.months import add_months
from costloom.operators.attribution import deduplicate_cost_centres
from costloom.operators.lookup import Lookup
from costloom.sources.inputs import Inputs
from costloom.sources.stored import StoredTable
from costloom.streaming.feed import StreamJob, replay_export


class HourlyDivisionSpend(StreamJob):
    """Aggregates streamed export lines into spend per hour and division, based on each line's own project tag."""

    @cached_property
    def hours(self) -> StoredTable:
        schema = """
            hour_start timestamp_ntz, cost_division string, line_count bigint, unblended_cost decimal(30,10),
            usage_month string"""
        return self._table("hourly_division_spend", schema, "usage_month")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        division_lookup = Lookup(
            deduplicate_cost_centres(self.inputs.cost_centre_map), ["tag_project"]
        )
        lines_df = division_lookup.attach(
            self.inputs.raw_bill(export=stream_df).where(F.isnotnull("usage_start"))
        )
        grouped = lines_df.groupBy(
            truncate_to_hour(F.col("usage_start")).alias("hour_start"), "cost_division"
        )
        return self._each_batch(
            grouped.agg(*count_and_cost_aggs()), self.apply, "update"
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        with_month_df = updates_df.withColumn(
            "usage_month", to_month(F.col("hour_start"))
        )
        self.hours.merge(with_month_df, ["hour_start", "cost_division"], batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().drop("usage_month")


def detect_overspending(hourly_df: DataFrame) -> DataFrame:
    """Return each account and month whose cost exceeds the previous month's, with the hour it first crossed that total."""
    group_keys = ["linked_account_id", "source_month"]
    previous_month_df = hourly_df.groupBy(
        "linked_account_id", shift_month("source_month", 1).alias("source_month")
    ).agg(sum_or_zero("cost").alias("previous_cost"))
    running_total = F.sum("cost").over(
        Window.partitionBy(*group_keys).orderBy("hour_start")
    )
    return (
        hourly_df.join(previous_month_df.where(F.col("previous_cost") > 0), group_keys)
        .withColumn("is_over", running_total > F.col("previous_cost"))
        .groupBy(*group_keys)
        .agg(
            F.min(F.when(F.col("is_over"), F.col("hour_start"))).alias("crossed_hour"),
            sum_or_zero("cost").alias("month_cost"),
            F.max("previous_cost").alias("previous_cost"),
        )
        .where(F.col("month_cost") > F.col("previous_cost"))
    )


class OverspendAlerts(StreamJob):
    """Maintains an alert for each account whose monthly spend exceeds the previous month's total.

    Late lines and credits can change or retract an alert, in both their own month and the next. Each batch
    therefore upserts the hourly totals, then recomputes the alerts for the affected months from those totals.
    """

    @cached_property
    def hours(self) -> StoredTable:
        schema = "linked_account_id string, hour_start timestamp_ntz, cost decimal(30,10), source_month string"
        return self._table("hourly_account_spend", schema, "source_month")

    @cached_property
    def alerts(self) -> StoredTable:
        schema = """
            linked_account_id string, source_month string, crossed_hour timestamp_ntz,
            month_cost decimal(30,10), previous_cost decimal(30,10)"""
        return self._table("overspend_alerts", schema, "source_month")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = self.inputs.raw_bill(export=stream_df).dropna(
            subset=["linked_account_id", "usage_start"]
        )
        grouped = lines_df.groupBy(
            "linked_account_id",
            "source_month",
            truncate_to_hour(F.col("usage_start")).alias("hour_start"),
        )
        return self._each_batch(
            grouped.agg(sum_or_zero("unblended_cost").alias("cost")),
            self.apply,
            "update",
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        updated_months = self.hours.merge(
            updates_df, ["linked_account_id", "source_month", "hour_start"], batch_id
        )
        affected_months = {
            *updated_months,
            *(add_months(month, 1) for month in updated_months),
        }
        alerts_df = detect_overspending(
            self.hours.read(
                {*affected_months, *(add_months(month, -1) for month in updated_months)}
            )
        )
        self.alerts.replace_partitions(
            alerts_df.where(F.col("source_month").isin(list(affected_months))),
            affected_months,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_hourly_division_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current bills, and return the spend per hour and division."""
    return replay_export(
        HourlyDivisionSpend(Inputs(spark, data_dir)),
        ["usage_start", "unblended_cost", "tag_project"],
    )


def stream_overspend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current bills, and return the accounts that exceeded their previous month's spend, and when."""
    columns = ["linked_account_id", "usage_start", "unblended_cost"]
    return replay_export(OverspendAlerts(Inputs(spark, data_dir)), columns)
