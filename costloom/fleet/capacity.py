"""Reservation coverage of running instances across all accounts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.fleet.inventory import RUNNING
from costloom.fleet.listings import flatten_reservations, instance_platforms
from costloom.functions.cells import sum_or_zero
from costloom.functions.times import to_month
from costloom.functions.usage import EC2_PRODUCT, SHORT_NAMES
from costloom.operators.classify import add_instance_scale
from costloom.sources.csv_files import write_report
from costloom.sources.stored import storage_root, store_table

_CAPACITY_KEY = ["platform", "instance_type"]


def count_running_instances(instances: DataFrame) -> DataFrame:
    running = instances.where(F.col("state_name") == RUNNING).dropna(
        subset=_CAPACITY_KEY
    )
    return running.groupBy(*_CAPACITY_KEY).agg(F.count("*").alias("running_count"))


def count_reserved_instances(
    reservations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    active = reservations.where(F.col("reservation_state") == "active")
    active = active.withColumnRenamed("product_description", "platform").dropna(
        subset=_CAPACITY_KEY
    )
    return active.groupBy(*_CAPACITY_KEY, *by).agg(
        sum_or_zero("instance_count", "long").alias("reserved_count")
    )


def compute_reservation_coverage(
    instances: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Full outer join running and reserved counts on exact platform and instance type. Missing counts are null."""
    counts = count_running_instances(instances).join(
        count_reserved_instances(reservations), _CAPACITY_KEY, "full"
    )
    return counts.select(
        F.lit(SHORT_NAMES[EC2_PRODUCT]).alias("product_name"), *counts.columns
    )


def reservation_coverage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare running instances with active reservations by platform and type, writing a table and a CSV report."""
    path = f"{storage_root(spark, root)}/reservation_coverage"
    report = store_table(
        compute_reservation_coverage(
            instance_platforms(spark, data_dir), flatten_reservations(spark, data_dir)
        ),
        path,
    )
    write_report(report, f"{path}_csv")
    return report


def size_flexible_coverage(
    spark: SparkSession, data_dir: str, scales: Mapping[str, int] | None = None
) -> DataFrame:
    """Compute coverage per instance series in size-normalized units, so unused reservations can cover other sizes."""
    counts = add_instance_scale(
        compute_reservation_coverage(
            instance_platforms(spark, data_dir), flatten_reservations(spark, data_dir)
        ),
        scales,
    )
    units = counts.groupBy("platform", "instance_series").agg(
        sum_or_zero(F.col("running_count") * F.col("instance_scale"), "long").alias(
            "running_units"
        ),
        sum_or_zero(F.col("reserved_count") * F.col("instance_scale"), "long").alias(
            "reserved_units"
        ),
    )
    gap = F.col("running_units") - F.col("reserved_units")
    zero = F.lit(0)
    return units.withColumns(
        {
            "uncovered_units": F.greatest(gap, zero),
            "spare_units": F.greatest(-gap, zero),
        }
    )


def reservation_expiry_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many reserved instances expire each month and how many running instances are left uncovered.

    Assumes that the currently running instances keep running. Reservations with a null end time never expire.
    """
    reservations = flatten_reservations(spark, data_dir).withColumn(
        "end_month", to_month(F.col("end_time"))
    )
    expiring = count_reserved_instances(
        reservations, by=["end_month"]
    ).withColumnRenamed("reserved_count", "ending_count")
    window = Window.partitionBy(*_CAPACITY_KEY).orderBy(F.desc_nulls_first("end_month"))
    monthly = expiring.withColumn(
        "remaining_count", F.sum("ending_count").over(window) - F.col("ending_count")
    )
    running = count_running_instances(instance_platforms(spark, data_dir))
    forecast = (
        monthly.where(F.isnotnull("end_month"))
        .join(running, _CAPACITY_KEY, "left")
        .fillna({"running_count": 0})
    )
    uncovered_count = F.greatest(
        F.col("running_count") - F.col("remaining_count"), F.lit(0)
    )
    return forecast.withColumn("uncovered_count", uncovered_count)
