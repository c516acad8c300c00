"""Line-level reports that explain individual charges by showing the result of each calculation step."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.times import epoch_seconds
from costloom.functions.usage import monitored_instance_id
from costloom.operators.allocation import POOL_KEY, amortize, compute_pool_rates
from costloom.operators.classify import aggregate_and_classify, classify, label_charges
from costloom.operators.ledger import Ledger
from costloom.operators.lookup import Lookup
from costloom.sources.inputs import Inputs

_LINE_KEY = ("line_id", "source_month")


def inherit_monitoring_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's project after monitoring charges inherit the project of the monitored instance."""
    inputs = Inputs(spark, data_dir)
    bill = inputs.raw_bill().withColumn("parent_id", monitored_instance_id())
    lines = (
        Ledger.of(bill, by=["parent_id"])
        .trace(inputs.overrides)
        .inherit_monitoring()
        .lines
    )
    return lines.select(
        *_LINE_KEY, "parent_id", F.col("tag_project").alias("project"), "inherited"
    )


def label_special_charges(
    spark: SparkSession, data_dir: str, descriptions: Mapping[str, str] | None = None
) -> DataFrame:
    """Label tax, support and rounding lines. Pass `descriptions` for a bill in another language."""
    lines = label_charges(Inputs(spark, data_dir).raw_bill(), descriptions)
    return lines.select(*_LINE_KEY, "charge_label", "product_name", "usage_type")


def classify_instance_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's instance type or usage class."""
    return classify(Inputs(spark, data_dir).raw_bill()).select(
        *_LINE_KEY, "instance_type"
    )


def classify_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's operating system, database engine or service."""
    return classify(Inputs(spark, data_dir).raw_bill()).select(*_LINE_KEY, "platform")


def normalize_usage(
    spark: SparkSession, data_dir: str, scales: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each line's instance series, instance size and size-weighted usage."""
    lines = classify(Inputs(spark, data_dir).raw_bill(), scales=scales)
    return lines.select(
        *_LINE_KEY,
        "instance_series",
        "instance_size",
        "instance_scale",
        "instance_usage"
    )


def amortize_pool_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's cost after amortizing reservation fees over usage of the same product, platform and series."""
    bill = Inputs(spark, data_dir).raw_bill()
    pools = compute_pool_rates(
        aggregate_and_classify(bill, [F.isnotnull("resource_id").alias("is_usage")]),
        F.col("is_usage"),
    )
    rates = Lookup(pools.select(*POOL_KEY, "pool_rate"), POOL_KEY)
    return amortize(classify(bill), rates).select(
        *_LINE_KEY, "pool_rate", "adjusted_cost"
    )


def allocate_untagged_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's cost after allocating its month's untagged cost across the tagged lines."""
    inputs = Inputs(spark, data_dir)
    lines = (
        Ledger.for_allocation(inputs.raw_bill())
        .trace(inputs.overrides)
        .allocate()
        .lines
    )
    return lines.select(
        *_LINE_KEY,
        F.col("tag_project").alias("project"),
        "adjusted_cost",
        "uplift",
        "total_cost"
    )


def usage_epoch_seconds(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Return each line's usage start and end as Unix epoch seconds, interpreting the bill's timestamps in `zone`."""
    bill = Inputs(spark, data_dir).raw_bill()
    return bill.select(
        "line_id",
        epoch_seconds(F.col("usage_start"), zone).alias("start_seconds"),
        epoch_seconds(F.col("usage_end"), zone).alias("end_seconds"),
    )


def with_hash_keys(bill: DataFrame, digits: int = 8) -> DataFrame:
    """Add `hash_key`, a truncated hash of the record id, and `collides`, which flags hash collisions between ids."""
    hash_input = F.coalesce("record_id", F.lit("nan"))
    keyed = bill.withColumn("hash_key", F.substring(F.sha2(hash_input, 512), 1, digits))
    collision_flags = keyed.groupBy("hash_key").agg(
        (F.min(hash_input) != F.max(hash_input)).alias("collides")
    )
    return (
        Lookup(collision_flags.where("collides"), ["hash_key"])
        .attach(keyed)
        .fillna({"collides": False})
    )


def record_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's eight-digit hex hash key. The key has only 32 bits, so `collides` flags collisions."""
    return with_hash_keys(Inputs(spark, data_dir).raw_bill()).select(
        "line_id", "record_id", "hash_key", "collides"
    )
