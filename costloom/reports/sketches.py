"""Approximate aggregations using mergeable sketches, whose size is independent of the number of resources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions.cells import sum_or_zero
from costloom.functions.times import month_to_index
from costloom.sources.inputs import Inputs
from costloom.sources.stored import storage_root, store_table


def build_resource_sketches(bill: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of resource IDs per account and month (8 KB and about 1% error by default)."""
    return (
        bill.where(F.isnotnull("resource_id"))
        .groupBy("linked_account_id", "source_month")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("resource_id", precision_bits).alias("sketch"),
        )
    )


def estimate_active_resources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct resources per account for each month and its trailing three-month window."""
    quarter_window = (
        Window.partitionBy("linked_account_id")
        .orderBy(month_to_index("source_month"))
        .rangeBetween(-2, 0)
    )
    estimates = {
        "month_resources": F.hll_sketch_estimate("sketch"),
        "quarter_resources": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(quarter_window)
        ),
    }
    return sketches.withColumns(estimates).drop("sketch")


def approx_active_resources(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store a sketch per account and month, and estimate active resources from the stored sketches alone."""
    sketches = build_resource_sketches(Inputs(spark, data_dir).raw_bill())
    return estimate_active_resources(
        store_table(sketches, f"{storage_root(spark, root)}/resource_sketches")
    )


def approx_resource_cost_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 daily resource cost per product and month.

    Each estimate is an observed daily cost with a relative rank error of at most 1 / `accuracy`.
    """
    group_cols = ["source_month", "product_name"]
    daily_costs = (
        Inputs(spark, data_dir)
        .raw_bill()
        .groupBy(
            *group_cols,
            "resource_id",
            F.col("usage_start").cast("date").alias("usage_day"),
        )
        .agg(sum_or_zero("unblended_cost", "double").alias("cost"))
        .dropna(subset=["resource_id", "usage_day", "cost"])
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "cost", [percentile / 100 for percentile in percentiles], accuracy
    )
    return daily_costs.groupBy(*group_cols).agg(
        F.count("*").alias("resource_days"),
        *[
            quantiles[index].alias(f"p{percentile}_cost")
            for index, percentile in enumerate(percentiles)
        ],
    )


def find_heavy_hitters(bill: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every resource with at least `min_share` of its account's line items, and none with under half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the line count. It is sized to
    keep the error below `min_share` / 4, and the filter threshold is midway between the two bounds.
    """
    num_counters = 2 ** int(14 / min_share).bit_length()
    top_k = F.call_function(
        "approx_top_k",
        F.col("resource_id"),
        F.lit(int(2 / min_share)),
        F.lit(num_counters),
    )
    accounts = (
        bill.where(F.isnotnull("resource_id"))
        .groupBy("linked_account_id")
        .agg(top_k.alias("frequent"), F.count("*").alias("account_lines"))
    )
    candidates = accounts.select(
        "linked_account_id",
        F.inline("frequent").alias("resource_id", "estimated_lines"),
        "account_lines",
    )
    return candidates.where(
        F.col("estimated_lines") >= F.col("account_lines") * (0.75 * min_share)
    )


def approx_heavy_resources(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find resources with a large share of their account's line items, without shuffling by resource."""
    return find_heavy_hitters(Inputs(spark, data_dir).raw_bill(), min_share)
