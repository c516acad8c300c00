"""Detect days on which a resource's usage is anomalous relative to other resources of the same product.

For each product and usage category, the model stores the relative frequency and the median and spread of
daily quantity, cost and unit price. These statistics are percentile-based, which makes them robust to
the outliers being detected.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.functions.cells import sum_or_zero
from costloom.layout import TOTAL_TYPE
from costloom.operators.lookup import Lookup
from costloom.sources.inputs import Inputs
from costloom.sources.stored import storage_root, store_table

_USAGE_KEY = ["product_name", "usage_type", "is_prepaid"]

# Amounts are compared on a signed log scale, which is roughly linear below this magnitude.
_SIGNED_LOG_SCALE = 1e-3

# Lower bound on the log-scale spread, equivalent to a change of about 25%.
_MIN_SPREAD = 0.25

# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_PERCENTILE_RANGE_STDDEVS = 3.29


def aggregate_daily_usage(bill_df: DataFrame) -> DataFrame:
    """Sum `quantity` and `cost` by resource, day and usage category."""
    return (
        bill_df.withColumn("is_prepaid", F.col("reserved_instance").eqNullSafe("Y"))
        .groupBy(
            *_USAGE_KEY,
            "resource_id",
            F.col("usage_start").cast("date").alias("usage_day"),
        )
        .agg(
            F.sum("usage_quantity").alias("quantity"),
            F.sum("unblended_cost").alias("cost"),
        )
        .dropna(subset=["product_name", "resource_id", "usage_day"])
        .fillna({"usage_type": ""})
    )


def _build_features() -> dict[str, Column]:
    quantity = F.col("quantity").cast("double")
    cost = F.col("cost").cast("double")
    amounts = {
        "quantity": quantity,
        "cost": cost,
        "unit_price": F.try_divide(cost, quantity),
    }
    return {
        name: F.signum(amount) * F.log1p(F.abs(amount) / _SIGNED_LOG_SCALE)
        for name, amount in amounts.items()
    }


def fit_baselines(usage_df: DataFrame) -> DataFrame:
    """Compute each usage category's `share` of its product's rows, and the median and spread of each feature."""
    # Rounding to two decimals leaves at most a few thousand distinct values, so exact percentiles use little memory.
    percentiles = {
        name: F.percentile(F.round(value, 2), [0.05, 0.5, 0.95])
        for name, value in _build_features().items()
    }
    category_stats_df = usage_df.groupBy(*_USAGE_KEY).agg(
        F.count("*").alias("days"),
        *[values[1].alias(f"{name}_centre") for name, values in percentiles.items()],
        *[
            F.greatest(
                (values[2] - values[0]) / _PERCENTILE_RANGE_STDDEVS, F.lit(_MIN_SPREAD)
            ).alias(f"{name}_spread")
            for name, values in percentiles.items()
        ],
    )
    product_counts_df = usage_df.groupBy("product_name").agg(
        F.count("*").alias("product_days")
    )
    return category_stats_df.join(product_counts_df, "product_name").withColumn(
        "share", F.col("days") / F.col("product_days")
    )


def score_days(usage_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Compute each resource-day's `anomaly_score` (maximum z-score), with its `usage_type` and `reason`."""
    z_scores = {
        name: F.abs(value - F.col(f"{name}_centre")) / F.col(f"{name}_spread")
        for name, value in _build_features().items()
    }
    # Convert the usage category's frequency to the approximate z-score of an equally rare event.
    z_scores["rare_usage"] = F.sqrt(F.abs(2 * F.log("share")))
    score_structs = [
        F.struct(
            score.alias("anomaly_score"), F.lit(name).alias("reason"), "usage_type"
        )
        for name, score in z_scores.items()
    ]
    baseline_cost = (
        F.signum("cost_centre") * F.expm1(F.abs("cost_centre")) * _SIGNED_LOG_SCALE
    ).cast(TOTAL_TYPE)
    joined_df = Lookup(baselines_df, _USAGE_KEY).attach(
        usage_df, spread_by="resource_id"
    )
    scored_df = joined_df.groupBy("resource_id", "usage_day", "product_name").agg(
        sum_or_zero("cost").alias("day_cost"),
        sum_or_zero(baseline_cost).alias("usual_cost"),
        F.max(F.greatest(*score_structs)).alias("worst"),
    )
    return scored_df.select(*scored_df.drop("worst").columns, "worst.*")


def rank_days(scored_df: DataFrame) -> DataFrame:
    """Add each resource-day's `review_rank` within its product, by descending anomaly score.

    Rows are ranked within narrow score buckets, then offset by the row count of all preceding buckets.
    Ties at two decimal places are salted with a hash, which distributes frequent scores across tasks to avoid skew.
    """
    bucket = F.struct(
        -F.round("anomaly_score", 2),
        F.pmod(F.hash("resource_id", "usage_day"), F.lit(64)),
    )
    bucketed_df = materialize(scored_df.withColumn("band", bucket))
    bucket_key = ["product_name", "band"]
    rank_offset = F.sum("count").over(
        Window.partitionBy("product_name").orderBy("band")
    ) - F.col("count")
    offsets = Lookup(
        bucketed_df.groupBy(bucket_key)
        .count()
        .select(*bucket_key, rank_offset.alias("above")),
        bucket_key,
    )
    local_rank = F.row_number().over(
        Window.partitionBy(bucket_key).orderBy("resource_id", "usage_day")
    )
    ranked_df = offsets.attach(bucketed_df, spread_by="resource_id").withColumn(
        "review_rank", F.col("above") + local_rank
    )
    return ranked_df.drop("band", "above")


def learn_unusual_resource_days(
    spark: SparkSession, data_dir: str, root: str | None = None, min_score: float = 3.0
) -> DataFrame:
    """Fit and persist the baselines, then return resource-days scoring at least `min_score`, ranked per product."""
    usage_df = materialize(aggregate_daily_usage(Inputs(spark, data_dir).raw_bill()))
    baselines_df = store_table(
        fit_baselines(usage_df), f"{storage_root(spark, root)}/usage_norms"
    )
    anomalies_df = score_days(usage_df, baselines_df).where(
        F.col("anomaly_score") >= min_score
    )
    return rank_days(
        anomalies_df.withColumn("anomaly_score", F.round("anomaly_score", 2))
    )
