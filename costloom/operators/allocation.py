"""Reallocate cost across the line items of a bill while preserving its total.

Pools and months are few and very large, so a window partitioned by them would send each to a single task.
Their totals use partial aggregation instead, and the resulting rates are joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.cells import sum_or_zero
from costloom.layout import BILL_KEY, UNITS_TOTAL_TYPE
from costloom.operators.lookup import Lookup

POOL_COLUMNS = ("product_name", "platform", "instance_series")
POOL_KEY = (*BILL_KEY, *POOL_COLUMNS)

# Amortised costs are doubles. Sum them as decimals so that the uplift factor does not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def compute_pool_rates(
    bill: DataFrame, is_usage: Column | None = None, extra_sums: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per pool with its usage, fees and `pool_rate`, the cost per size-weighted unit.

    By default, line items with a resource are usage and the rest are fees. Pass `is_usage` for rows that
    were aggregated across resources. The rate is null for a pool without usage.
    """
    is_usage = F.isnotnull("resource_id") if is_usage is None else is_usage
    pools = bill.groupBy(*POOL_KEY).agg(
        sum_or_zero(F.when(is_usage, F.col("unblended_cost"))).alias("usage_cost"),
        sum_or_zero(F.when(~is_usage, F.col("unblended_cost"))).alias("fee_cost"),
        sum_or_zero(F.when(is_usage, F.col("instance_usage")), UNITS_TOTAL_TYPE).alias(
            "usage_units"
        ),
        # A plain filter would be pushed down below the classification and evaluate all of it again.
        F.bool_and(F.isnotnull(F.concat(*POOL_COLUMNS))).alias("is_pool"),
        *extra_sums,
    )
    cost = (F.col("usage_cost") + F.col("fee_cost")).cast("double")
    rate = F.try_divide(cost, F.col("usage_units").cast("double"))
    return pools.where("is_pool").drop("is_pool").withColumn("pool_rate", rate)


def amortize(bill: DataFrame, rates: Lookup) -> DataFrame:
    """Add `adjusted_cost` by charging usage at its pool's rate. The rate includes fees, so fee lines are set to 0."""
    adjusted_cost = (
        F.when(F.isnull("pool_rate"), F.col("unblended_cost").cast("double"))
        .when(F.isnull("resource_id"), 0.0)
        .otherwise(F.col("instance_usage").cast("double") * F.col("pool_rate"))
    )
    return rates.attach(bill).withColumn("adjusted_cost", adjusted_cost)


def adjusted_total() -> Column:
    """Sum `adjusted_cost` as a decimal, so that the result does not depend on row order."""
    return F.sum(F.col("adjusted_cost").cast(_EXACT_DECIMAL_TYPE)).alias(
        "adjusted_cost"
    )


def compute_uplift_factors(
    bill: DataFrame, cost: str = "adjusted_cost", per: Sequence[str] = BILL_KEY
) -> DataFrame:
    """Compute each bill's `uplift`, the factor that scales tagged cost to cover untagged cost.

    It is null when there is untagged cost but no tagged cost to allocate it to.
    """
    amount = F.col(cost).cast(_EXACT_DECIMAL_TYPE)
    is_tagged = F.isnotnull("tag_project")
    totals = bill.groupBy(*per).agg(
        sum_or_zero(F.when(is_tagged, amount), _EXACT_DECIMAL_TYPE).alias("tagged"),
        sum_or_zero(F.when(~is_tagged, amount), _EXACT_DECIMAL_TYPE).alias("untagged"),
    )
    tagged = F.col("tagged")
    untagged = F.col("untagged")
    # Bills have ten decimal places; anything smaller is floating-point error.
    uplift = F.when(F.round(untagged, 10) == 0, 1.0).when(
        F.round(tagged, 10) != 0,
        (tagged + untagged).cast("double") / tagged.cast("double"),
    )
    return totals.select(*per, uplift.alias("uplift"))


def spread_untagged(bill: DataFrame, uplifts: Lookup) -> DataFrame:
    """Add `total_cost` by scaling tagged line items by their bill's uplift and setting untagged ones to 0."""
    cost = F.col("adjusted_cost")
    total_cost = (
        F.when(F.isnull("uplift"), cost)
        .when(F.isnull("tag_project"), 0.0)
        .otherwise(cost * F.col("uplift"))
    )
    return uplifts.attach(bill).withColumn("total_cost", total_cost)
