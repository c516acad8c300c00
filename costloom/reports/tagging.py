"""Reports on project tag quality and the cost impact of tag changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions.cells import merged_count_and_cost_aggs, sum_or_zero
from costloom.functions.usage import DYNAMODB_PRODUCT, monitored_instance_id
from costloom.layout import BILL_KEY
from costloom.operators.allocation import compute_uplift_factors
from costloom.operators.attribution import assign_product
from costloom.operators.ledger import Ledger
from costloom.operators.runs import build_validity_intervals
from costloom.session import run_concurrently
from costloom.settings import default_project
from costloom.sources.inputs import Inputs


def tag_repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's monthly cost into originally tagged, repaired (by source) and still untagged."""
    inputs = Inputs(spark, data_dir)
    group_cols = ["source_month", "linked_account_id"]
    repaired = (
        Ledger.of(inputs.raw_bill(), by=["linked_account_id"])
        .trace(inputs.overrides)
        .digest
    )
    line_count, cost = merged_count_and_cost_aggs()
    cost_by_source = repaired.groupBy(*group_cols, "fill_source").agg(
        line_count, F.count_distinct("resource_id").alias("resource_count"), cost
    )
    account_total = F.sum("unblended_cost").over(Window.partitionBy(*group_cols))
    return cost_by_source.withColumn(
        "cost_share",
        F.try_divide(
            F.col("unblended_cost").cast("double"), account_total.cast("double")
        ),
    )


def untagged_uplift_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly uplift factor on tagged cost needed to cover untagged cost, before and after tag repair."""
    inputs = Inputs(spark, data_dir)
    ledger = Ledger.of(inputs.raw_bill())
    delivered_rates = compute_uplift_factors(
        ledger.digest, "unblended_cost"
    ).withColumnRenamed("uplift", "delivered_rate")
    repaired_rates = compute_uplift_factors(
        ledger.trace(inputs.overrides).digest, "unblended_cost"
    )
    return delivered_rates.join(
        repaired_rates.withColumnRenamed("uplift", "repaired_rate"), list(BILL_KEY)
    ).drop("delivery_id")


def top_untagged_resources(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return each month's most expensive resources that have no project after tag repair, to prioritize tagging."""
    inputs = Inputs(spark, data_dir)
    bill = (
        inputs.raw_bill()
        .where(F.isnotnull("resource_id"))
        .withColumn("parent_id", monitored_instance_id())
    )
    ledger = Ledger.of(
        bill, by=["parent_id"], measures=[F.max("usage_start").alias("last_usage")]
    )
    untagged_resources = (
        ledger.trace(inputs.overrides)
        .inherit_monitoring()
        .digest.where(F.isnull("tag_project"))
        .groupBy("source_month", "resource_id")
        .agg(*merged_count_and_cost_aggs(), F.max("last_usage").alias("last_usage"))
    )
    # Spark also applies the rank limit before the shuffle, so each input task sends only its top N rows per month.
    rank = F.row_number().over(
        Window.partitionBy("source_month").orderBy(
            F.desc("unblended_cost"), "resource_id"
        )
    )
    ranked = untagged_resources.withColumn("cost_rank", rank).where(
        F.col("cost_rank") <= top_n
    )
    return ranked.select(
        "source_month",
        "cost_rank",
        "resource_id",
        "unblended_cost",
        "line_count",
        "last_usage",
    )


def resource_project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each resource's project assignments, using its original, unrepaired tags."""
    tags = (
        Inputs(spark, data_dir)
        .raw_bill()
        .dropna(subset=["resource_id", "tag_project"])
        .groupBy("usage_start", "resource_id")
        .agg(F.min_by("tag_project", "line_id").alias("project"))
    )
    return build_validity_intervals(
        tags.dropna(), "resource_id", "usage_start", "project"
    )


def force_product_project(
    spark: SparkSession,
    data_dir: str,
    product: str = DYNAMODB_PRODUCT,
    project: str | None = None,
) -> DataFrame:
    """Report the cost shift from reassigning all of a product's charges to `project` (the default project if None)."""
    inputs = Inputs(spark, data_dir)
    repaired = (
        Ledger.of(inputs.raw_bill(), by=["product_name"]).trace(inputs.overrides).digest
    )
    baseline = repaired.withColumn("old_project", F.col("tag_project"))
    reassigned = assign_product(
        baseline, product, default_project(spark) if project is None else project
    )
    grouped = reassigned.groupBy(
        "source_month", "old_project", F.col("tag_project").alias("new_project")
    )
    return grouped.agg(*merged_count_and_cost_aggs())


def override_cost_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's allocated cost with and without manual overrides, scanning the bill once."""
    inputs = Inputs(spark, data_dir)
    amortized = Ledger.for_allocation(inputs.raw_bill()).amortize()

    def allocate_costs(overrides: DataFrame | None) -> DataFrame:
        costs = amortized.trace(overrides).inherit_monitoring().spread_untagged().digest
        return costs.where(F.isnotnull("tag_project")).withColumn(
            "is_overridden", F.lit(overrides is not None)
        )

    with_overrides, without_overrides = run_concurrently(
        spark, lambda: allocate_costs(inputs.overrides), lambda: allocate_costs(None)
    )
    scenarios = {"with": F.col("is_overridden"), "without": ~F.col("is_overridden")}
    count_aggs = [
        sum_or_zero(F.when(condition, F.col("line_count")), "long").alias(
            f"lines_{suffix}"
        )
        for suffix, condition in scenarios.items()
    ]
    cost_aggs = [
        sum_or_zero(F.when(condition, F.col("total_cost")), "double").alias(
            f"cost_{suffix}"
        )
        for suffix, condition in scenarios.items()
    ]
    combined = with_overrides.unionByName(without_overrides)
    return combined.groupBy("source_month", F.col("tag_project").alias("project")).agg(
        *count_aggs, *cost_aggs
    )
