"""Cost reports that join the fleet inventory with billing data.

Billing data is pre-aggregated per resource before it is joined to a listing, so a resource with a large share
of the line items is a single row in every join and does not cause skew.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.fleet.inventory import INSTANCE_KEY, RUNNING
from costloom.fleet.listings import read_instances, read_volumes
from costloom.functions.cells import substring_after, sum_or_zero
from costloom.functions.lists import count_non_null
from costloom.functions.usage import is_instance_hour
from costloom.operators.ledger import Ledger
from costloom.sources.inputs import Inputs


def find_idle_resources(inputs: Inputs) -> DataFrame:
    """Find billable but unused resources. `billed_as` is the billing join key: name for load balancers, else id."""
    volumes = read_volumes(inputs)
    stopped = read_instances(inputs).where(F.col("state_name") == "stopped")
    addresses = inputs.table("address_listing").where(F.isnull("instance_id"))
    balancers = inputs.table("balancer_listing").where(
        count_non_null("instances.instance_id") == 0
    )

    def align_schema(
        idle_kind: str,
        df: DataFrame,
        id_col: str,
        billed_as_col: str,
        is_balancer: bool = False,
    ) -> DataFrame:
        projected = df.select(
            F.lit(idle_kind), "account_id", id_col, billed_as_col, F.lit(is_balancer)
        )
        return projected.toDF(
            "idle_kind", "account_id", "item_id", "billed_as", "is_balancer"
        )

    idle_dfs = [
        align_schema(
            "unattached_volume",
            volumes.where(~F.col("is_attached")),
            "volume_id",
            "volume_id",
        ),
        align_schema(
            "stopped_volume",
            volumes.join(stopped, list(INSTANCE_KEY), "left_semi"),
            "volume_id",
            "volume_id",
        ),
        align_schema("idle_address", addresses, "public_ip", "allocation_id"),
        align_schema(
            "empty_balancer",
            balancers,
            "balancer_name",
            "balancer_name",
            is_balancer=True,
        ),
    ]
    return reduce(DataFrame.unionByName, idle_dfs).distinct()


def idle_resource_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unused volumes, idle addresses and empty load balancers, with their cost in the newest month and in all."""
    inputs = Inputs(spark, data_dir)
    resource_id = F.col("resource_id")
    cost = F.col("unblended_cost")
    is_latest_month = F.col("source_month") == F.lit(inputs.newest_billed_month())
    resource_costs = (
        inputs.raw_bill()
        .groupBy(F.col("linked_account_id").alias("account_id"), resource_id)
        .agg(
            F.sum(F.when(is_latest_month, cost)).alias("latest_cost"),
            F.sum(cost).alias("all_cost"),
        )
    )
    billing_keys = F.create_map(
        F.lit(False),
        resource_id,
        F.lit(True),
        substring_after(resource_id, ":loadbalancer/"),
    )
    costs_by_key = resource_costs.select(
        "*", F.explode(billing_keys).alias("is_balancer", "billed_as")
    )
    return (
        find_idle_resources(inputs)
        .join(costs_by_key, ["account_id", "billed_as", "is_balancer"], "left")
        .groupBy("idle_kind", "account_id", "item_id")
        .agg(
            sum_or_zero("latest_cost").alias("latest_cost"),
            sum_or_zero("all_cost").alias("all_cost"),
        )
    )


def instance_full_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amortized monthly cost of each instance in the inventory, plus its volume and monitoring costs."""
    inputs = Inputs(spark, data_dir)
    amortized = (
        Ledger.for_allocation(inputs.raw_bill(), by=["linked_account_id"])
        .amortize()
        .digest
    )
    resource_costs = (
        amortized.where(F.isnotnull("resource_id"))
        .groupBy(
            F.col("linked_account_id").alias("account_id"),
            "resource_id",
            "parent_id",
            "source_month",
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("adjusted_cost").alias("cost"),
        )
    )
    volumes = read_volumes(inputs).select(
        "account_id",
        F.col("volume_id").alias("resource_id"),
        F.col("instance_id").alias("attached_to"),
    )
    attribution_cols = {
        "own_cost": "resource_id",
        "volume_cost": "attached_to",
        "monitoring_cost": "parent_id",
    }
    cost_aggs = [
        sum_or_zero(
            F.when(F.col(id_col) == F.col("instance_id"), F.col("cost")), "double"
        ).alias(name)
        for name, id_col in attribution_cols.items()
    ]
    return (
        resource_costs.join(volumes, ["account_id", "resource_id"], "left")
        .withColumn(
            "instance_id",
            F.explode(F.array_distinct(F.array(*attribution_cols.values()))),
        )
        .groupBy(*INSTANCE_KEY, "source_month")
        .agg(F.sum("line_count").alias("line_count"), *cost_aggs)
        .join(read_instances(inputs), list(INSTANCE_KEY), "left_semi")
    )


def billed_inventory_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest bill with the inventory, reporting unlisted or unbilled instances and type mismatches."""
    inputs = Inputs(spark, data_dir)
    billed_instances = (
        inputs.raw_bill([inputs.newest_billed_month()])
        .where(is_instance_hour())
        .withColumnsRenamed(
            {"linked_account_id": "account_id", "resource_id": "instance_id"}
        )
        .dropna(subset=INSTANCE_KEY)
        .groupBy(*INSTANCE_KEY)
        .agg(
            substring_after(F.max_by("usage_type", "line_id"), ":").alias(
                "billed_type"
            ),
            sum_or_zero("unblended_cost").alias("billed_cost"),
        )
    )
    listed_instances = read_instances(inputs).select(
        *INSTANCE_KEY,
        F.col("instance_type").alias("listed_type"),
        "state_name",
        F.lit(True).alias("is_listed")
    )
    finding = (
        F.when(F.isnull("is_listed"), "unlisted")
        .when(
            F.isnull("billed_cost"), F.when(F.col("state_name") == RUNNING, "unbilled")
        )
        .when(~F.col("listed_type").eqNullSafe(F.col("billed_type")), "type_differs")
    )
    findings = billed_instances.join(
        listed_instances, list(INSTANCE_KEY), "full"
    ).withColumn("finding", finding)
    return findings.where(F.isnotnull("finding")).select(
        *INSTANCE_KEY,
        "finding",
        "billed_type",
        "listed_type",
        "state_name",
        "billed_cost"
    )
