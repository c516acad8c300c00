"""Run planning: file store status, version resolution for each month, and run scopes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.cells import count_and_cost_aggs, is_charge, is_estimated
from costloom.months import EARLIEST_MONTH, months_in_scope
from costloom.operators.manifest import manifest_of, obsolete_estimates, open_months
from costloom.operators.period import invoice_status, mark_best_versions
from costloom.plans.stages import store_raw
from costloom.plans.store import BillStore
from costloom.sources.inputs import Inputs


def bill_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages and statuses in the file store for each month, without opening any bill files."""
    return manifest_of(Inputs(spark, data_dir).table("store_listing"))


def pending_months(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return the months to recompute as of the given month, or as of every month in the store's range."""
    manifest = bill_manifest(spark, data_dir)
    return open_months(manifest, None if manifest.isEmpty() else as_of)


def superseded_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored estimates that have been superseded by a final bill."""
    return obsolete_estimates(bill_manifest(spark, data_dir))


def resolve_month_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's status and whether it is the version of its month to publish to the history table."""
    inputs = Inputs(spark, data_dir)
    counts = (
        inputs.export.where(is_charge())
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_estimated()).alias("estimated_lines"),
        )
    )
    bills = inputs.deliveries.join(counts, "delivery_id")
    bills = mark_best_versions(
        bills.withColumn("status", invoice_status(F.col("estimated_lines") > 0))
    )
    return bills.select(
        "delivery_id",
        "source_month",
        "status",
        "line_count",
        "estimated_lines",
        "is_best",
    )


def select_month_scope(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: str | None = None,
    scopes: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Return the line count and cost per month that a run would process under each scope.

    `scopes` maps scope names to keyword arguments for `months_in_scope`, and defaults to the latest month. The
    selected months are written once, and each scope reads only its own partitions.
    """
    scopes = scopes or {"latest": {"scope": "latest"}}
    inputs = Inputs(spark, data_dir)
    store = BillStore(spark, root)
    as_of = as_of or max(inputs.months(), default=EARLIEST_MONTH)
    months_by_scope = {
        name: inputs.months(months_in_scope(as_of=as_of, **scope))
        for name, scope in scopes.items()
    }
    store_raw(inputs, store, set().union(*months_by_scope.values()))
    scope_dfs = [
        store.raw.read(months).select(
            F.lit(name).alias("scope_name"), "source_month", "unblended_cost"
        )
        for name, months in months_by_scope.items()
    ]
    return (
        reduce(DataFrame.unionByName, scope_dfs)
        .groupBy("scope_name", "source_month")
        .agg(*count_and_cost_aggs())
    )
