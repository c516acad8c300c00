"""End-to-end fleet audit job that runs on saved cloud provider API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.fleet.capacity import reservation_coverage
from costloom.fleet.inventory import INSTANCE_KEY
from costloom.fleet.listings import instance_platforms
from costloom.fleet.network import fleet_exposure_audit
from costloom.fleet.tags import volume_tag_drift
from costloom.operators.lookup import Lookup
from costloom.session import run_concurrently
from costloom.sources.responses import read_responses
from costloom.sources.stored import storage_root, store_table


def audit_responses(
    spark: SparkSession, responses_dir: str, root: str | None = None
) -> DataFrame:
    """Write exposure, reservation and volume tag reports from saved responses and return a per-instance summary."""
    root = storage_root(spark, root)
    data_dir = f"{root}/inventory"
    join_keys = list(INSTANCE_KEY)
    listings = read_responses(spark, responses_dir)
    run_concurrently(
        spark,
        *[
            partial(store_table, df, f"{data_dir}/{name}.parquet")
            for name, df in listings.items()
        ],
    )
    audits = (fleet_exposure_audit, reservation_coverage, volume_tag_drift)
    exposure, coverage, drift = run_concurrently(
        spark, *[partial(audit, spark, data_dir, root) for audit in audits]
    )

    exposure_stats = exposure.groupBy(join_keys).agg(
        F.count("*").alias("exposure_rows"),
        F.count_if(F.col("port_class") != "").alias("open_rows"),
        F.count_distinct("balancer_name").alias("balancer_count"),
        (F.count("allocation_id") > 0).alias("has_fixed_address"),
    )
    drift_stats = drift.groupBy(join_keys).agg(F.count("*").alias("volumes_to_retag"))
    findings = (
        instance_platforms(spark, data_dir)
        .join(exposure_stats, join_keys, "left")
        .join(drift_stats, join_keys, "left")
    )
    coverage_lookup = Lookup(
        coverage.drop("product_name"), ["platform", "instance_type"]
    )
    return coverage_lookup.attach(
        findings.fillna(0).fillna(False), spread_by="instance_id"
    )
