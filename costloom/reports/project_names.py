"""Reports for keeping the cost-centre map in sync with the project names on the bill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.functions.cells import (
    count_and_cost_aggs,
    merged_count_and_cost_aggs,
    sum_or_zero,
)
from costloom.operators.attribution import COST_CENTRE, month_tags
from costloom.operators.graph import connected_components
from costloom.operators.ledger import Ledger
from costloom.operators.lookup import Lookup
from costloom.operators.spelling import (
    normalize_name,
    build_one_edit_edges,
    match_within_two_edits,
)
from costloom.sources.inputs import Inputs


def union_cost_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest month's projects with the full cost-centre map, without deduplicating, for manual review."""
    inputs = Inputs(spark, data_dir)
    master = inputs.cost_centre_map.select(
        F.lit("master").alias("origin"), "project", *COST_CENTRE
    )
    # Try the latest month first. Skipped months have no projects to backfill from, so each is traced independently.
    for month in reversed(inputs.months()):
        traced = Ledger.of(inputs.raw_bill([month])).trace(inputs.overrides).digest
        if not traced.where(F.isnotnull("tag_project")).isEmpty():
            tags = month_tags(traced, inputs.cost_centre_map).withColumnRenamed(
                "tag_project", "project"
            )
            return tags.select(
                F.lit("month").alias("origin"), "project", *COST_CENTRE
            ).unionByName(master)
    return master


def unmapped_project_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped billed projects with their cost and the closest mapped name within edit distance 2, if any."""
    inputs = Inputs(spark, data_dir)
    mapped = inputs.cost_centre_map.where(F.isnotnull("project"))
    unmapped = materialize(
        Ledger.of(inputs.raw_bill())
        .trace(inputs.overrides)
        .digest.where(F.isnotnull("tag_project"))
        .groupBy(F.col("tag_project").alias("project"))
        .agg(sum_or_zero("unblended_cost").alias("unblended_cost"))
        .join(mapped, "project", "left_anti")
        .withColumn("name", normalize_name("project"))
    )
    map_entries = mapped.groupBy(normalize_name("project").alias("known_name")).agg(
        F.min(F.struct("entry_no", "project", "cost_division")).alias("entry")
    )
    candidates = match_within_two_edits(
        unmapped.select("name").distinct(), map_entries
    ).join(map_entries, "known_name")
    best_matches = candidates.groupBy("name").agg(
        F.min(F.struct("distance", "entry")).alias("nearest")
    )
    suggestions = Lookup(best_matches, ["name"]).attach(unmapped, spread_by="project")
    return suggestions.select(
        "project",
        "unblended_cost",
        F.col("nearest.entry.project").alias("suggested_project"),
        F.col("nearest.distance").alias("edit_distance"),
        "nearest.entry.cost_division",
    )


def project_alias_clusters(
    spark: SparkSession, data_dir: str, min_fuzzy_length: int = 6
) -> DataFrame:
    """Cluster the spelling variants of each project, using the variant with the most lines as the canonical name.

    Names match if they are equal ignoring case and separators, or are one edit apart. Names shorter than
    `min_fuzzy_length` are not fuzzy matched, because a single edit can turn them into a different word.
    """
    inputs = Inputs(spark, data_dir)
    billed = (
        inputs.raw_bill()
        .groupBy(F.col("tag_project").alias("project"))
        .agg(*count_and_cost_aggs())
    )
    mapped = inputs.cost_centre_map.select("project", F.lit(0).alias("line_count"))
    names = (
        billed.unionByName(mapped, allowMissingColumns=True)
        .groupBy("project")
        .agg(*merged_count_and_cost_aggs())
    )
    names = materialize(names.dropna().withColumn("name", normalize_name("project")))

    components = connected_components(
        build_one_edit_edges(names.select("name").distinct(), min_fuzzy_length)
    )
    members = Lookup(components.withColumnRenamed("node", "name"), ["name"]).attach(
        names, spread_by="project"
    )
    members = members.withColumn("component", F.coalesce("component", "name"))
    clusters = members.groupBy("component").agg(
        F.min_by("project", F.struct(-F.col("line_count"), "project")).alias(
            "preferred_project"
        ),
        F.count("*").alias("cluster_size"),
        sum_or_zero("unblended_cost").alias("cluster_cost"),
    )
    clustered = Lookup(clusters, ["component"]).attach(members, spread_by="project")
    return clustered.select(
        "project", "preferred_project", "cluster_size", "line_count", "cluster_cost"
    )
