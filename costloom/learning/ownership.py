"""Predict the project of untagged resources with a model trained on tagged ones.

The model is a decision list stored as a table. It maps each feature, such as a name stem within an account,
to a project and a confidence. The numbers of projects and features both grow with the fleet, so a dense
feature-by-project matrix would not fit on one machine. Distributed aggregations and joins avoid that limit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.functions.cells import substring_after
from costloom.layout import SECONDARY_TAG_COLUMNS
from costloom.operators.lookup import Lookup
from costloom.session import run_concurrently
from costloom.sources.inputs import Inputs
from costloom.sources.stored import storage_root, store_table

_FEATURE_KEY = ["clue", "kind"]
_TAG_COLUMNS = ("tag_name", *SECONDARY_TAG_COLUMNS)


def build_resource_dataset(bill_df: DataFrame) -> DataFrame:
    """Build one row per resource, with its last non-null tags, `label` and `split_name`.

    The holdout set contains 3/16 of the labelled resources, selected by hashing the resource ID so that
    the split is stable across runs.
    """

    def last_non_null(tag: str) -> Column:
        return F.max_by(tag, F.when(F.isnotnull(tag), F.col("line_id")))

    resources_df = (
        bill_df.where(F.isnotnull("resource_id"))
        .groupBy("resource_id")
        .agg(
            F.max("line_id").alias("last_line_id"),
            F.min("linked_account_id").alias("account"),
            last_non_null("tag_project").alias("label"),
            *[last_non_null(tag).alias(tag) for tag in _TAG_COLUMNS],
        )
    )
    is_held_out = F.sha2("resource_id", 512) < "3"
    split = (
        F.when(F.isnull("label"), "untagged")
        .when(is_held_out, "holdout")
        .otherwise("train")
    )
    return resources_df.withColumn("split_name", split)


def _extract_features(resources_df: DataFrame) -> DataFrame:
    """Return one row per resource and feature. The label is never used as a feature."""
    resource_id = F.col("resource_id")
    name = F.lower(
        F.coalesce("tag_name", substring_after(resource_id, ":loadbalancer/"))
    )
    stem = F.nullif(F.regexp_extract(name, r"\p{L}+", 0), F.lit(""))

    def prefix_with_account(value: Column | str) -> Column:
        return F.concat("account", F.lit("/"), value)

    features = {
        "anything": F.lit(""),
        "account": F.col("account"),
        "instance": F.substring_index(resource_id, "instance/", -1),
        "name_stem": stem,
        "account_name_stem": prefix_with_account(stem),
        "account_name": prefix_with_account(name),
        **{f"account_{tag}": prefix_with_account(tag) for tag in SECONDARY_TAG_COLUMNS},
    }
    feature_map = F.create_map(
        *[expr for kind, value in features.items() for expr in (F.lit(kind), value)]
    )
    return resources_df.select(
        "resource_id", "label", F.explode(feature_map).alias("kind", "clue")
    ).dropna(subset=["clue"])


def fit_rules(train_df: DataFrame) -> DataFrame:
    """Compute the most frequent `project` for each feature value, with a smoothed `confidence`.

    A single observation is strong evidence only if that feature kind usually identifies one project. Each
    kind's smoothing term is therefore derived from the label agreement among its recurring values.
    """
    votes, support = F.col("votes"), F.col("seen")
    label_counts_df = (
        _extract_features(train_df)
        .groupBy(*_FEATURE_KEY, "label")
        .agg(F.count("*").alias("votes"))
    )
    rules_df = materialize(
        label_counts_df.groupBy(*_FEATURE_KEY).agg(
            F.min_by("label", F.struct(-votes, "label")).alias("project"),
            F.max(votes).alias("votes"),
            F.sum(votes).alias("seen"),
            F.sum(votes.cast("decimal(18,0)") * (votes - 1)).alias("agreeing_pairs"),
        )
    )
    recurring_by_kind = rules_df.where(support > 1).groupBy("kind")
    agreement = (F.sum(F.col("agreeing_pairs") / (support - 1)).cast("double") + 1) / (
        F.sum(support) + 2
    )
    smoothing_df = recurring_by_kind.agg((1 / agreement - 1).alias("discount"))
    confidence = votes / (support + F.coalesce("discount", F.lit(1.0)))
    # Safe to broadcast: `smoothing_df` has one row per feature kind.
    joined_df = rules_df.join(F.broadcast(smoothing_df), "kind", "left")
    return joined_df.select(
        *_FEATURE_KEY, "project", support, confidence.alias("confidence")
    )


def predict_projects(resources_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add `predicted_project` and `confidence` from each resource's highest-confidence matching rule."""
    matches_df = (
        Lookup(rules_df, _FEATURE_KEY)
        .attach(_extract_features(resources_df), spread_by="resource_id")
        .where(F.isnotnull("project"))
    )
    best_matches_df = matches_df.groupBy("resource_id").agg(
        F.min_by("project", F.struct(-F.col("confidence"), "project")).alias(
            "predicted_project"
        ),
        F.max("confidence").alias("confidence"),
    )
    return resources_df.join(best_matches_df, "resource_id", "left")


def learn_untagged_projects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict projects for untagged resources, and for the holdout set to evaluate the model.

    Persists the rules, their holdout accuracy, and proposed overrides in the override table's schema. The
    proposals are for review and are not applied.
    """
    model_dir = f"{storage_root(spark, root)}/project_model"
    resources_df = materialize(
        build_resource_dataset(Inputs(spark, data_dir).raw_bill())
    )
    split = F.col("split_name")
    rules_df = store_table(
        fit_rules(resources_df.where(split == "train")), f"{model_dir}/rules"
    )
    predictions_df = materialize(
        predict_projects(resources_df.where(split != "train"), rules_df)
    )

    is_correct = F.col("predicted_project").eqNullSafe(F.col("label"))
    accuracy_df = predictions_df.where(split == "holdout").agg(
        F.count("*").alias("held_out"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    untagged_df = predictions_df.where(
        (split == "untagged") & F.isnotnull("predicted_project")
    )
    proposals_df = untagged_df.select(
        F.col("last_line_id").alias("entry_no"),
        "resource_id",
        F.col("predicted_project").alias("project"),
    )
    run_concurrently(
        spark,
        lambda: store_table(accuracy_df, f"{model_dir}/accuracy"),
        lambda: store_table(proposals_df, f"{model_dir}/proposed_overrides"),
    )
    actual_project = F.col("label").alias("actual_project")
    return predictions_df.select(
        "resource_id", "split_name", actual_project, "predicted_project", "confidence"
    )
