"""Tests for model determinism and holdout performance against simple baselines."""

import hashlib
import itertools
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from costloom import learning
from costloom.learning.anomalies import rank_days
from costloom.learning.forecast import build_forecast_features
from costloom.learning.ownership import build_resource_dataset
from costloom.learning.profiles import fit_centroids
from costloom.sources.inputs import Inputs
from tests.support import (
    make_delivery,
    make_line,
    rows_of,
    override_settings,
    write_tables,
)

FIRST_DAY = date(2024, 1, 1)


def write_billing_tables(directory, export):
    return write_tables(
        directory,
        billing_export=export,
        export_deliveries=[make_delivery(1, "2024-01")],
    )


def make_timestamp(day_offset, hour=0):
    return f"{FIRST_DAY + timedelta(days=day_offset)} {hour:02d}:00:00"


def is_held_out(resource_id):
    return hashlib.sha512(resource_id.encode()).hexdigest()[0] in "012"


@pytest.mark.parametrize("name", learning.__all__)
def test_results_do_not_depend_on_partitioning(spark, awkward_dir, name):
    job = getattr(learning, name)
    expected = rows_of(job(spark, awkward_dir))
    with override_settings(
        spark,
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    ):
        assert rows_of(job(spark, awkward_dir)) == expected != []


def test_project_predictions_beat_per_account_majority_baseline(
    spark, sample_dir, root
):
    resources = (
        build_resource_dataset(Inputs(spark, sample_dir).raw_bill())
        .where("label IS NOT NULL")
        .collect()
    )
    holdout_rows = [row for row in resources if is_held_out(row.resource_id)]
    label_counts = Counter(
        (row.account, row.label)
        for row in resources
        if not is_held_out(row.resource_id)
    )
    majority_labels = {
        account: label for (account, label), _ in reversed(label_counts.most_common())
    }
    baseline_accuracy = np.mean(
        [majority_labels.get(row.account) == row.label for row in holdout_rows]
    )

    predictions = learning.learn_untagged_projects(spark, sample_dir, root).collect()
    holdout_predictions = [row for row in predictions if row.split_name == "holdout"]
    accuracy = np.mean(
        [row.predicted_project == row.actual_project for row in holdout_predictions]
    )
    assert {row.resource_id for row in holdout_predictions} == {
        row.resource_id for row in holdout_rows
    }
    assert accuracy > baseline_accuracy + 0.1
    assert all(0 <= row.confidence <= 1 for row in predictions)
    assert spark.read.parquet(f"{root}/project_model/accuracy").first() == (
        len(holdout_predictions),
        pytest.approx(accuracy),
    )
    proposed_overrides_df = spark.read.parquet(
        f"{root}/project_model/proposed_overrides"
    )
    assert proposed_overrides_df.dtypes == Inputs(spark, sample_dir).overrides.dtypes
    assert proposed_overrides_df.count() == len(predictions) - len(holdout_predictions)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def make_labeled_resource(index):
        team = ("ash", "birch", "cedar")[index % 3]
        label = "secret" if is_held_out(f"i-{index}") else team
        return (
            make_line(
                resource_id=f"i-{index}",
                tag_name=f"{team}-web-{index}",
                tag_project=label,
            ),
            team,
        )

    export, teams = zip(*map(make_labeled_resource, range(60)))
    predictions_df = learning.learn_untagged_projects(
        spark, write_billing_tables(tmp_path, export)
    )
    expected = sorted(
        (f"i-{index}", team)
        for index, team in enumerate(teams)
        if is_held_out(f"i-{index}")
    )
    assert rows_of(predictions_df, "resource_id", "predicted_project") == expected


def test_predictions_are_null_without_training_data(spark, tmp_path):
    predictions_df = learning.learn_untagged_projects(
        spark, write_billing_tables(tmp_path, [make_line(tag_project=None)])
    )
    assert rows_of(predictions_df) == [("i-a", "untagged", None, None, None)]


def test_forecast_is_no_worse_than_four_week_mean_baseline(spark, sample_dir, root):
    forecast = learning.forecast_daily_cost(spark, sample_dir, root).collect()
    model = spark.read.parquet(f"{root}/forecast_model").first()
    errors = [float(row.actual_cost) - row.forecast_cost for row in forecast]
    assert np.square(errors).sum() == pytest.approx(model.squared_error)
    assert model.squared_error <= 1.05 * model.level_squared_error


def test_forecast_learns_weekly_seasonality_without_test_leakage(spark, tmp_path):
    def run_forecast(name, cost_spike):
        costs = [
            (10 if day % 7 < 5 else 3) + (cost_spike if day >= 112 else 0)
            for day in range(127)
        ]
        export = [
            make_line(usage_start=make_timestamp(day), unblended_cost=str(cost))
            for day, cost in enumerate(costs)
        ]
        export.append(
            make_line(usage_start=make_timestamp(120), linked_account_id="too new")
        )
        return rows_of(
            learning.forecast_daily_cost(
                spark, write_billing_tables(tmp_path / name, export)
            )
        )

    steady_rows = run_forecast("steady", 0)
    spike_rows = run_forecast("surprising", 500)
    assert [day for _, day, _, _ in steady_rows] == [
        FIRST_DAY + timedelta(days=day) for day in range(112, 126)
    ]
    assert [predicted for *_, predicted in steady_rows] == [
        predicted for *_, predicted in spike_rows
    ]
    squared_error = sum(
        (float(actual) - predicted) ** 2 for *_, actual, predicted in steady_rows
    )
    assert squared_error < 0.5 * sum(
        (float(actual) - 8) ** 2 for *_, actual, _ in steady_rows
    )


def test_clustering_inertia_is_near_optimal(spark, tmp_path):
    rng = random.Random(4)
    hours_by_resource = [
        [(start + rng.randrange(9)) % 24 for _ in range(30)]
        for start in rng.choices(range(24), k=8)
    ]
    export = [
        make_line(resource_id=f"i-{n}", usage_start=make_timestamp(0, hour))
        for n, hours in enumerate(hours_by_resource)
        for hour in hours
    ]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / 30 for hours in hours_by_resource]
    )

    def compute_squared_distances(cluster_ids):
        same_cluster = np.equal.outer(cluster_ids, cluster_ids)
        return (
            (
                profiles
                - same_cluster @ profiles / same_cluster.sum(axis=1, keepdims=True)
            )
            ** 2
        ).sum(axis=1)

    rows = rows_of(
        learning.cluster_usage_profiles(
            spark,
            write_billing_tables(tmp_path, [*export, make_line(resource_id="rare")]),
        )
    )
    _, line_counts, cluster_ids, reported_distances = zip(*rows)
    assert line_counts == (30,) * 8
    assert reported_distances == pytest.approx(compute_squared_distances(cluster_ids))
    assert sum(reported_distances) <= 1.05 * min(
        compute_squared_distances((0, *rest)).sum()
        for rest in itertools.product(range(4), repeat=7)
    )


def test_fit_centroids_recovers_imbalanced_synthetic_clusters(spark):
    rng = np.random.default_rng(0)
    cluster_sizes = [2500, 400, 90, 10]
    true_centroids = rng.dirichlet(np.full(24, 0.2), size=4)
    points = np.repeat(true_centroids, cluster_sizes, axis=0) + rng.normal(
        scale=0.002, size=(sum(cluster_sizes), 24)
    )
    centroids = fit_centroids(
        spark.createDataFrame(zip(points.tolist()), "profile array<double>"), 4
    )
    assert (
        np.abs(centroids[:, None] - true_centroids).max(axis=2).min(axis=0).max()
        < 0.005
    )


def test_forecast_trains_on_full_two_year_history(spark):
    daily_cost_df = spark.range(730).selectExpr(
        "'a' AS linked_account_id", "int(id) AS day", "decimal(1) AS cost"
    )
    training_df = build_forecast_features(
        daily_cost_df, first_test_day=715, horizon=14
    ).where("fold > 0")
    assert rows_of(training_df.selectExpr("unix_date(usage_day)")) == [
        (day,) for day in range(1, 715)
    ]


def test_ranks_all_anomalous_days_within_each_product(spark):
    score_expr = "3 + id % 7 / 2 AS anomaly_score"
    days_df = spark.range(3000).selectExpr(
        "string(id % 2) AS product_name",
        "id AS resource_id",
        "0 AS usage_day",
        score_expr,
    )
    ranked = rows_of(rank_days(days_df), "product_name", "review_rank", "anomaly_score")
    assert [row[:2] for row in ranked] == list(itertools.product("01", range(1, 1501)))
    assert ranked == sorted(ranked, key=lambda row: (row[0], -row[2]))


def test_equal_profiles_share_a_cluster(spark, tmp_path, root):
    hours_by_resource = {"i-1": [1] * 24, "i-2": [1] * 48, "i-3": range(24)}
    export = [
        make_line(resource_id=resource_id, usage_start=make_timestamp(0, hour))
        for resource_id, hours in hours_by_resource.items()
        for hour in hours
    ]
    rows = (
        learning.cluster_usage_profiles(
            spark, write_billing_tables(tmp_path, export), root
        )
        .orderBy("resource_id")
        .collect()
    )
    assert rows[0].cluster_no == rows[1].cluster_no != rows[2].cluster_no
    assert rows_of(spark.read.parquet(f"{root}/usage_clusters"), "size") == [(1,), (2,)]


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng = random.Random(6)
    normal_usage = [
        (resource, day, rng.randint(10, 24))
        for resource in range(30)
        for day in range(20)
    ]
    export = [
        make_line(
            resource_id=f"i-{n}",
            usage_start=make_timestamp(day),
            usage_quantity=str(hours),
            unblended_cost=str(hours / 10),
        )
        for n, day, hours in normal_usage
    ]
    export += [
        make_line(resource_id="overpriced", usage_quantity="5", unblended_cost="20"),
        make_line(resource_id="runaway", usage_quantity="9000", unblended_cost="800"),
        make_line(resource_id="exotic", usage_type="BoxUsage:x9.64xlarge"),
    ]
    anomalies_df = learning.learn_unusual_resource_days(
        spark, write_billing_tables(tmp_path, export)
    )
    assert rows_of(anomalies_df, "review_rank", "resource_id", "reason") == [
        (1, "runaway", "quantity"),
        (2, "overpriced", "unit_price"),
        (3, "exotic", "rare_usage"),
    ]
