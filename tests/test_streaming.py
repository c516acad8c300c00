"""Tests that streaming jobs give the same result with out-of-order input and every micro-batch applied twice."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from costloom.definitions import load_definitions
from costloom.sources.inputs import Inputs
from costloom.streaming.feed import replay
from costloom.streaming.intake import ChargeDeduplication, DeliveryUpsert
from costloom.streaming.resources import (
    InstanceSessions,
    MonitoringMatch,
    ResourceRegistry,
)
from costloom.streaming.spend import OverspendAlerts
from tests.support import (
    assert_same_rows,
    make_delivery,
    connect_duckdb,
    make_line,
    rows_of,
    write_tables,
)


def capture_batch_results(job, times_applied=1):
    """Patch `job` to apply each batch `times_applied` times; return a list that collects its result after each batch."""
    original_apply, results = job.apply, []

    def apply_and_record(batch_df, batch_id):
        for _ in range(times_applied):
            original_apply(batch_df, batch_id)
        results.append(rows_of(job.result()))

    job.apply = apply_and_record
    return results


@pytest.mark.parametrize(
    ("job_type", "table", "name"),
    [
        (DeliveryUpsert, "export_deliveries", "stream_delivery_upsert"),
        (ChargeDeduplication, "billing_export", "stream_dedup_charges"),
        (ResourceRegistry, "billing_export", "stream_resource_tag_state"),
        (InstanceSessions, "billing_export", "stream_instance_sessions"),
    ],
)
def test_jobs_are_order_independent_and_idempotent(
    spark, awkward_dir, job_type, table, name
):
    inputs = Inputs(spark, awkward_dir)
    job = job_type(inputs)
    source_df = inputs.table(table)
    results = capture_batch_results(job, times_applied=2)
    replay(job, source_df, F.hash(source_df.columns[0]))
    assert len(results) == 3
    with connect_duckdb(awkward_dir) as connection:
        assert_same_rows(
            results[-1], connection.sql(load_definitions()[name]).fetchall()
        )


def collect_results_per_line(spark, directory, job_type, export):
    deliveries = [make_delivery(1, "2024-01"), make_delivery(2, "2024-02")]
    inputs = Inputs(
        spark,
        write_tables(directory, billing_export=export, export_deliveries=deliveries),
    )
    job = job_type(inputs)
    results = capture_batch_results(job)
    replay(job, inputs.export, F.col("line_id"), batches=len(export))
    return results


def test_monitoring_pairs_match_once_regardless_of_arrival_order(spark, tmp_path):
    def make_monitoring_line(instance, start):
        return make_line(
            resource_id=f"arn:x:instance/{instance}",
            usage_type="CW:MetricMonitorUsage",
            usage_start=start,
        )

    # A weekly partition boundary falls at the start of 4 January.
    export = [
        make_line(usage_start="2024-01-03 23:00:00"),
        make_line(usage_start="2024-01-03 22:59:59"),
        make_monitoring_line("i-b", "2024-01-04 01:00:00"),
        make_monitoring_line("i-a", "2024-01-04 01:00:00"),
        make_line(usage_start="2024-01-04 00:00:00", tag_project="beta"),
        make_monitoring_line("i-a", None),
        make_line(usage_start="2024-01-04 01:00:00", tag_project=None),
        make_line(usage_start="2024-01-04 01:00:01"),
        make_monitoring_line("i-a", "2024-01-03 22:59:59"),
    ]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            billing_export=export,
            export_deliveries=[make_delivery(1, "2024-01")],
        ),
    )
    job = MonitoringMatch(inputs)
    capture_batch_results(job, times_applied=2)
    assert rows_of(replay(job, inputs.export, F.col("line_id"))) == [
        (3, None, "i-b", None),
        (4, 1, "i-a", "alpha"),
        (4, 5, "i-a", "beta"),
        (4, 7, "i-a", None),
        (6, None, "i-a", None),
        (9, 2, "i-a", "alpha"),
    ]


def test_registry_writes_only_deltas_between_snapshots(spark, tmp_path):
    export = [make_line(resource_id=resource_id) for resource_id in "abca"]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            billing_export=export,
            export_deliveries=[make_delivery(1, "2024-01")],
        ),
    )
    job = ResourceRegistry(inputs)
    job.batches_per_snapshot = 2
    registry_df = replay(job, inputs.export, F.col("line_id"), batches=4)
    assert rows_of(registry_df, "resource_id", "line_count") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert rows_of(job.register.read().groupBy("batch_id").count()) == [
        (0, 1),
        (1, 1),
        (2, 3),
        (3, 1),
    ]


def test_late_line_merges_sessions_across_month_boundary(spark, tmp_path):
    start_times = ["2024-01-31 22:30:00", "2024-02-01 01:30:00", "2024-02-01 00:00:00"]
    results = collect_results_per_line(
        spark,
        tmp_path,
        InstanceSessions,
        [make_line(usage_start=start) for start in start_times],
    )
    assert [[line_count for *_, line_count, _ in sessions] for sessions in results] == [
        [1],
        [1, 1],
        [3],
    ]


def test_extending_long_session_does_not_read_or_rewrite_start_week_partition(
    spark, tmp_path, root
):
    def make_batch_df(*resource_hours):
        rows = [
            (resource_id, datetime(2024, 1, 4) + timedelta(hours=hour), Decimal(1))
            for resource_id, hour in resource_hours
        ]
        return spark.createDataFrame(
            rows,
            "resource_id string, usage_start timestamp_ntz, unblended_cost decimal",
        )

    job = InstanceSessions(Inputs(spark, write_tables(tmp_path)), root)
    job.apply(
        make_batch_df(("brief", 0), *[("lasting", hour) for hour in range(3 * 168)]), 0
    )
    # Inject a corrupt file so that any batch reading the first week's partition fails.
    first_week = min(job.sessions.partitions())
    Path(job.sessions.path, f"end_week={first_week}", "part-x.parquet").write_text(
        "unreadable"
    )
    job.apply(make_batch_df(("lasting", 3 * 168)), 1)
    job.apply(make_batch_df(), 2)
    later_sessions_df = job.sessions.read(
        set(job.sessions.partitions()) - {first_week}
    ).drop("end_week")
    assert rows_of(later_sessions_df) == [
        ("lasting", datetime(2024, 1, 4), datetime(2024, 1, 25), 505, 505)
    ]


def test_late_line_for_previous_month_retracts_alert(spark, tmp_path):
    export = [
        make_line(2, unblended_cost="5"),
        make_line(1, unblended_cost="4"),
        make_line(1, unblended_cost="1"),
    ]
    assert list(
        map(len, collect_results_per_line(spark, tmp_path, OverspendAlerts, export))
    ) == [0, 1, 0]
