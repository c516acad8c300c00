"""Tests that sort, shuffle and storage overhead stay proportional to bill size. All data is synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costloom import files, plans, reports, streaming
from costloom.operators.ledger import Ledger
from costloom.plans import history
from costloom.plans.store import BillStore
from costloom.settings import BROADCAST_LIMIT_SETTING
from costloom.sources.csv_files import bill_csv_table
from costloom.sources.inputs import Inputs
from costloom.sources.stored import StoredTable
from costloom.streaming.intake import ChargeDeduplication, DeliveryUpsert
from costloom.streaming.resources import ResourceRegistry
from tests.support import (
    list_data_files,
    make_delivery,
    make_line,
    get_executed_plan,
    rows_of,
    override_settings,
    write_tables,
)

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def plain_session(spark):
    """Return a session without the recommended concurrent writer setting."""
    session = spark.newSession()
    session.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    return session


def assert_streamed_and_compact(table: StoredTable) -> None:
    footers = [pq.read_metadata(path) for path in list_data_files(table.path)]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert int(table.spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 1


def create_mixed_month_table(spark, path: str) -> StoredTable:
    df = spark.range(200).selectExpr("id", "id % 20 AS month")
    table = StoredTable(spark, path, df.schema, ["month"])
    table.replace(df)
    return table


def test_writes_all_rows_when_partitions_exceed_concurrent_writers(plain_session, root):
    table = create_mixed_month_table(plain_session, root)
    assert_streamed_and_compact(table)
    assert rows_of(table.read()) == [(row_id, row_id % 20) for row_id in range(200)]


def test_preserves_explicit_concurrent_writer_setting(plain_session, root):
    plain_session.conf.set(MAX_CONCURRENT_WRITERS_KEY, "0")
    assert create_mixed_month_table(plain_session, root).read().count() == 200
    assert plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    export = [
        make_line(1),
        make_line(1, tag_project=None),
        make_line(2, invoice_id="Estimated"),
    ]
    deliveries = [make_delivery(1, "2024-01"), make_delivery(2, "2024-02")]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        billing_export=export,
        export_deliveries=deliveries,
    )


def make_attributions_df(spark, prefix: str, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "line_id long, bundle long, project string"
    ).selectExpr(
        "struct(line_id, '2024-01' AS source_month) AS line",
        "bundle",
        *[f"project AS {prefix}_{name}" for name in ("project", "group", "division")],
        f"double(line_id) AS {prefix}_cost",
        *(
            ["cast(line_id AS decimal(20,10)) AS unblended_cost"]
            if prefix == "new"
            else []
        ),
    )


def test_tag_repair_uses_shuffled_hash_join_above_broadcast_limit(spark, data_dir):
    with override_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        lines_df = Ledger.of(Inputs(spark, data_dir).raw_bill()).trace().lines
        assert "ShuffledHashJoin" in get_executed_plan(
            lines_df
        ) and "SortMergeJoin" not in get_executed_plan(lines_df)
        assert rows_of(lines_df, "tag_project", "fill_source") == [
            ("alpha", "month"),
            ("alpha", "own"),
            ("alpha", "own"),
        ]


def test_unmapped_projects_do_not_trigger_shuffle(spark, data_dir):
    mappings = [
        ("2024-01", "alpha", None, "Research"),
        *[("2024-01", f"p{n}", None, None) for n in range(100)],
    ]
    schema = "source_month string, tag_project string, project_group string, cost_division string"
    cost_centres_df = spark.createDataFrame(mappings, schema)
    with override_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        lines_df = (
            Ledger.for_allocation(Inputs(spark, data_dir).raw_bill())
            .allocate(cost_centres_df)
            .lines
        )
        assert "hashpartitioning" not in get_executed_plan(lines_df)
        assert rows_of(lines_df, "line_id", "cost_division") == [
            (1, "Research"),
            (2, None),
            (3, None),
        ]


def test_rewrite_compresses_staging_table(plain_session, root):
    table = create_mixed_month_table(plain_session, root)
    table.rewrite(
        [1, 2], lambda df: df, then=lambda _: assert_streamed_and_compact(table._staged)
    )
    assert table.read().count() == 200


def test_single_task_csv_output_is_split_for_parallel_reads(spark, root):
    table = bill_csv_table(spark, root, ["line_id"], is_bulky=True)
    table.replace(spark.range(400_001, numPartitions=1).toDF("line_id"))
    assert rows_of(table.read().groupBy(F.input_file_name()).count(), "count") == [
        (1,),
        (200_000,),
        (200_000,),
    ]


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_charge_deduplication_handles_hash_collisions(
    spark, tmp_path, root, monkeypatch, limit
):
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            billing_export=[make_line(record_id=record_id) for record_id in "aabcbd"],
        ),
    )
    job = ChargeDeduplication(inputs, root)
    original_xxhash64 = F.xxhash64
    with override_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        job.apply(inputs.export.where("line_id <= 4"), 0)
        assert spark.read.parquet(f"{root}/last_batch/suspects").count() == 1
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: original_xxhash64(*columns) * 0
        )
        job.apply(inputs.export.where("line_id > 4"), 1)
    assert rows_of(job.kept(), "line_id") == [(1,), (3,), (4,), (6,)]


def test_writes_delivery_batch_without_sorting(plain_session, data_dir, root):
    job = DeliveryUpsert(Inputs(plain_session, data_dir), root)
    job.apply(job.inputs.deliveries.select(*job.applied.schema.names), 0)
    assert_streamed_and_compact(job.raw)
    assert job.raw.read().count() == 3


def test_writes_traced_bills_without_sorting(plain_session, data_dir, root):
    assert (
        rows_of(plans.trace_projects(plain_session, data_dir, root), "project")
        == [("alpha",)] * 3
    )
    assert_streamed_and_compact(BillStore(plain_session, root).traced)


def test_delete_compresses_remaining_rows(plain_session, root):
    table = create_mixed_month_table(plain_session, root)
    assert table.delete_where("id < 2") == [0, 1]
    assert_streamed_and_compact(table)
    assert table.read().count() == 198


def write_small_exports(directory: Path) -> str:
    (directory / "exports").mkdir()
    for payer_id in range(400):
        (directory / f"exports/{payer_id}-2024-01.csv.zip").write_bytes(b"made up")
    return str(directory)


def test_listing_many_files_uses_few_partitions(spark, tmp_path):
    listing_df = files.list_files(spark, write_small_exports(tmp_path), "exports")
    partition_sizes = [
        row["count"]
        for row in listing_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) <= 4 and sum(partition_sizes) == 400


def test_writes_months_in_scope_without_sorting(plain_session, data_dir, root):
    assert rows_of(plans.select_month_scope(plain_session, data_dir, root)) == [
        ("latest", "2024-02", 1, 1)
    ]
    assert_streamed_and_compact(BillStore(plain_session, root).raw)


def test_writes_raw_bills_without_sorting(plain_session, data_dir, root):
    assert rows_of(plans.normalize_bill(plain_session, data_dir, root), "line_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert_streamed_and_compact(BillStore(plain_session, root).raw)


def test_restatement_diff_bounds_partition_size_before_aggregating(
    spark, tmp_path, monkeypatch
):
    export = [
        make_line(delivery_id, record_id=f"r{n}", unblended_cost=str(delivery_id))
        for delivery_id in (1, 2)
        for n in range(10)
    ]
    deliveries = [make_delivery(1, "2024-01"), make_delivery(2, "2024-01")]
    monkeypatch.setattr(reports.changes, "_RECORDS_PER_TASK", 5)
    diff_df = reports.restatement_diff(
        spark,
        write_tables(tmp_path, billing_export=export, export_deliveries=deliveries),
    )
    _, shuffle, upstream_plan = get_executed_plan(diff_df).partition(
        ", 8), REPARTITION_BY_NUM"
    )
    assert shuffle and "Aggregate" not in upstream_plan
    assert (
        rows_of(diff_df, "change_kind", "old_cost", "new_cost")
        == [("changed", 1, 2)] * 10
    )


def test_replay_writes_micro_batches_without_sorting(
    plain_session, data_dir, monkeypatch
):
    original_writer = ResourceRegistry.writer
    writer_limits = []

    def spy_writer(job, stream):
        writer_limits.append(int(plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        return original_writer(job, stream)

    monkeypatch.setattr(ResourceRegistry, "writer", spy_writer)
    registry_df = streaming.stream_resource_tag_state(plain_session, data_dir)
    assert rows_of(registry_df, "resource_id", "line_count") == [("i-a", 3)]
    assert writer_limits[0] > 1
