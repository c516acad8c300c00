"""Tests common to all jobs: empty input handling, query plan scalability and CLI invocation."""

import re
from concurrent.futures import ThreadPoolExecutor

from costloom import reports
from costloom.__main__ import main
from costloom.jobs import JOBS
from costloom.plans import normalize_bill, select_month_scope
from tests.support import get_executed_plan, rows_of, override_settings, write_tables


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")
    (tmp_path / "responses").mkdir()
    input_dirs = dict.fromkeys(JOBS, data_dir) | {
        "audit_responses": str(tmp_path / "responses")
    }
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda job_name: JOBS[job_name](spark, input_dirs[job_name]).collect(),
                name,
            )
            for name in JOBS
        }
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {name: outcome for name, outcome in outcomes.items() if outcome} == {}
    assert JOBS["pending_months"](spark, data_dir, as_of="2024-01").collect() == []


def test_export_scan_pushes_down_delivery_filter_and_prunes_columns(spark, sample_dir):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.classify_platform(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*In\(delivery_id", plan)
    assert "unblended_cost" not in plan and "Exchange" not in plan


def test_allocation_avoids_shuffle_with_small_lookups(spark, awkward_dir):
    plan = get_executed_plan(reports.allocate_untagged_cost(spark, awkward_dir))
    assert not re.search(r"hashpartitioning|Window\b|Python|Cartesian|NestedLoop", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(reports.top_untagged_resources(spark, awkward_dir)),
    )


def test_month_scope_prunes_partitions(spark, awkward_dir, root):
    normalize_bill(spark, awkward_dir, root)
    totals_df = select_month_scope(
        spark, awkward_dir, root, as_of="2024-01", scopes={"closed": {"scope": "last"}}
    )
    assert {path.split("/")[-2] for path in totals_df.inputFiles()} == {
        "source_month=2023-12"
    }


def test_cli_runs_job_with_arguments(spark, awkward_dir, tmp_path):
    main(
        [
            "pending_months",
            awkward_dir,
            "as_of=2024-01",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result"))) == [
        ("2024-01", "2023-12")
    ]
