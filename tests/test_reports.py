"""Tests for reports and listings, using small inputs with hand-calculated results."""

from datetime import date

from costloom import plans, reports
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_line,
    rows_of,
    write_tables,
)


def write_january_tables(directory, export, n_deliveries=1, **tables):
    deliveries = [
        make_delivery(delivery_id, "2024-01")
        for delivery_id in range(1, n_deliveries + 1)
    ]
    return write_tables(
        directory, billing_export=export, export_deliveries=deliveries, **tables
    )


def test_bill_manifest_requires_exact_object_key_match(spark, tmp_path):
    bill_keys = [
        "calc/calc-2024-01.csv",
        "calc/estimated-2024-01.csv",
        "calc/estimated-2024-02.csv",
    ]
    invalid_keys = [
        "calc/calc-2024-02.csv.bak",
        "calc/Calc-2024-02.csv",
        "old/calc/calc-2024-02.csv",
        "raw/raw-2024-13.csv",
    ]
    keys = [
        *bill_keys,
        *invalid_keys,
        "exports/x-2024-03.csv.zip",
        "exports/a/x-2024-03.csv.zip",
    ]
    data_dir = write_tables(
        tmp_path, store_listing=[{"object_key": key} for key in keys]
    )
    assert rows_of(
        plans.bill_manifest(spark, data_dir), "source_month", "stage", "status"
    ) == [
        ("2024-01", "calculated", "estimated"),
        ("2024-01", "calculated", "final"),
        ("2024-02", "calculated", "estimated"),
        ("2024-03", "export", None),
    ]
    assert rows_of(plans.superseded_estimates(spark, data_dir)) == [
        ("2024-01", bill_keys[1], bill_keys[0])
    ]


def test_invalid_lines_are_quarantined_unchanged_with_distinct_errors(
    spark, tmp_path, root
):
    export = [
        make_line(),
        make_line(unblended_cost="1,204.50", usage_quantity="n/a"),
        make_line(9, record_type="Sum", unblended_cost="n/a"),
        make_line(unblended_cost="", usage_end="2024-01-20 04:00:00"),
        make_line(record_type="Rounding", usage_start=None, linked_account_id=None),
        make_line(usage_start="2024-02-30 00:00:00", linked_account_id=""),
    ]
    assert (
        plans.validate_export_lines(
            spark, write_january_tables(tmp_path, export), root
        ).count()
        == 7
    )
    quarantine_df = spark.read.parquet(f"{root}/line_quarantine")
    assert rows_of(
        quarantine_df.selectExpr("line_id", "unblended_cost", "sort_array(problems)")
    ) == [
        (2, "1,204.50", ["bad_amount"]),
        (3, "n/a", ["unknown_delivery", "unknown_record_type"]),
        (4, "", ["missing_cost", "reversed_period"]),
        (6, "1", ["bad_time", "missing_account"]),
    ]


def test_restatement_diff_lists_added_removed_and_changed_records(spark, tmp_path):
    old_lines = [
        make_line(1, record_id=record_id)
        for record_id in ("same", "gone", "dearer", "doubled", "0")
    ]
    new_lines = [
        make_line(2, record_id=record_id, invoice_id="other")
        for record_id in ("same", "doubled", "doubled", "new")
    ]
    data_dir = write_january_tables(
        tmp_path,
        [*old_lines, *new_lines, make_line(2, record_id="dearer", unblended_cost="3")],
        n_deliveries=2,
    )
    assert rows_of(
        reports.restatement_diff(spark, data_dir),
        "record_id",
        "change_kind",
        "old_cost",
        "new_cost",
    ) == [
        ("dearer", "changed", 1, 3),
        ("doubled", "changed", 1, 2),
        ("gone", "removed", 1, None),
        ("new", "added", None, 1),
    ]


def test_prorates_multi_day_charges_and_reports_out_of_period_charges(spark, tmp_path):
    export = [
        make_line(
            usage_start="2023-12-31 18:00:00",
            usage_end="2024-01-02 00:00:00",
            unblended_cost="30",
        ),
        make_line(usage_start="2024-01-01 05:00:00", usage_end="2024-01-01 04:00:00"),
        make_line(usage_start=None, unblended_cost="2"),
    ]
    data_dir = write_january_tables(tmp_path, export)
    daily_costs = rows_of(
        reports.daily_prorated_cost(spark, data_dir),
        "usage_day",
        "line_count",
        "prorated_cost",
    )
    assert_same_rows(
        daily_costs,
        [(None, 1, 2.0), (date(2023, 12, 31), 1, 6.0), (date(2024, 1, 1), 2, 25.0)],
    )
    assert rows_of(reports.out_of_period_charges(spark, data_dir)) == [
        ("2024-01", "2023-12", "0012", 1, 30, 1)
    ]


def test_multi_year_charge_is_prorated_once_per_day(spark, tmp_path):
    ten_year_charge = make_line(
        usage_start="2024-01-01 00:00:00",
        usage_end="2034-01-01 00:00:00",
        unblended_cost="3653",
    )
    daily_costs = rows_of(
        reports.daily_prorated_cost(
            spark, write_january_tables(tmp_path, [ten_year_charge])
        ),
        "line_count",
        "prorated_cost",
    )
    assert_same_rows(daily_costs, [(1, 1.0)] * 3653)


def test_estimate_accuracy_compares_month_end_projection_to_invoice(spark, tmp_path):
    day_ten_estimate = make_line(
        1,
        invoice_id="Estimated",
        usage_start="2024-01-10 23:00:00",
        unblended_cost="10",
    )
    data_dir = write_january_tables(
        tmp_path, [day_ten_estimate, make_line(2, unblended_cost="20")], n_deliveries=2
    )
    accuracy_df = reports.estimate_accuracy(spark, data_dir)
    assert_same_rows(
        accuracy_df.collect(), [(1, "2024-01", 21 * 24, 10, 31.0, 20, 0.55)]
    )
