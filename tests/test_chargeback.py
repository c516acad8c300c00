"""Tests for the chargeback stages and their stored output, using hand-calculated bills."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from costloom import plans
from costloom.functions.usage import SPECIAL_DESCRIPTIONS
from costloom.layout import BILL_HEADERS, CALCULATED_COLUMNS
from costloom.operators.ledger import Ledger
from costloom.plans import history
from costloom.plans.store import BillStore
from costloom.settings import (
    DEFAULT_PROJECT_SETTING,
    DESCRIPTIONS_SETTING,
    SIZE_SCALES_SETTING,
)
from costloom.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_delivery,
    make_line,
    rows_of,
    override_settings,
    write_tables,
)

MONTHS = ["2023-11", "2023-12", "2024-01"]


def test_calculate_bill_end_to_end(spark, tmp_path, root):
    def make_charge(quantity, cost, resource_id, project, **fields):
        return make_line(
            usage_quantity=quantity,
            unblended_cost=cost,
            resource_id=resource_id,
            tag_project=project,
            **fields,
        )

    def make_special_charge(label, cost, **fields):
        return make_charge(
            None,
            cost,
            None,
            None,
            item_description=SPECIAL_DESCRIPTIONS[label],
            **fields,
        )

    s3_fields = {
        "product_name": "Amazon Simple Storage Service",
        "usage_type": "TimedStorage",
        "item_description": "GB",
    }
    export = [
        make_charge("720", "60", None, None),
        make_charge("10", "0", "i-a", None),
        make_charge("10", "0", "i-a", " alpha "),
        make_charge("10", "20", "i-b", None, usage_type="BoxUsage:m4.xlarge"),
        make_charge(
            "2",
            "4",
            "arn:x:instance/i-a",
            "beta",
            usage_type="CW:MetricMonitorUsage",
            item_description="metric",
        ),
        make_charge("30", "4", "bkt-1", None, **s3_fields),
        make_charge("10", "4", "bkt-2", None, **s3_fields),
        make_special_charge("Support", "5", usage_start="2024-02-01 00:00:00"),
        make_special_charge(
            "VAT",
            "10.99",
            usage_start="2024-01-01 00:00:00",
            usage_end="2024-01-31 23:59:59",
        ),
        make_special_charge("Round", "0.01", record_type="Rounding"),
        make_charge(None, "108", None, None, record_type="InvoiceTotal"),
        make_charge(
            "1",
            "1",
            "bkt-1",
            "gamma",
            delivery_id=2,
            invoice_id="Estimated",
            **s3_fields,
        ),
    ]
    deliveries = [make_delivery(1, "2024-01"), make_delivery(2, "2024-02")]
    data_dir = write_tables(
        tmp_path, billing_export=export, export_deliveries=deliveries
    )
    (tmp_path / "resource_overrides.csv").write_text(
        "ResourceId,Project\ni-b,\ni-b,beta\ni-b,other\n"
    )
    (tmp_path / "cost_centre_map.csv").write_text(
        "user:Project,ProjectGroup,CostDivision\nalpha,g,d\nalpha,x,y\n"
    )

    january_df = plans.calculate_bill(spark, data_dir, root).where(
        "source_month = '2024-01'"
    )

    # The Linux m4 pool costs 80 for 320 units. Allocating the untagged cost (18 of 108) adds 20% to each tagged line.
    assert_same_rows(
        rows_of(
            january_df,
            "line_id",
            "tag_project",
            "cost_division",
            "adjusted_cost",
            "total_cost",
        ),
        [
            (1, None, None, 0.0, 0.0),
            (2, "alpha", "d", 20.0, 24.0),
            (3, "alpha", "d", 20.0, 24.0),
            (4, "beta", None, 40.0, 48.0),
            (5, "alpha", "d", 4.0, 4.8),
            (6, "gamma", None, 6.0, 7.2),
            (7, None, None, 2.0, 0.0),
            (8, None, None, 5.0, 0.0),
            (9, None, None, 10.99, 0.0),
            (10, None, None, 0.01, 0.0),
        ],
    )
    expected_period = (
        datetime(2024, 1, 1),
        datetime(2024, 1, 20, 6),
        datetime(2024, 2, 1),
        "2024-01",
    )
    assert set(
        rows_of(january_df, "bill_start", "bill_stop", "bill_terminate", "bill_cycle")
    ) == {expected_period}

    files_by_partition = {
        path.parts[-3:-1]: path for path in list_data_files(f"{root}/calculated_csv")
    }
    assert set(files_by_partition) == {
        ("status=final", "source_month=2024-01"),
        ("status=estimated", "source_month=2024-02"),
    }
    csv_lines = (
        files_by_partition["status=final", "source_month=2024-01"]
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert csv_lines[0] == ",".join(
        f'"{BILL_HEADERS[column]}"' for column in CALCULATED_COLUMNS
    )
    assert [len(record) for record in csv.reader(csv_lines)] == [37] * 11


def test_calculation_uses_session_settings(spark, tmp_path):
    export = [
        make_line(usage_type="BoxUsage:m4.12xlarge", unblended_cost="0"),
        make_line(unblended_cost="200"),
        make_line(item_description="Sales tax", resource_id=None),
    ]
    untagged_delivery = make_delivery(1, "2024-01", header_names=[])
    data_dir = write_tables(
        tmp_path, billing_export=export, export_deliveries=[untagged_delivery]
    )
    custom_settings = {
        DEFAULT_PROJECT_SETTING: "shared",
        DESCRIPTIONS_SETTING: '{"VAT": "Sales tax"}',
        SIZE_SCALES_SETTING: '{"12xlarge": 192}',
    }
    with override_settings(spark, custom_settings):
        lines_df = (
            Ledger.for_allocation(Inputs(spark, data_dir).raw_bill()).amortize().lines
        )
    assert rows_of(lines_df, "line_id", "tag_project", "platform", "adjusted_cost") == [
        (1, "shared", "Linux", 192.0),
        (2, "shared", "Linux", 8.0),
        (3, "shared", "VAT", 1.0),
    ]


# Project tags per resource as (before repair, after repair), one string per month in file order. "." means untagged.
REPAIR_CASES = {
    "first tag wins": ([".ba.", "", ""], ["bbab", "", ""]),
    "chain over the year end": ([".", ".", "a"], ["a", "a", "a"]),
    "a gap stops the chain": ([".", "", "a"], [".", "", "a"]),
    "nothing passes forwards": (["a", ".", "."], ["a", ".", "."]),
    "the nearest month wins": ([".", "b", "a"], ["b", "b", "a"]),
    "overridden": ([".", ".a", "."], ["z", "aa", "z"]),
}


def make_repair_lines(stage_index: int) -> list[dict]:
    return [
        make_line(
            delivery_id,
            resource_id=resource_id,
            tag_project=None if tag == "." else tag,
        )
        for resource_id, stages in REPAIR_CASES.items()
        for delivery_id, tags in enumerate(stages[stage_index], start=1)
        for tag in tags
    ]


EXPECTED_REPAIRS = [
    (line_id, row["tag_project"])
    for line_id, row in enumerate(make_repair_lines(1), start=1)
]


@pytest.fixture
def repair_dir(spark, tmp_path):
    listing = [{"object_key": "exports/bill-2024-01.csv.zip"}]
    return write_tables(
        tmp_path / "data",
        billing_export=make_repair_lines(0),
        export_deliveries=[
            make_delivery(delivery_id, month)
            for delivery_id, month in enumerate(MONTHS, start=1)
        ],
        resource_overrides=[{"resource_id": "overridden", "project": "z"}],
        store_listing=listing,
    )


def test_tag_repair(spark, repair_dir):
    inputs = Inputs(spark, repair_dir)
    assert (
        rows_of(
            Ledger.of(inputs.raw_bill()).trace(inputs.overrides).lines,
            "line_id",
            "tag_project",
        )
        == EXPECTED_REPAIRS
    )


def test_backfills_tags_from_stored_month_without_rewriting_it(spark, repair_dir, root):
    plans.trace_projects(spark, repair_dir, root, MONTHS[2:])
    existing_files = list_data_files(root)
    plans.trace_projects(spark, repair_dir, root, MONTHS[:2])
    assert (
        rows_of(BillStore(spark, root).traced.read(), "line_id", "tag_project")
        == EXPECTED_REPAIRS
    )
    assert existing_files < list_data_files(root)


def test_corrupt_month_partition_raises(spark, repair_dir, root):
    partition_dir = Path(root, "traced", "source_month=2024-01")
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_text("made-up damage")
    with pytest.raises((PySparkException, Py4JJavaError)):
        plans.trace_projects(spark, repair_dir, root, MONTHS[:2])
