"""Tests that publishing replaces estimates with invoices without data loss, duplicates or unnecessary rewrites."""

import shutil
from pathlib import Path

import pytest
from costloom.plans import history
from costloom.plans.catalog import mark_best
from tests.support import make_delivery, rows_of

# Delivery ID -> (month, invoice ID of each line). The last delivery is a new estimate for already invoiced October.
BILLS = {
    1: ("2023-10", ["1"]),
    2: ("2023-11", ["Estimated"]),
    3: ("2023-11", ["Estimated", "2"]),
    4: ("2023-11", ["2", "2", "2"]),
    5: ("2023-12", ["Estimated", None]),
    6: ("2023-12", ["3"]),
    7: ("2023-10", ["Estimated"]),
}


def get_row_delivery_ids(table):
    """Return the delivery ID of each row in the table."""
    return [delivery_id for (delivery_id,) in rows_of(table.read(), "delivery_id")]


def test_mark_best_prefers_final_then_latest_filing_from_best_feed_version(spark):
    entries = [
        ("A", "export", "estimated", 2, 3, True),
        ("A", "archive", "final", 0, 1, False),
        ("A", "outside", "final", 0, 2, False),
        ("dropped from delivery 2", "export", "estimated", 1, 1, False),
        (None, "archive", "estimated", 0, 1, False),
    ]
    columns = [
        "payer_account_id",
        "feed",
        "status",
        "delivery_id",
        "filing_no",
        "is_retired",
    ]
    catalog_df = spark.createDataFrame(entries, columns).selectExpr(
        "*", "'2024-01' AS source_month", "1 AS created_at"
    )
    assert rows_of(mark_best(catalog_df).where("is_best"), *columns[:2]) == [
        (None, "archive"),
        ("A", "outside"),
    ]
