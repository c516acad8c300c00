"""Tests for stored tables, CSV I/O and temporary storage."""

import csv
import shutil
from datetime import datetime
from decimal import Decimal
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costloom.files import SHARED_DIR_CONFIG_KEY, materialize
from costloom.sources.csv_files import bill_csv_table, read_bill_files, read_lookup_csv
from costloom.sources.stored import StoredTable
from tests.support import list_data_files, get_executed_plan, rows_of, override_settings

ROWS = [
    ("a", 1, "2024-01"),
    ("b", None, "2024-02"),
    ("c", 3, "2024-02"),
    ("d", 4, "2024-03"),
]


@pytest.fixture
def table(spark, root):
    table = StoredTable(
        spark,
        root,
        StructType.fromDDL("key string, value int, month string"),
        ["month"],
    )
    table.replace(table.rows_of(ROWS))
    return table


def test_missing_table_reads_as_empty(spark, root):
    assert (
        rows_of(StoredTable(spark, root, StructType.fromDDL("key string")).read()) == []
    )


def test_listed_partitions_are_overwritten_even_without_new_rows(table):
    unaffected_files = list_data_files(f"{table.path}/month=2024-03")
    table.replace_partitions(
        table.rows_of([("e", 5, "2024-01")]), ["2024-01", "2024-02", "2030-01"]
    )
    assert rows_of(table.read()) == [ROWS[3], ("e", 5, "2024-01")]
    assert unaffected_files <= list_data_files(table.path)


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "value", F.raise_error("made-up failure").cast("int")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        table.replace_partitions(failing_df, ["2024-01", "2024-02"])
    assert rows_of(table.read()) == ROWS


def test_delete_keeps_rows_where_predicate_is_null(table):
    unaffected_files = list_data_files(f"{table.path}/month=2024-01")
    assert table.delete_where("value > 2") == ["2024-02", "2024-03"]
    assert table.delete_where(F.col("value") > 2) == []
    assert rows_of(table.read()) == ROWS[:2]
    assert unaffected_files <= list_data_files(table.path)


@pytest.mark.parametrize("fatal_write", range(5))
def test_delete_interrupted_at_any_write_completes_on_retry(
    table, monkeypatch, fatal_write
):
    original_save = StoredTable._save
    write_counter = count()

    def save_or_fail(target, *args, **kwargs):
        if next(write_counter) < fatal_write:
            return original_save(target, *args, **kwargs)
        if target.path == table.path:
            # Simulate a crash mid-swap: the old partition is removed before the new one is moved in.
            shutil.rmtree(f"{table.path}/month=2024-02")
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "_save", save_or_fail)
        table.delete_where("value > 2")
    assert rows_of(table.read()) == (ROWS if fatal_write < 2 else ROWS[:2])
    table.delete_where("value > 2")
    assert (
        rows_of(table.spark.read.schema(table.schema).parquet(table.path)) == ROWS[:2]
    )


def test_interrupted_delete_does_not_revert_later_write(table):
    def interrupt(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.delete_where("value > 2", then=interrupt)
    table.replace_partitions(table.rows_of([("e", 0, "2024-02")]))
    assert table.delete_where("value > 2") == []
    assert rows_of(table.read()) == [ROWS[0], ("e", 0, "2024-02")]


def test_merge_completes_interrupted_delete_before_reading(table):
    def interrupt(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.delete_where("value > 2", then=interrupt)
    table.merge(table.rows_of([("e", 0, "2024-02")]), ["key"])
    assert rows_of(table.read()) == [*ROWS[:2], ("e", 0, "2024-02")]


def test_merge_is_idempotent(table):
    changes_df = table.rows_of(
        [(None, 7, "2024-02"), ("b", 2, "2024-02"), ("d", 0, "2024-03")]
    )
    for _ in range(2):
        table.merge(changes_df, ["key"], is_delete=F.col("value") == 0)
    assert rows_of(table.read(), "key", "value") == [
        (None, 7),
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_delete_predicate_is_pushed_down(table, monkeypatch):
    plans = []
    monkeypatch.setattr(
        StoredTable, "partitions_of", lambda _, df: plans.append(get_executed_plan(df))
    )
    table.delete_where("value > 2")
    assert "PushedFilters: [IsNotNull(value), GreaterThan(value,2)]" in plans[0]


def test_batch_retry_restores_partition_lost_during_swap(table):
    changes_df = table.rows_of([("b", 2, "2024-02")])
    table.merge(changes_df, ["key"], batch_id=5)
    shutil.rmtree(f"{table.path}/month=2024-02")
    table.merge(changes_df, ["key"], batch_id=5)
    table.merge(table.rows_of([("a", 0, "2024-01")]), ["key"], batch_id=6)
    assert rows_of(table.read(), "key", "value") == [
        ("a", 0),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]


@pytest.mark.parametrize("quote_all", [True, False])
def test_csv_round_trip_preserves_values(spark, root, quote_all):
    texts = [
        "0012",
        ' a,"b" ',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
        "\t",
        "#x",
        "NULL",
        "果园🌲",
        None,
    ]
    texts += ['\x00"\x00', "x" * 50_000]
    timestamp = datetime(2024, 3, 10, 2, 0, 0, 125)
    amount = Decimal("-0.0000000001")
    rows = [
        (text, n, timestamp, amount * n, 0.1 + 0.2, "2024-03")
        for n, text in enumerate(texts)
    ]
    columns = [
        "item_description",
        "line_id",
        "usage_start",
        "unblended_cost",
        "total_cost",
    ]
    csv_table = bill_csv_table(spark, root, columns, ["source_month"], quote_all)
    csv_table.replace(spark.createDataFrame(rows, csv_table.schema).coalesce(1))
    assert sorted(csv_table.read().collect(), key=lambda row: row.line_id) == rows

    with list_data_files(root).pop().open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == [
        "ItemDescription",
        "line_id",
        "UsageStartDate",
        "UnBlendedCost",
        "TotalCost",
    ]
    assert [record[0] or None for record in records] == texts
    assert records[0][2:4] == ["2024-03-10 02:00:00.000125", "0.0000000000"]


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "bill.csv").write_text("RecordId,InvoiceID\n1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        bill_csv_table(
            spark, str(tmp_path), ["invoice_id", "record_id"]
        ).read().collect()


def test_lookup_csv_preserves_whitespace_and_row_order(spark, tmp_path):
    path = tmp_path / "overrides.csv"
    path.write_bytes(
        '\ufeffResourceId,Project\r\n007, b \r\ni-a,"x,""y"""\r\n007,\r\n'.encode()
    )
    actual = rows_of(
        read_lookup_csv(spark, str(path)), "entry_no", "resource_id", "project"
    )
    assert actual == [(1, "007", " b "), (2, "i-a", 'x,"y"'), (3, "007", None)]


def test_monthly_file_columns_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "calc-2024-01.csv").write_text("LinkedAccountId,TotalCost\n0012,1.5\n")
    (tmp_path / "calc-2024-02.csv").write_text(
        "TotalCost,user:Project,LinkedAccountId\n2,alpha,0013\n"
    )
    paths = sorted(map(str, tmp_path.iterdir()))
    assert rows_of(
        read_bill_files(
            spark, paths, ["linked_account_id", "total_cost", "tag_project"]
        )
    ) == [
        (0, 1, "0012", 1.5, None),
        (1, 1, "0013", 2.0, "alpha"),
    ]


def test_materialize_writes_to_shared_directory(spark, tmp_path):
    with override_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_settings(spark, {SHARED_DIR_CONFIG_KEY: str(tmp_path)}):
            assert rows_of(materialize(spark.range(2))) == [(0,), (1,)]
    assert list_data_files(tmp_path)
