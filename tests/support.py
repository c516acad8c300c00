"""Helpers for building small input tables and comparing results. All rows built by tests are synthetic."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costloom.functions.usage import EC2_PRODUCT
from costloom.layout import EXPORT_HEADERS
from costloom.sources.schemas import INPUT_TABLES


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to `folder` as Parquet. Omitted tables are empty, and missing fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_TABLES.items():
        numbered_rows = [
            {"line_id": n, "entry_no": n, **row}
            for n, row in enumerate(tables.get(name, []), start=1)
        ]
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_delivery(delivery_id: int, month: str, **fields) -> dict:
    """Build a delivery record. By default, deliveries are created and arrive in ID order."""
    created_at = datetime(2025, 1, 1) + timedelta(days=delivery_id)
    return {
        "delivery_id": delivery_id,
        "object_key": f"exports/bill-{month}.csv.zip",
        "billing_period": date.fromisoformat(f"{month}-01"),
        "created_at": created_at,
        "arrived_at": created_at,
        "header_names": list(EXPORT_HEADERS.values()),
        **fields,
    }


def make_line(delivery_id: int = 1, **fields) -> dict:
    """Build a line item. Defaults to one invoiced Linux instance hour with a cost of 1."""
    return {
        "delivery_id": delivery_id,
        "invoice_id": "100",
        "payer_account_id": "0001",
        "linked_account_id": "0012",
        "record_type": "LineItem",
        "product_name": EC2_PRODUCT,
        "usage_type": "BoxUsage:m4.large",
        "item_description": "Linux hour",
        "usage_start": "2024-01-20 05:00:00",
        "usage_quantity": "1",
        "unblended_cost": "1",
        "resource_id": "i-a",
        "tag_project": "alpha",
        **fields,
    }


@contextmanager
def override_settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return _sort_rows(df.select(*columns or "*").collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(path: str | Path) -> set[Path]:
    return set(Path(path).rglob("part-*"))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order: doubles within a tolerance of 1e-9, other values exactly."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: list) -> list[tuple]:
    """Sort by non-double columns first, so that floating-point error cannot change the order."""
    is_double = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_double)), key=is_double.__getitem__)
    return sorted(
        map(tuple, rows),
        key=lambda row: [(row[i] is not None, row[i]) for i in column_order],
    )
