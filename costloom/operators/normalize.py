"""Normalize string-typed export records into typed bill lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.cells import (
    blank_to_null,
    clean_project,
    is_charge,
    parse_amount,
    parse_timestamp,
    map_lookup,
)
from costloom.functions.times import to_month
from costloom.layout import (
    AMOUNT_COLUMNS,
    EXPORT_COLUMNS,
    EXPORT_HEADERS,
    RAW_COLUMNS,
    ROUNDING,
    TIMESTAMP_COLUMNS,
)
from costloom.operators.lookup import Lookup
from costloom.session import cache_expressions
from costloom.settings import default_project


class Delivery(NamedTuple):
    """One delivered version of a month's export."""

    delivery_id: int
    source_month: str
    has_project_column: bool


def add_delivery_metadata(deliveries: DataFrame) -> DataFrame:
    """Add `source_month` and `has_project_column` to the delivery records."""
    has_project = F.array_contains(
        "header_names", EXPORT_HEADERS["tag_project"]
    ).eqNullSafe(True)
    return deliveries.withColumns(
        {
            "source_month": to_month(F.col("billing_period")),
            "has_project_column": has_project,
        }
    )


def current_deliveries(deliveries: DataFrame) -> list[Delivery]:
    """Return the most recently created delivery for each month, oldest month first.

    There is only one per calendar month, so they are collected to the driver. As literals, their IDs can be
    pushed down to the export scan, which then skips superseded deliveries without reading them.
    """
    latest_delivery = F.max_by(
        F.struct(*Delivery._fields), F.struct("created_at", "delivery_id")
    )
    rows = (
        deliveries.groupBy("source_month")
        .agg(latest_delivery.alias("newest"))
        .collect()
    )
    return [Delivery(*row.newest) for row in sorted(rows)]


def align_columns(records: DataFrame) -> DataFrame:
    """Add any export columns missing from `records` as null string columns."""
    missing = set(EXPORT_COLUMNS) - set(records.columns)
    return (
        records.withColumns(
            {name: F.lit(None).cast("string") for name in sorted(missing)}
        )
        if missing
        else records
    )


def project_or_default(project: Column, default: str) -> Column:
    """Return `project` if the record's source file had a project column, otherwise `default`."""
    return F.when(F.col("has_project_column"), project).otherwise(default)


@cache_expressions
def _typed_cells(default: str) -> dict[str, Column]:
    return {
        **{name: blank_to_null(name) for name in RAW_COLUMNS},
        **{name: parse_amount(F.col(name)) for name in AMOUNT_COLUMNS},
        **{name: parse_timestamp(F.col(name)) for name in TIMESTAMP_COLUMNS},
        "tag_project": project_or_default(clean_project(F.col("tag_project")), default),
        "is_rounding": F.col("record_type") == ROUNDING,
    }


def normalize(records: DataFrame) -> DataFrame:
    """Filter to charge records, parse their amounts and timestamps, and clean their project tags.

    Records whose `has_project_column` is false all get the default project. A blank value in an existing
    project column is left null for tag repair to fill. Supports streaming DataFrames.
    """
    default = default_project(records.sparkSession)
    charges = align_columns(records).where(is_charge())
    return charges.withColumns(_typed_cells(default)).drop(
        "record_type", "has_project_column"
    )


def build_raw_bill(export: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Build the raw bill for the given deliveries without a join or shuffle. Supports streaming DataFrames."""
    delivery_id = F.col("delivery_id")
    month_by_id = {
        delivery.delivery_id: delivery.source_month for delivery in deliveries
    }
    ids_with_project = [
        delivery.delivery_id for delivery in deliveries if delivery.has_project_column
    ]
    records = export.where(delivery_id.isin(list(month_by_id))).withColumns(
        {
            "source_month": map_lookup(delivery_id, month_by_id),
            "has_project_column": delivery_id.isin(ids_with_project),
        }
    )
    return normalize(records)


def build_all_raw_bills(export: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build raw bills for all deliveries, including superseded ones. Sum per delivery to avoid double counting."""
    delivery_lookup = Lookup(deliveries.select(*Delivery._fields), ["delivery_id"])
    return normalize(delivery_lookup.attach(export).where(F.isnotnull("source_month")))
