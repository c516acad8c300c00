"""Data quality checks for export lines that would break or distort the calculation."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.cells import (
    blank_to_null,
    is_charge,
    parse_amount,
    parse_timestamp,
)
from costloom.layout import AMOUNT_COLUMNS, LINE_ITEM, RECORD_TYPES, TIMESTAMP_COLUMNS
from costloom.operators.lookup import Lookup


def _is_blank(column: str) -> Column:
    return blank_to_null(column).isNull()


def _any_unparseable(
    columns: Sequence[str], parse: Callable[[Column], Column]
) -> Column:
    return reduce(
        operator.or_,
        [~_is_blank(column) & parse(F.col(column)).isNull() for column in columns],
    )


def find_invalid_lines(export: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the export lines that fail any check, unchanged, with the failed check names in `problems`."""
    is_line_item = F.col("record_type") == LINE_ITEM
    start = F.col("usage_start")
    end = F.col("usage_end")
    checks = {
        "unknown_delivery": F.isnull("is_delivered"),
        "unknown_record_type": ~F.coalesce("record_type", F.lit("")).isin(
            *RECORD_TYPES
        ),
        "bad_amount": is_charge() & _any_unparseable(AMOUNT_COLUMNS, parse_amount),
        "bad_time": is_charge() & _any_unparseable(TIMESTAMP_COLUMNS, parse_timestamp),
        "missing_cost": is_charge() & _is_blank("unblended_cost"),
        "missing_start": is_line_item & _is_blank("usage_start"),
        "missing_account": is_line_item & _is_blank("linked_account_id"),
        # Valid timestamps sort lexicographically, so comparing the strings first avoids parsing nearly all of them.
        "reversed_period": is_line_item
        & (end < start)
        & (parse_timestamp(end) < parse_timestamp(start)),
    }
    delivery_lookup = Lookup(
        deliveries.select("delivery_id", F.lit(True).alias("is_delivered")),
        ["delivery_id"],
    )
    invalid_lines = delivery_lookup.attach(export).where(
        reduce(operator.or_, checks.values())
    )
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return invalid_lines.select(*export.columns, failed_checks.alias("problems"))
