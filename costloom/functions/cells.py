"""Parse the string fields of a billing export. Malformed values become null instead of failing the job."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from costloom.layout import AMOUNT_TYPE, CHARGE_TYPES, TOTAL_TYPE

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Placeholder values that spreadsheets and scripts write for a missing project.
NULL_MARKERS = ("", "nan", "NaN", "NA", "N/A", "NULL")

# Spark's casts accept padding, date-only strings and more, so validate the format before casting.
_AMOUNT_PATTERN = r"^[+-]?\d++(\.\d++)?([eE][+-]?0*\d{1,3})?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"

# Amounts that equal or underflow to zero but whose exponent is out of range for the cast.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"^[+-]?(0++(\.0++)?[eE][+-]?\d++|\d++(\.\d++)?[eE]-0*+\d{4,})\z"
)


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def parse_amount(text: Column) -> Column:
    """Parse a number in decimal or scientific notation, rounding half up to ten decimal places."""
    return F.coalesce(
        F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(AMOUNT_TYPE)),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, with up to six fractional digits, as a `timestamp_ntz`."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def normalize_nulls(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def clean_project(text: Column) -> Column:
    """Trim ASCII whitespace from a project tag, returning null if the result is empty or a null marker."""
    return normalize_nulls(F.btrim(text, F.lit(ASCII_WHITESPACE)))


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first `delimiter`, or null if it is not found."""
    position = F.instr(text, delimiter)
    return F.when(position > 0, F.substr(text, position + len(delimiter)))


def first_match(branches: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The result is null if no condition matches."""
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))


def map_lookup(key: Column, mapping: Mapping, value_type: str = "string") -> Column:
    """Look up `key` in a small Python mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None).cast(value_type)
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key).cast(value_type)


def is_charge() -> Column:
    """Check whether an export record is a charge rather than a provider-reported total."""
    return F.col("record_type").isin(*CHARGE_TYPES)


def has_record_id() -> Column:
    """Check whether a line item has a valid record id. The provider writes an empty value or 0 for missing ids."""
    return ~F.coalesce("record_id", F.lit("")).isin("", "0")


def is_estimated() -> Column:
    """Check whether a line item has not been invoiced yet."""
    return F.col("invoice_id").eqNullSafe("Estimated")


def sum_or_zero(amount: Column | str, data_type: DataType | str = TOTAL_TYPE) -> Column:
    """Sum `amount`, returning 0 if the group has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(data_type)


def count_and_cost_aggs() -> list[Column]:
    """Return the `line_count` and `unblended_cost` aggregations for billing line items."""
    return [
        F.count("*").alias("line_count"),
        sum_or_zero("unblended_cost").alias("unblended_cost"),
    ]


def merged_count_and_cost_aggs() -> list[Column]:
    """Return aggregations that roll up `line_count` and `unblended_cost` from pre-aggregated rows."""
    return [
        F.sum("line_count").alias("line_count"),
        sum_or_zero("unblended_cost").alias("unblended_cost"),
    ]


def allocated_cost_aggs() -> list[Column]:
    """Return the `adjusted_cost` and `total_cost` aggregations for line items after cost allocation."""
    return [
        sum_or_zero(cost_col, "double").alias(cost_col)
        for cost_col in ("adjusted_cost", "total_cost")
    ]
