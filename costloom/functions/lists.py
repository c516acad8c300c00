"""Column expressions for nested arrays in the fleet listings. Null arrays and elements are skipped."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(array_col: Column | str) -> Column:
    return F.try_element_at(
        F.filter(array_col, lambda item: item.isNotNull()), F.lit(1)
    )


def last_non_null(array_col: Column | str) -> Column:
    return F.try_element_at(
        F.filter(array_col, lambda item: item.isNotNull()), F.lit(-1)
    )


def count_non_null(array_col: Column | str) -> Column:
    return F.coalesce(F.array_size(F.array_compact(array_col)), F.lit(0))


def get_tag_value(tags: Column | str, key: str) -> Column:
    """Return the value of the last tag whose key exactly matches `key`."""
    return last_non_null(F.filter(tags, lambda tag: tag["tag_key"] == key))["tag_value"]
