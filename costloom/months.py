"""Select the months to process. Months are `yyyy-MM` strings, and the current month is always passed in."""

import re

from costloom.functions.times import MONTH_PATTERN

# The provider issued no bills before this month.
EARLIEST_MONTH = "2006-01"

SCOPES = ("all", "latest", "last", "month", "range", "lookback")


def add_months(month: str, count: int) -> str:
    year, month_index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + count, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Return the months from `first` to `last` inclusive, or [] if the range is reversed, invalid or too early."""
    if (
        not (re.fullmatch(MONTH_PATTERN, first) and re.fullmatch(MONTH_PATTERN, last))
        or first < EARLIEST_MONTH
    ):
        return []
    month_diff = (int(last[:4]) - int(first[:4])) * 12 + int(last[5:]) - int(first[5:])
    return [add_months(first, offset) for offset in range(month_diff + 1)]


def months_in_scope(
    scope: str,
    as_of: str,
    start: str | None = None,
    end: str | None = None,
    lookback: int = 0,
) -> list[str]:
    """Return the months that `scope` selects when the current month is `as_of`.

    `all` runs from `start` to `as_of`; `latest` is `as_of` and `last` the month before; `month` and
    `range` run from `start` to `end`, which defaults to `start`; `lookback` is `as_of` and that many
    months before it.
    """
    if scope == "all":
        return month_range(start or EARLIEST_MONTH, as_of)
    if scope == "latest":
        return month_range(as_of, as_of)
    if scope == "last":
        return month_range(add_months(as_of, -1), as_of)[:1]
    if scope == "lookback":
        return month_range(add_months(as_of, -lookback), as_of)
    if scope not in SCOPES:
        raise ValueError(f"Unknown scope {scope!r}; choose from {', '.join(SCOPES)}")
    if start is None:
        raise ValueError(f"Scope {scope!r} needs a start month")
    return month_range(start, end or start)
