"""Months and quarters as consecutive integer indexes, so "twelve months earlier" is ``n - 12``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.functions.text import as_column

MONTHS_PER_YEAR = 12
QUARTERS_PER_YEAR = 4

_MONTH = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
_QUARTER_START = r"[0-9]{4}-(?:01|04|07|10)-01"


def is_quarter_start(text: Column | str) -> Column:
    """Check whether text is a quarter start date in strict ``YYYY-MM-DD`` format."""
    return as_column(text).rlike(rf"\A{_QUARTER_START}\z")


def is_fourth_quarter(text: Column | str) -> Column:
    """Check whether text is the start date of Q4, whose closing balances cover the full year."""
    text = as_column(text)
    # Unlike a regex, endswith is pushed down to the Parquet reader, which skips other quarters.
    return text.endswith("-10-01") & is_quarter_start(text)


def year_text(period: Column | str) -> Column:
    """Extract the year from a month or quarter start date as a string."""
    return F.substring(period, 1, 4)


def _months_since_year_zero(period: Column | str) -> Column:
    return (
        year_text(period).try_cast("int") * 12
        + F.substring(period, 6, 2).try_cast("int")
        - 1
    )


def month_argument(month: str) -> int:
    """Parse a ``YYYY-MM`` argument into a month index; raise ``ValueError`` if invalid."""
    if not re.fullmatch(_MONTH, month):
        raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
    return int(month[:4]) * 12 + int(month[5:]) - 1


def quarter_argument(quarter_start: str) -> int:
    """Parse a quarter start date argument into a quarter index; raise ``ValueError`` if invalid."""
    if not re.fullmatch(_QUARTER_START, quarter_start):
        raise ValueError(
            f"expected a quarter's first day as YYYY-MM-DD, got {quarter_start!r}"
        )
    return month_argument(quarter_start[:7]) // 3


def month_number(text: Column | str) -> Column:
    """Parse a strict ``YYYY-MM`` string into a month index; return null if invalid."""
    return F.when(
        as_column(text).rlike(rf"\A{_MONTH}\z"), _months_since_year_zero(text)
    )


def month_of_date(date: Column | str) -> Column:
    """Return the month index of a date."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month(index: Column | str) -> Column:
    """Format a month index as ``YYYY-MM``."""
    index = as_column(index)
    year = F.floor(index / 12).cast("string")
    month = (index % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def quarter_of_month(month_index: Column | str) -> Column:
    """Convert a month index to a quarter index."""
    return F.floor(as_column(month_index) / 3).cast("int")


def quarter_number(quarter_start: Column | str) -> Column:
    """Convert text validated by :func:`is_quarter_start` to a quarter index."""
    return quarter_of_month(_months_since_year_zero(quarter_start))


def try_parse_quarter(text: Column | str) -> Column:
    """Parse a quarter start date into a quarter index; return null if invalid."""
    return F.when(is_quarter_start(text), quarter_number(text))


def format_quarter(index: Column | str) -> Column:
    """Format a quarter index as its start date, ``YYYY-MM-DD``."""
    return F.concat(format_month(as_column(index) * 3), F.lit("-01"))


def days_after_quarter(timestamp: Column | str, quarter_start: Column | str) -> Column:
    """Count the calendar days from the start of the next quarter to a date or timestamp."""
    next_quarter_start = F.add_months(as_column(quarter_start).try_cast("date"), 3)
    return F.datediff(as_column(timestamp).cast("date"), next_quarter_start)
