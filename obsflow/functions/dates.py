"""Day arithmetic and day text, as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def parse_day(text) -> Column:
    """The day named by ``YYYY-MM-DD`` text, else null.

    Only exactly ten characters of that shape naming a real calendar day count:
    a leading space, a time suffix, slashes or 2024-02-30 give null.
    """
    c = as_column(text)
    return F.when(
        (F.length(c) == 10) & c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(c, DAY_FORMAT),
    )


def day_text(day) -> Column:
    """A day as ``YYYY-MM-DD`` text; null stays null."""
    return F.date_format(as_column(day), DAY_FORMAT)


def day_literal(day: dt.date | str) -> Column:
    """A run date as a DATE literal."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def lookback_offsets(lookback: int) -> Column:
    """The array 1..lookback: how many days before the run date each candidate lies."""
    if lookback < 1:
        return F.array().cast("array<int>")
    return F.sequence(F.lit(1), F.lit(lookback))
