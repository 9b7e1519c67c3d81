"""Download cursors: per-city day from which the next backfill must fetch.

A stored cursor is text.  It counts only when it is exactly ``YYYY-MM-DD``
naming a real day; anything else, null included, means "no cursor".  Cities
are matched by exact text everywhere: case and white space matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import day_literal, day_text, parse_day


def cursor_days(stored: DataFrame) -> DataFrame:
    """Every stored cursor row as ``(city, raw, next_date, next_date_text, valid)``."""
    next_date = parse_day("next_date")
    return stored.select(
        "city",
        F.col("next_date").alias("raw"),
        next_date.alias("next_date"),
        day_text(next_date).alias("next_date_text"),
        next_date.isNotNull().alias("valid"),
    )


def load_cursors(stored: DataFrame) -> DataFrame:
    """Readable cursors only, typed: ``(city, next_date DATE)``.

    Unreadable rows are dropped, which means those cities have no cursor.
    Cities are kept as stored, unlisted ones included.
    """
    return (
        stored.select("city", parse_day("next_date").alias("next_date"))
        .where(F.col("next_date").isNotNull())
    )


def lookup_cursors(cities: DataFrame, stored: DataFrame) -> DataFrame:
    """Every listed city with its stored cursor text, parsed day and a flag.

    One row per ``cities`` row; cursor rows of unlisted cities are dropped by
    the left join.  Both sides hold one row per city, so the join shuffles
    each once on ``city`` (or broadcasts the smaller side when adaptive
    execution finds it small at run time).
    """
    cursors = stored.select("city", F.col("next_date").alias("raw_next_date"))
    joined = cities.select("city").join(cursors, "city", "left")
    next_date = parse_day("raw_next_date")
    return joined.select(
        "city",
        "raw_next_date",
        next_date.alias("next_date"),
        next_date.isNotNull().alias("has_cursor"),
    )


def audit_cursors(cities: DataFrame, stored: DataFrame, as_of: dt.date) -> DataFrame:
    """Stored cursors with at least one issue: invalid, unlisted, or ahead of the run date."""
    listed = cities.select("city", F.lit(True).alias("_listed"))
    next_date = parse_day("next_date")
    flagged = stored.select("city", "next_date").join(listed, "city", "left").select(
        "city",
        "next_date",
        next_date.isNull().alias("invalid"),
        F.col("_listed").isNull().alias("unlisted"),
        F.coalesce(next_date > day_literal(as_of), F.lit(False)).alias("ahead"),
    )
    return flagged.where(F.col("invalid") | F.col("unlisted") | F.col("ahead"))


def advance_cursors(replies: DataFrame, as_of: dt.date) -> DataFrame:
    """Cities whose cursor moves after a run: at least one successful fetch.

    The new cursor is the run date, not the last day fetched, so days that
    failed are not asked for again by the next run.  ``replies`` carries a
    boolean ``success`` per fetched (city, date).
    """
    return (
        replies.where(F.col("success"))
        .select("city")
        .distinct()
        .select("city", day_literal(as_of).alias("next_date"))
    )


def merge_cursors(stored: DataFrame, advanced: DataFrame) -> DataFrame:
    """The cursor table after a run: ``(city, next_date DATE)``.

    Advanced cities get their new day; every other stored cursor is kept,
    parsed, or null when it was unreadable.  ``advanced`` may name a city
    more than once (for instance one row per successful fetch): the union is
    reduced by one aggregation on ``city``, combined map-side, so the update
    costs a single shuffle.
    """
    old = stored.select(
        "city", parse_day("next_date").alias("_old"), F.lit(None).cast("date").alias("_new")
    )
    new = advanced.select("city", F.lit(None).cast("date").alias("_old"), F.col("next_date").alias("_new"))
    return old.unionByName(new).groupBy("city").agg(
        F.coalesce(F.max("_new"), F.max("_old")).alias("next_date")
    )
