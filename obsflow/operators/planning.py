"""Planning a backfill run: which (city, day) pairs to fetch.

A run on ``as_of`` looks back ``lookback`` days, from the day before the run
date backwards; the run date itself is never fetched.  A city's readable
cursor removes every day before it; the cursor day itself is still fetched.

The lookback days are generated per city with ``explode`` after the city-level
join, so the only shuffle is the join of two city-sized tables; the 25-fold
expansion happens afterwards, inside one stage, without any cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import day_literal, lookback_offsets
from obsflow.functions.urls import history_url
from obsflow.operators.cursors import load_cursors


def expand_days(cities: DataFrame, as_of: dt.date, lookback: int) -> DataFrame:
    days_back = F.explode(lookback_offsets(lookback)).alias("days_back")
    return cities.select("*", days_back).withColumn(
        "date", F.date_sub(day_literal(as_of), F.col("days_back"))
    )


def city_day_grid(cities: DataFrame, as_of: dt.date, lookback: int) -> DataFrame:
    """Every listed city with every lookback day: ``(city, date, days_back)``."""
    grid = expand_days(cities.select("city"), as_of, lookback)
    return grid.select("city", "date", F.col("days_back").cast("int"))


def _with_cursor(cities: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed cities with their readable cursor day (null if none)."""
    return cities.select("city").join(load_cursors(stored), "city", "left")


def fetch_plan(cities: DataFrame, stored: DataFrame, as_of: dt.date, lookback: int) -> DataFrame:
    """Days the run must fetch: ``(city, date, days_back)``.

    A day is due when the city has no readable cursor or the day is on or
    after it.  A cursor on or after the run date leaves nothing due.
    """
    grid = expand_days(_with_cursor(cities, stored), as_of, lookback)
    due = F.col("next_date").isNull() | (F.col("date") >= F.col("next_date"))
    return grid.where(due).select("city", "date", F.col("days_back").cast("int"))


def covered_days(cities: DataFrame, stored: DataFrame, as_of: dt.date, lookback: int) -> DataFrame:
    """Lookback days a cursor excludes: ``(city, date, days_back, next_date)``.

    The complement of ``fetch_plan`` within ``city_day_grid``.
    """
    grid = expand_days(_with_cursor(cities, stored), as_of, lookback)
    return grid.where(F.col("date") < F.col("next_date")).select(
        "city", "date", F.col("days_back").cast("int"), "next_date"
    )


def plan_order(plan: DataFrame) -> DataFrame:
    """Rank each city's due days newest first: adds ``fetch_rank``.

    Due days of a city are always the unbroken run ``days_back`` = 1..k (a
    cursor only cuts off the oldest days), so the newest-first rank equals
    ``days_back`` and no window sort or shuffle is needed.
    """
    return plan.withColumn("fetch_rank", F.col("days_back").cast("int"))


def request_urls(plan: DataFrame, base: str) -> DataFrame:
    """Request address of every planned (city, date), without any access key."""
    return plan.select("city", "date", history_url(base, "city", "date").alias("url"))
