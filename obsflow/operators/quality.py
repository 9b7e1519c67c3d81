"""Data-quality checks on stored observations and on the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.text import clean

# Two values each rounded to 0.1 can disagree by up to 0.05 * 1.8 + 0.05 =
# 0.14 after a °C -> °F conversion (0.13 for mph -> kph), so anything beyond
# 0.15 is a real disagreement.  Inches are rounded to 0.01.
TEMPERATURE_TOLERANCE = 0.15
WIND_TOLERANCE = 0.15
PRECIPITATION_TOLERANCE = 0.01

KPH_PER_MPH = 1.609344
MM_PER_INCH = 25.4


def _disagrees(expected: Column, actual: Column, tolerance: float) -> Column:
    """True when both values are known and differ beyond ``tolerance``."""
    return F.coalesce(F.abs(clean(actual) - expected) > tolerance, F.lit(False))


def unit_mismatches(stored: DataFrame) -> DataFrame:
    """Rows whose paired unit columns disagree beyond rounding, with one flag per pair."""
    def fahrenheit(c: str) -> Column:
        return clean(F.col(c)) * 1.8 + 32.0

    flags = {
        "max_temp": _disagrees(fahrenheit("max_temp_c"), F.col("max_temp_f"), TEMPERATURE_TOLERANCE),
        "min_temp": _disagrees(fahrenheit("min_temp_c"), F.col("min_temp_f"), TEMPERATURE_TOLERANCE),
        "avg_temp": _disagrees(fahrenheit("avg_temp_c"), F.col("avg_temp_f"), TEMPERATURE_TOLERANCE),
        "wind": _disagrees(clean(F.col("wind_mph")) * KPH_PER_MPH, F.col("wind_kph"), WIND_TOLERANCE),
        "precipitation": _disagrees(
            clean(F.col("precipitation_mm")) / MM_PER_INCH, F.col("precipitation_in"), PRECIPITATION_TOLERANCE
        ),
    }
    checked = stored.select("city", "date", "seq", *[v.alias(k) for k, v in flags.items()])
    any_flag = F.col("max_temp")
    for name in list(flags)[1:]:
        any_flag = any_flag | F.col(name)
    return checked.where(any_flag)


def coverage(stored: DataFrame) -> DataFrame:
    """Per city: stored days, first and last day, and the days missing in between."""
    per_city = stored.groupBy("city").agg(
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return per_city.select(
        "city",
        "days",
        "first_date",
        "last_date",
        span.cast("long").alias("span_days"),
        (span - F.col("days")).cast("long").alias("missing_days"),
    )


def arrival_day(timestamp: Column) -> Column:
    """The UTC day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def lateness(records: DataFrame, lookback: int) -> DataFrame:
    """Per city, how late accepted messages arrive relative to the day they describe.

    ``records`` carries ``city``, ``date`` and the broker ``timestamp``.  A
    message is late when it arrives more than ``lookback`` days after its day
    (older than any backfill window) and early when it arrives before its day.
    """
    delay = F.datediff(arrival_day(F.col("timestamp")), F.col("date"))
    timed = records.select("city", delay.alias("delay"))
    return timed.groupBy("city").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > lookback).alias("late_messages"),
        F.count_if(F.col("delay") < 0).alias("early_messages"),
        F.max("delay").alias("max_days_late"),
    )
