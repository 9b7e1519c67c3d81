"""Dashboard requests answered for a whole table of requests at once.

A request names a city and an inclusive range ``[lo, hi]`` of zero-based
row positions in the city's date-ordered history (``serving.positioned``).

* The city: null or empty selects the smallest stored city name; any other
  text must match a stored city exactly, else the request has no data.
* The range: ``lo`` is raised to at least 0 and ``hi`` lowered to at most the
  last position ``max_index``; each bound is clamped on one side only, so
  ``lo > hi`` can remain, and then the request has no data.
* The extremes: highest ``max_temp_c``, lowest ``min_temp_c``, highest and
  lowest ``humidity`` and ``wind_kph`` over the slice.  NaN counts as missing
  and missing values are skipped.

Each requested city's history is one array in date order, one entry a day, so
its length is bounded by the calendar. A request's slice is a slice of that
array: no row of a slice is shuffled, and equal ranges are answered once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import text as TX
from obsflow.operators.serving import latest_per_key

# Statistic -> (stored column, how blocks combine, value form).  "number"
# treats NaN as missing and skips missing values; "text" compares the
# measure's text, where a missing value reads "nan"; "day" is the date itself.
NUMERIC_STATS = {
    "max_temp_c": ("max_temp_c", "max", "number"),
    "min_temp_c": ("min_temp_c", "min", "number"),
    "max_humidity": ("humidity", "max", "number"),
    "min_humidity": ("humidity", "min", "number"),
    "max_wind_kph": ("wind_kph", "max", "number"),
    "min_wind_kph": ("wind_kph", "min", "number"),
}

TEXT_STATS = {
    "max_temp_c_text": ("max_temp_c", "max", "text"),
    "min_temp_c_text": ("min_temp_c", "min", "text"),
    "max_humidity_text": ("humidity", "max", "text"),
    "min_humidity_text": ("humidity", "min", "text"),
    "max_wind_kph_text": ("wind_kph", "max", "text"),
    "min_wind_kph_text": ("wind_kph", "min", "text"),
}

SPAN_STATS = {
    "first_date": ("date", "min", "day"),
    "last_date": ("date", "max", "day"),
}


def _value(column: str, form: str) -> Column:
    if form == "number":
        return TX.clean(F.col(column))
    if form == "text":
        return TX.stringify(F.col(column))
    return F.col(column)


def resolve_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Requests with the city resolved and the range clamped.

    ``stored`` is any table of stored days with ``city`` and ``date`` (raw or
    positioned); each city's number of distinct days comes from one
    aggregation, so no window is needed here.  Columns: ``request_id``,
    ``requested_city``, ``city``, ``known``, ``max_index``, ``lo``, ``hi``
    (clamped, BIGINT), ``rows`` and ``has_data``.  The default city is a
    scalar subquery over the stored cities.
    """
    days = stored.groupBy("city").agg(F.count_distinct("date").alias("_days"))
    first_city = days.agg(F.min("city")).scalar()
    chosen = requests.select(
        "request_id",
        F.col("city").alias("requested_city"),
        F.coalesce(F.nullif(F.col("city"), F.lit("")), first_city).alias("city"),
        F.col("lo").cast("long").alias("_lo"),
        F.col("hi").cast("long").alias("_hi"),
    )
    joined = chosen.join(days, "city", "left")
    known = F.col("_days").isNotNull()
    max_index = F.coalesce(F.col("_days") - 1, F.lit(0)).cast("long")
    lo = F.when(known, F.greatest(F.lit(0).cast("long"), F.col("_lo")))
    hi = F.when(known, F.least(max_index, F.col("_hi")))
    resolved = joined.select(
        "request_id",
        "requested_city",
        "city",
        known.alias("known"),
        max_index.alias("max_index"),
        lo.alias("lo"),
        hi.alias("hi"),
    )
    has_data = F.coalesce(F.col("known") & (F.col("lo") <= F.col("hi")), F.lit(False))
    return resolved.withColumns(
        {
            "has_data": has_data,
            "rows": F.when(has_data, F.col("hi") - F.col("lo") + 1).otherwise(F.lit(0).cast("long")),
        }
    )


def city_histories(resolved: DataFrame, stored: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``(city, days)`` of every city that a request shows rows of.

    ``days`` holds a struct per stored day, in date order: the date and
    ``values``.  Repeated days are reduced to the greatest ``seq`` first.
    """
    shown = resolved.where("has_data").select("city").distinct()
    days = latest_per_key(stored.join(shown, "city", "left_semi").select("city", "date", "seq", *[v.alias(f"_{n}") for n, v in values.items()]))
    day = F.struct("date", *[F.col(f"_{n}").alias(n) for n in values])
    return days.groupBy("city").agg(F.sort_array(F.collect_list(day)).alias("days"))


def _slice(days: Column) -> Column:
    return F.slice(days, (F.col("lo") + 1).cast("int"), (F.col("hi") - F.col("lo") + 1).cast("int"))


def range_extremes(resolved: DataFrame, stored: DataFrame, stats: dict[str, tuple[str, str, str]]) -> DataFrame:
    """``resolved`` with the statistics over each clamped range; null for requests without data.

    Each distinct (city, lo, hi) is answered once, however many requests ask for it.
    """
    histories = city_histories(resolved, stored, {n: _value(column, form) for n, (column, _, form) in stats.items()})
    ranges = resolved.where("has_data").select("city", "lo", "hi").distinct()
    figures = [
        (F.array_max if how == "max" else F.array_min)(_slice(F.col(f"days.{n}"))).alias(n)
        for n, (_, how, _) in stats.items()
    ]
    answers = ranges.join(histories, "city").select("city", "lo", "hi", *figures)
    return resolved.join(answers, ["city", "lo", "hi"], "left").select(*resolved.columns, *stats)


def summary(answered: DataFrame) -> DataFrame:
    """One row per request of ``range_extremes``: range, span, numeric extremes, labels and chart titles."""
    data = F.col("has_data")

    def stats_text(a: str, b: str, ka: str, kb: str) -> Column:
        return F.when(data, F.concat(TX.label(ka, F.col(a)), TX.label(kb, F.col(b)))).otherwise(F.lit(TX.NO_DATA))

    return answered.select(
        "request_id",
        "city",
        "has_data",
        "max_index",
        "lo",
        "hi",
        "rows",
        "first_date",
        "last_date",
        *NUMERIC_STATS,
        stats_text("max_temp_c", "min_temp_c", "max_temp", "min_temp").alias("temperature_stats"),
        stats_text("max_humidity", "min_humidity", "max_humidity", "min_humidity").alias("humidity_stats"),
        stats_text("max_wind_kph", "min_wind_kph", "max_wind", "min_wind").alias("wind_stats"),
        F.when(data, TX.title("temperature", F.col("city"))).alias("temperature_title"),
        F.when(data, TX.title("humidity", F.col("city"))).alias("humidity_title"),
        F.when(data, TX.title("wind", F.col("city"))).alias("wind_title"),
    )


def slices(resolved: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """The rows each request shows: ``(request_id, city, position, date, <columns>)``."""
    histories = city_histories(resolved, stored, {c: F.col(c) for c in columns})
    shown = resolved.where("has_data").join(histories, "city")
    rows = shown.select("request_id", "city", "lo", F.posexplode(_slice(F.col("days"))).alias("_at", "_day"))
    return rows.select("request_id", "city", (F.col("lo") + F.col("_at")).alias("position"), "_day.*")


def city_options(positioned: DataFrame) -> DataFrame:
    """The city selector's options: ``(label, value)``, both the city name."""
    cities = positioned.select("city").distinct()
    return cities.select(F.col("city").alias("label"), F.col("city").alias("value"))
