"""The serving table: one observation per (city, date), last write wins.

``latest_per_key`` is the upsert rule of the keyed table written as an
aggregation: among all records of a key the one that arrived last survives,
whole.  The aggregation combines map-side first, so a
city that sends many messages per day is reduced before the shuffle.

``positioned`` numbers each city's stored days in date order (position 0 is
the oldest), which is what dashboard row ranges refer to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow import schema


def key_guard(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into those the keyed table accepts and the rejects.

    The key needs a non-empty city and a date; everything else, all-null
    records included, is rejected.
    """
    ok = F.coalesce((F.col("city") != "") & F.col("date").isNotNull(), F.lit(False))
    return records.where(ok), records.where(~ok)


def latest_per_key(records: DataFrame, keys: tuple[str, ...] = ("city", "date"), order: Sequence[str] = ("seq",)) -> DataFrame:
    """One record per key: the one greatest in the ``order`` columns, compared in turn; columns as in ``records``."""
    rest = [c for c in records.columns if c not in keys]
    latest = records.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def positioned(serving: DataFrame) -> DataFrame:
    """Each city's stored days numbered from 0 in date order: adds ``position`` (BIGINT).

    Repeated (city, date) rows are first reduced to the greatest ``seq`` by
    ``latest_per_key``, which combines copies map-side; the window that
    numbers the days then sees at most one row per city and day, so even a
    city with many copies of its rows cannot overload one task.
    """
    by_city = Window.partitionBy("city").orderBy("date")
    return latest_per_key(serving).withColumn(
        "position", (F.row_number().over(by_city) - 1).cast("long")
    )


def city_rows(serving: DataFrame, cities: DataFrame) -> DataFrame:
    """All stored rows of the given cities (exact text), via a semi join."""
    return serving.join(cities.select("city").distinct(), "city", "left_semi")


def observation_columns(df: DataFrame) -> DataFrame:
    return df.select(*schema.OBSERVATION_COLUMNS)
