"""Operators over history-service replies (recorded calls or a run's fetches).

Each operator parses a body once into ``_top`` in a projection and then filters
on columns of that projection.  The ``Generate`` of ``inline`` is a barrier
Catalyst does not push filters through, so the JSON parse is not copied into the
filter and run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import replies as R


def _parsed(calls: DataFrame, keep: list[str]) -> DataFrame:
    """``calls`` restricted to ``keep`` and ``http_status``, plus the body's ``_top``, parsed once."""
    fields = dict.fromkeys([*keep, "http_status"])
    return calls.select(F.inline(F.array(F.struct(*fields, R.top_level(F.col("body")).alias("_top")))))


def _flags(df: DataFrame) -> DataFrame:
    """Adds ``_days``, ``success`` and ``usable``; ``inline`` again keeps the forecast's parse single."""
    status, top = F.col("http_status"), F.col("_top")
    read = df.select("*", F.inline(F.array(F.struct(R.forecast_days(top).alias("_days")))))
    return read.withColumns({"success": R.is_success(status, top), "usable": R.is_usable(status, top, F.col("_days"))})


def classify_calls(calls: DataFrame) -> DataFrame:
    """Every call with ``success``: 2xx and a JSON object body with at least one key."""
    success = R.is_success(F.col("http_status"), R.top_level(F.col("body")))
    return calls.select("fetch_id", "city", "req_date", success.alias("success"))


def forecast_calls(calls: DataFrame) -> DataFrame:
    """Calls whose body is a JSON object with the key ``forecast``, whatever the status."""
    return calls.where(R.has_forecast(R.top_level(F.col("body")))).select("fetch_id", "city", "req_date")


def flatten_replies(calls: DataFrame, keep: list[str]) -> DataFrame:
    """Usable replies as observation records, ``keep`` columns first.

    The record comes from the first forecast day; later days are ignored.
    """
    parsed = _flags(_parsed(calls, keep))
    return parsed.where("usable").select(*keep, *R.observation_fields(F.col("_days")))


def reply_date_mismatches(calls: DataFrame) -> DataFrame:
    """Usable replies whose first day is not the requested day (or not a valid day)."""
    parsed = _flags(_parsed(calls, ["fetch_id", "city", "req_date"]))
    reply_date = R.observation_fields(F.col("_days"))[0]
    checked = parsed.where("usable").select("fetch_id", "city", "req_date", reply_date.alias("reply_date"))
    return checked.where(
        F.col("reply_date").isNull() | (F.col("reply_date") != F.col("req_date"))
    )


def call_summary(calls: DataFrame) -> DataFrame:
    """Per requested (city, day): calls, successes, usable replies, latest call and its outcome.

    One aggregation with partial (map-side) aggregation, so a city with a
    large share of the calls is combined before the shuffle.
    """
    parsed = _flags(_parsed(calls, ["fetch_id", "city", "req_date"]))
    return parsed.groupBy("city", "req_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("success").alias("successes"),
        F.count_if("usable").alias("usable"),
        F.max("fetch_id").alias("last_fetch_id"),
        F.max_by("usable", "fetch_id").alias("last_usable"),
    )


def with_outcome(replies: DataFrame) -> DataFrame:
    """Fetched replies with ``success``, ``usable`` and ``reason`` columns, plus the parsed ``_days``."""
    reason = R.failure_reason(F.col("http_status"), F.col("_top"), F.col("_days"))
    return _flags(_parsed(replies, list(replies.columns))).withColumn("reason", reason)
