"""Data-quality reports over a folder of stored tables.

Each function takes ``(spark, folder)``; beside each is a DuckDB statement
stating the same result, compared by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.messages import decode_value
from obsflow.operators import quality as Q
from obsflow.operators.serving import key_guard
from obsflow.plans.ingest import decoded_sql
from obsflow.sources import messages as M
from obsflow.sources import tables as TB

LOOKBACK = 25


def unit_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored days whose °F, kph or inch columns disagree with °C, mph or mm beyond rounding."""
    return Q.unit_mismatches(TB.read_table(spark, folder, TB.DAILY_TABLE))


def _off(expected: str, actual: str, tolerance: float) -> str:
    return (
        f"coalesce(abs((CASE WHEN NOT isnan({actual}) THEN {actual} END) - ({expected})) > {tolerance}, false)"
    )


def _clean(c: str) -> str:
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)"


UNIT_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT city, date, seq,
    {_off(_clean('max_temp_c') + ' * 1.8 + 32.0', 'max_temp_f', 0.15)} AS max_temp,
    {_off(_clean('min_temp_c') + ' * 1.8 + 32.0', 'min_temp_f', 0.15)} AS min_temp,
    {_off(_clean('avg_temp_c') + ' * 1.8 + 32.0', 'avg_temp_f', 0.15)} AS avg_temp,
    {_off(_clean('wind_mph') + ' * 1.609344', 'wind_kph', 0.15)} AS wind,
    {_off(_clean('precipitation_mm') + ' / 25.4', 'precipitation_in', 0.01)} AS precipitation
  FROM daily_weather) d
WHERE max_temp OR min_temp OR avg_temp OR wind OR precipitation
"""


def city_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: stored days, first and last day, span and missing days (gaps to refetch)."""
    return Q.coverage(TB.read_table(spark, folder, TB.DAILY_TABLE))


CITY_COVERAGE_SQL = """
SELECT city, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date,
       CAST(date_diff('day', min(date), max(date)) + 1 AS BIGINT) AS span_days,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM daily_weather GROUP BY city
"""


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, how many accepted messages arrive later than any backfill window, or early."""
    log = M.read_files(spark, TB.table_path(folder, TB.MESSAGE_LOG))
    decoded = log.select("seq", "timestamp", F.inline(F.array(decode_value(F.col("value")))))
    accepted, _ = key_guard(decoded.select("seq", "timestamp", "city", "date"))
    return Q.lateness(accepted.distinct(), LOOKBACK)  # rows equal in seq are copies of one message


MESSAGE_LATENESS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM ({decoded_sql(('"timestamp"',))}) m),
t AS (
  SELECT city, date_diff('day', date, CAST(timezone('UTC', "timestamp") AS DATE)) AS delay
  FROM d WHERE city <> '' AND date IS NOT NULL
)
SELECT city, count(*) AS messages, count(*) FILTER (WHERE delay > {LOOKBACK}) AS late_messages,
       count(*) FILTER (WHERE delay < 0) AS early_messages, CAST(max(delay) AS INTEGER) AS max_days_late
FROM t GROUP BY city
"""
