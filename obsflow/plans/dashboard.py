"""Dashboard jobs over the stored daily table and a table of dashboard requests.

Each function takes ``(spark, folder)`` and reads the daily table and, where
requests are involved, ``dashboard_requests`` below ``folder``.

Beside each function is a DuckDB statement that states the same result by
brute force (a range join of requests with stored rows); the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import text as TX
from obsflow.operators import dashboard as D
from obsflow.operators import serving as S
from obsflow.sources import tables as TB

ALL_STATS = {**D.NUMERIC_STATS, **D.SPAN_STATS, **D.TEXT_STATS}


def _positioned(spark: SparkSession, folder: str) -> DataFrame:
    return S.positioned(TB.read_table(spark, folder, TB.DAILY_TABLE))


def _resolved(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Resolved requests, and the stored days."""
    days = TB.read_table(spark, folder, TB.DAILY_TABLE)
    requests = TB.read_table(spark, folder, TB.DASHBOARD_REQUESTS)
    return D.resolve_requests(requests, days), days


# --- DuckDB statements ---------------------------------------------------------

_RESOLVED_SQL = """
WITH pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY date) - 1 AS BIGINT) AS position
  FROM (SELECT * FROM daily_weather
        QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY seq DESC) = 1) d
),
days AS (SELECT city, count(*) AS n FROM pos GROUP BY city),
req AS (
  SELECT request_id, city AS requested_city,
         coalesce(nullif(city, ''), (SELECT min(city) FROM pos)) AS city, lo, hi
  FROM dashboard_requests
),
res AS (
  SELECT q.request_id, q.requested_city, q.city, d.n IS NOT NULL AS known,
         CAST(coalesce(d.n - 1, 0) AS BIGINT) AS max_index,
         CASE WHEN d.n IS NOT NULL THEN CAST(greatest(0, q.lo) AS BIGINT) END AS lo,
         CASE WHEN d.n IS NOT NULL THEN CAST(least(d.n - 1, q.hi) AS BIGINT) END AS hi
  FROM req q LEFT JOIN days d ON d.city = q.city
),
resolved AS (
  SELECT *, coalesce(known AND lo <= hi, false) AS has_data,
         CASE WHEN coalesce(known AND lo <= hi, false) THEN hi - lo + 1 ELSE 0 END AS rows
  FROM res
),
slices AS (
  SELECT r.request_id, p.* FROM resolved r JOIN pos p
    ON p.city = r.city AND p.position BETWEEN r.lo AND r.hi
  WHERE r.has_data
),
txt AS (
  SELECT *,
    CASE WHEN max_temp_c IS NULL OR isnan(max_temp_c) THEN 'nan' ELSE CAST(max_temp_c AS VARCHAR) END AS t_max,
    CASE WHEN min_temp_c IS NULL OR isnan(min_temp_c) THEN 'nan' ELSE CAST(min_temp_c AS VARCHAR) END AS t_min,
    CASE WHEN humidity IS NULL OR isnan(humidity) THEN 'nan' ELSE CAST(humidity AS VARCHAR) END AS t_hum,
    CASE WHEN wind_kph IS NULL OR isnan(wind_kph) THEN 'nan' ELSE CAST(wind_kph AS VARCHAR) END AS t_wind
  FROM slices
),
agg AS (
  SELECT request_id, min(date) AS first_date, max(date) AS last_date,
    max(CASE WHEN NOT isnan(max_temp_c) THEN max_temp_c END) AS max_temp_c,
    min(CASE WHEN NOT isnan(min_temp_c) THEN min_temp_c END) AS min_temp_c,
    max(CASE WHEN NOT isnan(humidity) THEN humidity END) AS max_humidity,
    min(CASE WHEN NOT isnan(humidity) THEN humidity END) AS min_humidity,
    max(CASE WHEN NOT isnan(wind_kph) THEN wind_kph END) AS max_wind_kph,
    min(CASE WHEN NOT isnan(wind_kph) THEN wind_kph END) AS min_wind_kph,
    max(t_max) AS max_temp_c_text, min(t_min) AS min_temp_c_text,
    max(t_hum) AS max_humidity_text, min(t_hum) AS min_humidity_text,
    max(t_wind) AS max_wind_kph_text, min(t_wind) AS min_wind_kph_text
  FROM txt GROUP BY request_id
)
"""


def _num_text(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 'nan' ELSE CAST({col} AS VARCHAR) END"


def _labels(a: str, b: str, pa: str, ua: str, pb: str, ub: str) -> str:
    return (
        f"CASE WHEN r.has_data THEN '{pa}' || {_num_text('a.' + a)} || '{ua}' || chr(9) || "
        f"'{pb}' || {_num_text('a.' + b)} || '{ub}' || chr(9) ELSE 'No data available' END"
    )


# --- per request ---------------------------------------------------------------------

def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard request answered: range, span, extremes, stat labels and titles."""
    return D.summary(D.range_extremes(*_resolved(spark, folder), {**D.NUMERIC_STATS, **D.SPAN_STATS}))


DASHBOARD_SUMMARY_SQL = _RESOLVED_SQL + f"""
SELECT r.request_id, r.city, r.has_data, r.max_index, r.lo, r.hi, CAST(r.rows AS BIGINT) AS rows,
       a.first_date, a.last_date, a.max_temp_c, a.min_temp_c, a.max_humidity, a.min_humidity,
       a.max_wind_kph, a.min_wind_kph,
       {_labels('max_temp_c', 'min_temp_c', 'Maximum Temperature: ', '°C ', 'Minimum Temperature: ', '°C ')}
         AS temperature_stats,
       {_labels('max_humidity', 'min_humidity', 'Maximum Humidity: ', '% ', 'Minimum Humidity: ', '% ')}
         AS humidity_stats,
       {_labels('max_wind_kph', 'min_wind_kph', 'Maximum Wind Speed: ', ' kph ', 'Minimum Wind Speed: ', ' kph ')}
         AS wind_stats,
       CASE WHEN r.has_data THEN 'Average Temperature Over Time - ' || r.city END AS temperature_title,
       CASE WHEN r.has_data THEN 'Humidity Over Time - ' || r.city END AS humidity_title,
       CASE WHEN r.has_data THEN 'Wind Speed Over Time - ' || r.city END AS wind_title
FROM resolved r LEFT JOIN agg a ON a.request_id = r.request_id
"""


def default_city(spark: SparkSession, folder: str) -> DataFrame:
    """The city each request resolves to: a null or empty selection means the smallest name."""
    resolved, _ = _resolved(spark, folder)
    return resolved.select("request_id", "requested_city", "city", "known")


DEFAULT_CITY_SQL = _RESOLVED_SQL + "SELECT request_id, requested_city, city, known FROM resolved"


def range_clamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's range clamped to the city's stored positions."""
    resolved, _ = _resolved(spark, folder)
    return resolved.select("request_id", "city", "max_index", "lo", "hi", "rows", "has_data")


RANGE_CLAMP_SQL = _RESOLVED_SQL + """
SELECT request_id, city, max_index, lo, hi, CAST(rows AS BIGINT) AS rows, has_data FROM resolved
"""


def no_data_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that show no data (unknown city or empty range), with the fallback answer."""
    resolved, _ = _resolved(spark, folder)
    return resolved.where(~F.col("has_data")).select(
        "request_id",
        "requested_city",
        "max_index",
        F.lit(TX.NO_DATA).alias("temperature_stats"),
        F.lit(TX.NO_DATA).alias("humidity_stats"),
        F.lit(TX.NO_DATA).alias("wind_stats"),
    )


NO_DATA_FALLBACK_SQL = _RESOLVED_SQL + """
SELECT request_id, requested_city, max_index, 'No data available' AS temperature_stats,
       'No data available' AS humidity_stats, 'No data available' AS wind_stats
FROM resolved WHERE NOT has_data
"""


def _stat_query(spark, folder, names):
    answered = D.range_extremes(*_resolved(spark, folder), {n: ALL_STATS[n] for n in names})
    return answered.where("has_data").select("request_id", "city", *names)


def temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest daily high and lowest daily low over each request's slice."""
    return _stat_query(spark, folder, ["max_temp_c", "min_temp_c"])


TEMPERATURE_EXTREMES_SQL = _RESOLVED_SQL + """
SELECT r.request_id, r.city, a.max_temp_c, a.min_temp_c
FROM resolved r JOIN agg a ON a.request_id = r.request_id WHERE r.has_data
"""


def humidity_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest mean humidity over each request's slice."""
    return _stat_query(spark, folder, ["max_humidity", "min_humidity"])


HUMIDITY_EXTREMES_SQL = _RESOLVED_SQL + """
SELECT r.request_id, r.city, a.max_humidity, a.min_humidity
FROM resolved r JOIN agg a ON a.request_id = r.request_id WHERE r.has_data
"""


def wind_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest daily maximum wind (kph) over each request's slice."""
    return _stat_query(spark, folder, ["max_wind_kph", "min_wind_kph"])


WIND_EXTREMES_SQL = _RESOLVED_SQL + """
SELECT r.request_id, r.city, a.max_wind_kph, a.min_wind_kph
FROM resolved r JOIN agg a ON a.request_id = r.request_id WHERE r.has_data
"""


def extremes_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """The six figures taken over the measures' text, compared as text (missing reads 'nan')."""
    return _stat_query(spark, folder, list(D.TEXT_STATS))


EXTREMES_AS_TEXT_SQL = _RESOLVED_SQL + """
SELECT r.request_id, r.city, a.max_temp_c_text, a.min_temp_c_text, a.max_humidity_text,
       a.min_humidity_text, a.max_wind_kph_text, a.min_wind_kph_text
FROM resolved r JOIN agg a ON a.request_id = r.request_id WHERE r.has_data
"""


def position_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows each request shows, with their position."""
    return D.slices(*_resolved(spark, folder), ["max_temp_c", "min_temp_c", "avg_temp_c", "humidity", "wind_kph"])


POSITION_SLICE_SQL = _RESOLVED_SQL + """
SELECT request_id, city, position, date, max_temp_c, min_temp_c, avg_temp_c, humidity, wind_kph
FROM slices
"""


def _series(spark, folder, column):
    return D.slices(*_resolved(spark, folder), [column]).drop("city")


def temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """The temperature chart's points: mean temperature by day over each slice."""
    return _series(spark, folder, "avg_temp_c")


TEMPERATURE_SERIES_SQL = _RESOLVED_SQL + "SELECT request_id, position, date, avg_temp_c FROM slices"


def humidity_series(spark: SparkSession, folder: str) -> DataFrame:
    """The humidity chart's bars: mean humidity by day over each slice."""
    return _series(spark, folder, "humidity")


HUMIDITY_SERIES_SQL = _RESOLVED_SQL + "SELECT request_id, position, date, humidity FROM slices"


def wind_series(spark: SparkSession, folder: str) -> DataFrame:
    """The wind chart's points: daily maximum wind (kph) by day over each slice."""
    return _series(spark, folder, "wind_kph")


WIND_SERIES_SQL = _RESOLVED_SQL + "SELECT request_id, position, date, wind_kph FROM slices"


# --- per city ------------------------------------------------------------------------

def city_options(spark: SparkSession, folder: str) -> DataFrame:
    """The city selector's options, one per stored city."""
    return D.city_options(TB.read_table(spark, folder, TB.DAILY_TABLE))


CITY_OPTIONS_SQL = "SELECT DISTINCT city AS label, city AS value FROM daily_weather"


def distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Every city with stored days."""
    return TB.read_table(spark, folder, TB.DAILY_TABLE).select("city").distinct()


DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM daily_weather"


def max_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's last row position: its number of stored days minus one."""
    stored = TB.read_table(spark, folder, TB.DAILY_TABLE)
    return stored.groupBy("city").agg((F.count_distinct("date") - 1).alias("max_index"))


MAX_INDEX_SQL = """
SELECT city, count(DISTINCT date) - 1 AS max_index FROM daily_weather GROUP BY city
"""


def date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's stored days with their position in date order."""
    return _positioned(spark, folder).select("city", "position", "date", "seq")


DATE_ORDER_SQL = """
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY date) - 1 AS BIGINT) AS position, date, seq
FROM (SELECT * FROM daily_weather
      QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY seq DESC) = 1) d
"""


def city_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of every city some request resolves to."""
    resolved, _ = _resolved(spark, folder)
    stored = TB.read_table(spark, folder, TB.DAILY_TABLE)
    return S.city_rows(stored, resolved.where("known"))


CITY_SCAN_SQL = _RESOLVED_SQL + """
SELECT * FROM daily_weather WHERE city IN (SELECT city FROM resolved WHERE known)
"""


def stat_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The six stat labels and three chart titles of every request with data."""
    answered = D.range_extremes(*_resolved(spark, folder), D.NUMERIC_STATS)
    return answered.where("has_data").select(
        "request_id",
        TX.label("max_temp", F.col("max_temp_c")).alias("max_temp_label"),
        TX.label("min_temp", F.col("min_temp_c")).alias("min_temp_label"),
        TX.label("max_humidity", F.col("max_humidity")).alias("max_humidity_label"),
        TX.label("min_humidity", F.col("min_humidity")).alias("min_humidity_label"),
        TX.label("max_wind", F.col("max_wind_kph")).alias("max_wind_label"),
        TX.label("min_wind", F.col("min_wind_kph")).alias("min_wind_label"),
        TX.title("temperature", F.col("city")).alias("temperature_title"),
        TX.title("humidity", F.col("city")).alias("humidity_title"),
        TX.title("wind", F.col("city")).alias("wind_title"),
    )


STAT_LABELS_SQL = _RESOLVED_SQL + f"""
SELECT r.request_id,
       'Maximum Temperature: ' || {_num_text('a.max_temp_c')} || '°C ' || chr(9) AS max_temp_label,
       'Minimum Temperature: ' || {_num_text('a.min_temp_c')} || '°C ' || chr(9) AS min_temp_label,
       'Maximum Humidity: ' || {_num_text('a.max_humidity')} || '% ' || chr(9) AS max_humidity_label,
       'Minimum Humidity: ' || {_num_text('a.min_humidity')} || '% ' || chr(9) AS min_humidity_label,
       'Maximum Wind Speed: ' || {_num_text('a.max_wind_kph')} || ' kph ' || chr(9) AS max_wind_label,
       'Minimum Wind Speed: ' || {_num_text('a.min_wind_kph')} || ' kph ' || chr(9) AS min_wind_label,
       'Average Temperature Over Time - ' || r.city AS temperature_title,
       'Humidity Over Time - ' || r.city AS humidity_title,
       'Wind Speed Over Time - ' || r.city AS wind_title
FROM resolved r JOIN agg a ON a.request_id = r.request_id WHERE r.has_data
"""
