"""Backfill jobs and reports over a folder of stored tables.

Each function takes ``(spark, folder)``: it reads ``city_list``,
``fetch_cursors`` and ``fetch_responses`` below ``folder`` and returns its
result as a DataFrame.  Jobs with side effects (storing replies, publishing,
saving cursors) write below a fresh run folder inside ``spark.checkpoint.dir``.
The recorded calls in ``fetch_responses`` stand in for the history service.

Beside several functions is a DuckDB statement over the same tables (views
named after them) that states the same result; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import cursors as C
from obsflow.operators import planning as P
from obsflow.operators import replies as RP
from obsflow.plans import backfill as B
from obsflow.session import new_run_dir
from obsflow.sources import tables as TB
from obsflow.sources.cursors import CursorStore
from obsflow.sources import messages as M
from obsflow.sources.fetch import RecordedTransport

# Run date and lookback of the packaged reports; a scheduled run passes its own.
RUN_DATE = dt.date(2025, 1, 20)
LOOKBACK = 25
# Base address of the history service.
HISTORY_BASE = "https://history.example/v1/history.json"
# Run dates of the packaged catch-up: one run per day, 2025-01-10 to 2025-01-20.
CATCHUP_FIRST = dt.date(2025, 1, 10)
CATCHUP_RUNS = 11


def _cities(spark, folder):
    return TB.read_table(spark, folder, TB.CITY_LIST)


def _cursors(spark, folder):
    return TB.read_table(spark, folder, TB.FETCH_CURSORS)


def _calls(spark, folder):
    """Recorded calls for the reports that parse every body."""
    return _recorded(spark, folder)


def _recorded(spark, folder):
    """Recorded calls as the stand-in transport reads them: aggregated before any parse."""
    return TB.read_table(spark, folder, TB.FETCH_RESPONSES)


# --- SQL fragments shared by the statements below (DuckDB) -------------------

# A cursor text counts only when it is YYYY-MM-DD naming a real day.
_PARSE_CURSOR = (
    "CASE WHEN length({c}) = 10 AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)

_GRID_SQL = """
SELECT l.city, CAST(DATE '2025-01-20' - CAST(d.range AS INTEGER) AS DATE) AS date,
       CAST(d.range AS INTEGER) AS days_back, c.next_date
FROM city_list l
CROSS JOIN range(1, 26) d
LEFT JOIN (SELECT city, {parsed} AS next_date FROM fetch_cursors) c ON c.city = l.city
""".format(parsed=_PARSE_CURSOR.format(c="next_date"))

_PLAN_SQL = f"""
SELECT city, date, days_back FROM ({_GRID_SQL}) g
WHERE next_date IS NULL OR date >= next_date
"""

# Classification of one reply: j is the body when it is valid JSON.
_REPLY_FLAGS = """
  coalesce(http_status BETWEEN 200 AND 299, false) AS ok,
  coalesce(json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0, false) AS obj,
  coalesce(json_type(j) = 'OBJECT' AND list_contains(json_keys(j), 'forecast'), false) AS fc,
  coalesce(json_array_length(j, '$.forecast.forecastday') > 0, false) AS day1
"""

_NUM = (
    "CASE WHEN json_type(j, '$.forecast.forecastday[0].day.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
    "THEN CAST(json_extract(j, '$.forecast.forecastday[0].day.{f}') AS DOUBLE) END AS {n}"
)

_RECORD_FIELDS = ",\n  ".join(
    [
        _PARSE_CURSOR.format(c="json_extract_string(j, '$.forecast.forecastday[0].date')") + " AS date",
        _NUM.format(f="maxtemp_c", n="max_temp_c"),
        _NUM.format(f="maxtemp_f", n="max_temp_f"),
        _NUM.format(f="mintemp_c", n="min_temp_c"),
        _NUM.format(f="mintemp_f", n="min_temp_f"),
        _NUM.format(f="avgtemp_c", n="avg_temp_c"),
        _NUM.format(f="avgtemp_f", n="avg_temp_f"),
        "json_extract_string(j, '$.forecast.forecastday[0].day.condition.text') AS condition_text",
        _NUM.format(f="maxwind_mph", n="wind_mph"),
        _NUM.format(f="maxwind_kph", n="wind_kph"),
        _NUM.format(f="totalprecip_mm", n="precipitation_mm"),
        _NUM.format(f="totalprecip_in", n="precipitation_in"),
        _NUM.format(f="avghumidity", n="humidity"),
    ]
)

_CALLS_SQL = f"""
SELECT *, {_REPLY_FLAGS}, {_RECORD_FIELDS}
FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM fetch_responses) r
"""

_FETCH_SQL = f"""
SELECT p.city, p.date, p.days_back, r.fetch_id, r.http_status, r.body,
       CASE WHEN r.fetch_id IS NULL THEN 'no reply' ELSE r.error END AS error,
       r.ok, r.obj, r.fc, r.day1
FROM ({_PLAN_SQL}) p
LEFT JOIN (SELECT * FROM ({_CALLS_SQL}) c
           QUALIFY row_number() OVER (PARTITION BY city, req_date ORDER BY fetch_id DESC) = 1) r
  ON r.city = p.city AND r.req_date = p.date
"""


# --- planning ----------------------------------------------------------------

def city_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed city with each lookback day of the run, before cursors apply."""
    return P.city_day_grid(_cities(spark, folder), RUN_DATE, LOOKBACK)


CITY_DAY_GRID_SQL = f"SELECT city, date, days_back FROM ({_GRID_SQL}) g"


def lookback_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The run's candidate days, newest first, derived from the listed cities' grid.

    One row per lookback day with the number of listed cities it is a
    candidate for; every day has them all.
    """
    counted = _cities(spark, folder).agg(F.count("*").alias("cities")).where("cities > 0")
    return P.expand_days(counted, RUN_DATE, LOOKBACK).select(F.col("days_back").cast("int"), "date", "cities")


LOOKBACK_DATES_SQL = f"""
SELECT days_back, date, count(*) AS cities FROM ({_GRID_SQL}) g GROUP BY days_back, date
"""


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The (city, day) pairs the next run must fetch."""
    return P.fetch_plan(_cities(spark, folder), _cursors(spark, folder), RUN_DATE, LOOKBACK)


FETCH_PLAN_SQL = _PLAN_SQL


def cursor_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lookback days that a city's cursor marks as already covered."""
    return P.covered_days(_cities(spark, folder), _cursors(spark, folder), RUN_DATE, LOOKBACK)


CURSOR_FILTER_SQL = f"SELECT city, date, days_back, next_date FROM ({_GRID_SQL}) g WHERE date < next_date"


def plan_order(spark: SparkSession, folder: str) -> DataFrame:
    """Due days numbered newest first per city, the order the backfill works in."""
    return P.plan_order(fetch_plan(spark, folder))


PLAN_ORDER_SQL = f"""
SELECT city, date, days_back,
       CAST(row_number() OVER (PARTITION BY city ORDER BY date DESC) AS INTEGER) AS fetch_rank
FROM ({_PLAN_SQL}) p
"""


def request_url(spark: SparkSession, folder: str) -> DataFrame:
    """Request address of every due (city, day), without any access key."""
    return P.request_urls(fetch_plan(spark, folder), HISTORY_BASE)


REQUEST_URL_SQL = f"""
SELECT city, date,
       'https://history.example/v1/history.json?q='
       || replace(replace(replace(url_encode(city), '%20', '+'), '%2A', '*'), '~', '%7E')
       || '&dt=' || strftime(date, '%Y-%m-%d') AS url
FROM ({_PLAN_SQL}) p
"""


# --- cursors -------------------------------------------------------------------

def cursor_load(spark: SparkSession, folder: str) -> DataFrame:
    """Readable stored cursors as ``(city, next_date DATE)``."""
    return C.load_cursors(_cursors(spark, folder))


CURSOR_LOAD_SQL = f"""
SELECT city, next_date FROM (
  SELECT city, {_PARSE_CURSOR.format(c="next_date")} AS next_date FROM fetch_cursors) c
WHERE next_date IS NOT NULL
"""


def cursor_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored cursor parsed to a day and formatted back, with a validity flag."""
    return C.cursor_days(_cursors(spark, folder))


CURSOR_DATE_TEXT_SQL = f"""
SELECT city, raw, next_date, strftime(next_date, '%Y-%m-%d') AS next_date_text,
       next_date IS NOT NULL AS valid
FROM (SELECT city, next_date AS raw, {_PARSE_CURSOR.format(c="next_date")} AS next_date
      FROM fetch_cursors) c
"""


def cursor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed city with its stored cursor text and parsed day."""
    return C.lookup_cursors(_cities(spark, folder), _cursors(spark, folder))


CURSOR_LOOKUP_SQL = f"""
SELECT city, raw_next_date, next_date, next_date IS NOT NULL AS has_cursor
FROM (SELECT l.city, c.next_date AS raw_next_date,
             {_PARSE_CURSOR.format(c="c.next_date")} AS next_date
      FROM city_list l LEFT JOIN fetch_cursors c ON c.city = l.city) x
"""


def cursor_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cursors that are unreadable, name unlisted cities, or lie after the run date."""
    return C.audit_cursors(_cities(spark, folder), _cursors(spark, folder), RUN_DATE)


CURSOR_AUDIT_SQL = f"""
SELECT city, next_date, invalid, unlisted, ahead FROM (
  SELECT c.city, c.next_date,
         {_PARSE_CURSOR.format(c="c.next_date")} IS NULL AS invalid,
         NOT EXISTS (SELECT 1 FROM city_list l WHERE l.city = c.city) AS unlisted,
         coalesce({_PARSE_CURSOR.format(c="c.next_date")} > DATE '2025-01-20', false) AS ahead
  FROM fetch_cursors c) a
WHERE invalid OR unlisted OR ahead
"""


# --- recorded calls --------------------------------------------------------------

def fetch_success_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded call marked as a success (moves cursors) or a failure."""
    return RP.classify_calls(_calls(spark, folder))


FETCH_SUCCESS_FILTER_SQL = f"SELECT fetch_id, city, req_date, ok AND obj AS success FROM ({_CALLS_SQL}) c"


def forecast_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded calls whose body carries a forecast."""
    return RP.forecast_calls(_calls(spark, folder))


FORECAST_GUARD_SQL = f"SELECT fetch_id, city, req_date FROM ({_CALLS_SQL}) c WHERE fc"


def response_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable recorded reply flattened to the observation record."""
    return RP.flatten_replies(_calls(spark, folder), ["fetch_id", "req_date", "city"])


RESPONSE_FLATTEN_SQL = f"""
SELECT fetch_id, req_date, city, date, max_temp_c, max_temp_f, min_temp_c, min_temp_f,
       avg_temp_c, avg_temp_f, condition_text, wind_mph, wind_kph, precipitation_mm,
       precipitation_in, humidity
FROM ({_CALLS_SQL}) c WHERE ok AND obj AND fc AND day1
"""


def response_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Usable replies whose first forecast day is not the requested day."""
    return RP.reply_date_mismatches(_calls(spark, folder))


RESPONSE_DATE_CHECK_SQL = f"""
SELECT fetch_id, city, req_date, date AS reply_date
FROM ({_CALLS_SQL}) c
WHERE ok AND obj AND fc AND day1 AND (date IS NULL OR date <> req_date)
"""


def fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, successes and usable replies per requested city and day, and the latest outcome."""
    return RP.call_summary(_calls(spark, folder))


FETCH_ATTEMPTS_SQL = f"""
SELECT city, req_date, count(*) AS calls,
       count(*) FILTER (WHERE ok AND obj) AS successes,
       count(*) FILTER (WHERE ok AND obj AND fc AND day1) AS usable,
       max(fetch_id) AS last_fetch_id,
       arg_max(ok AND obj AND fc AND day1, fetch_id) AS last_usable
FROM ({_CALLS_SQL}) c
GROUP BY city, req_date
"""


# --- fetching and the backfill run -----------------------------------------------------

def _fetch(spark: SparkSession, folder: str, job: str) -> DataFrame:
    plan = P.fetch_plan(_cities(spark, folder), _cursors(spark, folder), RUN_DATE, LOOKBACK)
    transport = RecordedTransport(_recorded(spark, folder))
    path = f"{new_run_dir(spark, job)}/replies"
    return B.fetch_and_store(spark, plan, transport, RUN_DATE, LOOKBACK, path)


def history_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Every due (city, day) fetched once through the recorded calls; replies are stored."""
    fetched = _fetch(spark, folder, "history_fetch")
    return fetched.select("city", "date", "fetch_id", "http_status", "body", "error")


HISTORY_FETCH_SQL = f"SELECT city, date, fetch_id, http_status, body, error FROM ({_FETCH_SQL}) f"


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Due pairs that a run could not publish, with the reason: a plan for a retry."""
    return B.failed_pairs(_fetch(spark, folder, "fetch_failures"))


FETCH_FAILURES_SQL = f"""
SELECT city, date, days_back,
       CASE WHEN NOT coalesce(ok, false) THEN 'failed' WHEN NOT coalesce(obj, false) THEN 'empty'
            ELSE 'no_day' END AS reason
FROM ({_FETCH_SQL}) f
WHERE NOT (coalesce(ok, false) AND coalesce(obj, false) AND coalesce(fc, false) AND coalesce(day1, false))
"""


def cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Cities whose cursor moves to the run date: at least one successful fetch."""
    return C.advance_cursors(_fetch(spark, folder, "cursor_advance"), RUN_DATE)


CURSOR_ADVANCE_SQL = f"""
SELECT DISTINCT city, DATE '2025-01-20' AS next_date FROM ({_FETCH_SQL}) f WHERE ok AND obj
"""


def _run(spark: SparkSession, folder: str, job: str) -> B.RunResult:
    transport = RecordedTransport(_recorded(spark, folder))
    paths = B.RunPaths.below(new_run_dir(spark, job))
    return B.run_backfill(spark, _cities(spark, folder), _cursors(spark, folder), transport,
                          RUN_DATE, LOOKBACK, paths)


def incremental_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One backfill run: plan, fetch, publish, report failures, save cursors.

    Returns the published records, keyed by requested city and day.
    """
    return _run(spark, folder, "incremental_backfill").records.drop("fetch_id")


INCREMENTAL_BACKFILL_SQL = f"""
SELECT f.city, f.date AS req_date, c.date, c.max_temp_c, c.max_temp_f, c.min_temp_c, c.min_temp_f,
       c.avg_temp_c, c.avg_temp_f, c.condition_text, c.wind_mph, c.wind_kph, c.precipitation_mm,
       c.precipitation_in, c.humidity
FROM ({_FETCH_SQL}) f JOIN ({_CALLS_SQL}) c ON c.fetch_id = f.fetch_id
WHERE f.ok AND f.obj AND f.fc AND f.day1
"""


def message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """One backfill run's published messages as written: key and JSON value as text."""
    paths = B.RunPaths.below(new_run_dir(spark, "message_publish"))
    B.run_backfill(spark, _cities(spark, folder), _cursors(spark, folder),
                   RecordedTransport(_recorded(spark, folder)), RUN_DATE, LOOKBACK, paths)
    messages = M.read_files(spark, paths.messages)
    return messages.select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def cursor_save(spark: SparkSession, folder: str) -> DataFrame:
    """The cursor table saved by a run, as a new snapshot written after publishing."""
    return _run(spark, folder, "cursor_save").saved


CURSOR_SAVE_SQL = f"""
SELECT coalesce(a.city, c.city) AS city, coalesce(a.next_date, c.next_date) AS next_date
FROM (SELECT city, {_PARSE_CURSOR.format(c="next_date")} AS next_date FROM fetch_cursors) c
FULL JOIN ({CURSOR_ADVANCE_SQL}) a ON a.city = c.city
"""


def backfill_rerun_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The plan of a second run on the same day, from the cursors the first run saved."""
    paths = B.RunPaths.below(new_run_dir(spark, "backfill_rerun_plan"))
    B.run_backfill(spark, _cities(spark, folder), _cursors(spark, folder),
                   RecordedTransport(_recorded(spark, folder)), RUN_DATE, LOOKBACK, paths)
    saved = CursorStore(paths.cursors).read(spark)
    return P.fetch_plan(_cities(spark, folder), saved, RUN_DATE, LOOKBACK)


BACKFILL_RERUN_PLAN_SQL = f"""
SELECT * FROM ({_PLAN_SQL}) p
WHERE city NOT IN (SELECT city FROM ({CURSOR_ADVANCE_SQL}) a)
"""


def backfill_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs from 2025-01-10 to 2025-01-20, each from the cursors the previous run saved."""
    run_dates = [CATCHUP_FIRST + dt.timedelta(days=i) for i in range(CATCHUP_RUNS)]
    published = B.catch_up(
        spark,
        _cities(spark, folder),
        _cursors(spark, folder),
        RecordedTransport(_recorded(spark, folder)),
        run_dates,
        LOOKBACK,
        new_run_dir(spark, "backfill_catchup"),
    )
    return published.select("run_date", "city", "req_date", "fetch_id", "date")




# The cursor chain of the daily runs as a recursive statement: state k holds
# each listed city's cursor before run k; a run moves it to its run date when
# the city has a successful reply among its due days.
BACKFILL_CATCHUP_SQL = f"""
WITH RECURSIVE
latest AS (
  SELECT * FROM ({_CALLS_SQL}) c
  QUALIFY row_number() OVER (PARTITION BY city, req_date ORDER BY fetch_id DESC) = 1
),
state(k, city, cur) AS (
  SELECT 0, l.city, {_PARSE_CURSOR.format(c="c.next_date")}
  FROM city_list l LEFT JOIN fetch_cursors c ON c.city = l.city
  UNION ALL
  SELECT s.k + 1, s.city,
         CASE WHEN EXISTS (
           SELECT 1 FROM latest r
           WHERE r.city = s.city AND r.ok AND r.obj
             AND r.req_date BETWEEN CAST(DATE '2025-01-10' + s.k - 25 AS DATE)
                                AND CAST(DATE '2025-01-10' + s.k - 1 AS DATE)
             AND (s.cur IS NULL OR r.req_date >= s.cur))
         THEN CAST(DATE '2025-01-10' + s.k AS DATE) ELSE s.cur END
  FROM state s WHERE s.k < 10
)
SELECT CAST(DATE '2025-01-10' + s.k AS DATE) AS run_date, s.city, r.req_date, r.fetch_id, r.date
FROM state s JOIN latest r ON r.city = s.city
  AND r.req_date BETWEEN CAST(DATE '2025-01-10' + s.k - 25 AS DATE) AND CAST(DATE '2025-01-10' + s.k - 1 AS DATE)
  AND (s.cur IS NULL OR r.req_date >= s.cur)
WHERE r.ok AND r.obj AND r.fc AND r.day1
"""
