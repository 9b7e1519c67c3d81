"""Dashboard jobs: against DuckDB on stored tables, and on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from obsflow import schema
from obsflow.operators import dashboard as D
from obsflow.operators import serving as S
from obsflow.plans import dashboard

from .conftest import as_rows, duck_for

NAMES = [
    "dashboard_summary", "default_city", "range_clamp", "no_data_fallback", "temperature_extremes",
    "humidity_extremes", "wind_extremes", "extremes_as_text", "position_slice", "temperature_series",
    "humidity_series", "wind_series", "city_options", "distinct_cities", "max_index", "date_order",
    "city_scan", "stat_labels",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(dashboard, name)(spark, folder)
    expected = duck_for(folder).sql(getattr(dashboard, name.upper() + "_SQL"))
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    assert as_rows(df.collect()) == as_rows(expected.fetchall())


def _stored(spark, rows):
    """Daily rows ``(city, day, max_temp_c, min_temp_c, humidity, wind_kph, seq)``; made up for the test."""
    full = []
    for city, day, hi, lo, hum, wind, seq in rows:
        record = {c: None for c in schema.OBSERVATION_COLUMNS}
        record.update(city=city, date=day, max_temp_c=hi, min_temp_c=lo, humidity=hum, wind_kph=wind)
        full.append(tuple(record[c] for c in schema.OBSERVATION_COLUMNS) + (seq,))
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.OBSERVATION.fields) + ", seq bigint"
    return spark.createDataFrame(full, ddl)


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, city string, lo int, hi int")


def _answer(spark, stored, requests):
    stats = {**D.NUMERIC_STATS, **D.SPAN_STATS, **D.TEXT_STATS}
    out = D.range_extremes(D.resolve_requests(requests, stored), stored, stats)
    return {r["request_id"]: r for r in out.collect()}


def test_request_resolution_and_clamping(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [("Bravo", d0 + dt.timedelta(days=2 * i), float(i), -float(i), 50.0 + i, 10.0 + i, 100 + i)
            for i in range(5)]
    rows += [("Alpha", d0, 1.0, 0.0, 40.0, 5.0, 1), ("Alpha", d0 + dt.timedelta(days=1), 2.0, -1.0, 41.0, 6.0, 2)]
    # Made-up dashboard calls, including an injection-looking city name.
    requests = _requests(spark, [
        (1, "Bravo", 0, 1), (2, "Bravo", 2, 2), (3, "Bravo", -3, 99), (4, "Bravo", 7, 9), (5, "Bravo", 3, 1),
        (6, None, 0, 1), (7, "", 0, 1), (8, "Nowhere", 0, 1), (9, "Bravo'; --", 0, 1), (10, "bravo", 0, 1),
    ])
    got = _answer(spark, _stored(spark, rows), requests)
    assert (got[1]["rows"], got[1]["first_date"], got[1]["last_date"]) == (2, d0, d0 + dt.timedelta(days=2))
    assert (got[2]["rows"], got[2]["max_temp_c"]) == (1, 2.0)
    assert (got[3]["lo"], got[3]["hi"], got[3]["rows"], got[3]["max_temp_c"], got[3]["min_temp_c"]) == (0, 4, 5, 4.0, -4.0)
    for rid in (4, 5):
        assert got[rid]["has_data"] is False and got[rid]["max_index"] == 4
    for rid in (6, 7):
        assert got[rid]["city"] == "Alpha" and got[rid]["rows"] == 2
    for rid in (8, 9, 10):
        assert got[rid]["has_data"] is False and got[rid]["max_index"] == 0 and got[rid]["known"] is False


def test_text_extremes_differ_from_numbers(spark):
    d0 = dt.date(2024, 3, 1)
    values = [9.5, 10.2, -1.0, -12.3]
    rows = [("C", d0 + dt.timedelta(days=i), v, v, v, v, i) for i, v in enumerate(values)]
    got = _answer(spark, _stored(spark, rows), _requests(spark, [(1, "C", 0, 3)]))[1]
    assert (got["max_temp_c"], got["min_temp_c"]) == (10.2, -12.3)
    assert (got["max_temp_c_text"], got["min_temp_c_text"]) == ("9.5", "-1.0")
    with_gap = rows + [("C", d0 + dt.timedelta(days=9), None, float("nan"), None, None, 9)]
    got = _answer(spark, _stored(spark, with_gap), _requests(spark, [(1, "C", 0, 4)]))[1]
    assert (got["max_temp_c"], got["min_temp_c"]) == (10.2, -12.3)
    assert got["max_temp_c_text"] == "nan"


def test_range_extremes_match_brute_force_for_every_range(spark):
    d0 = dt.date(2024, 1, 1)
    base = [3.0, -1.0, 7.5, None, 2.0, 7.5, -4.0, 0.0, 11.0, float("nan"), 5.0]
    vals = [None if v is None else v + (i // len(base)) * 0.5 for i, v in enumerate(base * 4)][:40]
    rows = [("K", d0 + dt.timedelta(days=i), v, v, v, v, i) for i, v in enumerate(vals)]
    n = len(vals)
    reqs = [(i * 100 + j, "K", i, j) for i in range(n) for j in range(i, n)]
    got = _answer(spark, _stored(spark, rows), _requests(spark, reqs))
    for rid, _, lo, hi in reqs:
        seen = [v for v in vals[lo:hi + 1] if v is not None and v == v]
        assert got[rid]["max_temp_c"] == (max(seen) if seen else None)
        assert got[rid]["min_temp_c"] == (min(seen) if seen else None)


def test_repeated_days_keep_the_newest_row(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [("R", d0, 1.0, 1.0, 1.0, 1.0, 1), ("R", d0, 9.0, 9.0, 9.0, 9.0, 5), ("R", d0 + dt.timedelta(days=1), 2.0, 2.0, 2.0, 2.0, 2)]
    positioned = S.positioned(_stored(spark, rows)).orderBy("position").collect()
    assert [(r["position"], r["max_temp_c"]) for r in positioned] == [(0, 9.0), (1, 2.0)]


def test_labels(spark):
    stored = _stored(spark, [("L", dt.date(2024, 1, 1), 27.3, -23.0, 87.0, 39.9, 1)])
    resolved = D.resolve_requests(_requests(spark, [(1, "L", 0, 0), (2, "Z", 0, 0)]), stored)
    answered = D.range_extremes(resolved, stored, {**D.NUMERIC_STATS, **D.SPAN_STATS})
    rows = {r["request_id"]: r for r in D.summary(answered).collect()}
    assert rows[1]["temperature_stats"] == "Maximum Temperature: 27.3°C \tMinimum Temperature: -23.0°C \t"
    assert rows[1]["wind_stats"] == "Maximum Wind Speed: 39.9 kph \tMinimum Wind Speed: 39.9 kph \t"
    assert rows[1]["temperature_title"] == "Average Temperature Over Time - L"
    assert rows[2]["humidity_stats"] == "No data available" and rows[2]["humidity_title"] is None


def test_empty_store_gives_no_data(spark):
    stored = _stored(spark, []).where(F.lit(False))
    resolved = D.resolve_requests(_requests(spark, [(1, None, 0, 1)]), S.positioned(stored))
    row = resolved.collect()[0]
    assert row["has_data"] is False and row["max_index"] == 0
