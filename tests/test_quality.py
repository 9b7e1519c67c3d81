"""Quality reports: against DuckDB, and unit checks on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from obsflow.operators import quality as Q
from obsflow.plans import quality

from .conftest import as_rows, duck_for


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["unit_mismatch", "city_coverage", "message_lateness"])
def test_matches_statement(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(quality, name)(spark, folder)
    expected = duck_for(folder).sql(getattr(quality, name.upper() + "_SQL"))
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    assert as_rows(df.collect()) == as_rows(expected.fetchall())


def test_unit_pairs(spark):
    # Made-up daily rows: consistent, rounded, wrong °F, NaN, wrong inches.
    ddl = ("city string, date date, seq bigint, max_temp_c double, max_temp_f double, min_temp_c double, "
           "min_temp_f double, avg_temp_c double, avg_temp_f double, wind_mph double, wind_kph double, "
           "precipitation_mm double, precipitation_in double")
    d = dt.date(2024, 1, 1)
    rows = [
        ("ok", d, 1, 10.0, 50.0, 0.0, 32.0, 5.0, 41.0, 10.0, 16.1, 25.4, 1.0),
        ("rounded", d, 2, 10.1, 50.2, -0.1, 31.8, 5.1, 41.2, 3.7, 6.0, 5.1, 0.2),
        ("bad_f", d, 3, 10.0, 55.0, 0.0, 32.0, 5.0, 41.0, 10.0, 16.1, 0.0, 0.0),
        ("nan", d, 4, float("nan"), 50.0, None, 32.0, 5.0, 41.0, 10.0, None, 0.0, 0.0),
        ("bad_in", d, 5, 10.0, 50.0, 0.0, 32.0, 5.0, 41.0, 10.0, 16.1, 25.4, 2.0),
    ]
    got = {r["city"]: r for r in Q.unit_mismatches(spark.createDataFrame(rows, ddl)).collect()}
    assert set(got) == {"bad_f", "bad_in"}
    assert got["bad_f"]["max_temp"] and not got["bad_f"]["min_temp"]
    assert got["bad_in"]["precipitation"] and not got["bad_in"]["wind"]


def test_coverage_counts_gaps(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5), dt.date(2024, 1, 5)]
    df = spark.createDataFrame([("A", d) for d in days], "city string, date date")
    row = Q.coverage(df).first()
    assert (row["days"], row["span_days"], row["missing_days"]) == (3, 5, 2)
