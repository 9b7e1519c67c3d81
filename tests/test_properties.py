"""Property checks of column functions against plain-Python references, one Spark job per batch."""

from __future__ import annotations

import datetime as dt
import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.functions.dates import parse_day
from obsflow.functions.urls import history_url

# Made-up day texts: well-formed, impossible, padded, with separators and times.
day_like = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.from_regex(r"\A[ ]?[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}(T00:00:00)?[ ]?\Z"),
    st.text(max_size=12),
)


def _python_day(text):
    if len(text) != 10 or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(day_like, min_size=1, max_size=200))
def test_parse_day_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_day("t").alias("d")).collect()}
    assert got == {i: _python_day(t) for i, t in enumerate(texts)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=20), min_size=1, max_size=200))
def test_request_url_matches_form_encoding(spark, cities):
    day = dt.date(2025, 1, 2)
    df = spark.createDataFrame([(i, c, day) for i, c in enumerate(cities)], "i int, city string, date date")
    got = {r["i"]: r["url"] for r in df.select("i", history_url("https://h/x", "city", "date").alias("url")).collect()}
    for i, city in enumerate(cities):
        encoded = urllib.parse.quote_plus(city, safe="*", encoding="utf-8").replace("~", "%7E")
        assert got[i] == f"https://h/x?q={encoded}&dt=2025-01-02"
