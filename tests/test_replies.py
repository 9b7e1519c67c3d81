"""Replies at the edges of what counts as usable, with hand-written results; all bodies are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from obsflow import schema
from obsflow.operators.replies import classify_calls, flatten_replies, forecast_calls
from obsflow.plans.backfill import in_publishing_order
from obsflow.sources import messages as M
from obsflow.sources.cursors import CursorStore
from obsflow.sources.fetch import RecordedTransport
from obsflow.streaming import ingest as I

DAY = '{"date": "2024-01-05", "day": {"maxtemp_c": 3, "avghumidity": %s}}'
GOOD = DAY % "71.5"
BODIES = [
    (f'{{"forecast": {{"forecastday": [{GOOD}, 1]}}}}', True, True, (dt.date(2024, 1, 5), 71.5)),
    (f'{{"forecast": {{"forecastday": [{GOOD}, "later"]}}}}', True, True, (dt.date(2024, 1, 5), 71.5)),
    ('{"forecast": {"forecastday": [1]}}', True, True, (None, None)),
    ('{"forecast": {"forecastday": [%s]}}' % (DAY % '"NaN"'), True, True, (dt.date(2024, 1, 5), None)),
    ('{"forecast": {"forecastday": [%s]}}' % (DAY % '"Infinity"'), True, True, (dt.date(2024, 1, 5), None)),
    ('{"forecast": {"forecastday": []}}', True, True, None),
    (f'{{"forecast": {{"forecastday": [{GOOD}]}}}} trailing', False, False, None),
    ("{'forecast': {'forecastday': [1]}}", False, False, None),
    ('{"location": {}}', True, False, None),
    ("{}", False, False, None),
    (None, False, False, None),
]


def test_edge_replies(spark):
    rows = [(i, "A", dt.date(2024, 1, 5), 200, b[0]) for i, b in enumerate(BODIES)]
    calls = spark.createDataFrame(rows, "fetch_id long, city string, req_date date, http_status int, body string")
    assert {r.fetch_id: r.success for r in classify_calls(calls).collect()} == {i: b[1] for i, b in enumerate(BODIES)}
    assert {r.fetch_id for r in forecast_calls(calls).collect()} == {i for i, b in enumerate(BODIES) if b[2]}
    flat = flatten_replies(calls, ["fetch_id", "city"]).collect()
    assert {r.fetch_id: (r.date, r.humidity) for r in flat} == {i: b[3] for i, b in enumerate(BODIES) if b[3]}


def test_bodies_are_parsed_once_and_neither_sorted_nor_aggregated(spark):
    calls = spark.createDataFrame([], "fetch_id long, city string, req_date date, http_status int, body string, error string")
    for frame in (classify_calls(calls), forecast_calls(calls)):
        assert frame._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 1
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/calls"
    rows = [(i, "A", dt.date(2024, 1, 5 + i % 2), 200, str(i), None) for i in range(4)]
    spark.createDataFrame(rows, calls.schema).write.parquet(folder)
    plan = spark.createDataFrame([("A", dt.date(2024, 1, d), 1) for d in (5, 6, 7)], "city string, date date, days_back int")
    fetched = RecordedTransport(spark.read.parquet(folder)).fetch(plan)
    assert {(r.date.day, r.fetch_id, r.body, r.error) for r in fetched.collect()} == {(5, 2, "2", None), (6, 3, "3", None), (7, None, None, "no reply")}
    steps = fetched._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("ShuffledHashJoin" in s for s in steps)
    assert not any("body" in s for s in steps if "Sort " in s or "Aggregate" in s)


@pytest.mark.parametrize("partitions", [1, 4, 13])
def test_reply_that_matches_its_requested_day_is_kept(spark, partitions):
    day = dt.date(2024, 1, 5)
    values = {c: None for c in schema.OBSERVATION_COLUMNS}
    rows = [({**values, "city": c, "date": day, "humidity": h}, r, f) for c in "ABCDE" for h, r, f in [(1.0, day, 1), (2.0, dt.date(2024, 1, 6), 9), (3.0, dt.date(2024, 1, 4), 3)]]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.OBSERVATION.fields) + ", req_date date, fetch_id long"
    records = spark.createDataFrame([(*(v[c] for c in schema.OBSERVATION_COLUMNS), r, f) for v, r, f in rows], ddl)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/messages"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        M.publish_files(in_publishing_order(records).select(*schema.OBSERVATION_COLUMNS), folder, "t")
        latest = I.accepted_latest(I.decode_messages(M.read_files(spark, folder))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r["city"]: r["humidity"] for r in latest} == dict.fromkeys("ABCDE", 1.0)


def test_save_after_a_half_written_commit(spark):
    store = CursorStore(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    cursors = spark.createDataFrame([("A", dt.date(2024, 1, 5))], "city string, next_date date")
    store.save(spark, cursors)
    os.makedirs(f"{store.root}/commits/1/_temporary")
    os.makedirs(f"{store.root}/commits/1-half/_temporary")
    again = CursorStore(store.root)
    assert again.save(spark, cursors) == 1
    assert [r["city"] for r in CursorStore(store.root).read(spark).collect()] == ["A"]
