"""Reply flattening, cursor text, request URLs and the HTTP transport, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from obsflow.functions.dates import parse_day
from obsflow.operators import cursors as C
from obsflow.operators import planning as P
from obsflow.operators import replies as RP
from obsflow.plans import backfill as B
from obsflow.sources.cursors import CursorStore, cursors_from_json
from obsflow.sources.fetch import HttpTransport, RecordedTransport

GOLDEN_BODY = json.dumps({
    "forecast": {"forecastday": [{
        "date": "2022-01-22",
        "day": {"maxtemp_c": 10, "maxtemp_f": 50, "mintemp_c": 5, "mintemp_f": 41, "avgtemp_c": 7.5,
                "avgtemp_f": 45.5, "condition": {"text": "Clear"}, "maxwind_mph": 10, "maxwind_kph": 16,
                "totalprecip_mm": 5, "totalprecip_in": 0.2, "avghumidity": 80},
    }, {"date": "2022-01-23", "day": {"maxtemp_c": 99}}]}
})


def _calls(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, city string, req_date date, http_status int, body string, error string")


def test_golden_record(spark):
    calls = _calls(spark, [(1, "Minsk", dt.date(2022, 1, 22), 200, GOLDEN_BODY, None)])
    row = RP.flatten_replies(calls, ["fetch_id", "req_date", "city"]).collect()[0].asDict()
    assert row == {
        "fetch_id": 1, "req_date": dt.date(2022, 1, 22), "city": "Minsk", "date": dt.date(2022, 1, 22),
        "max_temp_c": 10.0, "max_temp_f": 50.0, "min_temp_c": 5.0, "min_temp_f": 41.0, "avg_temp_c": 7.5,
        "avg_temp_f": 45.5, "condition_text": "Clear", "wind_mph": 10.0, "wind_kph": 16.0,
        "precipitation_mm": 5.0, "precipitation_in": 0.2, "humidity": 80.0,
    }


def test_reply_classes(spark):
    day = dt.date(2024, 1, 1)
    bodies = [
        (1, 200, None), (2, 200, "{}"), (3, 200, '{"location": {}}'), (4, 200, '{"forecast": {"forecastday": []}}'),
        (5, 200, '{"forecast": null}'), (6, 500, GOLDEN_BODY), (7, None, None), (8, 200, "[1, 2]"),
        (9, 200, "not json"), (10, 200, GOLDEN_BODY), (11, 404, '{"error": {"code": 1}}'),
    ]
    calls = _calls(spark, [(i, "X", day, s, b, None) for i, s, b in bodies])
    success = {r["fetch_id"]: r["success"] for r in RP.classify_calls(calls).collect()}
    assert success == {1: False, 2: False, 3: True, 4: True, 5: True, 6: False, 7: False, 8: False, 9: False,
                       10: True, 11: False}
    forecast = {r["fetch_id"] for r in RP.forecast_calls(calls).collect()}
    assert forecast == {4, 5, 6, 10}
    usable = {r["fetch_id"] for r in RP.flatten_replies(calls, ["fetch_id"]).collect()}
    assert usable == {10}


def test_cursor_text(spark):
    # Made-up cursor texts, dirty on purpose.
    texts = ["2024-02-29", "2024-02-30", "2024/03/05", " 2024-03-05", "2024-03-05T00:00:00", "", None, "2024-3-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 7


def test_plan_order_is_the_newest_first_rank(spark):
    cities = spark.createDataFrame([("A",), ("B",), ("C",)], "city string")
    cursors = spark.createDataFrame([("A", "2025-01-15"), ("B", "2025-01-20"), ("C", "junk")], "city string, next_date string")
    plan = P.plan_order(P.fetch_plan(cities, cursors, dt.date(2025, 1, 20), 25))
    from pyspark.sql import Window
    ranked = plan.withColumn("want", F.row_number().over(Window.partitionBy("city").orderBy(F.desc("date"))))
    assert ranked.where("want != fetch_rank").count() == 0
    counts = {r["city"]: r["count"] for r in plan.groupBy("city").count().collect()}
    assert counts == {"A": 5, "C": 25}


def test_request_url_encoding(spark):
    # Made-up city names with an apostrophe, an accent, a space and symbols.
    plan = spark.createDataFrame([("Ust'-é x*~", dt.date(2025, 1, 2), 1)], "city string, date date, days_back int")
    url = P.request_urls(plan, "https://h/v1/history.json").first()["url"]
    assert url == "https://h/v1/history.json?q=Ust%27-%C3%A9+x*%7E&dt=2025-01-02"


def test_http_transport_keeps_the_key_out(spark):
    # A made-up access key for the test.
    secret = "made-up-key-123"

    def fake_get(url, timeout):
        if "dt=2025-01-19" in url:
            raise OSError(f"timed out fetching {url}")
        return 200, GOLDEN_BODY

    plan = spark.createDataFrame([("Minsk", dt.date(2025, 1, 19), 1), ("Minsk", dt.date(2025, 1, 18), 2)],
                                 "city string, date date, days_back int")
    replies = HttpTransport("https://h/v1/history.json", lambda: secret, partitions=2, get=fake_get).fetch(plan)
    rows = {r["date"]: r for r in replies.collect()}
    assert rows[dt.date(2025, 1, 18)]["body"] == GOLDEN_BODY and rows[dt.date(2025, 1, 18)]["http_status"] == 200
    assert rows[dt.date(2025, 1, 19)]["http_status"] is None
    assert "timed out" in rows[dt.date(2025, 1, 19)]["error"]
    assert all(secret not in str(v) for r in rows.values() for v in r)


def test_run_then_rerun_plans_nothing_for_advanced_cities(spark):
    day = dt.date(2025, 1, 20)
    cities = spark.createDataFrame([("A",), ("B",)], "city string")
    cursors = spark.createDataFrame([("A", "2025-01-18"), ("Gone", "2024-12-01")], "city string, next_date string")
    calls = _calls(spark, [
        (1, "A", dt.date(2025, 1, 19), 200, GOLDEN_BODY, None),
        (2, "A", dt.date(2025, 1, 18), 500, None, "boom"),
        (3, "B", dt.date(2025, 1, 1), 200, "{}", None),
    ])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = B.run_backfill(spark, cities, cursors, RecordedTransport(calls), day, 25, B.RunPaths.below(root))
    assert {(r["city"], r["req_date"]) for r in result.records.collect()} == {("A", dt.date(2025, 1, 19))}
    reasons = {(r["city"], r["date"]): r["reason"] for r in result.failures.collect()}
    assert reasons[("A", dt.date(2025, 1, 18))] == "failed" and reasons[("B", dt.date(2025, 1, 1))] == "empty"
    assert len(reasons) == 1 + 1 + 24
    saved = {r["city"]: r["next_date"] for r in result.saved.collect()}
    assert saved == {"A": day, "Gone": dt.date(2024, 12, 1)}
    rerun = P.fetch_plan(cities, CursorStore(f"{root}/cursors").read(spark), day, 25)
    assert {r["city"] for r in rerun.collect()} == {"B"} and rerun.count() == 25
    messages = spark.read.parquet(f"{root}/messages")
    assert messages.select(F.col("key").cast("string")).first()[0] == "A"
    # The failure report is itself a plan: a retry fetches exactly those pairs.
    retry = RecordedTransport(calls).fetch(result.failures.select("city", "date", "days_back"))
    assert sorted((r["city"], r["date"]) for r in retry.collect()) == sorted(reasons)


def test_cursor_store_keeps_the_old_snapshot_until_commit(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = CursorStore(root)
    assert store.read(spark).count() == 0
    first = spark.createDataFrame([("A", dt.date(2025, 1, 1))], "city string, next_date date")
    store.save(spark, first)
    # A snapshot written without its commit stays invisible.
    spark.createDataFrame([("A", "2030-01-01", dt.datetime(2025, 1, 2))], "city string, next_date string, saved_at timestamp") \
        .write.parquet(f"{root}/snapshots/1-left-by-a-failed-save")
    assert [r["next_date"] for r in CursorStore(root).read(spark).collect()] == ["2025-01-01"]
    store.save(spark, first.withColumn("next_date", F.lit(dt.date(2025, 1, 3))))
    assert [r["next_date"] for r in CursorStore(root).read(spark).collect()] == ["2025-01-03"]
    merged = C.merge_cursors(CursorStore(root).read(spark), spark.createDataFrame([("B", dt.date(2025, 2, 1))], "city string, next_date date"))
    assert {r["city"] for r in merged.collect()} == {"A", "B"}


def test_cursor_json_import(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{root}/one.json", "w") as fh:
        fh.write('{"city": "date"}')
    with open(f"{root}/bad.json", "w") as fh:
        fh.write("{not json")
    assert [tuple(r) for r in cursors_from_json(spark, f"{root}/one.json").collect()] == [("city", "date")]
    assert cursors_from_json(spark, f"{root}/bad.json").count() == 0
    assert cursors_from_json(spark, f"{root}/missing.json").count() == 0
    loaded = C.load_cursors(cursors_from_json(spark, f"{root}/one.json"))
    assert loaded.count() == 0


def test_http_transport_retries_throttled_calls(spark):
    calls = {"n": 0}

    def flaky_get(url, timeout):
        calls["n"] += 1
        return (429, "") if "dt=2025-01-19" in url and calls["n"] < 3 else (200, GOLDEN_BODY)

    plan = spark.createDataFrame([("Minsk", dt.date(2025, 1, 19), 1)], "city string, date date, days_back int")
    transport = HttpTransport("https://h/v1/history.json", lambda: "k", partitions=1, get=flaky_get,
                              retries=3, backoff=0.01)
    row = transport.fetch(plan).first()
    assert row["http_status"] == 200 and row["error"] is None
    no_retry = HttpTransport("https://h/v1/history.json", lambda: "k", partitions=1,
                             get=lambda url, t: (503, "busy")).fetch(plan).first()
    assert no_retry["http_status"] == 503 and no_retry["error"] == "HTTP 503"
