"""The multi-day catch-up against a plain-Python simulation of the same runs."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from obsflow.plans import reports


def _day(text):
    if not isinstance(text, str) or len(text) != 10 or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _outcome(status, body):
    ok = status is not None and not pd.isna(status) and 200 <= int(status) <= 299
    try:
        parsed = json.loads(body) if isinstance(body, str) else None
    except ValueError:
        parsed = None
    obj = isinstance(parsed, dict) and len(parsed) > 0
    days = None
    if obj and "forecast" in parsed and isinstance(parsed["forecast"], dict):
        days = parsed["forecast"].get("forecastday")
    usable = ok and obj and isinstance(days, list) and len(days) > 0
    first = days[0] if usable else None
    reply_date = _day(first.get("date")) if isinstance(first, dict) else None
    return ok and obj, usable, reply_date


def simulate(folder, run_dates, lookback):
    cities = pd.read_parquet(os.path.join(folder, "city_list.parquet"))["city"].tolist()
    stored = pd.read_parquet(os.path.join(folder, "fetch_cursors.parquet"))
    cursor = {c: _day(t) for c, t in zip(stored["city"], stored["next_date"])}
    calls = pd.read_parquet(os.path.join(folder, "fetch_responses.parquet")).sort_values("fetch_id")
    latest = {}
    for row in calls.itertuples(index=False):
        latest[(row.city, row.req_date)] = row
    published = []
    for as_of in run_dates:
        advanced = set()
        for city in cities:
            next_date = cursor.get(city)
            for back in range(1, lookback + 1):
                day = as_of - dt.timedelta(days=back)
                if next_date is not None and day < next_date:
                    continue
                reply = latest.get((city, day))
                if reply is None:
                    continue
                success, usable, reply_date = _outcome(reply.http_status, reply.body)
                if success:
                    advanced.add(city)
                if usable:
                    published.append((as_of, city, day, int(reply.fetch_id), reply_date))
        for city in advanced:
            cursor[city] = as_of
    return sorted(published, key=repr)


def test_catchup_matches_simulation(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = reports.backfill_catchup(spark, folder).collect()
    run_dates = [reports.CATCHUP_FIRST + dt.timedelta(days=i) for i in range(reports.CATCHUP_RUNS)]
    want = simulate(folder, run_dates, reports.LOOKBACK)
    assert sorted((tuple(r) for r in got), key=repr) == want
    assert len(want) > 0


def test_catchup_resumes_after_a_failed_run(spark, data_root, monkeypatch):
    import tempfile

    from obsflow.plans import backfill as B
    from obsflow.sources import messages as M
    from obsflow.sources import tables as TB
    from obsflow.sources.cursors import CursorStore
    from obsflow.sources.fetch import RecordedTransport

    folder = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_dates = [dt.date(2025, 1, 10) + dt.timedelta(days=i) for i in range(6)]
    broken_day = run_dates[3]
    real_commit = CursorStore.commit

    def failing_commit(self, spark_, staged, run_date=None, attempt=None, last_seq=None):
        if run_date == broken_day:
            raise OSError("lost the driver while saving cursors")
        return real_commit(self, spark_, staged, run_date, attempt, last_seq)

    reads = []
    next_seq = M.next_seq
    monkeypatch.setattr(M, "next_seq", lambda *args: reads.append(args) or next_seq(*args))

    def run():
        return B.catch_up(
            spark,
            TB.read_table(spark, folder, TB.CITY_LIST),
            TB.read_table(spark, folder, TB.FETCH_CURSORS),
            RecordedTransport(TB.read_table(spark, folder, TB.FETCH_RESPONSES)),
            run_dates,
            25,
            root,
        )

    monkeypatch.setattr(CursorStore, "commit", failing_commit)
    with pytest.raises(OSError):
        run()
    monkeypatch.setattr(CursorStore, "commit", real_commit)
    got = run().select("run_date", "city", "req_date", "fetch_id", "date").collect()
    assert sorted((tuple(r) for r in got), key=repr) == simulate(folder, run_dates, 25)
    commits = CursorStore(f"{root}/cursors").commits(spark)
    assert commits.count() == len(run_dates) == commits.select("run_date").distinct().count()
    # Only the very first run looks for earlier messages; the repeated run's are newer than the broken one's.
    assert len(reads) == 1
    messages = M.read_files(spark, f"{root}/messages")
    assert sorted(r[0] for r in messages.select("seq").distinct().collect()) == list(range(len(run_dates)))
    assert messages.where(f"seq = {run_dates.index(broken_day)}").select("timestamp").distinct().count() == 2
