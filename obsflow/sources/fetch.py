"""Fetching history replies for a plan of (city, date) pairs.

A transport turns a plan into one reply row per planned pair:
``(city, date, days_back, fetch_id, http_status, body, error)``.  Two are
provided:

* ``RecordedTransport`` answers from a table of recorded calls: the reply to
  (city, date) is the call for exactly that city and day with the greatest
  ``fetch_id``; with none, the error is ``'no reply'``.  This is a join.
* ``HttpTransport`` calls the service from the executors with
  ``mapInPandas``; concurrency is bounded by the number of partitions and each
  request has a timeout.  The access key comes from a callable evaluated on the
  executor and never enters a column or an error text.

A backfill run stores the replies once (``plans.backfill.fetch_and_store``),
so that publishing, failure reports and cursor updates read the stored result
instead of fetching again.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schema

NO_REPLY = "no reply"


class RecordedTransport:
    """Answers a plan from recorded calls ``(fetch_id, city, req_date, http_status, body, error)``.

    The latest call per (city, day) is found from the calls' ids alone, combined
    map-side, so a city with a large share of the calls shuffles few rows.  Its
    reply is looked up by that id afterwards, in a hash join over the planned
    pairs: bodies are neither sorted nor held in an aggregation.  ``prepare``
    stores the latest calls once for a range of run dates, so that repeated runs
    do not read the others again.
    """

    def __init__(self, calls: DataFrame, prepared: bool = False):
        self.calls = calls
        self.prepared = prepared

    @staticmethod
    def _window(calls: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
        # Pushed into the Parquet scan as a range on req_date.
        return calls.where((F.col("req_date") >= first) & (F.col("req_date") <= last))

    @staticmethod
    def _latest(calls: DataFrame) -> DataFrame:
        return calls.groupBy("city", "req_date").agg(F.max("fetch_id").alias("fetch_id"))

    def prepare(self, spark: SparkSession, path: str, first: dt.date, last: dt.date) -> "RecordedTransport":
        """Store the latest call per (city, day) for days ``first``..``last``."""
        calls = self._window(self.calls, first, last)
        latest = self._latest(calls).select("fetch_id").hint("shuffle_hash")
        calls.join(latest, "fetch_id", "left_semi").write.mode("errorifexists").parquet(path)
        return RecordedTransport(spark.read.parquet(path), prepared=True)

    def fetch(self, plan: DataFrame, as_of: dt.date | None = None, lookback: int | None = None) -> DataFrame:
        calls = self.calls
        if as_of is not None and lookback is not None:
            calls = self._window(calls, as_of - dt.timedelta(days=lookback), as_of - dt.timedelta(days=1))
        wanted, keys = plan.select("city", "date", "days_back"), ["city", "date"]
        if not self.prepared:
            wanted = wanted.join(self._latest(calls).withColumnRenamed("req_date", "date"), keys, "left")
            keys = [*keys, "fetch_id"]
        replies = calls.select("city", F.col("req_date").alias("date"), "fetch_id", F.col("http_status").cast("int").alias("http_status"), "body", "error")
        error = F.when(F.col("fetch_id").isNull(), F.lit(NO_REPLY)).otherwise(F.col("error"))
        joined = wanted.hint("shuffle_hash").join(replies, keys, "left")
        return joined.select("city", "date", "days_back", "fetch_id", "http_status", "body", error.alias("error"))


class HttpTransport:
    """Calls ``base?q=<city>&dt=<YYYY-MM-DD>&key=<key>`` from the executors.

    ``get`` takes a URL and a timeout and returns ``(status, body)``; by
    default it is ``urllib``.  ``partitions`` bounds how many requests run at
    once across the cluster.  With ``retries``, a call that fails without a
    reply, is throttled (429) or meets a server error (5xx) is tried again
    after ``backoff`` seconds, doubling each time; the last outcome is kept.
    """

    def __init__(
        self,
        base: str,
        key: Callable[[], str],
        partitions: int = 8,
        timeout: float = 30.0,
        get: Callable[[str, float], tuple[int, str]] | None = None,
        retries: int = 0,
        backoff: float = 1.0,
    ):
        self.retries = retries
        self.backoff = backoff
        self.base = base
        self.key = key
        self.partitions = partitions
        self.timeout = timeout
        self.get = get

    def fetch(self, plan: DataFrame, as_of: dt.date | None = None, lookback: int | None = None) -> DataFrame:
        from obsflow.functions.urls import history_url

        base, key, timeout, get = self.base, self.key, self.timeout, self.get or _urllib_get
        retries, backoff = self.retries, self.backoff
        requests = plan.select(
            "city", "date", "days_back", history_url(base, "city", "date").alias("url")
        ).repartition(self.partitions, "city", "date")

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            secret = key()
            for batch in batches:
                statuses, bodies, errors = [], [], []
                for url in batch["url"]:
                    status, body, error = _call(get, f"{url}&key={quote(secret, safe='')}", timeout, secret, retries, backoff)
                    statuses.append(status)
                    bodies.append(body)
                    errors.append(error)
                yield pd.DataFrame(
                    {
                        "city": batch["city"],
                        "date": batch["date"],
                        "days_back": batch["days_back"],
                        "fetch_id": pd.array([None] * len(batch), dtype="Int64"),
                        "http_status": pd.array(statuses, dtype="Int32"),
                        "body": bodies,
                        "error": errors,
                    }
                )

        return requests.mapInPandas(call, schema.REPLY_ROW)


def _call(get, url: str, timeout: float, secret: str, retries: int, backoff: float):
    """One request with bounded retries: ``(status, body, error)``; the key never reaches the error."""
    import time

    delay = backoff
    for attempt in range(retries + 1):
        try:
            status, body = get(url, timeout)
            error = None if 200 <= status < 300 else f"HTTP {status}"
            again = status == 429 or status >= 500
        except Exception as exc:  # the reason is kept, the key is not
            status, body = None, None
            error = type(exc).__name__ + ": " + str(exc).replace(quote(secret, safe=""), "***").replace(secret, "***")
            again = True
        if not again or attempt == retries:
            return status, body, error
        time.sleep(delay)
        delay *= 2
    return status, body, error


def _urllib_get(url: str, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
