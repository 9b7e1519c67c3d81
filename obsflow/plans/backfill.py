"""The incremental backfill job and the reports built from its steps.

One run on ``as_of``:

1. plan the due (city, date) pairs from the city list and the stored cursors;
2. fetch every pair once through a transport and store the replies together
   with their outcome and flattened record (one parse per reply);
3. publish the usable records as keyed JSON messages;
4. write the failed pairs with their reason (a valid plan for a retry);
5. advance the cursors of cities with at least one successful fetch and save
   the cursor table as a new snapshot, committed only after publishing
   succeeded.

Every step after the fetch reads the stored replies, so nothing is fetched
twice and each later step has a short lineage.  Steps 3, 4 and the writing of
the snapshot's files run as concurrent Spark jobs; the commit that makes the
snapshot current waits for them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from obsflow import schema
from obsflow.functions import replies as R
from obsflow.functions.dates import parse_day
from obsflow.operators import cursors as C
from obsflow.operators import planning as P
from obsflow.operators import replies as RP
from obsflow.sources.cursors import CursorStore
from obsflow.sources.fetch import RecordedTransport
from obsflow.sources.messages import publish_files

TOPIC = "observations"

# Record columns after the requested city and day.
_VALUE_COLUMNS = [c for c in schema.OBSERVATION_COLUMNS if c not in ("city", "date")]


@dataclass
class RunPaths:
    """Where one run writes.  ``messages`` and ``cursors`` may be shared by many runs."""

    replies: str
    failures: str
    messages: str
    cursors: str

    @classmethod
    def below(cls, run_root: str, shared_root: str | None = None) -> "RunPaths":
        shared_root = shared_root or run_root
        return cls(
            f"{run_root}/replies",
            f"{run_root}/failures",
            f"{shared_root}/messages",
            f"{shared_root}/cursors",
        )


@dataclass
class RunResult:
    fetched: DataFrame
    records: DataFrame
    failures: DataFrame
    advanced: DataFrame
    saved: DataFrame
    snapshot_id: int


def fetch_and_store(spark: SparkSession, plan: DataFrame, transport, as_of: dt.date,
                    lookback: int, path: str) -> DataFrame:
    """Fetch every planned pair once; store reply, outcome and record together.

    Columns: the reply row of ``schema.REPLY_ROW``, ``success``, ``usable``,
    ``reason``, ``reply_date`` (the first forecast day) and the 12 values.
    """
    outcomes = RP.with_outcome(transport.fetch(plan, as_of, lookback))
    fields = R.observation_fields(F.col("_days"))
    stored = outcomes.select(
        *schema.REPLY_ROW.fieldNames(),
        "success",
        "usable",
        "reason",
        fields[0].alias("reply_date"),
        *fields[1:],
    )
    stored.write.mode("errorifexists").parquet(path)
    return spark.read.schema(stored.schema).parquet(path)


def published_records(fetched: DataFrame) -> DataFrame:
    """Records of the usable stored replies: ``(city, req_date, fetch_id, date, values...)``."""
    return fetched.where("usable").select(
        "city",
        F.col("date").alias("req_date"),
        "fetch_id",
        F.col("reply_date").alias("date"),
        *_VALUE_COLUMNS,
    )


def in_publishing_order(records: DataFrame) -> DataFrame:
    """Each city's records in one partition and a fixed order.

    A reply may describe another day than the requested one.  Of several
    records for a city and day, the one whose reply matches its requested day
    comes last, so it is the one that a keyed table keeps.
    """
    matches = F.col("date").eqNullSafe(F.col("req_date"))
    return records.repartition("city").sortWithinPartitions("city", "date", matches, "req_date", "fetch_id")


def failed_pairs(fetched: DataFrame) -> DataFrame:
    """Planned pairs whose reply gives no record, with the reason."""
    return fetched.where(~F.col("usable")).select("city", "date", "days_back", "reason")


def run_backfill(
    spark: SparkSession,
    cities: DataFrame,
    stored_cursors: DataFrame,
    transport,
    as_of: dt.date,
    lookback: int,
    paths: RunPaths,
    topic: str = TOPIC,
    store: CursorStore | None = None,
    attempt: str | None = None,
    publish: Callable[[DataFrame], int | None] | None = None,
) -> RunResult:
    """One incremental backfill run; see the module docstring for its steps.

    ``publish`` sends the observation records, for example to a broker; by
    default they go to the message folder in ``paths``.

    The cursor commit records ``as_of`` and ``attempt``, which marks the run
    as complete, and the ``seq`` of its messages, from which the next run goes on.
    """
    plan = P.fetch_plan(cities, stored_cursors, as_of, lookback)
    fetched = fetch_and_store(spark, plan, transport, as_of, lookback, paths.replies)

    records = published_records(fetched)
    successes = fetched.where("success").select("city", F.lit(as_of).alias("next_date"))
    store = store or CursorStore(paths.cursors)
    before = store.latest(spark)
    seq = None if before is None or before[2] is None else before[2] + 1

    # Publishing, the failure report and the new cursor snapshot's files are
    # independent writes and run as concurrent Spark jobs.  The snapshot only
    # becomes current with its commit, after publishing has succeeded.
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=3) as pool:
        published = pool.submit(
            inherit(publish or (lambda ordered: publish_files(ordered, paths.messages, topic, seq))),
            in_publishing_order(records).select(*schema.OBSERVATION_COLUMNS),
        )
        reported = pool.submit(
            inherit(lambda: failed_pairs(fetched).write.mode("errorifexists").parquet(paths.failures))
        )
        staged = pool.submit(
            inherit(store.stage), spark, C.merge_cursors(stored_cursors, successes)
        )
        last_seq = published.result()
        reported.result()
        staged_snapshot = staged.result()
    snapshot = store.commit(spark, staged_snapshot, run_date=as_of, attempt=attempt, last_seq=last_seq)
    advanced = C.advance_cursors(fetched, as_of)
    saved = store.read(spark).select("city", parse_day("next_date").alias("next_date"))
    return RunResult(
        fetched=fetched,
        records=records,
        failures=spark.read.parquet(paths.failures),
        advanced=advanced,
        saved=saved,
        snapshot_id=snapshot,
    )


def catch_up(
    spark: SparkSession,
    cities: DataFrame,
    first_cursors: DataFrame,
    transport,
    run_dates: list[dt.date],
    lookback: int,
    root: str,
    topic: str = TOPIC,
) -> DataFrame:
    """Run the backfill once per run date, in order, each from the cursors the last one saved.

    Each attempt at a run writes its replies and failures under
    ``run_date=<day>/attempt=<id>``; messages and cursor snapshots are shared
    below ``root``.  A run is complete once its cursor snapshot is committed,
    so calling this again with the same ``root`` after a failure skips the
    complete runs and continues from the last saved cursors; a failed
    attempt's files are never read.  Returns every record published by a
    complete run, with its ``run_date``.
    """
    store = CursorStore(f"{root}/cursors")
    done = {r["run_date"] for r in store.commits(spark).select("run_date").distinct().collect()}
    todo = [d for d in sorted(run_dates) if d not in done]
    if isinstance(transport, RecordedTransport) and not transport.prepared and todo:
        first = min(todo) - dt.timedelta(days=lookback)
        last = max(todo) - dt.timedelta(days=1)
        transport = transport.prepare(spark, f"{root}/recorded-{uuid.uuid4().hex}", first, last)
    cursors = store.read(spark) if done else first_cursors
    for as_of in todo:
        attempt = "a" + uuid.uuid4().hex
        part = f"run_date={as_of.isoformat()}/attempt={attempt}"
        paths = RunPaths(f"{root}/replies/{part}", f"{root}/failures/{part}", f"{root}/messages", store.root)
        run_backfill(spark, cities, cursors, transport, as_of, lookback, paths, topic, store, attempt)
        cursors = store.read(spark)
    fetched = spark.read.parquet(f"{root}/replies")
    complete = store.commits(spark).where(F.col("run_date").isin(list(run_dates))).select("run_date", "attempt")
    return fetched.join(complete, ["run_date", "attempt"], "left_semi").where("usable").select(
        "run_date",
        "city",
        F.col("date").alias("req_date"),
        "fetch_id",
        F.col("reply_date").alias("date"),
        *_VALUE_COLUMNS,
    )
