"""Ingest jobs: against DuckDB, the wire format round trip, and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from obsflow import schema
from obsflow.functions.messages import decode_value, encode_value
from obsflow.plans import ingest
from obsflow.sources import messages as M
from obsflow.sources import serving
from obsflow.streaming import ingest as I

from .conftest import as_rows, duck_for

NAMES = ["json_decode", "key_guard", "latest_per_key", "topic_replay", "ingest_pipeline", "archive_sink",
         "checkpoint_resume", "served_cities"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(ingest, name)(spark, folder)
    expected = duck_for(folder).sql(getattr(ingest, name.upper() + "_SQL"))
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    assert as_rows(df.collect()) == as_rows(expected.fetchall())


def test_decode_undoes_encode(spark, data_root):
    folder = os.path.join(data_root, "odd")
    stored = spark.read.parquet(os.path.join(folder, "daily_weather.parquet")).select(*schema.OBSERVATION_COLUMNS)
    encoded = ingest.json_encode(spark, folder)
    decoded = encoded.select(decode_value(F.col("value")).alias("r")).select("r.*")
    assert stored.exceptAll(decoded).count() == 0 and decoded.exceptAll(stored).count() == 0
    assert encoded.where(F.col("key") != F.encode(F.col("city"), "UTF-8")).count() == 0


def test_encode_writes_nulls(spark):
    row = spark.createDataFrame([("X", None)], "city string, date date")
    full = row.select(*[F.col(c) if c in row.columns else F.lit(None).cast("double").alias(c)
                        for c in schema.OBSERVATION_COLUMNS])
    text = full.select(encode_value().cast("string")).first()[0]
    assert '"date":null' in text and '"humidity":null' in text


def test_decode_edge_cases(spark):
    # Made-up message values covering the permissive parsing rules.
    values = [
        '{"city": "A", "date": "2022-01-22", "humidity": 80}',
        '{"City": "A", "date": "2022-01-22"}',
        '{"city": "A", "date": "2022-01-22", "max_temp_c": "7.5", "min_temp_c": 1}',
        '{"city": "A", "date": "2022-13-45", "humidity": 1}',
        '{"city": "A", "date": "2022-01-22 10:11:12"}',
        '{"city": "A", "date": "2022-01-22", "humidity": NaN}',
        'null', '{}', '{"city": "A"', '[{"city": "A"}]', '', None,
    ]
    msgs = spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)],
                                 "seq bigint, value binary")
    got = {r["seq"]: r for r in I.decode_messages(msgs).collect()}
    assert got[0]["humidity"] == 80.0
    assert got[1]["city"] is None and got[1]["date"] == dt.date(2022, 1, 22)
    assert got[2]["max_temp_c"] is None and got[2]["min_temp_c"] == 1.0 and got[2]["city"] == "A"
    assert got[3]["date"] is None and got[3]["humidity"] == 1.0
    assert got[4]["date"] == dt.date(2022, 1, 22)
    assert got[5]["humidity"] != got[5]["humidity"]
    for seq in range(6, 12):
        assert all(got[seq][c] is None for c in schema.OBSERVATION_COLUMNS)


def _write_messages(spark, folder, rows):
    """Append made-up messages ``(seq, city, day, humidity)`` to a message folder."""
    data = [
        (seq, city.encode(), ('{"city": "%s", "date": "%s", "humidity": %s}' % (city, day, hum)).encode(),
         "t", 0, seq, dt.datetime(2024, 1, 1))
        for seq, city, day, hum in rows
    ]
    spark.createDataFrame(data, M.MESSAGE).write.mode("append").parquet(folder)


def test_restart_replay_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{root}/log"
    paths = I.IngestPaths(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")
    _write_messages(spark, source, [(1, "A", "2024-01-05", 10), (2, "A", "2024-01-06", 20), (3, "B", "2024-01-05", 30)])
    I.run_ingest(spark, I.read_stream(spark, source), paths)
    # After a restart: a correction of an old day, a very late day, and a stale repeat.
    _write_messages(spark, source, [(4, "A", "2024-01-05", 11), (5, "A", "2023-02-01", 40), (0, "B", "2024-01-05", 99)])
    table = I.run_ingest(spark, I.read_stream(spark, source), paths)
    served = {(r["city"], str(r["date"])): r["humidity"] for r in table.read(spark).collect()}
    assert served == {("A", "2024-01-05"): 11.0, ("A", "2024-01-06"): 20.0, ("B", "2024-01-05"): 30.0,
                      ("A", "2023-02-01"): 40.0}
    assert spark.read.parquet(paths.archive).count() == 6
    # A rerun with nothing new changes nothing.
    table = I.run_ingest(spark, I.read_stream(spark, source), paths)
    assert table.read(spark).count() == 4 and spark.read.parquet(paths.archive).count() == 6
    # Replaying a batch id overwrites that batch's own changes only.
    stored = spark.read.parquet(f"{paths.serving}/changes").where("batch = 0").drop("batch")
    table.write_batch(spark.createDataFrame(stored.collect(), stored.schema), 0)
    assert table.read(spark).count() == 4
    table.merge_changes(spark)
    assert sorted(map(tuple, table.read(spark).select("city", "humidity").collect())) == sorted(
        [("A", 11.0), ("A", 20.0), ("B", 30.0), ("A", 40.0)]
    )


def test_ingest_fails_when_either_sink_fails(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{root}/log"
    _write_messages(spark, source, [(1, "A", "2024-01-05", 10)])
    paths = I.IngestPaths(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")

    def broken(self, rows, batch_id):
        raise OSError("keyed table unavailable")

    monkeypatch.setattr(I.ServingTable, "write_batch", broken)
    with pytest.raises(Exception):
        I.run_ingest(spark, I.read_stream(spark, source), paths)


def test_merge_that_breaks_off_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{root}/log"
    paths = I.IngestPaths(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")
    _write_messages(spark, source, [(1, "A", "2024-01-05", 10), (2, "B", "2024-01-05", 20)])
    table = I.run_ingest(spark, I.read_stream(spark, source), paths)
    # Half-written folders that a crash leaves: a part of a merge, and a commit without its file.
    table.read(spark).where("city = 'A'").write.parquet(f"{paths.serving}/merged/half")
    os.makedirs(f"{paths.serving}/commits/half/_temporary")
    assert {r["city"] for r in table.read(spark).collect()} == {"A", "B"}
    table.merge_changes(spark)
    _write_messages(spark, source, [(3, "A", "2024-01-05", 12), (4, "C", "2024-01-07", 30)])
    table = I.run_ingest(spark, I.read_stream(spark, source), paths)
    table.merge_changes(spark)
    assert {(r["city"], r["humidity"]) for r in table.read(spark).collect()} == {("A", 12.0), ("B", 20.0), ("C", 30.0)}


def test_small_micro_batches_give_the_same_table_through_any_writer(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{root}/log"
    for seq in range(4):
        _write_messages(spark, source, [(seq, "A", "2024-01-05", seq), (seq + 10, "B", f"2024-01-0{seq + 1}", seq)])
    stored = []
    paths = I.IngestPaths(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")
    files = len([f for f in os.listdir(source) if f.startswith("part-")])
    I.run_ingest(spark, I.read_stream(spark, source, max_files=1), paths, write=lambda rows, batch_id: stored.append((batch_id, rows.collect())))
    assert len(stored) == files > 1
    newest = {(r["city"], r["date"]): r["humidity"] for _, rows in stored for r in sorted(rows, key=lambda r: r["seq"]) if r["city"] == "B"}
    assert sorted(newest.values()) == [0.0, 1.0, 2.0, 3.0]


def _ingest_paths():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{root}/log", I.IngestPaths(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")


def _served(table, spark):
    return {(r["city"], r["humidity"]) for r in table.read(spark).collect()}


@pytest.mark.parametrize("combined", [False, True])
def test_merge_leaves_a_half_written_batch_to_its_replay(spark, combined):
    source, paths = _ingest_paths()
    _write_messages(spark, source, [(1, "A", "2024-01-05", 10)])
    table = I.run_ingest(spark, I.read_stream(spark, source), paths, combined=combined)
    _write_messages(spark, source, [(2, "B", "2024-01-05", 20), (3, "C", "2024-01-05", 30)])

    def half(rows, batch_id):
        table.write_batch(rows.where("city = 'B'"), batch_id)
        raise OSError("stopped half-way")

    with pytest.raises(Exception, match="stopped half-way"):
        I.run_ingest(spark, I.read_stream(spark, source), paths, write=half, combined=combined)
    assert _served(table, spark) == {("A", 10.0)}
    if combined:
        assert [r["city"] for r in I.read_archive(spark, paths, combined).collect()] == ["A"]
    table.merge_changes(spark)
    I.run_ingest(spark, I.read_stream(spark, source), paths, combined=combined)
    assert _served(table, spark) == {("A", 10.0), ("B", 20.0), ("C", 30.0)}
    assert sorted(r["city"] for r in I.read_archive(spark, paths, combined).collect()) == ["A", "B", "C"]


def test_stream_that_starts_anew_adds_to_the_merged_table(spark):
    source, paths = _ingest_paths()
    _write_messages(spark, source, [(1, "A", "2024-01-05", 10)])
    I.run_ingest(spark, I.read_stream(spark, source), paths).merge_changes(spark)
    again = I.IngestPaths(paths.archive + "2", paths.serving, paths.checkpoints + "2")
    _write_messages(spark, source, [(2, "B", "2024-01-05", 20)])
    table = I.run_ingest(spark, I.read_stream(spark, source), again)
    assert _served(table, spark) == {("A", 10.0), ("B", 20.0)}
    table.merge_changes(spark)
    assert _served(table, spark) == {("A", 10.0), ("B", 20.0)}


def test_few_cities_read_few_folders_of_the_merged_table(spark, monkeypatch):
    monkeypatch.setattr(serving, "BUCKET_ROWS", 2)
    source, paths = _ingest_paths()
    cities = [f"City {i}" for i in range(40)]
    _write_messages(spark, source, [(i, c, "2024-01-05", i) for i, c in enumerate(cities)])
    table = I.run_ingest(spark, I.read_stream(spark, source), paths)
    table.merge_changes(spark)
    _write_messages(spark, source, [(50, "City 7", "2024-01-05", 50), (51, "City 7", "2024-01-06", 51), (52, "City 8", "2024-01-06", 52)])
    table = I.run_ingest(spark, I.read_stream(spark, source), paths)
    spark.createDataFrame([(c, i) for i, c in enumerate(cities)], "city string, n int").write.parquet(f"{source}-asked")
    rows = table.city_rows(spark, spark.read.parquet(f"{source}-asked").where("n in (7, 9)"))
    assert {(r["city"], r["humidity"]) for r in rows.collect()} == {("City 7", 50.0), ("City 7", 51.0), ("City 9", 9.0)}
    assert "dynamicpruning" in rows._jdf.queryExecution().executedPlan().toString()


def test_broker_order_has_no_ties_and_no_end_date(spark):
    at = dt.datetime(2040, 1, 5)
    value = '{"city": "A", "date": "2040-01-04", "humidity": %d}'
    rows = [(None, (value % p).encode(), "t", p, 7, at) for p in (1, 0)] + [(None, (value % 9).encode(), "t", 1, 6, at)]
    broker = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    for order in ("partition", "offset"):
        records = I.decode_messages(M.from_broker(broker.orderBy(order)))
        assert [r["humidity"] for r in I.accepted_latest(records).collect()] == [1.0]


def test_broker_messages_are_ordered_by_time_across_partitions(spark):
    at = lambda s: dt.datetime(2024, 1, 5, 0, 0, s)
    rows = [(None, b"new", "t", 0, 1, at(9)), (None, b"old", "t", 1, 70, at(3)), (b"A", b"newest", "t", 0, 2, at(9))]
    broker = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [bytes(r["value"]).decode() for r in M.from_broker(broker).orderBy(*schema.ARRIVAL.fieldNames()).collect()] == ["old", "new", "newest"]


def test_combined_mode_matches_two_queries(spark, data_root):
    folder = os.path.join(data_root, "odd")
    source = os.path.join(folder, "weather_messages.parquet*")
    results = {}
    for combined in (False, True):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        paths = I.IngestPaths(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")
        table = I.run_ingest(spark, I.read_stream(spark, source, max_files=1), paths, combined=combined)
        archive = spark.read.parquet(paths.archive).select(*schema.OBSERVATION_COLUMNS, "seq")
        results[combined] = (as_rows(table.read(spark).collect()), as_rows(archive.collect()))
    assert results[True] == results[False]
    assert len(results[True][1]) == spark.read.parquet(os.path.join(folder, "weather_messages.parquet")).count()


def test_later_publishes_win_after_ingest(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{root}/messages"

    def record(humidity):
        values = {c: None for c in schema.OBSERVATION_COLUMNS}
        values.update(city="A", date=dt.date(2024, 1, 5), humidity=humidity)
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.OBSERVATION.fields)
        return spark.createDataFrame([tuple(values[c] for c in schema.OBSERVATION_COLUMNS)], ddl)

    M.publish_files(record(10.0).repartition(4), folder, "t")
    M.publish_files(record(20.0), folder, "t")
    seqs = [r["seq"] for r in M.read_files(spark, folder).orderBy("timestamp", "seq").collect()]
    assert len(seqs) == 2 and len(set(seqs)) == 2
    latest = I.accepted_latest(I.decode_messages(M.read_files(spark, folder))).collect()
    assert [r["humidity"] for r in latest] == [20.0]
