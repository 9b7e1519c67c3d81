"""Ingest jobs over the stored message log below a folder.

Each function takes ``(spark, folder)``.  The streaming jobs read the log as
a file stream, run to the end of the available input (``availableNow``) and
write below a fresh run folder inside ``spark.checkpoint.dir``.

Beside most functions is a DuckDB statement stating the same result; it
follows Spark's permissive JSON reading: unknown fields are ignored, a
mistyped field is null, ``NaN`` (bare or quoted) is NaN, a date followed by a
time of day keeps its date, and a value that is not a JSON object gives a
record whose columns are all null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schema
from obsflow.functions.messages import encode_key, encode_value
from obsflow.operators import serving as S
from obsflow.session import new_run_dir
from obsflow.sources import messages as M
from obsflow.sources import tables as TB
from obsflow.sources.serving import ServingTable
from obsflow.streaming import ingest as I


#: What the jobs return of a record.
RECORD = [*schema.OBSERVATION_COLUMNS, "seq"]


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.read_files(spark, TB.table_path(folder, TB.MESSAGE_LOG))


def _stream_source(folder: str) -> str:
    # A file stream needs a folder or a glob; the glob also matches a table
    # stored as a single file.
    return TB.table_path(folder, TB.MESSAGE_LOG) + "*"


_NUM = (
    "CASE WHEN json_type(j, '$.{c}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
    "THEN CAST(json_extract(j, '$.{c}') AS DOUBLE) "
    "WHEN json_type(j, '$.{c}') = 'VARCHAR' AND json_extract_string(j, '$.{c}') = 'NaN' "
    "THEN CAST('NaN' AS DOUBLE) END AS {c}"
)

_FIELDS = ",\n       ".join(
    "json_extract_string(j, '$.{c}') AS {c}".format(c=c) if c in ("city", "condition_text")
    else "TRY_CAST(regexp_extract(json_extract_string(j, '$.date'), "
         "'^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$', 1) AS DATE) AS date" if c == "date"
    else _NUM.format(c=c)
    for c in schema.OBSERVATION_COLUMNS
)

def decoded_sql(carried: tuple[str, ...] = ()) -> str:
    """The decoding statement, carrying extra message columns after ``seq``."""
    extra = "".join(f", {c}" for c in carried)
    return f"""
WITH raw AS (
  SELECT seq{extra}, regexp_replace(decode(value), ':\\s*NaN\\b', ': "NaN"', 'g') AS v FROM weather_messages
),
parsed AS (
  SELECT seq{extra}, CASE WHEN json_valid(v) AND json_type(CAST(v AS JSON)) = 'OBJECT' THEN CAST(v AS JSON) END AS j
  FROM raw
)
SELECT {_FIELDS},
       seq{extra}
FROM parsed
"""


DECODED_SQL = decoded_sql()

_ACCEPTED_SQL = f"SELECT * FROM ({DECODED_SQL}) d WHERE city <> '' AND date IS NOT NULL"

_LATEST_SQL = f"""
SELECT * FROM ({_ACCEPTED_SQL}) a
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY seq DESC) = 1
"""


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered message decoded to ``seq`` and the 14 observation columns."""
    return I.decode_messages(_messages(spark, folder)).select(*RECORD)


JSON_DECODE_SQL = DECODED_SQL


def key_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages the keyed table cannot accept: empty or missing city, or no date."""
    _, rejected = S.key_guard(I.decode_messages(_messages(spark, folder)))
    return rejected.select(*RECORD)


KEY_GUARD_SQL = f"SELECT * FROM ({DECODED_SQL}) d WHERE NOT coalesce(city <> '' AND date IS NOT NULL, false)"


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table built from the whole log: per (city, date) the newest accepted record."""
    return I.accepted_latest(I.decode_messages(_messages(spark, folder))).select(*RECORD)


LATEST_PER_KEY_SQL = _LATEST_SQL


def topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log: every message's key and value as UTF-8 text, unparsed, with ``seq``."""
    return M.replay_text(M.read_files(spark, TB.table_path(folder, TB.MESSAGE_LOG)))


TOPIC_REPLAY_SQL = """
SELECT seq, decode(key) AS key, decode(value) AS value FROM weather_messages
"""


def _paths(spark: SparkSession, job: str) -> I.IngestPaths:
    root = new_run_dir(spark, job)
    return I.IngestPaths(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return I.read_stream(spark, _stream_source(folder))


def ingest_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole log into the archive and the keyed table; return the keyed table."""
    table = I.run_ingest(spark, _log_stream(spark, folder), _paths(spark, "ingest_pipeline"))
    return table.read(spark).select(*RECORD)


INGEST_PIPELINE_SQL = _LATEST_SQL


class Interrupted(Exception):
    """Raised by a recovery drill in place of a crash."""


def checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery drill: an ingest that breaks off resumes from its checkpoints; return the keyed table.

    The combined query is stopped after it wrote a micro-batch and before it
    committed it, the worst moment.  A merge then runs over what is there, as a
    scheduled one would, and the ingest is started again.  The result must equal
    that of an ingest without the break.
    """
    paths = _paths(spark, "checkpoint_resume")
    table = ServingTable(paths.serving, paths.checkpoint("combined"))

    def write_and_stop(rows: DataFrame, batch_id: int) -> None:
        table.write_batch(rows, batch_id)
        raise Interrupted(f"after writing micro-batch {batch_id}")

    try:
        I.run_ingest(spark, _log_stream(spark, folder), paths, write=write_and_stop, combined=True)
    except Exception as exc:
        if Interrupted.__name__ not in str(exc):
            raise
    table.merge_changes(spark)
    I.run_ingest(spark, _log_stream(spark, folder), paths, combined=True)
    return table.read(spark).select(*RECORD)


CHECKPOINT_RESUME_SQL = _LATEST_SQL


def served_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table's rows of the cities that dashboards asked for on the last day with requests.

    The log is ingested and its changes are merged first; of the merged table
    only the folders that hold a requested city are read.
    """
    table = I.run_ingest(spark, _log_stream(spark, folder), _paths(spark, "served_cities"))
    table.merge_changes(spark)
    requests = TB.read_table(spark, folder, TB.DASHBOARD_REQUESTS)
    last = requests.agg(F.date_trunc("day", F.max("requested_at"))).first()[0]
    asked = requests.where(F.col("requested_at") >= F.lit(last)).where("city <> ''")
    return table.city_rows(spark, asked).select(*RECORD)


SERVED_CITIES_SQL = f"""
SELECT * FROM ({_LATEST_SQL}) t
WHERE city IN (SELECT city FROM dashboard_requests
               WHERE city <> '' AND requested_at >= (SELECT date_trunc('day', max(requested_at)) FROM dashboard_requests))
"""


def archive_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole log into the archive; return the archive (every message, repeats kept)."""
    paths = _paths(spark, "archive_sink")
    records = I.decode_messages(_log_stream(spark, folder))
    I.start_archive(records, paths.archive, paths.checkpoint("archive")).awaitTermination()
    return I.read_archive(spark, paths).select(*RECORD)


ARCHIVE_SINK_SQL = DECODED_SQL


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored daily row as the keyed JSON message that would carry it."""
    stored = TB.read_table(spark, folder, TB.DAILY_TABLE)
    return stored.select(
        "city",
        "date",
        encode_key(F.col("city")).alias("key"),
        encode_value().alias("value"),
    )
