"""Session helpers: where jobs keep what they write, and a session builder.

Jobs that store intermediate results (fetched replies, published messages,
cursor snapshots) write them below the shared folder that the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be visible to every
executor (HDFS, an object store, a shared mount); a machine-local folder would
lose data whenever an executor goes away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a folder
    that only one machine can see.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/obsflow/{job}/{uuid.uuid4().hex}"


def build_session(app: str = "obsflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution stays on: it coalesces small shuffle partitions and
    splits skewed join partitions at run time.  Times are UTC throughout.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
