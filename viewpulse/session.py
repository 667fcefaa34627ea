"""Session helpers: where jobs may write, and bounded reads of small tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor shares, as the cluster names it in ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it. On a cluster a
    machine-local folder would be lost with its executor, so the setting must
    exist there. Only a single-machine session (``local`` master), whose
    executors all share one disk, gets a fresh folder of its own when the
    setting is absent.
    """
    directory = None
    try:
        directory = spark.sparkContext.getCheckpointDir()
    except Exception:
        directory = None
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        directory = tempfile.mkdtemp(prefix="viewpulse-") + "/checkpoints"
        try:
            spark.sparkContext.setCheckpointDir(directory)
        except Exception:
            spark.conf.set("spark.checkpoint.dir", directory)
    return directory.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/viewpulse/{job}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows``, written once to a folder of ``job`` and read from there."""
    folder = run_dir(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay until Spark's driver happens to collect garbage, so a job of
    many steps holds the shuffles of all of them. Only for queries that run once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that is small by design, refusing one that has grown past ``max_rows``.

    Used for fixed lookup tables (pull calendar, upload cohorts, genre taxonomy)
    whose rows become column expressions.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it must stay a small lookup table")
    return rows
