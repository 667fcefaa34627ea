"""Tables written one micro-batch at a time, exactly once.

A streaming query hands each micro-batch to ``foreachBatch`` with its batch id;
after a restart the same id can be handed over again. :func:`write_batch`
writes the batch's rows to a fresh attempt folder and then records a commit
naming it; a batch id that already has a commit is skipped. Readers see only
committed attempts, one per batch id, so a replayed or half-written batch is
never counted twice and nothing has to be deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.sources.store import markers, write_marker


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to the committed attempt folder."""
    done: dict[int, str] = {}
    for name in sorted(markers(spark, f"{root}/_commits")):
        if name.startswith("batch-"):
            _, batch, attempt = name.split("-", 2)
            done[int(batch)] = f"{root}/data/batch_id={int(batch)}/attempt={attempt}"
    return done


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one micro-batch's rows below ``root`` unless that batch id is committed. True if written."""
    spark = df.sparkSession
    if batch_id in committed_batches(spark, root):
        return False
    attempt = uuid.uuid4().hex
    df.write.parquet(f"{root}/data/batch_id={batch_id}/attempt={attempt}")
    write_marker(spark, f"{root}/_commits", f"batch-{batch_id}-{attempt}", dt.datetime.now(dt.timezone.utc).isoformat())
    return True


def read_batches(spark: SparkSession, root: str, schema: str | None = None, after: int | None = None) -> DataFrame | None:
    """Committed batches below ``root`` (those after batch ``after`` if given) with their ``batch_id``.

    None when there are none.
    """
    paths = [p for b, p in sorted(committed_batches(spark, root).items()) if after is None or b > after]
    if not paths:
        return None
    reader = spark.read.option("basePath", f"{root}/data")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths).withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt")
