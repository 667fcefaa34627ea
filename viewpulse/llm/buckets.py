"""Deal rows that share a bucket to tasks, however large the bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.session import run_dir

#: One in so many members is counted to find the large buckets.
SAMPLED = 64


def dealt_by_bucket(placed: DataFrame, member: str, size: int) -> DataFrame:
    """``placed`` with a column ``unit`` in place of ``bucket``; any two members of a bucket share a unit.

    A bucket of at most about ``size`` rows is one unit. A larger one is split into
    parts by its members' hash, and each pair of parts is a unit. Sizes are estimated from
    a sample of the members, so that not all rows have to be counted; an estimate changes how rows are dealt,
    never which of them meet. A member may stand in a bucket several times; it counts once. The few large buckets are written, so that Spark knows their size when it joins them.
    """
    spark, folder = placed.sparkSession, run_dir(placed.sparkSession, "buckets")
    sample = placed.where(F.pmod(F.xxhash64(member, F.lit(2)), F.lit(SAMPLED)) == 0)
    large = sample.groupBy("bucket").agg((F.count_distinct(member) * SAMPLED).alias("count")).where(F.col("count") > size)
    large.select("bucket", F.ceil(F.col("count") / size).cast("int").alias("parts")).write.parquet(folder)
    dealt = placed.join(spark.read.parquet(folder), "bucket", "left")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member, F.lit(1)), "parts").cast("int"))
    columns = [name for name in placed.columns if name != "bucket"]
    # A plain sequence is exploded in compiled code, unlike one that a lambda changes; most rows are not in a large bucket.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    pair = F.xxhash64("bucket", F.least("other", "part"), F.greatest("other", "part"))
    return dealt.select(*columns, F.when(F.col("parts").isNull(), F.col("bucket")).otherwise(pair).alias("unit"))
