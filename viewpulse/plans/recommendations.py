"""Videos for each listener, learned from what all listeners played."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import run_dir

#: Keys are numbered within so many parts, whose sizes are then added up in one small task.
PARTS = 4096


def numbered(keys: DataFrame, key: str, number: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` with a gapless ``number`` from 0, without sorting all of them in one task."""
    placed = keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("part").count().select("part", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return placed.withColumn("within", within).join(F.broadcast(starts), "part").select(key, (F.col("start") + F.col("within")).cast("int").alias(number))


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def recommend(
    plays: DataFrame, videos: DataFrame, k: int = 10, rank: int = 16, tastes: int = 64, shortlist: int = 500, seed: int = 1
) -> DataFrame:
    """``(user_id, rank, video_id, score)``: up to ``k`` of ``videos`` that each listener of ``plays`` has not played, best first.

    Plays (user_id, video_id; repeats count, NULLs and other videos don't) are factorised into ``rank`` numbers for
    each listener and video. Listeners are grouped into ``tastes``, and every video is scored once for each
    taste; a listener then scores only the ``shortlist`` of theirs, so work grows with listeners plus videos, not with
    their product. A listener who has played the whole shortlist gets nothing. Without plays the result is empty.
    """
    spark, folder = plays.sparkSession, run_dir(plays.sparkSession, "recommendations")
    known = plays.join(videos.select("video_id").distinct(), "video_id", "left_semi")
    counted = known.where("user_id IS NOT NULL").groupBy("user_id", "video_id").agg(F.count("*").cast("float").alias("plays"))
    counted.write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    numbered(counted, "user_id", "user").write.parquet(f"{folder}/users")
    numbered(counted, "video_id", "item").write.parquet(f"{folder}/items")
    users, items = spark.read.parquet(f"{folder}/users"), spark.read.parquet(f"{folder}/items")
    counted.join(users, "user_id").join(items, "video_id").select("user", "item", "plays").write.parquet(f"{folder}/ratings")
    ratings = spark.read.parquet(f"{folder}/ratings")
    if ratings.isEmpty():
        return spark.createDataFrame([], f"user_id {dict(plays.dtypes)['user_id']}, rank int, video_id string, score double")

    model = ALS(
        rank=rank, maxIter=8, regParam=0.1, alpha=5.0, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="plays", seed=seed
    ).fit(ratings)
    model.userFactors.select(F.col("id").alias("user"), "features", array_to_vector("features").alias("point")).write.parquet(f"{folder}/listeners")
    listeners = spark.read.parquet(f"{folder}/listeners")
    groups = KMeans(k=tastes, featuresCol="point", predictionCol="taste", seed=seed).fit(listeners)
    centres = F.lit([[float(x) for x in centre] for centre in groups.clusterCenters()])

    factors = model.itemFactors.join(items, F.col("id") == F.col("item")).select("item", "video_id", "features")
    # A row for each video and taste, reduced to the shortlists before the shuffle.
    fits = factors.select("*", F.posexplode(centres).alias("taste", "centre")).withColumn("fit", _dot(F.col("features"), F.col("centre")))
    best = Window.partitionBy("taste").orderBy(F.desc("fit"), "item")
    listed = fits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= shortlist)
    lists = listed.groupBy("taste").agg(F.collect_list(F.struct("item", "video_id", "features")).alias("listed"))

    heard = ratings.groupBy("user").agg(F.collect_set("item").alias("heard"))
    placed = groups.transform(listeners).select("user", "features", "taste").join(heard, "user").join(F.broadcast(lists), "taste")
    fresh = F.filter("listed", lambda video: ~F.array_contains("heard", video["item"]))
    # Sorting ascending by the negative score puts ties in order of the video's id.
    scored = F.transform(fresh, lambda video: F.struct((-_dot(video["features"], F.col("features"))).alias("score"), video["video_id"].alias("video_id")))
    top = placed.select("user", F.posexplode(F.slice(F.array_sort(scored), 1, k)).alias("place", "video"))
    return top.join(users, "user").select(
        "user_id", (F.col("place") + 1).alias("rank"), F.col("video.video_id").alias("video_id"), (-F.col("video.score")).alias("score")
    )
