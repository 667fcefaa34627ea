"""Show how quality filters interact: what each removes in every order in which they can be applied.

A document is reduced to the set of filters that it fails, so a part of the
corpus is at most 32 counts. Each count is folded across all orders of the filters with
higher-order functions; the folds are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows without an id come after all others.
LAST = (1 << 63) - 1
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
STEPS = f"array<struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>>"


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def _text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails on its own: too short, repetitive, too many capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failures = {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }
    return sum(failed.cast("int") * _bit(name) for name, failed in failures.items())


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents of each language by the set of filters they fail, as bits.

    Filter E removes copies of a text whose document has a smaller id. Copies
    are counted before they meet, so a text that fills a third of the corpus is a few rows.
    Each id counts once in ``labels``; documents without a label are neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        _text_failures(text).alias("failed"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    kinds = ["digest", "failed", "part", "good", "toxic"]
    copies = marked.groupBy("id", *kinds).agg(F.count("*").alias("n"))
    copies = copies.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"))
    copies = copies.withColumn("lowest", F.min("first").over(Window.partitionBy("digest")))
    stays = F.when(F.col("first") == F.col("lowest"), F.col("n_first")).otherwise(0)
    split = F.array(
        F.struct(F.col("failed"), stays.alias("n")), F.struct((F.col("failed") + _bit("E")).alias("failed"), (F.col("n") - stays).alias("n"))
    )
    counted = copies.select("part", "good", "toxic", F.inline(split))
    total = {"n": F.sum("n"), "good": F.sum(F.col("n") * F.col("good")), "toxic": F.sum(F.col("n") * F.col("toxic"))}
    return counted.groupBy("part", "failed").agg(*(value.alias(name) for name, value in total.items()))


def _folded(failed: Column) -> Column:
    """One struct of counts for each step of each order, for the documents of one row of ``failure_counts``."""

    def follow(order: Column) -> Column:
        def step(done: Column, bit: Column) -> Column:
            fails, before = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(done["applied"]) != 0
            counts = {
                "kept": ~fails & ~before,
                "removed": fails & ~before,
                "redundant": fails & before,
                "unique_fails": failed == bit,
            }
            parts = [F.when(holds, F.col("n")).otherwise(0).alias(name) for name, holds in counts.items()]
            parts += [F.when(counts["removed"], F.col(name)).otherwise(0).alias(f"{name}_lost") for name in ("good", "toxic")]
            return F.struct((done["applied"] + bit).alias("applied"), F.array_append(done["steps"], F.struct(*parts)).alias("steps"))

        nothing = F.struct(F.lit(0).alias("applied"), F.array().cast(STEPS).alias("steps"))
        return F.aggregate(order, nothing, step, lambda done: done["steps"])

    orders = F.lit([[_bit(name) for name in order] for order in ORDERS])
    return F.flatten(F.transform(orders, follow))


def _added(steps: Column) -> Column:
    """The sum of lists of structs, element by element."""

    def add(x: Column, y: Column) -> Column:
        return F.struct(*((x[name] + y[name]).alias(name) for name in COUNTS))

    return F.aggregate(F.slice(steps, 2, F.size(steps)), steps[0], lambda total, more: F.zip_with(total, more, add))


def filter_effects(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language, order of the filters and step: what that step keeps and removes.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.
    A step's filter is the letter at its place in the order: A is for texts under 200 words, B for few distinct
    words, C for many capitals, D for symbols, E for copies of a document with a smaller id. ``redundant`` counts failures already removed,
    ``unique_fails`` documents that fail no other filter, ``good_lost`` and ``toxic_lost`` removed documents with such labels;
    ``shapley`` is what the filter removes over all orders together. A null text counts as
    empty, a null language as an empty name; empty tables have no parts.
    """
    counts = failure_counts(docs, labels)
    parts = counts.groupBy("part").agg(F.collect_list(_folded(F.col("failed"))).alias("steps"))
    steps = parts.select("part", F.posexplode(_added(F.col("steps"))).alias("place", "counts"))
    order = F.element_at(F.lit(ORDERS), F.floor(F.col("place") / len(FILTERS)).cast("int") + 1)
    step = F.col("place") % len(FILTERS) + 1
    named = steps.select("part", order.alias("filter_order"), step.alias("step"), "counts.*")
    over_orders = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(over_orders))


def document_filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of five filters on the stored documents, in all 120 orders."""
    return filter_effects(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))
