"""CSV files: snapshot exports, the wide statistics table, feature tables and reports.

One dialect is used both ways: a header row, ``"`` as quote and as escape
(quotes inside a value are doubled), multi-line values quoted, and no trimming
of outer spaces. Empty strings and NULLs both read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from viewpulse.functions import format_tag_list
from viewpulse.operators.series_rows import stack

CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Column names of the wide statistics table as the feature job binds them, by position.
STATS_COLUMNS = [
    "video_id",
    "view22",
    "like_22",
    "subscriber_count",
    "comment_22",
    "view23",
    "like_23",
    "comment_23",
    "view_24",
    "like_24",
    "comment_24",
    "view_24_23",
    "like_24_23",
    "comment_24_23",
    "view_25_9",
    "like_25_9",
    "comment_25_9",
    "view_25_17",
    "like_25_17",
    "comment_25_17",
    "view_26",
    "like_26",
    "comment_26",
]
STATS_SCHEMA = StructType(
    [StructField(c, StringType() if c == "video_id" else LongType(), True) for c in STATS_COLUMNS]
)


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot CSV by header, every column as text; a blank-named leading index column is dropped."""
    df = spark.read.options(**CSV_DIALECT).csv(path)
    index_cols = [c for c in df.columns if c == "_c0" or c.strip() == ""]
    return _empty_as_null(df.drop(*index_cols))


def read_snapshot_series(spark: SparkSession, pulls: list[tuple[str, str]]) -> DataFrame:
    """Snapshot CSV files of a series, in series order, as one long table of text columns.

    ``pulls`` lists ``(label, path)`` per pull; each row gets its pull's place in
    the list as ``snapshot_idx`` and the pull's ``label``. Files may differ in
    column order; columns are matched by name.
    """
    frames = [
        read_snapshot_csv(spark, path).select("*", F.lit(i).alias("snapshot_idx"), F.lit(label).alias("label"))
        for i, (label, path) in enumerate(pulls)
    ]
    return stack(*frames)


def read_stats_csv(spark: SparkSession, path: str, schema: StructType = STATS_SCHEMA) -> DataFrame:
    """The wide statistics CSV bound by position to ``schema``; an unparsable number is NULL, the row kept."""
    return spark.read.options(**CSV_DIALECT).option("mode", "PERMISSIVE").schema(schema).csv(path)


def read_feature_csv(spark: SparkSession, path: str, null_token: str = "_") -> DataFrame:
    """A feature or summary CSV with inferred types, where ``null_token`` means missing."""
    return spark.read.options(**CSV_DIALECT).option("inferSchema", "true").option("nullValue", null_token).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, null_token: str | None = None) -> None:
    """Write ``df`` as CSV with a header in the shared dialect; fails if ``path`` exists.

    ``single_file`` gathers the rows into one part, for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.options(**CSV_DIALECT).mode("errorifexists")
    if null_token is not None:
        writer = writer.option("nullValue", null_token)
    writer.csv(path)


SNAPSHOT_ORDER = [
    "channel_id",
    "video_id",
    "video_title",
    "video_tags",
    "video_description",
    "upload_date",
    "view_count",
    "like_count",
    "subscriber_count",
    "comment_count",
    "duration_count",
]


def export_catalog_csv(catalog: DataFrame, path: str, index: bool = False, single_file: bool = False) -> None:
    """Write a typed catalog in the snapshot format, which :func:`read_snapshot_csv` reads back.

    Tags are printed as a list literal of single-quoted strings, dates as
    ``yyyy-MM-dd``, numbers as plain text. With ``index`` a blank-named leading
    column holds a unique row number (unique, not dense).
    """
    cols = []
    for c in SNAPSHOT_ORDER:
        dtype = dict(catalog.dtypes)[c]
        if c == "video_tags" and dtype.startswith("array"):
            cols.append(format_tag_list(c).alias(c))
        elif dtype == "date":
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    if index:
        cols.insert(0, F.monotonically_increasing_id().cast("string").alias(" "))
    write_csv(catalog.select(*cols), path, single_file=single_file)
