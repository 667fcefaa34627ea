"""Tell rows apart by a number that stays the same however often, and in whatever splits, they are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.session import shared_dir


def stored_place() -> Column:
    """A row's number for a DataFrame read from Parquet files, with or without some of its rows and columns left out.

    It is made of the file's name and the row's place in it, so it needs no pass over the rows.
    Rows of a file are numbered in their order.
    """
    return F.shiftright(F.xxhash64("_metadata.file_path"), 2) + F.col("_metadata.row_index")


def placed(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """Each row of ``docs`` as a struct ``row`` with its number ``place``.

    Without a ``place`` such as ``stored_place()``, the numbered rows are written once and read from there.
    """
    row = F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row")
    if place is not None:
        return docs.select(row, place.alias("place"))
    shared_dir(docs.sparkSession)
    return docs.select(row, F.monotonically_increasing_id().alias("place")).checkpoint()
