"""Find windows of a fixed length that occur more than once, without comparing or moving every window.

Each window gets an anchor that depends on its content alone, so equal windows
have equal anchors wherever they stand. Neighbouring windows mostly share one;
such a run of windows is one row. Rows meet by anchor: a run that also occurs
elsewhere is settled by its hash, and only runs that share an anchor but differ
are looked at window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.buckets import dealt_by_bucket

RUNS = "anchor bigint, run bigint, place bigint, rank bigint, start bigint, count int"
#: Rows of one anchor held at a time while runs are sifted.
HELD = 500_000
SPLIT = 4096


def squeezed(text: Column) -> Column:
    """A text's UTF-8 bytes under zstandard, to move it between tasks; a null text counts as empty."""

    def squeeze(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.array([pack(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    squeeze.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(squeeze, "binary")(text)


def runs_of(anchors: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run of one anchor; invalid windows belong to none."""
    edge = np.flatnonzero((anchors[1:] != anchors[:-1]) | (valid[1:] != valid[:-1])) + 1
    starts = np.concatenate([[0], edge]).astype(np.int64)[: len(anchors)]
    counts = np.diff(np.append(starts, len(anchors)))
    return starts[valid[starts]], counts[valid[starts]]


def sifted(runs: DataFrame, first_rank_stays: bool) -> DataFrame:
    """Runs that matter, with ``gone`` (all its windows are repeats) and ``look`` (compare its windows with its anchor's).

    A repeated run is gone; with ``first_rank_stays`` only where its rank is above the run's smallest.
    Without it, a rank above 0 says that a run may hold repeats of its own.
    """

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = None, 0
        for batch in batches:
            held = pa.concat_batches([held, batch]) if held else batch
            anchors = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if whole:
                yield judged(held.slice(0, whole), seen, False)
                held, seen = held.slice(whole), 0
            elif len(held) > HELD:
                runs = held.column("run").to_numpy()
                last = int(np.searchsorted(runs, runs[-1]))
                if last < len(held) - 1:
                    yield judged(held, seen, True)
                    held, seen = held.slice(last, 1), 1
        if held:
            yield judged(held, seen, False)

    def judged(rows: pa.RecordBatch, seen: int, more: bool) -> pa.RecordBatch:
        anchor, run, rank = (rows.column(name).to_numpy() for name in ("anchor", "run", "rank"))
        new_run = np.concatenate([[True], (run[1:] != run[:-1]) | (anchor[1:] != anchor[:-1])])[: len(rows)]
        first = np.flatnonzero(new_run)
        sizes = np.diff(np.append(first, len(rows)))
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(rows)]
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group[first], minlength=group[-1] + 1 if len(group) else 0)[group] > 1
        if first_rank_stays:
            lowest = np.repeat(rank[first], sizes)
            gone, look = rank > lowest, rank == lowest
        else:
            gone, look = np.repeat(sizes > 1, sizes), new_run
        look = look & (several | more | bool(seen) | ((rank > 0) & (not first_rank_stays)))
        keep = gone | look
        keep[:seen] = False
        out = pa.RecordBatch.from_arrays(
            [*(rows.column(name) for name in ("anchor", "place", "rank", "start", "count")), pa.array(gone), pa.array(look)],
            ["anchor", "place", "rank", "start", "count", "gone", "look"],
        )
        return out.filter(pa.array(keep))

    dealt = runs.repartition("anchor").sortWithinPartitions("anchor", "run", "rank", "place", "start")
    return dealt.mapInArrow(sift, "anchor bigint, place bigint, rank bigint, start bigint, count int, gone boolean, look boolean")


def repeated_spans(
    texts: DataFrame,
    runs: DataFrame,
    first_rank_stays: bool,
    content: Callable[[bytes, dict[str, np.ndarray]], list[bytes]],
    compare: Callable[[list[dict]], list[np.ndarray]],
) -> DataFrame:
    """``(place, spans)`` with the first window and number of windows of each repeated stretch.

    ``texts`` has ``place`` and squeezed ``text``. ``content`` cuts what ``compare``
    needs of given runs from a text; ``compare`` gets runs that share an anchor and
    marks the windows of each that are repeats.
    """
    found = sifted(runs, first_rank_stays).checkpoint()
    looks = found.where("look").select(F.col("anchor").alias("bucket"), "place", "rank", "start", "count")
    units = dealt_by_bucket(looks.withColumn("member", F.xxhash64("place", "start")), "member", SPLIT)
    wanted = units.groupBy("place").agg(F.collect_list(F.struct("unit", "rank", "start", "count")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text, wanted in zip(batch.column("place"), batch.column("text"), listed(batch.column("wanted"))):
                parts = content(zstandard.decompress(text.as_py()), wanted)
                columns = [pa.array(wanted[name], pa.int64()) for name in ("unit", "rank", "start", "count")]
                columns += [pa.array(np.full(len(parts), place.as_py())), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["unit", "rank", "start", "count", "place", "content"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > 1 << 19 and row["unit"] != rows[-1]["unit"]:
                    yield marked(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["content"])
        if rows:
            yield marked(rows)

    def marked(rows: list[dict]) -> pa.RecordBatch:
        place, start, count = [], [], []
        for row, repeats in zip(rows, compare(rows)):
            if repeats.any():
                first, length = runs_of(repeats, repeats)
                place += [row["place"]] * len(first)
                start += (first + row["start"]).tolist()
                count += length.tolist()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (place, start, count)], ["place", "start", "count"])

    parts = texts.join(wanted, "place").select("place", "text", "wanted")
    parts = parts.mapInArrow(cut, "unit bigint, rank bigint, start bigint, count bigint, place bigint, content binary")
    dealt = parts.repartition("unit").sortWithinPartitions("unit")
    single = dealt.mapInArrow(compared, "place bigint, start bigint, count bigint")
    spans = found.where("gone").select("place", "start", F.col("count").cast("bigint").alias("count")).union(single)
    return spans.groupBy("place").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def listed(column: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """The structs of each row's list as one array per field; a null list is empty."""
    values = column.flatten()
    fields = {field.name: values.field(k).to_numpy(zero_copy_only=False) for k, field in enumerate(values.type)}
    end = 0
    for size in column.value_lengths().fill_null(0).to_pylist():
        start, end = end, end + size
        yield {name: values[start:end] for name, values in fields.items()}


def covered(spans: dict[str, np.ndarray], window: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, spans["start"], 1)
    np.add.at(change, spans["start"] + spans["count"] + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]))


BASE = 0x9E3779B97F4A7C15


@cache
def _base_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, made only in workers that name stretches."""
    return _powers(BASE, 1 << 20), _powers(pow(BASE, -1, 1 << 64), 1 << 20)


def stretch_names(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that names stretches ``[start, end)`` of up to 2^20 values; equal stretches have equal names."""
    powers, inverse = _base_powers()
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[: len(values)])])

    def name(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    return name


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))
