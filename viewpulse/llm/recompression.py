"""Remove word sequences that an earlier document already holds, found by recompression.

Texts are rewritten in rounds: runs of one symbol become one symbol, then pairs
of symbols from two halves of the alphabet do. New symbols are named by hash, so
a name means the same everywhere, and equal passages get equal symbols except
near their ends. The highest symbol that a window's own words determine is its
anchor (see ``shared_windows``); windows that share it are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.places import placed, stored_place
from viewpulse.llm.shared_windows import RUNS, covered, listed, repeated_spans, runs_of, squeezed, stretch_names

WINDOW = 13
#: More rounds need more than WINDOW words to determine a symbol, so few windows would share one.
ROUNDS = 1
#: Words worked on at a time.
SLICE = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Documents without an id come after all others.
LAST = (1 << 63) - 1


class Symbols(NamedTuple):
    """Names of consecutive symbols, and the words ``[start, end)`` that determine each."""

    names: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _named(*parts: np.ndarray | int) -> np.ndarray:
    name = np.uint64(1)
    for part in parts:
        name = (name ^ np.asarray(part, np.uint64)) * MIX
        name = name ^ (name >> np.uint64(29))
    return name


def _joined(symbols: Symbols, first: np.ndarray, names: np.ndarray, alone: np.ndarray | bool = True) -> Symbols:
    """Symbols made of those from each ``first`` to the next; neighbours help to determine those that are ``alone``."""
    last = np.append(first[1:], len(symbols.names)) - 1
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(symbols.names) - 1)
    start = np.where(first > 0, symbols.start[before], -1)
    end = np.where(last < len(symbols.names) - 1, symbols.end[after], symbols.end[-1] + 1)
    return Symbols(names, np.where(alone, start, symbols.start[first]), np.where(alone, end, symbols.end[last]))


def compress_runs(symbols: Symbols) -> Symbols:
    """Each run of one symbol becomes one symbol, named by it and its length."""
    first = np.flatnonzero(np.concatenate([[True], symbols.names[1:] != symbols.names[:-1]]))
    count = np.diff(np.append(first, len(symbols.names)))
    names = symbols.names[first]
    return _joined(symbols, first, np.where(count > 1, _named(names, count), names))


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """A symbol of the left half of the alphabet and a following one of the right half become one symbol."""
    right = _named(symbols.names, level) >> np.uint64(63) == 1
    head = np.append(~right[:-1] & right[1:], False)
    first = np.flatnonzero(~np.concatenate([[False], head[:-1]]))
    names, paired = symbols.names[first], head[first]
    names = np.where(paired, _named(names, symbols.names[np.minimum(first + 1, len(head) - 1)], level), names)
    return _joined(symbols, first, names, ~paired)


def anchors_of(words: np.ndarray) -> np.ndarray:
    """For each window of WINDOW words, the highest symbol that they determine, the largest name among equals.

    The name covers the words around the symbol that helped to determine it, which tells common symbols apart.
    """
    name = stretch_names(words)
    places = np.arange(len(words))
    symbols = Symbols(words, places, places + 1)
    best = np.zeros((WINDOW + 1, len(words)), np.uint64)
    for level in range(ROUNDS + 1):
        if level:
            symbols = compress_pairs(compress_runs(symbols), level)
        fits = (symbols.end - symbols.start <= WINDOW) & (symbols.start >= 0) & (symbols.end <= len(words))
        start, end = symbols.start[fits], symbols.end[fits]
        value = np.uint64(level) << np.uint64(62) | name(start, end) >> np.uint64(2)
        np.maximum.at(best, (end - start, start), value)
    found = best[1]
    for size in range(2, WINDOW + 1):
        found = np.maximum(np.maximum(found[:-1], found[1:]), best[size, : len(words) - size + 1])
    return found


def _window_names(words: np.ndarray) -> np.ndarray:
    return _named(*(words[k : len(words) - WINDOW + 1 + k] for k in range(WINDOW)))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(parts: list[tuple[int, int, int, list[bytes]]]) -> pa.RecordBatch:
        sizes = np.array([len(part) for *_, part in parts])
        ends = np.cumsum(sizes)
        words = _hashes([word for *_, part in parts for word in part])
        anchors, windows = anchors_of(words), _window_names(words)
        valid = np.ones(len(anchors), bool)
        for end in ends[:-1]:
            valid[max(0, end - WINDOW + 1) : end] = False
        starts, counts = runs_of(anchors, valid)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(windows * (anchors | np.uint64(1)))])
        run = _named(windows[starts], windows[starts + counts - 1], counts, sums[starts + counts] - sums[starts])
        which = np.searchsorted(ends, starts, "right")
        place, rank, offset = (np.array([part[k] for part in parts], np.int64)[which] for k in range(3))
        start = starts - (ends - sizes)[which] + offset
        columns = [anchors[starts].view(np.int64), run.view(np.int64), place, rank, start, counts.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "run", "place", "rank", "start", "count"])

    parts, held, step = [], 0, SLICE - WINDOW
    for batch in batches:
        columns = [batch.column("place").to_pylist(), batch.column("rank").to_pylist()]
        for place, rank, text in zip(*columns, batch.column("text").cast(pa.binary()).to_pylist()):
            words = (text or b"").split()
            for at in range(0, len(words) - WINDOW + 1, step):
                part = words[at : at + step + WINDOW - 1]
                if held + len(part) > SLICE:
                    yield rows(parts)
                    parts, held = [], 0
                parts.append((place, rank, at, part))
                held += len(part)
    if parts:
        yield rows(parts)


def _cut(text: bytes, wanted: dict[str, np.ndarray]) -> list[bytes]:
    """Names of the windows of each run."""
    names = _window_names(_hashes(text.split()))
    return [names[start : start + count].tobytes() for start, count in zip(wanted["start"], wanted["count"])]


def _repeats(rows: list[dict]) -> list[np.ndarray]:
    """Which windows of each run a document of lower rank holds too."""
    names = np.frombuffer(b"".join(row["content"] for row in rows), np.uint64)
    counts = [row["count"] for row in rows]
    rank = np.repeat([row["rank"] for row in rows], counts)
    _, window = np.unique(names, return_inverse=True)
    lowest = np.full(len(names), LAST)
    np.minimum.at(lowest, window, rank)
    return np.split(lowest[window] < rank, np.cumsum(counts)[:-1])


def without_earlier_passages(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining words ``kept``, joined by one space, for every row of ``docs``.

    Each word goes that is covered by a window of WINDOW words which also starts in a document
    with a smaller id. Words are runs of characters other than ASCII white space.
    A null text has none. Rows without an id come last and don't
    affect each other, nor do rows of the same id. ``place`` tells rows apart (see ``places.placed``).
    """
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("rank")
    rows = placed(docs.select("doc_id", "text"), place).select("row.*", "place").select("*", rank)
    packed = rows.select("doc_id", "place", squeezed(F.col("text")).alias("text"))
    runs = rows.select("place", "rank", "text").mapInArrow(_text_runs, RUNS)
    spans = repeated_spans(packed.select("place", "text"), runs, True, _cut, _repeats)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id"), batch.column("text"), listed(batch.column("spans"))):
                words = zstandard.decompress(text.as_py()).split()
                gone = covered(spans, WINDOW, len(words)).tolist()
                kept = [word for word, out in zip(words, gone) if not out]
                rows.append((doc.as_py(), len(words), len(words) - len(kept), b" ".join(kept)))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    joined = packed.join(spans, "place", "left").select(F.col("doc_id").cast("bigint"), "text", "spans")
    return joined.mapInArrow(removed, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one holds them, and a digest of what is left."""
    cut = without_earlier_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), stored_place())
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
