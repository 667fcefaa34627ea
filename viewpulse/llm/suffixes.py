"""Remove long byte strings that repeat anywhere in a corpus.

Windows of bytes meet by their smallest hash of a shorter string (see
``shared_windows``). Where runs of windows share it but differ, a suffix array
of their text is built. In suffix order, windows that are equal stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.places import placed, stored_place
from viewpulse.llm.shared_windows import RUNS, covered, listed, repeated_spans, runs_of, squeezed, stretch_names

WINDOW = 200
#: Bytes hashed for an anchor.
GRAM = 56
#: Bytes of text worked on at a time.
SLICE = 1 << 20
#: Bits of an anchor that hold its place in a slice while the smallest is sought.
PLACES = np.uint64(SLICE - 1)
#: A byte that UTF-8 never has, so no match crosses it.
NO_TEXT = b"\xff"
RANDOM = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window of ``width`` values."""
    size = len(values) - width + 1
    padded = np.pad(values, (0, -len(values) % width), constant_values=~np.uint64(0)).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:size], before[width - 1 : width - 1 + size])


def _slice_runs(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, hash, whether the anchor recurs, first window and number of windows of each run.

    ``ends`` are the ends of the texts joined in ``text``.
    """
    name = stretch_names(RANDOM[np.frombuffer(text, np.uint8)])
    places = np.arange(len(text) - GRAM + 1)
    grams = name(places, places + GRAM)
    lowest = _lowest(grams & ~PLACES | np.arange(len(grams), dtype=np.uint64), WINDOW - GRAM + 1)
    anchors, moves = lowest & ~PLACES, np.concatenate([[0], np.cumsum(lowest[1:] != lowest[:-1])])
    valid = np.ones(len(anchors), bool)
    for end in ends[:-1]:
        valid[max(0, end - WINDOW + 1) : end] = False
    starts, counts = runs_of(anchors, valid)
    whole = name(starts, starts + counts + WINDOW - 1)
    periodic = moves[starts + counts - 1] > moves[starts]
    return anchors[starts].view(np.int64), whole.view(np.int64), periodic.astype(np.int64), starts, counts


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([len(part) for _, _, part in parts])
        anchor, run, periodic, starts, counts = _slice_runs(b"".join(part for _, _, part in parts), ends)
        which = np.searchsorted(ends, starts, "right")
        place, offset = (np.array([part[k] for part in parts], np.int64) for k in (0, 1))
        start = starts - (ends - [len(part) for _, _, part in parts])[which] + offset[which]
        columns = [anchor, run, place[which], periodic, start, counts.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "run", "place", "rank", "start", "count"])

    parts, held, step = [], 0, SLICE - WINDOW
    for batch in batches:
        for place, text in zip(batch.column("place").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            for at in range(0, len(text or b"") - WINDOW + 1, step):
                part = text[at : at + step + WINDOW - 1]
                if held + len(part) > SLICE:
                    yield rows(parts)
                    parts, held = [], 0
                parts.append((place, at, part))
                held += len(part)
    if parts:
        yield rows(parts)


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Ranks of the text's suffixes by their first WINDOW bytes; those with equal ones have equal ranks.

    The text may hold up to 254 different bytes, as UTF-8 does.
    """
    alphabet = np.bincount(text, minlength=256) > 0
    base = np.uint64(alphabet.sum() + 1)
    ranks, length = np.cumsum(alphabet).astype(np.uint64)[text], 1
    while length < WINDOW:
        step = min(length, WINDOW - length)
        if length >= 8:
            ranks, base = np.unique(ranks, return_inverse=True)[1].astype(np.uint64) + np.uint64(1), np.uint64(len(text) + 1)
        pairs = ranks * base
        pairs[: len(text) - step] += ranks[step:]
        ranks, base, length = pairs, base * base if length < 4 else base, length + step
    return ranks


def earlier_matches(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose longest earlier match fills the window, and where the nearest such match starts.

    In suffix order equal windows stand together by position, so the suffix before holds the match.
    """
    ranks = suffix_ranks(text)
    order = np.argsort(ranks, kind="stable")
    same = ranks[order[1:]] == ranks[order[:-1]]
    return order[1:][same], order[:-1][same]


def _cut(text: bytes, wanted: dict[str, np.ndarray]) -> list[bytes]:
    return [text[start : start + count + WINDOW - 1] for start, count in zip(wanted["start"], wanted["count"])]


def _shared(text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Those of the windows, given by where they start, whose name occurs twice; no other can be a repeat."""
    names = []
    for at in range(0, len(text), SLICE - WINDOW):
        first, last = np.searchsorted(windows, [at, at + SLICE - WINDOW])
        places = windows[first:last] - at
        names.append(stretch_names(RANDOM[text[at : at + SLICE]])(places, places + WINDOW))
    names = np.concatenate(names)
    ordered = np.sort(names)
    return windows[np.isin(names, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))]


def _repeats(rows: list[dict]) -> list[np.ndarray]:
    """Which windows of each run occur in another place too; a place dealt to several units counts once."""
    once = {(row["place"], row["start"]): row for row in rows}
    counts = np.array([row["count"] for row in once.values()])
    text = np.frombuffer(b"".join(row["content"] + NO_TEXT for row in once.values()), np.uint8)
    ends = np.cumsum([len(row["content"]) + 1 for row in once.values()])
    starts = np.concatenate([[0], ends[:-1]])
    places = dict(zip(once, starts))
    shared = _shared(text, np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts))
    repeated = np.zeros(len(text), bool)
    if len(shared):
        change = np.bincount(shared, minlength=len(text)) - np.bincount(shared + WINDOW, minlength=len(text))
        inside = np.cumsum(change) > 0
        # One byte after each stretch of shared windows keeps it apart from the next.
        kept = np.flatnonzero(inside | np.concatenate([[False], inside[:-1]]))
        later, earlier = earlier_matches(np.where(inside[kept], text[kept], NO_TEXT[0]))
        repeated[kept[later]] = repeated[kept[earlier]] = True
        repeated &= np.bincount(shared, minlength=len(text)) > 0
    return [repeated[start : start + row["count"]] for row in rows for start in [places[row["place"], row["start"]]]]


def without_repeated_bytes(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes ``kept`` of every row of ``docs``.

    Each byte goes that a string of WINDOW bytes covers which also starts at any
    other place, in the same text or another. Matches never cross texts. A null text counts
    as empty. Rows are told apart by ``place`` (see ``places.placed``), so repeated rows are copies of each other.
    """
    rows = placed(docs.select("doc_id", "text"), place).select("row.*", "place")
    packed = rows.select("doc_id", "place", squeezed(F.col("text")).alias("text"))
    runs = rows.select("place", "text").mapInArrow(_text_runs, RUNS)
    spans = repeated_spans(packed.select("place", "text"), runs, False, _cut, _repeats)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id"), batch.column("text"), listed(batch.column("spans"))):
                text = zstandard.decompress(text.as_py())
                gone = covered(spans, WINDOW, len(text))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                first = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc.as_py(), len(text), len(text) - len(kept), first, kept))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = packed.join(spans, "place", "left").select(F.col("doc_id").cast("bigint"), "text", "spans")
    return joined.mapInArrow(removed, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document as repeats, and a digest of what is left."""
    cut = without_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"), stored_place())
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
