"""Find every stretch of words that repeats itself with some period, and collapse it to its first period.

The suffixes of a text are sorted, and neighbours in that order that share a beginning
form intervals. A word sequence stands twice in a row where a suffix and the
one that starts a shared beginning later lie in different parts of one interval;
only the smaller part's suffixes are asked. Each such square is
rotated to the left as far as it goes, and the squares of one run are merged.
All steps work on whole arrays, for many texts at a time; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
#: Words of texts worked on together; a longer text is worked on alone.
GATHERED_WORDS = 1 << 19
#: Suffixes asked at a time.
ASKED = 1 << 22

RUNS_DDL = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


class Suffixes:
    """Suffixes of texts that are joined in ``words``, each ended by a word of its own.

    ``ranks[k]`` names the first 2^k words of each suffix, so that equal names mean equal words.
    ``order`` lists the suffixes sorted; ``place`` is its inverse.
    """

    def __init__(self, words: np.ndarray):
        size = len(words)
        self.order = np.argsort(words, kind="stable")
        rank = self._ranked(words[self.order], np.arange(size), self.order, np.empty(size, np.int64))
        self.ranks, length = [rank], 1
        slots = self._shared(rank, np.arange(size))
        while len(slots):
            at = self.order[slots]
            keys = rank[at] * size + rank[at + length]
            by_key = np.argsort(keys, kind="stable")
            self.order[slots] = at = at[by_key]
            rank = self._ranked(keys[by_key], slots, at, rank.copy())
            self.ranks.append(rank)
            slots, length = self._shared(rank, slots), 2 * length
        self.place = rank

    @staticmethod
    def _ranked(keys: np.ndarray, slots: np.ndarray, at: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Each suffix is named by the first slot of those with its key."""
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        return rank

    def _shared(self, rank: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """The slots whose suffix still has the name of another."""
        names = rank[self.order[slots]]
        same = names[1:] == names[:-1]
        return slots[np.concatenate([same, [False]]) | np.concatenate([[False], same])]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes of each pair have in common."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            same = self.ranks[k][a + found] == self.ranks[k][b + found]
            found += same.astype(np.int64) << k
        return found

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before both places of each pair are the same; ``a`` lies before ``b``."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a - found - (1 << k), b - found - (1 << k)
            same = (x >= 0) & (self.ranks[k][np.maximum(x, 0)] == self.ranks[k][y])
            found += same.astype(np.int64) << k
        return found


def _intervals(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each neighbourhood ``k`` of suffixes k-1 and k, how far to both sides none is less deep.

    Returns the first and last suffix; of equally deep ones, the left interval ends at the one before.
    """
    size, lows = len(depth), [depth]
    while 1 << len(lows) <= size and (lows[-1] > 0).any():
        half = 1 << (len(lows) - 1)
        low = np.zeros(size, depth.dtype)
        low[: size - half] = np.minimum(lows[-1][: size - half], lows[-1][half:])
        lows.append(low)
    at = np.flatnonzero(depth)
    first, last, own = at.copy(), at.copy(), depth[at]
    for k in range(len(lows) - 1, -1, -1):
        step = 1 << k
        left = first - step
        first = np.where((left > 0) & (lows[k][np.maximum(left, 0)] > own), left, first)
        right = last + 1
        last = np.where((right < size) & (lows[k][np.minimum(right, size - 1)] >= own), last + step, last)
    return first - 1, last


def _squares(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the word after it doesn't continue."""
    order, place = suffixes.order, suffixes.place
    depth = np.zeros(len(order), np.int64)
    same = np.flatnonzero(suffixes.ranks[0][order[1:]] == suffixes.ranks[0][order[:-1]]) + 1
    depth[same] = suffixes.common(order[same - 1], order[same])
    first, last = _intervals(depth)
    middle = np.flatnonzero(depth)
    left_smaller = middle - first <= last - middle + 1
    start, size = np.where(left_smaller, first, middle), np.where(left_smaller, middle - first, last - middle + 1)
    other, other_end = np.where(left_smaller, middle, first), np.where(left_smaller, last, middle - 1)
    found = []
    for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(np.cumsum(size) // ASKED)) + 1):
        node = np.repeat(part, size[part])
        ends = np.cumsum(size[part])
        at = order[start[node] + np.arange(len(node)) - np.repeat(ends - size[part], size[part])]
        period = depth[middle[node]]
        for partner, begin in ((at + period, at), (at - period, at - period)):
            slot = place[np.clip(partner, 0, len(order) - 1)]
            holds = (partner >= 0) & (partner < len(order)) & (slot >= other[node]) & (slot <= other_end[node])
            found.append((begin[holds], period[holds]))
    return tuple(np.concatenate(column) for column in zip(*found))


def runs_of_words(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start and period.

    ``words`` are numbers, and each text in it ends with a number found nowhere else. A run is at least ``min_words``
    long and twice its period, and neither neighbour continues it.
    """
    suffixes = Suffixes(words)
    start, period = _squares(suffixes)
    first = start - suffixes.common_before(start, start + period)
    length = start + 2 * period - first
    long = length >= min_words
    first, length, period = first[long], length[long], period[long]
    by_run = np.lexsort((period, length, first))
    first, length, period = first[by_run], length[by_run], period[by_run]
    new = np.concatenate([[True], (first[1:] != first[:-1]) | (length[1:] != length[:-1])])[: len(first)]
    first, length, period = first[new], length[new], period[new]
    by_start = np.lexsort((period, first))
    return first[by_start], length[by_start], period[by_start]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Words as numbers that differ between texts, with a number of its own after each text."""
    sizes = np.array([len(words) + 1 for words in texts])
    words = pa.array([word for words in texts for word in (*words, b" ")], pa.large_binary())
    codes = pc.dictionary_encode(words).indices.to_numpy().astype(np.int64)
    return codes + np.repeat(np.arange(len(texts)), sizes) * (int(codes.max(initial=0)) + 1)


def _found(texts: list[list[bytes]], min_words: int) -> pa.RecordBatch:
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    first, length, period = runs_of_words(_numbered(texts), min_words)
    text = np.searchsorted(starts, first, "right") - 1
    change = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
    np.add.at(change, first + period, 1)
    np.add.at(change, first + length, -1)
    gone = np.cumsum(change) > 0
    collapsed = []
    for k, words in enumerate(texts):
        out = gone[starts[k] : starts[k] + sizes[k]]
        collapsed.append(b" ".join([words[at] for at in np.flatnonzero(~out)] if out.any() else words))
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (first - starts[text], length, period)], ["start", "length", "period"])
    columns = [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(collapsed, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists start (a word's number), length and smallest period of each stretch of words that repeats itself, by start
    and period: words one period apart are the same, the stretch holds at least ``min_words`` words and two periods, and no
    neighbouring word continues it. ``collapsed`` has the words left, joined by one space, when of each run only
    the first period stays. Words are runs of characters other than ASCII white space; a null or
    empty text has none. Ids may be null or repeated, and an empty table gives an empty one.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            out = _found(texts, min_words)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *out.columns], ["doc_id", *out.schema.names])

        ids, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                words = (text or b"").split()
                if texts and held + len(words) > GATHERED_WORDS:
                    yield rows()
                    ids, texts, held = [], [], 0
                ids.append(doc)
                texts.append(words)
                held += len(words) + 1
        if texts:
            yield rows()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(found, f"doc_id bigint, {RUNS_DDL}")


def run_digests(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For every row of ``docs`` its number of runs, the longest, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    order = F.expr(
        "array_sort(runs, (x, y) -> CASE WHEN x.length <> y.length THEN CAST(sign(y.length - x.length) AS int) "
        "WHEN x.start <> y.start THEN CAST(sign(x.start - y.start) AS int) ELSE CAST(sign(x.period - y.period) AS int) END)"
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest = F.get(order, F.lit(0))
    found = find_runs(docs, min_words).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
