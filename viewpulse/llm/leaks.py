"""Find passages of evaluation items in documents, edits included.

Items and documents are compared as words in lower case without ASCII
punctuation. A random walk over a window of words repeats or passes each word
by a random bit, and turns edits into differing positions (the CGK embedding).
Tables of a few sampled positions each then find windows that may match an item;
as many walks are used as the target recall needs. An exact edit distance
decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.edits import edits_within
from viewpulse.llm.lines import PUNCTUATION
from viewpulse.llm.places import placed

#: Edits allowed as a share of an item's words.
MAX_EDITS = 0.1
TARGET_RECALL = 0.97
SAMPLED = 3
#: Tables of sampled positions for each walk.
TABLES = 8
#: Shorter items are found only as they stand: one edit would exceed the limit.
MIN_EDITED_WORDS = int(1 / MAX_EDITS)
#: Items held in a task at a time; each further block is another pass over the documents.
BLOCK_ITEMS = 20_000
#: Items of each length class that edits are simulated on to choose the number of walks.
SIMULATED = 200
GATHERED_WORDS = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(None, PUNCTUATION).split()


class LengthClass:
    """Random walks, and sampled positions of each, for items of about the same length.

    An edit can throw one walk off for good, so walks are added until edited items are found as often as wanted.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], rng: np.random.Generator):
        self.shortest = min(len(ids) for _, ids in items)
        self.edits = int(MAX_EDITS * max(len(ids) for _, ids in items))
        self.steps = int(1.6 * self.shortest)
        self.walks = self._walks([ids for _, ids in items[:SIMULATED]], rng)
        self.found = defaultdict(set)
        for item, ids in items:
            for key in self.keys(self._padded(ids), np.zeros(1, np.int64))[:, 0].tolist():
                self.found[key].add(item)
        self.known = np.array(sorted(self.found), np.uint64)

    def _padded(self, ids: np.ndarray) -> np.ndarray:
        return np.append(ids, np.zeros(self.steps, np.uint64))

    def walk(self, turns: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The embedding of the windows that begin at ``starts``: one row of words per step."""
        at, out = starts.copy(), np.empty((len(turns), len(starts)), np.uint64)
        for step, turn in enumerate(turns):
            word = out[step] = ids[at]
            at += ((word + np.uint64(1)) * turn >> np.uint64(63)).astype(np.int64)
        return out

    def keys(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per walk and table with each window's key."""
        keys = np.empty((len(self.walks) * TABLES, len(starts)), np.uint64)
        for k, (turns, tables) in enumerate(self.walks):
            walked = self.walk(turns, ids, starts)
            for table, positions in enumerate(tables, k * TABLES):
                key = np.full(len(starts), table + 1, np.uint64)
                for position in positions:
                    key = (key ^ walked[position]) * MIX
                    key ^= key >> np.uint64(29)
                keys[table] = key
        return keys

    def _walks(self, items: list[np.ndarray], rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
        """Turns and tables of as many walks as the target recall needs, tried on items with as many edits as allowed."""
        edited = []
        for ids in items:
            words = list(ids)
            for _ in range(int(MAX_EDITS * len(ids))):
                at, kind = rng.integers(len(words)), rng.integers(3)
                words[at : at + (kind != 0)] = [] if kind == 2 else [0]
            edited.append(np.array(words, np.uint64))
        walks, missed, start = [], np.ones(len(items), bool), np.zeros(1, np.int64)
        while missed.mean() > 1 - TARGET_RECALL:
            turns = rng.integers(1, 1 << 63, self.steps, np.uint64) * np.uint64(2) + np.uint64(1)
            tables = np.array([rng.choice(self.steps, SAMPLED, replace=False) for _ in range(TABLES)])
            walks.append((turns, tables))
            for k in np.flatnonzero(missed):
                same = self.walk(turns, self._padded(items[k]), start) == self.walk(turns, self._padded(edited[k]), start)
                missed[k] = not same[tables, 0].all(axis=1).any()
        return walks


class ExactClass:
    """Items of the same few words, which are looked up whole."""

    edits = 0

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.shortest = len(items[0][1])
        self.found = defaultdict(set)
        for item, ids in items:
            self.found[int(self.keys(ids, np.zeros(1, np.int64))[0, 0])].add(item)
        self.known = np.array(sorted(self.found), np.uint64)

    def keys(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        key = np.zeros(len(starts), np.uint64)
        for k in range(self.shortest):
            key = (key ^ ids[starts + k]) * MIX
            key ^= key >> np.uint64(29)
        return key[None]


class Matcher:
    """Finds a block of items in documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item, words) for item, text in items if (words := words_of(text))]
        self.ids = {word: k for k, word in enumerate(sorted({w for _, words in self.items for w in words}), 1)}
        classes, short = defaultdict(list), defaultdict(list)
        for at, (_, words) in enumerate(self.items):
            ids = np.array([self.ids[w] for w in words], np.uint64)
            sized = short[len(words)] if len(words) < MIN_EDITED_WORDS else classes[int(log(len(words)) / log(1.15))]
            sized.append((at, ids))
        rng = np.random.default_rng(7)
        self.classes = [LengthClass(classes[size], rng) for size in sorted(classes)] + [ExactClass(items) for items in short.values()]
        self.longest = max((len(words) for _, words in self.items), default=0)

    def find(self, docs: list[list[bytes]]) -> Iterator[tuple[int, int, int, int]]:
        """``(document's position, item, first word, edits)``, the best place of each item in each document."""
        ends = np.cumsum([len(words) for words in docs])
        get = self.ids.get
        ids = np.array([get(word, 0) for words in docs for word in words] + [0] * 2 * self.longest, np.uint64)
        counts = np.concatenate([[0], np.cumsum(ids > 0)])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for sized in self.classes:
            enough = counts[sized.shortest :] - counts[: -sized.shortest] >= sized.shortest - sized.edits
            starts = np.flatnonzero(enough[: ends[-1]]) if len(ends) else np.zeros(0, np.int64)
            for part in np.array_split(starts, len(starts) // 20_000 + 1):
                keys = sized.keys(ids, part)
                tables, which = np.nonzero(np.isin(keys, sized.known))
                pairs = {(s, item) for s, key in zip(part[which].tolist(), keys[tables, which].tolist()) for item in sized.found[key]}
                for start, item in pairs:
                    doc = int(np.searchsorted(ends, start, "right"))
                    first = start - int(ends[doc]) + len(docs[doc])
                    wanted = self.items[item][1]
                    limit = int(MAX_EDITS * len(wanted))
                    edits = edits_within(wanted, docs[doc][first : first + len(wanted) + limit], limit, any_end=True)
                    if edits is not None:
                        best[doc, item] = min(best.get((doc, item), (edits, first)), (edits, first))
        for (doc, item), (edits, first) in best.items():
            yield doc, self.items[item][0], first, edits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, edits``: the closest passage of each item in each document that holds it.

    Null texts hold nothing and match nothing; rows with null or repeated ids
    are treated like any other. The items are read in blocks of BLOCK_ITEMS,
    and each block meets all documents in one pass without a shuffle.
    """
    found, block = [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == BLOCK_ITEMS:
            found.append(_block_leaks(docs, block))
            block = []
    leaks = _block_leaks(docs, block)
    for more in found:
        leaks = leaks.union(more)
    return leaks


def _block_leaks(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(items)
        for batch in batches:
            ids, words, held = [], [], 0
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids.append(doc)
                words.append(words_of(text))
                held += len(words[-1])
                if held > GATHERED_WORDS:
                    yield leaks(matcher, ids, words)
                    ids, words, held = [], [], 0
            yield leaks(matcher, ids, words)

    def leaks(matcher: Matcher, ids: list, words: list[list[bytes]]) -> pa.RecordBatch:
        rows = [(ids[doc], item, first, edits) for doc, item, first, edits in matcher.find(words)]
        columns = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "first_word", "edits"])

    columns = docs.select(F.col("doc_id").cast("bigint"), "text")
    return columns.mapInArrow(matched, "doc_id bigint, item_id bigint, first_word bigint, edits bigint")


def without_leaks(docs: DataFrame, benchmark: DataFrame, place: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that hold no item, columns unchanged; ``place`` tells them apart (see ``places.placed``)."""
    rows = placed(docs, place)
    leaks = find_leaks(rows.select(F.col("place").alias("doc_id"), F.col("row.text").alias("text")), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("place")).distinct(), "place", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the number of edits."""
    tables = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(*tables)
