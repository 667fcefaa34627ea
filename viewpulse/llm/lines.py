"""Remove lines that repeat, exactly or nearly, across and within documents.

Lines are normalised, and each gets 64 MinHashes of its longer words. Lines that share
three of them in one of twelve tables, and differ in few bits of a print
made of all 64, are put in one cluster. Inside a cluster the edit similarity of
whole lines decides. Of each connected group of lines the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.llm.buckets import dealt_by_bucket
from viewpulse.llm.components import connected_components
from viewpulse.llm.edits import edits_within
from viewpulse.llm.places import placed, stored_place
from viewpulse.llm.shared_windows import squeezed
from viewpulse.llm.workers import frugal
from viewpulse.session import shuffles_dropped, stored

#: Lines at the lowest similarity differ in 11 of the 64 bits on average, unrelated ones in about 32.
MAX_BITS = 18
TABLES = 12
SHARED = 3
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 31, 64, np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint32(0x9E3779B1)
#: Words hashed at a time, few enough to stay in the processor's cache.
HASHED_WORDS = 16_384
MIN_SIMILARITY = 0.8
#: One edit in fewer words would exceed the similarity, so shorter lines match only exactly.
MIN_FUZZY_WORDS = 5
#: Shorter words are mostly common ones, which unrelated lines share.
LONG_WORD = 4
#: Lines with fewer long words are judged by so many of their longest ones.
MIN_JUDGED = 6
SPLIT = 4096
#: Buckets of up to so many lines are compared together.
SMALL = 64
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum() and not chr(c).isspace())
#: Texts whose words are held at a time.
HELD_TEXTS = 1024


def normalised(text: str) -> list[list[bytes]]:
    """Words of each line in lower case without ASCII punctuation."""
    return [line.split() for line in text.lower().encode().translate(None, PUNCTUATION).split(b"\n")]


def _signed(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each table and a print of 64 bits for lines of ``sizes`` words, given the words' hashes."""
    line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    words = np.sort(line << np.uint64(32) | hashes >> np.uint64(32))
    place = np.arange(len(words))
    new = np.concatenate([[True], words[1:] != words[:-1]])
    again = place - np.maximum.accumulate(np.where(new, place, 0))
    words = words.astype(np.uint32) + again.astype(np.uint32) * MIX
    starts = np.cumsum(sizes) - sizes
    lowest = np.stack([np.minimum.reduceat(words * by, starts) for by in MULTIPLIERS], axis=1)
    prints = np.packbits((lowest * MIX >> np.uint32(31)).astype(np.uint8), axis=1).view("<i8").ravel()
    keys = np.zeros((len(sizes), TABLES), np.uint32)
    for k in range(SHARED):
        keys = (keys ^ lowest[:, k : TABLES * SHARED : SHARED]) * MIX
        keys ^= keys >> np.uint32(15)
    return keys.view(np.int32), prints


def _lines_of(texts: DataFrame) -> DataFrame:
    """``(place, number, line, size, print, keys)``: every line with a word, named by the hash of its normalised words.

    Number of words, print and keys are given once a batch of texts for equal lines, and never for lines too short for near matches.
    """

    def rows(places: list[int], texts: list[str | None], seen: set[int]) -> pa.RecordBatch:
        found, hashes = [], []
        for place, text in zip(places, texts):
            for number, line in enumerate(normalised(text or "")):
                if not line:
                    continue
                digest, words = xxhash.xxh64_intdigest(b" ".join(line)), []
                if len(line) >= MIN_FUZZY_WORDS and digest not in seen:
                    seen.add(digest)
                    long = [word for word in line if len(word) >= LONG_WORD]
                    words = long if len(long) >= MIN_JUDGED else sorted(line, key=len, reverse=True)[:MIN_JUDGED]
                    hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                found.append((place, number, digest, len(line), len(words)))
        columns = zip(*found) if found else ((),) * 5
        place, number, digests, size, judged = (np.array(c, kind) for c, kind in zip(columns, ("i8", "i4", "u8", "i4", "i8")))
        new = judged > 0
        judged = judged[new]
        cuts = np.flatnonzero(np.diff(np.cumsum(judged) // HASHED_WORDS)) + 1
        bounds = [0, *cuts.tolist(), len(judged)] if len(judged) else [0]
        signed = [_signed(np.concatenate(hashes[a:b]), judged[a:b]) for a, b in zip(bounds, bounds[1:])]
        keys = np.concatenate([np.zeros((0, TABLES), np.int32), *(part[0] for part in signed)])
        prints = np.zeros(len(found), np.int64)
        prints[new] = np.concatenate([np.zeros(0, np.int64), *(part[1] for part in signed)])
        ends = pa.array(np.append(0, np.cumsum(new) * TABLES).astype(np.int32))
        columns = [pa.array(place), pa.array(number), pa.array(digests.view(np.int64)), pa.array(size, mask=~new), pa.array(prints, mask=~new)]
        columns.append(pa.ListArray.from_arrays(ends, pa.array(keys.ravel()), mask=pa.array(~new)))
        return pa.RecordBatch.from_arrays(columns, ["place", "number", "line", "size", "print", "keys"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for start in range(0, len(batch), HELD_TEXTS):
                part = batch.slice(start, HELD_TEXTS)
                yield rows(part.column("place").to_pylist(), part.column("text").to_pylist(), seen)

    return texts.select("place", "text").mapInArrow(frugal(split), "place bigint, number int, line bigint, size int, print bigint, keys array<int>")


def _alike(prints: np.ndarray, others: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Which lines may be similar, by their prints and numbers of words."""
    near = np.bitwise_count((prints ^ others).view(np.uint64)) <= MAX_BITS
    return near & (np.minimum(sizes, other_sizes) >= MIN_SIMILARITY * np.maximum(sizes, other_sizes) - 1e-9)


def _later_alike(i: int, prints: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Positions after ``i`` of lines in other groups that may be similar to line ``i``."""
    near = i + 1 + np.flatnonzero(np.bitwise_count((prints[i + 1 :] ^ prints[i]).view(np.uint64)) <= MAX_BITS)
    return near[_alike(prints[near], prints[i], sizes[near], sizes[i]) & (group[near] != group[i])]


def print_links(prints: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of positions of lines that may be similar, enough of them to connect all that such pairs connect."""
    group = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = _later_alike(i, prints, sizes, group)
        others = np.unique(group[near], return_index=True)[1]
        yield from ((i, j) for j in near[others].tolist())
        group[np.isin(group, group[near])] = group[i]


def _small_pairs(units: np.ndarray, small: np.ndarray, prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pairs of positions of lines that may be similar, in all units marked ``small`` at once."""
    pairs = [np.zeros((0, 2), np.int64)]
    for shift in range(1, SMALL):
        first = np.flatnonzero((units[shift:] == units[:-shift]) & small[shift:])
        if not len(first):
            break
        first = first[_alike(prints[first], prints[first + shift], sizes[first], sizes[first + shift])]
        pairs.append(np.stack([first, first + shift], axis=1))
    return np.concatenate(pairs)


def _small_links(units: np.ndarray, small: np.ndarray, prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``print_links`` for all buckets marked ``small`` at once: each line is linked to the first that near ones lead to."""
    a, b = _small_pairs(units, small, prints, sizes).T
    root, last = np.arange(len(units)), None
    while last is None or (root != last).any():
        last = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
    linked = np.flatnonzero(root != np.arange(len(units)))
    return np.stack([root[linked], linked], axis=1)


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``unit``, in batches that never end inside a unit."""
    held = None
    for batch in batches:
        held = pa.concat_batches([held, batch]) if held else batch
        units = held.column("unit").to_numpy()
        whole = int(np.searchsorted(units, units[-1])) if len(units) else 0
        if whole:
            yield held.slice(0, whole)
            held = held.slice(whole)
    if held:
        yield held


def _unit_edges(units: np.ndarray) -> np.ndarray:
    """Where each unit starts, and the end of the last."""
    return np.flatnonzero(np.concatenate([[True], units[1:] != units[:-1], [True]]))


def _clusters(lines: DataFrame) -> DataFrame:
    """``(print, cluster)`` for prints of lines (size, print, keys) with another that may be similar in one of their buckets."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(links, _whole_units(batches))

    def links(rows: pa.RecordBatch) -> pa.RecordBatch:
        units, prints, sizes = (column.to_numpy() for column in rows.columns)
        edges = _unit_edges(units)
        counts = np.diff(edges)
        large = []
        for start, end in zip(edges[:-1][counts > SMALL].tolist(), edges[1:][counts > SMALL].tolist()):
            once = np.unique(np.stack([prints[start:end], sizes[start:end]]), axis=1, return_index=True)[1]
            large += [(start + once[i], start + once[j]) for i, j in print_links(prints[start:end][once], sizes[start:end][once])]
        a, b = np.concatenate([_small_links(units, np.repeat(counts <= SMALL, counts), prints, sizes), np.array(large, np.int64).reshape(-1, 2)]).T
        a, b = prints[a], prints[b]
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    keys = lines.select("print", "size", F.posexplode("keys").alias("table", "key"))
    buckets = keys.select("print", "size", (F.shiftleft(F.col("table").cast("bigint"), 33) + F.col("key")).alias("bucket"))
    units = dealt_by_bucket(buckets, "print", SPLIT)
    dealt = units.select("unit", "print", "size").repartition("unit").sortWithinPartitions("unit")
    pairs = dealt.mapInArrow(frugal(linked), "a bigint, b bigint")
    return connected_components(pairs).select(F.col("node").alias("print"), F.col("root").alias("cluster"))


def _with_words(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` (place, number, line, print, unit) with their normalised ``words`` in place of where they stand."""
    wanted = lines.groupBy("place").agg(F.collect_list(F.struct("number", "line", "print", "unit")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                found = normalised(zstandard.decompress(text).decode())
                rows += [(w["unit"], w["line"], w["print"], b" ".join(found[w["number"]])) for w in wanted]
            columns = zip(*rows) if rows else ((),) * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["unit", "line", "print", "words"])

    packed = texts.select("place", squeezed(F.col("text")).alias("text"))
    joined = packed.join(wanted, "place").select("text", "wanted")
    return joined.mapInArrow(frugal(cut), "unit bigint, line bigint, print bigint, words binary")


def _similar(a: list[bytes], b: list[bytes]) -> bool:
    longest = max(len(a), len(b))
    limit = int((1 - MIN_SIMILARITY) * longest + 1e-9)
    # Each word that only one line has takes an edit; where single words were replaced, counting them is enough.
    if len(a) - sum(map(set(b).__contains__, a)) > limit or len(b) - sum(map(set(a).__contains__, b)) > limit:
        return False
    return longest - sum(map(eq, a, b)) <= limit or edits_within(a, b, limit) is not None


def _grouped(words: list[list[bytes]], prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A position for each line of a large unit, the same for lines that similar ones connect."""
    group = np.arange(len(words))
    for i in range(len(words) - 1):
        near = _later_alike(i, prints, sizes, group)
        for j in near.tolist():
            if group[i] != group[j] and _similar(words[i], words[j]):
                group[group == group[j]] = group[i]
    return group


def _verified(lines: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from lines (unit, line, print, words) to the first, by name, that similar lines of their unit connect them with."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(links, _whole_units(batches))

    def links(rows: pa.RecordBatch) -> pa.RecordBatch:
        units, lines, prints = (rows.column(name).to_numpy() for name in ("unit", "line", "print"))
        words = [line.split() for line in rows.column("words").to_pylist()]
        sizes = np.array([len(line) for line in words])
        edges = _unit_edges(units)
        counts = np.diff(edges)
        first = list(range(len(rows)))

        def group_of(i: int) -> int:
            while first[i] != i:
                i = first[i]
            return i

        for i, j in _small_pairs(units, np.repeat(counts <= SMALL, counts), prints, sizes).tolist():
            a, b = group_of(i), group_of(j)
            if a != b and _similar(words[i], words[j]):
                first[max(a, b)] = min(a, b)
        group = np.array([group_of(i) for i in first])
        for start, end in zip(edges[:-1][counts > SMALL].tolist(), edges[1:][counts > SMALL].tolist()):
            group[start:end] = start + _grouped(words[start:end], prints[start:end], sizes[start:end])
        lowest = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(lowest, group, lines)
        others = lines != lowest[group]
        return pa.RecordBatch.from_arrays([pa.array(lines[others]), pa.array(lowest[group][others])], ["a", "b"])

    return lines.repartition("unit").sortWithinPartitions("unit").mapInArrow(frugal(linked), "a bigint, b bigint")


def near_lines(texts: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """``(line, root)`` for each distinct line of ``texts`` (place, text) that is similar to another.

    Lines are named as in ``_lines_of``, whose stored rows may be given as ``lines``; ``root`` is the same for all lines
    that links between similar ones connect.
    """
    signed = (stored(_lines_of(texts), "lines") if lines is None else lines).where("keys is not null")
    dealt = signed.select("print", "line", "place", "number").repartition("print")
    distinct = dealt.groupBy("print", "line").agg(F.min(F.struct("place", "number")).alias("at"))
    distinct = distinct.withColumn("equal", F.count("*").over(Window.partitionBy("print")))
    # Lines with one print are a cluster, also where no other print is near.
    clustered = distinct.join(_clusters(signed), "print", "left").where("cluster is not null or equal > 1")
    clustered = stored(clustered.select("line", "print", "at.*", F.coalesce("cluster", "print").alias("bucket")), "lines")
    groups = connected_components(_verified(_with_words(texts, dealt_by_bucket(clustered, "line", SPLIT))))
    return groups.select(F.col("node").alias("line"), "root")


def without_repeats(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and a column ``removed_lines`` of their numbers (from 0).

    The first occurrence stays, by ``place`` (see ``places.placed``) and line. Lines without a word stay, and so do
    null and empty texts. Ids may be null or repeated; a repeated row loses its lines to the first. An empty table stays empty.
    """
    rows = placed(docs, place)
    texts = rows.select("place", F.col("row.text").alias("text"))
    with shuffles_dropped(docs.sparkSession):
        found = stored(_lines_of(texts), "lines")
        named = found.select("place", "number", "line").join(near_lines(texts, found), "line", "left")
        lines = stored(named.select("place", "number", F.coalesce("root", "line").alias("root")), "lines")
    kept = lines.groupBy("root").agg(F.min(F.struct("place", "number")).alias("kept"), F.count("*").alias("lines")).where("lines > 1")
    later = lines.join(kept, "root").where(F.struct("place", "number") != F.col("kept"))
    removed = later.groupBy("place").agg(F.collect_list("number").alias("removed"))

    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, numbers in zip(texts.to_pylist(), removed.to_pylist()):
            text = None if text is None else zstandard.decompress(text).decode()
            if numbers:
                gone = set(numbers)
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
            out.append(text)
        return pa.array(out, pa.string())

    cut.__annotations__ = {"texts": pa.Array, "removed": pa.Array, "return": pa.Array}
    others = [F.col("row").getField(name).alias(name) for name in docs.columns if name != "text"]
    packed = rows.select("place", F.struct(*others).alias("row"), F.when(F.col("row.text").isNotNull(), squeezed(F.col("row.text"))).alias("text"))
    joined = packed.join(removed, "place", "left")
    text = F.arrow_udf(cut, "string")("text", "removed").alias("text")
    columns = [text if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns]
    return joined.select(*columns, F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))


def keep_first_lines(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """``docs`` without repeated lines, columns unchanged; documents that lose every word go."""
    cut = without_repeats(docs, place)
    left = (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    return cut.where(left).select(*docs.columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines it lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = without_repeats(docs, stored_place())
    return cut.select("doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed"))
