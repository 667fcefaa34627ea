"""Groups of near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority among the hashes of its
word shingles. Two fingerprints that differ in few bits agree wholly on some
pair of six blocks of bits, so only fingerprints that share such a pair are
compared. A comparison keeps bit planes rather than fingerprints: one machine
word holds the same bit of 64 documents, and carry-save counters add up 64
distances at once. It stops as soon as every distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.buckets import dealt_by_bucket
from viewpulse.llm.components import connected_components
from viewpulse.llm.places import placed

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = 6
#: Fingerprints compared together: small buckets are joined up to GATHERED, large ones split into parts of SPLIT.
GATHERED = 512
SPLIT = 4096


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    joined, count = b" ".join(words), max(1, len(words) - size + 1)
    pairs = zip(starts[:count].tolist(), (ends[min(size, len(words)) - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in pairs), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text's word shingles, ASCII letters in lower case; 0 for a text without words, or null."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    fingerprints.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(fingerprints, "bigint")(text)


class Planes:
    """Fingerprints stored bit by bit: plane ``p`` holds bit ``p`` of all of them, 64 to a word."""

    def __init__(self, prints: np.ndarray):
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.bits = -bits.astype(np.int64).view(np.uint64)
        self.planes = _packed(bits.T)

    def near(self, rows: np.ndarray, skip: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints within the radius of each of ``rows``, as pairs of positions, without those marked in ``skip``."""
        far = _packed(np.pad(skip, ((0, 0), (0, -skip.shape[1] % 64)), constant_values=True))
        ones, twos, fours = (np.zeros_like(far) for _ in range(3))
        alive = np.arange(len(rows))
        for plane in range(0, 64, 2):
            x = self.planes[plane] ^ self.bits[rows, plane, None]
            y = self.planes[plane + 1] ^ self.bits[rows, plane + 1, None]
            half = ones ^ x
            carry = (ones & x) | (half & y)
            ones = half ^ y
            carry, twos = twos & carry, twos ^ carry
            far |= fours & carry
            fours ^= carry
            if plane % 8 == 6:
                far |= _above(radius, ones, twos, fours)
                left = (far != ~np.uint64(0)).any(axis=1)
                if not left.all():
                    far, ones, twos, fours = far[left], ones[left], twos[left], fours[left]
                    rows, alive = rows[left], alive[left]
                    if not len(rows):
                        break
        found = np.unpackbits(~far.view(np.uint8), axis=1, bitorder="little")
        who, which = np.nonzero(found)
        return alive[who], which


def _packed(bits: np.ndarray) -> np.ndarray:
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(np.uint64)


def _above(radius: int, ones: np.ndarray, twos: np.ndarray, fours: np.ndarray) -> np.ndarray:
    """Which of the counters, of three bits each, exceed the radius."""
    above, equal = np.zeros_like(ones), ~np.zeros_like(ones)
    for bit, counter in ((4, fours), (2, twos), (1, ones)):
        if radius & bit:
            equal &= counter
        else:
            above |= equal & counter
            equal &= ~counter
    return above


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect all that any such links connect; none between fingerprints already connected."""
    planes, n = Planes(prints), len(prints)
    group, asked = np.arange(n), np.zeros(n, bool)
    step, links = max(64, 4096 * 64 // n), []
    for at in range(0, n, step):
        rows = np.arange(at, min(n, at + step))
        who, which = planes.near(rows, (group[rows, None] == group) | asked, radius)
        asked[rows] = True
        if not len(who):
            continue
        _, first = np.unique(which, return_index=True)
        owner = np.zeros(n, np.int64)
        owner[which[first]] = rows[who[first]]
        others = np.unique(np.stack([rows[who], owner[which]], axis=1), axis=0)
        root = {}

        def find(x: int) -> int:
            while (above := root.get(x, x)) != x:
                root[x] = x = root.get(above, above)
            return x

        for a, b in [*zip(rows[who[first]].tolist(), which[first].tolist()), *others.tolist()]:
            x, y = find(int(group[a])), find(int(group[b]))
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((a, b))
        renamed = np.arange(n)
        for x in list(root):
            renamed[x] = find(x)
        group = renamed[group]
    return links


def _block_masks(blocks: int = BLOCKS) -> list[int]:
    edges = [64 * k // blocks for k in range(blocks + 1)]
    single = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(single, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join all that differ in at most ``max_bits`` bits (up to 4).

    Six blocks leave at least two untouched by four differing bits, so each
    fingerprint goes to one bucket for each pair of blocks. A bucket with more than
    SPLIT fingerprints is dealt out as pairs of its parts.
    """
    if not 0 <= max_bits <= BLOCKS - 2:
        raise ValueError(f"max_bits must lie between 0 and {BLOCKS - 2}")
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(_block_masks())))
    placed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("bucket"))
    units = dealt_by_bucket(placed, "fingerprint", SPLIT)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints in _gathered(batches):
            links = spanning_links(np.unique(prints), max_bits) if len(prints) > 1 else []
            if links:
                a, b = np.unique(prints)[np.array(links).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(linked, "a bigint, b bigint")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Fingerprints of whole units, small units together."""
    prints, units = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        units = np.concatenate([units, batch.column("unit").to_numpy()])
        starts = np.flatnonzero(np.diff(units)) + 1
        at = 0
        while (next_start := np.searchsorted(starts, at + GATHERED)) < len(starts):
            yield prints[at : starts[next_start]]
            at = starts[next_start]
        prints, units = prints[at:], units[at:]
    yield prints


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits,
    and ``component_id`` is the smallest id that links reach, the document's
    own included. Texts without words all have fingerprint 0. Null ids keep
    their row but never name a component; repeated rows stay repeated.
    """
    prints = docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("fingerprint")).checkpoint()
    groups = connected_components(link_fingerprints(prints, max_bits))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS, place: Column | None = None
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest ``place``, columns unchanged.

    Rows are told apart by ``place`` (see ``places.placed``), so ids may be null or repeated.
    """
    rows = placed(docs, place)
    groups = near_duplicates(rows.select(F.col("place").alias("doc_id"), F.col("row.text").alias("text")), max_bits, shingle_words)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("place"))
    return rows.join(kept, "place", "left_semi").select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
