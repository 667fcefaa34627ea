"""Pack documents into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss. Each piece of a document is a vector of these three needs, and each
open sequence a vector of what is left. The piece whose needs have the largest
dot product with what is left goes in next, which uses up the scarcest
resource first. Pieces may be cut, so a gap is filled with part of a piece, and
a sequence that cannot be filled ends at a power of two, which needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.tokens import encoder, rank_file
from viewpulse.llm.workers import frugal

MAX_TOKENS = 1024
MAX_SEGMENTS = 64
MAX_LOSS_TOKENS = 1024
#: Pieces that wait for a place, at most; bounds the memory of a task.
WAITING = 2048
END_OF_DOCUMENT = b"\0\0\0\0"

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, loss_tokens bigint"
)


class _Piece:
    __slots__ = ("doc", "start", "ids", "total", "free")

    def __init__(self, doc, start: int, ids: bytes, total: int, free: int):
        self.doc, self.start, self.ids, self.total, self.free = doc, start, ids, total, free

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    @property
    def loss(self) -> int:
        """Tokens at or after the document's first ``free`` tokens, which bear no loss."""
        return max(0, self.start + self.length - max(self.start, self.free))

    def cut(self, at: int) -> tuple[_Piece, _Piece]:
        return (
            _Piece(self.doc, self.start, self.ids[: 4 * at], self.total, self.free),
            _Piece(self.doc, self.start + at, self.ids[4 * at :], self.total, self.free),
        )


class Packer:
    """Places pieces in sequences; ``place`` and ``finish`` yield finished sequences as lists of pieces."""

    def __init__(self, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss: int = MAX_LOSS_TOKENS):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.waiting: list[_Piece] = []

    def place(self, piece: _Piece) -> Iterator[list[_Piece]]:
        size = int(min(self.limits[0], self.limits[2]))
        while piece.length > size:
            head, piece = piece.cut(size)
            self.waiting.append(head)
        self.waiting.append(piece)
        while len(self.waiting) >= WAITING:
            yield from self._pack(WAITING // 2)

    def finish(self) -> Iterator[list[_Piece]]:
        yield from self._pack(0)

    def _pack(self, until: int) -> Iterator[list[_Piece]]:
        pieces, self.waiting = self.waiting, []
        needs = np.array([(p.length, 1, p.loss) for p in pieces], float).reshape(-1, 3)
        shares = needs / self.limits
        free = np.ones(len(pieces), bool)
        left_over = len(pieces)
        while left_over > until:
            room, chosen = self.limits.copy(), []
            while room[0] and room[1] and left_over:
                fits = free & (needs[:, 0] <= room[0]) & (needs[:, 2] <= room[2])
                scores = np.where(fits, shares @ (room / self.limits), -1.0)
                best = int(scores.argmax())
                if scores[best] >= 0:
                    chosen.append(pieces[best])
                    room -= needs[best]
                    free[best] = False
                    left_over -= 1
                    continue
                best = int(np.where(free, needs[:, 0], -1).argmax())
                without_loss = max(0, pieces[best].free - pieces[best].start)
                part = int(min(room[0], pieces[best].length - 1, without_loss + room[2]))
                if part < 1:
                    break
                head, pieces[best] = pieces[best].cut(part)
                needs[best] = pieces[best].length, 1, pieces[best].loss
                shares[best] = needs[best] / self.limits
                chosen.append(head)
                room -= (head.length, 1, head.loss)
            length = sum(p.length for p in chosen)
            extra = 0 if length == self.limits[0] else length - (1 << (length.bit_length() - 1))
            while extra:
                last = chosen.pop()
                if last.length > extra:
                    head, last = last.cut(last.length - extra)
                    chosen.append(head)
                extra -= last.length
                pieces.append(last)
                needs = np.vstack([needs, (last.length, 1, last.loss)])
                shares = needs / self.limits
                free = np.append(free, True)
                left_over += 1
            yield chosen
        self.waiting = [p for p, waits in zip(pieces, free) if waits]


def pack(
    docs: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss_tokens: int = MAX_LOSS_TOKENS,
    prompt_tokens: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """One row per piece of a document, with its token ids, sequence and place in it.

    Every document is encoded whole and ends with token 0; a null text counts
    as empty, so it becomes that one token. Each token lies in exactly one piece.
    ``prompt_tokens`` names a column with the number of leading tokens that
    bear no loss (none by default). Tasks pack their own rows, so nothing is
    shuffled; rows with a null or repeated ``doc_id`` are packed like any other.
    """
    path = rank_file(vocabulary)
    prompt = F.coalesce(F.col(prompt_tokens), F.lit(0)) if prompt_tokens else F.lit(0)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(max_tokens, max_segments, max_loss_tokens)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held = 0

        def placed() -> Iterator[list[_Piece]]:
            for batch in batches:
                docs, texts, prompts = batch.columns
                for doc, ids, free in zip(docs.to_pylist(), encoder(path).encode_all(texts), prompts.to_pylist()):
                    ids += END_OF_DOCUMENT
                    yield from packer.place(_Piece(doc, 0, ids, len(ids) // 4, free))
            # Words of texts with added tokens, which a worker would otherwise hold while it runs other tasks.
            encoder(path).clear()
            yield from packer.finish()

        for pieces in placed():
            offset = 0
            for p in pieces:
                rows.append((p.doc, p.start, p.length, p.ids, p.total, sequence, offset, p.loss))
                offset += p.length
            sequence, held = sequence + 1, held + offset
            if held > 1 << 20:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    columns = docs.select(F.col("doc_id").cast("bigint"), "text", prompt.cast("bigint").alias("free"))
    return columns.mapInArrow(frugal(packed), PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in sequences of at most 1024 tokens, each piece with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
