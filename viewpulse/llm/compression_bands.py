"""Reject repetitive or incompressible text by its zstandard ratio.

A ratio is compressed bytes over plain bytes. Repeated phrases push it down,
encoded data and noise push it up, and prose stays between. Short texts compress
worse than long ones, so each length has limits of its own. Whole documents are
measured, and fixed chunks too, which finds a long stretch of noise or repetition
inside a text that looks normal as a whole.
"""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes below which a row applies, and the lowest and highest ratio it allows.
BANDS = (
    (256, 0.0, 2.0),
    (1024, 0.30, 0.85),
    (4096, 0.25, 0.75),
    (16384, 0.20, 0.70),
    (float("inf"), 0.15, 0.65),
)
CHUNK_BYTES = 4096
CHUNK_BAND = (0.20, 0.75)
#: Share of chunks that may lie outside CHUNK_BAND.
MAX_ODD_CHUNKS = 0.5
#: So many odd chunks in a row are a block of noise or repetition, however long the rest is.
MAX_ODD_ROW = 3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
#: UTF-8 bytes that continue a character.
CONTINUATION = bytes(range(0x80, 0xC0))

VERDICT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("ratio", pa.float64()),
        ("odd_chunks", pa.float64()),
    ]
)
VERDICT_DDL = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, odd_chunks double"
)


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_content_size=False)


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words covered by windows of ``size`` words that occur twice or more, first occurrences included."""
    windows = list(zip(*(words[k:] for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def _measure(text: bytes) -> dict:
    words = text.split()
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.split()]
    repeated = repeated_window_words(words)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    ratio = len(_compressor().compress(text)) / len(text) if text else 0.0
    chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    low, high = CHUNK_BAND
    odd = [not low <= len(_compressor().compress(chunk)) / CHUNK_BYTES <= high for chunk in chunks]
    share = sum(odd) / len(chunks) if chunks else 0.0
    longest = max((len(list(row)) for is_odd, row in groupby(odd) if is_odd), default=0)
    low, high = next((low, high) for below, low, high in BANDS if len(text) < below)
    plain = b"".join(words)
    return {
        "n_words": n,
        "word_chars": len(plain.translate(None, CONTINUATION)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": not failed and low <= ratio <= high and share <= MAX_ODD_CHUNKS and longest <= MAX_ODD_ROW,
        "ratio": ratio,
        "odd_chunks": share,
    }


def verdict(text: Column) -> Column:
    """Struct with word, symbol and repetition counts, the ratios, and whether to keep the text.

    A null or empty text has no words, so it is not kept. Words are runs of
    characters other than ASCII white space.
    """

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([_measure(t or b"") for t in texts.cast(pa.binary()).to_pylist()], VERDICT)

    measure.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(measure, VERDICT_DDL)(text)


def keep_prose(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, with their columns unchanged. Repeated rows stay repeated."""
    return docs.where(verdict(docs["text"])["kept"])


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, ratios and verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", verdict(docs["text"]).alias("v")).select("doc_id", "v.*")
