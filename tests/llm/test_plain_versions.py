"""Operators against plain versions that follow their definitions word by word, on whole small tables."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from viewpulse.llm import compression_bands, language_model, packing, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def test_quality_counts(spark, tables, texts):
    found = {row["doc_id"]: row for row in compression_bands.document_verdicts(spark, tables).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        row = found[doc]
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
        assert tuple(row[name] for name in names) == want, doc
        assert not (row["kept"] and failed)


def _fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(UPPER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, tables, texts):
    prints = {doc: _fingerprint(text) for doc, text in texts.items()}
    smallest = {doc: doc for doc in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in simhash.document_groups(spark, tables).collect()}
    assert found == {doc: (f"{prints[doc]:016x}", smallest[doc]) for doc in texts}


def test_base_scores(spark, tables, texts):
    tokens = {doc: [*WORD.findall(text.translate(UPPER)), None] for doc, text in texts.items()}
    held_out = {doc: zlib.crc32(str(doc).encode()) % 10 == 0 for doc in texts}
    counts = Counter(token for doc, found in tokens.items() if not held_out[doc] for token in found)
    total = counts.total()
    rows = language_model.document_scores(spark, tables).collect()
    assert {row["doc_id"] for row in rows} == texts.keys()
    for row in rows:
        own = tokens[row["doc_id"]]
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in own)
        got = (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"])
        assert got == (held_out[row["doc_id"]], len(own), sum(counts[token] > 0 for token in own), total)
        assert row["base_score"] == pytest.approx(base) and math.isfinite(row["score"]) and row["score"] < 0


def test_packed_pieces(spark, tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for row in packing.packed_documents(spark, tables).collect():
        pieces.setdefault(row["doc_id"], []).append(row)
        sequences.setdefault(row["sequence_id"], []).append(row)
    assert pieces.keys() == texts.keys()
    for doc, found in pieces.items():
        ids = [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 0]
        at = 0
        for row in sorted(found, key=lambda row: row["start"]):
            piece = ids[at : at + row["length"]]
            assert (row["start"], row["doc_tokens"]) == (at, len(ids))
            assert row["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
            at += row["length"]
        assert at == len(ids)
    for found in sequences.values():
        at = 0
        for row in sorted(found, key=lambda row: row["offset"]):
            assert row["offset"] == at and row["length"] > 0
            at += row["length"]
        assert at <= 1024
