"""Byte-level BPE token ids of whole texts, fast enough for a corpus."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: Pieces remembered at most; the memory is started afresh beyond it.
REMEMBERED = 400_000
#: Bytes of text whose pieces are compared at a time; bounds memory.
TOGETHER = 8 << 20

WHITE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
#: The last byte but one of every white-space character beyond ASCII, and of some others.
MAYBE_WHITE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def rank_file(path: str | None = None) -> str:
    """The vocabulary's rank file: ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


class _NotSeparate(Exception):
    """White space meets white space here, so pieces can't be encoded one by one."""


def _separate(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space follows another character at each place in UTF-8 ``data``, so no token spans it."""
    before = data[at - 1]
    return WHITE[data[at]] & ~WHITE[before] & ((before < 0x80) | ~MAYBE_WHITE[data.take(at - 2, mode="clip")])


class Encoder(dict):
    """Token ids as little-endian 32-bit integers, remembered by piece of text.

    No token holds white space after another character, so a text may be cut
    where a single space or line break follows a word. Added tokens, such as the
    end of a text, are listed in the JSON file beside the rank file, if there is
    one; where a text holds one, its id goes in and both sides are encoded alone.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._model = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._widths[list(ranks.values())] = list(map(len, ranks))
        self._added: dict[str, bytes] = {}
        described = os.path.splitext(path)[0] + ".json"
        if os.path.exists(described):
            with open(described, encoding="utf-8") as file:
                added = json.load(file).get("added_tokens", [])
            self._added = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._splits = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise _NotSeparate
        ids = self[piece] = self._plain(piece if piece[0] == "\n" else " " + piece)
        return ids

    def _plain(self, text: str) -> bytes:
        return np.array(self._model.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text, four bytes each."""
        if len(self) > REMEMBERED:
            self.clear()
        if self._splits is None or not self._splits.search(text):
            return self._between(text)
        parts = self._splits.split(text)
        return b"".join(self._added[part] if k % 2 else self._between(part) for k, part in enumerate(parts))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text, four bytes each, null as empty; a piece that many texts hold is encoded once."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        bounds = [0, *(np.flatnonzero(np.diff(ends // TOGETHER)) + 1).tolist(), len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            yield from self._together(texts[start:end])

    def _together(self, texts: pa.Array) -> Iterator[bytes]:
        starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
        starts = starts - starts[0]
        spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        cuts = np.zeros(len(data) + 1, bool)
        cuts[spaces[_separate(data, spaces)]] = True
        cuts[starts] = True
        cuts = np.flatnonzero(cuts)
        pieces = _binary(cuts, data).dictionary_encode()
        found = _binary(*self._pieces(pieces.dictionary)).take(pieces.indices)
        places = np.frombuffer(found.buffers()[1], np.int64)[np.searchsorted(cuts, starts)].tolist()
        ids = memoryview(found.buffers()[2] or b"")
        added = np.zeros(len(texts), bool)
        for token in self._added:
            added |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        for k, apart in enumerate(added.tolist()):
            yield self.encode(texts[k].as_py()) if apart else bytes(ids[places[k] : places[k + 1]])

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece start and end, in bytes, and the ids of all."""
        bounds = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1]
        text = pieces.buffers()[2] or b""
        data = np.frombuffer(text, np.uint8)[: bounds[-1]]
        inner = bounds[1:-1]
        breaks = [0, *inner[~_separate(data, inner)].tolist(), len(data)]
        ids: list[int] = []
        for start, end in zip(breaks, breaks[1:]):
            ids += self._model.encode_ordinary(str(data[start:end], "utf-8"))
        ids = np.array(ids, "<u4")
        return 4 * np.searchsorted(np.cumsum(self._widths[ids]), bounds, "right"), ids

    def _between(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        first, *rest = text.replace("\n", " \n").split(" ")
        if first and not first[-1].isspace():
            try:
                return self._plain(first) + b"".join(map(self.__getitem__, rest))
            except _NotSeparate:
                pass
        return self._plain(text)


def _binary(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """The parts of ``data`` between neighbouring ``bounds``, without a copy."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)
