"""Token ids of many texts at once."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from viewpulse.llm import tokens


class CountingModel:
    def __init__(self, model):
        self.model, self.calls = model, 0

    def encode_ordinary(self, text: str) -> list[int]:
        self.calls += 1
        return self.model.encode_ordinary(text)


def test_different_words_are_encoded_together():
    encoder = tokens.Encoder(tokens.rank_file())
    encoder._model = model = CountingModel(encoder._model)
    texts = [" ".join(f"word{k * j}" for j in range(1, 50)) for k in range(1, 20)]
    together = list(encoder.encode_all(pa.array(texts)))
    assert model.calls <= 2 * len(texts)
    assert together == [encoder.encode(text) for text in texts]


def test_texts_encoded_together_keep_their_own_ids(monkeypatch):
    # Made-up texts in which every kind of white space meets letters, marks and an added token.
    parts = ["a", "the", "é", "漢", "”", " ", " ", "  ", "\n", "\n\n", "\t", "\r", "\x1c", "\x85", "\xa0", " ", "　"]
    parts += ["'s", "12", ".", "😀", "à", "<|endoftext|>"]
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)), None]
    model = Tokenizer.from_file(tokens.rank_file().replace(".tiktoken", ".json"))
    expected = [model.encode(text or "", add_special_tokens=False).ids for text in texts]
    for size in (tokens.TOGETHER, 500):
        monkeypatch.setattr(tokens, "TOGETHER", size)
        got = tokens.encoder(tokens.rank_file()).encode_all(pa.array(texts))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == expected
    tokens.encoder(tokens.rank_file()).clear()
