"""Repeated byte windows against a count of every window."""

from __future__ import annotations

import random

from viewpulse.llm import suffixes
from viewpulse.llm.suffixes import WINDOW


def test_repeats_are_the_windows_that_occur_twice():
    # The texts and the digits between their passages are made up for this test.
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcé ", k=260)).encode() for _ in range(4)]
    texts = [b"x" * 230]
    for _ in range(12):
        texts.append(b"".join(rng.choice(passages)[rng.randrange(50) :] + rng.randbytes(3).hex().encode() for _ in range(3)))
    texts += [passages[0], passages[1], passages[0], passages[1]]
    rows = [{"place": k, "start": 0, "count": len(text) - WINDOW + 1, "content": text} for k, text in enumerate(texts)]
    windows = [[text[at : at + WINDOW] for at in range(len(text) - WINDOW + 1)] for text in texts]
    every = [window for found in windows for window in found]
    times = {window: every.count(window) for window in set(every)}
    assert [found.tolist() for found in suffixes._repeats(rows)] == [[times[w] > 1 for w in found] for found in windows]
