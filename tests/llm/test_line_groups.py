"""Similar lines against a plain comparison of all pairs."""

from __future__ import annotations

import random

from viewpulse.llm import lines


def test_units_of_any_size_link_all_similar_lines(spark):
    rng, rows, expected = random.Random(12), [], set()
    for unit, size in enumerate([2, 3, 9, lines.SMALL, lines.SMALL + 1, 150]):
        bases = [[f"w{rng.randrange(10**6)}" for _ in range(12)] for _ in range(max(1, size // 5))]
        members = []
        for k in range(size):
            words = list(rng.choice(bases))
            for at in rng.sample(range(12), rng.randrange(3)):
                words[at : at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
            members.append((rng.randrange(10**9), [word.encode() for word in words]))
        root = {name: name for name, _ in members}
        for _ in members:
            for a, words in members:
                for b, others in members:
                    if root[a] != root[b] and lines._similar(words, others):
                        root[a] = root[b] = min(root[a], root[b])
        expected |= {(name, low) for name, low in root.items() if name != low}
        rows += [(unit, name, 0, bytearray(b" ".join(words))) for name, words in members]
    table = spark.createDataFrame(rows, "unit bigint, line bigint, print bigint, words binary")
    assert {tuple(row) for row in lines._verified(table).collect()} == expected


def test_lines_with_replaced_words_need_no_edit_table(monkeypatch):
    monkeypatch.setattr(lines, "edits_within", None)
    words = [b"%d" % k for k in range(20)]
    assert lines._similar(words, [b"a", b"b", b"c", b"d", *words[4:]])
    assert not lines._similar(words, [b"a", b"b", b"c", b"d", b"e", *words[5:]])
