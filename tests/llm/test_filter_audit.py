"""Filter effects against filters applied one document at a time."""

from __future__ import annotations

import re
from collections import defaultdict

from viewpulse.llm import filter_audit

WORDS = [f"word{k}" for k in range(300)]
#: Made-up texts that fail one filter, several, or none.
TEXTS = [" ".join(WORDS), " ".join(WORDS[:150]), "same words again " * 90, "LOUD " * 250, " ".join(WORDS) + " $", "A#", "", None]


def plain_effects(docs: list[tuple], labels: dict) -> dict:
    first = {}
    for doc, text, _ in docs:
        first[text or ""] = min(first.get(text or "", filter_audit.LAST), filter_audit.LAST if doc is None else doc)
    effects, over_orders = defaultdict(lambda: [0] * 6), defaultdict(int)
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < (filter_audit.LAST if doc is None else doc),
        }
        good, toxic = labels.get(doc, (0, 0))
        for order in filter_audit.ORDERS:
            left = True
            for step, name in enumerate(order, 1):
                counts = effects[lang or "", order, step]
                removed = left and failed[name]
                counts[2] += failed[name] and not left
                left = left and not failed[name]
                counts[0] += left
                counts[1] += removed
                counts[3] += failed[name] and sum(failed.values()) == 1
                counts[4] += good * removed
                counts[5] += toxic * removed
                over_orders[lang or "", name] += removed
    return {key: (*counts, over_orders[key[0], key[1][key[2] - 1]]) for key, counts in effects.items()}


def test_effects_match_filters_applied_in_turn(spark):
    docs = [(k, TEXTS[k % len(TEXTS)], (None, "en", "de")[k % 3]) for k in range(30)]
    docs += [(None, TEXTS[0], "en"), (None, TEXTS[0], "en"), (0, TEXTS[0], None), (99, "only here $", "fr")]
    marks = [(k, k % 2, int(k % 5 == 0)) for k in range(20)] + [(3, None, None), (2, 1, 0), (None, 1, 1)]
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(20)} | {2: (1, 0)}
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id int, text string, lang string, part string")
    marked = spark.createDataFrame(marks, "doc_id int, quality int, toxic int")
    got = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.filter_effects(table, marked).collect()}
    assert got == plain_effects(docs, labels)
    assert filter_audit.filter_effects(table.limit(0), marked).count() == 0
