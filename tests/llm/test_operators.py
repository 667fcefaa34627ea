"""Each operator against a plain version on small made-up rows, odd ones included."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewpulse.llm import chat, compression_bands, language_model, leaks, lines, packing, recompression, simhash, suffixes
from viewpulse.llm.main_text import extract
from viewpulse.llm.templates import TemplateError, compile_template
from viewpulse.llm.tokens import encoder, rank_file

WORDS = ["".join(random.Random(k).choices("abcdefghijklmnop", k=3 + k % 6)) for k in range(900)]


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


SHARED = prose(99, 70)
TEXTS = [
    (1, prose(1, 120)),
    (2, prose(1, 120)),
    (3, prose(3, 50) + "\n" + SHARED + "\n" + prose(4, 40)),
    (4, SHARED + "\n" + prose(5, 90)),
    (5, None),
    (6, ""),
    (7, "one"),
    (8, "again " * 400),
    (9, prose(9, 3000)),
    (9, prose(9, 3000)),
    (None, prose(11, 60)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents whose other columns have the names of operators' own."""
    rows = [(doc, text, "x", 0) for doc, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, place string, count int").coalesce(2)


def test_quality_keeps_prose_and_drops_repetition(docs):
    kept = [row["doc_id"] for row in compression_bands.keep_prose(docs).collect()]
    assert sorted(kept, key=str) == sorted([1, 2, 3, 4, 9, 9, None], key=str)
    assert compression_bands.keep_prose(docs.limit(0)).count() == 0


def test_chat_text_comes_back_and_templates_stay_in_their_sandbox(spark):
    turns = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "<\\s>"), (2, 0, None, None), (2, 0, None, None)]
    found = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert chat.read_turns(found[1]["formatted"]) == [("user", "</s>[INST] ok"), ("assistant", "<\\s>")]
    assert chat.read_turns(found[2]["formatted"]) == [("", "")] * 2
    (span,) = found[1]["learned"]
    assert chat.unescape(found[1]["formatted"][span["start"] : span["end"]]) == "<\\s>"
    assert compile_template("{% if 'a' == 'b' %}x{% else %}{{ 'y' + 'z' }}{% endif %}", {})({}) == ("yz", [])
    with pytest.raises(TemplateError):
        compile_template("{{ x.__class__ }}", {})({"x": "text"})


def test_simhash_groups_copies(docs):
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert {(1, 1), (2, 1), (5, 5), (6, 5), (9, 9)} <= groups
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 8


def test_language_model_beats_word_counts_on_held_out_texts(spark, tmp_path):
    languages = [WORDS[:60], WORDS[60:120]]
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(languages[k % 2], k=300))) for k in range(120)] + [(None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("held_out", F.col("doc_id") % 10 < 2)
    scores = [r for r in language_model.score_documents(table, "held_out", str(tmp_path)).collect() if r["held_out"]]
    assert sum(r["score"] for r in scores) > sum(r["base_score"] for r in scores)


def test_packing_places_every_token_once(docs):
    pieces = packing.pack(docs, max_segments=3).collect()
    sequences, read = Counter(), Counter()
    for piece in pieces:
        sequences[piece["sequence_id"]] += piece["length"]
        read[piece["doc_id"]] += piece["length"]
    assert all(size == 1024 or size & (size - 1) == 0 for size in sequences.values())
    assert max(Counter(piece["sequence_id"] for piece in pieces).values()) <= 3
    assert read[5] == read[6] == 1


def test_added_tokens_keep_their_ids_inside_texts():
    path = rank_file()
    model = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    end = "<|endoftext|>"
    for text in [f"a {end} b", end, f"{end}{end}\n x", f"one two  {end}three\n\n{end} ", "<|endoftext |>", "plain words"]:
        assert np.frombuffer(encoder(path).encode(text), "<u4").tolist() == model.encode(text).ids


def test_repeated_bytes_go_everywhere(docs):
    texts = [(text or "").encode() for _, text in TEXTS]
    seen = Counter(text[k : k + 200] for text in texts for k in range(len(text) - 199))
    expected = []
    for (doc, _), text in zip(TEXTS, texts):
        gone = {at for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for at in range(k, k + 200)}
        expected.append((doc, bytes(b for at, b in enumerate(text) if at not in gone)))
    got = [(r["doc_id"], bytes(r["kept"])) for r in suffixes.without_repeated_bytes(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_passages_stay_in_the_first_document(docs):
    first = {}
    texts = [(2**63 - 1 if doc is None else doc, (text or "").split()) for doc, text in TEXTS]
    for doc, words in texts:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, doc), doc)
    expected = []
    for (doc, _), (rank, words) in zip(TEXTS, texts):
        gone = {at for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < rank for at in range(k, k + 13)}
        expected.append((doc, " ".join(w for at, w in enumerate(words) if at not in gone)))
    got = [(r["doc_id"], bytes(r["kept"]).decode()) for r in recompression.without_earlier_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_leaks_are_found_with_edits(spark, docs):
    words = SHARED.split()[:40]
    items = [(1, " ".join(words)), (2, " ".join([*words[:20], "edited", *words[21:]])), (3, None), (4, prose(77, 30))]
    found = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(3, 1, 0), (4, 1, 0), (3, 2, 1), (4, 2, 1)}


def test_only_the_first_of_like_lines_stays(docs):
    cut = {r["doc_id"]: r["text"] for r in lines.without_repeats(docs).collect() if r["doc_id"] != 9}
    assert cut[1] == TEXTS[0][1] and cut[2] == ""
    assert cut[3] == TEXTS[2][1] and cut[4] == prose(5, 90)
    assert cut[5] is None and cut[6] == ""


def test_lines_with_up_to_a_fifth_of_the_words_changed_go(spark):
    rng, rows = random.Random(4), []
    for size in (5, 10, 30, 200):
        for k in range(50):
            words = rng.choices(WORDS, k=size)
            for changes in (0, 1, size // 5):
                changed = list(words)
                for at in rng.sample(range(size), changes):
                    changed[at] = f"changed{rng.random()}"
                rows.append((len(rows), " ".join(changed), changes))
    left = lines.without_repeats(spark.createDataFrame(rows, "doc_id int, text string, changes int").coalesce(1))
    counts = Counter(r["changes"] > 0 for r in left.where("size(removed_lines) = 0").collect())
    assert counts[False] == 200 and counts[True] <= 0.05 * 400


def test_links_between_prints_connect_all_that_are_near():
    prints, far = [7, 7, 5], (1 << 40) - 1
    links = lines.print_links(np.array([*prints, far, far + (1 << 50), 7]), np.array([10, 9, 8, 10, 10, 30]))
    assert list(links) == [(0, 1), (0, 2), (3, 4)]


def test_main_text_leaves_menus_and_adverts_out():
    page = (
        "<html><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
        "<p>First  <b>part</b>.<p>Second<br>line.</article><div id=comments>Nice</div><footer>(c)</footer>"
    )
    assert extract(page) == "A & B First part. Second line."
    assert extract("") == "" and extract("<p>plain") == "plain"


def test_main_text_survives_layout_names_on_its_wrappers():
    article = "<article><h1>Title</h1><p>First part of the text.</p></article><div class='sidebar'>Other</div>"
    for wrapper in ("<div class='content with-sidebar'>", "<div id=page class='no-sidebar'>", "<div class='widget'>", "<form>"):
        assert extract(f"<body>{wrapper}{article}") == "Title First part of the text."
    words = "A long text without any article element around it. " * 5
    assert extract(f"<div class='banner'><p>{words}</p></div><div class='ad'>Buy</div>") == words.strip()
    reply = "<div id=comments><article><p>A short reply.</p></article></div>"
    assert extract(f"<div><p>{words}</p></div>{reply}") == words.strip()


def test_main_text_joins_several_articles():
    words = "Some words of a paragraph that goes on for a while."
    parts = [f"<article><h2>Part {k}</h2>" + f"<p>{words}</p>" * k + "</article>" for k in (1, 3, 2)]
    page = f"<nav><a href=x>Menu</a></nav><main><h1>Title</h1>{''.join(parts)}</main><footer>(c)</footer>"
    assert extract(page) == " ".join(["Title", "Part 1", words, "Part 3", *[words] * 3, "Part 2", *[words] * 2])
    assert extract(page.replace("main>", "div>")) == extract(page)
