"""Odd input that once was slow or slipped through, and results that must not depend on how files are split."""

from __future__ import annotations

import base64
import random
import time

from pyspark.sql import functions as F

from viewpulse.llm import compression_bands, language_model, leaks, lines, main_text, places, recompression, simhash, suffixes

WORDS = ["".join(random.Random(k).choices("abcdefghijklmnop", k=3 + k % 6)) for k in range(900)]


def test_stray_angle_brackets_cost_no_time():
    for stray in ("a < b and c<d ", "<a ", "<a", "<! ", '<a "', "</", "<a b='<a' ", "<!--<a "):
        start = time.process_time()
        main_text.MARKUP.findall(stray * (1_000_000 // len(stray)))
        assert time.process_time() - start < 1, stray
    assert main_text.extract("<p>if a < b and c<d then") == "if a < b and c<d then"


def test_a_block_of_encoded_data_in_a_long_text_is_noticed():
    rng = random.Random(2)
    prose = " ".join(rng.choices(WORDS, k=7000))
    encoded = base64.b64encode(rng.randbytes(27_000)).decode()
    assert compression_bands._measure(prose.encode())["kept"]
    assert not compression_bands._measure(f"{prose}\n{encoded}".encode())["kept"]


def _edited(words: list[bytes], rng: random.Random) -> list[bytes]:
    words = list(words)
    for _ in range(int(leaks.MAX_EDITS * len(words))):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at : at + (kind != 0)] = [] if kind == 2 else [rng.choice(WORDS).encode()]
    return words


def test_nine_of_ten_passages_edited_up_to_the_limit_are_found():
    rng = random.Random(6)
    items = [(k, " ".join(rng.choices(WORDS, k=rng.randrange(12, 90)))) for k in range(400)]
    filler = [word.encode() for word in rng.choices(WORDS, k=30)]
    docs = [filler + _edited(leaks.words_of(text), rng) + filler for _, text in items]
    found = {(doc, item) for doc, item, *_ in leaks.Matcher(items).find(docs)}
    assert sum((k, k) in found for k in range(400)) >= 360


def test_short_items_are_found_as_they_stand():
    matcher = leaks.Matcher([(1, "Only three words"), (2, "one"), (3, ""), (4, None)])
    docs = [b"here are only three words".split(), b"only two words".split(), [b"one"], []]
    assert sorted(matcher.find(docs)) == [(0, 1, 2, 0), (2, 2, 0, 0)]


def test_nine_of_ten_similar_lines_are_linked(spark):
    rng, texts = random.Random(8), []
    for size in (5, 12, 40):
        for _ in range(80):
            words = rng.choices(WORDS, k=size)
            texts += [words, list(words)]
            for at in rng.sample(range(size), size // 5):
                texts[-1][at] = f"new{rng.random()}".replace(".", "")
    similar = [(a, b) for b in range(len(texts)) for a in range(b) if lines._similar(texts[a], texts[b])]
    table = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "place bigint, text string")
    named = lines._lines_of(table).join(lines.near_lines(table), "line").collect()
    root = {row["place"]: row["root"] for row in named}
    linked = sum(a in root and root[a] == root.get(b) for a, b in similar)
    assert len(similar) >= 240 and linked >= 0.9 * len(similar)
    assert len(set(root.values())) >= 0.9 * len(root) / 2


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}


def test_steps_of_line_removal_leave_no_shuffle_files(spark):
    rng = random.Random(9)
    texts = [rng.choices(WORDS, k=20) for _ in range(40)]
    texts += [["changed", *words[1:]] for words in texts]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id bigint, text string")
    before = _shuffle_files(spark)
    cut = lines.without_repeats(docs, F.col("doc_id"))
    end = time.monotonic() + 20
    while (left := _shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
    assert cut.where("size(removed_lines) = 1").count() == 40


def test_copies_of_a_line_in_many_batches_meet_its_near_lines(spark):
    rng = random.Random(10)
    words = rng.choices(WORDS, k=20)
    texts = [" ".join(words)] * 200 + [" ".join([f"changed{k}", *words[1:]]) for k in range(5)] + [" ".join(rng.choices(WORDS, k=20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "1")
        left = lines.without_repeats(docs, F.col("doc_id")).where("size(removed_lines) = 0").collect()
    finally:
        spark.conf.set(size, before)
    assert {row["doc_id"] for row in left} == {0, 205}


def test_results_do_not_depend_on_splits(spark, sf0001, tmp_path):
    for name, files in (("documents", 6), ("benchmark", 1)):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(files).write.parquet(f"{tmp_path}/{name}.parquet")

    def docs():
        return spark.read.parquet(f"{tmp_path}/documents.parquet")

    items = spark.read.parquet(f"{tmp_path}/benchmark.parquet")
    jobs = {
        "language model": lambda: language_model.document_scores(spark, str(tmp_path)).select("doc_id", "n_tokens", "base_score"),
        "repeated bytes": lambda: suffixes.document_bytes(spark, str(tmp_path)),
        "earlier passages": lambda: recompression.document_passages(spark, str(tmp_path)),
        "lines": lambda: lines.document_lines(spark, str(tmp_path)),
        "near duplicates": lambda: simhash.keep_one_of_each(docs(), place=places.stored_place()),
        "leaks": lambda: leaks.without_leaks(docs(), items, places.stored_place()),
    }
    splits = "spark.sql.files.minPartitionNum"
    for name, job in jobs.items():
        try:
            spark.conf.set(splits, "1")
            built, expected = job(), sorted(map(str, job().collect()))
            spark.conf.set(splits, "30")
            assert sorted(map(str, built.collect())) == expected, name
        finally:
            spark.conf.unset(splits)
