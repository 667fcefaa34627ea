"""Score documents with a log-bilinear neural language model.

The model predicts a word's class from the vectors of the words before it: each
place before the word scales its vector, and the sum's product with a class's own vector is the
class's score. Frequent words are classes of their own; the others share
classes by their last letters. Within a class, words follow their counts. Noise-contrastive
estimation trains the vectors in numpy inside Spark tasks, which average their weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.places import placed, stored_place
from viewpulse.llm.shared_windows import squeezed
from viewpulse.session import run_dir

FREQUENT = 256
ENDINGS = 64
CLASSES = FREQUENT + ENDINGS
BEFORE = 3
SIZE = 16
NOISE = 32
BATCH = 1024
#: Places scored at a time, few enough for the processor's cache.
SCORED = 256
RATE = 0.1
SMOOTHING = 0.1
#: No word holds a space.
END = b" "
#: 2^12 neighbouring documents are scored together, with the counts of their words.
CHUNK_BITS = 12
GATHERED_WORDS = 200_000


class Model(NamedTuple):
    before: np.ndarray
    after: np.ndarray
    scale: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fresh(shares: np.ndarray) -> Model:
        rng = np.random.default_rng(5)
        vectors = rng.normal(0, 0.3, (2, CLASSES, SIZE)).astype(np.float32)
        return Model(*vectors, np.full((BEFORE, SIZE), 1 / BEFORE, np.float32), np.log(shares).astype(np.float32))

    def expected(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return sum(self.before[classes[at - k - 1]] * self.scale[k] for k in range(BEFORE))


def _summed(rows: np.ndarray, change: np.ndarray, shape: tuple) -> np.ndarray:
    """Changes of the same row added up."""
    order = np.argsort(rows, kind="stable")
    rows, out = rows[order], np.zeros(shape, np.float32)
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    out[rows[first]] = np.add.reduceat(change[order], first, axis=0)
    return out


def train(model: Model, steps: Model, classes: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation over a sequence of classes, in place.

    ``steps`` holds the squares of all changes so far; weights that have changed much change less.
    """
    noise_shares = np.log(NOISE * shares).astype(np.float32)
    for start in range(BEFORE, len(classes), BATCH):
        at = np.arange(start, min(start + BATCH, len(classes)))
        target, noise = classes[at], rng.choice(CLASSES, NOISE, p=shares)
        expected = model.expected(classes, at)
        true = (expected * model.after[target]).sum(axis=1) + model.bias[target] - noise_shares[target]
        false = expected @ model.after[noise].T + model.bias[noise] - noise_shares[noise]
        up = 1 / (1 + np.exp(np.clip(true, -30, 30)))[:, None]
        down = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        pull = up * model.after[target] + down @ model.after[noise]
        both = np.concatenate([target, noise])
        previous = [classes[at - k - 1] for k in range(BEFORE)]
        changes = Model(
            _summed(np.concatenate(previous), np.concatenate([pull * scale for scale in model.scale]), model.before.shape),
            _summed(both, np.concatenate([up * expected, down.T @ expected]), model.after.shape),
            np.stack([(pull * model.before[words]).sum(axis=0) for words in previous]),
            _summed(both, np.concatenate([up[:, 0], down.sum(axis=0)]), model.bias.shape),
        )
        for weights, squares, change in zip(model, steps, changes):
            squares += change * change
            weights += RATE * change / np.sqrt(squares + 1e-6)


def log_shares(model: Model, classes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each class after the first BEFORE, given those before it."""
    # One more place in the vectors adds the bias, and scores are powers of two, which numpy raises faster.
    after = np.ascontiguousarray(np.column_stack([model.after, model.bias]).T * np.float32(np.log2(np.e)))
    before = [np.column_stack([model.before * scale, np.full(CLASSES, k == 0, np.float32)]) for k, scale in enumerate(model.scale)]
    most, ones = np.float32(60 * np.log2(np.e)), np.ones(CLASSES, np.float32)
    # No score is larger than this, so mostly none has to be clipped.
    largest = sum(np.abs(vectors).max(axis=0) for vectors in before) @ np.abs(after).max(axis=1)
    out = []
    for start in range(BEFORE, len(classes), SCORED):
        at = np.arange(start, min(start + SCORED, len(classes)))
        scores = sum(vectors[classes[at - k - 1]] for k, vectors in enumerate(before)) @ after
        if not largest <= most:
            np.clip(scores, -most, most, out=scores)
        chosen = scores[np.arange(len(at)), classes[at]]
        out.append((chosen - np.log2(np.exp2(scores, out=scores) @ ones)) * np.log(2))
    return np.concatenate(out) if out else np.zeros(0)


class Classes(dict):
    """The class of each word, remembered once asked for."""

    def __init__(self, frequent: tuple[bytes, ...]):
        super().__init__((word, k) for k, word in enumerate(frequent))

    def __missing__(self, word: bytes) -> int:
        self[word] = found = FREQUENT + crc32(word[-3:]) % ENDINGS
        return found


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's words, and how often they occur in its training documents."""

    def rows(chunk: int, seen: Counter, held: Counter) -> pa.RecordBatch:
        words = list(seen | held)
        columns = [pa.array([chunk] * len(words), pa.int64()), pa.array(words, pa.binary()), pa.array([seen[w] for w in words], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "word", "count"])

    chunk, seen, held = None, Counter(), Counter()
    for batch in batches:
        for at, text, out in zip(*(column.to_pylist() for column in batch.columns)):
            if at != chunk:
                if chunk is not None:
                    yield rows(chunk, seen, held)
                chunk, seen, held = at, Counter(), Counter()
            (held if out else seen).update([*(text or "").encode().lower().split(), END])
    if chunk is not None:
        yield rows(chunk, seen, held)


def _trained(docs: DataFrame, frequent: tuple[bytes, ...], shares: np.ndarray) -> Model:
    """Weights averaged over tasks, each of which trains on all its documents; a task counts by its words."""
    shapes = [weights.shape for weights in Model.fresh(shares)]

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, known, total = Model.fresh(shares), np.random.default_rng(3), Classes(frequent), 0
        classes, steps = [0] * BEFORE, Model(*(np.ones_like(weights) for weights in model))
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = (text or "").encode().lower().split()
                classes += map(known.__getitem__, words)
                classes.append(known[END])
                if len(classes) > GATHERED_WORDS:
                    train(model, steps, np.array(classes), shares, rng)
                    total, classes = total + len(classes) - BEFORE, classes[-BEFORE:]
                    known = Classes(frequent) if len(known) > 1_000_000 else known
        train(model, steps, np.array(classes), shares, rng)
        total += len(classes) - BEFORE
        if total:
            values = np.concatenate([weights.ravel() for weights in model]).astype(float)
            columns = [pa.array(np.arange(len(values))), pa.array(values * total), pa.array(np.full(len(values), float(total)))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "value", "words"])

    sums = docs.select("text").mapInArrow(fitted, "place bigint, value double, words double")
    rows = sums.groupBy("place").agg((F.sum("value") / F.sum("words")).alias("value")).toPandas()
    if rows.empty:
        return Model.fresh(shares)
    values = rows.sort_values("place")["value"].to_numpy(np.float32)
    parts = np.split(values, np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1])
    return Model(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def score_documents(docs: DataFrame, held_out: str, folder: str, place: Column | None = None) -> DataFrame:
    """Log10 probabilities of every text of ``docs``, learned from rows where the column ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; a null text
    counts as empty and has only its end. ``base_score`` is that of smoothed word counts. Word
    counts cover all training texts and are written below ``folder``.
    """
    spark = docs.sparkSession
    given = docs.select("doc_id", "text", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    rows = placed(given, place).select("row.*", F.shiftright("place", CHUNK_BITS).alias("chunk"))
    words = rows.select("chunk", "text", "held_out").mapInArrow(_word_counts, "chunk bigint, word binary, count bigint")
    words.write.parquet(f"{folder}/chunk_words")
    words = spark.read.parquet(f"{folder}/chunk_words")
    words.groupBy("word").agg(F.sum("count").alias("count")).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")

    top = counts.where("count > 0").orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
    frequent = tuple(dict.fromkeys([END, *(bytes(row["word"]) for row in top)]))[:FREQUENT]
    alone = F.col("word").isin([bytearray(word) for word in frequent])
    ending = F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")) % ENDINGS
    totals = counts.where("count > 0").groupBy(F.when(alone, -1).otherwise(ending).alias("ending"))
    totals = {r["ending"]: (r["n"], r["v"]) for r in totals.agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect()}
    size, distinct = (sum(total[k] for total in totals.values()) for k in range(2))
    rest = np.array([totals.get(k, (0, 0)) for k in range(ENDINGS)], float)
    single = {bytes(row["word"]): row["count"] for row in top}
    weights = np.concatenate([[single.get(w, 0) for w in frequent], np.zeros(FREQUENT - len(frequent)), rest[:, 0]]) + 1
    shares = weights / weights.sum()
    model = _trained(rows.where("not held_out"), frequent, shares)

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        vocabulary = right.column("word").to_pylist()
        place, classes = {word: k for k, word in enumerate(vocabulary)}, Classes(frequent)
        count = right.column("count").to_numpy().astype(float)
        kind = np.array([classes[word] for word in vocabulary], np.int64)
        base = np.log10((count + SMOOTHING) / (size + SMOOTHING * (distinct + 1)))
        n, v = rest[np.maximum(kind - FREQUENT, 0)].T
        inside = np.where(kind < FREQUENT, 0.0, np.log10((count + SMOOTHING) / (n + SMOOTHING * (v + 1))))
        held, out = [], []

        def finish() -> None:
            """Score the held texts as one sequence, with ends of text between them."""
            classes = np.concatenate([part for at in held for part in (np.zeros(BEFORE, np.int64), kind[at])])
            logs, end = log_shares(model, classes) / np.log(10), -BEFORE
            for at in held:
                start, end = end + BEFORE, end + BEFORE + len(at)
                score = float(logs[start:end].sum() + inside[at].sum())
                out.append((len(at), int((count[at] > 0).sum()), int(size), float(base[at].sum()), score))
            held.clear()

        for text in left.column("text"):
            words = zstandard.decompress(text.as_py()).lower().split()
            held.append(np.fromiter(map(place.__getitem__, words + [END]), np.int64, len(words) + 1))
            if sum(map(len, held)) > GATHERED_WORDS // 4:
                finish()
        if held:
            finish()
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2
        columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([left.column("doc_id").cast(pa.int64()), left.column("held_out"), *columns], names)

    known = words.select("chunk", "word").join(counts, "word")
    packed = rows.select("doc_id", "held_out", "chunk", squeezed(F.col("text")).alias("text"))
    result = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return packed.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(scored, result)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score; a tenth of them, by a hash of the id, is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(docs.withColumn("held_out", held_out), "held_out", run_dir(spark, "language-model"), stored_place())
