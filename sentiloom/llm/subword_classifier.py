"""Supervised subword embeddings that score text quality.

A document is the average of learned vectors, one for each of its words, each
pair of neighbouring words and each run of three to five bytes within a word;
the vectors live in hashed buckets.  A linear layer and a softmax turn the average into class
probabilities.  Vectors and layer are trained together by stochastic gradient
descent in numpy, in one task, on at most ``TRAINING_TEXTS`` labelled texts.
Scoring needs only each bucket's vector times the layer, one number a bucket.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.wordhash import IS_SPACE, LOWER, batches, mix, words
from sentiloom.session import read_table

TRAINING_TEXTS = 4000
BUCKET_BITS = 15
DIMENSIONS = 16
STEPS = 1500
BATCH = 32
RATE = 2.0
LENGTHS = (3, 4, 5)

_rng = np.random.default_rng(99)
_PLACES = _rng.integers(0, 2**32, (max(LENGTHS), 256), dtype=np.uint32)
_PLACES[:, IS_SPACE] = _PLACES[:, [0x20]]  # any white space marks the edge of a word


def _features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and each n-gram length: the buckets met in a batch, and the position of their text's start.

    Positions count bytes of the texts joined with a separator around each.
    """
    found = words(texts, lower=True)
    shift = np.uint64(64 - BUCKET_BITS)
    yield (found.hash >> shift).astype(np.int32), found.start
    # Pairs of neighbours, whichever comes first; a word beside itself always falls into bucket 0.
    pairs = np.flatnonzero(found.text[1:] == found.text[:-1])
    yield (mix(found.hash[pairs] ^ found.hash[pairs + 1]) >> shift).astype(np.int32), found.start[pairs]
    blank = IS_SPACE[found.data]
    for length in LENGTHS:
        n = len(blank) - length + 1
        if n <= 0:
            continue
        inner = ~blank[1 : n + 1]
        total = _PLACES[0][found.data[:n]] + _PLACES[length - 1][found.data[length - 1 :]]
        for place in range(1, length - 1):
            inner &= ~blank[place : n + place]
            total += _PLACES[place][found.data[place : n + place]]
        at = np.flatnonzero(inner)
        mixed = (total[at] * np.uint32(0x9E3779B1)) ^ np.uint32(length * 0x85EBCA6B & 0xFFFFFFFF)
        yield ((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), at + 1


def _starts(texts: list[bytes]) -> np.ndarray:
    return np.cumsum([0] + [len(t) + 1 for t in texts])


def bucket_shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of one text and the share of its features in each."""
    counts = sum(np.bincount(buckets, minlength=1 << BUCKET_BITS) for buckets, _ in _features([text]))
    filled = np.flatnonzero(counts)
    return filled.astype(np.int32), (counts[filled] / max(1, counts.sum())).astype(np.float32)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit by stochastic gradient descent; returns each bucket's weight for class 1 and the bias."""
    rng = np.random.default_rng(seed)
    rows = [bucket_shares(text) for text in texts]
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    step = 0
    while step < STEPS and rows:
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            picked = order[at : at + BATCH]
            used, place = np.unique(np.concatenate([rows[i][0] for i in picked]), return_inverse=True)
            shares = np.zeros((len(picked), len(used)), np.float32)
            owner = np.repeat(np.arange(len(picked)), [len(rows[i][0]) for i in picked])
            shares[owner, place] = np.concatenate([rows[i][1] for i in picked])
            average = shares @ vectors[used]
            scores = average @ layer + bias
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            chances[np.arange(len(picked)), labels[picked]] -= 1
            rate = RATE * max(0.0, 1 - step / STEPS)
            error = chances / len(picked)
            # A bucket's gradient is as small as its share; scaled up, rare features learn as well.
            vectors[used] -= rate * 100 * (shares.T @ (error @ layer.T))
            layer -= rate * (average.T @ error)
            bias -= rate * error.sum(axis=0)
            step += 1
    difference = layer[:, 1] - layer[:, 0]
    return vectors @ difference, float(bias[1] - bias[0])


def scores(texts: list[bytes], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of class 1 for each text; a text without words gets that of the bias alone."""
    if not texts:
        return np.zeros(0)
    starts = _starts(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for buckets, at in _features(texts):
        bounds = np.searchsorted(at, starts + 1)
        sums = np.concatenate(([0.0], np.cumsum(weights[buckets], dtype=np.float64)))
        total += sums[bounds[1:]] - sums[bounds[:-1]]
        count += np.diff(bounds)
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Train on a sample of ``text`` and ``label`` (0 or 1), picked by hash, in one task."""
    sample = labelled.filter("label in (0, 1)").select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("label").cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("text", "label")).limit(TRAINING_TEXTS).groupBy(F.lit(0).alias("all"))

    def fit_all(rows: pa.Table) -> pa.Table:
        model = train(rows.column("text").to_pylist(), rows.column("label").to_numpy())
        return pa.table({"model": [pickle.dumps(model)]}, schema=pa.schema([("model", pa.binary())]))

    found = sample.applyInArrow(fit_all, "model binary").first()
    return pickle.loads(found["model"]) if found else (np.zeros(1 << BUCKET_BITS), 0.0)


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """One row per input row: ``doc_id`` and ``score``; a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column("text").to_pylist()
            for part in batches([len(t) for t in texts]):
                yield pa.record_batch([batch.column("doc_id")[part], pa.array(scores(texts[part], *model))], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from training."""
    fold = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~fold()).orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS)
    labelled = docs.join(F.broadcast(labels.select("doc_id", F.col("quality").alias("label"))), "doc_id")
    return score_texts(docs, fit(labelled)).select(
        "doc_id", F.coalesce(fold(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
