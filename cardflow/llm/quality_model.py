"""Text quality by logistic regression on hashed word n-grams.

Words and runs of punctuation are tokens; single tokens and neighbouring pairs are hashed into a
fixed number of features. Weights are learned with follow-the-regularised-leader updates on a
bounded sample of labelled texts: shards learn side by side and their weights are averaged. A
score is the sparse dot product of a text's feature frequencies with the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.tables import slices, text_bytes
from cardflow.llm.words import FOLD, SPACES, mix, range_hashes
from cardflow.sources.tables import read_table

FEATURES = 1 << 18
# Labelled texts to learn from at most; the weights settle long before.
MAX_EXAMPLES = 16_000
EXAMPLES_PER_SHARD = 2_000
EPOCHS = 5
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 0.01, 0.1
# Frequencies are small, so they are scaled up for the updates to move the weights.
SCALE = 8.0

_CLASSES = np.ones(256, np.int8)  # letters, digits and all bytes beyond ASCII
_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
_CLASSES[SPACES] = 0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every text in order, and the n + 1 bounds of the texts in them.

    A token equal to the one before it counts as a repetition, whatever the token is.
    """
    data, bounds = text_bytes(column)
    kind = _CLASSES[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    start, end = edges[:-1], edges[1:]
    used = kind[start] > 0 if len(data) else np.empty(0, bool)
    start, end = start[used], end[used]
    token = range_hashes(data, start, end, FOLD)
    before = np.concatenate([[np.uint64(0)], token[:-1]])
    first = np.searchsorted(start, bounds)
    before[first[:-1][first[:-1] < len(token)]] = 0
    pair = mix(np.where(before == token, np.uint64(1), before * np.uint64(31) + token))
    both = np.stack([token, pair], axis=1).ravel()
    return (both & np.uint64(FEATURES - 1)).astype(np.int64), 2 * first


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after EPOCHS passes over examples of (feature numbers, values, label)."""
    z, n = np.zeros((2, FEATURES))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for _ in range(EPOCHS):
        for at, value, label in examples:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-(w @ value))) - label) * value
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / RATE * w
            n[at] += gradient ** 2
    return weights(slice(None))


def _learn(shard: pa.Table) -> pa.Table:
    examples = []
    shard = shard.sort_by("order")
    numbers, bounds = features(shard.column("text"))
    for a, b, label in zip(bounds[:-1], bounds[1:], shard.column("label").to_pylist(), strict=True):
        at, times = np.unique(numbers[a:b], return_counts=True)
        examples.append((np.append(at, 0), np.append(times * (SCALE / max(b - a, 1)), 1.0), label))
    w = follow_the_leader(examples)
    at = np.flatnonzero(w)
    return pa.table({"feature": pa.array(at, pa.int32()), "weight": w[at]})


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) with ``labels`` (doc_id, label: 0 or 1).

    A random but repeatable sample of about MAX_EXAMPLES labels is used; null labels are ignored.
    Feature 0 serves as the constant term. Without labels all weights are zero.
    """
    labels = labels.where(F.col("label").isin(0, 1)).dropDuplicates(["doc_id"])
    known = labels.count()
    share = min(1.0, MAX_EXAMPLES / max(1, known))
    shards = math.ceil(max(1, min(known, MAX_EXAMPLES)) / EXAMPLES_PER_SHARD)
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = labels.withColumn("order", order).where(F.pmod("order", F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded, so every task that reads texts can hold it.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(shards)))
    learned = (examples.select("shard", "order", "text", "label").groupBy("shard").applyInArrow(_learn, "feature int, weight double")
               .groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toPandas())
    weights = np.zeros(FEATURES, np.float32)
    weights[learned["feature"]] = learned["weight"]
    return weights


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    numbers, bounds = features(texts)
    total = np.concatenate([[0.0], np.cumsum(weights[numbers], dtype=float)])
    margin = np.diff(total[bounds]) * SCALE / np.maximum(np.diff(bounds), 1) + weights[0]
    return 1 / (1 + np.exp(-margin))


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every whole text of ``docs``: doc_id, score from 0 to 1 (higher: better).

    Null and empty texts get the score of a text without features. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_scores(batch.column("text"), weights))],
                                             names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def good_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs`` whose text scores at least one half, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(text_scores(batch.column("text"), weights) >= 0.5))
    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def trained_on_table(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights for ``quality`` in ``labels``, learned from the documents that are not held out."""
    return train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_texts(docs, trained_on_table(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
