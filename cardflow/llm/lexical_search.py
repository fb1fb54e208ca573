"""Ranked search for texts by their terms, with bounds from pairs of terms.

The index holds, for each block of documents, the documents of every query term with the term's share
of their score, and for chosen pairs of terms the largest joint share of any document that has both.
A query adds up these bounds, pair by pair: two terms that seldom meet in a document bound it by
little more than one of them. Only documents with a term outside the weakest pairs, whose bounds
together stay below the lowest score still wanted, are scored.

Queries are searched some thousands at a time, each time over all documents. A first search of a small
share of the blocks yields scores that the best documents of the whole corpus reach at least, so tasks
return few documents beyond the result. Nothing is left out by it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.tables import slices, stage, text_bytes
from cardflow.llm.words import find_words
from cardflow.operators.ordered import top_k_per_group
from cardflow.sources.tables import read_table

RESULTS = 50
# Items that are searched in one pass over the documents, and documents of an index block.
ITEMS_AT_ONCE = 4096
BLOCK_DOCS = 2048
# One of so many blocks is searched first.
FIRST_SHARE = 32

# Bytes outside terms become spaces; terms hold digits, ASCII letters and everything beyond ASCII.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

_FOUND = "item long, doc_id long, score long"
_INDEX = ("first boolean, docs array<long>, terms array<int>, counts array<int>, places array<int>, shares array<long>, "
          "pairs array<int>, joint array<long>")


class Queries(NamedTuple):
    """Items searched together: their ids, all their terms, and each item's terms in pairs."""

    items: list
    vocabulary: np.ndarray  # hashes, rising
    terms: list[np.ndarray]  # places in the vocabulary, by item


def read_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts in order, and the n + 1 bounds of the texts."""
    data, bounds = text_bytes(column)
    words = find_words(_TERM_BYTES[data], bounds)
    return words.hash, words.first


def query_rounds(items: DataFrame) -> Iterator[Queries]:
    """The items in rounds. Rows with the same item_id are one item with the terms of all its texts."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").orderBy("item_id").toLocalIterator()
    grouped = ((item, [r.text for r in group]) for item, group in groupby(rows, key=lambda r: r.item_id))
    while part := list(islice(grouped, ITEMS_AT_ONCE)):
        hashes = [np.unique(read_terms(pa.array(texts, pa.string()))[0]) for _, texts in part]
        vocabulary = np.unique(np.concatenate(hashes))
        if len(vocabulary):
            yield Queries([item for item, _ in part], vocabulary, [np.searchsorted(vocabulary, h) for h in hashes])


def _count_terms(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = read_terms(batch.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            known = vocabulary[place] == hashes
            key, times = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
            bounds = pa.array(np.searchsorted(key, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first).astype(np.int64)),
                 pa.ListArray.from_arrays(bounds, pa.array((key % len(vocabulary)).astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))], names=["doc_id", "n", "terms", "times"])
    return count


def term_weights(counted: DataFrame, size: int, documents: int) -> np.ndarray:
    """Weight of every term of the vocabulary; rarer terms weigh more."""
    weights = np.zeros(size, np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    return weights


def pair_up(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Terms that can score, heaviest first, two by two; an odd one is paired with itself."""
    terms = terms[weights[terms] > 0]
    terms = terms[np.argsort(-weights[terms], kind="stable")]
    return np.sort(np.append(terms, terms[-1:] if len(terms) % 2 else []).astype(np.int64).reshape(-1, 2), axis=1)


def _build_index(weights: np.ndarray, pairs: np.ndarray, documents: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(part: pa.RecordBatch) -> tuple:
        n, lists = part.column("n").to_numpy(), part.column("terms")
        size = 50 + (50 * n * documents) // length
        row = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        term, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
        share = weights[term] * ((1_000_000_000 * times) // (1000 * times + 20 * size[row]))
        order = np.flatnonzero(share)
        order = order[np.argsort(term[order], kind="stable")]
        term, row, share = term[order], row[order], share[order]
        end = np.cumsum(np.bincount(term, minlength=len(weights)))
        start = np.append(0, end[:-1])
        met, joint, of_doc = [], [], np.zeros(len(n), np.int64)
        present = np.flatnonzero((end > start)[pairs].all(axis=1) & (pairs[:, 0] != pairs[:, 1]))
        for pair in present:
            a, b = (slice(start[t], end[t]) for t in pairs[pair])
            of_doc[row[a]] = share[a]
            both = of_doc[row[b]]
            largest = int(np.max(np.where(both > 0, both + share[b], 0)))
            of_doc[row[a]] = 0
            if largest:
                met.append(pair)
                joint.append(largest)
        held = np.flatnonzero(end > start)
        return part.column("doc_id").to_pylist(), held, (end - start)[held], row, share, met, joint

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("first", pa.bool_()), *((name, pa.list_(kind)) for name, kind in (
            ("docs", pa.int64()), ("terms", pa.int32()), ("counts", pa.int32()), ("places", pa.int32()), ("shares", pa.int64()),
            ("pairs", pa.int32()), ("joint", pa.int64())))])
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_DOCS):
                columns = block(batch.slice(i, BLOCK_DOCS))
                first = columns[0][0] % FIRST_SHARE == 0
                yield pa.RecordBatch.from_arrays([pa.array([first]), *(pa.array([c], f.type) for c, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)
    return build


class Block:
    """One index block, with the posting list of every term of the vocabulary."""

    def __init__(self, row: dict, n_terms: int, n_pairs: int) -> None:
        self.docs, self.places, self.shares = (row[c].values.to_numpy(zero_copy_only=False) for c in ("docs", "places", "shares"))
        counts = np.zeros(n_terms, np.int64)
        terms = row["terms"].values.to_numpy()
        counts[terms] = row["counts"].values.to_numpy()
        self.end = np.cumsum(counts)
        self.start = self.end - counts
        self.most = np.zeros(n_terms, np.int64)
        if len(terms):
            self.most[terms] = np.maximum.reduceat(self.shares, self.start[terms])
        self.joint = np.zeros(n_pairs, np.int64)
        self.joint[row["pairs"].values.to_numpy()] = row["joint"].values.to_numpy()

    def bounds(self, pairs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The most that each pair of terms adds to a document's score."""
        return np.maximum(self.most[pairs].max(axis=1), self.joint[numbers])

    def postings(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of all given pairs' terms, and the terms' shares of their scores."""
        terms = np.unique(pairs)
        spans = [slice(self.start[t], self.end[t]) for t in terms]
        return np.concatenate([self.places[s] for s in spans]), np.concatenate([self.shares[s] for s in spans])

    def search(self, pairs: np.ndarray, numbers: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``wanted``, and their scores."""
        bounds = self.bounds(pairs, numbers)
        order = np.argsort(-bounds)
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        needed = int(np.count_nonzero(rest[:-1] >= wanted))
        if not needed or not rest[0]:
            return self.docs[:0], self.shares[:0]
        places, shares = self.postings(pairs[order[:needed]])
        # Sums stay far below 2 ** 53, so adding them as floats is exact.
        score = np.bincount(places, shares, len(self.docs)).astype(np.int64)
        found = np.flatnonzero((score > 0) & (score + rest[needed] >= wanted))
        for i in range(needed, len(order)):
            if not len(found) or not rest[i]:
                break
            for term in np.unique(pairs[order[i]]):
                span = slice(self.start[term], self.end[term])
                score[self.places[span]] += self.shares[span]
            found = found[score[found] + rest[i + 1] >= wanted]
        found = found[score[found] >= wanted]
        return self.docs[found], score[found]


def _search(queries: list[tuple[np.ndarray, np.ndarray]], lowest: np.ndarray, n_terms: int, n_pairs: int, results: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        wanted = lowest.copy()
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block({name: batch.column(name)[i] for name in batch.schema.names}, n_terms, n_pairs)
                for q, (pairs, numbers) in enumerate(queries):
                    docs, scores = block.search(pairs, numbers, wanted[q])
                    if len(docs):
                        docs, scores = np.append(best[q][0], docs), np.append(best[q][1], scores)
                        order = np.lexsort((docs, -scores))[:results]
                        best[q] = docs[order], scores[order]
                        if len(order) == results:
                            wanted[q] = scores[order[-1]]
        items = np.repeat(np.arange(len(queries)), [len(d) for d, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(items), *(pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1))],
                                         names=["item", "doc_id", "score"])
    return search


def _best(found: DataFrame, results: int) -> DataFrame:
    return top_k_per_group(found, "item", results, [F.col("score").desc()], [F.col("doc_id").asc()], "doc_id")


def _search_round(docs: DataFrame, queries: Queries, results: int) -> DataFrame:
    size = len(queries.vocabulary)
    counted = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
                    .mapInArrow(_count_terms(queries.vocabulary), "doc_id long, n long, terms array<int>, times array<int>"), "counted_terms")
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = term_weights(counted, size, documents)
    paired = [pair_up(terms, weights) for terms in queries.terms]
    pairs, number = np.unique(np.concatenate(paired), axis=0, return_inverse=True)
    numbers = np.split(number.reshape(-1), np.cumsum([len(p) for p in paired])[:-1])
    index = stage(counted.where("size(terms) > 0").select("doc_id", "n", "terms", "times")
                  .mapInArrow(_build_index(weights, pairs, documents, max(length, 1)), _INDEX), "term_index")

    def search(blocks: DataFrame, lowest: np.ndarray) -> DataFrame:
        return _best(blocks.mapInArrow(_search(list(zip(paired, numbers, strict=True)), lowest, size, len(pairs), results), _FOUND), results)

    lowest = np.ones(len(queries.items), np.int64)
    for item, score in search(index.where("first"), lowest).where(F.col("rank") == results).select("item", "score").collect():
        lowest[item] = score
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.items)), "item long, item_id long")
    return search(index, lowest).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents (doc_id, text) of every item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, a whole number above 0. Equal scores rank by doc_id.

    Null and empty texts have no terms: such documents are never found, and such items find nothing. Repeated
    document rows count and rank each on their own; repeated items are one. Documents without doc_id take no
    part. Empty tables give an empty result; other columns are ignored.
    """
    found = [_search_round(docs, queries, results) for queries in query_rounds(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents nearest to every benchmark item by its terms."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
