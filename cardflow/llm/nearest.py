"""Exact nearest neighbours by Euclidean distance, as a join of matrix tiles.

Queries and candidates are laid out as tiles of rows. For each tile pair, products of 8-bit
integer vectors give every distance with a bound on its rounding error; only pairs that could
still be among a query's nearest are computed again from the original vectors in double
precision. Heaps merge a query's finds over the tile pairs of a task, a ranked selection the rest.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow.llm.tables import stage
from cardflow.sources.tables import read_table

NEIGHBOURS = 10
TILE_ROWS = 4096
# Queries compared with a tile at a time, which bounds the distances held in memory.
QUERY_ROWS = 512
QUERY_EVERY = 100


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one width as tiles: ids and a matrix of doubles, at most TILE_ROWS rows each."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def tile(width: int) -> pa.RecordBatch:
        ids, vectors = (np.concatenate(x) for x in zip(*held.pop(width), strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array([width]), pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])], names=["width", "ids", "vectors"])

    for batch in batches:
        widths = batch.column("vector").value_lengths().to_numpy()
        for width in np.unique(widths).tolist():
            part = batch.filter(pa.array(widths == width))
            ids, vectors = part.column("vec_id").to_numpy(), part.column("vector").flatten().to_numpy().reshape(-1, width)
            for at in range(0, len(ids), TILE_ROWS):
                held.setdefault(width, []).append((ids[at:at + TILE_ROWS], vectors[at:at + TILE_ROWS]))
                if sum(len(i) for i, _ in held[width]) >= TILE_ROWS:
                    yield tile(width)
    for width in list(held):
        yield tile(width)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (held as floats for fast products), each row's step, and its rounding error."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / step)
    return whole, step[:, 0], np.linalg.norm(vectors - whole * step, axis=1)


def _bounds(most: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """A distance for each query within which at least ``count`` different ids lie, if there are so many."""
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
    if len(first) < count:
        return np.full(len(most), np.inf)
    if len(first) < len(ids):
        most = np.minimum.reduceat(most[:, order], first, axis=1)
    return np.partition(most, count - 1, axis=1)[:, count - 1]


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    count: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """Each query's ``count`` nearest different rows of the tile as (distance, id), its own id left out."""
    # Powers of two leave the digits unchanged and keep the squares within range.
    scale = 2.0 ** -np.frexp(max(np.abs(queries).max(), np.abs(vectors).max()))[1]
    (a, a_step, a_error), (b, b_step, b_error) = quantise(queries * scale), quantise(vectors * scale)
    small = a.shape[1] <= 1024  # then sums of products stay exact in single precision
    product = (a.astype(np.float32) @ b.astype(np.float32).T).astype(float) if small else a @ b.T
    squares = ((a ** 2).sum(axis=1) * a_step ** 2)[:, None] + (b ** 2).sum(axis=1) * b_step ** 2
    near = np.sqrt(np.maximum(squares - 2 * product * a_step[:, None] * b_step, 0))
    slack = a_error[:, None] + b_error + 1e-7 * (1 + near)
    most = near + slack
    most[query_ids[:, None] == ids] = np.inf
    bound = _bounds(most, ids, count)
    for i, query_id in enumerate(query_ids.tolist()):
        left = np.flatnonzero((near[i] - slack[i] <= bound[i]) & (ids != query_id))
        best: list[tuple[float, int]] = []
        for at in range(0, len(left), TILE_ROWS):
            some = left[at:at + TILE_ROWS]
            distance = np.sqrt(((vectors[some] - queries[i]) ** 2).sum(axis=1))
            order = np.lexsort((ids[some], distance))
            distance, near_ids = distance[order], ids[some][order]
            new = np.append(True, (distance[1:] != distance[:-1]) | (near_ids[1:] != near_ids[:-1]))[:len(order)]
            best = heapq.nsmallest(count, {*best, *zip(distance[new][:count].tolist(), near_ids[new][:count].tolist(), strict=True)})
        yield query_id, best


def _search(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(found: dict[int, list[tuple[float, int]]]) -> pa.RecordBatch:
        flat = [(q, v, d) for q, best in found.items() for d, v in best]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in flat], pa.int64()), pa.array([r[1] for r in flat], pa.int64()), pa.array([r[2] for r in flat], pa.float64())],
            names=["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for pair in batch.to_pylist():
                shape = (-1, pair["width"])
                tile = (np.frombuffer(pair["query_ids"], np.int64), np.frombuffer(pair["queries"]).reshape(shape),
                        np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["vectors"]).reshape(shape))
                for at in range(0, len(tile[0]), QUERY_ROWS):
                    some = slice(at, at + QUERY_ROWS)
                    for query_id, best in nearest_in_tile(tile[0][some], tile[1][some], *tile[2:], count):
                        found[query_id] = heapq.nsmallest(count, {*found.get(query_id, []), *best})
            if len(found) > 8 * TILE_ROWS:
                yield rows(found)
                found = {}
        yield rows(found)
    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds only finite numbers, as doubles."""
    limit = F.lit(float("inf"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null")
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` to each row of ``queries`` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id, score (Euclidean distance); ties go to the smaller
    vec_id. A row is no neighbour of its own vec_id. Null, zero and non-finite vectors take no part,
    and vectors are compared only with those of the same length. Repeated rows count once.
    """
    tile = "width long, ids binary, vectors binary"
    candidates = stage(usable_vectors(vectors).mapInArrow(_tiles, tile), "candidate_tiles")
    # Few rows of each input split are queries, so they are brought together first.
    asked = usable_vectors(queries)
    asked = stage(asked.repartition(F.expr(f"vec_id div {TILE_ROWS * QUERY_EVERY}")).mapInArrow(_tiles, tile), "query_tiles")
    # Spark pairs the tiles inside the join's tasks. An equation of both widths would be a key, and nearly all
    # tiles have the same one, so the condition is written as a difference.
    pairs = candidates.repartition("ids").join(asked.toDF("query_width", "query_ids", "queries"), F.expr("width - query_width = 0"))
    found = pairs.drop("query_width").mapInArrow(_search(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every hundredth embedding, searched over the whole table."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
