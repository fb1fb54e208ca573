"""Near-duplicate documents: MinHash bands propose, full shingle sets decide, stars connect.

Two documents are linked when 100 * |A & B| >= 75 * |A | B| for their sets of distinct five-word
shingles (A-Z lower-cased). Components of linked documents keep their smallest doc_id.

Documents with equal sets are merged into one class first. Classes that share a bucket (an equal
band of minima) are then connected in two steps. Hub passes compare every class with a single
member of its buckets, which connects groups of close copies with one comparison each. Buckets
that still hold several components are compared exactly, in tiles of bounded size whose tasks
return only the links that connect something, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import words
from cardflow.llm.components import connected_components
from cardflow.llm.tables import slices, stage, text_bytes
from cardflow.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
# A pair at the similarity bound agrees in 96 of 128 minima on average, with a deviation of 4.9.
MIN_EQUAL_MINIMA = 64
HUB_PASSES = 2
# Most shingles and texts of one tile, on average; a task compares two tiles, every text with every other.
TILE_SHINGLES = 200_000
TILE_TEXTS = 1000

_SEEDS = words.mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
FACTORS, SHIFTS = _SEEDS[:HASHES] | np.uint64(1), _SEEDS[HASHES:]

SIGNATURE_SCHEMA = ("doc_id long, n_shingles long, set_low long, set_high long, "
                    "minima binary, bands array<long>")


def minima(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Upper halves of the HASHES universal-hash minima of each non-empty set."""
    out = np.empty((len(bounds) - 1, HASHES), np.uint32)
    for k in range(HASHES):
        hashed = shingles * FACTORS[k] + SHIFTS[k]
        out[:, k] = np.minimum.reduceat(hashed, bounds[:-1]) >> np.uint64(32)
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words.find_words(*text_bytes(batch.column("text")))
        shingles, bounds = words.shingle_sets(found, SHINGLE_WORDS)
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        low, high = np.zeros((2, len(sizes)), np.uint64)
        marks, bands = [None] * len(sizes), [None] * len(sizes)
        if len(some):
            starts = bounds[:-1][some]
            low[some] = np.add.reduceat(words.mix(shingles), starts)
            high[some] = np.bitwise_xor.reduceat(words.mix(shingles + np.uint64(7)), starts)
            least = minima(shingles, np.append(starts, bounds[-1]))
            keys = np.zeros((len(some), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                keys = words.mix(keys ^ least[:, k::BAND_ROWS].astype(np.uint64)) + np.arange(BANDS, dtype=np.uint64)
            for i, row in enumerate(some):
                marks[row], bands[row] = least[i].astype(np.uint8).tobytes(), keys[i].view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(low.view(np.int64)),
            pa.array(high.view(np.int64)), pa.array(marks, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_low", "set_high", "minima", "bands"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's full shingle set as sorted 64-bit hashes."""
    for batch in slices(batches):
        shingles, bounds = words.shingle_sets(words.find_words(*text_bytes(batch.column("text"))), SHINGLE_WORDS)
        sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _linked(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * common >= MIN_PERCENT * (a + b - common)


def _confirm_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are links: signatures rule most others out, full sets decide."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for i, row in enumerate(zip(*(batch.column(c) for c in ("minima_a", "minima_b", "shingles_a", "shingles_b")), strict=True)):
            first, second = (np.frombuffer(x.as_buffer(), np.uint8) for x in row[:2])
            if (first == second).sum() >= MIN_EQUAL_MINIMA:
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in row[2:])
                keep[i] = _linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections among ``sets``, by products of bounded membership blocks."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = min(2048, int(column[-1]) + 1) if len(column) else 1
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        out += block @ block.T
    return out.astype(np.int64)


def _tile_links(tile: pa.Table) -> pa.Table:
    """Links that connect different components among the classes of one tile pair."""
    ids, component = (tile.column(c).to_numpy() for c in ("doc_id", "component"))
    ids, first = np.unique(ids, return_index=True)
    component = component[first]
    column = tile.column("shingles").combine_chunks()
    sets = [np.frombuffer(column[int(i)].as_buffer(), np.uint64) for i in first]
    sizes = np.array([len(s) for s in sets])
    links = _linked(common_counts(sets), sizes[:, None], sizes[None, :])
    parent = {c: c for c in component.tolist()}

    def top(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    found = []
    for i, j in zip(*np.nonzero(np.triu(links & (component[:, None] != component[None, :]))), strict=True):
        x, y = top(int(component[i])), top(int(component[j]))
        if x != y:
            parent[max(x, y)] = min(x, y)
            found.append((int(ids[j]), int(ids[i])))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _compare_tiles(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare all classes of every bucket exactly, two tiles at a time."""
    tiles = buckets.groupBy("key").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / TILE_SHINGLES, F.count("*") / TILE_TEXTS)).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("doc_id"), "tiles").cast("int")
    dealt = (buckets.join(tiles, "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("key", "doc_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return dealt.join(sets, "doc_id").groupBy("key", "low", "high").applyInArrow(_tile_links, "a long, b long").distinct()


def _still_open(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """The buckets that hold classes of several components, each row with its component."""
    labelled = (buckets.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("key"))
    return labelled.join(mixed, "key")


def _hub_pairs(buckets: DataFrame, turn: int) -> DataFrame:
    """At most one pair per class: itself and an unconnected hub of one of its buckets."""
    order = F.col("doc_id") if turn == 0 else F.xxhash64("doc_id", F.lit(turn))
    hubs = buckets.groupBy("key").agg(
        F.min(F.struct(order.alias("o"), F.col("doc_id").alias("hub"), F.col("component").alias("hub_component"),
                       F.col("n_shingles").alias("hub_size"))).alias("h")).select("key", "h.*")
    met = buckets.join(hubs, "key").where(
        (F.col("component") != F.col("hub_component")) & _sizes_allow("n_shingles", "hub_size"))
    return (met.groupBy("doc_id").agg(F.min(F.struct("o", "hub")).alias("h"))
            .select(F.greatest("doc_id", "h.hub").alias("a"), F.least("doc_id", "h.hub").alias("b")).distinct())


def _sizes_allow(a: str, b: str) -> Column:
    """Sets whose sizes differ too much cannot meet the bound."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * MIN_PERCENT


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether the document is that smallest one). Null and wordless texts have
    no shingles and stay alone. Repeated rows of a doc_id each return a row of the same group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = stage(docs.mapInArrow(_signatures, SIGNATURE_SCHEMA), "signatures")
    fingerprint = ["set_low", "set_high", "n_shingles"]
    filled = signatures.where("n_shingles > 0")
    # The class of equal sets is named after its smallest doc_id.
    members = stage(filled.select("doc_id", *fingerprint).join(
        filled.groupBy(*fingerprint).agg(F.min("doc_id").alias("class_id")), fingerprint)
        .groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "classes")
    heads = members.where("doc_id = class_id").select("doc_id")
    classes = stage(filled.join(heads, "doc_id").dropDuplicates(["doc_id"]), "class_signatures")
    rows = classes.select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = stage(rows.join(shared, "key").withColumn("component", F.col("doc_id")), "buckets")
    labels = _class_components(buckets, classes, docs)
    grouped = (members.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left")
               .select("doc_id", F.coalesce("component", "class_id").alias("component_id")))
    return (signatures.select("doc_id", "n_shingles").join(grouped, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _class_components(buckets: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Components (node, component) of the classes that share buckets."""
    sets = stage(docs.join(buckets.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
                 .mapInArrow(_shingles, "doc_id long, shingles binary"), "shingle_sets")
    full = sets.join(classes.select("doc_id", "minima"), "doc_id").select("doc_id", "minima", "shingles")
    links, labels = None, None
    for turn in range(HUB_PASSES + 1):
        if turn < HUB_PASSES:
            found = (_hub_pairs(buckets, turn).join(full.toDF("a", "minima_a", "shingles_a"), "a")
                     .join(full.toDF("b", "minima_b", "shingles_b"), "b").mapInArrow(_confirm_pairs, "a long, b long"))
        else:
            found = _compare_tiles(buckets, sets)
        found = stage(found, "links")
        links = found if links is None else links.union(found)
        labels = connected_components(links)
        if turn < HUB_PASSES:
            buckets = stage(_still_open(buckets.drop("component"), labels), "open_buckets")
    return labels


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
