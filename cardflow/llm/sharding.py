"""Deal documents into shards of nearly equal bytes, copies of a text always in one shard.

Texts are put in order of a hash, and the order is cut into contiguous shards. The cuts are those of
the smallest shard capacity for which filling one shard after another needs no more shards than
asked for; a binary search finds it. A group of equal texts is never cut.

The search needs sizes only near the cuts. Spark therefore first adds up sizes per hash range, and
then only the ranges in which a cut can still lie are divided further, until every such range is one
text. What reaches the driver is bounded by the number of shards, not by the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.tables import stage
from cardflow.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8
# A hash range is divided into 2 ** STEP_BITS parts at a time; the first step makes more of them.
FIRST_BITS = 12
STEP_BITS = 8
# Rows that one task numbers at most, about.
NUMBERED_ROWS = 10_000


class Range(NamedTuple):
    """Texts whose hash starts with the same bits: the smallest such hash, their number and bytes."""

    start: int
    texts: int
    size: int


def smallest(feasible: Callable[[int], bool], low: int, high: int) -> int:
    """The smallest capacity from ``low`` to ``high`` that is feasible; ``high`` is."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


class Order:
    """Hash ranges in order, and where shards of a given capacity end in them, in bytes from the start."""

    def __init__(self, ranges: list[Range], shards: int) -> None:
        self.ranges, self.shards = ranges, shards
        self.ends = [0, *accumulate(r.size for r in ranges)]

    def fill(self, capacity: int, divide: bool) -> list[int]:
        """End of each shard. A range that holds several texts is kept whole, or cut anywhere with ``divide``."""
        at, out = 0, []
        for _ in range(self.shards):
            i = bisect_right(self.ends, at + capacity) - 1
            can_divide = divide and i < len(self.ranges) and self.ranges[i].texts > 1
            at = at + capacity if can_divide else self.ends[i]
            out.append(at)
        return out

    def capacity(self, divide: bool) -> int:
        """The smallest capacity with which the shards hold everything."""
        total = self.ends[-1]
        return smallest(lambda c: self.fill(c, divide)[-1] >= total, -(-total // self.shards), total)

    def undecided(self) -> list[Range]:
        """Ranges of several texts in which a shard may end."""
        # The true capacity lies between that of ranges cut anywhere and that of ranges kept whole.
        first = self.fill(self.capacity(divide=True), divide=False)
        last = self.fill(self.capacity(divide=False), divide=True)
        found = set()
        for low, high in zip(first, last, strict=True):
            i = bisect_right(self.ends, low) - 1
            while i < len(self.ranges) and self.ends[i] < high:
                found.add(i)
                i += 1
        return [self.ranges[i] for i in sorted(found) if self.ranges[i].texts > 1]

    def cuts(self) -> list[int]:
        """Hash at which each shard after the first begins; shards that stay empty have none."""
        ends = self.fill(self.capacity(divide=False), divide=False)
        starts = [bisect_right(self.ends, end) - 1 for end in ends]
        return [self.ranges[i].start for i in starts if i < len(self.ranges)]


def _ranges(texts: DataFrame, bits: int) -> list[Range]:
    found = (texts.groupBy(F.shiftright("key", 64 - bits).alias("prefix"))
             .agg(F.count("*").alias("texts"), F.sum("size").alias("size")).collect())
    return [Range(r.prefix << (64 - bits), r.texts, r.size) for r in found]


def shard_cuts(texts: DataFrame, shards: int) -> list[int]:
    """Where to cut texts (key: long, unique; size: long) ordered by key, so that the largest shard is smallest."""
    bits = FIRST_BITS
    order = Order(sorted(_ranges(texts, bits)), shards)
    while open_ranges := order.undecided():
        near = texts.where(F.shiftright("key", 64 - bits).isin([r.start >> (64 - bits) for r in open_ranges]))
        bits = min(64, bits + STEP_BITS)
        order = Order(sorted({*order.ranges} - {*open_ranges} | {*_ranges(near, bits)}), shards)
    return order.cuts()


def _slots(rows: DataFrame, n_rows: int) -> DataFrame:
    """Number the rows of each shard from 0. Rows are dealt into blocks, so no task sorts a whole shard."""
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "key"), F.lit(n_rows // NUMBERED_ROWS + 1)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
             .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "key", "text_crc32")
    return (rows.join(first, ["shard", "block"])
            .withColumn("slot", F.col("first") + F.row_number().over(within) - 1))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row of ``docs`` a shard and a slot in it.

    Returns doc_id, size (bytes of the text and 8 for the row), text_crc32, law ('bytes'), shard (from 0),
    slot (from 0 without gaps) and grown_shard (always null: with one more shard, rows move freely).

    Null texts count as empty and share one shard with empty ones. Repeated rows each get a slot of
    their own. A text with very many copies can fill a shard beyond the others' size. An empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                             (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "sized_texts")
    texts = stage(rows.groupBy("key").agg(F.sum("size").alias("size")), "distinct_texts")
    shard = F.lit(0)
    for cut in shard_cuts(texts, shards):
        shard = shard + (F.col("key") >= F.lit(cut).cast("long")).cast("int")
    return _slots(rows.withColumn("shard", shard), rows.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
