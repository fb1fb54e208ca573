"""Sets of message offsets as runs: src_partition, first_offset and last_offset, both included.

A topic partition's offsets are split into blocks, and runs are cut at the blocks' bounds, so no task sorts
a whole partition. Across blocks only runs that touch a bound can go together, at most two a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators.ordered import DEFAULT_BLOCK

RUNS_SCHEMA = T.StructType([T.StructField("src_partition", T.IntegerType()), T.StructField("first_offset", T.LongType()),
                            T.StructField("last_offset", T.LongType())])
_RUN = RUNS_SCHEMA.names


def _block_of(offset: str, block: int) -> F.Column:
    return F.floor(F.col(offset) / F.lit(block)).cast("long")


def _joined(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of each ``keys`` group that overlap or touch, as one."""
    order = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    reach = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = runs.withColumn("begins", F.coalesce(F.col("first_offset") > reach + 1, F.lit(True)).cast("int"))
    numbered = begins.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("run")


def _in_blocks(runs: DataFrame, block: int) -> DataFrame:
    """The runs, cut at the bounds of blocks."""
    pieces = runs.select(*_RUN, F.explode(F.sequence(_block_of("first_offset", block), _block_of("last_offset", block))).alias("block"))
    start = F.col("block") * block
    return pieces.select("src_partition", "block", F.greatest("first_offset", start).alias("first_offset"),
                         F.least("last_offset", start + block - 1).alias("last_offset"))


def merge_runs(runs: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The same offsets in as few runs as can be: none overlap or touch."""
    pieces = _joined(_in_blocks(runs, block), ["src_partition", "block"])
    at_bound = (F.col("first_offset") % block == 0) | ((F.col("last_offset") + 1) % block == 0)
    inner = pieces.filter(~at_bound).select(*_RUN)
    return inner.unionByName(_joined(pieces.filter(at_bound).select(*_RUN), ["src_partition"]).select(*_RUN))


def runs_of(rows: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The offsets of ``rows`` (src_partition, src_offset) as runs; repeated ones count once."""
    single = rows.select("src_partition", F.col("src_offset").alias("first_offset"), F.col("src_offset").alias("last_offset"))
    return merge_runs(single, block)


def outside_runs(rows: DataFrame, runs: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Those of ``rows`` whose (src_partition, src_offset) lies in no run, found in one sorted pass."""
    marks = (_in_blocks(runs, block).withColumnRenamed("first_offset", "src_offset").withColumnRenamed("last_offset", "_covered")
             .withColumn("_row", F.lit(False)))
    both = rows.withColumn("block", _block_of("src_offset", block)).withColumn("_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    # A run sorts before the rows at its first offset.
    so_far = Window.partitionBy("src_partition", "block").orderBy("src_offset", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = both.withColumn("_reach", F.max("_covered").over(so_far))
    return reached.filter("_row AND (_reach IS NULL OR _reach < src_offset)").select(*rows.columns)
