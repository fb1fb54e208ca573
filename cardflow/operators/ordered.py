"""Order-dependent operators that stay distributed on long, skewed sequences.

A topic partition can hold billions of messages, and one user or one day can hold a third
of all rows, so no operator here puts a whole partition, user or day into one window task.
Each splits its ordered key range into fixed-size blocks, computes a small per-block summary,
combines the summaries with a window over the (small) block table, and finishes inside each
block with a window whose partition is at most one block. The rows are shuffled once, by
block; the join to the block summaries uses that same partitioning, so it adds no shuffle of
the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Consecutive offsets per block: bounds the rows one window task sorts.
DEFAULT_BLOCK = 1 << 18


def _blocked(df: DataFrame, group: str, order: str, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col(order) / F.lit(block)).cast("bigint"))


def late_rows(df: DataFrame, group: str, order: str, ts: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows whose ``ts`` is earlier than the latest ``ts`` of a lower ``order`` in their ``group``.

    Adds ``prior_max`` (that latest earlier timestamp) and keeps only the late rows.
    """
    rows = _blocked(df, group, order, block)
    per_block = rows.groupBy(group, "_block").agg(F.max(ts).alias("_block_max"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(group, "_block", F.max("_block_max").over(before).alias("_carry"))
    within = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = (rows.join(carried, [group, "_block"], "left")
               .withColumn("_inner", F.max(ts).over(within)))
    prior = F.greatest(F.col("_carry"), F.col("_inner"))
    return (scanned.withColumn("prior_max", prior)
            .filter(F.col("prior_max") > F.col(ts))
            .drop("_block", "_carry", "_inner"))


def missing_runs(df: DataFrame, group: str, order: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of absent integers between each group's smallest and largest ``order``.

    Columns: group, gap_start, gap_end. Values below the smallest present one are not gaps.
    """
    rows = _blocked(df.select(group, order), group, order, block)
    # Gaps inside a block: between consecutive present values.
    within = Window.partitionBy(group, "_block").orderBy(order)
    inner = (rows.withColumn("_prev", F.lag(order).over(within))
             .filter(F.col(order) > F.col("_prev") + 1)
             .select(group, (F.col("_prev") + 1).alias("gap_start"), (F.col(order) - 1).alias("gap_end")))
    # Gaps across blocks: from the last value of one non-empty block to the first of the next.
    bounds = rows.groupBy(group, "_block").agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    across = Window.partitionBy(group).orderBy("_block")
    outer = (bounds.withColumn("_prev_hi", F.lag("_hi").over(across))
             .filter(F.col("_lo") > F.col("_prev_hi") + 1)
             .select(group, (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end")))
    return inner.unionByName(outer)


def dense_numbering(df: DataFrame, order_cols: list[str], start: int = 1,
                    block: int = DEFAULT_BLOCK, name: str = "row_number") -> DataFrame:
    """Number rows densely from ``start`` in ``order_cols`` order, without a global sort task.

    The first order column groups rows (for example a topic partition) and the last one is
    an integer position inside it. Rows are counted per (group, position block); a running sum
    over that small table gives each block's first number, and each block numbers its own rows.
    The numbers depend only on the data, never on partitioning or task count.
    """
    *groups, position = order_cols
    rows = df.withColumn("_block", F.floor(F.col(position) / F.lit(block)).cast("bigint"))
    keys = [*groups, "_block"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, (F.coalesce(F.sum("_n").over(running), F.lit(0))
                                  + F.lit(start)).alias("_base"))
    within = Window.partitionBy(*keys).orderBy(position)
    numbered = rows.join(bases, keys, "inner")
    return (numbered
            .withColumn(name, (F.col("_base") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_block", "_base"))


def top_k_per_group(df: DataFrame, group: str, k: int, order: list, tie_breakers: list,
                    spread: str, buckets: int = 64) -> DataFrame:
    """The ``k`` best rows per ``group`` by ``order`` then ``tie_breakers``, ranked 1..k.

    Rows are first cut to the best ``k`` within (group, hash bucket of ``spread``), so no
    single task ranks a whole group, then the survivors (at most k per bucket) are ranked.
    """
    ranking = order + tie_breakers
    bucket = (F.abs(F.xxhash64(F.col(spread))) % F.lit(buckets)).cast("int")
    first = Window.partitionBy(group, "_bucket").orderBy(*ranking)
    survivors = (df.withColumn("_bucket", bucket)
                 .withColumn("_r", F.row_number().over(first))
                 .filter(F.col("_r") <= k)
                 .drop("_r", "_bucket"))
    final = Window.partitionBy(group).orderBy(*ranking)
    return (survivors.withColumn("rank", F.row_number().over(final).cast("int"))
            .filter(F.col("rank") <= k))
