"""Repeatable warehouse loads.

The table has no natural key, so each row carries the message it came from
(src_partition, src_offset). A load appends only candidates whose message is not in the
table yet (an anti join on those two columns), numbers them densely after the table's
largest identity, and appends them; a rerun or a retry after a partial write therefore
fills only the gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.ordered import dense_numbering

LINEAGE = ["src_partition", "src_offset"]


def exclude_loaded(candidates: DataFrame, table: DataFrame, narrow: bool = False) -> DataFrame:
    """Candidates whose source message is not yet in ``table``.

    With ``narrow``, the table's keys are first cut to the candidates' offset range in each
    topic partition (a table with one row per partition), so a small load against
    a large table shuffles only the keys that could match. It reads the candidates twice,
    so it suits candidates that are already materialised, such as a micro-batch.
    """
    keys = table.select(*LINEAGE)
    if narrow:
        ranges = candidates.groupBy("src_partition").agg(F.min("src_offset").alias("_lo"),
                                                         F.max("src_offset").alias("_hi"))
        keys = (keys.join(ranges, "src_partition")
                .filter(F.col("src_offset").between(F.col("_lo"), F.col("_hi")))
                .select(*LINEAGE))
    return candidates.join(keys, LINEAGE, "left_anti")


def on_days_of(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """The part of ``table`` that can hold messages of ``candidates``, by ingest_date.

    A message keeps its own timestamp, so a loaded copy lies on the same day, or on the next to it if
    another time zone was set then. The candidates are read once for their days and should be materialised.
    """
    days = [r[0] for r in candidates.select("ingest_date").distinct().collect()]
    near = sorted({day + dt.timedelta(days=n) for day in days for n in (-1, 0, 1)})
    return table.filter(F.col("ingest_date").isin(near))


def after_marks(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Messages after the highest offset already loaded from their partition."""
    marks = table.groupBy("src_partition").agg(F.max("src_offset").alias("_mark"))
    keyed = messages.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    return (keyed.join(marks, "src_partition", "left")
            .filter(F.col("src_offset") > F.coalesce(F.col("_mark"), F.lit(-1)))
            .select(*LINEAGE))


def max_identity(table: DataFrame) -> int:
    """The table's largest transaction_id, 0 when empty (one aggregate value to the driver)."""
    value = table.agg(F.max("transaction_id")).first()[0]
    return int(value or 0)


def with_identity(new_rows: DataFrame, after: int, order: list[str] | None = None) -> DataFrame:
    """Number ``new_rows`` after + 1, after + 2, ... in (src_partition, src_offset) order."""
    return dense_numbering(new_rows, order or LINEAGE, start=after + 1, name="transaction_id")


def duplicate_lineage(table: DataFrame) -> DataFrame:
    """Source messages inserted more than once: copies, their ids ascending, and the id to keep."""
    return (table.groupBy(*LINEAGE)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_list("transaction_id")).alias("transaction_ids"),
                 F.min("transaction_id").alias("keep_id"))
            .filter(F.col("copies") >= 2))


def first_inserts(table: DataFrame) -> DataFrame:
    """The table with only the smallest transaction_id of each source message kept."""
    others = [c for c in table.columns if c not in ("transaction_id", *LINEAGE)]
    kept = (table.groupBy(*LINEAGE)
            .agg(F.min(F.struct("transaction_id", *others)).alias("_row")))
    return kept.select("_row.transaction_id", *[F.col(f"_row.{c}").alias(c) for c in others], *LINEAGE)
