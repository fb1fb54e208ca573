"""The source transaction file that is replayed into the topic.

The file arrives as text cells: one row per data line with its 1-based ``row_no`` and the 15
cells under their column names (null for an empty cell). ``scan`` types the cells with the
explicit source schema and names every cell that did not fit its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.jsonwire import encode_wire
from cardflow.functions.text import strict_double, strict_int
from cardflow.schemas import FIELD_NAMES, WIRE_FIELDS, WIRE_KEYS
from cardflow.sources.csv_records import read_cells


def import_file(spark: SparkSession, path: str) -> DataFrame:
    """The source CSV file at ``path``: row_no (its data lines from 1 without gaps) and the cells as text.

    A line break inside quotes starts no new line; an empty cell, quoted or not, is null. Nothing else
    about a cell changes, and the result doesn't depend on how Spark divides the file.
    """
    lines = read_cells(spark, path, WIRE_KEYS, FIELD_NAMES)
    return lines.select("row_no", *[F.nullif(F.col(n), F.lit("")).alias(n) for n in FIELD_NAMES])


def _typed(name: str, kind: T.DataType) -> Column:
    cell = F.col(name)
    if isinstance(kind, T.IntegerType):
        return strict_int(cell)
    if isinstance(kind, T.DoubleType):
        return strict_double(cell)
    return cell


def scan(cells: DataFrame) -> DataFrame:
    """row_no, the 15 typed fields, and bad_fields (wire keys of non-null cells that became null)."""
    typed = [_typed(n, t).alias(n) for _, n, t in WIRE_FIELDS]
    flags = [F.when(F.col(n).isNotNull() & _typed(n, t).isNull(), F.lit(w))
             for w, n, t in WIRE_FIELDS if not isinstance(t, T.StringType)]
    return cells.select("row_no", *typed, F.array_compact(F.array(*flags)).alias("bad_fields"))


def encode(typed: DataFrame) -> DataFrame:
    """row_no and the JSON message text of each typed row."""
    return typed.select("row_no", encode_wire({n: F.col(n) for n in FIELD_NAMES}).alias("value"))


def column_profile(cells: DataFrame) -> DataFrame:
    """Per wire column: cells, nulls, cells that do not fit their type, distinct cell texts."""
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(w).alias("column_name"),
                 F.col(n).alias("cell"), (F.col(n).isNotNull() & _typed(n, t).isNull()).alias("bad"))
        for i, (w, n, t) in enumerate(WIRE_FIELDS)])
    long = cells.select(F.explode(entries).alias("e")).select("e.*")
    return (long.groupBy("position", "column_name")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count_if(F.col("cell").isNull()).alias("nulls"),
                 F.count_if(F.col("bad")).alias("bad"),
                 F.count_distinct("cell").alias("distinct_values"))
            .select("column_name", F.col("position").cast("int"),
                    *[F.col(c).cast("bigint") for c in ("cells", "nulls", "bad", "distinct_values")]))


def bookmark(marks: DataFrame) -> int:
    """The current replay bookmark: last_row of the latest saved mark (ties: the larger row); 0 if none."""
    value = marks.agg(F.max(F.struct("saved_at", "last_row")).getField("last_row")).first()[0]
    return int(value or 0)
