"""Tables laid out for lookups by any of several columns, with a small table of each file's bounds.

Rows are ordered along a Z-curve over the chosen columns, so every file covers a small range of
each of them. A lookup first asks the bounds which files can hold matching rows and opens only those.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each column is cut into 2 ** CURVE_BITS ranges of about equal row counts.
CURVE_BITS = 5


def _curve(df: DataFrame, columns: list[str]) -> Column:
    """Position of a row on the Z-curve: the bits of its range numbers, one column after another."""
    values = [F.unix_date(c) if df.schema[c].dataType.typeName() == "date" else F.col(c) for c in columns]
    ordinals = df.select(*[v.cast("double").alias(f"v{i}") for i, v in enumerate(values)])
    shares = [i / 2 ** CURVE_BITS for i in range(1, 2 ** CURVE_BITS)]
    position = F.lit(0).cast("bigint")
    for i, cuts in enumerate(ordinals.approxQuantile(ordinals.columns, shares, 0.005)):
        number = reduce(add, [F.coalesce((values[i] > cut).cast("int"), F.lit(0)) for cut in cuts], F.lit(0))
        for bit in range(CURVE_BITS):
            position += F.shiftleft(F.shiftright(number, bit).bitwiseAND(1).cast("bigint"), bit * len(columns) + i)
    return position


def write_clustered(df: DataFrame, path: str, columns: list[str], files: int, bounded: list[str] | None = None) -> None:
    """Write ``df`` to the new folder ``path`` in about ``files`` files for lookups by ``columns`` (numbers or dates).

    Bounds are kept for ``columns`` and for those in ``bounded``, which may have any type that sorts.
    ``df`` is read three times: for the ranges, for Spark's range partitioning and for the rows.
    """
    (df.repartitionByRange(files, _curve(df, columns), *columns).sortWithinPartitions(*columns)
     .write.parquet(f"{path}/rows"))
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    (rows.groupBy(F.col("_metadata.file_name").alias("file"))
     .agg(*[f(c).alias(f"{name}_{c}") for c in [*columns, *(bounded or [])] for name, f in (("min", F.min), ("max", F.max))])
     .coalesce(1).write.parquet(f"{path}/bounds"))


def matching_files(spark: SparkSession, path: str, **ranges: tuple[Any, Any]) -> list[str]:
    """Files that can hold rows whose columns lie in the given ranges, both ends included."""
    bounds = spark.read.parquet(f"{path}/bounds")
    for column, (low, high) in ranges.items():
        bounds = bounds.where((F.col(f"max_{column}") >= F.lit(low)) & (F.col(f"min_{column}") <= F.lit(high)))
    return [f"{path}/rows/{row.file}" for row in bounds.select("file").collect()]


def look_up(spark: SparkSession, path: str, **ranges: tuple[Any, Any]) -> DataFrame:
    """Rows whose columns lie in the given ranges, both ends included; nulls never match."""
    files, schema = matching_files(spark, path, **ranges), spark.read.parquet(f"{path}/rows").schema
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    for column, (low, high) in ranges.items():
        rows = rows.where(F.col(column).between(F.lit(low), F.lit(high)))
    return rows
