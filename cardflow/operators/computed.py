"""Keeping expensive derived columns from being computed twice.

Catalyst pushes a filter below the projections that define the columns it tests, by
substituting their expressions into the filter. For cheap columns that is ideal; for
parsed or regex-built columns it computes them once in the filter and again in the
projection. A generator stops the pushdown: predicates on its output stay above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns produced by a one-element explode, so filters placed
    on top are evaluated on the computed values rather than recomputing them."""
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("_row")).select("_row.*")
