"""The warehouse table's row rules: which rows it accepts, and every reason it refuses one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.schemas import MAX_LENGTHS, NOT_NULL_COLUMNS


def refusal_reasons() -> Column:
    """'null_<column>' for each missing required value, then 'long_<column>' for each text
    longer than its limit (in code points), in table order. Empty when the row is accepted."""
    fine = F.lit(True)
    for c in NOT_NULL_COLUMNS:
        fine = fine & F.col(c).isNotNull()
    for c, limit in MAX_LENGTHS:
        fine = fine & F.coalesce(F.char_length(F.col(c)) <= limit, F.lit(True))
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in NOT_NULL_COLUMNS]
    checks += [F.when(F.char_length(F.col(c)) > limit, F.lit(f"long_{c}")) for c, limit in MAX_LENGTHS]
    # Most rows are accepted; only for the others is the list put together.
    return F.when(fine, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*checks)))


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``accepted`` to rows with the warehouse columns."""
    return (df.withColumn("reasons", refusal_reasons())
            .withColumn("accepted", F.size(F.col("reasons")) == 0))


def accepted_rows(df: DataFrame) -> DataFrame:
    """Rows the warehouse table accepts, without the validation columns."""
    return validate_rows(df).filter("accepted").drop("reasons", "accepted")


def refused_rows(df: DataFrame) -> DataFrame:
    """Rows the warehouse table refuses, with their reasons."""
    return validate_rows(df).filter(~F.col("accepted")).drop("accepted")
