"""Exchange rates: reading saved rate-service responses and building the daily rate table.

A response is usable when it is one JSON object whose ``conversion_rates.VND`` is a JSON
number. The daily table keeps, per date, the usable response fetched last (ties: the larger
rate), and gives every other date of the requested span the fixed fallback.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.jsonwire import is_one_document
from cardflow.schemas import FALLBACK_RATE, RATE_TYPE
from cardflow.session import work_dir

_CORRUPT = "_corrupt_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}


def _rates_schema(value_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("conversion_rates", T.StructType([T.StructField("VND", value_type)])),
        T.StructField(_CORRUPT, T.StringType()),
    ])


def vnd_rate(doc) -> F.Column:
    """The VND rate in a response document, rounded half away from zero to 6 places; else null.

    A double-typed parse accepts only JSON numbers (so '"25000"' is refused); the exact
    value comes from a decimal-typed parse of the same document.
    """
    as_double = F.from_json(doc, _rates_schema(T.DoubleType()), _OPTIONS)
    as_decimal = F.from_json(doc, _rates_schema(T.DecimalType(38, 18)), _OPTIONS)
    is_number = (is_one_document(doc) & as_double.getField(_CORRUPT).isNull()
                 & as_double.getField("conversion_rates").getField("VND").isNotNull())
    exact = as_decimal.getField("conversion_rates").getField("VND")
    return F.when(is_number, F.round(exact, 6).try_cast(RATE_TYPE))


def extract_rates(rate_docs: DataFrame) -> DataFrame:
    """One row per response: rate_date, fetched_at, vnd, usable."""
    return (rate_docs
            .select("rate_date", "fetched_at", vnd_rate(F.col("doc")).alias("vnd"))
            .withColumn("usable", F.col("vnd").isNotNull()))


def date_span(first_day: dt.date, last_day: dt.date) -> F.Column:
    """An array column of every date from ``first_day`` to ``last_day`` inclusive."""
    return F.sequence(F.lit(first_day), F.lit(last_day), F.expr("interval 1 day"))


def rate_table(rate_docs: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One rate per date for the span and for every other date that has a response.

    Columns: rate_date, rate decimal(14,6), source ('document' or 'fallback'). The span's
    dates and the responses are aggregated together in one grouping: the latest usable
    response of a date (ties: the larger rate) wins, and dates without one take the fallback.
    """
    spark = rate_docs.sparkSession
    responses = extract_rates(rate_docs).select(
        "rate_date", F.when(F.col("usable"), F.struct("fetched_at", "vnd")).alias("_doc"))
    span = spark.range(1).select(F.explode(date_span(first_day, last_day)).alias("rate_date"),
                                 F.lit(None).cast(responses.schema["_doc"].dataType).alias("_doc"))
    best = (span.unionByName(responses).groupBy("rate_date")
            .agg(F.max("_doc").getField("vnd").alias("_rate")))
    return best.select(
        "rate_date",
        F.coalesce(F.col("_rate"), F.lit(FALLBACK_RATE).cast(RATE_TYPE)).alias("rate"),
        F.when(F.col("_rate").isNotNull(), F.lit("document")).otherwise(F.lit("fallback")).alias("source"))


def stored(rates: DataFrame) -> DataFrame:
    """A daily rate table written once and read back, so that the triggers of a stream don't each work it out anew."""
    spark, path = rates.sparkSession, work_dir(rates.sparkSession, "daily_rates")
    rates.coalesce(1).write.parquet(path)
    return spark.read.schema(rates.schema).parquet(path)


def rate_coverage(rate_docs: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per date of the span: documents, usable ones, distinct usable rates and the rate source."""
    spark = rate_docs.sparkSession
    rates = extract_rates(rate_docs)
    per_day = rates.groupBy("rate_date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_distinct(F.col("vnd")).alias("distinct_rates"))
    span = spark.range(1).select(F.explode(date_span(first_day, last_day)).alias("rate_date"))
    return (span.join(per_day, "rate_date", "left")
            .select(
                "rate_date",
                F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"),
                F.coalesce("distinct_rates", F.lit(0)).cast("bigint").alias("distinct_rates"),
                F.when(F.coalesce("usable", F.lit(0)) > 0, F.lit("document"))
                .otherwise(F.lit("fallback")).alias("rate_source")))
