"""Running statistics kept up to date by streams: user spend, audit counts, hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators import cleanup, reports, validate
from cardflow.plans.inputs import outcomes_of
from cardflow.sources.rates import stored


def daily_user_spend(messages: DataFrame, rates: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per (txn_date, user_id): count and exact sums of accepted transactions, as a stream."""
    accepted = validate.accepted_rows(cleanup.clean_transactions(messages, stored(rates), zone))
    return reports.daily_user_spend(accepted)


def audit(messages: DataFrame, rates: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per ingest_date: the audit counts, as a stream."""
    return reports.audit_counts(outcomes_of(messages, stored(rates), zone))


def hourly_volume(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per clock hour (UTC) of message time: messages and malformed messages, as a stream."""
    parsed = cleanup.parsed_messages(messages, zone)
    return (parsed.groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("malformed")).alias("malformed"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("messages").cast("bigint"), F.col("malformed").cast("bigint")))
