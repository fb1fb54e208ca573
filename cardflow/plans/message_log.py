"""Health reports over the message log: lost offsets, replayed messages, late messages.

None of them decodes payloads; they read only the envelope columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.config import DEFAULT_SETTINGS, RunSettings
from cardflow.functions.calendar import day_of_instant
from cardflow.operators import ordered
from cardflow.plans import inputs


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per partition, each maximal run of offsets missing between its first and last offset."""
    runs = ordered.missing_runs(messages.select("partition", "offset"), "partition", "offset")
    return runs.select("partition", "gap_start", "gap_end",
                       (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))


def replayed_messages(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Groups of messages with identical payload bytes at two or more offsets.

    Messages are grouped by the SHA-256 digest and length of their payload, so the shuffle
    carries 40 bytes per message instead of the payload; a digest collision between
    different payloads is not a practical concern.
    """
    day = day_of_instant(F.col("timestamp"), zone)
    keyed = (messages.filter(F.col("value").isNotNull())
             .select(F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len"),
                     F.struct("partition", "offset").alias("_pos"), day.alias("_day")))
    groups = keyed.groupBy("_digest", "_len").agg(
        F.count(F.lit(1)).alias("copies"), F.min("_pos").alias("_first"),
        F.min("_day").alias("first_ingest_date"), F.max("_day").alias("last_ingest_date"))
    return (groups.filter(F.col("copies") >= 2)
            .select(F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"),
                    F.col("copies").cast("bigint"), "first_ingest_date", "last_ingest_date"))


def late_messages(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Messages timestamped earlier than some lower offset of their partition, and by how much."""
    late = ordered.late_rows(messages.select("partition", "offset", "timestamp"),
                             "partition", "offset", "timestamp")
    own_day = day_of_instant(F.col("timestamp"), zone)
    return late.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        own_day.alias("ingest_date"),
        (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("lag_micros"),
        (own_day != day_of_instant(F.col("prior_max"), zone)).alias("late_across_midnight"))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_gaps(inputs.messages(spark, tables_dir))


def replayed_message_report(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return replayed_messages(inputs.messages(spark, tables_dir), settings.zone)


def late_message_report(spark: SparkSession, tables_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return late_messages(inputs.messages(spark, tables_dir), settings.zone)


# Oracle SQL (DuckDB) for the reports above, as test oracles.
_DAY_SQL = "DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER)"
TOPIC_OFFSET_GAPS_SQL = (
    "SELECT partition, prev + 1 AS gap_start, \"offset\" - 1 AS gap_end, \"offset\" - prev - 1 AS missing FROM ("
    "  SELECT partition, \"offset\", lag(\"offset\") OVER (PARTITION BY partition ORDER BY \"offset\") AS prev "
    "  FROM txn_messages) WHERE \"offset\" > prev + 1")
LATE_MESSAGE_REPORT_SQL = (
    "SELECT partition AS src_partition, \"offset\" AS src_offset, " + _DAY_SQL.format(ts='"timestamp"')
    + " AS ingest_date, epoch_us(prior) - epoch_us(\"timestamp\") AS lag_micros, "
    + _DAY_SQL.format(ts='"timestamp"') + " <> " + _DAY_SQL.format(ts="prior") + " AS late_across_midnight FROM ("
    "  SELECT *, max(\"timestamp\") OVER (PARTITION BY partition ORDER BY \"offset\" "
    "  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM txn_messages) "
    "WHERE prior > \"timestamp\"")
REPLAYED_MESSAGE_REPORT_SQL = (
    "SELECT arg_min(partition, struct_pack(p := partition, o := \"offset\")) AS first_partition, "
    "arg_min(\"offset\", struct_pack(p := partition, o := \"offset\")) AS first_offset, count(*) AS copies, "
    "min(" + _DAY_SQL.format(ts='"timestamp"') + ") AS first_ingest_date, "
    "max(" + _DAY_SQL.format(ts='"timestamp"') + ") AS last_ingest_date "
    "FROM txn_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2")
