"""Batch ingest: clean the whole message log into the landing table, quarantine what does not
parse, compact landed days, and reprocess chosen days.

The landing table is Parquet partitioned by ``ingest_date``. Every write that replaces data
uses dynamic partition overwrite, so only the days present in the written rows change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.config import DEFAULT_SETTINGS, RunSettings
from cardflow.operators import cleanup
from cardflow.plans import inputs
from cardflow.schemas import LANDING_COLUMNS, LANDING_SCHEMA
from cardflow.session import work_dir
from cardflow.sources.files import Store


def land(rows: DataFrame, path: str, mode: str = "append", files_per_day: int | None = None) -> None:
    """Write landing rows partitioned by ingest_date.

    ``files_per_day`` bounds the files each day gets: rows are spread over that many hash
    buckets per day, so a large day is still written by several tasks.
    """
    out = rows.select(*LANDING_COLUMNS)
    if files_per_day:
        bucket = (F.abs(F.xxhash64("src_partition", "src_offset")) % F.lit(files_per_day)).cast("int")
        out = out.repartition("ingest_date", bucket).sortWithinPartitions("src_partition", "src_offset")
    (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date").parquet(path))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(path).select(*LANDING_COLUMNS)


def write_quarantine(rows: DataFrame, path: str, mode: str = "append") -> None:
    (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date").parquet(path))


def backfill(messages: DataFrame, rates: DataFrame, landing_path: str, quarantine_path: str,
             zone: str = "UTC") -> None:
    """Clean the whole log into the landing table and its malformed messages into quarantine.

    The parsed messages are written once and both outputs read them; only malformed ones keep their bytes.
    """
    spark = messages.sparkSession
    parsed = cleanup.parsed_messages(messages, zone).withColumn("value", F.when(F.col("malformed"), F.col("value")))
    staging = work_dir(spark, "parsed_messages")
    parsed.write.parquet(staging)
    staged = spark.read.schema(parsed.schema).parquet(staging)
    land(cleanup.landing_rows(staged, rates), landing_path, mode="overwrite")
    write_quarantine(cleanup.quarantined(staged), quarantine_path, mode="overwrite")


def compact(spark: SparkSession, landing_path: str, target_path: str, days: list[dt.date] | None = None,
            files_per_day: int = 4) -> None:
    """Rewrite landed days into at most ``files_per_day`` files each, at ``target_path``.

    The target is a separate table: a stream's own output folder is never rewritten. Only
    the rebuilt days are replaced there; days not touched keep their files. The rows are
    exactly those of the landing table for each rebuilt day, so compacting twice, or again
    after another part landed, gives each row once.
    """
    rows = read_landing(spark, landing_path)
    if days is not None:
        rows = rows.filter(F.col("ingest_date").isin(days))
    land(rows, target_path, mode="overwrite", files_per_day=files_per_day)


def replace_days(rows: DataFrame, path: str, days: list[dt.date]) -> None:
    """Let the table at ``path`` (by ingest_date) hold just ``rows`` on ``days``, also on those without any.

    ``rows`` may come from the table itself: its days keep their files until all new ones are written.
    """
    spark, store = rows.sparkSession, Store(rows.sparkSession, path)
    folders = {day: f"{path}/ingest_date={day}" for day in days}
    before = {day: store.files(folder) for day, folder in folders.items()}
    (rows.filter(F.col("ingest_date").isin(days)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(path))
    for day, folder in folders.items():
        # A day without rows still has its old files.
        if store.files(folder) == before[day]:
            spark.createDataFrame([], rows.drop("ingest_date").schema).write.mode("overwrite").parquet(folder)


def reprocess(messages: DataFrame, rates: DataFrame, landing_path: str, days: list[dt.date],
              zone: str = "UTC") -> None:
    """Re-run the clean-up for ``days`` only, replacing just those landing partitions."""
    # A day's margin covers every time zone; the scan then reads only messages of about those days.
    first, last = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (min(days), max(days)))
    messages = messages.filter(F.col("timestamp").between(F.lit(first - dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=2))))
    replace_days(cleanup.clean_transactions(messages, rates, zone).select(*LANDING_COLUMNS), landing_path, days)


def ingest_batch_backfill(spark: SparkSession, tables_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean the whole topic in one batch into a landing table; the table read back."""
    work = work_dir(spark, "ingest_backfill")
    backfill(inputs.messages(spark, tables_dir), inputs.daily_rates(spark, tables_dir, settings),
             f"{work}/landing", f"{work}/quarantine", settings.zone)
    return read_landing(spark, f"{work}/landing")


def malformed_message_quarantine(spark: SparkSession, tables_dir: str,
                                 settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Set aside every message that does not parse, with reason and bytes; the quarantine read back."""
    work = work_dir(spark, "quarantine")
    rows = cleanup.quarantine(inputs.messages(spark, tables_dir), settings.zone)
    write_quarantine(rows, f"{work}/quarantine", mode="overwrite")
    return spark.read.schema(rows.schema).parquet(f"{work}/quarantine").select(*rows.columns)


# Oracle SQL (DuckDB) for the jobs above, as test oracles.
LANDING_COLUMNS_SQL = ", ".join(LANDING_COLUMNS)
INGEST_BATCH_BACKFILL_SQL = inputs.with_cleanup(f"SELECT {LANDING_COLUMNS_SQL} FROM checked")
MALFORMED_MESSAGE_QUARANTINE_SQL = inputs.with_cleanup(
    "SELECT src_partition, src_offset, ingest_date, reason, value FROM parsed WHERE malformed")
