"""Structured Streaming jobs over the message log.

* ``start_landing``: the ingest stream. Each trigger cleans its messages and appends them to
  the landing table through Spark's file sink, which records committed files in its own
  log, so each message lands exactly once even when a trigger is retried or the query is
  restarted from its checkpoint.
* ``start_landing_area``: the same rows as CSV parts in one folder per ingest day, the input of the
  daily load, with malformed messages set aside in the same pass.
* ``start_quarantine``: an append-only table of the messages that do not parse.
* ``start_changelog``: a running aggregation with no watermark (transaction dates are
  historical, so no group may be closed early). Each trigger stores the groups it changed in a
  changelog, which is merged into a snapshot from time to time; ``latest`` reads the current value
  of every group. A retried batch adds nothing if its changes are stored already.
* ``start_warehouse_stream``: validated rows appended to the warehouse table per trigger,
  skipping messages already present, numbered after the table's current maximum identity.

All jobs take the stream's source DataFrame, so the same code runs over Kafka or over
message files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions import calendar
from cardflow.operators import cleanup, loading, validate
from cardflow.schemas import LANDED_CSV_HEADER, LANDING_COLUMNS
from cardflow.session import work_dir
from cardflow.sources import landing_area
from cardflow.sources import warehouse as wh
from cardflow.sources.increments import Increments
from cardflow.sources.rates import stored


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _in_files(rows: DataFrame, files: int | None) -> DataFrame:
    """Rows dealt over ``files`` write tasks; without a number, each input split writes its own rows."""
    return rows.repartition(files) if files else rows


def start_landing(messages: DataFrame, rates: DataFrame, landing_path: str, checkpoint: str,
                  zone: str = "UTC", files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each trigger's cleaned rows to the landing table, partitioned by ingest_date."""
    rows = cleanup.clean_transactions(messages, stored(rates), zone).select(*LANDING_COLUMNS)
    writer = (_in_files(rows, files_per_trigger).writeStream.format("parquet")
              .outputMode("append").partitionBy("ingest_date")
              .option("checkpointLocation", checkpoint).option("path", landing_path))
    return _trigger(writer, trigger).start()


def landed_csv_columns(rows: DataFrame) -> DataFrame:
    """Landing rows in the landed CSV layout: the 15 wire fields (month and day padded, time
    HH:mm:ss, amount as received, defaults filled), then Amount_VND and Date (dd/MM/yyyy)."""
    c = F.col
    return rows.select(
        c("user_id").alias("User"), c("card").alias("Card"), c("year").alias("Year"),
        calendar.pad_below_ten(c("month")).alias("Month"), calendar.pad_below_ten(c("day")).alias("Day"),
        c("txn_time").alias("Time"), c("amount").alias("Amount"), c("use_chip").alias("Use Chip"),
        c("merchant_name").alias("Merchant Name"), c("merchant_city").alias("Merchant City"),
        c("merchant_state").alias("Merchant State"), c("zip_code").alias("Zip"), c("mcc").alias("MCC"),
        c("errors").alias("Errors?"), c("is_fraud").alias("Is Fraud?"),
        c("amount_vnd").alias("Amount_VND"), calendar.date_text(c("txn_date")).alias("Date"),
        "ingest_date")


def start_csv_landing(messages: DataFrame, rates: DataFrame, landing_path: str, checkpoint: str,
                      zone: str = "UTC", files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each trigger's cleaned rows as headered CSV parts, one folder per ingest day.

    This is the landing area the daily warehouse sync reads. The file sink commits each
    trigger's files exactly once; quoted fields escape quotes with a backslash, an empty
    text is written as "" and a missing value as an empty field.
    """
    rows = landed_csv_columns(cleanup.clean_transactions(messages, stored(rates), zone))
    writer = (_in_files(rows, files_per_trigger).writeStream.format("csv")
              .option("header", "true").option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").outputMode("append").partitionBy("ingest_date")
              .option("checkpointLocation", checkpoint).option("path", landing_path))
    return _trigger(writer, trigger).start()


def start_landing_area(messages: DataFrame, rates: DataFrame, root: str, quarantine_path: str, checkpoint: str,
                       zone: str = "UTC", trigger: dict | None = None) -> StreamingQuery:
    """Land each trigger's cleaned rows as CSV parts in their days' folders, and quarantine what does not parse.

    Each trigger parses its messages once for both. A trigger that is repeated after a failure replaces its
    own quarantine rows and lands its parts once; the daily load reads the folders under ``root``.
    """
    # Only malformed messages need their bytes again, for the quarantine.
    parsed = cleanup.parsed_messages(messages, zone).withColumn("value", F.when(F.col("malformed"), F.col("value")))
    rates = stored(rates)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        staging = work_dir(batch.sparkSession, f"landing_batch_{batch_id}")
        batch.write.parquet(staging)
        staged = batch.sparkSession.read.schema(batch.schema).parquet(staging)
        (cleanup.quarantined(staged).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
        landing_area.land_parts(landed_csv_columns(cleanup.landing_rows(staged, rates)), root, f"{batch_id:010d}")

    writer = parsed.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_quarantine(messages: DataFrame, quarantine_path: str, checkpoint: str, zone: str = "UTC",
                     trigger: dict | None = None) -> StreamingQuery:
    """Append each trigger's unparseable messages, with reasons and bytes, to the quarantine."""
    writer = (cleanup.quarantine(messages, zone).writeStream.format("parquet")
              .outputMode("append").partitionBy("ingest_date")
              .option("checkpointLocation", checkpoint).option("path", quarantine_path))
    return _trigger(writer, trigger).start()


def start_passthrough(messages: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Copy the envelope rows unchanged to a Parquet table (a raw archive of the log)."""
    writer = (messages.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    return _trigger(writer, trigger).start()


def changelog(aggregated: DataFrame, path: str) -> Increments:
    """The stored changes of a running aggregation: one increment per trigger, or merged ones."""
    schema = T.StructType([*aggregated.schema, T.StructField("_batch_id", T.LongType())])
    return Increments(aggregated.sparkSession, path, schema)


def start_changelog(aggregated: DataFrame, keys: list[str], path: str, checkpoint: str,
                    trigger: dict | None = None, merge_after: int | None = 16) -> StreamingQuery:
    """Run a streaming aggregation in update mode, storing the groups that each trigger changed.

    After ``merge_after`` increments they become one snapshot of all groups, so a reader takes that and
    the few changes after it. With None the stream never merges, and another job calls ``merge_changelog``.
    """
    log = changelog(aggregated, path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.add(batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")), batch_id, batch_id + 1)
        if merge_after and len(log.chain()) > merge_after:
            merge_changelog(log, keys)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def _newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's row from its highest batch."""
    values = [c for c in changes.columns if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(changes.columns)


def merge_changelog(log: Increments, keys: list[str]) -> None:
    """Put one snapshot in place of all stored changes; the stream may go on and readers may read meanwhile."""
    log.merge(lambda changes: _newest(changes, keys))


def latest(log: Increments, keys: list[str]) -> DataFrame:
    """The current value of every group in a changelog; no rows before the first trigger."""
    return _newest(log.read(), keys).drop("_batch_id")


def start_warehouse_stream(messages: DataFrame, rates: DataFrame, table_path: str, rejected_path: str,
                           checkpoint: str, zone: str = "UTC", trigger: dict | None = None) -> StreamingQuery:
    """Validate each trigger's rows and append the new accepted ones to the warehouse table.

    Per trigger: refused rows go to ``rejected_path`` with their reasons; accepted rows whose
    message is already in the table are skipped, so a retried trigger adds nothing; the rest
    are numbered after the table's current maximum in (src_partition, src_offset) order.
    """
    checked = validate.validate_rows(cleanup.clean_transactions(messages, stored(rates), zone))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{rejected_path}_batches/batch={batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        rows = spark.read.schema(batch.schema).parquet(staged)
        (rows.filter(~F.col("accepted")).drop("accepted").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(rejected_path))
        current = wh.read_warehouse(spark, table_path)
        new = loading.exclude_loaded(rows.filter("accepted").drop("accepted", "reasons"),
                                     loading.on_days_of(current, rows), narrow=True)
        numbered = loading.with_identity(new, loading.max_identity(current))
        numbered.write.mode("overwrite").parquet(f"{staged}_numbered")
        wh.write_warehouse(spark.read.schema(numbered.schema).parquet(f"{staged}_numbered"), table_path, "append")

    writer = checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has processed everything available, then stop it."""
    query = start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def read_csv_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The CSV landing area read back as text, with its ingest_date."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in LANDED_CSV_HEADER]
                          + [T.StructField("ingest_date", T.DateType())])
    return (spark.read.schema(schema).option("header", "true").option("nullValue", "\\N")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(landing_path))
