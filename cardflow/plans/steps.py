"""One job per clean-up rule, each showing the rule's input and output per message.

They take ``(spark, tables_dir)`` and read the message log (and rate documents where a rule
needs a rate), so each rule can be inspected on its own over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.config import DEFAULT_SETTINGS, RunSettings
from cardflow.functions import calendar, cleaning, jsonwire, money
from cardflow.operators import cleanup, validate
from cardflow.plans import inputs
from cardflow.schemas import FIELD_NAMES
from cardflow.session import work_dir
from cardflow.sources import rates as rate_source
from cardflow.sources.tables import RATE_DOCS, read_table

_KEY = ["src_partition", "src_offset"]


def _well_formed(spark: SparkSession, tables_dir: str, settings: RunSettings) -> DataFrame:
    return (cleanup.parsed_messages(inputs.messages(spark, tables_dir), settings.zone)
            .filter(~F.col("malformed")))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as UTF-8 text, and whether it is valid UTF-8."""
    value = F.col("value")
    return inputs.messages(spark, tables_dir).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        jsonwire.valid_utf8(value).alias("valid_utf8"), jsonwire.decode_payload(value).alias("json_value"))


def parse_json(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each message's parse outcome and its 15 typed fields."""
    parsed = cleanup.parsed_messages(inputs.messages(spark, tables_dir), settings.zone)
    return parsed.select(*_KEY, "malformed", "reason", *FIELD_NAMES)


def filter_non_fraud(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Well-formed messages whose fraud flag is exactly 'No'."""
    return (_well_formed(spark, tables_dir, settings)
            .filter(cleaning.is_clean_flag(F.col("is_fraud"))).select(*_KEY, "is_fraud"))


def scrub_nan(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """State and errors with the encoder's NaN texts read as missing."""
    return _well_formed(spark, tables_dir, settings).select(
        *_KEY, cleaning.scrub_nan(F.col("merchant_state")).alias("merchant_state"),
        cleaning.scrub_nan(F.col("errors")).alias("errors"))


def fill_defaults(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """State, zip and errors after scrubbing and defaulting."""
    return _well_formed(spark, tables_dir, settings).select(
        *_KEY,
        cleaning.default_state(cleaning.scrub_nan(F.col("merchant_state"))).alias("merchant_state"),
        cleaning.default_zip(F.col("zip")).alias("zip_code"),
        cleaning.default_errors(cleaning.scrub_nan(F.col("errors"))).alias("errors"))


def parse_usd(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The raw amount text and its exact USD value."""
    return _well_formed(spark, tables_dir, settings).select(
        *_KEY, "amount", money.parse_usd(F.col("amount")).alias("amount_usd"))


def convert_to_vnd(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """USD amounts converted at their ingest day's rate."""
    rows = cleanup.attach_rate(_well_formed(spark, tables_dir, settings),
                               inputs.daily_rates(spark, tables_dir, settings))
    usd = money.parse_usd(F.col("amount"))
    return rows.select(*_KEY, "ingest_date", "rate", usd.alias("amount_usd"),
                       money.convert_to_vnd(F.col("amount"), usd, F.col("rate")).alias("amount_vnd"))


def format_date(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The transaction date and the padded texts the landed files use."""
    d = calendar.make_txn_date(F.col("year"), F.col("month"), F.col("day"))
    return _well_formed(spark, tables_dir, settings).select(
        *_KEY, d.alias("txn_date"), calendar.date_text(d).alias("date_text"),
        calendar.pad_below_ten(F.col("month")).alias("month_text"),
        calendar.pad_below_ten(F.col("day")).alias("day_text"))


def normalize_time(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The raw time text and its HH:mm:ss form."""
    return _well_formed(spark, tables_dir, settings).select(
        *_KEY, "time", calendar.normalize_time(F.col("time")).alias("txn_time"))


def partition_by_ingest_day(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each message's processing day and landing folder, from its own timestamp."""
    day = calendar.day_of_instant(F.col("timestamp"), settings.zone)
    return inputs.messages(spark, tables_dir).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        day.alias("ingest_date"), calendar.daily_folder(day).alias("folder"))


def attach_rate(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each landing row's rate and where it came from."""
    rows = inputs.clean_transactions(spark, tables_dir, settings, with_rate=True)
    return rows.select(*_KEY, "ingest_date", "rate", "rate_source")


def validate_rows(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each landing row's acceptance and every reason for a refusal.

    The validated rows are written once; the refused ones, with their reasons, go to a side
    table partitioned by ingest_date next to them.
    """
    work = work_dir(spark, "validate_rows")
    checked = validate.validate_rows(inputs.clean_transactions(spark, tables_dir, settings))
    checked.write.mode("overwrite").parquet(f"{work}/checked")
    staged = spark.read.schema(checked.schema).parquet(f"{work}/checked")
    (staged.filter(~F.col("accepted")).drop("accepted")
     .write.mode("overwrite").partitionBy("ingest_date").parquet(f"{work}/refused"))
    return staged.select(*_KEY, "accepted", "reasons")


def extract_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VND rate of each saved rate-service response, or null when it has none."""
    return rate_source.extract_rates(read_table(spark, tables_dir, RATE_DOCS))


def rate_table_refresh(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One USD to VND rate per day, with the fallback for days without a usable response."""
    return inputs.daily_rates(spark, tables_dir, settings)


def rate_coverage_report(spark: SparkSession, tables_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day of the span: documents, usable documents, distinct rates and the rate source."""
    return rate_source.rate_coverage(read_table(spark, tables_dir, RATE_DOCS),
                                     settings.first_day, settings.last_day)


# Oracle SQL (DuckDB) for the rule-level jobs above, as test oracles.
_KEYS_SQL = "src_partition, src_offset"
DECODE_PAYLOAD_SQL = (
    "SELECT partition AS src_partition, \"offset\" AS src_offset, "
    "coalesce(try(decode(value)) IS NOT NULL, false) AS valid_utf8, try(decode(value)) AS json_value "
    "FROM txn_messages")
PARSE_JSON_SQL = inputs.with_cleanup(
    f"SELECT {_KEYS_SQL}, malformed, reason, user_id, card, year, month, day, time, amount, use_chip, "
    "merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud FROM parsed")
FILTER_NON_FRAUD_SQL = inputs.with_cleanup(
    f"SELECT {_KEYS_SQL}, is_fraud FROM parsed WHERE NOT malformed AND is_fraud = 'No'")
_NAN_TEXTS_SQL = "'NaN', '\"NaN\"', '\\NaN\"\"', '\\NaN\\\"\"'"
SCRUB_NAN_SQL = inputs.with_cleanup(
    f"SELECT {_KEYS_SQL}, CASE WHEN merchant_state IN ({_NAN_TEXTS_SQL}) THEN NULL ELSE merchant_state END "
    f"AS merchant_state, CASE WHEN errors IN ({_NAN_TEXTS_SQL}) THEN NULL ELSE errors END AS errors "
    "FROM parsed WHERE NOT malformed")
FILL_DEFAULTS_SQL = inputs.with_cleanup(f"SELECT {_KEYS_SQL}, merchant_state, zip_code, errors FROM cleaned")
PARSE_USD_SQL = inputs.with_cleanup(f"SELECT {_KEYS_SQL}, amount, amount_usd FROM cleaned")
CONVERT_TO_VND_SQL = inputs.with_cleanup(
    f"SELECT {_KEYS_SQL}, ingest_date, rate, amount_usd, amount_vnd FROM cleaned")
FORMAT_DATE_SQL = inputs.with_cleanup(
    f"SELECT {_KEYS_SQL}, txn_date, strftime(txn_date, '%d/%m/%Y') AS date_text, "
    "CASE WHEN month BETWEEN 1 AND 9 THEN '0' || month ELSE CAST(month AS VARCHAR) END AS month_text, "
    "CASE WHEN day BETWEEN 1 AND 9 THEN '0' || day ELSE CAST(day AS VARCHAR) END AS day_text FROM cleaned")
NORMALIZE_TIME_SQL = inputs.with_cleanup(f"SELECT {_KEYS_SQL}, raw_time AS time, txn_time FROM cleaned")
PARTITION_BY_INGEST_DAY_SQL = (
    "SELECT partition AS src_partition, \"offset\" AS src_offset, d AS ingest_date, "
    "'transactions_' || strftime(d, '%d%m%Y') AS folder FROM ("
    "  SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us(\"timestamp\") / 86400000000) AS INTEGER) AS d "
    "  FROM txn_messages)")
ATTACH_RATE_SQL = inputs.with_cleanup(f"SELECT {_KEYS_SQL}, ingest_date, rate, rate_source FROM checked")
VALIDATE_ROWS_SQL = inputs.with_cleanup(f"SELECT {_KEYS_SQL}, len(reasons) = 0 AS accepted, reasons FROM checked")
EXTRACT_RATES_SQL = inputs.with_cleanup(
    "SELECT rate_date, fetched_at, vnd, vnd IS NOT NULL AS usable FROM rate_values")
RATE_TABLE_REFRESH_SQL = inputs.with_cleanup("SELECT rate_date, rate, source FROM daily_rates")
RATE_COVERAGE_REPORT_SQL = inputs.with_cleanup(
    "SELECT s.rate_date, coalesce(c.documents, 0) AS documents, coalesce(c.usable, 0) AS usable, "
    "coalesce(c.distinct_rates, 0) AS distinct_rates, "
    "CASE WHEN coalesce(c.usable, 0) > 0 THEN 'document' ELSE 'fallback' END AS rate_source "
    "FROM span s LEFT JOIN ("
    "  SELECT rate_date, count(*) AS documents, count(vnd) AS usable, count(DISTINCT vnd) AS distinct_rates "
    "  FROM rate_values GROUP BY rate_date) c USING (rate_date)")
