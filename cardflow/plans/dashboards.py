"""Dashboard and audit jobs over the message log, each taking ``(spark, tables_dir)``.

"Accepted transactions" are the cleaned rows of the whole log that the warehouse rules
accept; a message repeated at another offset counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.config import DEFAULT_SETTINGS, RunSettings
from cardflow.operators import cleanup, reports, validate
from cardflow.plans import inputs
from cardflow.session import work_dir
from cardflow.sources.tables import WAREHOUSE_TXN, read_table


def daily_spend_report(spark: SparkSession, tables_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each user's spend per transaction date, from raw messages, excluding fraud and refused rows."""
    return reports.daily_user_spend(inputs.accepted_transactions(spark, tables_dir, settings))


def daily_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistic read from the warehouse table as it stands."""
    return reports.daily_user_spend(read_table(spark, tables_dir, WAREHOUSE_TXN))


def merchant_daily_summary(spark: SparkSession, tables_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.merchant_daily(inputs.accepted_transactions(spark, tables_dir, settings))


def mcc_spend_summary(spark: SparkSession, tables_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.mcc_spend(inputs.accepted_transactions(spark, tables_dir, settings))


def state_spend_summary(spark: SparkSession, tables_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.state_spend(inputs.accepted_transactions(spark, tables_dir, settings))


def chip_usage_daily(spark: SparkSession, tables_dir: str,
                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.chip_usage(inputs.accepted_transactions(spark, tables_dir, settings))


def error_type_counts(spark: SparkSession, tables_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.error_counts(inputs.accepted_transactions(spark, tables_dir, settings))


def hourly_spend_profile(spark: SparkSession, tables_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.hourly_profile(inputs.accepted_transactions(spark, tables_dir, settings))


def card_activity_span(spark: SparkSession, tables_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.card_span(inputs.accepted_transactions(spark, tables_dir, settings))


def top_users_daily(spark: SparkSession, tables_dir: str,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.top_users(inputs.accepted_transactions(spark, tables_dir, settings), 10)


def spend_rollup_calendar(spark: SparkSession, tables_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.calendar_rollup(inputs.accepted_transactions(spark, tables_dir, settings))


def approx_distinct_cards_daily(spark: SparkSession, tables_dir: str,
                                settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.approx_distinct_daily(inputs.accepted_transactions(spark, tables_dir, settings))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.approx_quantiles_daily(inputs.accepted_transactions(spark, tables_dir, settings))


def fraud_share_daily(spark: SparkSession, tables_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.fraud_share(cleanup.parsed_messages(inputs.messages(spark, tables_dir), settings.zone))


def run_audit(spark: SparkSession, tables_dir: str,
              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ingest day: received, malformed, filtered, rejected, accepted and accepted_fallback.

    The run writes its audit rows, then one status row; a failing stage raises before the
    status is written, so no failed run is ever recorded as a success.
    """
    work = work_dir(spark, "run_audit")
    audit = reports.audit_counts(inputs.message_outcomes(spark, tables_dir, settings))
    audit.write.mode("overwrite").parquet(f"{work}/audit")
    written = spark.read.schema(audit.schema).parquet(f"{work}/audit")
    status = written.agg(F.count(F.lit(1)).alias("days"), F.sum("received").alias("received"),
                         F.sum("accepted").alias("accepted"))
    (status.select(F.current_timestamp().alias("finished_at"), F.lit("success").alias("status"), "*")
     .write.mode("append").parquet(f"{work}/status"))
    return written


def reject_reason_counts(spark: SparkSession, tables_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    refused = validate.refused_rows(inputs.clean_transactions(spark, tables_dir, settings))
    return reports.reject_reasons(refused)


# Oracle SQL (DuckDB) for the reports above, as test oracles.
def _spend_sql(source: str, keys: str) -> str:
    return (f"SELECT {keys}, count(*) AS txn_count, CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_usd, "
            f"CAST(sum(amount_vnd) AS DECIMAL(30,2)) AS total_vnd FROM {source} GROUP BY {keys}")


DAILY_SPEND_REPORT_SQL = inputs.with_cleanup(_spend_sql("accepted", "txn_date, user_id"))
DAILY_USER_SUMMARY_SQL = _spend_sql("warehouse_txn", "txn_date, user_id")
MERCHANT_DAILY_SUMMARY_SQL = inputs.with_cleanup(_spend_sql("accepted", "txn_date, merchant_name"))
MCC_SPEND_SUMMARY_SQL = inputs.with_cleanup(
    "SELECT mcc, count(*) AS txn_count, count(DISTINCT user_id) AS users, "
    "CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_usd, CAST(sum(amount_vnd) AS DECIMAL(30,2)) AS total_vnd "
    "FROM accepted GROUP BY mcc")
STATE_SPEND_SUMMARY_SQL = inputs.with_cleanup(
    "SELECT merchant_state, count(*) AS txn_count, CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_usd "
    "FROM accepted GROUP BY merchant_state")
CHIP_USAGE_DAILY_SQL = inputs.with_cleanup(
    "SELECT ingest_date, use_chip, txn_count, "
    "CAST(txn_count AS DOUBLE) / sum(txn_count) OVER (PARTITION BY ingest_date) AS share "
    "FROM (SELECT ingest_date, use_chip, count(*) AS txn_count FROM accepted GROUP BY ingest_date, use_chip)")
ERROR_TYPE_COUNTS_SQL = inputs.with_cleanup(
    "SELECT ingest_date, error_name, count(*) AS txn_count FROM ("
    "  SELECT ingest_date, unnest(list_distinct(list_filter("
    "    list_transform(string_split(errors, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')),"
    "    lambda p: p <> '' AND p <> 'No'))) AS error_name FROM accepted) "
    "GROUP BY ingest_date, error_name")
HOURLY_SPEND_PROFILE_SQL = inputs.with_cleanup(
    "SELECT hour, txn_count, total_usd, CAST(total_usd AS DOUBLE) / txn_count AS avg_usd FROM ("
    "  SELECT CAST(substr(txn_time, 1, 2) AS INTEGER) AS hour, count(*) AS txn_count, "
    "  CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_usd FROM accepted GROUP BY 1)")
CARD_ACTIVITY_SPAN_SQL = inputs.with_cleanup(
    "SELECT user_id, card, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date, "
    "count(*) AS txn_count, count(DISTINCT txn_date) AS active_days FROM accepted GROUP BY user_id, card")
TOP_USERS_DAILY_SQL = inputs.with_cleanup(
    "SELECT ingest_date, CAST(rank AS INTEGER) AS rank, user_id, total_usd, txn_count FROM ("
    "  SELECT *, row_number() OVER (PARTITION BY ingest_date ORDER BY total_usd DESC, user_id ASC) AS rank FROM ("
    "    SELECT ingest_date, user_id, CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_usd, count(*) AS txn_count "
    "    FROM accepted GROUP BY ingest_date, user_id)) WHERE rank <= 10")
SPEND_ROLLUP_CALENDAR_SQL = inputs.with_cleanup(
    "SELECT CASE grouping(year(txn_date), month(txn_date)) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END "
    "AS level, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month, "
    "count(*) AS txn_count, CAST(sum(amount_usd) AS DECIMAL(22,2)) AS total_usd, "
    "CAST(sum(amount_vnd) AS DECIMAL(30,2)) AS total_vnd FROM accepted "
    "GROUP BY ROLLUP (year(txn_date), month(txn_date))")
FRAUD_SHARE_DAILY_SQL = inputs.with_cleanup(
    "SELECT ingest_date, messages, fraud, clean, odd, missing, CAST(fraud AS DOUBLE) / messages AS fraud_share FROM ("
    "  SELECT ingest_date, count(*) AS messages, count(*) FILTER (WHERE is_fraud = 'Yes') AS fraud, "
    "  count(*) FILTER (WHERE is_fraud = 'No') AS clean, "
    "  count(*) FILTER (WHERE is_fraud IS NOT NULL AND is_fraud NOT IN ('Yes', 'No')) AS odd, "
    "  count(*) FILTER (WHERE is_fraud IS NULL) AS missing FROM parsed WHERE NOT malformed GROUP BY ingest_date)")
RUN_AUDIT_SQL = inputs.with_cleanup(
    "SELECT ingest_date, count(*) AS received, count(*) FILTER (WHERE outcome = 'malformed') AS malformed, "
    "count(*) FILTER (WHERE outcome = 'filtered') AS filtered, count(*) FILTER (WHERE outcome = 'rejected') AS rejected, "
    "count(*) FILTER (WHERE outcome = 'accepted') AS accepted, "
    "count(*) FILTER (WHERE outcome = 'accepted' AND rate_source = 'fallback') AS accepted_fallback "
    "FROM outcomes GROUP BY ingest_date")
REJECT_REASON_COUNTS_SQL = inputs.with_cleanup(
    "SELECT ingest_date, reason, count(*) AS rows FROM ("
    "  SELECT ingest_date, unnest(reasons) AS reason FROM checked WHERE len(reasons) > 0) GROUP BY ingest_date, reason")
