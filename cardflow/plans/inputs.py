"""Inputs shared by the jobs: the daily rate table, the cleaned transactions and the
accepted transactions, each built from the tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import FIELD_NAMES
from cardflow.config import DEFAULT_SETTINGS, RunSettings
from cardflow.functions.cleaning import is_clean_flag
from cardflow.operators import cleanup, validate
from cardflow.sources import rates as rate_source
from cardflow.sources.messages import read_messages
from cardflow.sources.tables import RATE_DOCS, TXN_MESSAGES, read_table, table_path


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, TXN_MESSAGES))


def daily_rates(spark: SparkSession, tables_dir: str,
                settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return rate_source.rate_table(read_table(spark, tables_dir, RATE_DOCS),
                                  settings.first_day, settings.last_day)


def clean_transactions(spark: SparkSession, tables_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS, with_rate: bool = False) -> DataFrame:
    """The landing rows the batch clean-up produces over the whole message log."""
    return cleanup.clean_transactions(messages(spark, tables_dir),
                                      daily_rates(spark, tables_dir, settings),
                                      settings.zone, with_rate=with_rate)


def accepted_transactions(spark: SparkSession, tables_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS, with_rate: bool = False) -> DataFrame:
    """Cleaned rows the warehouse table accepts; repeated messages at other offsets each count."""
    return validate.accepted_rows(clean_transactions(spark, tables_dir, settings, with_rate))


def message_outcomes(spark: SparkSession, tables_dir: str,
                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every message with what became of it: malformed, filtered, rejected or accepted."""
    return outcomes_of(messages(spark, tables_dir), daily_rates(spark, tables_dir, settings), settings.zone)


def outcomes_of(msgs: DataFrame, rates: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per message: src_partition, src_offset, ingest_date, outcome, rate_source.

    ``outcome`` is 'malformed', 'filtered' (fraud flag not exactly 'No'), 'rejected' (refused
    by the warehouse rules) or 'accepted'. Works on batch and streaming frames alike.
    """
    parsed = cleanup.parsed_messages(msgs, zone)
    lineage = ["src_partition", "src_offset", "ingest_date"]
    rated = cleanup.attach_rate(parsed.select(*FIELD_NAMES, *lineage, "malformed"), rates)
    checked = validate.validate_rows(cleanup.normalised(rated, keep=["malformed"]))
    return checked.select(*lineage, _outcome().alias("outcome"), "rate_source")


def _outcome() -> F.Column:
    return (F.when(F.col("malformed"), F.lit("malformed"))
            .when(~is_clean_flag(F.col("is_fraud")), F.lit("filtered"))
            .when(~F.col("accepted"), F.lit("rejected"))
            .otherwise(F.lit("accepted")))


# Oracle SQL (DuckDB dialect, views named after the tables) stating the same rules as the
# functions above, as a test oracle. CLEANUP_CTES defines: daily_rates (rate_date, rate, source),
# parsed (every message with reason and typed fields), cleaned (well-formed messages, normalised,
# fraud included), checked (cleaned rows whose flag is 'No', with reasons and accepted),
# accepted (checked rows the warehouse accepts) and outcomes (one outcome per message).

def _int_field(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"(json_type(jtxt, {path}) IS NOT NULL AND json_type(jtxt, {path}) <> 'NULL' AND "
            f"(json_type(jtxt, {path}) NOT IN ('UBIGINT', 'BIGINT') OR "
            f"TRY_CAST(json_extract_string(jtxt, {path}) AS INTEGER) IS NULL))")


def _text_value(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_type(jtxt, {path}) = 'DOUBLE' AND isnan(json_extract(jtxt, {path})::DOUBLE) "
            f"THEN NULL WHEN json_type(jtxt, {path}) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN json_extract_string(jtxt, {path}) END")


def _bad_text(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"(json_type(jtxt, {path}) IS NOT NULL AND json_type(jtxt, {path}) NOT IN "
            f"('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))")


def _refusals() -> str:
    not_null = ["user_id", "card", "year", "month", "day", "txn_date", "txn_time", "amount_usd",
                "amount_vnd", "use_chip", "merchant_name", "merchant_city", "merchant_state", "is_fraud"]
    limits = [("use_chip", 50), ("merchant_name", 255), ("merchant_city", 255),
              ("merchant_state", 50), ("errors", 255), ("is_fraud", 50)]
    return ", ".join([f"CASE WHEN {c} IS NULL THEN 'null_{c}' END" for c in not_null]
                     + [f"CASE WHEN length({c}) > {n} THEN 'long_{c}' END" for c, n in limits])


REFUSALS_SQL = _refusals()


def _cleanup_ctes(first_day: str, last_day: str) -> str:
    int_keys = [("User", "user_id"), ("Card", "card"), ("Year", "year"), ("Month", "month"),
                ("Day", "day"), ("MCC", "mcc")]
    text_keys = [("Time", "time"), ("Amount", "amount"), ("Use Chip", "use_chip"),
                 ("Merchant Name", "merchant_name"), ("Merchant City", "merchant_city"),
                 ("Merchant State", "merchant_state"), ("Errors?", "errors"), ("Is Fraud?", "is_fraud")]
    zip_path = "'$.\"Zip\"'"
    type_errors = " OR ".join(
        [_int_field(k) for k, _ in int_keys] + [_bad_text(k) for k, _ in text_keys]
        + [f"(json_type(jtxt, {zip_path}) IS NOT NULL AND json_type(jtxt, {zip_path}) NOT IN "
           f"('NULL', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))"])
    fields = ",\n        ".join(
        [f"CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(jtxt, '$.\"{k}\"') AS INTEGER) END AS {n}"
         for k, n in int_keys]
        + [f"CASE WHEN reason IS NULL THEN {_text_value(k)} END AS {n}" for k, n in text_keys]
        + [f"CASE WHEN reason IS NULL THEN json_extract(jtxt, {zip_path})::DOUBLE END AS zip"])
    nan_texts = "'NaN', '\"NaN\"', '\\NaN\"\"', '\\NaN\\\"\"'"
    return f"""
rate_values AS (
    SELECT rate_date, fetched_at,
        CASE WHEN coalesce(json_valid(doc), false) AND json_type(doc) = 'OBJECT'
                  AND json_type(doc, '$.conversion_rates.VND') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
             THEN TRY_CAST(round(TRY_CAST(json_extract_string(doc, '$.conversion_rates.VND') AS DECIMAL(38,18)), 6)
                           AS DECIMAL(14,6)) END AS vnd
    FROM rate_docs),
best_rates AS (
    SELECT rate_date, vnd AS rate FROM (
        SELECT rate_date, vnd, row_number() OVER (PARTITION BY rate_date ORDER BY fetched_at DESC, vnd DESC) AS rn
        FROM rate_values WHERE vnd IS NOT NULL) WHERE rn = 1),
span AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '{first_day}', TIMESTAMP '{last_day}', INTERVAL 1 DAY)) AS DATE)
        AS rate_date),
daily_rates AS (
    SELECT d.rate_date, coalesce(b.rate, CAST(23000 AS DECIMAL(14,6))) AS rate,
        CASE WHEN b.rate IS NULL THEN 'fallback' ELSE 'document' END AS source
    FROM (SELECT rate_date FROM span UNION SELECT rate_date FROM rate_docs) d
    LEFT JOIN best_rates b USING (rate_date)),
src AS (
    SELECT partition AS src_partition, "offset" AS src_offset, "timestamp" AS ts, value,
        DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS ingest_date,
        try(decode(value)) AS txt
    FROM txn_messages),
valid AS (
    SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt END AS jtxt FROM src),
judged AS (
    SELECT *,
        CASE WHEN txt IS NULL THEN 'encoding'
             WHEN trim(txt) = 'null' THEN NULL
             WHEN jtxt IS NULL OR json_type(jtxt) <> 'OBJECT' THEN 'syntax'
             WHEN {type_errors} THEN 'type' END AS reason
    FROM valid),
parsed AS (
    SELECT src_partition, src_offset, ingest_date, ts, value, reason, reason IS NOT NULL AS malformed,
        {fields}
    FROM judged),
amounts AS (
    SELECT p.*, r.rate AS r_rate, r.source AS r_source,
        regexp_replace(regexp_replace(p.amount, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS usd_text
    FROM parsed p LEFT JOIN daily_rates r ON r.rate_date = p.ingest_date
    WHERE NOT p.malformed),
converted AS (
    SELECT *, CASE WHEN regexp_full_match(usd_text, '[+-]?([0-9]+(\\.[0-9]{{0,2}})?|\\.[0-9]{{1,2}})')
                   THEN TRY_CAST(usd_text AS DECIMAL(12,2)) END AS amount_usd,
        coalesce(r_rate, CAST(23000 AS DECIMAL(14,6))) AS rate, coalesce(r_source, 'fallback') AS rate_source
    FROM amounts),
cleaned AS (
    SELECT user_id, card, year, month, day,
        CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
             THEN try(make_date(year, month, day)) END AS txn_date,
        CASE WHEN regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
             THEN lpad(split_part(time, ':', 1), 2, '0') || ':' || split_part(time, ':', 2) || ':00' END AS txn_time,
        amount, amount_usd,
        CASE WHEN starts_with(amount, '$') THEN CAST(round(CAST(amount_usd AS DECIMAL(20,2)) * rate, 2) AS DECIMAL(20,2))
             ELSE CAST(0 AS DECIMAL(20,2)) END AS amount_vnd,
        use_chip, merchant_name, merchant_city,
        coalesce(CASE WHEN merchant_state IN ({nan_texts}) THEN NULL ELSE merchant_state END, '') AS merchant_state,
        CASE WHEN zip IS NULL OR isnan(zip) THEN 0.0 ELSE zip END AS zip_code,
        mcc,
        coalesce(CASE WHEN errors IN ({nan_texts}) THEN NULL ELSE errors END, 'No') AS errors,
        is_fraud, src_partition, src_offset, ingest_date, rate, rate_source,
        time AS raw_time, zip AS raw_zip
    FROM converted),
checked AS (
    SELECT *, list_filter([{REFUSALS_SQL}], lambda x: x IS NOT NULL) AS reasons
    FROM cleaned WHERE is_fraud = 'No'),
accepted AS (SELECT * FROM checked WHERE len(reasons) = 0),
outcomes AS (
    SELECT p.src_partition, p.src_offset, p.ingest_date,
        CASE WHEN p.malformed THEN 'malformed'
             WHEN p.is_fraud IS NULL OR p.is_fraud <> 'No' THEN 'filtered'
             WHEN len(c.reasons) > 0 THEN 'rejected' ELSE 'accepted' END AS outcome,
        c.rate_source
    FROM parsed p LEFT JOIN checked c USING (src_partition, src_offset))
"""


CLEANUP_CTES = _cleanup_ctes(DEFAULT_SETTINGS.first_day.isoformat(), DEFAULT_SETTINGS.last_day.isoformat())


def with_cleanup(body: str) -> str:
    """A complete oracle query: the clean-up CTEs followed by ``body``."""
    return f"WITH {CLEANUP_CTES.strip()}\n{body}"
