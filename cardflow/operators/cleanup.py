"""The message clean-up chain: decode, parse, drop fraud, convert, normalise.

Every step is a narrow projection or filter, so the whole chain runs in one stage per input
split, with no shuffle; the only join is against the small daily rate table, broadcast after
a size check. The same functions serve batch DataFrames and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import calendar, cleaning, jsonwire, money
from cardflow.operators.computed import computed_once
from cardflow.schemas import FALLBACK_RATE, FIELD_NAMES, LANDING_COLUMNS, RATE_TYPE

_LINEAGE = ["src_partition", "src_offset", "ingest_date"]


def decoded_messages(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Envelope rows with lineage, ingest day and the payload decoded as text.

    Columns: src_partition, src_offset, ingest_date, timestamp, value, valid_utf8, json_value.
    """
    return messages.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        calendar.day_of_instant(F.col("timestamp"), zone).alias("ingest_date"),
        "timestamp",
        "value",
        jsonwire.valid_utf8(F.col("value")).alias("valid_utf8"),
        jsonwire.decode_payload(F.col("value")).alias("json_value"))


def parsed_messages(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every message with its parse outcome and the 15 typed fields.

    Columns: src_partition, src_offset, ingest_date, timestamp, value, malformed, reason,
    then user_id ... is_fraud (null when malformed).
    """
    keep = ["src_partition", "src_offset", "ingest_date", "timestamp", "value"]
    decoded = decoded_messages(messages, zone)
    prepared = decoded.select(*keep, "json_value",
                              jsonwire.prepare_text(F.col("json_value")).alias("_prepared"))
    # The parse and the reason each pass a one-element explode: filters on them cannot be pushed below a
    # generator, so each payload is judged once instead of again inside every later filter. They are computed
    # before it, since a generator doesn't compile what it computes itself.
    typed = _settled(prepared.withColumn("_typed", jsonwire.typed_parse(F.col("_prepared"))), "_typed")
    text = F.col("value").cast("string")
    judged = _settled(typed.select(
        *keep, jsonwire.malformed_reason(F.col("json_value"), F.col("_prepared"), F.col("_typed")).alias("reason"),
        *jsonwire.wire_fields(F.col("_typed"), text)), "reason")
    return judged.select(
        *keep,
        F.col("reason").isNotNull().alias("malformed"),
        "reason",
        *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in FIELD_NAMES])


def _settled(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` passed through a generator, so that no filter repeats its expression."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(column)).alias(column))


def attach_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate`` and ``rate_source`` for each row's ingest_date, never multiplying rows.

    ``rates`` is a daily rate table (rate_date, rate, source) with one row per date; dates
    it lacks take the fallback.
    """
    daily = rates.select(F.col("rate_date").alias("ingest_date"),
                         F.col("rate").alias("_rate"), F.col("source").alias("_source"))
    joined = df.join(daily, "ingest_date", "left")
    return (joined
            .withColumn("rate", F.coalesce(F.col("_rate"), F.lit(FALLBACK_RATE).cast(RATE_TYPE)))
            .withColumn("rate_source", F.coalesce(F.col("_source"), F.lit("fallback")))
            .drop("_rate", "_source"))


def normalised(parsed: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Apply the field rules to well-formed, rate-attached rows.

    Output columns: the landing columns, rate and rate_source, then the ``keep`` columns.
    The rules' results are computed once, so validation filters do not repeat them.
    """
    amount, amount_usd = F.col("amount"), F.col("amount_usd")
    return computed_once(parsed.withColumn("amount_usd", money.parse_usd(amount)).select(
        "user_id", "card", "year", "month", "day",
        calendar.make_txn_date(F.col("year"), F.col("month"), F.col("day")).alias("txn_date"),
        calendar.normalize_time(F.col("time")).alias("txn_time"),
        "amount",
        "amount_usd",
        money.convert_to_vnd(amount, amount_usd, F.col("rate")).alias("amount_vnd"),
        "use_chip", "merchant_name", "merchant_city",
        cleaning.default_state(cleaning.scrub_nan(F.col("merchant_state"))).alias("merchant_state"),
        cleaning.default_zip(F.col("zip")).alias("zip_code"),
        "mcc",
        cleaning.default_errors(cleaning.scrub_nan(F.col("errors"))).alias("errors"),
        "is_fraud",
        *_LINEAGE, "rate", "rate_source", *keep))


def clean_transactions(messages: DataFrame, rates: DataFrame, zone: str = "UTC",
                       with_rate: bool = False) -> DataFrame:
    """The landing rows: messages that parse and whose fraud flag is exactly 'No'.

    Identical payloads at different offsets stay separate rows; nothing is validated.
    """
    return landing_rows(parsed_messages(messages, zone), rates, with_rate)


def landing_rows(parsed: DataFrame, rates: DataFrame, with_rate: bool = False) -> DataFrame:
    """``clean_transactions`` for messages that are parsed already."""
    parsed = parsed.filter(~F.col("malformed") & cleaning.is_clean_flag(F.col("is_fraud")))
    rows = normalised(attach_rate(parsed.select(*FIELD_NAMES, *_LINEAGE), rates))
    extra = ["rate", "rate_source"] if with_rate else []
    return rows.select(*LANDING_COLUMNS, *extra)


def quarantine(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Messages that do not parse, with their reason and their original bytes."""
    return quarantined(parsed_messages(messages, zone))


def quarantined(parsed: DataFrame) -> DataFrame:
    """``quarantine`` for messages that are parsed already."""
    return (parsed.filter(F.col("malformed"))
            .select("src_partition", "src_offset", "ingest_date", "reason", "value"))


def repaired_messages(quarantined: DataFrame) -> DataFrame:
    """``quarantine`` rows read again, with whole numbers in integer fields however they are written.

    Columns: src_partition, src_offset, ingest_date, reason, repaired, then user_id ... is_fraud, which are
    null when the message has any other fault.
    """
    keep = [*_LINEAGE, "reason"]
    # Only a value of the wrong type can be repaired; other messages are not parsed again.
    text = F.when(F.col("reason") == jsonwire.REASON_TYPE, jsonwire.decode_payload(F.col("value")))
    decoded = quarantined.select(*keep, text.alias("_text"))
    loose = computed_once(decoded.select(*keep, "_text", jsonwire.loose_parse(F.col("_text")).alias("_loose")))
    typed = computed_once(loose.select(*keep, "_text", jsonwire.with_whole_numbers(F.col("_text"), F.col("_loose")).alias("_typed")))
    fault = F.when(F.col("_typed").isNull(), F.col("reason"))
    return typed.select(*keep, fault.isNull().alias("repaired"), *jsonwire.wire_columns(fault, F.col("_typed"), F.col("_text")))
