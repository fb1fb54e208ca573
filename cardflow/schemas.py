"""Record layouts shared by every stage of the card-transaction pipeline.

The wire format is the JSON document a producer writes for each source row. Its keys are
kept exactly as the source file spells them; every stage after parsing uses the snake-case
names below, and only exports (JSON messages, BI CSV) restore the original spellings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (wire key, column name, Spark type), in the source file's column order.
WIRE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("User", "user_id", T.IntegerType()),
    ("Card", "card", T.IntegerType()),
    ("Year", "year", T.IntegerType()),
    ("Month", "month", T.IntegerType()),
    ("Day", "day", T.IntegerType()),
    ("Time", "time", T.StringType()),
    ("Amount", "amount", T.StringType()),
    ("Use Chip", "use_chip", T.StringType()),
    ("Merchant Name", "merchant_name", T.StringType()),
    ("Merchant City", "merchant_city", T.StringType()),
    ("Merchant State", "merchant_state", T.StringType()),
    ("Zip", "zip", T.DoubleType()),
    ("MCC", "mcc", T.IntegerType()),
    ("Errors?", "errors", T.StringType()),
    ("Is Fraud?", "is_fraud", T.StringType()),
]

WIRE_KEYS = [w for w, _, _ in WIRE_FIELDS]
FIELD_NAMES = [n for _, n, _ in WIRE_FIELDS]
INT_FIELDS = [n for _, n, t in WIRE_FIELDS if isinstance(t, T.IntegerType)]
TEXT_FIELDS = [n for _, n, t in WIRE_FIELDS if isinstance(t, T.StringType)]

# Columns of a message log as Spark's Kafka source delivers them.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A cleaned transaction as it lands, one row per kept message.
LANDING_COLUMNS = [
    "user_id", "card", "year", "month", "day", "txn_date", "txn_time", "amount", "amount_usd",
    "amount_vnd", "use_chip", "merchant_name", "merchant_city", "merchant_state", "zip_code",
    "mcc", "errors", "is_fraud", "src_partition", "src_offset", "ingest_date",
]

LANDING_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("card", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_time", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("amount_usd", T.DecimalType(12, 2)),
    T.StructField("amount_vnd", T.DecimalType(20, 2)),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("zip_code", T.DoubleType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("errors", T.StringType()),
    T.StructField("is_fraud", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("ingest_date", T.DateType()),
])

# The warehouse table: identity, 17 business columns, then lineage.
WAREHOUSE_COLUMNS = [
    "transaction_id", "user_id", "card", "year", "month", "day", "txn_date", "txn_time",
    "amount_usd", "amount_vnd", "use_chip", "merchant_name", "merchant_city", "merchant_state",
    "zip_code", "mcc", "errors", "is_fraud", "src_partition", "src_offset", "ingest_date",
]

WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField("transaction_id", T.LongType())]
    + [f for f in LANDING_SCHEMA.fields if f.name in WAREHOUSE_COLUMNS]
)

# Warehouse columns that may not be null, and the longest text each text column may hold.
NOT_NULL_COLUMNS = [
    "user_id", "card", "year", "month", "day", "txn_date", "txn_time", "amount_usd",
    "amount_vnd", "use_chip", "merchant_name", "merchant_city", "merchant_state", "is_fraud",
]
MAX_LENGTHS = [
    ("use_chip", 50), ("merchant_name", 255), ("merchant_city", 255),
    ("merchant_state", 50), ("errors", 255), ("is_fraud", 50),
]

# Column names of the warehouse table in the database, in table order (BI export).
DATABASE_COLUMNS = [
    ("transaction_id", "TransactionID"), ("user_id", "UserID"), ("card", "Card"),
    ("year", "Year"), ("month", "Month"), ("day", "Day"), ("txn_date", "Date"),
    ("txn_time", "Time"), ("amount_usd", "AmountUSD"), ("amount_vnd", "AmountVND"),
    ("use_chip", "UseChip"), ("merchant_name", "MerchantName"),
    ("merchant_city", "MerchantCity"), ("merchant_state", "MerchantState"),
    ("zip_code", "ZipCode"), ("mcc", "MCC"), ("errors", "Errors"), ("is_fraud", "IsFraud"),
]

# Headers of the landed CSV parts: the current layout, and the older one without
# the converted amount and the formatted date.
LANDED_CSV_HEADER = WIRE_KEYS + ["Amount_VND", "Date"]
OLD_LANDED_CSV_HEADER = list(WIRE_KEYS)

# The exchange-rate fallback used whenever a day has no usable rate document.
FALLBACK_RATE = "23000"
RATE_TYPE = T.DecimalType(14, 6)
USD_TYPE = T.DecimalType(12, 2)
VND_TYPE = T.DecimalType(20, 2)
USD_SUM_TYPE = T.DecimalType(22, 2)
VND_SUM_TYPE = T.DecimalType(30, 2)
