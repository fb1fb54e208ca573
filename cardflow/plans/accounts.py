"""Reports on cards and users: monthly statements, spend by user group, and the history before a fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.config import DEFAULT_SETTINGS, RunSettings
from cardflow.operators import cleanup, loading, reports, validate
from cardflow.plans import inputs
from cardflow.schemas import FIELD_NAMES, USD_SUM_TYPE, VND_SUM_TYPE
from cardflow.session import work_dir
from cardflow.sources import warehouse as wh
from cardflow.sources.tables import WAREHOUSE_TXN, read_table, table_path

CARD = ["user_id", "card"]
# What a case file needs of each transaction.
CASE_COLUMNS = [*loading.LINEAGE, *CARD, "txn_date", "txn_time", "amount_usd", "merchant_name", "is_fraud"]


def _usd(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(USD_SUM_TYPE)


def monthly_statements(table: DataFrame) -> DataFrame:
    """Per card and month: transactions, money spent and refunded, and the balance since the card's first month.

    Every month from a card's first to its last has a row. Each source message counts once.
    """
    amount = F.col("amount_usd")
    months = (loading.first_inserts(table).groupBy(*CARD, F.trunc("txn_date", "month").alias("month_start"))
              .agg(F.count("*").alias("txn_count"), F.sum(F.when(amount > 0, amount)).alias("spent"), F.sum(F.when(amount < 0, -amount)).alias("refunded")))
    span = F.sequence(F.min("month_start"), F.max("month_start"), F.expr("interval 1 month"))
    every = months.groupBy(*CARD).agg(span.alias("months")).select(*CARD, F.explode("months").alias("month_start"))
    filled = every.join(months, [*CARD, "month_start"], "left").select(
        *CARD, "month_start", F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        _usd(F.col("spent")).alias("spent_usd"), _usd(F.col("refunded")).alias("refunded_usd"))
    so_far = Window.partitionBy(*CARD).orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("balance_usd", F.sum(F.col("spent_usd") - F.col("refunded_usd")).over(so_far).cast(USD_SUM_TYPE))


def group_spend(table: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Users, active users and their spend per market segment and nation.

    Transactions are added up per user before they meet the user file, so a busy user is one row there. Users
    missing from the file, and nations that are unknown, have null groups.
    """
    spend = reports.spend_by(table, "user_id")
    named = customers.join(nations, customers.c_nationkey == nations.n_nationkey, "left").select(
        F.col("c_custkey").alias("user_id"), F.col("c_mktsegment").alias("segment"), F.col("n_name").alias("nation"))
    return (named.join(spend, "user_id", "full").groupBy("segment", "nation")
            .agg(F.count("*").alias("users"), F.count("txn_count").alias("active_users"), F.coalesce(F.sum("txn_count"), F.lit(0)).alias("txn_count"),
                 _usd(F.sum("total_usd")).alias("total_usd"), F.coalesce(F.sum("total_vnd"), F.lit(0)).cast(VND_SUM_TYPE).alias("total_vnd")))


def _before(rows: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """For every (keys, txn_date, txn_time) in ``rows``, ``sums`` over the rows at an earlier date or time.

    Rows are added up per minute and per day first, so a card with very many rows is never sorted in one
    task: a window sees its days, or the minutes of one day.
    """
    minutes = rows.groupBy(*keys, "txn_date", "txn_time").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    days = minutes.groupBy(*keys, "txn_date").agg(*[F.sum(n).alias(n) for n in sums])
    earlier_days = Window.partitionBy(*keys).orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier_today = Window.partitionBy(*keys, "txn_date").orderBy("txn_time").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "txn_date", *[F.sum(n).over(earlier_days).alias(f"_{n}") for n in sums],
                          F.max(F.when(F.col("txns") > 0, F.col("txn_date"))).over(earlier_days).alias("_last"))
    today = minutes.select(*keys, "txn_date", "txn_time", *[F.sum(n).over(earlier_today).alias(n) for n in sums])
    total = {n: F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col(f"_{n}"), F.lit(0)) for n in sums}
    return today.join(carried, [*keys, "txn_date"]).select(
        *keys, "txn_date", "txn_time", *[c.alias(n) for n, c in total.items()],
        F.when(F.col("txns") > 0, F.col("txn_date")).otherwise(F.col("_last")).alias("last_txn_date"))


def fraud_cases(rows: DataFrame) -> DataFrame:
    """Every fraudulent row of cleaned transactions with what the same card did before it.

    ``rows`` is read several times and should be materialised. Only cards, and merchants of a card, that have
    a fraud are added up.
    """
    clean, fraud = (F.col("is_fraud") == flag for flag in ("No", "Yes"))
    txns = clean.cast("long")
    cases = rows.filter(fraud)

    def concerned(keys: list[str]) -> DataFrame:
        return rows.join(cases.select(*keys).distinct(), keys, "left_semi")

    card = _before(concerned(CARD), CARD, {"txns": txns, "usd": F.when(clean, F.col("amount_usd")).otherwise(0), "frauds": fraud.cast("long")})
    at_merchant = [*CARD, "merchant_name"]
    merchant = _before(concerned(at_merchant), at_merchant, {"txns": txns}).withColumnRenamed("txns", "same_merchant").drop("last_txn_date")
    judged = cases.join(card, [*CARD, "txn_date", "txn_time"]).join(merchant, [*at_merchant, "txn_date", "txn_time"])
    return judged.select("src_partition", "src_offset", *CARD, "txn_date", "txn_time", "amount_usd", "merchant_name",
                        F.col("txns").alias("earlier_txns"), _usd(F.col("usd")).alias("earlier_usd"), "last_txn_date",
                        "same_merchant", F.col("frauds").alias("earlier_frauds"))


def card_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_statements(wh.read_warehouse(spark, table_path(tables_dir, WAREHOUSE_TXN)))


def spend_by_user_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend by segment and nation; the customer table is the user file."""
    table = wh.read_warehouse(spark, table_path(tables_dir, WAREHOUSE_TXN))
    return group_spend(table, read_table(spark, tables_dir, "customer"), read_table(spark, tables_dir, "nation"))


def fraud_case_file(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The case file of every fraudulent transaction in the message log."""
    parsed = cleanup.parsed_messages(inputs.messages(spark, tables_dir), settings.zone)
    flagged = parsed.filter(~F.col("malformed") & F.col("is_fraud").isin("Yes", "No")).select(*FIELD_NAMES, *loading.LINEAGE, "ingest_date")
    rated = cleanup.attach_rate(flagged, inputs.daily_rates(spark, tables_dir, settings))
    accepted = validate.accepted_rows(cleanup.normalised(rated)).select(*CASE_COLUMNS)
    # Written once, so that each message is parsed once for all the sums.
    staging = work_dir(spark, "flagged_transactions")
    accepted.write.parquet(staging)
    return fraud_cases(spark.read.schema(accepted.schema).parquet(staging))


CARD_MONTHLY_STATEMENT_SQL = """
WITH months AS (
    SELECT user_id, card, date_trunc('month', txn_date) AS month_start, count(*) AS n,
        sum(amount_usd) FILTER (WHERE amount_usd > 0) AS spent, -sum(amount_usd) FILTER (WHERE amount_usd < 0) AS refunded
    FROM (SELECT * FROM warehouse_txn QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY transaction_id) = 1)
    GROUP BY ALL),
every AS (
    SELECT user_id, card, CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM months GROUP BY user_id, card)
SELECT user_id, card, month_start, coalesce(n, 0) AS txn_count, coalesce(spent, 0) AS spent_usd, coalesce(refunded, 0) AS refunded_usd,
    sum(coalesce(spent, 0) - coalesce(refunded, 0)) OVER (PARTITION BY user_id, card ORDER BY month_start) AS balance_usd
FROM every LEFT JOIN months USING (user_id, card, month_start)"""
SPEND_BY_USER_GROUP_SQL = """
WITH people AS (SELECT c_custkey AS user_id FROM customer UNION SELECT user_id FROM warehouse_txn)
SELECT c_mktsegment AS segment, n_name AS nation, count(DISTINCT p.user_id) AS users, count(DISTINCT w.user_id) AS active_users,
    count(w.user_id) AS txn_count, coalesce(sum(amount_usd), 0) AS total_usd, coalesce(sum(amount_vnd), 0) AS total_vnd
FROM people p LEFT JOIN customer ON c_custkey = p.user_id LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN warehouse_txn w ON w.user_id = p.user_id
GROUP BY ALL"""
FRAUD_CASE_FILE_SQL = inputs.with_cleanup(""", flagged AS (
    SELECT * FROM (SELECT *, list_filter([""" + inputs.REFUSALS_SQL + """], lambda x: x IS NOT NULL) AS refusals
        FROM cleaned WHERE is_fraud IN ('Yes', 'No')) WHERE len(refusals) = 0)
SELECT f.src_partition, f.src_offset, f.user_id, f.card, f.txn_date, f.txn_time, f.amount_usd, f.merchant_name,
    count(*) FILTER (WHERE e.is_fraud = 'No') AS earlier_txns, coalesce(sum(e.amount_usd) FILTER (WHERE e.is_fraud = 'No'), 0) AS earlier_usd,
    max(e.txn_date) FILTER (WHERE e.is_fraud = 'No') AS last_txn_date,
    count(*) FILTER (WHERE e.is_fraud = 'No' AND e.merchant_name = f.merchant_name) AS same_merchant,
    count(*) FILTER (WHERE e.is_fraud = 'Yes') AS earlier_frauds
FROM flagged f LEFT JOIN flagged e ON e.user_id = f.user_id AND e.card = f.card AND (e.txn_date, e.txn_time) < (f.txn_date, f.txn_time)
WHERE f.is_fraud = 'Yes' GROUP BY ALL""")
