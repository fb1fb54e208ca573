"""Dashboard statistics over transactions.

Every statistic is a hash aggregation with partial (map-side) aggregation, so a hot user,
merchant or day is pre-summed inside each task before the shuffle; distinct counts use
Spark's two-phase distinct rewrite; the per-day ranking uses a two-level top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.cleaning import is_clean_flag
from cardflow.operators.ordered import top_k_per_group
from cardflow.schemas import USD_SUM_TYPE, VND_SUM_TYPE


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("txn_count")


def _usd_total() -> Column:
    return F.sum("amount_usd").cast(USD_SUM_TYPE).alias("total_usd")


def _vnd_total() -> Column:
    return F.sum("amount_vnd").cast(VND_SUM_TYPE).alias("total_vnd")


def spend_by(df: DataFrame, *keys: str) -> DataFrame:
    """Transactions and exact USD and VND totals per ``keys``."""
    return df.groupBy(*keys).agg(_count(), _usd_total(), _vnd_total())


def daily_user_spend(df: DataFrame) -> DataFrame:
    """Per (txn_date, user_id): txn_count, total_usd, total_vnd."""
    return spend_by(df, "txn_date", "user_id")


def added_up(sums: DataFrame, *keys: str) -> DataFrame:
    """Results of ``spend_by`` over parts of the rows, added up per ``keys``."""
    return sums.groupBy(*keys).agg(F.sum("txn_count").alias("txn_count"), F.sum("total_usd").cast(USD_SUM_TYPE).alias("total_usd"),
                                   F.sum("total_vnd").cast(VND_SUM_TYPE).alias("total_vnd"))


def merchant_daily(df: DataFrame) -> DataFrame:
    """Per (txn_date, merchant_name), names compared exactly."""
    return spend_by(df, "txn_date", "merchant_name")


def mcc_spend(df: DataFrame) -> DataFrame:
    """Per merchant category: transactions, distinct users, USD and VND totals."""
    return df.groupBy("mcc").agg(
        _count(), F.count_distinct("user_id").cast("bigint").alias("users"), _usd_total(), _vnd_total())


def state_spend(df: DataFrame) -> DataFrame:
    """Per merchant state, '' holding online sales and missing states."""
    return df.groupBy("merchant_state").agg(_count(), _usd_total())


def chip_usage(df: DataFrame) -> DataFrame:
    """Per (ingest_date, use_chip): count and share of the day's rows."""
    counts = df.groupBy("ingest_date", "use_chip").agg(_count())
    day = Window.partitionBy("ingest_date")
    return counts.withColumn(
        "share", (F.col("txn_count") / F.sum("txn_count").over(day)).cast("double"))


def error_names(errors: Column) -> Column:
    """The distinct error names of a comma-separated list, trimmed; '' and 'No' are dropped."""
    pieces = F.transform(F.split(errors, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+\z", ""))
    return F.array_distinct(F.filter(pieces, lambda p: (p != F.lit("")) & (p != F.lit("No"))))


def error_counts(df: DataFrame) -> DataFrame:
    """Per (ingest_date, error_name): rows naming that error."""
    return (df.select("ingest_date", F.explode(error_names(F.col("errors"))).alias("error_name"))
            .groupBy("ingest_date", "error_name").agg(_count()))


def hourly_profile(df: DataFrame) -> DataFrame:
    """Per hour of txn_time: count, exact USD total and average."""
    hour = F.substring(F.col("txn_time"), 1, 2).cast("int").alias("hour")
    return (df.groupBy(hour).agg(_count(), _usd_total())
            .withColumn("avg_usd", (F.col("total_usd") / F.col("txn_count")).cast("double")))


def card_span(df: DataFrame) -> DataFrame:
    """Per (user_id, card): first and last txn_date, transactions and distinct active days."""
    return df.groupBy("user_id", "card").agg(
        F.min("txn_date").alias("first_txn_date"), F.max("txn_date").alias("last_txn_date"),
        _count(), F.count_distinct("txn_date").cast("bigint").alias("active_days"))


def top_users(df: DataFrame, k: int = 10) -> DataFrame:
    """Per ingest_date, the ``k`` users with the highest USD spend (ties: smaller user_id)."""
    per_user = df.groupBy("ingest_date", "user_id").agg(_usd_total(), _count())
    ranked = top_k_per_group(per_user, "ingest_date", k, [F.col("total_usd").desc()],
                             [F.col("user_id").asc()], spread="user_id")
    return ranked.select("ingest_date", "rank", "user_id", "total_usd", "txn_count")


def calendar_rollup(df: DataFrame) -> DataFrame:
    """Totals per (year, month) of txn_date, per year, and overall, named by level."""
    rolled = (df.select(F.year("txn_date").alias("year"), F.month("txn_date").alias("month"),
                        "amount_usd", "amount_vnd")
              .rollup("year", "month")
              .agg(F.grouping_id().alias("_g"), _count(), _usd_total(), _vnd_total()))
    level = (F.when(F.col("_g") == 0, F.lit("month"))
             .when(F.col("_g") == 1, F.lit("year")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), F.col("year").cast("int"), F.col("month").cast("int"),
                         "txn_count", "total_usd", "total_vnd")


def approx_distinct_daily(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ingest_date, sketch estimates of distinct (user_id, card) pairs and of users."""
    return df.groupBy("ingest_date").agg(
        F.approx_count_distinct(F.xxhash64("user_id", "card"), rsd).cast("double").alias("cards_estimate"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_quantiles_daily(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ingest_date, the exact row count and sketch estimates of the median and 95th
    percentile of amount_usd (rank error at most 1/accuracy of the day's rows)."""
    q = F.percentile_approx("amount_usd", [0.5, 0.95], accuracy)
    return (df.groupBy("ingest_date").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("ingest_date", "n", F.col("_q")[0].cast("decimal(12,2)").alias("median_usd"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p95_usd")))


def fraud_share(parsed: DataFrame) -> DataFrame:
    """Per ingest_date over well-formed messages: fraud, clean, odd and missing flags."""
    flag = F.col("is_fraud")
    return (parsed.filter(~F.col("malformed")).groupBy("ingest_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(flag == F.lit("Yes")).cast("bigint").alias("fraud"),
        F.count_if(is_clean_flag(flag)).cast("bigint").alias("clean"),
        F.count_if(flag.isNotNull() & (flag != F.lit("Yes")) & (flag != F.lit("No"))).cast("bigint").alias("odd"),
        F.count_if(flag.isNull()).cast("bigint").alias("missing"))
        .withColumn("fraud_share", (F.col("fraud") / F.col("messages")).cast("double")))


def audit_counts(outcomes: DataFrame) -> DataFrame:
    """Per ingest_date: received, malformed, filtered, rejected, accepted, accepted_fallback."""
    o = F.col("outcome")
    return outcomes.groupBy("ingest_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("received"),
        F.count_if(o == "malformed").cast("bigint").alias("malformed"),
        F.count_if(o == "filtered").cast("bigint").alias("filtered"),
        F.count_if(o == "rejected").cast("bigint").alias("rejected"),
        F.count_if(o == "accepted").cast("bigint").alias("accepted"),
        F.count_if((o == "accepted") & (F.col("rate_source") == "fallback")).cast("bigint")
        .alias("accepted_fallback"))


def reject_reasons(refused: DataFrame) -> DataFrame:
    """Per (ingest_date, reason) over refused rows; a row counts once under each reason."""
    return (refused.select("ingest_date", F.explode("reasons").alias("reason"))
            .groupBy("ingest_date", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
