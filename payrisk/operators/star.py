"""Star schema: dimensions, the aggregated transaction fact and its rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk import config as cfg
from payrisk.functions.exact import half_up_ratio, mean_cents_half_up, ratio_4dp, units_to_double
from payrisk.operators.marts import KPI_COUNTS, _counts

STAR_TABLES = ("dim_merchant", "dim_user", "dim_channel", "dim_date", "fact_transactions",
               "mv_risk_by_merchant_channel", "mv_daily_reversal_rate")


def _now(clock: Column | None) -> Column:
    return clock if clock is not None else F.current_timestamp()


def dim_merchant(silver_merchants: DataFrame, clock: Column | None = None) -> DataFrame:
    """Merchant dimension: valid merchants, status renamed merchant_status."""
    return silver_merchants.where(F.col("merchant_id").isNotNull()).select(
        "merchant_id", "merchant_name", "category", "country", "affiliation_date",
        F.col("status").alias("merchant_status"), "risk_level", _now(clock).alias("mv_created_at"))


def preferred_channel(silver_txn: DataFrame) -> DataFrame:
    """Each user's most used channel, ties going to the alphabetically first channel.

    Counting per (user, channel) first leaves at most one row per channel per
    user, so the top-1 window sorts a handful of rows per user however heavy the user is.
    """
    counts = (silver_txn.where(F.col("user_id").isNotNull() & F.col("channel").isNotNull())
              .groupBy("user_id", "channel").agg(F.count(F.lit(1)).alias("channel_transactions")))
    w = Window.partitionBy("user_id").orderBy(F.desc("channel_transactions"), F.asc("channel"))
    return (counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select("user_id", F.col("channel").alias("preferred_channel"), "channel_transactions"))


def dim_user(silver_users: DataFrame, silver_txn: DataFrame, clock: Column | None = None) -> DataFrame:
    """User dimension: valid users with their preferred channel, or sin_canal without transactions."""
    top = preferred_channel(silver_txn).select("user_id", "preferred_channel")
    users = silver_users.where(F.col("user_id").isNotNull()).select(
        "user_id", "full_name", "document_id", "email", "phone", "country", "segment", "registration_date")
    return (users.join(top, "user_id", "left")
            .withColumn("preferred_channel", F.coalesce("preferred_channel", F.lit(cfg.NO_CHANNEL)))
            .withColumn("mv_created_at", _now(clock)))


def dim_channel(silver_txn: DataFrame, clock: Column | None = None) -> DataFrame:
    """Channel dimension: each observed channel with its description."""
    desc = F.lit(cfg.UNKNOWN_CHANNEL_DESCRIPTION)
    for code, text in reversed(cfg.CHANNEL_DESCRIPTIONS):
        desc = F.when(F.col("channel") == code, F.lit(text)).otherwise(desc)
    return (silver_txn.where(F.col("channel").isNotNull()).select("channel").distinct()
            .select("channel", desc.alias("channel_description"), _now(clock).alias("mv_created_at")))


def dim_date(silver_txn: DataFrame, clock: Column | None = None) -> DataFrame:
    """Calendar attributes of each business date observed in valid transactions (no gap filling)."""
    d = F.col("date_id")
    return (silver_txn.where(F.col("transaction_date").isNotNull())
            .select(F.col("transaction_date").alias("date_id")).distinct()
            .select(d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                    F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week_of_year"),
                    F.dayofmonth(d).alias("day"), F.dayofweek(d).alias("day_of_week"),
                    F.date_format(d, "EEEE").alias("day_name"), _now(clock).alias("mv_created_at")))


def fact_transactions(silver_txn: DataFrame, clock: Column | None = None) -> DataFrame:
    """Aggregated fact per (day, merchant, user, channel, currency) with a score from unrounded inputs."""
    agg = silver_txn.groupBy(F.col("transaction_date").alias("date_id"), "merchant_id", "user_id",
                             "channel", "currency").agg(*_counts(), F.sum("amount").alias("_sum"))
    n = F.col("transaction_count")
    # Amount factor from the exact mean: sum >= 1000 n gives 1, sum >= 500 n gives 0.5 (in 10^-4 units x 0.2).
    factor_part = (F.when(F.col("_sum") >= n * 1000, F.lit(2000))
                   .when(F.col("_sum") >= n * 500, F.lit(1000)).otherwise(F.lit(0)))
    numerator = F.col("reversal_count") * 5000 + F.col("rejected_count") * 3000 + factor_part * n
    return agg.select(
        "date_id", "merchant_id", "user_id", "channel", "currency", *KPI_COUNTS,
        F.col("_sum").cast("decimal(29,2)").alias("total_amount"),
        mean_cents_half_up(F.col("_sum"), n).cast("decimal(19,2)").alias("avg_amount"),
        units_to_double(ratio_4dp(F.col("reversal_count"), n)).alias("reversal_rate"),
        units_to_double(ratio_4dp(F.col("rejected_count"), n)).alias("rejected_rate"),
        units_to_double(half_up_ratio(numerator, n)).alias("risk_score"),
        _now(clock).alias("mv_created_at"),
    )


def rollup_merchant_channel(fact: DataFrame, dim_merch: DataFrame, clock: Column | None = None) -> DataFrame:
    """Merchant-channel rollup of the fact: sums, unweighted mean of means, mean score and band.

    The fact is reduced to (merchant, channel) before the join to the merchant
    dimension; the dimension attributes depend on merchant_id only.
    """
    score_units = F.round(F.col("risk_score") * 10_000).cast("long")
    counts = ["transaction_count", "payment_count", "reversal_count", "withdrawal_count",
              "approved_count", "rejected_count"]
    per = fact.groupBy("merchant_id", "channel").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.sum("total_amount").alias("_total"),
        F.sum("avg_amount").alias("_sum_avg"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(score_units).alias("_score_units"),
        F.count(score_units).alias("_scored_rows"),
    )
    joined = per.join(dim_merch.select("merchant_id", "merchant_name", "category", "country"), "merchant_id", "left")
    n = F.col("transaction_count")
    mean_score = half_up_ratio(F.col("_score_units"), F.col("_scored_rows"))
    rows = F.col("_scored_rows")
    level = (F.when(F.col("_score_units") >= rows * 7000, F.lit(cfg.HIGH_BAND))
             .when(F.col("_score_units") >= rows * 4000, F.lit(cfg.MEDIUM_BAND))
             .otherwise(F.lit(cfg.LOW_BAND)))
    return joined.select(
        "merchant_id", "merchant_name", "category", "country", "channel", *counts,
        F.col("_total").cast("decimal(38,2)").alias("total_amount"),
        mean_cents_half_up(F.col("_sum_avg"), F.col("_rows")).cast("decimal(20,2)").alias("avg_amount"),
        units_to_double(ratio_4dp(F.col("reversal_count"), n)).alias("reversal_rate"),
        units_to_double(ratio_4dp(F.col("rejected_count"), n)).alias("rejected_rate"),
        units_to_double(mean_score).alias("avg_risk_score"),
        level.alias("calculated_risk_level"),
        _now(clock).alias("mv_created_at"),
    )


def rollup_daily(fact: DataFrame, dim_merch: DataFrame, clock: Column | None = None) -> DataFrame:
    """Daily rollup of the fact by merchant country, channel and currency."""
    per = fact.groupBy("date_id", "merchant_id", "channel", "currency").agg(
        F.sum("transaction_count").alias("transaction_count"), F.sum("reversal_count").alias("reversal_count"),
        F.sum("total_amount").alias("_total"))
    joined = per.join(dim_merch.select("merchant_id", "country"), "merchant_id", "left")
    rolled = joined.groupBy("date_id", "country", "channel", "currency").agg(
        F.sum("transaction_count").alias("transaction_count"), F.sum("reversal_count").alias("reversal_count"),
        F.sum("_total").alias("_total"))
    return rolled.select(
        "date_id", "country", "channel", "currency", "transaction_count", "reversal_count",
        F.col("_total").cast("decimal(38,2)").alias("total_amount"),
        units_to_double(ratio_4dp(F.col("reversal_count"), F.col("transaction_count"))).alias("reversal_rate"),
        _now(clock).alias("mv_created_at"),
    )


def row_count_audit(tables: dict[str, DataFrame], clock: Column | None = None) -> DataFrame:
    """(refresh_timestamp, object_name, row_count) for each named table, one timestamp for all."""
    parts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count")
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(_now(clock).alias("refresh_timestamp"), "object_name", "row_count")
