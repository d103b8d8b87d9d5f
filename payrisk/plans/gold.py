"""Gold jobs: risk marts, their refresh, and checks that read silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.config import AnomalyThresholds, MERCHANTS, TRANSACTIONS, USERS
from payrisk.operators import integrity, marts, silver, velocity
from payrisk.session import run_folder
from payrisk.storage import publishes, run_concurrently
from payrisk.sources.feeds import read_feed


def _silver(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    return silver.silver(read_feed(spark, base_dir, source), source)


@publishes
def merchant_risk_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily merchant-channel-currency risk KPIs."""
    return marts.merchant_risk_kpis(_silver(spark, base_dir, TRANSACTIONS), _silver(spark, base_dir, MERCHANTS))


@publishes
def daily_reversal_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily reversal and rejection rates by country, category, channel and currency."""
    return marts.daily_reversal_rate(_silver(spark, base_dir, TRANSACTIONS), _silver(spark, base_dir, MERCHANTS))


@publishes
def user_channel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and channel activity, rates and risk band."""
    return marts.user_channel_summary(_silver(spark, base_dir, TRANSACTIONS), _silver(spark, base_dir, USERS))


@publishes
def merchant_anomaly_candidates(spark: SparkSession, base_dir: str,
                                thresholds: AnomalyThresholds = AnomalyThresholds()) -> DataFrame:
    """Anomalous KPI rows, read back from the written KPI mart."""
    return marts.merchant_anomaly_candidates(merchant_risk_kpis(spark, base_dir), thresholds)


def write_gold(spark: SparkSession, base_dir: str, out_dir: str,
               thresholds: AnomalyThresholds = AnomalyThresholds()) -> dict[str, str]:
    """Recompute the four marts from silver snapshots into ``out_dir`` in dependency order.

    Silver is cut to a written snapshot first so the three marts do not each
    redo cleaning and deduplication.  The anomaly table reads the written KPI
    table; no path is read and overwritten in the same step.
    """
    snap = f"{out_dir}/_silver"
    run_concurrently(*[
        (lambda s=source: _silver(spark, base_dir, s).write.mode("overwrite").parquet(f"{snap}/{s}"))
        for source in (TRANSACTIONS, MERCHANTS, USERS)])
    txn, mer, usr = (spark.read.parquet(f"{snap}/{s}") for s in (TRANSACTIONS, MERCHANTS, USERS))
    paths = {name: f"{out_dir}/{name}" for name in
             ("merchant_risk_kpis", "daily_reversal_rate", "user_channel_summary", "merchant_anomaly_candidates")}
    run_concurrently(
        lambda: marts.merchant_risk_kpis(txn, mer).write.mode("overwrite").parquet(paths["merchant_risk_kpis"]),
        lambda: marts.daily_reversal_rate(txn, mer).write.mode("overwrite").parquet(paths["daily_reversal_rate"]),
        lambda: marts.user_channel_summary(txn, usr).write.mode("overwrite").parquet(paths["user_channel_summary"]))
    kpis = spark.read.parquet(paths["merchant_risk_kpis"])
    marts.merchant_anomaly_candidates(kpis, thresholds).write.mode("overwrite").parquet(
        paths["merchant_anomaly_candidates"])
    return paths


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of written tables, one aggregate per table."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the four marts and report their row counts."""
    out = run_folder(spark, "gold")
    return table_counts(spark, write_gold(spark, base_dir, out))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant and user ids of valid transactions with no valid record."""
    return integrity.orphan_references(_silver(spark, base_dir, TRANSACTIONS), _silver(spark, base_dir, MERCHANTS),
                                       _silver(spark, base_dir, USERS))


def reversal_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reversals matched to the transactions they reverse."""
    return integrity.reversal_reference_check(_silver(spark, base_dir, TRANSACTIONS))


def late_arrivals(spark: SparkSession, base_dir: str, min_days_late: int = 7) -> DataFrame:
    """Valid transactions that landed more than ``min_days_late`` days after their date."""
    feed = read_feed(spark, base_dir, TRANSACTIONS)
    accepted = silver.accepted(silver.deduplicated(feed, TRANSACTIONS), TRANSACTIONS)
    return integrity.late_arrivals(accepted, min_days_late)


def user_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and active day, counts, amounts and merchants over the last 1, 7 and 30 days."""
    return velocity.user_velocity(_silver(spark, base_dir, TRANSACTIONS))
