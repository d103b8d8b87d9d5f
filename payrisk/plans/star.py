"""Star-schema jobs: dimensions, fact, rollups and the refresh with its row-count audit."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.config import MERCHANTS, TRANSACTIONS, USERS
from payrisk.operators import star
from payrisk.plans.gold import _silver
from payrisk.session import run_folder
from payrisk.storage import publishes, run_concurrently


@publishes
def dim_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant dimension."""
    return star.dim_merchant(_silver(spark, base_dir, MERCHANTS))


def preferred_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's most used channel."""
    return star.preferred_channel(_silver(spark, base_dir, TRANSACTIONS))


@publishes
def dim_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """User dimension with preferred channel."""
    return star.dim_user(_silver(spark, base_dir, USERS), _silver(spark, base_dir, TRANSACTIONS))


@publishes
def dim_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel dimension."""
    return star.dim_channel(_silver(spark, base_dir, TRANSACTIONS))


@publishes
def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension over observed business dates."""
    return star.dim_date(_silver(spark, base_dir, TRANSACTIONS))


@publishes
def fact_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregated transaction fact."""
    return star.fact_transactions(_silver(spark, base_dir, TRANSACTIONS))


def write_star(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Build all seven star tables under ``out_dir`` in dependency order; returns their paths.

    Dimensions and the fact come from one written silver snapshot; the rollups
    read the written fact and merchant dimension.  Creating and refreshing are
    the same call: every table is replaced.
    """
    snap = f"{out_dir}/_silver"
    run_concurrently(*[
        (lambda s=source: _silver(spark, base_dir, s).write.mode("overwrite").parquet(f"{snap}/{s}"))
        for source in (TRANSACTIONS, MERCHANTS, USERS)])
    txn, mer, usr = (spark.read.parquet(f"{snap}/{s}") for s in (TRANSACTIONS, MERCHANTS, USERS))
    paths = {name: f"{out_dir}/{name}" for name in star.STAR_TABLES}
    built = {
        "dim_merchant": star.dim_merchant(mer), "dim_user": star.dim_user(usr, txn),
        "dim_channel": star.dim_channel(txn), "dim_date": star.dim_date(txn),
        "fact_transactions": star.fact_transactions(txn),
    }
    run_concurrently(*[(lambda n=name, df=df: df.write.mode("overwrite").parquet(paths[n]))
                       for name, df in built.items()])
    fact = spark.read.parquet(paths["fact_transactions"])
    dim_m = spark.read.parquet(paths["dim_merchant"])
    run_concurrently(
        lambda: star.rollup_merchant_channel(fact, dim_m).write.mode("overwrite").parquet(
            paths["mv_risk_by_merchant_channel"]),
        lambda: star.rollup_daily(fact, dim_m).write.mode("overwrite").parquet(paths["mv_daily_reversal_rate"]))
    return paths


def _write_fact_and_merchants(spark: SparkSession, base_dir: str) -> str:
    """Write the fact and the merchant dimension (concurrently) for a rollup to read back."""
    out = run_folder(spark, "star")
    run_concurrently(
        lambda: star.fact_transactions(_silver(spark, base_dir, TRANSACTIONS)).write.mode("overwrite").parquet(
            f"{out}/fact_transactions"),
        lambda: star.dim_merchant(_silver(spark, base_dir, MERCHANTS)).write.mode("overwrite").parquet(
            f"{out}/dim_merchant"))
    return out


@publishes
def rollup_merchant_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant-channel rollup, computed from the written fact and merchant dimension."""
    out = _write_fact_and_merchants(spark, base_dir)
    return star.rollup_merchant_channel(spark.read.parquet(f"{out}/fact_transactions"),
                                        spark.read.parquet(f"{out}/dim_merchant"))


@publishes
def rollup_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rollup, computed from the written fact and merchant dimension."""
    out = _write_fact_and_merchants(spark, base_dir)
    return star.rollup_daily(spark.read.parquet(f"{out}/fact_transactions"), spark.read.parquet(f"{out}/dim_merchant"))


def refresh_star(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create or refresh the star schema, append the row-count audit, and return the audit rows."""
    out = out_dir or run_folder(spark, "star")
    paths = write_star(spark, base_dir, out)
    stamp = F.lit(datetime.now(timezone.utc)).cast("timestamp")
    audit = star.row_count_audit({name: spark.read.parquet(p) for name, p in paths.items()}, clock=stamp)
    audit.write.mode("append").parquet(f"{out}/row_count_audit")
    return spark.read.parquet(f"{out}/row_count_audit").where(F.col("refresh_timestamp") == stamp)


def row_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the seven star tables after a refresh."""
    return refresh_star(spark, base_dir)
