"""Laws that hold on the given tables."""

import os

import pytest
from pyspark.sql import functions as F

from payrisk.plans import batch, gold, star


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_silver_keys_unique_and_not_null(spark, base):
    for job, key in [(batch.silver_transactions, "transaction_id"), (batch.silver_merchants, "merchant_id"),
                     (batch.silver_users, "user_id")]:
        df = job(spark, base)
        assert df.count() == df.select(key).distinct().count()
        assert df.where(F.col(key).isNull()).count() == 0


def test_counts_sum_to_silver(spark, base):
    n = batch.silver_transactions(spark, base).count()
    for job in (gold.merchant_risk_kpis, gold.daily_reversal_rate, gold.user_channel_summary, star.fact_transactions):
        assert job(spark, base).agg(F.sum("transaction_count")).first()[0] == n
    kpis = gold.merchant_risk_kpis(spark, base)
    bad = kpis.where((F.col("payment_count") + F.col("reversal_count") + F.col("withdrawal_count")
                      != F.col("transaction_count"))
                     | (F.col("approved_count") + F.col("rejected_count") + F.col("pending_count")
                        != F.col("transaction_count")))
    assert bad.count() == 0


def test_file_report_accepts_silver(spark, base):
    report = batch.file_quality_report(spark, base)
    assert report.agg(F.sum("accepted")).first()[0] == batch.silver_transactions(spark, base).count()
    assert report.agg(F.sum("rows")).first()[0] == spark.read.parquet(f"{base}/txn_feed.parquet").count()


def test_quarantine_law(spark, base):
    q = batch.quarantine_all(spark, base)
    parts = [batch.quarantine_transactions, batch.quarantine_merchants, batch.quarantine_users]
    assert q.count() == sum(p(spark, base).count() for p in parts)
    masked = batch.masked_quarantine_users(spark, base)
    raw = spark.read.parquet(f"{base}/user_feed.parquet")
    emails = {r.email for r in raw.select("email").where("email is not null").collect() if len(r.email) > 5}
    assert not any(e in r.raw_record for r in masked.collect() for e in emails)


def test_gold_refresh_and_star_counts(spark, base):
    refresh = {r.table_name: r.row_count for r in gold.gold_refresh(spark, base).collect()}
    assert refresh["merchant_risk_kpis"] == gold.merchant_risk_kpis(spark, base).count()
    audit = {r.object_name: r.row_count for r in star.refresh_star(spark, base).collect()}
    assert audit["fact_transactions"] == star.fact_transactions(spark, base).count()
    assert audit["mv_daily_reversal_rate"] == star.rollup_daily(spark, base).count()
    assert len(audit) == 7
