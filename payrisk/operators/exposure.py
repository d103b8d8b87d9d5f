"""Merchants after whose first purchase users meet more rejected payments elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.config import APPROVED, REJECTED
from payrisk.functions.exact import ratio_4dp, units_to_double


def compromise_points(silver_txn: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, its users who met a rejection at another merchant in the ``days`` before and after their first purchase.

    Whether some other merchant rejected a user within a span of days follows
    from the smallest and the largest id among the merchants that did: only if
    both are the merchant itself was there no other.  So a user's window holds one
    row per day, and purchases are never compared with rejections one by one.
    """
    visits = silver_txn.groupBy("user_id", "merchant_id").agg(
        F.min(F.when(F.col("status") == APPROVED, F.col("transaction_date"))).alias("transaction_date")).where("transaction_date IS NOT NULL")
    rejecting = F.when(F.col("status") == REJECTED, F.col("merchant_id"))
    daily = silver_txn.groupBy("user_id", "transaction_date").agg(F.min(rejecting).alias("least"), F.max(rejecting).alias("greatest"))
    in_order = Window.partitionBy("user_id").orderBy(F.unix_date("transaction_date"))
    spans = {"before": in_order.rangeBetween(-days, -1), "after": in_order.rangeBetween(1, days)}
    around = daily.select("user_id", "transaction_date", *[
        f(c).over(span).alias(f"{c}_{side}") for side, span in spans.items() for f, c in ((F.min, "least"), (F.max, "greatest"))])
    hit = lambda side: F.count_if((F.col(f"least_{side}") != F.col("merchant_id")) | (F.col(f"greatest_{side}") != F.col("merchant_id")))
    return (visits.join(around, ["user_id", "transaction_date"]).groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("exposed_users"), hit("before").alias("hit_before"), hit("after").alias("hit_after"))
            .withColumn("excess_rate", _signed_rate(F.col("hit_after") - F.col("hit_before"), F.col("exposed_users"))))


def _signed_rate(difference: Column, total: Column) -> Column:
    """difference / total, rounded to 4 places, halves away from zero."""
    size = units_to_double(ratio_4dp(F.abs(difference), total))
    return F.when(difference < 0, -size).otherwise(size)
