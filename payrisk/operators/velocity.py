"""How fast users spend: rolling activity per user and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days of the longest window, which also bounds how long a merchant counts as recent.
LONGEST = 30


def user_velocity(silver_txn: DataFrame) -> DataFrame:
    """Counts, amounts and merchants of each user over the last 1, 7 and 30 days, for each active day.

    Transactions are reduced to one row per user, merchant and day first, so
    a user's window holds days, not transactions.  Recent merchants are counted
    without gathering sets: each use of a merchant adds one on its day, and takes
    it back 30 days later or when the merchant is used again.
    """
    days = silver_txn.groupBy("user_id", "merchant_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    uses = Window.partitionBy("user_id", "merchant_id").orderBy("transaction_date")
    days = days.withColumns({"next_use": F.lead("transaction_date").over(uses),
                             "is_new": F.lag("transaction_date").over(uses).isNull().cast("long")})
    begun = days.select("user_id", "transaction_date", "n", "amount", "is_new", F.lit(1).alias("change"))
    ended = days.select("user_id", F.least(F.date_add("transaction_date", LONGEST), "next_use").alias("transaction_date"),
                        F.lit(0).alias("n"), F.lit(0).cast("decimal(28,2)").alias("amount"), F.lit(0).alias("is_new"),
                        F.lit(-1).alias("change"))
    daily = begun.union(ended).groupBy("user_id", "transaction_date").agg(
        F.sum("n").alias("count_1d"), F.sum("amount").cast("decimal(28,2)").alias("amount_1d"),
        F.sum("is_new").alias("new_merchants"), F.sum("change").alias("change"))
    in_order = Window.partitionBy("user_id").orderBy(F.unix_date("transaction_date"))
    last = lambda n: in_order.rangeBetween(1 - n, 0)
    money = lambda n: F.sum("amount_1d").over(last(n)).cast("decimal(28,2)")
    return (daily.select(
        "user_id", "transaction_date", "count_1d", F.sum("count_1d").over(last(7)).alias("count_7d"),
        F.sum("count_1d").over(last(LONGEST)).alias("count_30d"), "amount_1d", money(7).alias("amount_7d"),
        money(LONGEST).alias("amount_30d"),
        F.sum("change").over(in_order.rangeBetween(Window.unboundedPreceding, 0)).alias("merchants_30d"), "new_merchants")
        .where("count_1d > 0"))
