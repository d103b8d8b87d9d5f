"""Payments that were probably charged twice under different transaction ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.config import APPROVED, PAYMENT, REVERSAL

#: What two charges of the same purchase have in common.
SAME_CHARGE = ("user_id", "merchant_id", "currency", "amount")


def double_charges(silver_txn: DataFrame, max_days: int = 1) -> DataFrame:
    """Runs of equal approved payments, each at most ``max_days`` after the one before, and what is still to be paid back.

    Payments are gathered per day before they are put in order, so a run is found
    among days, however many payments a day holds.  A payment counts as
    reversed if an approved reversal in its currency names it.
    """
    approved = silver_txn.where(F.col("status") == APPROVED)
    # A set of currencies per payment keeps the join on the key by which payments are already spread.
    reversals = (approved.where((F.col("transaction_type") == REVERSAL) & F.col("reference_id").isNotNull())
                 .groupBy(F.col("reference_id").alias("transaction_id")).agg(F.collect_set("currency").alias("reversed_in")))
    payments = (approved.where(F.col("transaction_type") == PAYMENT).select("transaction_id", "transaction_date", *SAME_CHARGE)
                .join(reversals, "transaction_id", "left"))
    days = payments.groupBy(*SAME_CHARGE, "transaction_date").agg(
        F.collect_list("transaction_id").alias("ids"), F.count_if(F.array_contains("reversed_in", F.col("currency"))).alias("reversed"))
    by_date = Window.partitionBy(*SAME_CHARGE).orderBy("transaction_date")
    continues = F.date_diff("transaction_date", F.lag("transaction_date").over(by_date)) <= max_days
    runs = (days.withColumn("start", F.when(continues, None).otherwise(F.col("transaction_date")))
            .withColumn("first_date", F.last("start", ignorenulls=True).over(by_date)))
    grouped = runs.groupBy(*SAME_CHARGE, "first_date").agg(
        F.max("transaction_date").alias("last_date"), F.sum(F.size("ids")).alias("payment_count"),
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("transaction_ids"), F.sum("reversed").alias("reversed_count"))
    unpaid = F.greatest(F.col("payment_count") - 1 - F.col("reversed_count"), F.lit(0))
    return grouped.where("payment_count > 1").select(
        *SAME_CHARGE, "first_date", "last_date", "payment_count", "transaction_ids", "reversed_count",
        (F.col("amount") * unpaid.cast("decimal(19,0)")).cast("decimal(28,2)").alias("open_amount"))
