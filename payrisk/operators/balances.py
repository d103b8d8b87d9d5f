"""What is left of a payment after its reversals, reversals of reversals included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.config import APPROVED, REVERSAL
from payrisk.operators.graph import chain_ends, join_counted
from payrisk.storage import snapshot


def reversal_links(approved: DataFrame) -> DataFrame:
    """Each reversal (``id``) with the transaction of the same currency that it reverses (``to``).

    ``ended`` tells that this one is no reversal itself.
    """
    reversals = approved.where(F.col("transaction_type") == REVERSAL).select(
        F.col("transaction_id").alias("id"), F.struct(F.col("reference_id").alias("id"), "currency").alias("reversed"))
    asked = reversals.groupBy("reversed").agg(F.count(F.lit(1)).alias("n"))
    found = approved.select(F.struct(F.col("transaction_id").alias("id"), "currency").alias("reversed"),
                            (F.col("transaction_type") != REVERSAL).alias("ended")).join(asked, "reversed")
    return join_counted(reversals, found, "reversed", reversals.count()).select("id", F.col("reversed.id").alias("to"), "ended")


def payment_balances(silver_txn: DataFrame) -> DataFrame:
    """Approved payments and withdrawals with at least one reversal, and the amount that is left of them.

    A reversal takes its amount away, a reversal of that one gives it back, and
    so on.  Reversals whose chain breaks off or runs in a circle count nowhere.
    """
    approved = snapshot(silver_txn.where(F.col("status") == APPROVED).select(
        "transaction_id", "user_id", "merchant_id", "currency", "amount", "transaction_type", "reference_id"), "approved")
    ends = chain_ends(reversal_links(approved))
    change = F.when(F.col("steps") % 2 == 1, -F.col("amount")).otherwise(F.col("amount"))
    per_origin = (approved.select(F.col("transaction_id").alias("id"), "amount").join(ends, "id")
                  .groupBy(F.col("end").alias("transaction_id"))
                  .agg(F.count(F.lit(1)).alias("reversal_count"), F.sum(change).alias("change")))
    net = (F.col("amount") + F.col("change")).cast("decimal(28,2)")
    return (approved.join(per_origin, "transaction_id")
            .select("transaction_id", "user_id", "merchant_id", "currency", "amount", "reversal_count",
                    net.alias("net_amount"), (net < 0).alias("over_reversed")))
