"""What daily totals would be if corrections that silver ignores counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.config import REJECTED, REVERSAL
from payrisk.sources.feeds import ARRIVAL_ORDER

TOTALS = ("count", "amount", "reversals", "rejected")


def restate_corrections(silver_txn: DataFrame, valid_transactions: DataFrame) -> DataFrame:
    """Days and currencies whose totals change when each transaction's latest valid record counts, not its first arrival.

    ``valid_transactions`` holds every valid record with its landing position.
    """
    fields = ("transaction_date", "currency", "amount", "transaction_type", "status")
    latest = (valid_transactions.groupBy("transaction_id").agg(F.max(F.struct(*ARRIVAL_ORDER, *fields)).alias("last"))
              .select(*[F.col(f"last.{f}") for f in fields]))
    both = silver_txn.select(*fields, F.lit("published").alias("side")).unionByName(latest.withColumn("side", F.lit("restated")))
    totals = []
    for side in ("published", "restated"):
        here = F.col("side") == side
        totals += [F.count_if(here).alias(f"{side}_count"),
                   F.coalesce(F.sum(F.when(here, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias(f"{side}_amount"),
                   F.count_if(here & (F.col("transaction_type") == REVERSAL)).alias(f"{side}_reversals"),
                   F.count_if(here & (F.col("status") == REJECTED)).alias(f"{side}_rejected")]
    same = F.lit(True)
    for total in TOTALS:
        same = same & (F.col(f"published_{total}") == F.col(f"restated_{total}"))
    return (both.groupBy("transaction_date", "currency").agg(*totals).where(~same)
            .select("transaction_date", "currency", *[f"{side}_{t}" for t in TOTALS for side in ("published", "restated")]))
