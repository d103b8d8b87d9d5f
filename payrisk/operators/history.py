"""Every version of a merchant with the days it was valid, and the payments made under it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.config import MERCHANTS, REVERSAL
from payrisk.functions.exact import utc_date
from payrisk.sources.feeds import ARRIVAL_ORDER, FIELDS


def merchant_versions(valid_merchants: DataFrame) -> DataFrame:
    """Merchant versions with ``valid_from`` and ``valid_to`` (the last one is open: NULL).

    ``valid_merchants`` holds every valid merchant record with its landing
    position.  The last record of a day counts, and only a change of a business
    field opens a new period.  A merchant has at most one record per day left
    when its records are put in order.
    """
    fields = [f for f in FIELDS[MERCHANTS] if f != "merchant_id"]
    last = F.max(F.struct(*ARRIVAL_ORDER, F.struct(*fields).alias("version"))).alias("last")
    daily = (valid_merchants.groupBy("merchant_id", utc_date(F.col("landed_at")).alias("valid_from")).agg(last)
             .select("merchant_id", "valid_from", "last.version"))
    by_date = Window.partitionBy("merchant_id").orderBy("valid_from")
    changed = (daily.withColumn("before", F.lag("version").over(by_date))
               .where("before IS NULL OR NOT version <=> before"))
    return changed.select("merchant_id", *[F.col(f"version.{f}") for f in fields], "valid_from",
                          F.date_sub(F.lead("valid_from").over(by_date), 1).alias("valid_to"))


def merchant_history(valid_merchants: DataFrame, silver_txn: DataFrame) -> DataFrame:
    """Merchant versions with the number and amount of the transactions dated within each one's period.

    Transactions are added up per merchant and day first.  The start of a
    period and the days after it then stand in one order per merchant, where
    each day takes the last start before it; no day is compared with all periods.
    """
    versions = merchant_versions(valid_merchants)
    days = silver_txn.groupBy("merchant_id", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("transaction_type") == REVERSAL).alias("reversals"),
        F.sum("amount").alias("amount"))
    starts = versions.select("merchant_id", F.col("valid_from").alias("day"), F.col("valid_from").alias("start"))
    until_day = Window.partitionBy("merchant_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    covered = (days.unionByName(starts, allowMissingColumns=True)
               .withColumn("valid_from", F.last("start", ignorenulls=True).over(until_day))
               .where("valid_from IS NOT NULL").groupBy("merchant_id", "valid_from")
               .agg(*[F.sum(c).alias(c) for c in ("transactions", "reversals", "amount")]))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return versions.join(covered, ["merchant_id", "valid_from"], "left").select(
        *FIELDS[MERCHANTS], "valid_from", "valid_to", count("transactions").alias("transaction_count"),
        count("reversals").alias("reversal_count"),
        F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
