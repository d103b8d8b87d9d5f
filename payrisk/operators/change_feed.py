"""What each monthly update inserted, changed and deleted in the daily reversal mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.config import REJECTED, REVERSAL
from payrisk.functions.exact import utc_date
from payrisk.operators.marts import amounts_and_rates

MART_KEY = ("transaction_date", "country", "category", "channel", "currency")
SUMS = {"transaction_count": "long", "reversal_count": "long", "rejected_count": "long", "_sum_amount": "decimal(28,2)"}


def landing_month(landed_at: Column) -> Column:
    """First day of the UTC month in which a row landed."""
    return F.trunc(utc_date(landed_at), "MM")


def monthly_moves(landed_txn: DataFrame, landed_merchants: DataFrame) -> DataFrame:
    """What to add to each mart row's sums in each month.  Both inputs are silver rows with ``landed_at``.

    Transactions count where no country and category are known until their
    merchant is valid; in that month they leave there and count under the merchant's own.
    """
    month = landing_month(F.col("landed_at"))
    arrived = landed_txn.groupBy("transaction_date", "merchant_id", "channel", "currency", month.alias("landed_in")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count_if(F.col("transaction_type") == REVERSAL).alias("reversal_count"),
        F.count_if(F.col("status") == REJECTED).alias("rejected_count"), F.sum("amount").cast("decimal(28,2)").alias("_sum_amount"))
    merchants = landed_merchants.select("merchant_id", F.struct("country", "category").alias("known"), month.alias("known_from"))
    unknown = F.lit(None).cast(merchants.schema["known"].dataType)
    move = lambda when, place, sign: F.struct(when.alias("update_month"), place.alias("place"), F.lit(sign).alias("sign"))
    landed_in, known_from, known = F.col("landed_in"), F.col("known_from"), F.col("known")
    moves = F.when(known_from > landed_in, F.array(move(landed_in, unknown, 1), move(known_from, unknown, -1), move(known_from, known, 1))
                   ).otherwise(F.array(move(landed_in, known, 1)))
    signed = lambda c: F.when(F.col("move.sign") < 0, -F.col(c)).otherwise(F.col(c)).alias(c)
    spread = arrived.join(merchants, "merchant_id", "left").withColumn("move", F.explode(moves)).select(
        "transaction_date", "move.place.country", "move.place.category", "channel", "currency", "move.update_month", *map(signed, SUMS))
    return _summed(spread, *MART_KEY, "update_month")


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()])


def moved_mart(mart: DataFrame, moves: DataFrame) -> DataFrame:
    """The mart's sums after the moves."""
    return _summed(mart.select(*MART_KEY, *SUMS).unionByName(moves.drop("update_month")), *MART_KEY).where("transaction_count > 0")


def mart_changes(mart: DataFrame, moves: DataFrame) -> DataFrame:
    """Each month's inserted, updated and deleted rows, when the moves are applied to the mart month by month."""
    start = mart.select(*MART_KEY, F.lit(None).cast("date").alias("update_month"), *SUMS)
    until_now = Window.partitionBy(*MART_KEY).orderBy(F.asc_nulls_first("update_month")).rowsBetween(Window.unboundedPreceding, 0)
    steps = start.unionByName(moves).withColumns({f"{c}_now": F.sum(c).over(until_now) for c in SUMS})
    changed = " OR ".join(f"{c} <> 0" for c in SUMS)
    gone, is_new = F.col("transaction_count_now") == 0, F.col("transaction_count_now") == F.col("transaction_count")
    kind = F.when(gone, "delete").when(is_new, "insert").otherwise("update")
    shown = steps.where(F.col("update_month").isNotNull() & F.expr(changed)).select(
        "update_month", kind.alias("change_type"), *MART_KEY,
        *[F.when(gone, -F.col(c)).otherwise(F.col(f"{c}_now")).cast(t).alias(c) for c, t in SUMS.items()])
    return amounts_and_rates(shown).select(
        "update_month", "change_type", *MART_KEY, "transaction_count", "reversal_count", "rejected_count",
        "total_amount", "avg_amount", "reversal_rate", "rejected_rate")
