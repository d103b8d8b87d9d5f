"""Days on which a merchant has more reversals or rejections than its own recent history explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.config import REJECTED, REVERSAL

#: Chances are doubles: one that equals the limit exactly may be computed a hair above it.
ROUNDING = 1e-9


def chance_of_at_least(found: Column, drawn: Column, marked: Column, total: Column) -> Column:
    """The probability that ``drawn`` of ``total`` rows, ``marked`` of which are marked, hold at least ``found`` marked ones.

    Counts are weighed relative to the likeliest one, each weight following from its
    neighbour's, up and down from there.  Counts so far away that their weight is
    zero as a double are left out, so the number of steps grows with the
    square root of the rows drawn.
    """
    drawn, marked, total = (c.cast("double") for c in (drawn, marked, total))
    lowest, highest = F.greatest(F.lit(0.0), drawn + marked - total), F.least(drawn, marked)
    likeliest = F.floor((drawn + 1) * (marked + 1) / (total + 2)).cast("double")
    reach = F.ceil(40 * F.sqrt(drawn * marked / total) + 500)
    share = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("all"), F.lit(0.0).alias("enough"))

    def weighed(steps: Column, ratio) -> Column:
        def step(so_far: Column, count: Column) -> Column:
            weight = so_far["weight"] * ratio(count.cast("double"))
            return F.struct(weight.alias("weight"), (so_far["all"] + weight).alias("all"),
                            (so_far["enough"] + F.when(count >= found, weight).otherwise(0.0)).alias("enough"))
        return F.aggregate(steps, share, step)

    def counts(first: Column, last: Column) -> Column:
        first, last = first.cast("long"), last.cast("long")
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    above = weighed(counts(likeliest + 1, F.least(highest, likeliest + reach)),
                    lambda x: (marked - x + 1) * (drawn - x + 1) / (x * (total - marked - drawn + x)))
    below = weighed(F.reverse(counts(F.greatest(lowest, likeliest - reach), likeliest - 1)),
                    lambda x: (x + 1) * (total - marked - drawn + x + 1) / ((marked - x) * (drawn - x)))
    parts = F.struct(above.alias("above"), below.alias("below"))
    chance = F.transform(F.array(parts), lambda p: (
        (p["above"]["enough"] + p["below"]["enough"] + F.when(likeliest >= found, 1.0).otherwise(0.0))
        / (p["above"]["all"] + p["below"]["all"] + 1)))[0]
    return F.when(found <= lowest, F.lit(1.0)).otherwise(chance)


def merchant_surges(silver_txn: DataFrame, baseline_days: int = 90, chance_limit: float = 0.001) -> DataFrame:
    """Each merchant's active days with the chance that so many reversals or rejections came about without a cause.

    A day is compared with the merchant's ``baseline_days`` before it: if the
    reversals of both were dealt at random over the rows of both, how likely would
    the day get as many as it has?  Few rows prove little, so small merchants are
    not flagged for a single reversal.
    """
    kinds = {"reversal": F.col("transaction_type") == REVERSAL, "rejected": F.col("status") == REJECTED}
    days = silver_txn.groupBy("merchant_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"), *[F.count_if(is_kind).alias(f"{kind}_count") for kind, is_kind in kinds.items()])
    before = Window.partitionBy("merchant_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-baseline_days, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    days = days.withColumns({"baseline_count": earlier("transaction_count"),
                             **{f"{kind}_before": earlier(f"{kind}_count") for kind in kinds}})
    chances = {f"{kind}_chance": chance_of_at_least(
        F.col(f"{kind}_count"), F.col("transaction_count"), F.col(f"{kind}_count") + F.col(f"{kind}_before"),
        F.col("transaction_count") + F.col("baseline_count")) for kind in kinds}
    limit = chance_limit * (1 + ROUNDING)
    return (days.withColumns(chances).drop(*[f"{kind}_before" for kind in kinds])
            .withColumn("surge", F.least(*chances) <= limit))
