"""Gold risk marts over silver snapshots.

Transactions are aggregated to the mart grain *before* the left join to the
merchant or user dimension.  That is exact because the dimension key is unique
in silver and part of the grain, and it means the join sees one row per
(day, merchant, channel, currency) instead of one per transaction, and that a
heavy merchant is already collapsed by map-side partial aggregation.  Whether
the dimension is broadcast is left to adaptive execution, which measures it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk import config as cfg
from payrisk.config import AnomalyThresholds
from payrisk.functions.exact import band, mean_cents_half_up, ratio_4dp, units_to_double, weighted_units

MERCHANT_ATTRIBUTES = ("merchant_name", "category", "country")
USER_ATTRIBUTES = ("country", "segment")


def _counts(by_type: bool = True, by_status: tuple[str, ...] = (cfg.APPROVED, cfg.REJECTED, cfg.PENDING)) -> list[Column]:
    t, s = F.col("transaction_type"), F.col("status")
    out = [F.count(F.lit(1)).alias("transaction_count")]
    if by_type:
        out += [F.count_if(t == cfg.PAYMENT).alias("payment_count"),
                F.count_if(t == cfg.REVERSAL).alias("reversal_count"),
                F.count_if(t == cfg.WITHDRAWAL).alias("withdrawal_count")]
    names = {cfg.APPROVED: "approved_count", cfg.REJECTED: "rejected_count", cfg.PENDING: "pending_count"}
    out += [F.count_if(s == code).alias(names[code]) for code in by_status]
    return out


def _partial(silver_txn: DataFrame, keys: list[str], by_status=(cfg.APPROVED, cfg.REJECTED, cfg.PENDING),
             extra: list[Column] | None = None) -> DataFrame:
    """Counts and exact amount sum of silver transactions per ``keys``."""
    return silver_txn.groupBy(*keys).agg(
        *_counts(by_status=by_status), F.sum("amount").alias("_sum_amount"), *(extra or []))


def _rollup_sums(df: DataFrame, keys: list[str], count_cols: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Re-aggregate partial counts and sums to a coarser grain."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in count_cols],
                                 F.sum("_sum_amount").alias("_sum_amount"), *(extra or []))


def amounts_and_rates(df: DataFrame) -> DataFrame:
    """total_amount, avg_amount (half up, 2 places) and the two rates in ten-thousandths."""
    n = F.col("transaction_count")
    return df.withColumns({
        "total_amount": F.col("_sum_amount").cast("decimal(29,2)"),
        "avg_amount": mean_cents_half_up(F.col("_sum_amount"), n).cast("decimal(19,2)"),
        "_rr": ratio_4dp(F.col("reversal_count"), n),
        "_jr": ratio_4dp(F.col("rejected_count"), n),
    }).withColumns({"reversal_rate": units_to_double(F.col("_rr")),
                    "rejected_rate": units_to_double(F.col("_jr"))})


def _amount_factor_units(avg_amount: Column) -> Column:
    """Amount risk factor in ten-thousandths: 1.0 from 1000, 0.5 from 500, else 0."""
    return F.when(avg_amount >= 1000, F.lit(10_000)).when(avg_amount >= 500, F.lit(5_000)).otherwise(F.lit(0))


def _merchant_dim(silver_merchants: DataFrame) -> DataFrame:
    return silver_merchants.select("merchant_id", *MERCHANT_ATTRIBUTES)


KPI_COUNTS = ["transaction_count", "payment_count", "reversal_count", "withdrawal_count",
              "approved_count", "rejected_count", "pending_count"]


def merchant_day_partials(silver_txn: DataFrame) -> DataFrame:
    """Per (day, merchant, channel, currency): all counts and the amount sum.  Shared by the KPI and reversal-rate marts."""
    return _partial(silver_txn, ["transaction_date", "merchant_id", "channel", "currency"])


def _risk_score_units(scored: DataFrame) -> Column:
    """The merchant risk score in ten-thousandths, from the results of :func:`amounts_and_rates`."""
    return weighted_units((5, scored["_rr"]), (3, scored["_jr"]), (2, _amount_factor_units(scored["avg_amount"])))


def risk_band_backtest(silver_txn: DataFrame) -> DataFrame:
    """How merchants of each risk band fared in the month after: reversals and rejections, by month and band.

    A merchant's months are added up before they are put in order, so each one
    finds its next month beside it.
    """
    months = amounts_and_rates(_partial(silver_txn.withColumn("month", F.trunc("transaction_date", "MM")), ["month", "merchant_id"]))
    counts = ("transaction_count", "reversal_count", "rejected_count")
    by_month = Window.partitionBy("merchant_id").orderBy("month")
    follows = F.lead("month").over(by_month) == F.add_months("month", 1)
    banded = months.select("month", band(units_to_double(_risk_score_units(months))).alias("risk_level"),
                           *[F.when(follows, F.lead(c).over(by_month)).alias(f"next_{c}") for c in counts])
    sums = banded.groupBy("month", "risk_level").agg(
        F.count(F.lit(1)).alias("merchants"), F.count("next_transaction_count").alias("active_next"),
        *[F.coalesce(F.sum(f"next_{c}"), F.lit(0)).alias(f"next_{c}") for c in counts])
    rate = lambda c: units_to_double(ratio_4dp(F.col(c), F.col("next_transaction_count")))
    return sums.withColumns({"next_reversal_rate": rate("next_reversal_count"), "next_rejected_rate": rate("next_rejected_count")})


def merchant_risk_kpis(silver_txn: DataFrame, silver_merchants: DataFrame,
                       clock: Column | None = None) -> DataFrame:
    """Daily risk KPIs per merchant, channel and currency, with a weighted score and band."""
    joined = merchant_day_partials(silver_txn).join(_merchant_dim(silver_merchants), "merchant_id", "left")
    scored = amounts_and_rates(joined)
    factor = _amount_factor_units(F.col("avg_amount"))
    score = _risk_score_units(scored)
    return scored.select(
        "transaction_date", "merchant_id", *MERCHANT_ATTRIBUTES, "channel", "currency", *KPI_COUNTS,
        "total_amount", "avg_amount", "reversal_rate", "rejected_rate",
        units_to_double(factor).alias("amount_risk_factor"),
        units_to_double(score).alias("risk_score"),
        band(units_to_double(score)).alias("calculated_risk_level"),
        (clock if clock is not None else F.current_timestamp()).alias("gold_processing_timestamp"),
    )


def daily_reversal_rate(silver_txn: DataFrame, silver_merchants: DataFrame,
                        clock: Column | None = None) -> DataFrame:
    """Daily reversal and rejection rates by merchant country, category, channel and currency."""
    partial = merchant_day_partials(silver_txn)
    joined = partial.join(_merchant_dim(silver_merchants), "merchant_id", "left")
    keys = ["transaction_date", "country", "category", "channel", "currency"]
    rolled = _rollup_sums(joined, keys, ["transaction_count", "reversal_count", "rejected_count"])
    return amounts_and_rates(rolled).select(
        *keys, "transaction_count", "reversal_count", "rejected_count", "total_amount", "avg_amount",
        "reversal_rate", "rejected_rate",
        (clock if clock is not None else F.current_timestamp()).alias("gold_processing_timestamp"),
    )


def merchant_anomaly_candidates(kpis: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds(),
                                clock: Column | None = None) -> DataFrame:
    """KPI rows breaking a risk rule, labelled with the first rule matched."""
    t = thresholds
    reason = (
        F.when(F.col("reversal_rate") >= t.reversal_rate, F.lit("high_reversal_rate"))
        .when(F.col("risk_score") >= t.risk_score, F.lit("high_risk_score"))
        .when((F.col("avg_amount") >= t.avg_amount) & (F.col("rejected_rate") >= t.rejected_rate),
              F.lit("high_amount_and_rejected_rate"))
    )
    cols = [c for c in kpis.columns if c not in ("amount_risk_factor", "gold_processing_timestamp")]
    return (kpis.withColumn("anomaly_reason", reason)
            .where(F.col("anomaly_reason").isNotNull())
            .select(*cols, F.lit(True).alias("is_anomaly_candidate"), "anomaly_reason",
                    (clock if clock is not None else F.current_timestamp()).alias("gold_processing_timestamp")))


def user_channel_summary(silver_txn: DataFrame, silver_users: DataFrame,
                         clock: Column | None = None) -> DataFrame:
    """Per user and channel: counts, amounts, first and last dates, rates, score and band."""
    partial = _partial(silver_txn, ["user_id", "channel"], by_status=(cfg.APPROVED, cfg.REJECTED),
                       extra=[F.min("transaction_date").alias("first_transaction_date"),
                              F.max("transaction_date").alias("last_transaction_date")])
    joined = partial.join(silver_users.select("user_id", *USER_ATTRIBUTES), "user_id", "left")
    scored = amounts_and_rates(joined)
    score = weighted_units((6, F.col("_rr")), (4, F.col("_jr")))
    return scored.select(
        "user_id", *USER_ATTRIBUTES, "channel", "transaction_count", "payment_count", "reversal_count",
        "withdrawal_count", "approved_count", "rejected_count", "total_amount", "avg_amount",
        "first_transaction_date", "last_transaction_date", "reversal_rate", "rejected_rate",
        units_to_double(score).alias("user_risk_score"),
        band(units_to_double(score)).alias("calculated_user_risk_level"),
        (clock if clock is not None else F.current_timestamp()).alias("gold_processing_timestamp"),
    )
