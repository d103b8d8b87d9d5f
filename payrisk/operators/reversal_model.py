"""How likely a payment is to be reversed, learned from earlier payments by logistic regression."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.config import APPROVED, CHANNELS, PAYMENT, REVERSAL
from payrisk.storage import snapshot

CUT = dt.date(2025, 1, 1)
INPUTS = ("always", *CHANNELS, "log_amount", "merchant_share", "user_share")


def _earlier_share(silver_txn: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and day, the share of reversals among the key's transactions of earlier days (0 if there are none)."""
    days = silver_txn.groupBy(key, "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("transaction_type") == REVERSAL).alias("reversals"))
    earlier = Window.partitionBy(key).orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("reversals").over(earlier) / F.sum("n").over(earlier)
    return days.select(key, "transaction_date", F.coalesce(share, F.lit(0.0)).alias(name))


def payment_inputs(silver_txn: DataFrame) -> DataFrame:
    """Approved payments with the model's inputs and the date of their first reversal (NULL if never reversed)."""
    reversals = (silver_txn.where((F.col("transaction_type") == REVERSAL) & F.col("reference_id").isNotNull())
                 .groupBy(F.col("reference_id").alias("transaction_id")).agg(F.min("transaction_date").alias("reversed_on")))
    payments = silver_txn.where((F.col("transaction_type") == PAYMENT) & (F.col("status") == APPROVED))
    return (payments.join(reversals, "transaction_id", "left")
            .join(_earlier_share(silver_txn, "merchant_id", "merchant_share"), ["merchant_id", "transaction_date"])
            .join(_earlier_share(silver_txn, "user_id", "user_share"), ["user_id", "transaction_date"])
            .select("transaction_id", "transaction_date", "reversed_on", F.lit(1.0).alias("always"),
                    *[(F.col("channel") == c).cast("double").alias(c) for c in CHANNELS],
                    F.log(F.col("amount").cast("double")).alias("log_amount"), "merchant_share", "user_share"))


def _score(weights: np.ndarray) -> Column:
    return sum((F.col(c) * F.lit(float(w)) for c, w in zip(INPUTS, weights)), F.lit(0.0))


def _probability(weights: np.ndarray) -> Column:
    return 1 / (1 + F.exp(-_score(weights)))


def fit_weights(teaching: DataFrame, tolerance: float = 1e-10, max_steps: int = 100) -> np.ndarray:
    """Weights that minimise the log loss of ``positive`` plus half the sum of squared weights.

    Newton's method: each step adds up slopes and curvatures over all rows in
    Spark, and only those few dozen sums reach the driver.  A step that would
    raise the loss is halved until it does not.
    """
    size = len(INPUTS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        p = _probability(weights)
        # The loss of a row is ln(1 + e^-m) for its margin m, written so that no exponential overflows.
        margin = F.when(F.col("positive"), _score(weights)).otherwise(-_score(weights))
        loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(-margin, F.lit(0.0))
        rows = teaching.select(*INPUTS, loss.alias("loss"), (p - F.col("positive").cast("double")).alias("error"),
                               (p * (1 - p)).alias("spread"))
        row = rows.agg(F.sum("loss"), *[F.sum(F.col("error") * F.col(c)) for c in INPUTS],
                       *[F.sum(F.col("spread") * F.col(INPUTS[i]) * F.col(INPUTS[j])) for i, j in pairs]).first()
        values = np.array([v or 0.0 for v in row])
        curvature = np.eye(size)
        for (i, j), value in zip(pairs, values[1 + size:]):
            curvature[i, j] += value
            curvature[j, i] = curvature[i, j]
        return values[0] + weights @ weights / 2, values[1:1 + size] + weights, curvature

    weights = np.zeros(size)
    loss, slope, curvature = sums(weights)
    for _ in range(max_steps):
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() <= tolerance:
            return weights - step
        tried = sums(weights - step)
        while tried[0] > loss * (1 + 1e-12) and np.abs(step).max() > tolerance:
            step = step / 2
            tried = sums(weights - step)
        weights, (loss, slope, curvature) = weights - step, tried
    raise ArithmeticError(f"the weights did not settle within {max_steps} steps")


def reversal_model(silver_txn: DataFrame, cut: dt.date = CUT) -> DataFrame:
    """Payments dated from ``cut`` on with the probability of a reversal, as learned from the payments and reversals before it."""
    payments = snapshot(payment_inputs(silver_txn), "payment_inputs")
    before = F.col("transaction_date") < F.lit(cut)
    teaching = payments.where(before).withColumn("positive", F.coalesce(F.col("reversed_on") < F.lit(cut), F.lit(False)))
    return payments.where(~before).select("transaction_id", _probability(fit_weights(teaching)).alias("probability"),
                                          F.col("reversed_on").isNotNull().alias("was_reversed"))
