"""Jobs that follow users, payments and merchants over time to find what single records do not show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.config import MERCHANTS, TRANSACTIONS, USERS
from payrisk.operators import balances, charges, exposure, history, linkage, marts, restatement, silver, surges
from payrisk.operators import reversal_model as model
from payrisk.operators.cleaning import clean_view
from payrisk.operators.rules import RULES, passes_all
from payrisk.sources.feeds import read_feed
from payrisk.storage import publishes


def _silver_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_transactions(read_feed(spark, base_dir, TRANSACTIONS))


def _valid_records(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    """Every cleaned record that passes all rules, later arrivals of a key included."""
    return clean_view(read_feed(spark, base_dir, source), source).where(passes_all(RULES[source]))


def linked_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of users who share a document, email or phone, with their payment activity."""
    return linkage.linked_users(_valid_records(spark, base_dir, USERS), _silver_transactions(spark, base_dir))


def payment_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reversed payments with what is left of them after all reversals."""
    return balances.payment_balances(_silver_transactions(spark, base_dir))


@publishes
def merchant_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant versions with their periods of validity and the payments made under each."""
    return history.merchant_history(_valid_records(spark, base_dir, MERCHANTS), _silver_transactions(spark, base_dir))


def restate_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals that would change if each transaction's latest valid record counted."""
    return restatement.restate_corrections(_silver_transactions(spark, base_dir), _valid_records(spark, base_dir, TRANSACTIONS))


def risk_band_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reversal and rejection rates of merchants in the month after, by risk band."""
    return marts.risk_band_backtest(_silver_transactions(spark, base_dir))


def double_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments probably charged twice under different ids, and what is still to be paid back."""
    return charges.double_charges(_silver_transactions(spark, base_dir))


def compromise_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants after whose first purchase users meet more rejected payments elsewhere than before."""
    return exposure.compromise_points(_silver_transactions(spark, base_dir))


def merchant_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants' active days with the chance of so many reversals and rejections, given their recent history."""
    return surges.merchant_surges(_silver_transactions(spark, base_dir))


def reversal_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments since a cut-off date with the probability that they are reversed, learned from those before."""
    return model.reversal_model(_silver_transactions(spark, base_dir))
