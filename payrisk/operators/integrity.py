"""Referential and arrival checks on the silver data, and per-file quality accounting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import REVERSAL, TRANSACTIONS
from payrisk.functions.exact import utc_date
from payrisk.operators.cleaning import clean_fields
from payrisk.operators.dedup import arrival_rank_keys
from payrisk.operators.rules import RULES, first_reason
from payrisk.session import ensure_checkpoint_dir
from payrisk.sources.feeds import ARRIVAL_ORDER, FIELDS, KEYS


def orphan_references(silver_txn: DataFrame, silver_merchants: DataFrame, silver_users: DataFrame) -> DataFrame:
    """Merchant and user ids used by valid transactions with no valid record, with their activity.

    Activity is aggregated per id before the anti-join, so the join sees one
    row per id and a heavy id costs nothing extra.
    """
    def orphans(kind: str, key: str, dim: DataFrame) -> DataFrame:
        activity = silver_txn.groupBy(F.col(key).alias("missing_id")).agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"))
        known = dim.select(F.col(key).alias("missing_id")).where(F.col("missing_id").isNotNull())
        return (activity.join(known, "missing_id", "left_anti")
                .select(F.lit(kind).alias("kind"), "missing_id", "transaction_count", "total_amount",
                        "first_date", "last_date"))

    return orphans("merchant", "merchant_id", silver_merchants).unionByName(orphans("user", "user_id", silver_users))


def reversal_reference_check(silver_txn: DataFrame) -> DataFrame:
    """Each valid reversal matched to the transaction it names, classified missing, self, mismatch or ok."""
    reversals = silver_txn.where(F.col("transaction_type") == REVERSAL).select(
        "transaction_id", "reference_id", "user_id", "merchant_id", "amount", "currency")
    referenced = silver_txn.select(
        F.col("transaction_id").alias("_ref_id"), F.col("user_id").alias("_ref_user"),
        F.col("merchant_id").alias("_ref_merchant"), F.col("amount").alias("_ref_amount"),
        F.col("currency").alias("_ref_currency"), F.col("transaction_type").alias("referenced_type"),
        F.col("status").alias("referenced_status"))
    j = reversals.join(referenced, reversals["reference_id"] == referenced["_ref_id"], "left")
    differs = ~(F.col("user_id").eqNullSafe(F.col("_ref_user")) & F.col("merchant_id").eqNullSafe(F.col("_ref_merchant"))
                & F.col("amount").eqNullSafe(F.col("_ref_amount")) & F.col("currency").eqNullSafe(F.col("_ref_currency")))
    check = (F.when(F.col("_ref_id").isNull(), F.lit("missing"))
             .when(F.col("_ref_id") == F.col("transaction_id"), F.lit("self"))
             .when(differs, F.lit("mismatch"))
             .otherwise(F.lit("ok")))
    return j.select("transaction_id", "reference_id", check.alias("check"), "referenced_type", "referenced_status")


def late_arrivals(accepted_txn: DataFrame, min_days_late: int = 7) -> DataFrame:
    """Valid transactions that landed more than ``min_days_late`` days after their business date.

    ``accepted_txn`` are silver transactions that still carry the landing time of
    their first arrival.
    """
    days = F.datediff(utc_date(F.col("landed_at")), F.col("transaction_date"))
    return (accepted_txn.withColumn("days_late", days.cast("int"))
            .where(F.col("days_late") > min_days_late)
            .select("transaction_id", "transaction_date", "landed_at", "days_late"))


def file_quality_report(feed: DataFrame, source_name: str = TRANSACTIONS) -> DataFrame:
    """Per landed file: rows received, rejected, dropped as repeats and accepted into silver.

    Copies of one landed record share (source_file, file_row), so rows are first
    collapsed to that position with a copy count; the first arrival of each key
    is then matched back by position, a join on a near-unique key.
    """
    key = KEYS[source_name]
    prepared = clean_fields(feed, source_name)
    winners = (arrival_rank_keys(prepared, key)
               .select("source_file", "file_row", F.lit(True).alias("_first")))
    positions = (prepared.withColumn("_rejected", first_reason(RULES[source_name]).isNotNull())
                 .groupBy("source_file", "file_row")
                 .agg(F.count(F.lit(1)).alias("_copies"), F.max("landed_at").alias("landed_at"),
                      F.max("_rejected").alias("_rejected")))
    joined = positions.join(winners, ["source_file", "file_row"], "left")
    first = F.coalesce(F.col("_first"), F.lit(False))
    return joined.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("_copies").alias("rows"),
        F.sum(F.when(F.col("_rejected"), F.col("_copies")).otherwise(0)).alias("rejected"),
        F.sum(F.col("_copies") - F.when(first, 1).otherwise(0)).alias("dropped_repeats"),
        F.sum(F.when(first & ~F.col("_rejected"), 1).otherwise(0)).alias("accepted"),
    ).select("source_file", "landed_at", F.col("rows").cast("long"), F.col("rejected").cast("long"),
             F.col("dropped_repeats").cast("long"), F.col("accepted").cast("long"))


def ignored_corrections(clean_txn: DataFrame) -> DataFrame:
    """Transaction keys re-sent with different content, with the kept (first) and latest versions."""
    business = [f for f in FIELDS[TRANSACTIONS] if f != "transaction_id"]
    per_key = (clean_txn.where(F.col("transaction_id").isNotNull())
               .groupBy("transaction_id").agg(
                   F.count_distinct(F.struct(*business)).alias("versions"),
                   F.min(F.struct(*ARRIVAL_ORDER, "amount", "status")).alias("_first"),
                   F.max(F.struct(*ARRIVAL_ORDER, "amount", "status")).alias("_last")))
    return per_key.where(F.col("versions") >= 2).select(
        "transaction_id", "versions",
        F.col("_first.amount").alias("first_amount"), F.col("_first.status").alias("first_status"),
        F.col("_last.amount").alias("last_amount"), F.col("_last.status").alias("last_status"),
        F.col("_first.landed_at").alias("first_landed_at"), F.col("_last.landed_at").alias("last_landed_at"))


ACCEPTED, REJECTED_OUTCOME, DROPPED = "accepted", "rejected", "dropped_repeat"


def split_outcomes(feed: DataFrame, first_arrivals: DataFrame, source_name: str = TRANSACTIONS,
                   row_id: Column | None = None) -> DataFrame:
    """What happened to every input row: rejected (with reason), accepted, or dropped as a repeat.

    ``first_arrivals`` is the key state of a silver stream (each key's first row
    with its landing position).  Exact copies of one landed record share a
    position and only one of them is the accepted arrival.  Every row is
    evaluated where it lies, never expanded from a count: the copy with the
    smallest ``row_id`` (a deterministic, unique row identifier such as the
    stored file and row index) stands for its position, and rows are matched to
    accepted copies on (position, row id), a key with no repeats, so a large
    group of copies cannot land in one task.  Without ``row_id`` the input is
    checkpointed and numbered.
    """
    rows = feed
    if row_id is None:
        ensure_checkpoint_dir(feed.sparkSession)
        rows = feed.checkpoint(eager=True)
        row_id = F.monotonically_increasing_id()
    rows = clean_fields(rows.withColumn("_row_id", row_id), source_name).withColumn(
        "_reason", first_reason(RULES[source_name]))
    position = ["source_file", "file_row"]
    first_copies = rows.groupBy(*position).agg(F.min("_row_id").alias("_row_id"))
    winners = first_arrivals.select(*position).distinct()
    accepted = first_copies.join(winners, position, "inner").withColumn("_accepted", F.lit(True))
    j = rows.join(accepted, [*position, "_row_id"], "left")
    outcome = (F.when(F.col("_reason").isNotNull(), F.lit(REJECTED_OUTCOME))
               .when(F.coalesce(F.col("_accepted"), F.lit(False)), F.lit(ACCEPTED))
               .otherwise(F.lit(DROPPED)))
    return j.select(*position, outcome.alias("outcome"), F.col("_reason").alias("rejection_reason"))
