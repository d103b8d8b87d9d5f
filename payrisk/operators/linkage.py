"""Users who belong together because they gave the same document, email or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.config import REJECTED, REVERSAL
from payrisk.operators.graph import connected_groups, join_counted
from payrisk.storage import snapshot

#: Fields that identify a person; each is compared with itself only.
CONTACT_FIELDS = ("document_id", "email", "phone")


def contact_links(valid_users: DataFrame, fields: tuple[str, ...] = CONTACT_FIELDS) -> DataFrame:
    """Link each user to the smallest user who gave the same value, once per shared value (``a``, ``b``).

    There are never more links than values given, however many users share one.
    """
    given = snapshot(valid_users.select("user_id", *fields).unpivot("user_id", list(fields), "field", "value")
                     .where("value IS NOT NULL").select("user_id", F.struct("field", "value").alias("given")).distinct(),
                     "contacts")
    holders = given.groupBy("given").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return join_counted(given, holders, "given", given.count()).select(F.col("user_id").alias("a"), F.col("first").alias("b"))


def linked_users(valid_users: DataFrame, silver_txn: DataFrame) -> DataFrame:
    """Groups of two or more users who share contact data, directly or through others, and their payment activity.

    ``valid_users`` holds every valid user record, corrections included, so
    former contact data links users too.
    """
    groups = connected_groups(contact_links(valid_users))
    members = groups.select(F.col("node").alias("user_id"), F.col("root").alias("group_id")).union(
        groups.select("root", "root").distinct())
    activity = silver_txn.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("transaction_type") == REVERSAL).alias("reversals"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return (members.join(activity, "user_id", "left").groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("user_count"), F.array_sort(F.collect_list("user_id")).alias("user_ids"),
                 total("transactions").alias("transaction_count"), total("reversals").alias("reversal_count"),
                 total("rejected").alias("rejected_count")))
