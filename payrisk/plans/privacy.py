"""Privacy jobs: masked and row-filtered views of user data per viewer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from payrisk.config import RISK, TRANSACTIONS, USERS
from payrisk.operators import erasure, privacy, star
from payrisk.plans import batch
from payrisk.plans.gold import _silver
from payrisk.plans.star import dim_user
from payrisk.session import run_folder
from payrisk.sources.feeds import read_table
from payrisk.storage import read_current, replace_table


def mask_columns(spark: SparkSession, base_dir: str, roles: Iterable[str] = (RISK,)) -> DataFrame:
    """Personal columns of valid users as a caller with ``roles`` sees them."""
    return privacy.mask_columns(_silver(spark, base_dir, USERS), roles)


def filter_rows_by_role(spark: SparkSession, base_dir: str, roles: Iterable[str] = (RISK,)) -> DataFrame:
    """Valid user rows a caller with ``roles`` may see."""
    return privacy.filter_rows_by_role(_silver(spark, base_dir, USERS), roles)


def protected_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewer, visible valid users with personal columns masked outside engineering (view ``protected_users``)."""
    df = privacy.protected_users(_silver(spark, base_dir, USERS), read_table(spark, base_dir, "viewer_roles"))
    df.createOrReplaceTempView("protected_users")
    return df


def protected_dim_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewer, visible user-dimension rows with personal columns masked outside engineering."""
    dim = star.dim_user(_silver(spark, base_dir, USERS), _silver(spark, base_dir, TRANSACTIONS))
    df = privacy.protected_dim_user(dim, read_table(spark, base_dir, "viewer_roles"))
    df.createOrReplaceTempView("protected_dim_user")
    return df


def legacy_row_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewer, rows visible under the older and the current row filter."""
    return privacy.legacy_row_filter(_silver(spark, base_dir, USERS), read_table(spark, base_dir, "viewer_roles"))


#: Stored tables that hold users' personal data, and the jobs that write them.
PERSONAL_TABLES = {"bronze_users": batch.bronze_users, "silver_users": batch.silver_users,
                   "quarantine_users": batch.quarantine_users, "dim_user": dim_user}


def erase_users(spark: SparkSession, base_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """Erase users' personal data from the stored user tables (default: those registered before 2013)."""
    root = run_folder(spark, "erase_users")
    for name, job in PERSONAL_TABLES.items():
        replace_table(job.__wrapped__(spark, base_dir), f"{root}/{name}")
    if user_ids is None:
        chosen = read_current(spark, f"{root}/silver_users").where("registration_date < '2013-01-01'").select("user_id")
    else:
        chosen = spark.createDataFrame([(u,) for u in set(user_ids)], "user_id string")
    return erasure.erase_users(spark, root, list(PERSONAL_TABLES), chosen)
