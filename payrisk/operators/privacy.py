"""Role-based publication of personal data: column masks and row filters.

Masks and filters shape what a viewer's copy of the data holds; they are
data transforms, not access control.  Group names match exactly: case and
padding matter, NULL role lists mean no groups and NULL elements are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import LEGACY_ROW_POLICY, MASK, RowPolicy
from payrisk.operators.joins import replicate_join

PERSONAL_COLUMNS = ("full_name", "document_id", "email", "phone")
FULL, BY_COUNTRY = "full", "by_country"


def mask_column(c: Column, allowed: Column | bool) -> Column:
    """The value when ``allowed``, else the mask (also for NULL values)."""
    allowed_col = allowed if isinstance(allowed, Column) else F.lit(bool(allowed))
    return F.when(allowed_col, c).otherwise(F.lit(MASK))


def mask_columns(users: DataFrame, roles: Iterable[str], policy: RowPolicy = RowPolicy(),
                 columns: Iterable[str] = PERSONAL_COLUMNS) -> DataFrame:
    """Personal columns of each user, masked unless ``roles`` include a full-access group."""
    see = bool(set(roles) & set(policy.full_access))
    cols = list(columns)
    return users.select("user_id", *[mask_column(F.col(c), see).alias(c) for c in cols])


def row_visible(roles: Iterable[str], country: Column, policy: RowPolicy = RowPolicy()) -> Column:
    """Predicate: may a caller with ``roles`` see a row of ``country``."""
    r = set(roles)
    if r & set(policy.full_access):
        return F.lit(True)
    if r & set(policy.country_access):
        return F.coalesce(country.isin(*policy.countries), F.lit(False))
    return F.lit(False)


def filter_rows_by_role(users: DataFrame, roles: Iterable[str], policy: RowPolicy = RowPolicy()) -> DataFrame:
    """The user rows (user_id, country) that ``roles`` may see."""
    return users.where(row_visible(roles, F.col("country"), policy)).select("user_id", "country")


def _has_any(roles: Column, groups: Iterable[str]) -> Column:
    cond = F.lit(False)
    for g in groups:
        cond = cond | F.coalesce(F.array_contains(roles, F.lit(g)), F.lit(False))
    return cond


def viewer_access(viewers: DataFrame, policy: RowPolicy = RowPolicy()) -> DataFrame:
    """(viewer, _access, _unmasked): the access class each viewer gets; viewers who see nothing are dropped."""
    full = _has_any(F.col("roles"), policy.full_access)
    by_country = _has_any(F.col("roles"), policy.country_access)
    access = F.when(full, F.lit(FULL)).when(by_country, F.lit(BY_COUNTRY))
    return (viewers.select("viewer", access.alias("_access"), full.alias("_unmasked"))
            .where(F.col("_access").isNotNull()))


def row_access(rows: DataFrame, policy: RowPolicy = RowPolicy()) -> DataFrame:
    """Each row once per access class that may see it: every row for full access, listed countries also by country."""
    classes = F.when(F.coalesce(F.col("country").isin(*policy.countries), F.lit(False)),
                     F.array(F.lit(FULL), F.lit(BY_COUNTRY))).otherwise(F.array(F.lit(FULL)))
    return rows.withColumn("_access", F.explode(classes))


def protect(rows: DataFrame, viewers: DataFrame, columns: list[str], policy: RowPolicy = RowPolicy(),
            personal: Iterable[str] = PERSONAL_COLUMNS) -> DataFrame:
    """For every viewer, the rows it may see, with personal columns masked unless it has full access.

    Rows are matched to viewers by access class, an equi-join on a key with two
    values; the viewer side is broadcast after a size check (see replicate_join).
    """
    personal = set(personal)
    joined = replicate_join(row_access(rows, policy), viewer_access(viewers, policy), ["_access"], "user_id")
    return joined.select(
        "viewer",
        *[(mask_column(F.col(c), F.col("_unmasked")) if c in personal else F.col(c)).alias(c) for c in columns])


USER_COLUMNS = ["user_id", "full_name", "document_id", "email", "phone", "country", "segment", "registration_date"]


def protected_users(silver_users: DataFrame, viewers: DataFrame, policy: RowPolicy = RowPolicy()) -> DataFrame:
    """Per viewer, the visible silver users with personal columns masked outside engineering."""
    return protect(silver_users, viewers, USER_COLUMNS, policy)


def protected_dim_user(dim_user: DataFrame, viewers: DataFrame, policy: RowPolicy = RowPolicy()) -> DataFrame:
    """Per viewer, the visible user-dimension rows, preferred channel unmasked."""
    return protect(dim_user, viewers, [*USER_COLUMNS, "preferred_channel"], policy)


def _visible_counts(users: DataFrame, policy: RowPolicy) -> DataFrame:
    """(_access, n): how many rows each access class sees, from one aggregate."""
    listed = F.coalesce(F.col("country").isin(*policy.countries), F.lit(False)) if policy.countries else F.lit(False)
    totals = users.agg(F.count(F.lit(1)).alias("all_rows"), F.count_if(listed).alias("listed_rows"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit(FULL).alias("_access"), F.col("all_rows").alias("n")),
        F.struct(F.lit(BY_COUNTRY).alias("_access"), F.col("listed_rows").alias("n")),
    )).alias("c")).select("c.*")


def _viewer_class(roles: Column, policy: RowPolicy) -> Column:
    return (F.when(_has_any(roles, policy.full_access), F.lit(FULL))
            .when(_has_any(roles, policy.country_access), F.lit(BY_COUNTRY)))


def legacy_row_filter(silver_users: DataFrame, viewers: DataFrame, current: RowPolicy = RowPolicy(),
                      legacy: RowPolicy = LEGACY_ROW_POLICY) -> DataFrame:
    """Per viewer, rows visible under the older permissive filter and under the current one.

    Only counts are needed, so rows are counted per access class once and
    viewers look their class up; no (viewer, row) pair is ever formed.
    """
    cur = _visible_counts(silver_users, current).withColumnsRenamed({"_access": "_cur", "n": "current_visible"})
    old = _visible_counts(silver_users, legacy).withColumnsRenamed({"_access": "_old", "n": "legacy_visible"})
    v = viewers.select("viewer", _viewer_class(F.col("roles"), current).alias("_cur"),
                       _viewer_class(F.col("roles"), legacy).alias("_old"))
    return (v.join(F.broadcast(old), "_old", "left").join(F.broadcast(cur), "_cur", "left")
            .select("viewer", F.coalesce("legacy_visible", F.lit(0)).cast("long").alias("legacy_visible"),
                    F.coalesce("current_visible", F.lit(0)).cast("long").alias("current_visible")))
