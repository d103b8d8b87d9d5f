"""Erasing the personal data of users from stored tables, with the rows kept for statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payrisk.config import MASK, USERS
from payrisk.functions import clean_string
from payrisk.operators.quarantine import PERSONAL_USER_FIELDS
from payrisk.sources.feeds import FIELDS, LINEAGE_COLUMNS
from payrisk.storage import read_current, replace_table, snapshot

#: A rejected record's payload as text fields, in the order in which it is packed.
PAYLOAD = ", ".join(f"{c} string" for c in (*FIELDS[USERS], *LINEAGE_COLUMNS))


def _spread_nulls(key: Column, rows: DataFrame) -> Column:
    """A join key for which nulls match nothing and do not gather in one task."""
    return F.coalesce(key, F.concat(F.lit("\0"), F.xxhash64(*rows.columns).cast("string")))


def erased_documents(bronze_users: DataFrame, user_ids: DataFrame) -> DataFrame:
    """The document ids that records of the given users hold."""
    rows = bronze_users.select(clean_string("user_id").alias("user_id"), clean_string("document_id").alias("document_id"))
    return (rows.where("user_id IS NOT NULL AND document_id IS NOT NULL").where(F.col("document_id") != MASK)
            .join(user_ids, "user_id", "left_semi").select("document_id").distinct())


def mark_erased(rows: DataFrame, user_ids: DataFrame, documents: DataFrame, user_id: Column, document_id: Column) -> DataFrame:
    """Add ``_erased``: whether a row has one of the user ids or one of the document ids."""
    marked = rows.withColumns({"_user": _spread_nulls(user_id, rows), "_document": _spread_nulls(document_id, rows)})
    for key, known in (("_user", user_ids), ("_document", documents)):
        known = known.select(F.col(known.columns[0]).alias(key), F.lit(True).alias(f"{key}_known"))
        marked = marked.join(known, key, "left")
    return (marked.withColumn("_erased", F.coalesce("_user_known", "_document_known", F.lit(False)))
            .select(*rows.columns, "_erased"))


def mask_rows(marked: DataFrame) -> DataFrame:
    """Mask the personal fields of marked rows, whether they stand in columns or inside ``raw_record``."""
    if "raw_record" not in marked.columns:
        return marked.withColumns({c: F.when(F.col("_erased"), F.lit(MASK)).otherwise(F.col(c)) for c in PERSONAL_USER_FIELDS})
    payload = F.from_json("raw_record", PAYLOAD)
    masked = F.to_json(F.struct(*[(F.lit(MASK) if c in PERSONAL_USER_FIELDS else payload[c]).alias(c)
                                  for c in (*FIELDS[USERS], *LINEAGE_COLUMNS)]))
    return marked.withColumn("raw_record", F.when(F.col("_erased"), masked).otherwise(F.col("raw_record")))


def erase_users(spark: SparkSession, root: str, tables: list[str], user_ids: DataFrame, bronze: str = "bronze_users") -> DataFrame:
    """Mask the given users (column ``user_id``, without repeats) in the stored ``tables`` under ``root``.

    Records of other ids that carry one of their documents are masked as well.
    Every table is replaced only once its masked version is whole, so a run that
    is cut short loses nothing and can be repeated; ``bronze``, which tells the
    documents, comes last.  Returns each table's rows and masked rows.  The
    versions from before stay in storage until its owner clears them.
    """
    user_ids = snapshot(user_ids, "erased_users")
    documents = snapshot(erased_documents(read_current(spark, f"{root}/{bronze}"), user_ids), "erased_documents")
    counts = []
    for name in sorted(tables, key=lambda t: t == bronze):
        rows = read_current(spark, f"{root}/{name}")
        field = (lambda c: F.get_json_object("raw_record", f"$.{c}")) if "raw_record" in rows.columns else F.col
        marked = mark_erased(rows, user_ids, documents, clean_string(field("user_id")), clean_string(field("document_id")))
        seen = Observation(f"erased_{name}")
        marked = marked.observe(seen, F.count(F.lit(1)).alias("total"), F.count_if("_erased").alias("masked"))
        replace_table(mask_rows(marked).drop("_erased"), f"{root}/{name}")
        counts.append((name, seen.get["total"], seen.get["masked"]))
    return spark.createDataFrame(counts, "table_name string, total_rows long, masked_rows long")
