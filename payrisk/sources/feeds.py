"""Feed schemas and table readers.

Every business field of a feed arrives as a nullable string; typing happens
in cleaning.  Feed tables also carry where a record landed: ``source_file``,
``landed_at`` (one value per file) and ``file_row`` (1-based position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payrisk.config import MERCHANTS, TRANSACTIONS, USERS

TRANSACTION_FIELDS = (
    "transaction_id", "user_id", "merchant_id", "channel", "transaction_type",
    "amount", "currency", "transaction_date", "status", "reference_id",
)
MERCHANT_FIELDS = (
    "merchant_id", "merchant_name", "category", "country", "affiliation_date", "status", "risk_level",
)
USER_FIELDS = (
    "user_id", "full_name", "document_id", "email", "phone", "country", "segment", "registration_date",
)

FIELDS = {TRANSACTIONS: TRANSACTION_FIELDS, MERCHANTS: MERCHANT_FIELDS, USERS: USER_FIELDS}
KEYS = {TRANSACTIONS: "transaction_id", MERCHANTS: "merchant_id", USERS: "user_id"}
FEED_TABLES = {TRANSACTIONS: "txn_feed", MERCHANTS: "merchant_feed", USERS: "user_feed"}

# Landing position of a feed row; arrival order is landed_at, then source_file, then file_row.
LANDING_COLUMNS = ("source_file", "landed_at", "file_row")
ARRIVAL_ORDER = ("landed_at", "source_file", "file_row")

SPLIT_KEY = "spark.sql.files.maxPartitionBytes"
#: Most bytes of files that one task reads, unless the session sets its own.  Feeds shrink to a thirtieth in
#: storage, so a task that deduplicates what it reads would sort gigabytes with Spark's default of 128 MB.
SPLIT_BYTES = "16m"
MERGE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Up to how many shuffled bytes small partitions are merged for one task, unless the session sets its own.  Feed rows
#: take over ten times as much when they are sorted, so Spark's default of 64 MB would come to nearly a gigabyte.
MERGE_BYTES = "16m"

LINEAGE_COLUMNS = ("_source_name", "_source_file", "_ingestion_timestamp", "_record_hash")


def raw_schema(source_name: str) -> T.StructType:
    """All-string schema of a feed's business fields, in declared order."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in FIELDS[source_name]])


def feed_schema(source_name: str) -> T.StructType:
    """Raw business fields plus landing position, as the feed tables hold them."""
    return T.StructType(
        list(raw_schema(source_name).fields)
        + [
            T.StructField("source_file", T.StringType(), True),
            T.StructField("landed_at", T.TimestampType(), True),
            T.StructField("file_row", T.IntegerType(), True),
        ]
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the scan yields fewer splits than cores.

    Cleaning and parsing are CPU-bound, and a table stored as a few large row
    groups would otherwise be parsed by a few tasks.  On large inputs, which
    have far more splits than cores, this is a no-op and adds no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (remote clients) keep the scan as is
        return df
    return df.repartition(cores) if splits < cores else df


def read_feed(spark: SparkSession, base_dir: str, source_name: str) -> DataFrame:
    """Read a feed table with its declared schema (no inference), in portions that one task can sort in memory."""
    for key, size in ((SPLIT_KEY, SPLIT_BYTES), (MERGE_KEY, MERGE_BYTES)):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    return spread(spark.read.schema(feed_schema(source_name)).parquet(
        f"{base_dir.rstrip('/')}/{FEED_TABLES[source_name]}.parquet"
    ))
