"""Batch jobs over the three feeds: cleaning, silver, quarantine and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.config import MERCHANTS, TRANSACTIONS, USERS
from payrisk.operators import cleaning, integrity, quarantine, silver
from payrisk.operators.cleaning import stamp_lineage
from payrisk.operators.dedup import first_arrival
from payrisk.operators.revalidation import Rules, accept_more, released
from payrisk.sources import landed, manifest
from payrisk.sources.feeds import FIELDS, LINEAGE_COLUMNS, read_feed, read_table
from payrisk.storage import publishes


def _feed(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    return read_feed(spark, base_dir, source)


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, typed transactions, one per feed row."""
    return cleaning.clean_transactions(_feed(spark, base_dir, TRANSACTIONS))


def clean_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, typed merchants, one per feed row."""
    return cleaning.clean_merchants(_feed(spark, base_dir, MERCHANTS))


def clean_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, typed users, one per feed row."""
    return cleaning.clean_users(_feed(spark, base_dir, USERS))


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw amount texts and their parsed values."""
    return cleaning.parse_amounts(_feed(spark, base_dir, TRANSACTIONS))


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw transaction date texts and their days."""
    return cleaning.parse_dates(_feed(spark, base_dir, TRANSACTIONS))


def normalize_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw code values of the transaction feed, normalized and checked."""
    return cleaning.normalize_codes(_feed(spark, base_dir, TRANSACTIONS))


def record_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lineage hash of every raw transaction record."""
    stamped = stamp_lineage(_feed(spark, base_dir, TRANSACTIONS), TRANSACTIONS)
    return stamped.select("source_file", "file_row", "_record_hash")


def bronze(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    """A feed as bronze rows: raw string fields unchanged plus the lineage columns."""
    return stamp_lineage(_feed(spark, base_dir, source), source).select(*FIELDS[source], *LINEAGE_COLUMNS)


@publishes
def bronze_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw transactions with lineage."""
    return bronze(spark, base_dir, TRANSACTIONS)


@publishes
def bronze_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw merchants with lineage."""
    return bronze(spark, base_dir, MERCHANTS)


@publishes
def bronze_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw users with lineage."""
    return bronze(spark, base_dir, USERS)


def dedup_first_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival per cleaned transaction id, before validation."""
    clean = cleaning.clean_transactions(_feed(spark, base_dir, TRANSACTIONS))
    firsts = first_arrival(clean, "transaction_id")
    return firsts.select("transaction_id", *[c for c in clean.columns if c != "transaction_id"])


@publishes
def silver_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid first-arrival transactions."""
    return silver.silver_transactions(_feed(spark, base_dir, TRANSACTIONS))


@publishes
def silver_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid first-arrival merchants."""
    return silver.silver_merchants(_feed(spark, base_dir, MERCHANTS))


@publishes
def silver_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid first-arrival users."""
    return silver.silver_users(_feed(spark, base_dir, USERS))


def rule_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass and fail counts per rule and silver dataset."""
    return silver.rule_results({s: _feed(spark, base_dir, s) for s in (TRANSACTIONS, MERCHANTS, USERS)})


@publishes
def quarantine_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected transactions with their first failing reason."""
    return quarantine.quarantine_transactions(_feed(spark, base_dir, TRANSACTIONS))


@publishes
def quarantine_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected merchants with their first failing reason."""
    return quarantine.quarantine_merchants(_feed(spark, base_dir, MERCHANTS))


@publishes
def quarantine_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected users with their first failing reason."""
    return quarantine.quarantine_users(_feed(spark, base_dir, USERS))


def masked_quarantine_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected users with personal fields masked in the payload."""
    return quarantine.masked_quarantine_users(_feed(spark, base_dir, USERS))


@publishes
def quarantine_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three quarantines in one envelope, duplicates kept."""
    clock = F.current_timestamp()
    return quarantine.quarantine_all(
        quarantine.quarantine(_feed(spark, base_dir, s), s, clock) for s in (TRANSACTIONS, MERCHANTS, USERS))


def rejection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined records per source, reason and day, published as the view ``vw_quarantine_rejections``."""
    df = quarantine.rejection_report(quarantine_all(spark, base_dir))
    df.createOrReplaceTempView("vw_quarantine_rejections")
    return df


#: Values that may be accepted next: a channel, a currency and a country.
MORE_VALUES = {TRANSACTIONS: {"channel": ("kiosk",), "currency": ("EUR",)}, MERCHANTS: {"country": ("BR",)},
               USERS: {"country": ("BR",)}}


def quarantine_reprocess(spark: SparkSession, base_dir: str, rules: Rules | None = None) -> DataFrame:
    """Quarantined records that would pass under other rules (default: the present ones with more accepted values)."""
    tables = {TRANSACTIONS: silver_transactions, MERCHANTS: silver_merchants, USERS: silver_users}
    return released(quarantine_all(spark, base_dir), {s: job(spark, base_dir) for s, job in tables.items()},
                    rules or accept_more(MORE_VALUES))


def earliest_file(feed: DataFrame) -> DataFrame:
    """The one source_file that landed first (ties by smallest name), as a one-row DataFrame."""
    return feed.agg(F.min(F.struct("landed_at", "source_file")).alias("_f")).select(
        F.col("_f.source_file").alias("source_file"))


def quarantine_fixed_reason(spark: SparkSession, base_dir: str, reason: str = "file_rejected",
                            source_file: str | None = None) -> DataFrame:
    """Every merchant record of one file quarantined under one reason (default: the earliest file)."""
    feed = _feed(spark, base_dir, MERCHANTS)
    if source_file is None:
        rows = feed.join(F.broadcast(earliest_file(feed)), "source_file", "left_semi")
    else:
        rows = feed.where(F.col("source_file") == source_file)
    return quarantine.quarantine_fixed_reason(rows, MERCHANTS, reason)


def file_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed transaction file: rows, rejected, dropped repeats, accepted."""
    return integrity.file_quality_report(_feed(spark, base_dir, TRANSACTIONS))


def ignored_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction keys re-sent with different content."""
    return integrity.ignored_corrections(cleaning.clean_transactions(_feed(spark, base_dir, TRANSACTIONS)))


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_lines")


@publishes
def ingest_transaction_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed transaction CSV files parsed into bronze rows."""
    return landed.ingest_transaction_csv(_landed(spark, base_dir))


@publishes
def ingest_merchant_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed merchant JSON files (JSON Lines or one document) parsed into bronze rows."""
    return landed.ingest_merchant_json(_landed(spark, base_dir))


@publishes
def ingest_user_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pipe-delimited user files parsed into bronze rows."""
    return landed.ingest_user_delimited(_landed(spark, base_dir))


def resolve_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each manifest's active feeds, or its first error."""
    return manifest.resolve_manifests(read_table(spark, base_dir, "feed_manifests"))
