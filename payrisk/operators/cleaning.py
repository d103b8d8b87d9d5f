"""Cleaning and typing of raw feed records (bronze -> clean).

Cleaning keeps every row; validation and deduplication come later.  Each
entity has one ``withColumns`` projection so Catalyst sees a single Project.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import (
    CHANNELS, CURRENCIES, MERCHANTS, TRANSACTION_STATUSES, TRANSACTION_TYPES, TRANSACTIONS, USERS,
)
from payrisk.functions import clean_string, normalize_lower, normalize_upper, parse_amount, parse_date
from payrisk.functions.fingerprint import record_hash
from payrisk.sources.feeds import FIELDS

# How each field of each feed is cleaned: trimmed text, lower- or upper-case code, money or date.
_CLEANING = {
    TRANSACTIONS: {
        "transaction_id": clean_string, "user_id": clean_string, "merchant_id": clean_string,
        "channel": normalize_lower, "transaction_type": normalize_lower, "amount": parse_amount,
        "currency": normalize_upper, "transaction_date": parse_date, "status": normalize_lower,
        "reference_id": clean_string,
    },
    MERCHANTS: {
        "merchant_id": clean_string, "merchant_name": clean_string, "category": normalize_lower,
        "country": normalize_upper, "affiliation_date": parse_date, "status": normalize_lower,
        "risk_level": normalize_lower,
    },
    USERS: {
        "user_id": clean_string, "full_name": clean_string, "document_id": clean_string,
        "email": normalize_lower, "phone": clean_string, "country": normalize_upper,
        "segment": normalize_lower, "registration_date": parse_date,
    },
}


def clean_fields(df: DataFrame, source_name: str) -> DataFrame:
    """Replace the raw business fields of ``df`` by their cleaned, typed values."""
    return df.withColumns({name: fn(name) for name, fn in _CLEANING[source_name].items()})


def stamp_hash(df: DataFrame, source_name: str, compact: bool = False) -> DataFrame:
    """Add ``_record_hash``, the fingerprint of the raw fields exactly as received (take it before cleaning).

    Rows stored with their fingerprint keep it.
    ``compact`` keeps the 32 raw bytes instead of 64 hex characters, for rows
    about to be shuffled; :func:`expand_hash` restores the hex text.
    """
    h = F.col("_record_hash") if "_record_hash" in df.columns else record_hash(FIELDS[source_name])
    return df.withColumn("_record_hash", F.unhex(h) if compact else h)


def expand_hash(df: DataFrame) -> DataFrame:
    """Turn a compact (binary) ``_record_hash`` back into lower-case hex text."""
    return df.withColumn("_record_hash", F.lower(F.hex("_record_hash")))


def stamp_origin(df: DataFrame, source_name: str, source_file: Column | None = None,
                 clock: Column | None = None) -> DataFrame:
    """Add ``_source_name``, ``_source_file`` and ``_ingestion_timestamp``.

    They derive from the feed name, the landing file and the clock, so they can
    be stamped after deduplication instead of travelling through its shuffle.
    """
    if source_file is None:
        source_file = F.col("source_file")
    return df.withColumns({
        "_source_name": F.lit(source_name),
        "_source_file": source_file,
        "_ingestion_timestamp": clock if clock is not None else F.current_timestamp(),
    })


def stamp_lineage(df: DataFrame, source_name: str, source_file: Column | None = None,
                  clock: Column | None = None) -> DataFrame:
    """Add the four lineage columns to raw records (``source_file`` defaults to the feed's own column)."""
    return stamp_hash(stamp_origin(df, source_name, source_file, clock), source_name)


def prepare(feed: DataFrame, source_name: str, clock: Column | None = None) -> DataFrame:
    """Raw feed rows -> landing position, cleaned fields and lineage, one row per input row."""
    stamped = stamp_lineage(feed, source_name, clock=clock)
    return clean_fields(stamped, source_name)


def prepare_for_dedup(feed: DataFrame, source_name: str) -> DataFrame:
    """Raw feed rows -> landing position, cleaned fields and the compact raw-record hash.

    Origin columns are stamped and the hash expanded after deduplication (see :func:`finish_lineage`).
    """
    return clean_fields(stamp_hash(feed, source_name, compact=True), source_name)


def finish_lineage(firsts: DataFrame, source_name: str, clock: Column | None = None) -> DataFrame:
    """Complete the lineage of deduplicated rows prepared by :func:`prepare_for_dedup`."""
    return expand_hash(stamp_origin(firsts, source_name, clock=clock))


def clean_view(feed: DataFrame, source_name: str) -> DataFrame:
    """Cleaned records with their landing position, as published by the clean tables."""
    return clean_fields(feed, source_name).select("source_file", "file_row", "landed_at", *FIELDS[source_name])


def clean_transactions(feed: DataFrame) -> DataFrame:
    """Normalize and type raw transactions, keeping every row."""
    return clean_view(feed, TRANSACTIONS)


def clean_merchants(feed: DataFrame) -> DataFrame:
    """Normalize and type raw merchants, keeping every row."""
    return clean_view(feed, MERCHANTS)


def clean_users(feed: DataFrame) -> DataFrame:
    """Normalize and type raw users, keeping every row."""
    return clean_view(feed, USERS)


def parse_amounts(feed: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw amount text with its parsed value (NULL if unreadable)."""
    texts = feed.select(F.col("amount").alias("amount_text")).where(F.col("amount_text").isNotNull()).distinct()
    return texts.withColumn("amount", parse_amount("amount_text"))


def parse_dates(feed: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw transaction date text with the day it denotes."""
    texts = (feed.select(F.col("transaction_date").alias("date_text"))
             .where(F.col("date_text").isNotNull()).distinct())
    return texts.withColumn("transaction_date", parse_date("date_text"))


def normalize_codes(feed: DataFrame, vocabularies: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Each (coded field, distinct raw value) with its normalized form and vocabulary membership."""
    vocab = vocabularies or {
        "channel": CHANNELS, "transaction_type": TRANSACTION_TYPES,
        "status": TRANSACTION_STATUSES, "currency": CURRENCIES,
    }
    upper_fields = {"currency"}
    raw = (feed.select(*vocab)
           .unpivot([], list(vocab), "field", "raw_value")
           .where(F.col("raw_value").isNotNull())
           .distinct())
    normalized = F.when(F.col("field").isin(*upper_fields), normalize_upper("raw_value")).otherwise(
        normalize_lower("raw_value"))
    listed = F.lit(False)
    for name, values in vocab.items():
        listed = F.when(F.col("field") == name, F.col("normalized").isin(*values)).otherwise(listed)
    return (raw.withColumn("normalized", normalized)
            .withColumn("is_listed", F.coalesce(listed, F.lit(False))))
