"""Quarantine: rejected records in one common envelope.

Every cleaned row (not deduplicated) that fails a rule is kept with the first
failing rule's reason.  The envelope packs the cleaned fields and lineage into
a JSON ``raw_record`` (NULL fields omitted); ``_record_hash`` inside it leads
back to the raw bronze record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import MASK, MERCHANTS, TRANSACTIONS, USERS
from payrisk.functions.exact import utc_date
from payrisk.operators.cleaning import prepare
from payrisk.operators.rules import RULES, first_reason, passes_all
from payrisk.sources.feeds import FIELDS, LINEAGE_COLUMNS

ENVELOPE_COLUMNS = ("source_name", "rejection_reason", "processing_timestamp", "raw_record")
PERSONAL_USER_FIELDS = ("full_name", "document_id", "email", "phone")


def with_reason(prepared: DataFrame, source_name: str) -> DataFrame:
    """Add ``rejection_reason``: the first failing rule's reason, NULL when the row is valid."""
    return prepared.withColumn("rejection_reason", first_reason(RULES[source_name]))


def rejected_rows(prepared: DataFrame, source_name: str) -> DataFrame:
    """The rows that fail a rule, with the first failing rule's reason.

    Rows are filtered by the rules, which look at each field once, before any reason is worked out.
    """
    return with_reason(prepared.where(~passes_all(RULES[source_name])), source_name)


def envelope(rejected: DataFrame, source_name: str, reason: Column | None = None,
             clock: Column | None = None, masked_fields: Iterable[str] = ()) -> DataFrame:
    """Pack rows into (source_name, rejection_reason, processing_timestamp, raw_record).

    ``masked_fields`` are replaced by the mask before the payload is built, so
    their values never reach the JSON text.
    """
    payload = [*FIELDS[source_name], *LINEAGE_COLUMNS]
    masked = set(masked_fields)
    members = [(F.lit(MASK) if c in masked else F.col(c)).alias(c) for c in payload]
    return rejected.select(
        F.lit(source_name).alias("source_name"),
        (reason if reason is not None else F.col("rejection_reason")).alias("rejection_reason"),
        (clock if clock is not None else F.current_timestamp()).alias("processing_timestamp"),
        F.to_json(F.struct(*members)).alias("raw_record"),
    )


def quarantine(feed: DataFrame, source_name: str, clock: Column | None = None,
               masked_fields: Iterable[str] = ()) -> DataFrame:
    """Every rejected row of a feed with its first failing reason, in the quarantine envelope."""
    rejected = rejected_rows(prepare(feed, source_name, clock), source_name)
    return envelope(rejected, source_name, clock=clock, masked_fields=masked_fields)


def quarantine_transactions(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rejected transactions labelled with the first of 18 reasons."""
    return quarantine(feed, TRANSACTIONS, clock)


def quarantine_merchants(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rejected merchants labelled with the first of 11 reasons."""
    return quarantine(feed, MERCHANTS, clock)


def quarantine_users(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rejected users labelled with the first of 12 reasons; personal data unmasked."""
    return quarantine(feed, USERS, clock)


def masked_quarantine_users(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rejected users with personal fields masked inside the payload, for readers outside engineering."""
    return quarantine(feed, USERS, clock, masked_fields=PERSONAL_USER_FIELDS)


def quarantine_fixed_reason(rows: DataFrame, source_name: str, reason: str,
                            clock: Column | None = None) -> DataFrame:
    """Quarantine every given raw row under one reason, valid or not (e.g. a rejected file)."""
    return envelope(prepare(rows, source_name, clock), source_name, reason=F.lit(reason), clock=clock)


def quarantine_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union of quarantine outputs, duplicates kept."""
    parts = list(parts)
    out = parts[0].select(*ENVELOPE_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*ENVELOPE_COLUMNS))
    return out


def rejection_report(quarantined: DataFrame) -> DataFrame:
    """Rejected records per source, reason and UTC day of processing."""
    return (quarantined
            .groupBy("source_name", "rejection_reason",
                     utc_date(F.col("processing_timestamp")).alias("rejection_date"))
            .agg(F.count(F.lit(1)).alias("rejected_records")))
