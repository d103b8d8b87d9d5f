"""Silver tables: cleaned, first-arrival, valid records of each feed.

Order matters and follows the platform's semantics: deduplicate first, then
validate.  An invalid first arrival therefore claims its key, and a later
valid copy reaches neither silver nor quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from payrisk.config import MERCHANTS, TRANSACTIONS, USERS
from payrisk.functions.exact import utc_date
from payrisk.operators.cleaning import clean_fields, finish_lineage, prepare_for_dedup
from payrisk.operators.dedup import first_arrival
from payrisk.operators.rules import RULES, SILVER_DATASETS, passes_all
from payrisk.sources.feeds import FIELDS, KEYS, LINEAGE_COLUMNS


def silver_columns(source_name: str) -> list[str]:
    """Columns of a silver table: cleaned business fields, then lineage."""
    return [*FIELDS[source_name], *LINEAGE_COLUMNS]


def deduplicated(feed: DataFrame, source_name: str, clock: Column | None = None) -> DataFrame:
    """Cleaned rows with lineage, first arrival per business key, before any rule.

    The hash is taken from the raw fields before cleaning; the other lineage
    columns are stamped after the deduplicating shuffle, which then carries
    fewer bytes per row.
    """
    firsts = first_arrival(prepare_for_dedup(feed, source_name), KEYS[source_name])
    return finish_lineage(firsts, source_name, clock)


def accepted(first_arrivals: DataFrame, source_name: str) -> DataFrame:
    """The deduplicated rows that pass every rule, all columns kept (landing position included).

    The key's shape rule already excludes NULL keys; stating ``key IS NOT NULL``
    as well lets Catalyst push it below the deduplicating aggregate on every
    use of silver, so self-joins of silver share one exchange.
    """
    key = F.col(KEYS[source_name])
    return first_arrivals.where(key.isNotNull() & passes_all(RULES[source_name]))


def validate(first_arrivals: DataFrame, source_name: str) -> DataFrame:
    """Keep the deduplicated rows that pass every rule, in silver column order."""
    return accepted(first_arrivals, source_name).select(*silver_columns(source_name))


def silver(feed: DataFrame, source_name: str, clock: Column | None = None) -> DataFrame:
    """Feed rows -> silver rows: clean, keep first arrival per key, keep rows passing all rules."""
    return validate(deduplicated(feed, source_name, clock), source_name)


def silver_transactions(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Valid, typed, first-arrival transactions."""
    return silver(feed, TRANSACTIONS, clock)


def silver_merchants(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Valid, typed, first-arrival merchants."""
    return silver(feed, MERCHANTS, clock)


def silver_users(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Valid, typed, first-arrival users."""
    return silver(feed, USERS, clock)


def rule_count_columns(source_name: str) -> list[Column]:
    """Aggregates counting, per rule, the rows that pass it, plus the row count."""
    return ([F.count_if(r.passes()).alias(r.name) for r in RULES[source_name]]
            + [F.count(F.lit(1)).alias("_rows"), F.count_if(passes_all(RULES[source_name])).alias("_accepted")])


def daily_rule_counts(first_arrivals: DataFrame, source_name: str) -> DataFrame:
    """The counts of ``rule_count_columns`` per ``run_date``, the UTC date on which a row landed."""
    return first_arrivals.groupBy(utc_date(F.col("landed_at")).alias("run_date")).agg(*rule_count_columns(source_name))


def observe_rules(first_arrivals: DataFrame, source_name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule pass counts to the pass that filters silver.

    The returned Observation is filled when the DataFrame is written, so the
    counts cost no extra scan.
    """
    obs = Observation(f"rules_{SILVER_DATASETS[source_name]}")
    return first_arrivals.observe(obs, *rule_count_columns(source_name)), obs


def rule_counts_frame(first_arrivals: DataFrame, source_name: str) -> DataFrame:
    """(dataset, rule, passed_records, failed_records) for one dataset's rules, in one aggregate."""
    return rule_counts_from_totals(first_arrivals.agg(*rule_count_columns(source_name)), source_name)


def rule_counts_from_totals(totals: DataFrame, source_name: str) -> DataFrame:
    """Unpivot a one-row frame of per-rule pass counts (see rule_count_columns) into one row per rule."""
    rows = [
        F.struct(F.lit(r.name).alias("rule"), F.col(r.name).cast("long").alias("passed_records"),
                 (F.col("_rows") - F.col(r.name)).cast("long").alias("failed_records"))
        for r in RULES[source_name]
    ]
    return (totals.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.lit(SILVER_DATASETS[source_name]).alias("dataset"), "r.*"))


def rule_results(feeds: dict[str, DataFrame]) -> DataFrame:
    """Pass and fail counts per rule for each silver dataset, over its deduplicated rows."""
    frames = [rule_counts_frame(first_arrival(clean_fields(feed, name), KEYS[name]), name)
              for name, feed in feeds.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
