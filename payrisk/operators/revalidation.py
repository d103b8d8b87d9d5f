"""Rejected records tested again after a rule or vocabulary has changed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators.rules import RULES, Rule, passes_all
from payrisk.sources.feeds import KEYS

Rules = dict[str, tuple[Rule, ...]]


def accept_more(values: dict[str, dict[str, tuple[str, ...]]], rules: Rules = RULES) -> Rules:
    """The ``rules`` with more accepted values, given by source and field."""
    more = lambda source, rule: values.get(source, {}).get(rule.field, ()) if rule.kind in ("listed", "optional_listed") else ()
    return {source: tuple(replace(r, arg=(*r.arg, *more(source, r))) if more(source, r) else r for r in checks)
            for source, checks in rules.items()}


def released(quarantined: DataFrame, silver: dict[str, DataFrame], rules: Rules) -> DataFrame:
    """Quarantined rows that pass every rule of their source under ``rules``, repeats kept.

    Fields are read back from ``raw_record`` with the types of ``silver``, a
    table per source.  ``in_silver`` tells that silver has the record's key
    already, so that releasing the row would repeat it.
    """
    parts = []
    for source, table in silver.items():
        key = KEYS[source]
        fields = T.StructType([f for f in table.schema.fields if not f.name.startswith("_")])
        rows = (quarantined.where(F.col("source_name") == source)
                .select("source_name", "rejection_reason", "raw_record", F.from_json("raw_record", fields).alias("r"))
                .select("source_name", "rejection_reason", "raw_record", "r.*").where(passes_all(rules[source])))
        known = table.select(key, F.lit(True).alias("in_silver"))
        parts.append(rows.select("source_name", "rejection_reason", key, "raw_record").join(known, key, "left")
                     .select("source_name", "rejection_reason", F.col(key).alias("record_id"),
                             F.coalesce("in_silver", F.lit(False)).alias("in_silver"), "raw_record"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
