"""Run-event logging for batch jobs: silver refreshes record their rule counts as run events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payrisk.config import SOURCE_NAMES
from payrisk.operators.cleaning import clean_fields
from payrisk.operators.dedup import first_arrival
from payrisk.operators.events import (
    append_events, flow_progress_events, new_update_id, rule_count_events, update_events,
)
from payrisk.operators.monitoring import rule_trend
from payrisk.operators.rules import RULES
from payrisk.operators.silver import (
    SILVER_DATASETS, daily_rule_counts, deduplicated, rule_count_columns, rule_counts_from_totals, validate,
)
from payrisk.session import run_folder
from payrisk.sources.feeds import KEYS, read_feed
from payrisk.streaming.silver import OnBatch


def refresh_silver_with_events(spark: SparkSession, base_dir: str, out_dir: str,
                               pipeline_id: str = "payrisk-batch") -> str:
    """Write the three silver tables and append one run's events (rule counts per table) to ``out_dir/run_events``.

    Rule counts come from an Observation on the very pass that writes silver.
    """
    update_id = str(uuid.uuid4())
    events_path = f"{out_dir}/run_events"
    append_events(update_events(spark, pipeline_id, update_id, "", "create_update"), events_path)
    for source in SOURCE_NAMES:
        firsts = deduplicated(read_feed(spark, base_dir, source), source)
        observed, obs = _observe(firsts, source)
        validate(observed, source).write.mode("overwrite").parquet(f"{out_dir}/{SILVER_DATASETS[source]}")
        totals = spark.createDataFrame([obs.get], schema=_totals_schema(source))
        flows = totals.select(F.lit(SILVER_DATASETS[source]).alias("flow_name"),
                              F.col("_accepted").alias("num_output_rows"))
        append_events(flow_progress_events(flows, rule_counts_from_totals(totals, source), pipeline_id, update_id),
                      events_path)
    append_events(update_events(spark, pipeline_id, update_id, "COMPLETED"), events_path)
    return events_path


def _observe(df: DataFrame, source: str):
    obs = Observation(f"rules_{source}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, *rule_count_columns(source)), obs


def _totals_schema(source: str) -> str:
    return ", ".join([f"{r.name} long" for r in RULES[source]] + ["_rows long", "_accepted long"])


def run_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh silver once and return the run events it appended."""
    return spark.read.parquet(refresh_silver_with_events(spark, base_dir, run_folder(spark, "run_event_log")))


def log_daily_rule_counts(feeds: dict[str, DataFrame], events_path: str, pipeline_id: str = "payrisk-daily") -> None:
    """Log, for each UTC date on which records landed, how many of that date's new keys pass each rule.

    Keys of earlier dates are known, as in a run on each date.  A date that is
    logged again, with more or the same records, replaces what was logged for it.
    """
    update_id = new_update_id()
    for source, feed in feeds.items():
        firsts = first_arrival(clean_fields(feed, source), KEYS[source])
        append_events(rule_count_events(daily_rule_counts(firsts, source), source, pipeline_id, update_id), events_path)


def log_batch_rule_counts(source: str, events_path: str, pipeline_id: str = "payrisk-live") -> OnBatch:
    """For a silver stream: log how many of each batch's new keys pass each rule, by landing date.

    The batch is part of the event's id, so a batch that is run again counts once.
    """
    def log(firsts: DataFrame, batch_id: int) -> None:
        counts = daily_rule_counts(firsts, source)
        append_events(rule_count_events(counts, source, pipeline_id, new_update_id(), str(batch_id)), events_path)
    return log


def rule_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passed and failed records per landing date and rule, read from the events that this job logs."""
    events_path = f"{run_folder(spark, 'rule_trend_daily')}/run_events"
    log_daily_rule_counts({s: read_feed(spark, base_dir, s) for s in SOURCE_NAMES}, events_path)
    return rule_trend(spark.read.parquet(events_path))
