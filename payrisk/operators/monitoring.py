"""Monitoring reports over the pipeline's run event log.

``details`` is JSON text and may be missing, truncated or hold counts as
strings.  It is parsed once with a declared schema whose leaves are strings
(Spark keeps a number's or an array's raw text in a string field), and counts
are accepted only when the text is a whole number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.config import LayerPatterns
from payrisk.functions.parse import is_complete_json
from payrisk.functions.exact import ratio_4dp, units_to_double, utc_date

DETAILS_SCHEMA = (
    "flow_progress struct<status string, metrics struct<num_output_rows string>, "
    "data_quality struct<expectations string>>, update_progress struct<state string>"
)
EXPECTATIONS_SCHEMA = "array<struct<name string, dataset string, passed_records string, failed_records string>>"
FLOW_PROGRESS, UPDATE_PROGRESS = "flow_progress", "update_progress"


def whole_number(text: Column) -> Column:
    """The text as a bigint when it is an optionally signed run of digits, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))


def parse_details(events: DataFrame) -> DataFrame:
    """Events with ``_parsed`` (details parse as a JSON object), ``_d`` (typed details) and ``dataset_name``."""
    return events.withColumns({
        "_parsed": is_complete_json(F.col("details")) & F.from_json("details", "map<string,string>").isNotNull(),
        "_d": F.from_json("details", DETAILS_SCHEMA),
        "dataset_name": F.col("origin.flow_name"),
    }).withColumn("_d", F.when(F.col("_parsed"), F.col("_d")))


def output_rows(parsed: DataFrame) -> Column:
    """Rows written by a flow progress event, NULL when absent or not a whole number."""
    return whole_number(F.col("_d.flow_progress.metrics.num_output_rows"))


def layer_of(flow_name: Column, patterns: LayerPatterns = LayerPatterns()) -> Column:
    """First layer whose LIKE patterns or exact names match the flow name, else the fallback."""
    out = F.lit(patterns.fallback)
    for layer, likes, names in reversed(patterns.layers):
        cond = F.lit(False)
        for p in likes:
            cond = cond | F.coalesce(flow_name.like(p), F.lit(False))
        if names:
            cond = cond | F.coalesce(flow_name.isin(*names), F.lit(False))
        out = F.when(cond, F.lit(layer)).otherwise(out)
    return out


def records_by_layer(events: DataFrame, patterns: LayerPatterns = LayerPatterns()) -> DataFrame:
    """Rows written per layer, flow and UTC day, from flow progress events."""
    flows = parse_details(events.where(F.col("event_type") == FLOW_PROGRESS))
    return (flows.groupBy(layer_of(F.col("dataset_name"), patterns).alias("layer"), "dataset_name",
                          utc_date(F.col("timestamp")).alias("event_date"))
            .agg(F.sum(output_rows(flows)).alias("processed_records")))


def quality_expectations(events: DataFrame) -> DataFrame:
    """Each flow progress event's rule results, as JSON text, when it reports any."""
    flows = parse_details(events.where(F.col("event_type") == FLOW_PROGRESS))
    exp = F.col("_d.flow_progress.data_quality.expectations")
    return flows.where(exp.isNotNull()).select("timestamp", "dataset_name", exp.alias("expectations"))


def expectation_failures_daily(events: DataFrame) -> DataFrame:
    """Passed and failed record totals per UTC day, flow and rule, from the reported rule results."""
    exp = quality_expectations(events)
    items = exp.select(utc_date(F.col("timestamp")).alias("event_date"), "dataset_name",
                       F.explode(F.from_json("expectations", EXPECTATIONS_SCHEMA)).alias("e"))
    return (items.where(F.col("e.name").isNotNull())
            .groupBy("event_date", "dataset_name", F.col("e.name").alias("rule"))
            .agg(F.sum(whole_number(F.col("e.passed_records"))).alias("passed_records"),
                 F.sum(whole_number(F.col("e.failed_records"))).alias("failed_records"),
                 F.count(F.lit(1)).alias("events")))


def run_summary(events: DataFrame) -> DataFrame:
    """Per pipeline update: start, end, final state, flows completed and failed, rows written."""
    p = parse_details(events)
    is_flow = (F.col("event_type") == FLOW_PROGRESS) & F.col("_parsed")
    status = F.col("_d.flow_progress.status")
    completed = is_flow & F.coalesce(status == "COMPLETED", F.lit(False))
    failed = is_flow & F.coalesce(status == "FAILED", F.lit(False))
    is_update = (F.col("event_type") == UPDATE_PROGRESS) & F.col("_parsed")
    return p.groupBy(F.col("origin.update_id").alias("update_id")).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.max_by(F.col("_d.update_progress.state"),
                 F.when(is_update, F.struct("timestamp", "event_id"))).alias("final_state"),
        F.count_if(completed).alias("flows_completed"),
        F.count_if(failed).alias("flows_failed"),
        F.sum(F.when(completed, output_rows(p))).alias("output_rows"),
    )


def flow_outcomes(events: DataFrame, patterns: LayerPatterns = LayerPatterns()) -> DataFrame:
    """What each flow of an update reported last: its layer, name, status and, if it completed, the rows it wrote."""
    flows = parse_details(events.where(F.col("event_type") == FLOW_PROGRESS))
    status = F.col("_d.flow_progress.status")
    last = F.max_by(F.struct(status.alias("status"), output_rows(flows).alias("rows")), F.struct("timestamp", "event_id"))
    return (flows.groupBy(F.col("dataset_name").alias("flow_name")).agg(last.alias("last"))
            .select(layer_of(F.col("flow_name"), patterns).alias("layer"), "flow_name", "last.status",
                    F.when(F.col("last.status") == "COMPLETED", F.col("last.rows")).alias("output_rows")))


def rule_trend(events: DataFrame) -> DataFrame:
    """Passed and failed records per run date, dataset and rule; of an event that was logged again the last run counts."""
    last = F.max_by(F.struct("timestamp", "event_type", "origin", "details"), "origin.update_id").alias("e")
    items = (quality_expectations(events.groupBy("event_id").agg(last).select("e.*"))
             .select(utc_date(F.col("timestamp")).alias("run_date"),
                     F.explode(F.from_json("expectations", EXPECTATIONS_SCHEMA)).alias("e")))
    sums = items.groupBy("run_date", F.col("e.dataset").alias("dataset"), F.col("e.name").alias("rule")).agg(
        *[F.sum(whole_number(F.col(f"e.{c}"))).alias(c) for c in ("passed_records", "failed_records")])
    rate = ratio_4dp(F.col("failed_records"), F.col("passed_records") + F.col("failed_records"))
    return sums.withColumn("failed_rate", units_to_double(rate))
