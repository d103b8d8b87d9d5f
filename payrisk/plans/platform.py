"""One full run of the platform, flow by flow: every table is replaced, and every outcome is logged.

A flow builds one table from tables that earlier flows have stored.  If it
fails, the failure is logged, its table keeps its former contents, and the run
goes on with what is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.config import MERCHANTS, SOURCE_NAMES, TRANSACTIONS, USERS
from payrisk.operators import marts, star
from payrisk.operators.cleaning import stamp_lineage
from payrisk.operators.events import append_events, flow_outcome_event, new_update_id, update_events
from payrisk.operators.monitoring import flow_outcomes
from payrisk.operators.quarantine import quarantine, quarantine_all
from payrisk.operators.rules import RULES, SILVER_DATASETS
from payrisk.operators.silver import deduplicated, observe_rules, validate
from payrisk.session import run_folder
from payrisk.sources.feeds import FIELDS, LANDING_COLUMNS, LINEAGE_COLUMNS, read_feed
from payrisk.storage import read_current, replace_table, run_concurrently

#: Returns a stored table by the name of the flow that writes it.
Tables = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Flow:
    """A table's name and how it is built.

    With ``source``, ``build`` returns the first arrivals of that feed; the valid
    ones are stored, and how many pass each rule is logged by the same pass.
    """

    name: str
    build: Callable[[Tables], DataFrame]
    source: str | None = None


def _bronze(feed: DataFrame, source: str) -> DataFrame:
    return stamp_lineage(feed, source).select(*FIELDS[source], *LINEAGE_COLUMNS, *LANDING_COLUMNS)


def platform_flows(feeds: dict[str, DataFrame]) -> list[list[Flow]]:
    """All flows in stages; those of one stage need only tables of earlier ones."""
    txn, mer, usr = (SILVER_DATASETS[s] for s in (TRANSACTIONS, MERCHANTS, USERS))
    landed = lambda tables, source: tables(f"bronze.{source}").select(*FIELDS[source], *LANDING_COLUMNS, "_record_hash")
    return [
        [Flow(f"bronze.{s}", lambda tables, s=s: _bronze(feeds[s], s)) for s in SOURCE_NAMES],
        [*[Flow(SILVER_DATASETS[s], lambda tables, s=s: deduplicated(landed(tables, s), s), s) for s in SOURCE_NAMES],
         Flow("quarantine", lambda tables: quarantine_all(quarantine(landed(tables, s), s) for s in SOURCE_NAMES))],
        [Flow("gold_merchant_risk_kpis", lambda tables: marts.merchant_risk_kpis(tables(txn), tables(mer))),
         Flow("gold_daily_reversal_rate", lambda tables: marts.daily_reversal_rate(tables(txn), tables(mer))),
         Flow("gold_user_channel_summary", lambda tables: marts.user_channel_summary(tables(txn), tables(usr))),
         Flow("dim_merchant", lambda tables: star.dim_merchant(tables(mer))),
         Flow("dim_user", lambda tables: star.dim_user(tables(usr), tables(txn))),
         Flow("dim_channel", lambda tables: star.dim_channel(tables(txn))),
         Flow("dim_date", lambda tables: star.dim_date(tables(txn))),
         Flow("fact_transactions", lambda tables: star.fact_transactions(tables(txn)))],
        [Flow("gold_merchant_anomaly_candidates",
              lambda tables: marts.merchant_anomaly_candidates(tables("gold_merchant_risk_kpis"))),
         Flow("mv_risk_by_merchant_channel",
              lambda tables: star.rollup_merchant_channel(tables("fact_transactions"), tables("dim_merchant"))),
         Flow("mv_daily_reversal_rate",
              lambda tables: star.rollup_daily(tables("fact_transactions"), tables("dim_merchant")))],
    ]


def run_flow(spark: SparkSession, flow: Flow, root: str, pipeline_id: str, update_id: str) -> None:
    """Replace one flow's table under ``root`` and log the rows it holds now, or log why that failed."""
    tables = lambda name: read_current(spark, f"{root}/{name}")
    outcome: dict = {}
    try:
        df, checks = flow.build(tables), None
        if flow.source:
            observed, checks = observe_rules(df, flow.source)
            df = validate(observed, flow.source)
        outcome["output_rows"] = replace_table(df, f"{root}/{flow.name}").count()
        if checks is not None:
            counts = checks.get
            outcome["expectations"] = [
                {"name": r.name, "dataset": flow.name, "passed_records": counts[r.name],
                 "failed_records": counts["_rows"] - counts[r.name]} for r in RULES[flow.source]]
    except Exception as error:  # whatever stops a flow is its logged outcome
        outcome = {"error": f"{type(error).__name__}: {error}"[:2000]}
    append_events(flow_outcome_event(spark, flow.name, pipeline_id, update_id, **outcome), f"{root}/run_events")


def run_platform(spark: SparkSession, stages: Iterable[Iterable[Flow]], root: str,
                 pipeline_id: str = "payrisk-platform") -> DataFrame:
    """Run all flows, those of one stage side by side, and return the events that this run has logged."""
    update_id, log = new_update_id(), f"{root}/run_events"
    append_events(update_events(spark, pipeline_id, update_id, "", "create_update"), log)
    for stage in stages:
        run_concurrently(*[lambda flow=flow: run_flow(spark, flow, root, pipeline_id, update_id) for flow in stage])
    mine = F.col("origin.update_id") == update_id
    failed = flow_outcomes(spark.read.parquet(log).where(mine)).where("status = 'FAILED'").count()
    append_events(update_events(spark, pipeline_id, update_id, "FAILED" if failed else "COMPLETED"), log)
    return spark.read.parquet(log).where(mine)


def platform_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole platform from empty storage, and report from its log what each flow wrote."""
    feeds = {s: read_feed(spark, base_dir, s) for s in SOURCE_NAMES}
    return flow_outcomes(run_platform(spark, platform_flows(feeds), run_folder(spark, "platform")))
