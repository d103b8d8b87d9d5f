"""The platform's own runs: failed flows, former table contents, and rule counts that are logged again."""

import pytest
from pyspark.sql import functions as F

from payrisk.config import SOURCE_NAMES, TRANSACTIONS
from payrisk.operators.monitoring import flow_outcomes, rule_trend
from payrisk.plans.events import log_daily_rule_counts
from payrisk.operators.silver import deduplicated
from payrisk.plans.platform import Flow, platform_flows, run_platform
from payrisk.sources.feeds import read_feed
from payrisk.storage import read_current, replace_table
from tests.conftest import feed
from tests.test_rules import TXN_OK


def outcomes(events):
    return {r.flow_name: (r.status, r.output_rows) for r in flow_outcomes(events).collect()}


def failing(tables):
    raise ValueError("made up for the test")


def test_a_failed_flow_is_logged_and_keeps_its_table(spark, scratch):
    source = lambda n: Flow("numbers", lambda tables: spark.range(n))
    double = Flow("doubled", lambda tables: tables("numbers").selectExpr("id * 2 AS id"))
    broken = Flow("doubled", lambda tables: tables("numbers").selectExpr("raise_error('made up for the test') AS id"))
    assert outcomes(run_platform(spark, [[source(3)], [double]], scratch)) == {
        "numbers": ("COMPLETED", 3), "doubled": ("COMPLETED", 3)}
    for wrong in (broken, Flow("doubled", failing)):
        events = run_platform(spark, [[source(5)], [wrong]], scratch)
        assert outcomes(events) == {"numbers": ("COMPLETED", 5), "doubled": ("FAILED", None)}
        assert read_current(spark, f"{scratch}/doubled").count() == 3
        state = events.where("event_type = 'update_progress'").select(F.get_json_object("details", "$.update_progress.state"))
        assert [r[0] for r in state.collect()] == ["FAILED"]


def test_a_table_may_be_replaced_by_a_change_of_itself(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_current(spark, f"{scratch}/table")
    replace_table(spark.range(4), f"{scratch}/table")
    replace_table(read_current(spark, f"{scratch}/table").where("id > 1"), f"{scratch}/table")
    assert sorted(r.id for r in read_current(spark, f"{scratch}/table").collect()) == [2, 3]


def test_every_completed_flow_has_logged_its_tables_rows(spark, data_dir, scratch):
    feeds = {s: read_feed(spark, f"{data_dir}/sf0.001", s) for s in SOURCE_NAMES}
    logged = outcomes(run_platform(spark, platform_flows(feeds), scratch))
    assert len(logged) == 18
    for name, (status, rows) in logged.items():
        assert status == "COMPLETED" and rows == read_current(spark, f"{scratch}/{name}").count() > 0, name


def test_dates_that_are_logged_again_count_once(spark, data_dir, scratch):
    feeds = {s: read_feed(spark, f"{data_dir}/sf0.001", s) for s in SOURCE_NAMES}
    early = {s: f.where("landed_at < '2020-01-01'") for s, f in feeds.items()}
    log_daily_rule_counts(early, f"{scratch}/again")
    log_daily_rule_counts(feeds, f"{scratch}/again")
    log_daily_rule_counts(feeds, f"{scratch}/once")
    again, once = (rule_trend(spark.read.parquet(f"{scratch}/{n}")) for n in ("again", "once"))
    assert again.exceptAll(once).count() == once.exceptAll(again).count() == 0 < once.count()
    per_rule = once.groupBy("run_date", "dataset").agg(F.count_distinct(F.expr("passed_records + failed_records")).alias("n"))
    assert per_rule.where("n <> 1").count() == 0


def test_rows_stored_with_their_fingerprint_keep_it(spark):
    stored = feed(spark, TRANSACTIONS, [TXN_OK]).withColumn("_record_hash", F.lit("ab" * 32))
    assert deduplicated(stored, TRANSACTIONS).first()["_record_hash"] == "ab" * 32
