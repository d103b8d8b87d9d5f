"""Physical plans stay JVM-side, form no cartesian products and push filters into the Parquet scan."""

import os

import pytest

from payrisk.plans import batch, gold, monitoring, privacy, star


def computed(job):
    """The job without its last step of storing the result, so that its own plan shows."""
    return getattr(job, "__wrapped__", job)


JOBS = [batch.silver_transactions, batch.quarantine_all, batch.file_quality_report, batch.ignored_corrections,
        gold.merchant_risk_kpis, gold.daily_reversal_rate, gold.user_channel_summary, gold.orphan_references,
        gold.reversal_reference_check, star.fact_transactions, star.dim_user, privacy.legacy_row_filter,
        monitoring.run_summary, batch.ingest_merchant_json, batch.resolve_manifests]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, data_dir, job):
    plan = _plan(computed(job)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = monitoring.records_by_layer(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,flow_progress)]" in plan
    scan = computed(star.dim_channel)(spark, os.path.join(data_dir, "sf0.001"))
    assert "ReadSchema: struct<transaction_id:string,user_id:string,merchant_id:string,channel:string" in _plan(scan)


def test_aggregation_happens_before_the_dimension_join(spark, data_dir):
    df = computed(gold.merchant_risk_kpis)(spark, os.path.join(data_dir, "sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join LeftOuter")
    assert join_at >= 0 and "Aggregate" in optimized[join_at:]


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    """A hot key is reduced per task: the partial aggregate sits below the exchange."""
    plan = _plan(computed(batch.dedup_first_arrival)(spark, os.path.join(data_dir, "sf0.001")))
    partial = plan.find("partial_min")
    exchange = plan.find("Exchange hashpartitioning(transaction_id")
    assert partial > exchange >= 0  # the plan prints top-down, so the partial step appears after its exchange


def test_salted_fallback_matches_broadcast(spark):
    from pyspark.sql import functions as F

    from payrisk.operators.joins import replicate_join
    big = spark.range(2000).select(F.col("id").cast("string").alias("user_id"),
                                   F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("k"))
    small = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    fast = replicate_join(big, small, ["k"], "user_id")
    salted = replicate_join(big, small, ["k"], "user_id", max_broadcast_rows=0, buckets=8)
    assert fast.count() == salted.count() == 2000 // 3 + 1 + 2 * (2000 - (2000 // 3 + 1))
    assert fast.exceptAll(salted.select(*fast.columns)).count() == 0


def test_library_avoids_slow_and_unsafe_calls():
    import pathlib

    import payrisk
    banned = ("pandas_udf", "F.udf(", "@udf", "localCheckpoint", "crossJoin", "toPandas", ".rdd.map")
    root = pathlib.Path(payrisk.__file__).parent
    offenders = [(str(p.relative_to(root)), b) for p in root.rglob("*.py") for b in banned if b in p.read_text()]
    assert offenders == []
