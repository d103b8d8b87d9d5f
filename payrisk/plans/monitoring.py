"""Monitoring jobs over the run event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import monitoring
from payrisk.sources.feeds import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_events")


def records_by_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Throughput per layer, flow and day, published as the view ``vw_records_by_layer``."""
    df = monitoring.records_by_layer(_events(spark, base_dir))
    df.createOrReplaceTempView("vw_records_by_layer")
    return df


def quality_expectations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule results per flow progress event, published as the view ``vw_quality_expectations``."""
    df = monitoring.quality_expectations(_events(spark, base_dir))
    df.createOrReplaceTempView("vw_quality_expectations")
    return df


def expectation_failures_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily passed and failed totals per flow and rule."""
    return monitoring.expectation_failures_daily(_events(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per pipeline update."""
    return monitoring.run_summary(_events(spark, base_dir))
