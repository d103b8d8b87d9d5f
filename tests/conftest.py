"""Shared fixtures: one local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from payrisk.session import build_session
from payrisk.sources.feeds import FIELDS, feed_schema


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("payrisk-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


T0 = dt.datetime(2026, 6, 1, 8, 0, 0)


def feed(spark: SparkSession, source: str, rows: list[dict]) -> DataFrame:
    """A feed DataFrame from dicts of raw fields; landing position defaults to one file in list order."""
    out = []
    for i, r in enumerate(rows):
        values = [r.get(f) for f in FIELDS[source]]
        out.append(values + [r.get("source_file", "landing/f1.csv"),
                             r.get("landed_at", T0 + dt.timedelta(minutes=i)), r.get("file_row", i + 1)])
    return spark.createDataFrame(out, feed_schema(source))
