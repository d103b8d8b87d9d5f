"""Every job with DuckDB reference SQL returns the same multiset of rows as that SQL."""

import os

import pytest

from payrisk.plans.sql import available, reference_sql
from tests.oracle import compare, duckdb_connection


def _job(name):
    from payrisk.plans import batch, events, gold, investigation, monitoring, privacy, star
    for module in (batch, gold, star, privacy, monitoring, investigation, events):
        if hasattr(module, name):
            return getattr(module, name)
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if _job(n) is not None])
def test_matches_reference_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    ok, message = compare(_job(name)(spark, base), duckdb_connection(base), reference_sql(name))
    assert ok, message
