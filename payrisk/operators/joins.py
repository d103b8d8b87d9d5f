"""Join helpers for joins whose key has very few distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side at most this many rows is broadcast; beyond it the join is salted.
BROADCAST_ROW_LIMIT = 100_000
SALT_BUCKETS = 64


def replicate_join(big: DataFrame, small: DataFrame, on: list[str], spread_by: str,
                   max_broadcast_rows: int = BROADCAST_ROW_LIMIT, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Inner equi-join of a large table to a small one on a low-cardinality key.

    A shuffle join on such a key would send each key's rows to one task.  The
    small side is broadcast after its row count is checked; if it is larger
    than ``max_broadcast_rows`` the large side is salted by a hash of
    ``spread_by`` and the small side replicated across the salts instead.
    """
    rows = small.count()
    if rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, "inner")
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], "inner").drop("_salt")
