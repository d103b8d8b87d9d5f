"""First-arrival deduplication by business key.

The earliest row per key wins, in arrival order (landed_at, source_file,
file_row); NULL keys count as one key.  It is written as a grouped ``min`` of a
struct led by the arrival columns rather than a window: the aggregate combines
map-side, so a hot key (a NULL id or one heavy merchant) shrinks to one row per
task before the shuffle instead of landing whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.sources.feeds import ARRIVAL_ORDER


def first_arrival(df: DataFrame, key: str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per distinct ``key`` (NULL included): the earliest row in ``order``.

    Rows tied on every ``order`` column must be identical, as copies of one
    landed record are.  Columns keep their original order.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    firsts = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return firsts.select(key, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def arrival_rank_keys(df: DataFrame, key: str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """(key, arrival columns) of each key's first arrival, for matching rows back to it."""
    firsts = df.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    return firsts.select(key, *[F.col(f"_first.{c}").alias(c) for c in order])
