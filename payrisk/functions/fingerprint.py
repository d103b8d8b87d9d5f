"""Lineage fingerprint of a raw record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "||"


def record_hash(fields: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the fields joined by '||', NULL fields skipped.

    Because NULLs are skipped, ('a', NULL) and (NULL, 'a') hash alike: the hash
    leads back to a raw record, it is never a key.
    """
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *[F.col(f).cast("string") for f in fields]), 256)
