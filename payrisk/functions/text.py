"""Text normalization: trim spaces, fold case, turn empty text into NULL.

Spark's ``trim`` removes U+0020 only, so tabs and other white space stay and
make a code fail its vocabulary check, as intended.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_string(c: ColumnOrName) -> Column:
    """Trim spaces; empty text becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalize_upper(c: ColumnOrName) -> Column:
    """Trim spaces and upper-case; empty text becomes NULL (currency, country)."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def normalize_lower(c: ColumnOrName) -> Column:
    """Trim spaces and lower-case; empty text becomes NULL (codes, email)."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))
