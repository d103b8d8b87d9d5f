"""Money and date parsing that never raises, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.config import DATE_FORMATS
from payrisk.functions.text import ColumnOrName, _col

# Regular expressions that a date text must match in full before its layout is tried,
# so unpadded fields, padding and trailing times never parse.
_DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "yyyyMMdd": r"^[0-9]{8}$",
}


def is_complete_json(text: Column) -> Column:
    """Whether ``text`` is one whole JSON value, with nothing after it and no single-quoted strings.

    Spark's parser stops at the end of the first value.  Wrapped in an object and in a list, text with
    anything behind that value is broken in one of the two.
    """
    strict = {"allowSingleQuotes": "false"}
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", strict)["v"]
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    return F.coalesce((field.isNotNull() & (F.size(items) == 1)) | (F.trim(text) == "null"), F.lit(False))


def parse_amount(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Keep only digits, '.' and '-', then cast to decimal, rounding half up.

    Locale is ignored on purpose: '120,50' reads as 12050.00 and '1.234,56' as 1.23.
    Text that is not a number after stripping, or that overflows, is NULL.
    """
    stripped = F.regexp_replace(_col(c), r"[^0-9.\-]", "")
    return stripped.try_cast(f"decimal({precision},{scale})")


def parse_date(c: ColumnOrName, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First layout that matches the whole untrimmed text and names a real day, else NULL."""
    col = _col(c)
    attempts = []
    for fmt in formats:
        parsed = F.try_to_date(col, fmt)
        shape = _DATE_SHAPES.get(fmt)
        attempts.append(F.when(col.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)
