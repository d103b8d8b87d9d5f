"""Column expressions: cleaning, parsing, fingerprints and exact risk arithmetic.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from payrisk.functions.text import clean_string, normalize_lower, normalize_upper
from payrisk.functions.parse import parse_amount, parse_date
from payrisk.functions.fingerprint import record_hash
from payrisk.functions.exact import half_up_ratio, ratio_4dp, band

__all__ = [
    "clean_string", "normalize_lower", "normalize_upper", "parse_amount", "parse_date",
    "record_hash", "half_up_ratio", "ratio_4dp", "band",
]
