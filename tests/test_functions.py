import datetime as dt
import hashlib
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrisk.config import USER_ID_PATTERN
from payrisk.functions import clean_string, normalize_lower, normalize_upper, parse_amount, parse_date, record_hash
from payrisk.functions.exact import band, half_up_ratio, mean_cents_half_up, ratio_4dp, utc_date
from payrisk.functions.parse import is_complete_json


def _one(spark, col, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_text_normalization(spark):
    assert _one(spark, clean_string("s"), [" a ", "  ", "", "\tx", None]) == ["a", None, None, "\tx", None]
    assert _one(spark, normalize_lower("s"), [" WEB ", "\tweb"]) == ["web", "\tweb"]
    assert _one(spark, normalize_upper("s"), ["pen", " usd "]) == ["PEN", "USD"]


def test_parse_amount_examples(spark):
    cases = {
        "$1,200.50": Decimal("1200.50"), "120,50": Decimal("12050.00"), "(50.00)": Decimal("50.00"),
        "1.005": Decimal("1.01"), "S/. 1.00": None, "-5": Decimal("-5.00"), "abc": None, "-": None,
        "1.2.3": None, "12345678901234567": None, "0": Decimal("0.00"), "1.234,56": Decimal("1.23"),
        "(50)": Decimal("50.00"), "S/. 120.50": None, "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
    }
    got = _one(spark, parse_amount("s"), list(cases))
    assert dict(zip(cases, got)) == cases


def test_parse_date_examples(spark):
    d = dt.date(2026, 5, 30)
    cases = {"2026-05-30": d, "30/05/2026": d, "20260530": d, "2026-5-3": None, "2026-02-30": None,
             " 2026-05-30": None, "2026-05-30 10:22:01": None, "29/02/2024": dt.date(2024, 2, 29),
             "20230229": None, "2026-05-30 ": None, "abc": None}
    assert dict(zip(cases, _one(spark, parse_date("s"), list(cases)))) == cases


def test_record_hash_matches_sha256_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("x", "y")], "p string, q string")
    got = [r[0] for r in df.select(record_hash(["p", "q"])).collect()]
    assert got[0] == got[1] == hashlib.sha256(b"a").hexdigest()
    assert got[2] == hashlib.sha256("x||y".encode()).hexdigest()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**10)), min_size=1, max_size=20))
def test_half_up_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(pairs, got):
        q = Fraction(n, d)
        expected = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
        assert int(g) == expected


def test_mean_cents_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.00"), 3), (Decimal("0.05"), 2), (Decimal("-0.05"), 2)],
                               "s decimal(28,2), n long")
    got = [r[0] for r in df.select(mean_cents_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("0.33"), Decimal("0.03"), Decimal("-0.03")]


def test_band_boundaries(spark):
    assert _one(spark, band(F.col("x")), [0.7, 0.6999, 0.4, 0.3999, None], "x double") == \
        ["alto", "medio", "medio", "bajo", "bajo"]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Lima")
        df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 1, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ratio_of_a_large_group_is_not_rounded_twice(spark):
    df = spark.createDataFrame([(333_351, 1_000_003)], "n long, d long")
    assert df.select(ratio_4dp(F.col("n"), F.col("d"))).first()[0] == 3333


def test_complete_json(spark):
    cases = {'{"a": 1}': True, '[1, {"b": null}]': True, '"x"': True, "null": True, '{"a": 1} junk': False,
             '{"a": 1} {"b": 2}': False, '{"a": 1}, {"b": 2}': False, "{'a': 1}": False, '{"a": ': False, "": False,
             None: False}
    assert dict(zip(cases, _one(spark, is_complete_json(F.col("s")), list(cases)))) == cases


def test_patterns_match_the_whole_value(spark):
    values = ["USR-123456", "USR-123456\n", "xUSR-123456"]
    assert _one(spark, F.col("s").rlike(USER_ID_PATTERN), values) == [True, False, False]
