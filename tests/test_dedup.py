"""First-arrival deduplication: the earliest row per key wins, before validation."""

import datetime as dt

from payrisk.config import TRANSACTIONS
from payrisk.operators import silver
from payrisk.operators.dedup import first_arrival
from tests.conftest import feed
from tests.test_rules import TXN_OK

T = dt.datetime(2026, 6, 1)


def test_valid_then_changed_keeps_first(spark):
    rows = [{**TXN_OK, "landed_at": T}, {**TXN_OK, "amount": "999.00", "landed_at": T + dt.timedelta(days=1)}]
    out = silver.silver_transactions(feed(spark, TRANSACTIONS, rows)).collect()
    assert len(out) == 1 and str(out[0].amount) == "120.50"


def test_invalid_first_arrival_claims_the_key(spark):
    rows = [{**TXN_OK, "amount": "abc", "landed_at": T}, {**TXN_OK, "landed_at": T + dt.timedelta(days=1)}]
    assert silver.silver_transactions(feed(spark, TRANSACTIONS, rows)).count() == 0


def test_arrival_order_ties_break_by_file_then_row(spark):
    rows = [{**TXN_OK, "amount": "3.00", "landed_at": T, "source_file": "b.csv", "file_row": 1},
            {**TXN_OK, "amount": "2.00", "landed_at": T, "source_file": "a.csv", "file_row": 2},
            {**TXN_OK, "amount": "1.00", "landed_at": T, "source_file": "a.csv", "file_row": 3}]
    assert str(silver.silver_transactions(feed(spark, TRANSACTIONS, rows)).first().amount) == "2.00"


def test_null_keys_count_as_one_key(spark):
    rows = [{**TXN_OK, "transaction_id": None}, {**TXN_OK, "transaction_id": "  "}, {**TXN_OK}]
    df = feed(spark, TRANSACTIONS, rows)
    from payrisk.operators.cleaning import clean_transactions
    firsts = first_arrival(clean_transactions(df), "transaction_id")
    assert firsts.count() == 2


def test_exact_copies_collapse(spark):
    rows = [{**TXN_OK, "file_row": 1}, {**TXN_OK, "file_row": 1}]
    assert silver.silver_transactions(feed(spark, TRANSACTIONS, rows)).count() == 1
