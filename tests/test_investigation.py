"""Linked users, balances of reversed payments and merchant versions, against plain versions of each on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from payrisk.config import MERCHANTS
from payrisk.operators import graph
from payrisk.operators.balances import payment_balances
from payrisk.operators.history import merchant_history, merchant_versions
from payrisk.operators.linkage import linked_users
from payrisk.sources.feeds import FIELDS
from payrisk.storage import snapshot

TXN = ("transaction_id string, user_id string, merchant_id string, currency string, amount decimal(18,2), "
       "transaction_type string, status string, reference_id string, transaction_date date")


def transactions(spark, rows):
    names = [c.split()[0] for c in TXN.split(", ")]
    base = dict(user_id="U1", merchant_id="M1", currency="PEN", amount=Decimal(10), transaction_type="pago",
                status="aprobado", reference_id=None, transaction_date=dt.date(2024, 1, 1))
    return spark.createDataFrame([tuple((base | r)[n] for n in names) for r in rows], TXN)


def groups_by_hand(pairs):
    """Connected groups of two or more keys, by merging sets."""
    group = {}
    for a, b in pairs:
        joined = group.get(a, {a}) | group.get(b, {b})
        for key in joined:
            group[key] = joined
    return {tuple(sorted(g)) for g in group.values() if len(g) > 1}


@pytest.fixture(params=[10_000, 5], ids=["few rows per key", "frequent keys"])
def frequent(request, monkeypatch):
    """Run with and without keys that are treated as frequent."""
    monkeypatch.setattr(graph, "FREQUENT_ROWS", request.param)


def test_users_are_linked_directly_and_through_others(spark, frequent):
    random.seed(4)
    # A third of the users give one phone; the others share values by chance or in a long row.
    users = [(f"U{i:04}", f"D{random.randrange(900)}", f"m{i // 2}@x" if i < 40 else f"{i}@x",
              "+1" if i % 3 == 0 else f"+{i}") for i in range(600)]
    users += [(f"V{i:03}", f"W{i}", None, f"+v{i}") for i in range(100)]
    users += [(f"V{i:03}", f"W{i + 1}", None, None) for i in range(99)]
    frame = spark.createDataFrame(users, "user_id string, document_id string, email string, phone string")
    holders = defaultdict(list)
    for user, *values in users:
        for field, value in enumerate(values):
            if value is not None:
                holders[field, value].append(user)
    expected = groups_by_hand((h[0], u) for h in holders.values() for u in h)
    txn = transactions(spark, [dict(transaction_id=f"T{i}", user_id="V050", status="rechazado") for i in range(3)])
    rows = linked_users(frame, txn).collect()
    assert {tuple(r.user_ids) for r in rows} == expected
    assert all(r.group_id == r.user_ids[0] and r.user_count == len(r.user_ids) for r in rows)
    chain = next(r for r in rows if r.group_id == "V000")
    assert (chain.user_count, chain.transaction_count, chain.reversal_count, chain.rejected_count) == (100, 3, 0, 3)


def test_no_users_and_no_links(spark):
    empty = spark.createDataFrame([], "user_id string, document_id string, email string, phone string")
    assert linked_users(empty, transactions(spark, [])).count() == 0
    assert payment_balances(transactions(spark, [])).count() == 0


def balance_by_hand(rows):
    """Follow each reversal step by step."""
    by_id, result = {r["transaction_id"]: r for r in rows}, {}
    for r in rows:
        at, seen, steps = r, set(), 0
        while at["transaction_type"] == "reversa" and at["transaction_id"] not in seen:
            seen.add(at["transaction_id"])
            target = by_id.get(at["reference_id"])
            if target is None or target["currency"] != at["currency"]:
                break
            at, steps = target, steps + 1
        if steps and at["transaction_type"] != "reversa":
            count, net = result.get(at["transaction_id"], (0, at["amount"]))
            result[at["transaction_id"]] = count + 1, net + r["amount"] * (-1 if steps % 2 else 1)
    return result


def test_balances_follow_chains_of_any_shape(spark, frequent):
    random.seed(7)
    rows = [dict(transaction_id=f"T{i}", currency=random.choice(["PEN", "PEN", "PEN", "USD"]), amount=Decimal(random.randrange(1, 99)),
                 transaction_type="pago" if i < 40 else "reversa",
                 reference_id=None if i < 40 else f"T{random.choice([0, random.randrange(420)])}") for i in range(400)]
    got = {r.transaction_id: (r.reversal_count, r.net_amount) for r in payment_balances(transactions(spark, rows)).collect()}
    assert got == balance_by_hand(rows) and len(got) > 5


def test_a_chain_of_a_thousand_reversals_takes_ten_rounds(spark, monkeypatch):
    rounds = Counter()
    monkeypatch.setattr(graph, "snapshot", lambda df, purpose: (rounds.update([purpose]), snapshot(df, purpose))[1])
    circle = [dict(transaction_id=f"C{i}", transaction_type="reversa", reference_id=f"C{(i + 1) % 3}") for i in range(3)]
    chain = [dict(transaction_id="R0")] + [dict(transaction_id=f"R{i}", transaction_type="reversa", reference_id=f"R{i - 1}")
                                           for i in range(1, 1001)]
    row, = payment_balances(transactions(spark, chain + circle)).collect()
    assert (row.transaction_id, row.reversal_count, row.net_amount, row.over_reversed) == ("R0", 1000, Decimal(10), False)
    assert rounds["chains"] <= 12  # the links themselves, ten doublings, and one to see that the circle stays


def merchants(spark, rows):
    names = [*FIELDS[MERCHANTS], "landed_at", "source_file", "file_row"]
    base = dict(merchant_name="Shop", category="moda", country="PE", affiliation_date=dt.date(2020, 1, 1), status="activo",
                risk_level=None, source_file="f", file_row=1)
    return spark.createDataFrame([tuple((base | r)[n] for n in names) for r in rows],
                                 "merchant_id string, merchant_name string, category string, country string, "
                                 "affiliation_date date, status string, risk_level string, landed_at timestamp, "
                                 "source_file string, file_row int")


def test_merchant_periods(spark):
    day = lambda d, hour=0: dt.datetime(2024, 1, d, hour)
    versions = merchants(spark, [
        dict(merchant_id="M1", landed_at=day(3)), dict(merchant_id="M1", landed_at=day(5), status="suspendido"),
        dict(merchant_id="M1", landed_at=day(5, 9), status="activo"),  # the last of the day: nothing has changed
        dict(merchant_id="M1", landed_at=day(7), status="suspendido"), dict(merchant_id="M1", landed_at=day(9), status="suspendido"),
        dict(merchant_id="M1", landed_at=day(10), status="suspendido", risk_level="alto"), dict(merchant_id="M2", landed_at=day(4))])
    txn = transactions(spark, [dict(transaction_id=f"T{d}", transaction_date=dt.date(2024, 1, d)) for d in range(1, 13)])
    rows = merchant_history(versions, txn).orderBy("merchant_id", "valid_from").collect()
    assert [(r.merchant_id, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.transaction_count, r.total_amount)
            for r in rows] == [("M1", "activo", 3, 6, 4, 40), ("M1", "suspendido", 7, 9, 3, 30), ("M1", "suspendido", 10, None, 3, 30),
                               ("M2", "activo", 4, None, 0, 0)]


def test_merchant_periods_have_no_gaps(spark, data_dir):
    from payrisk.plans.investigation import _valid_records

    versions = merchant_versions(_valid_records(spark, f"{data_dir}/sf0.01", MERCHANTS)).orderBy("merchant_id", "valid_from").collect()
    for a, b in zip(versions, versions[1:]):
        assert (a.valid_to + dt.timedelta(1) == b.valid_from) if a.merchant_id == b.merchant_id else a.valid_to is None
    assert versions[-1].valid_to is None


def test_periods_are_found_without_a_range_join(spark, data_dir):
    from payrisk.plans.investigation import merchant_history as job

    plan = job.__wrapped__(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
