"""Double charges, compromise points, surges and the reversal model, against plain versions of each on made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators.charges import double_charges
from payrisk.operators.exposure import compromise_points
from payrisk.operators.reversal_model import INPUTS, fit_weights, payment_inputs, reversal_model
from payrisk.operators.surges import chance_of_at_least, merchant_surges

COLUMNS = dict(transaction_id="string", user_id="string", merchant_id="string", channel="string", currency="string",
               amount="decimal(18,2)", transaction_type="string", status="string", reference_id="string", transaction_date="date")
START = dt.date(2024, 1, 1)


def transactions(spark, rows):
    """Silver transactions from dicts; ``day`` counts from the start of 2024."""
    base = dict(user_id="U1", merchant_id="M1", channel="web", currency="PEN", amount=Decimal(10), transaction_type="pago",
                status="aprobado", reference_id=None)
    full = [base | dict(transaction_id=f"T{i:04}", transaction_date=START + dt.timedelta(r.get("day", 0))) | r for i, r in enumerate(rows)]
    schema = ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in full], schema)


def random_transactions(seed, size, days=120):
    """A third of the rows belong to one user and merchant."""
    random.seed(seed)
    rows = []
    for i in range(size):
        hot = random.random() < 1 / 3
        kind = random.choice(["pago", "pago", "pago", "reversa", "retiro"])
        rows.append(dict(user_id="U0" if hot else f"U{random.randrange(9)}", merchant_id="M0" if hot else f"M{random.randrange(6)}",
                         channel=random.choice(["web", "app", "pos"]), amount=Decimal(random.choice([5, 10, 900])),
                         currency=random.choice(["PEN", "USD"]), transaction_type=kind, day=random.randrange(days),
                         status=random.choice(["aprobado", "aprobado", "aprobado", "rechazado", "pendiente"]),
                         reference_id=f"T{random.randrange(size):04}" if kind == "reversa" else None))
    return rows


def test_runs_of_equal_payments(spark):
    pay = lambda day, **more: dict(day=day) | more
    rows = [pay(0), pay(1), pay(1), pay(2),            # one run over three days
            pay(4), pay(6),                            # too far apart
            pay(4, amount=Decimal("10.01")), pay(4, user_id="U2"), pay(4, currency="USD"), pay(1, status="rechazado"),
            pay(9), pay(9),
            dict(day=9, transaction_type="reversa", reference_id="T0010"), dict(day=9, transaction_type="reversa", reference_id="T0010"),
            dict(day=9, transaction_type="reversa", reference_id="T0000", currency="USD"),
            dict(day=9, transaction_type="reversa", reference_id="T0001", status="pendiente")]
    got = [(r.first_date.day, r.last_date.day, r.payment_count, r.transaction_ids, r.reversed_count, r.open_amount)
           for r in double_charges(transactions(spark, rows)).orderBy("first_date").collect()]
    assert got == [(1, 3, 4, ["T0000", "T0001", "T0002", "T0003"], 0, Decimal(30)), (10, 10, 2, ["T0010", "T0011"], 1, Decimal(0))]
    wider = double_charges(transactions(spark, rows), max_days=3).collect()
    assert [(r.payment_count, r.reversed_count) for r in wider] == [(8, 1)]


def test_double_charges_do_not_depend_on_order_and_share_no_payment(spark):
    txn = transactions(spark, random_transactions(3, 600, days=30))
    found = double_charges(txn).orderBy("user_id", "merchant_id", "currency", "amount", "first_date").collect()
    again = double_charges(txn.orderBy(F.rand(5))).orderBy("user_id", "merchant_id", "currency", "amount", "first_date").collect()
    ids = [i for r in found for i in r.transaction_ids]
    assert found == again and len(ids) == len(set(ids)) > 20


def test_compromise_points_against_plain_loops(spark):
    rows = random_transactions(11, 400, days=200)
    exposed, rejected = {}, defaultdict(set)
    for r in rows:
        key = r["user_id"], r["merchant_id"]
        if r["status"] == "aprobado":
            exposed[key] = min(exposed.get(key, 999), r["day"])
        if r["status"] == "rechazado":
            rejected[r["user_id"]].add((r["merchant_id"], r["day"]))
    want = defaultdict(lambda: [0, 0, 0])
    for (user, merchant), day in exposed.items():
        gaps = {d - day for m, d in rejected[user] if m != merchant}
        for i, hit in enumerate([True, any(-7 <= g < 0 for g in gaps), any(0 < g <= 7 for g in gaps)]):
            want[merchant][i] += hit
    got = {r.merchant_id: r for r in compromise_points(transactions(spark, rows), days=7).collect()}
    assert {m: [r.exposed_users, r.hit_before, r.hit_after] for m, r in got.items()} == dict(want)
    assert all(math.isclose(r.excess_rate, (r.hit_after - r.hit_before) / r.exposed_users, abs_tol=5.1e-5) for r in got.values())
    assert any(r.excess_rate < 0 for r in got.values()) and any(r.excess_rate > 0 for r in got.values())


def exact_chance(found, drawn, marked, total):
    ways = sum(math.comb(marked, x) * math.comb(total - marked, drawn - x) for x in range(found, min(drawn, marked) + 1))
    return float(Fraction(ways, math.comb(total, drawn)))


def test_chances_against_exact_fractions(spark):
    random.seed(2)
    cases = [(2, 2, 2, 10), (1, 1, 1, 1000), (0, 5, 0, 5), (3, 3, 3, 3), (5, 5, 5, 9), (400, 2000, 500, 6000), (90, 3000, 100, 200_000),
             (1000, 1000, 1000, 3000), (2510, 5000, 50_000, 100_000)]
    for _ in range(300):
        total = random.randrange(1, 60)
        drawn, marked = random.randrange(1, total + 1), random.randrange(total + 1)
        cases.append((random.randrange(max(0, drawn + marked - total), min(drawn, marked) + 1), drawn, marked, total))
    df = spark.createDataFrame(cases, "found long, drawn long, marked long, total long")
    for r in df.withColumn("chance", chance_of_at_least(*[F.col(c) for c in df.columns])).collect():
        assert r.chance == pytest.approx(exact_chance(r.found, r.drawn, r.marked, r.total), rel=1e-9, abs=1e-300), r


def test_surges_need_history_and_count_the_limit_itself(spark):
    rows = ([dict(day=d, merchant_id="M1") for d in range(8)] + [dict(day=9, merchant_id="M1", transaction_type="reversa")] * 2
            + [dict(day=0, merchant_id="M2", status="rechazado")] * 5                      # no history
            + [dict(day=0, merchant_id="M3")] * 999 + [dict(day=90, merchant_id="M3", status="rechazado")]
            + [dict(day=181, merchant_id="M3", status="rechazado")])                       # history too old
    got = {(r.merchant_id, (r.transaction_date - START).days): r for r in merchant_surges(transactions(spark, rows)).collect()}
    assert got["M1", 9].reversal_chance == pytest.approx(1 / 45) and not got["M1", 9].surge and got["M1", 9].baseline_count == 8
    assert (got["M2", 0].rejected_chance, got["M2", 0].surge, got["M2", 0].baseline_count) == (1.0, False, 0)
    assert got["M3", 90].rejected_chance == pytest.approx(0.001) and got["M3", 90].surge
    assert (got["M3", 181].baseline_count, got["M3", 181].surge) == (0, False)
    assert sum(r.transaction_count for r in got.values()) == len(rows)


def test_reversal_inputs_look_only_at_earlier_days(spark):
    rows = [dict(day=0, transaction_type="reversa", reference_id="T0001"), dict(day=0), dict(day=1, channel="pos", amount=Decimal("2.50")),
            dict(day=1, user_id="U2"), dict(day=2, status="pendiente"), dict(day=5, transaction_type="reversa", reference_id="T0001")]
    got = {r.transaction_id: r for r in payment_inputs(transactions(spark, rows)).collect()}
    assert sorted(got) == ["T0001", "T0002", "T0003"]
    assert (got["T0001"].merchant_share, got["T0001"].user_share, got["T0001"].reversed_on) == (0, 0, START)
    assert (got["T0002"].merchant_share, got["T0002"].user_share, got["T0002"].pos, got["T0002"].web) == (0.5, 0.5, 1, 0)
    assert (got["T0003"].merchant_share, got["T0003"].user_share) == (0.5, 0)
    assert got["T0002"].log_amount == pytest.approx(math.log(2.5))


def test_fitted_weights_leave_no_slope(spark):
    rows = random_transactions(5, 900)
    inputs = payment_inputs(transactions(spark, rows)).withColumn("positive", F.col("reversed_on").isNotNull()).cache()
    weights = fit_weights(inputs)
    x = np.array([[r[c] for c in INPUTS] for r in inputs.collect()])
    y = np.array([r.positive for r in inputs.collect()])
    slope = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + weights
    assert np.abs(slope).max() < 1e-7 and np.abs(weights).max() > 0.1


def test_later_rows_do_not_change_what_is_learned(spark):
    cut = START + dt.timedelta(80)
    rows = random_transactions(8, 500)
    kept = next(i for i, r in enumerate(rows) if r["day"] == 80 and r["transaction_type"] == "pago" and r["status"] == "aprobado")
    fewer = [r | dict(transaction_id=f"T{i:04}") for i, r in enumerate(rows) if r["day"] < 80 or i == kept]
    probability = lambda some: {r.transaction_id: r.probability for r in reversal_model(transactions(spark, some), cut).collect()}
    full, alone = probability(rows), probability(fewer)
    assert list(alone) == [f"T{kept:04}"] and alone[f"T{kept:04}"] == pytest.approx(full[f"T{kept:04}"], rel=1e-9)
    assert len(full) > 50


def test_the_model_works_without_anything_to_learn_from(spark):
    row, = reversal_model(transactions(spark, [dict(day=400)])).collect()
    assert (row.probability, row.was_reversed) == (0.5, False)
