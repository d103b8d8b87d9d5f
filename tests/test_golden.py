"""The twelve-row sample (five transactions, three merchants, four users) with results derived by hand."""

import pytest

from payrisk.config import MERCHANTS, TRANSACTIONS, USERS
from payrisk.operators import marts, quarantine, silver, star
from tests.conftest import feed

TXN = [
    ("TXN-20260530-00001", "USR-000001", "MCH-00001", "app", "pago", "120.50", "PEN", "2026-05-30", "aprobado", None),
    ("TXN-20260530-00002", "USR-000002", "MCH-00002", "web", "pago", "850.00", "PEN", "2026-05-30", "aprobado", None),
    ("TXN-20260531-00003", "USR-000001", "MCH-00001", "app", "reversa", "120.50", "PEN", "2026-05-31", "aprobado",
     "TXN-20260530-00001"),
    ("TXN-20260531-00004", "USR-000003", "MCH-00003", "pos", "retiro", "300.00", "USD", "2026-05-31", "rechazado", None),
    ("TXN-20260601-00005", "USR-000004", "MCH-00002", "web", "pago", "1500.00", "PEN", "2026-06-01", "pendiente", None),
]
MER = [
    ("MCH-00001", "Tienda Uno", "retail", "PE", "2020-01-15", "activo", "bajo"),
    ("MCH-00002", "Tecno Dos", "tecnologia", "PE", "2021-03-10", "activo", "medio"),
    ("MCH-00003", "Resto Tres", "restaurante", "PE", "2019-07-01", "activo", "alto"),
]
# Personal fields are made up for the test.
USR = [
    ("USR-000001", "Ana Uno", "DNI00000001", "ana@example.com", "+51900000001", "PE", "premium", "2020-01-01"),
    ("USR-000002", "Beto Dos", "DNI00000002", "beto@example.com", "+51900000002", "PE", "estandar", "2020-01-02"),
    ("USR-000003", "Caro Tres", "DNI00000003", "caro@example.com", "+51900000003", "PE", "nuevo", "2020-01-03"),
    ("USR-000004", "Dani Cuatro", "DNI00000004", "dani@example.com", "+51900000004", "PE", "premium", "2020-01-04"),
]


def _rows(source, tuples):
    from payrisk.sources.feeds import FIELDS
    return [dict(zip(FIELDS[source], t)) for t in tuples]


@pytest.fixture(scope="module")
def sample(spark):
    t = silver.silver_transactions(feed(spark, TRANSACTIONS, _rows(TRANSACTIONS, TXN))).cache()
    m = silver.silver_merchants(feed(spark, MERCHANTS, _rows(MERCHANTS, MER))).cache()
    u = silver.silver_users(feed(spark, USERS, _rows(USERS, USR))).cache()
    return spark, t, m, u


def test_silver_and_quarantine_counts(sample, spark):
    _, t, m, u = sample
    assert (t.count(), m.count(), u.count()) == (5, 3, 4)
    assert quarantine.quarantine_transactions(feed(spark, TRANSACTIONS, _rows(TRANSACTIONS, TXN))).count() == 0


def test_merchant_kpis_scores_and_anomaly(sample):
    _, t, m, _ = sample
    kpis = marts.merchant_risk_kpis(t, m)
    got = {(r.merchant_id, str(r.transaction_date)): (r.risk_score, r.calculated_risk_level) for r in kpis.collect()}
    assert got == {("MCH-00001", "2026-05-30"): (0.0, "bajo"), ("MCH-00002", "2026-05-30"): (0.1, "bajo"),
                   ("MCH-00001", "2026-05-31"): (0.5, "medio"), ("MCH-00003", "2026-05-31"): (0.3, "bajo"),
                   ("MCH-00002", "2026-06-01"): (0.2, "bajo")}
    anomalies = marts.merchant_anomaly_candidates(kpis).collect()
    assert [(a.merchant_id, a.anomaly_reason) for a in anomalies] == [("MCH-00001", "high_reversal_rate")]
    assert marts.daily_reversal_rate(t, m).count() == 5


def test_user_summary_scores(sample):
    _, t, _, u = sample
    got = {r.user_id: (r.user_risk_score, r.calculated_user_risk_level) for r in marts.user_channel_summary(t, u).collect()}
    assert got == {"USR-000001": (0.3, "bajo"), "USR-000002": (0.0, "bajo"), "USR-000003": (0.4, "medio"),
                   "USR-000004": (0.0, "bajo")}


def test_star_schema(sample):
    _, t, m, u = sample
    pref = {r.user_id: r.preferred_channel for r in star.preferred_channel(t).collect()}
    assert pref == {"USR-000001": "app", "USR-000002": "web", "USR-000003": "pos", "USR-000004": "web"}
    dm = star.dim_merchant(m)
    counts = [dm.count(), star.dim_user(u, t).count(), star.dim_channel(t).count(), star.dim_date(t).count()]
    fact = star.fact_transactions(t)
    assert counts == [3, 4, 3, 3] and fact.count() == 5
    m1 = {(r.merchant_id, r.channel): (r.transaction_count, str(r.total_amount), str(r.avg_amount), r.avg_risk_score)
          for r in star.rollup_merchant_channel(fact, dm).collect()}
    assert m1 == {("MCH-00001", "app"): (2, "241.00", "120.50", 0.25),
                  ("MCH-00002", "web"): (2, "2350.00", "1175.00", 0.15),
                  ("MCH-00003", "pos"): (1, "300.00", "300.00", 0.3)}
    assert star.rollup_daily(fact, dm).count() == 5


def test_g1_and_f1_round_differently(spark):
    """Two reversals in three rows: G1 scores from rounded rates (0.3334), F1 from exact counts (0.3333)."""
    base = dict(user_id="USR-000001", merchant_id="MCH-00001", channel="web", amount="10.00", currency="PEN",
                transaction_date="2026-05-30", status="aprobado", reference_id="TXN-20260530-00009")
    rows = [{**base, "transaction_id": f"TXN-20260530-0000{i}", "transaction_type": tt}
            for i, tt in enumerate(["reversa", "reversa", "pago"], start=1)]
    t = silver.silver_transactions(feed(spark, TRANSACTIONS, rows))
    m = silver.silver_merchants(feed(spark, MERCHANTS, _rows(MERCHANTS, MER)))
    assert marts.merchant_risk_kpis(t, m).first().risk_score == 0.3334
    assert star.fact_transactions(t).first().risk_score == 0.3333


@pytest.mark.parametrize("amount,factor", [("499.99", 0.0), ("500.00", 0.5), ("999.99", 0.5), ("1000.00", 1.0)])
def test_amount_factor_thresholds(spark, amount, factor):
    row = dict(transaction_id="TXN-20260530-00001", user_id="USR-000001", merchant_id="MCH-00001", channel="web",
               transaction_type="pago", amount=amount, currency="PEN", transaction_date="2026-05-30", status="aprobado")
    t = silver.silver_transactions(feed(spark, TRANSACTIONS, [row]))
    m = silver.silver_merchants(feed(spark, MERCHANTS, _rows(MERCHANTS, MER)))
    assert marts.merchant_risk_kpis(t, m).first().amount_risk_factor == factor


def test_high_risk_score_reachable_with_lower_threshold(sample):
    from payrisk.config import AnomalyThresholds
    _, t, m, _ = sample
    kpis = marts.merchant_risk_kpis(t, m)
    got = marts.merchant_anomaly_candidates(kpis, AnomalyThresholds(reversal_rate=1.01, risk_score=0.25)).collect()
    assert sorted((a.merchant_id, a.anomaly_reason) for a in got) == [
        ("MCH-00001", "high_risk_score"), ("MCH-00003", "high_risk_score")]
