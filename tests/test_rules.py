"""One case per rejection reason, precedence, optional fields and the reason/rule law."""

import pytest
from payrisk.config import MERCHANTS, TRANSACTIONS, USERS
from payrisk.operators.cleaning import prepare
from payrisk.operators.rules import RULES, first_reason, passes_all
from tests.conftest import feed

TXN_OK = dict(transaction_id="TXN-20260530-00001", user_id="USR-000001", merchant_id="MCH-00001", channel="app",
              transaction_type="pago", amount="120.50", currency="PEN", transaction_date="2026-05-30",
              status="aprobado", reference_id=None)
MER_OK = dict(merchant_id="MCH-00001", merchant_name="Bodega Uno", category="retail", country="PE",
              affiliation_date="2020-01-01", status="activo", risk_level="bajo")
# Personal data below is made up for the test.
USR_OK = dict(user_id="USR-000001", full_name="Ana Perez", document_id="DNI12345678", email="ana@example.com",
              phone="+51987654321", country="PE", segment="premium", registration_date="2020-01-01")

TXN_CASES = [
    ({"transaction_id": None}, "transaction_id_null"), ({"transaction_id": "TXN-1"}, "invalid_transaction_id"),
    ({"user_id": "  "}, "user_id_null"), ({"user_id": "USR-1"}, "invalid_user_id"),
    ({"merchant_id": None}, "merchant_id_null"), ({"merchant_id": "\tMCH-00001"}, "invalid_merchant_id"),
    ({"channel": ""}, "channel_null"), ({"channel": "fax"}, "invalid_channel"),
    ({"transaction_type": None}, "transaction_type_null"), ({"transaction_type": "x"}, "invalid_transaction_type"),
    ({"amount": "abc"}, "amount_null_or_invalid"), ({"amount": "0"}, "amount_not_positive"),
    ({"amount": "-5"}, "amount_not_positive"),
    ({"currency": None}, "currency_null"), ({"currency": "EUR"}, "invalid_currency"),
    ({"transaction_date": "2026-02-30"}, "invalid_transaction_date"),
    ({"status": None}, "status_null"), ({"status": "ok"}, "invalid_status"),
    ({"transaction_type": "reversa"}, "reversal_without_reference_id"),
    ({"transaction_id": None, "channel": "fax"}, "transaction_id_null"),
    ({"currency": "EUR", "status": None}, "invalid_currency"),
]
MER_CASES = [
    ({"merchant_id": None}, "merchant_id_null"), ({"merchant_id": "MCH-1"}, "invalid_merchant_id"),
    ({"merchant_name": " "}, "merchant_name_null"), ({"category": None}, "category_null"),
    ({"category": "joyeria"}, "invalid_category"), ({"country": None}, "country_null"),
    ({"country": "BR"}, "invalid_country"), ({"affiliation_date": "2020-1-1"}, "invalid_affiliation_date"),
    ({"status": None}, "status_null"), ({"status": "cerrado"}, "invalid_status"),
    ({"risk_level": "critico"}, "invalid_risk_level"), ({"risk_level": None}, None),
]
USR_CASES = [
    ({"user_id": None}, "user_id_null"), ({"user_id": "USR-12"}, "invalid_user_id"),
    ({"full_name": None}, "full_name_null"), ({"document_id": ""}, "document_id_null"),
    ({"email": None}, "email_null"), ({"email": "ana@@example.com"}, "invalid_email"),
    ({"email": "ANA@EXAMPLE.COM"}, None), ({"phone": None}, "phone_null"), ({"phone": "51987654321"}, "invalid_phone"),
    ({"phone": "+5198"}, "invalid_phone"), ({"country": ""}, "country_null"), ({"country": "US"}, "invalid_country"),
    ({"segment": "vip"}, "invalid_segment"), ({"segment": None}, None),
    ({"registration_date": "31/02/2020"}, "invalid_registration_date"),
]


@pytest.mark.parametrize("source,base,cases", [(TRANSACTIONS, TXN_OK, TXN_CASES), (MERCHANTS, MER_OK, MER_CASES),
                                               (USERS, USR_OK, USR_CASES)])
def test_each_reason_and_precedence(spark, source, base, cases):
    rows = [base] + [{**base, **change} for change, _ in cases]
    prepared = prepare(feed(spark, source, rows), source)
    got = prepared.select("file_row", first_reason(RULES[source]).alias("reason"),
                          passes_all(RULES[source]).alias("ok")).orderBy("file_row").collect()
    expected = [None] + [reason for _, reason in cases]
    assert [r["reason"] for r in got] == expected
    # Law: a row has a reason exactly when it fails some rule.
    assert all((r["reason"] is None) == r["ok"] for r in got)


def test_every_reason_is_covered():
    reasons = {r.null_reason for rules in RULES.values() for r in rules if r.null_reason} | \
              {r.invalid_reason for rules in RULES.values() for r in rules if r.invalid_reason}
    covered = {c for cases in (TXN_CASES, MER_CASES, USR_CASES) for _, c in cases if c}
    assert len(reasons) == 33 and reasons <= covered


def test_reversal_with_reference_passes(spark):
    prepared = prepare(feed(spark, TRANSACTIONS, [{**TXN_OK, "transaction_type": "reversa",
                                                     "reference_id": "TXN-20260530-00000"}]), TRANSACTIONS)
    assert prepared.select(passes_all(RULES[TRANSACTIONS])).first()[0] is True
