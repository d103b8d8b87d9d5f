"""Erased users leave no personal data in the stored tables, and changed rules release the right records."""

import pytest
from pyspark.sql import functions as F

from payrisk.config import MASK, MERCHANTS, TRANSACTIONS, USERS
from payrisk.operators import erasure
from payrisk.operators.quarantine import quarantine_users
from payrisk.operators.revalidation import accept_more, released
from payrisk.operators.rules import RULES
from payrisk.operators.silver import silver_users
from payrisk.plans.batch import quarantine_reprocess
from payrisk.storage import read_current, replace_table
from tests.conftest import feed
from tests.test_rules import USR_OK

TABLES = ["bronze_users", "quarantine_users", "silver_users"]


@pytest.fixture()
def stored(spark, scratch):
    """Made-up users: two records of one user, another id with the same document, others without one."""
    rows = feed(spark, USERS, [
        dict(USR_OK), dict(USR_OK, user_id=" USR-000001 ", email="new@example.com", document_id="OLD1"),
        dict(USR_OK, user_id="USR-000002", document_id=" OLD1", phone="1"), dict(USR_OK, user_id="USR-000003", document_id="X9"),
        dict(USR_OK, user_id=None, document_id=None, full_name=None)])
    for name, table in zip(TABLES, (rows, quarantine_users(rows), silver_users(rows))):
        replace_table(table, f"{scratch}/{name}")
    return scratch


def erase(spark, root):
    user = spark.createDataFrame([("USR-000001",)], "user_id string")
    return {r.table_name: (r.total_rows, r.masked_rows) for r in erasure.erase_users(spark, root, TABLES, user).collect()}


def contents(spark, root):
    return {t: sorted(map(str, read_current(spark, f"{root}/{t}").collect())) for t in TABLES}


def test_erased_users_leave_nothing_personal(spark, stored):
    assert erase(spark, stored) == {"bronze_users": (5, 3), "quarantine_users": (2, 1), "silver_users": (2, 1)}
    after = contents(spark, stored)
    assert not any(value in row for rows in after.values() for row in rows for value in ("OLD1", USR_OK["document_id"]))
    masked = read_current(spark, f"{stored}/bronze_users").where(F.col("email") == MASK)
    assert masked.where((F.col("full_name") == MASK) & (F.col("country") == USR_OK["country"])).count() == 3
    payload = read_current(spark, f"{stored}/quarantine_users").where(F.col("raw_record").contains(MASK)).first().raw_record
    assert '"user_id":"USR-000002"' in payload and "_record_hash" in payload
    erase(spark, stored)
    assert contents(spark, stored) == after


def test_a_run_that_is_cut_short_loses_no_rows(spark, stored, monkeypatch):
    def fail(df, path):
        if path.endswith("silver_users"):
            raise RuntimeError("made up for the test")
        return replace_table(df, path)

    before = {t: len(rows) for t, rows in contents(spark, stored).items()}
    monkeypatch.setattr(erasure, "replace_table", fail)
    with pytest.raises(RuntimeError):
        erase(spark, stored)
    monkeypatch.undo()
    assert {t: len(rows) for t, rows in contents(spark, stored).items()} == before
    erase(spark, stored)
    assert not any("OLD1" in row for rows in contents(spark, stored).values() for row in rows)


def test_only_records_without_other_faults_are_released(spark):
    rows = feed(spark, USERS, [dict(USR_OK), dict(USR_OK, country="br"), dict(USR_OK, user_id="USR-000005", country="BR"),
                               dict(USR_OK, user_id="USR-000006", country="BR", phone="1"), dict(USR_OK, user_id="USR-000007", country="XX")])
    check = lambda rules: sorted((r.record_id, r.in_silver) for r in released(
        quarantine_users(rows), {USERS: silver_users(rows)}, rules).collect())
    assert check(RULES) == []
    assert check(accept_more({USERS: {"country": ("BR",)}})) == [("USR-000001", True), ("USR-000005", False)]


def test_unchanged_rules_release_nothing(spark, data_dir):
    assert quarantine_reprocess(spark, f"{data_dir}/sf0.01", RULES).count() == 0
    more = accept_more({TRANSACTIONS: {"channel": ("kiosk",)}, MERCHANTS: {}})
    assert [r.arg for r in more[TRANSACTIONS] if r.field == "channel"][0][-1] == "kiosk" and more[USERS] == RULES[USERS]
