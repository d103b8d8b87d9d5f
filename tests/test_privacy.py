from payrisk.config import MASK, USERS
from payrisk.operators import privacy, silver
from tests.conftest import feed
from tests.test_rules import USR_OK


def _users(spark):
    rows = [USR_OK, {**USR_OK, "user_id": "USR-000002", "country": "CO"},
            {**USR_OK, "user_id": "USR-000003", "country": "MX", "phone": "+51911111111"}]
    return silver.silver(feed(spark, USERS, rows), USERS)


def _viewers(spark):
    return spark.createDataFrame(
        [("eng", ["ingenieria"]), ("risk", ["riesgo"]), ("Risk", ["Riesgo"]), ("audit", ["auditoria"]),
         ("none", None), ("empty", []), ("both", ["riesgo", "ingenieria"]), ("pad", [" riesgo"]),
         ("nul", ["riesgo", None])], "viewer string, roles array<string>")


def test_mask_and_filter(spark):
    users = _users(spark)
    assert {r.full_name for r in privacy.mask_columns(users, ["riesgo"]).collect()} == {MASK}
    assert {r.full_name for r in privacy.mask_columns(users, ["ingenieria"]).collect()} == {"Ana Perez"}
    assert privacy.filter_rows_by_role(users, ["auditoria"]).count() == 0
    assert privacy.filter_rows_by_role(users, ["riesgo"]).count() == 3


def test_protected_users_per_viewer(spark):
    out = privacy.protected_users(_users(spark), _viewers(spark)).collect()
    per = {}
    for r in out:
        per.setdefault(r.viewer, set()).add((r.user_id, r.full_name))
    assert set(per) == {"eng", "risk", "both", "nul"}
    assert all(name == "Ana Perez" for _, name in per["eng"] | per["both"])
    assert all(name == MASK for _, name in per["risk"] | per["nul"])
    assert len(per["risk"]) == 3


def test_legacy_filter_counts(spark):
    got = {r.viewer: (r.legacy_visible, r.current_visible)
           for r in privacy.legacy_row_filter(_users(spark), _viewers(spark)).collect()}
    assert got["audit"] == (3, 0) and got["risk"] == (3, 3) and got["Risk"] == (0, 0) and got["none"] == (0, 0)
