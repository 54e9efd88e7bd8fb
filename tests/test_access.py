import os

import pytest

from saaslens.plans import access as a
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (a.run_role_privilege_use, a.ROLE_PRIVILEGE_USE_SQL, False),
    (a.run_access_audit, a.ACCESS_AUDIT_SQL, False),
    (a.run_effective_privileges, a.EFFECTIVE_PRIVILEGES_SQL, False),
    (a.run_role_assignment_report, a.ROLE_ASSIGNMENT_REPORT_SQL, False),
    (a.run_role_grants_report, a.ROLE_GRANTS_REPORT_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, ordered, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_audit_scopes_and_reasons(spark):
    members = spark.createDataFrame(
        [("ann", "reader", 1), ("ann", "reader", 1), ("bob", "ops", 0)],
        "user_name string, granted_role_name string, granted_role_is_default int")
    privileges = spark.createDataFrame(
        [("reader", "SELECT", "analytics", None, 0), ("ops", "INSERT", None, None, 1),
         ("ops", "SELECT", "analytics", "events", 0)],
        "role_name string, access_type string, database string, table string, grant_option int")
    needs = spark.createDataFrame(
        [("ann", "SELECT", "analytics", "events", None), ("ann", "INSERT", "analytics", "events", "T-1"),
         ("bob", "INSERT", "ops", "x", None), ("bob", "SELECT", "analytics", "other", None),
         ("bob", "SELECT", "analytics", "events", None), ("cat", "SELECT", "analytics", "events", None),
         ("cat", "SELECT", "analytics", "events", None)],
        "user_name string, access_type string, database string, table string, ticket string")
    got = sorted(tuple(r) for r in a.access_audit(needs, members, privileges).collect())
    assert got == [("ann", "INSERT", "analytics", "events", 1, "privilege_missing"),
                   ("bob", "SELECT", "analytics", "other", 1, "privilege_missing"),
                   ("cat", "SELECT", "analytics", "events", 0, "no_role")]
