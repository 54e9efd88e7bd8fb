from datetime import datetime

from saaslens.operators.bloom import may_match
from saaslens.plans.storage import retention_policy_audit


def test_policies_and_overdue_storage(spark):
    clauses = {"good": "ORDER BY id TTL at + INTERVAL 7 DAY DELETE", "long": "ttl  at +\ntointervalday( 365 ), b + interval 1 day",
               "none": "interval 3 day", "unit": "TTL at + INTERVAL 5 MONTH", "other": "TTL x + INTERVAL 1 DAY"}
    catalog = spark.createDataFrame(
        [("h", "d", name, "View" if name == "other" else "ReplicatedMergeTree", clause) for name, clause in clauses.items()]
        + [("h", "system", "log", "MergeTree", "")], "host string, database string, name string, engine string, engine_full string")
    months = [("202603", 1), ("202602", 2), ("202503", 4), ("202601", 8), ("202613", 16), ("all", 32), ("202604", 64)]
    parts = spark.createDataFrame(
        [("h", "d", name, month, size, 1, datetime(2026, 4, 8)) for name in ("good", "long", "none") for month, size in months]
        + [("h", "d", "good", "202501", 1000, 0, datetime(2026, 4, 1)), ("other host", "d", "good", "202501", 1000, 1, datetime(2026, 4, 1))],
        "host string, database string, table string, partition string, bytes_on_disk long, active int, modification_time timestamp")
    found = {r["name"]: tuple(r)[3:] for r in retention_policy_audit(catalog, parts).collect()}
    # March ended exactly seven days before the newest change.
    assert found == {"good": (7, False, 127, 15, 15), "long": (365, True, 127, 15, 4), "none": (None, True, 127, 15, 0), "unit": (None, True, 0, 0, 0)}


def test_filter_of_keys_keeps_every_match(spark):
    rows = spark.range(20000).selectExpr("cast(id as string) as id", "id as n")
    keys = rows.where("n % 100 = 0").select("id").unionByName(spark.createDataFrame([(None,)], "id string"))
    for n_keys in (200, 0):
        found = {r["n"] for r in may_match(rows.unionByName(keys.where("id is null").selectExpr("id", "1L as n")), "id", keys, n_keys).collect()}
        assert found >= set(range(0, 20000, 100))
    assert may_match(rows, "id", keys, 200).count() < 1500
