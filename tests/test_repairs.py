"""Jobs that find or mend what an outage, a redelivery or a missing grant left behind."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from saaslens.plans import access, layout, messages, outages
from saaslens.sources.tables import read_table
from tests.compare import assert_same, duck

JOBS = [
    (outages.run_tenant_outages, outages.TENANT_OUTAGES_SQL),
    (outages.run_replica_missing_parts, outages.REPLICA_MISSING_PARTS_SQL),
    (access.run_grant_repairs, access.GRANT_REPAIRS_SQL),
    (messages.run_message_field_profile, messages.MESSAGE_FIELD_PROFILE_SQL),
    (layout.run_remove_event_copies, layout.DISTINCT_EVENTS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, sf001, odd, job, sql):
    for data in (sf001, odd):
        assert_same(job(spark, data), duck(data), sql)


def _outages_by_hand(rows, min_errors):
    series = {}
    for tenant, service, at, status, user in rows:
        series.setdefault((tenant, service), {}).setdefault(at, []).append((status, user))
    for key, instants in series.items():
        run = []
        for at in [*sorted(instants), None]:
            if at is not None and all(status is not None and status >= 400 for status, _ in instants[at]):
                run.append(at)
                continue
            errors = [event for instant in run for event in instants[instant]]
            if len(errors) >= min_errors:
                yield (*key, run[0], run[-1], at, len(errors), len({user for _, user in errors} - {0, None}))
            run = []


def test_outages_over_hours_and_months(spark):
    start = datetime(2026, 1, 31, 22)
    # Good minutes are rare, so outages run over many hours; some minutes hold a good and a bad event.
    rows = [(t, s, start + timedelta(minutes=m * (7 + 30 * t)), 200 if (m * m + t) % 23 == 0 else 500, m % 5)
            for t in range(3) for s in ("a", "A", None) for m in range(60)]
    rows += [(0, "a", start + timedelta(minutes=7 * m), 404 if m % 2 else None, 9) for m in range(0, 60, 11)]
    rows += [(9, "late", start + timedelta(days=40 * m), 500, 0) for m in range(3)]
    schema = "tenant_id long, service_name string, event_timestamp timestamp, status_code int, user_id long"
    events = spark.createDataFrame(rows, schema)
    for column in ("event_type", "region", "deployment_version", "payload"):
        events = events.withColumn(column, F.lit("x"))
    events = events.withColumn("event_id", F.expr("uuid()")).withColumn("duration_ms", F.lit(1)).persist()
    for min_errors in (1, 3, 20):
        found = outages.tenant_outages(events.unionByName(events.where("user_id = 1")), min_errors).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, _outages_by_hand(rows, min_errors)))
    events.unpersist()


def test_missing_blocks_of_merged_parts(spark):
    listed = {
        "a": ["p_1_4_1", "p_3_6_1_9", "p_10_10_0", "p_x_1_0", "p_9_8_0", "q_1_2_0"],
        "b": ["p_1_3_1", "p_5_12_2", "p_5_5_0"],
        "c": [],
    }
    rows = [(host, "d", "t", "p", name, 1, 2, 1) for host, names in listed.items() for name in names]
    rows += [("c", "d", "t", "p", "p_1_100_3", 1, 2, 0), ("z", "d", "other", "p", "p_1_1_0", 1, 2, 1)]
    parts = spark.createDataFrame(rows, "host string, database string, table string, partition_id string, name string, rows long, bytes_on_disk long, active int")
    found = {(r["host"], r["source_host"], r["part"]): (r["blocks"], r["missing_blocks"]) for r in outages.replica_missing_parts(parts).collect()}
    assert found == {
        ("b", "a", "p_1_4_1"): (4, 1), ("b", "a", "p_3_6_1_9"): (4, 1), ("a", "b", "p_5_12_2"): (8, 5),
        **{("c", host, name): (size, size) for host, name, size in (
            ("a", "p_1_4_1", 4), ("a", "p_3_6_1_9", 4), ("a", "p_10_10_0", 1), ("b", "p_1_3_1", 3), ("b", "p_5_12_2", 8), ("b", "p_5_5_0", 1))}}


def test_role_that_gives_least_away(spark):
    members = spark.createDataFrame([(u, r, 1) for r, users in {"all": "abcdef", "team": "abx", "ops": "ac", "reader": "bx"}.items() for u in users],
                                    "user_name string, granted_role_name string, granted_role_is_default int")
    privileges = spark.createDataFrame([("reader", "SELECT", "d", None, 0)], "role_name string, access_type string, database string, table string, grant_option int")
    needs = spark.createDataFrame([("a", "SELECT", "d", "t"), ("a", "SELECT", "d", "t"), ("b", "SELECT", "d", "t"), ("c", "INSERT", "d", None),
                                   ("nobody", "SELECT", "d", "t")], "user_name string, access_type string, database string, table string")
    # In the team, all others can select already; among operators, one more would gain it.
    assert sorted(map(tuple, access.grant_repairs(needs, members, privileges).collect())) == [
        ("a", "SELECT", "d", "t", "team", 1, 0), ("c", "INSERT", "d", None, "ops", 2, 1)]


def test_fields_of_odd_messages(spark):
    # Made up: what careless producers might send.
    values = ['{"event_id": 1, "event_id": null, " Event_id": {}, "caf\\u00e9": [1]}', ' {"event_id": "x"}\n', '{"event_id": 1} {}', "[{}]", "", None, "{'a': 1}", '{"a": 1.5e3, "b": true}']
    rows = [("t", 0, i, None, v, datetime(2026, 1, 1, 0, i)) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows + rows[:2], "topic string, kafka_partition int, kafka_offset long, msg_key string, value string, broker_time timestamp")
    found = {(r["field"], r["json_type"]): (r["messages"], r["first_seen"].minute, r["last_seen"].minute) for r in messages.message_field_profile(table).collect()}
    assert {k: v for k, v in found.items() if k[0] not in messages.EVENT_COLUMNS[1:]} == {
        ("event_id", "null"): (1, 0, 0), ("event_id", "string"): (1, 1, 1), ("event_id", "missing"): (1, 7, 7),
        (" Event_id", "object"): (1, 0, 0), ("café", "array"): (1, 0, 0), ("a", "number"): (1, 7, 7), ("b", "boolean"): (1, 7, 7)}
    assert found["payload", "missing"] == (3, 0, 7)


def test_removing_copies_twice_changes_nothing(spark, odd, scratch_dir):
    table = os.path.join(scratch_dir, "events")
    once = layout.remove_event_copies(spark, read_table(spark, odd, "saas_events"), table)
    rows = sorted(map(repr, once.collect()))
    assert rows == sorted(map(repr, layout.remove_event_copies(spark, once, table).collect()))


def _most_rows(node) -> int:
    """The most rows that any step of an executed plan returned."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _most_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _most_rows(node.plan())
    made, children = node.metrics().get("numOutputRows"), node.children()
    return max([made.get().value() if made.isDefined() else 0, *(_most_rows(children.apply(i)) for i in range(children.size()))])


def test_grant_repairs_count_a_large_role_once(spark):
    """Many tables, each granted to a role of its own, and all of them to the many members of one role."""
    n = 300
    members = spark.createDataFrame([row for i in range(n) for row in ((f"a{i}", "admin", 1), (f"u{i}", f"r{i}", 1))],
                                    "user_name string, granted_role_name string, granted_role_is_default int")
    privileges = spark.createDataFrame([("admin", "INSERT", None, None, 0)] + [(f"r{i}", "INSERT", "db", f"t{i}", 0) for i in range(n)],
                                       "role_name string, access_type string, database string, table string, grant_option int")
    needs = spark.createDataFrame([(f"u{i}", "INSERT", "db", f"t{(i + 1) % n}") for i in range(n)],
                                  "user_name string, access_type string, database string, table string")
    repairs = access.grant_repairs(needs, members, privileges)
    assert sorted(map(tuple, repairs.collect())) == sorted((f"u{i}", "INSERT", "db", f"t{(i + 1) % n}", f"r{i}", 1, 0) for i in range(n))
    assert _most_rows(repairs._jdf.queryExecution().executedPlan()) <= 10 * n
