"""Alerts and failure reports over a small made-up outage, in which each of them has something to tell.

Beside every row that must be reported stands one that just misses the condition.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saaslens.plans import consumers, operations, queries, storage
from tests.compare import assert_same, duck
from tests.conftest import data_root

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def said(*minutes_and_texts):
    return [{"time": at(minute), "text": text} for minute, text in minutes_and_texts]


def consumer(consumer_id, host, minute, commit, used, exceptions):
    return {"consumer_id": consumer_id, "host": host, "snapshot_time": at(minute), "last_commit_time": at(commit), "last_poll_time": at(minute),
            "is_currently_used": used, "exceptions": exceptions, "database": "db", "table": "queue", "assignments": [],
            "num_messages_read": 10 + minute, "num_commits": 1}


def replica(table, host, minute, readonly, queued):
    return {"database": "db", "table": table, "host": host, "snapshot_time": at(minute), "is_readonly": readonly, "is_session_expired": 0,
            "queue_size": queued}


def query(query_id, minute, user, kind, code, text="SELECT  1"):
    return {"query_id": query_id, "event_time": at(minute), "event_time_microseconds": at(minute), "host": "n1", "user": user, "type": kind,
            "exception_code": code, "exception": "" if not code else f"Code: {code}", "query": text, "profile_events": [],
            "query_duration_ms": 5, "read_rows": 0, "read_bytes": 0, "memory_usage": 100 + minute, "result_rows": 0}


def part(table, number, active=1):
    return {"host": "n1", "database": "db", "table": table, "partition": "202603", "partition_id": "202603", "name": f"202603_{number}_{number}_0",
            "rows": 2, "bytes_on_disk": 10, "level": 0, "modification_time": NOON, "active": active}


def stream_table(name, engine, settings):
    return {"host": "n1", "database": "db", "name": name, "engine": engine, "engine_full": f"{engine} SETTINGS {settings}", "create_table_query": ""}


TABLES = {
    "consumer_status": [
        consumer("stuck", "n1", 0, 0, 1, None), consumer("stuck", "n1", 5, 0, 1, said((4, "a"))), consumer("stuck", "n1", 10, 0, 1, said((4, "a"))),
        consumer("stuck", "n1", 15, 0, 1, said((4, "a"), (14, "c"), (13, "b"))), consumer("stuck", "n1", 20, 0, 1, said((13, "b"), (14, "c"))),
        consumer("stuck", "n1", 25, 24, 1, said((14, "c"), (24, "d"))),
        consumer("unused", "n2", 0, -90, 0, []), consumer("unused", "n2", 25, -90, 0, [])],
    "offset_samples": [
        {"consumer_group": "g", "topic": "t", "kafka_partition": p, "sample_time": at(minute), "current_offset": current, "log_end_offset": end}
        for p, rows in enumerate([[(None, 10), (0, 12), (0, 14), (2, 14)], [(5, 5)] * 4]) for minute, (current, end) in enumerate(rows)],
    "replica_status": [replica("broken", "n1", 0, 0, 0), replica("broken", "n2", 0, 0, 0), replica("broken", "n1", 1, 1, 3),
                       replica("sound", "n1", 0, 1, 9), replica("sound", "n1", 1, 0, 0), replica("sound", "n2", 1, 0, 0)],
    "query_log": [
        query("old", -121, "etl", "ExceptionWhileProcessing", 241), query("edge", -120, "etl", "ExceptionWhileProcessing", 241),
        query("syntax", -5, "ann", "ExceptionBeforeStart", 62, "SELEC\n\t1"), query("once", -4, "bob", "ExceptionWhileProcessing", 241),
        query("report", -3, "ann", "ExceptionWhileProcessing", 60, "select * from System.Query_Log"), query("fine", 0, "etl", "QueryFinish", 0)],
    "storage_parts": [*[part("crowded", i) for i in range(101)], *[part("full", i) for i in range(100)], part("full", 100, active=0)],
    "table_catalog": [stream_table("strict", "Kafka", "kafka_skip_broken_messages = 0"), stream_table("lax", "Kafka", "kafka_skip_broken_messages = 10"),
                      stream_table("plain", "MergeTree", "kafka_skip_broken_messages = 10")],
    "saas_events": [{"event_id": str(day), "tenant_id": 1, "user_id": 1, "event_type": "login", "service_name": "auth", "status_code": 200,
                     "duration_ms": 1, "event_timestamp": NOON - dt.timedelta(days=day)} for day in (0, 7, 8, 40)],
}


@pytest.fixture(scope="module")
def outage():
    folder = tempfile.mkdtemp(prefix="saaslens-outage-")
    for name, rows in TABLES.items():
        schema = pq.read_schema(os.path.join(data_root(), "odd", f"{name}.parquet")).remove_metadata()
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def _minute(time):
    return round((time.replace(tzinfo=dt.timezone.utc) - NOON).total_seconds() / 60)


def _found(spark, outage, job, sql, *columns):
    """The report's rows as plain tuples, times in minutes; the SQL must agree."""
    report = job(spark, outage)
    assert_same(report, duck(outage), sql)
    return sorted(tuple(_minute(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in columns) for r in report.collect())


def test_rising_exceptions(spark, outage):
    assert _found(spark, outage, consumers.run_consumer_exception_growth, consumers.CONSUMER_EXCEPTION_GROWTH_SQL,
                  "consumer_id", "snapshot_time", "previous_count", "current_count", "newest_text") == [("stuck", 5, 0, 1, "a"), ("stuck", 15, 1, 3, "c")]


def test_stalled_commits(spark, outage):
    assert _found(spark, outage, consumers.run_commit_stall_alert, consumers.COMMIT_STALL_ALERT_SQL,
                  "consumer_id", "stall_start", "stall_end", "snapshots", "last_commit_time") == [("stuck", 15, 20, 2, 0)]


def test_newest_exceptions_and_their_number(spark, outage):
    assert _found(spark, outage, consumers.run_consumer_exceptions, consumers.CONSUMER_EXCEPTIONS_SQL,
                  "rank", "host", "exception_time", "exception_text") == [(1, "n1", 24, "d"), (2, "n1", 14, "c")]
    assert _found(spark, outage, consumers.run_consumer_summary, consumers.CONSUMER_SUMMARY_SQL,
                  "host", "active_consumers", "messages_read", "recent_exceptions") == [("n1", 1, 35, 2), ("n2", 0, 35, 0)]


def test_group_that_stopped_reading(spark, outage):
    assert _found(spark, outage, consumers.run_group_ingest_stalls, consumers.GROUP_INGEST_STALLS_SQL,
                  "stall_start", "stall_end", "samples", "messages_behind") == [(0, 2, 2, 14)]


def test_too_many_parts(spark, outage):
    assert _found(spark, outage, storage.run_too_many_parts_alert, storage.TOO_MANY_PARTS_ALERT_SQL,
                  "table", "active_parts", "rows", "avg_rows_per_part") == [("crowded", 101, 202, 2.0)]


def test_stream_tables(spark, outage):
    assert _found(spark, outage, storage.run_stream_tables, storage.STREAM_TABLES_SQL, "name", "skips_broken") == [("lax", True), ("strict", False)]


def test_every_alert_rule_fires_once_per_cause(spark, outage):
    found = sorted((r.rule, r.subject, r.value) for r in operations.run_alert_rules(spark, outage).collect())
    assert found == [
        ("commits_stalled", "stuck", 2.0), ("consumer_exceptions_rising", "stuck", 1.0), ("consumer_exceptions_rising", "stuck", 3.0),
        ("data_past_retention", "202601", 1.0), ("data_past_retention", "202602", 1.0), ("memory_errors_recurring", "etl@n1", 2.0),
        ("partition_lagging", "g/t/0", 12.0), ("replicas_unhealthy", "db.broken", 1.0), ("too_many_parts", "n1.db.crowded.202603", 101.0)]
