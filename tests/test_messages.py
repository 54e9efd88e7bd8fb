import os

import pytest
from pyspark.sql import functions as F

from saaslens.plans import messages as m
from saaslens.sources.messages import validate_messages
from saaslens.sources.tables import EVENT_COLUMNS
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (m.run_validate_event_messages, m.VALIDATE_EVENT_MESSAGES_SQL),
    (m.run_ingest_visibility, m.INGEST_VISIBILITY_SQL),
    (m.run_message_arrival_gaps, m.MESSAGE_ARRIVAL_GAPS_SQL),
    (m.run_strict_ingest_events, m.STRICT_INGEST_EVENTS_SQL),
    (m.run_load_missing_events, m.LOAD_MISSING_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


GOOD = ('{"event_id":"5C2BA3D4-F8CB-4FA2-B73B-8B3454AE5A5F","tenant_id":"45","user_id":0,"event_type":"login",'
        '"service_name":"auth","region":"eu","status_code":401,"duration_ms":811,"deployment_version":"v1",'
        '"event_timestamp":"2026-01-17T05:55:07.965Z","payload":"not json","extra":1}')


def test_rules_on_hand_made_messages(spark):
    # made-up messages covering each rule
    def variant(**changes):
        import json
        d = json.loads(GOOD)
        for k, v in changes.items():
            if v is ...:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)

    cases = [
        (GOOD, []),
        (None, ["not_json"]),
        ("", ["not_json"]),
        ("tenant=1 type=login", ["not_json"]),
        ('{"event_id":"5c2ba3d4', ["not_json"]),
        (variant(duration_ms="NOT_A_NUMBER"), ["bad_type"]),
        (variant(tenant_id=12.0), ["bad_type"]),
        (variant(tenant_id="12.0"), ["bad_type"]),
        (variant(duration_ms=-1), ["out_of_range"]),
        (variant(status_code=70000), ["out_of_range"]),
        (variant(tenant_id=4294967296), ["out_of_range"]),
        (variant(region=None), ["missing_field"]),
        (variant(payload=...), ["missing_field"]),
        (variant(event_id="evt-1"), ["bad_uuid"]),
        (variant(event_timestamp="yesterday"), ["bad_timestamp"]),
        (variant(event_timestamp="2026-02-30 10:00:00.000"), ["bad_timestamp"]),
        (variant(event_timestamp="2026-02-03 10:00:00"), []),
        (variant(event_type=5, event_timestamp="03/02/2026 10:00"), ["bad_timestamp", "bad_type"]),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "kafka_offset long, value string")
    got = {r.kafka_offset: (r.violations, r) for r in validate_messages(df).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i][0] == want, (i, cases[i][0], got[i][0])
    good = got[0][1]
    assert good.event_id == "5c2ba3d4-f8cb-4fa2-b73b-8b3454ae5a5f" and good.tenant_id == 45
    assert good.event_month == 202601 and str(good.event_timestamp) == "2026-01-17 05:55:07.965000"


def test_publish_round_trip(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "saas_events.parquet"))
    published = m.publish_event_messages(events)
    assert published.count() == events.count()
    back = validate_messages(published.withColumn("kafka_offset", F.monotonically_increasing_id()))
    rows = back.select(*EVENT_COLUMNS, "valid")
    want = events.withColumn("event_id", F.lower("event_id"))
    complete = want.dropna(subset=EVENT_COLUMNS)
    assert rows.where("valid").select(*EVENT_COLUMNS).exceptAll(complete).count() == 0
    assert complete.exceptAll(rows.where("valid").select(*EVENT_COLUMNS)).count() == 0


def test_published_messages_are_written(spark, sf001):
    written = m.run_publish_event_messages(spark, sf001)
    assert written.inputFiles()
    events = spark.read.parquet(os.path.join(sf001, "saas_events.parquet"))
    assert written.exceptAll(m.publish_event_messages(events)).count() == 0
    assert written.count() == events.count()


def test_blocked_partitions_name_the_first_invalid_message(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "event_messages.parquet"))
    invalid = m.validate_event_messages(messages).where("not valid").collect()
    first = {}
    for r in sorted(invalid, key=lambda r: r.kafka_offset):
        first.setdefault((r.topic, r.kafka_partition), (r.kafka_offset, r.violations))
    got = {(r.topic, r.kafka_partition): (r.blocked_offset, r.violations) for r in m.blocked_partitions(messages).collect()}
    assert got == first and first
