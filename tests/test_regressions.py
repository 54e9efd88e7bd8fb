"""Inputs that once gave wrong results. All messages and events here are made up for the tests."""

import json
import os

from pyspark.sql import functions as F

from saaslens.plans import layout
from saaslens.sources.messages import validate_messages
from saaslens.streaming.ingest import ingest_batch, read_events
from saaslens.streaming.windows import final_windows, start_error_windows

EVENT = {"event_id": "00000000-0000-4000-8000-000000000001", "tenant_id": 1, "user_id": 2, "event_type": "login",
         "service_name": "auth", "region": "eu", "status_code": 200, "duration_ms": 5, "deployment_version": "v1",
         "event_timestamp": "2026-03-01 10:00:00.000", "payload": "{}"}
SCHEMA = "topic string, kafka_partition int, kafka_offset long, msg_key string, value string, broker_time timestamp"


def _messages(spark, values, first=0):
    rows = [("t", 0, first + i, "1", v) for i, v in enumerate(values)]
    return (spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_key string, value string")
            .withColumn("broker_time", F.lit("2026-03-01").cast("timestamp")))


def test_only_one_clean_object_is_valid(spark):
    good = json.dumps(EVENT)
    values = [good, " " + good + "\n", good + " xyz", good + good, good + "," + good,
              *[json.dumps(EVENT | {f: str(EVENT[f]) + "\n"}) for f in ("event_id", "tenant_id", "event_timestamp")],
              good[:-1] + ', "more": 1, "more": 2}']
    rows = validate_messages(_messages(spark, values)).orderBy("kafka_offset").collect()
    assert [r["violations"] for r in rows] == [
        [], [], ["not_json"], ["not_json"], ["not_json"], ["bad_uuid"], ["bad_type"], ["bad_timestamp"], []]


def test_ingestion_goes_on_after_a_batch_without_valid_messages(spark, scratch_dir):
    events, rejected = os.path.join(scratch_dir, "e"), os.path.join(scratch_dir, "q")
    ingest_batch(_messages(spark, ["junk"]), events, rejected)
    ingest_batch(_messages(spark, [json.dumps(EVENT)], first=1), events, rejected)
    assert read_events(spark, events).count() == 1


def test_retention_may_expire_every_row(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "events")
    layout.rewrite_event_layout(spark, spark.read.parquet(f"{sf001}/saas_events.parquet"), table)
    for _ in range(2):
        assert layout.retention_apply(spark, table, as_of="2027-01-01", days=7).count() == 0


def test_late_and_future_events_are_counted(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    times = ["2099-01-01 00:00:00.000", "2026-03-01 10:00:00.000", "2026-01-01 10:00:00.000", "2026-03-01 10:00:30.000"]
    for i, time in enumerate(times):
        _messages(spark, [json.dumps(EVENT | {"event_timestamp": time})], first=i).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    start_error_windows(stream, f"{scratch_dir}/u", f"{scratch_dir}/c", available_now=True).awaitTermination()
    rows = final_windows(spark, f"{scratch_dir}/u").collect()
    assert sorted(r["events"] for r in rows) == [1, 1, 2]
