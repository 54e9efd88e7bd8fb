"""Continuous ingestion of the event message stream into the month-partitioned event table.

Every micro-batch is de-duplicated on the message identity (topic, partition, offset), validated
against the event contract, and written in one append per table: valid events (partitioned by
month) to the event table, rejected messages to the quarantine table. Progress is checkpointed.
A batch replayed after a failure, or a message that arrives again much later, adds nothing: a ledger
beside each table lists the offsets that it holds, so no old data is read to find out.

In strict mode a stream partition stops at its first invalid message: the stop is recorded in a
blocked-partitions table, later messages of that partition are not loaded, and other partitions
go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saaslens.sources import files
from saaslens.sources.messages import (
    INGESTED_COLUMNS,
    MESSAGE_KEY,
    QUARANTINE_COLUMNS,
    rejected_messages,
    unique_messages,
    valid_events,
    validate_messages,
)
from saaslens.streaming.offsets import OffsetLedger


def _append_new(rows: DataFrame, path: str, schema: str, by: str | None = None) -> None:
    """Append the rows whose message the table lacks, in few files for each value of ``by``."""
    spark = rows.sparkSession

    def write(new: DataFrame) -> None:
        if by is None:
            new.write.mode("append").parquet(path)
        else:
            new.hint("rebalance", by).write.mode("append").partitionBy(by).parquet(path)

    OffsetLedger(spark, f"{path.rstrip('/')}_offsets", lambda: _read(spark, path, schema).select(*MESSAGE_KEY)).append(rows, write)


def ingest_batch(batch: DataFrame, events_path: str, quarantine_path: str | None = None,
                 blocked_path: str | None = None) -> None:
    """Write one micro-batch (also usable on any batch DataFrame of messages)."""
    spark = batch.sparkSession
    checked = validate_messages(unique_messages(batch)).persist()
    try:
        if blocked_path is not None:
            checked = _apply_strict(spark, checked, blocked_path)
        _append_new(valid_events(checked), events_path, INGESTED_SCHEMA, "event_month")
        if quarantine_path is not None:
            _append_new(rejected_messages(checked), quarantine_path, QUARANTINE_SCHEMA)
    finally:
        checked.unpersist()


def _apply_strict(spark: SparkSession, checked: DataFrame, blocked_path: str) -> DataFrame:
    first_bad = (checked.where(~F.col("valid")).groupBy("topic", "kafka_partition")
                        .agg(F.min("kafka_offset").alias("blocked_offset")))
    if files.exists(spark, blocked_path):
        known = _read(spark, blocked_path, BLOCKED_SCHEMA)
        new = first_bad.join(known.select("topic", "kafka_partition"), ["topic", "kafka_partition"], "left_anti")
        blocks = known.unionByName(new)
    else:
        new = first_bad
        blocks = first_bad
    new.write.mode("append").parquet(blocked_path)
    return (checked.join(blocks, ["topic", "kafka_partition"], "left")
                   .where(F.col("blocked_offset").isNull() | (F.col("kafka_offset") < F.col("blocked_offset")))
                   .drop("blocked_offset"))


def start_ingest(messages: DataFrame, events_path: str, checkpoint_path: str, quarantine_path: str | None = None,
                 blocked_path: str | None = None, available_now: bool = False,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion query over a streaming DataFrame of messages."""
    writer = (messages.writeStream
                      .foreachBatch(lambda df, _id: ingest_batch(df, events_path, quarantine_path, blocked_path))
                      .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


INGESTED_SCHEMA = ("event_id string, tenant_id bigint, user_id bigint, event_type string, service_name string, "
                   "region string, status_code int, duration_ms bigint, deployment_version string, "
                   "event_timestamp timestamp, payload string, topic string, kafka_partition int, "
                   "kafka_offset bigint, event_month int")
BLOCKED_SCHEMA = "topic string, kafka_partition int, blocked_offset bigint"
QUARANTINE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, violations array<string>, "
                     "raw_value string, broker_time timestamp")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return _read(spark, events_path, INGESTED_SCHEMA).select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return _read(spark, quarantine_path, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)
