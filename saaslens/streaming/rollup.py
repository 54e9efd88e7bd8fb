"""A daily rollup of events that follows the message stream.

The rollup is a folder of versions. Every batch of messages becomes one version: the whole content of
the days that it touches, the offsets that it took in, and the list of those days. A version appears by
one rename, so a job that dies in between leaves the rollup as it was, and the repeated batch finds its
messages either all counted or all open. Each day is read from the newest version that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saaslens.plans.messages import _CHECKED_SQL, _PARSED_SQL
from saaslens.session import new_work_path
from saaslens.sources import files
from saaslens.sources.messages import unique_messages, valid_events, validate_messages
from saaslens.sources.tables import read_table
from saaslens.streaming.offsets import SEEN_SCHEMA, offsets_of, unseen
from saaslens.streaming.sources import file_message_stream

KEYS = ["event_date", "tenant_id", "service_name", "event_type"]
MEASURES = ["events", "errors", "duration_sum_ms", "max_duration_ms"]
_DAYS_SCHEMA = ("tenant_id bigint, service_name string, event_type string, events bigint, errors bigint, "
                "duration_sum_ms bigint, max_duration_ms bigint, version int, event_date date")


def daily_rollup(events: DataFrame) -> DataFrame:
    """Events, errors and durations per UTC date, tenant, service and event type; every row counts."""
    return events.groupBy(F.to_date("event_timestamp").alias("event_date"), *KEYS[1:]).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.sum("duration_ms").alias("duration_sum_ms"), F.max("duration_ms").alias("max_duration_ms"))


def _merge(rollups: DataFrame) -> DataFrame:
    return rollups.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES[:3]), F.max(MEASURES[3]).alias(MEASURES[3]))


def _versions(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/version=*/kind={kind}")


def _newest(spark: SparkSession, path: str) -> DataFrame:
    """The version that holds each day: one row per day."""
    return (_versions(spark, path, "touched", "event_date date, version int")
            .groupBy("event_date").agg(F.max("version").alias("version")))


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The rollup as of its newest version; folders of replaced days are pruned."""
    return (_versions(spark, path, "days", _DAYS_SCHEMA).join(F.broadcast(_newest(spark, path)), ["event_date", "version"])
            .select(*KEYS, *MEASURES))


def _add_version(spark: SparkSession, path: str, version: int, days: DataFrame, touched: DataFrame, seen: DataFrame) -> None:
    staging = files.staging_path(path, files.run_id())
    days.select(*KEYS, *MEASURES).repartition("event_date").write.partitionBy("event_date").parquet(f"{staging}/kind=days")
    touched.write.parquet(f"{staging}/kind=touched")
    seen.write.parquet(f"{staging}/kind=seen")
    files.rename(spark, staging, f"{path}/version={version}")


def build_rollup(events: DataFrame, path: str) -> None:
    """Start a rollup in the new folder ``path`` from the rows of an event table."""
    spark = events.sparkSession
    days = daily_rollup(events).persist()
    try:
        _add_version(spark, path, 0, days, days.select("event_date").distinct(), spark.createDataFrame([], SEEN_SCHEMA))
    finally:
        days.unpersist()


def refresh_rollup(batch: DataFrame, path: str) -> None:
    """Count the valid messages of one batch that were not counted before, on the days they are dated.

    One writer at a time: batches of a streaming query follow each other.
    """
    spark = batch.sparkSession
    new = unseen(unique_messages(batch), _versions(spark, path, "seen", f"{SEEN_SCHEMA}, version int"))
    changes = daily_rollup(valid_events(validate_messages(new))).persist()
    try:
        if changes.isEmpty():
            return
        touched = changes.select("event_date").distinct()
        version = _newest(spark, path).agg(F.max("version")).first()[0]
        before = read_rollup(spark, path).join(F.broadcast(touched), "event_date", "left_semi")
        _add_version(spark, path, 0 if version is None else version + 1, _merge(before.unionByName(changes)), touched, offsets_of(batch))
    finally:
        changes.unpersist()


def start_rollup(messages: DataFrame, path: str, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Keep the rollup at ``path`` up to date with a stream of messages."""
    writer = (messages.writeStream.foreachBatch(lambda batch, _: refresh_rollup(batch, path))
              .option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_event_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup of the event table after all landed messages went through the stream."""
    work = new_work_path(spark, "event-rollup")
    build_rollup(read_table(spark, data_dir, "saas_events"), f"{work}/rollup")
    start_rollup(file_message_stream(spark, data_dir), f"{work}/rollup", f"{work}/_checkpoint", available_now=True).awaitTermination()
    return read_rollup(spark, f"{work}/rollup")


EVENT_ROLLUP_SQL = _CHECKED_SQL + """,
counted AS (
  SELECT event_timestamp, tenant_id, service_name, event_type, status_code, duration_ms
  FROM (""" + _PARSED_SQL + """ FROM checked WHERE len(violations) = 0)
  UNION ALL
  SELECT event_timestamp, tenant_id, service_name, event_type, status_code, duration_ms FROM saas_events
)
SELECT CAST(event_timestamp AS DATE) AS event_date, tenant_id, service_name, event_type, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors, sum(duration_ms)::BIGINT AS duration_sum_ms,
       max(duration_ms)::BIGINT AS max_duration_ms
FROM counted GROUP BY ALL
"""
