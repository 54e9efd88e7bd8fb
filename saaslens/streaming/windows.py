"""Per-minute event and error counts per service from the message stream, by event time.

Every micro-batch adds one folder: the counts of the messages that no earlier batch held, and their
offsets. It appears by one rename, so a replayed batch finds its messages either all counted or all open.
A window's result is the sum of its counts. A message counts however late it is, and no batch reads
events of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saaslens.sources import files
from saaslens.sources.messages import unique_messages, valid_events, validate_messages
from saaslens.streaming.offsets import SEEN_SCHEMA, offsets_of, unseen

WINDOW = "1 minute"
COUNTS_SCHEMA = "window_start timestamp, service_name string, events bigint, errors bigint, max_duration_ms bigint"


def window_counts(events: DataFrame, window: str = WINDOW) -> DataFrame:
    """Events, errors and longest duration per event-time window and service."""
    return (events.groupBy(F.window("event_timestamp", window)["start"].alias("window_start"), "service_name")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_if(F.col("status_code") >= 400).alias("errors"),
                       F.max("duration_ms").alias("max_duration_ms")))


def _read(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    if not files.names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch-*/{kind}")


def _count_batch(batch: DataFrame, path: str) -> None:
    spark = batch.sparkSession
    run = files.run_id()
    staging = files.staging_path(path, run)
    new = unseen(unique_messages(batch), _read(spark, path, "seen", SEEN_SCHEMA))
    window_counts(valid_events(validate_messages(new))).write.parquet(f"{staging}/counts")
    offsets_of(batch).write.parquet(f"{staging}/seen")
    files.rename(spark, staging, f"{path}/batch-{run}")


def start_error_windows(messages: DataFrame, path: str, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Keep the counts at ``path`` up to date with a stream of messages."""
    writer = (messages.writeStream.foreachBatch(lambda batch, _: _count_batch(batch, path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def final_windows(spark: SparkSession, path: str) -> DataFrame:
    """One row per window and service, over all batches so far."""
    return (_read(spark, path, "counts", COUNTS_SCHEMA).groupBy("window_start", "service_name")
            .agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"), F.max("max_duration_ms").alias("max_duration_ms")))
