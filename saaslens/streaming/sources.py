"""Streaming sources of raw event messages.

Both sources yield the columns of a landed message: topic, kafka_partition, kafka_offset,
msg_key, value, broker_time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.session import pin_utc


def file_message_stream(spark: SparkSession, folder: str, name: str = "event_messages",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet datasets ``<name>*.parquet`` in ``folder``, picked up as they appear.

    A dataset is one file or a folder of files.
    """
    pin_utc(spark)
    landed = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landed)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """Messages read from a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    pin_utc(spark)
    reader = (spark.readStream.format("kafka")
                   .option("kafka.bootstrap.servers", bootstrap_servers)
                   .option("subscribe", topic))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_time"))
