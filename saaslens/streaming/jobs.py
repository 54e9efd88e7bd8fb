"""Run the streaming jobs over a folder of landed messages until the folder is drained.

Each run writes into a fresh folder below the session's shared folder (``spark.checkpoint.dir``)
and returns the resulting table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saaslens.plans.messages import _CHECKED_SQL, _PARSED_SQL
from saaslens.session import new_work_path
from saaslens.streaming.ingest import read_events, read_quarantine, start_ingest
from saaslens.streaming.sources import file_message_stream
from saaslens.streaming.windows import final_windows, start_error_windows


def ingest_folder(spark: SparkSession, data_dir: str, work: str | None = None,
                  max_files_per_trigger: int | None = None) -> dict:
    work = work or new_work_path(spark, "stream-ingest")
    paths = {"events": f"{work}/events", "quarantine": f"{work}/quarantine", "checkpoint": f"{work}/_checkpoint"}
    query = start_ingest(file_message_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger),
                         paths["events"], paths["checkpoint"], paths["quarantine"], available_now=True)
    query.awaitTermination()
    return paths


def run_stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = ingest_folder(spark, data_dir)
    return read_events(spark, paths["events"])


def run_stream_quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = ingest_folder(spark, data_dir)
    return read_quarantine(spark, paths["quarantine"])


def run_stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_path(spark, "stream-windows")
    query = start_error_windows(file_message_stream(spark, data_dir), f"{work}/counts", f"{work}/_checkpoint", available_now=True)
    query.awaitTermination()
    return final_windows(spark, f"{work}/counts")


# ---------------------------------------------------------------- the same results in SQL

STREAM_INGEST_EVENTS_SQL = _CHECKED_SQL + _PARSED_SQL + """
FROM checked WHERE len(violations) = 0
"""

STREAM_QUARANTINE_EVENTS_SQL = _CHECKED_SQL + """
SELECT topic, kafka_partition, kafka_offset, violations, value AS raw_value, broker_time
FROM checked WHERE len(violations) > 0
"""

STREAM_ERROR_WINDOWS_SQL = _CHECKED_SQL + """,
v AS (""" + _PARSED_SQL + """ FROM checked WHERE len(violations) = 0)
SELECT time_bucket(INTERVAL '1 minute', event_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       service_name, count(*)::BIGINT AS events, count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors,
       max(duration_ms) AS max_duration_ms
FROM v GROUP BY 1, 2
"""
