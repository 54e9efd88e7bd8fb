"""Reports over stream-consumer state and consumer-group offsets: latest consumer state,
per-host summaries, recent exceptions, exception growth, commit stalls, current lag, and the
intervals in which a partition or a whole group stopped committing while messages kept arriving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.operators import flagged_runs, pick_per_key, ranked_top_k
from saaslens.sources.tables import read_table


def _exception_count(c: str = "exceptions") -> Column:
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def latest_consumer_state(status: DataFrame, columns=None) -> DataFrame:
    """The newest snapshot of each consumer, with ``columns`` (default: all; the scan reads only
    the columns asked for)."""
    return pick_per_key(status, ["consumer_id"], [("snapshot_time", True)], columns)


def consumer_report(status: DataFrame) -> DataFrame:
    """Latest state of each consumer: assignment arrays, counters and recent exception count."""
    latest = latest_consumer_state(status)
    return latest.select(
        "consumer_id", "host", "database", "table", "snapshot_time",
        F.size("assignments").cast("int").alias("assigned_partitions"),
        F.col("assignments.topic").alias("topics"),
        F.col("assignments.partition_id").alias("partitions"),
        F.col("assignments.current_offset").alias("current_offsets"),
        "num_messages_read", "num_commits", "last_poll_time", "last_commit_time", "is_currently_used",
        _exception_count().alias("recent_exceptions"))


def consumer_summary(status: DataFrame) -> DataFrame:
    """Per host over each consumer's latest state: consumers, active, messages, commits, exceptions."""
    latest = latest_consumer_state(status, ["host", "is_currently_used", "num_messages_read", "num_commits",
                                            "exceptions", "last_poll_time", "last_commit_time"])
    return latest.groupBy("host").agg(
        F.count(F.lit(1)).alias("consumers"),
        F.sum("is_currently_used").cast("bigint").alias("active_consumers"),
        F.sum("num_messages_read").alias("messages_read"),
        F.sum("num_commits").alias("commits"),
        F.sum(_exception_count()).cast("bigint").alias("recent_exceptions"),
        F.max("last_poll_time").alias("latest_poll"),
        F.max("last_commit_time").alias("latest_commit"))


def consumer_exceptions(status: DataFrame, k: int = 20) -> DataFrame:
    """The k newest exceptions over the consumers' latest states, one row per exception entry."""
    latest = latest_consumer_state(status, ["host", "exceptions"])
    entries = latest.select("host", "consumer_id", F.explode("exceptions").alias("e")).select(
        "host", "consumer_id", F.col("e.time").alias("exception_time"), F.col("e.text").alias("exception_text"))
    order = [F.col("exception_time").desc_nulls_last(), F.col("consumer_id").asc(), F.col("exception_text").asc()]
    return ranked_top_k(entries, order, k).select("rank", "host", "consumer_id", "exception_time", "exception_text")


def dashboard_consumer_health(status: DataFrame, database: str, table: str) -> DataFrame:
    """Dashboard panel: latest state of the consumers of one stream table."""
    rows = status.where((F.col("database") == F.lit(database)) & (F.col("table") == F.lit(table)))
    latest = latest_consumer_state(rows)
    assignments = F.coalesce(F.col("assignments"), F.array())
    return latest.select(
        "consumer_id", "host",
        F.coalesce(F.size("assignments"), F.lit(0)).cast("int").alias("assigned_partitions"),
        F.transform(assignments, lambda a: a["partition_id"]).alias("partitions"),
        F.transform(assignments, lambda a: a["current_offset"]).alias("current_offsets"),
        "num_messages_read", "num_commits", "last_poll_time", "last_commit_time", "is_currently_used",
        _exception_count().alias("recent_exceptions"))


def consumer_exception_growth(status: DataFrame) -> DataFrame:
    """Snapshots at which a consumer reported more recent exceptions than at its previous snapshot."""
    w = Window.partitionBy("consumer_id").orderBy("snapshot_time")
    counted = status.select("consumer_id", "snapshot_time", "host", "exceptions",
                            _exception_count().alias("current_count"))
    counted = counted.withColumn("previous_count", F.lag("current_count").over(w))
    newest = F.array_max(F.transform("exceptions", lambda e: F.struct(e["time"].alias("t"), e["text"].alias("x"))))
    return (counted.where(F.col("current_count") > F.col("previous_count"))
                   .select("consumer_id", "snapshot_time", "host", "previous_count", "current_count",
                           newest["x"].alias("newest_text")))


def commit_stall_alert(status: DataFrame, max_idle_s: int = 600) -> DataFrame:
    """Runs of snapshots in which a used consumer had not committed for more than ``max_idle_s``."""
    idle = (F.unix_micros("snapshot_time") - F.unix_micros("last_commit_time")) / F.lit(1_000_000.0)
    stalled = (idle > F.lit(float(max_idle_s))) & (F.col("is_currently_used") == 1)
    runs = flagged_runs(status, ["consumer_id"], "snapshot_time", stalled)
    return runs.groupBy("consumer_id", "run_id").agg(
        F.min("snapshot_time").alias("stall_start"),
        F.max("snapshot_time").alias("stall_end"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by("last_commit_time", "snapshot_time").alias("last_commit_time")).drop("run_id")


GROUP_KEY = ["consumer_group", "topic"]
PARTITION_KEY = ["consumer_group", "topic", "kafka_partition"]


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Current lag per partition, the group total, and a flag for a partition stuck while the others keep up."""
    latest = pick_per_key(samples, PARTITION_KEY, [("sample_time", True)],
                          ["sample_time", "current_offset", "log_end_offset"])
    latest = latest.withColumn("lag", F.col("log_end_offset") - F.col("current_offset"))
    per_group = latest.groupBy(*GROUP_KEY).agg(
        F.coalesce(F.sum("lag"), F.lit(0)).cast("bigint").alias("group_lag"),
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("lag") == 0).alias("__zero"))
    blocked = (F.coalesce(F.col("lag") > 0, F.lit(False)) & (F.col("__n") > 1)
               & (F.col("__zero") == F.col("__n") - 1))
    return latest.join(per_group, GROUP_KEY).select(
        *PARTITION_KEY, "sample_time", "current_offset", "log_end_offset", "lag", "group_lag",
        blocked.alias("blocked"))


def partition_stall_intervals(samples: DataFrame) -> DataFrame:
    """Runs of samples in which a partition's committed offset stood still while its end offset grew."""
    w = Window.partitionBy(*PARTITION_KEY).orderBy("sample_time")
    prev_cur = F.lag("current_offset").over(w)
    prev_end = F.lag("log_end_offset").over(w)
    marked = samples.withColumn("__stalled", F.coalesce(
        (F.col("current_offset") == prev_cur) & (F.col("log_end_offset") > prev_end), F.lit(False)))
    runs = flagged_runs(marked, PARTITION_KEY, "sample_time", F.col("__stalled"))
    lag_end = F.max_by(F.col("log_end_offset") - F.col("current_offset"), "sample_time")
    return runs.groupBy(*PARTITION_KEY, "run_id").agg(
        F.min("sample_time").alias("stall_start"),
        F.max("sample_time").alias("stall_end"),
        F.count(F.lit(1)).alias("samples"),
        lag_end.alias("lag_at_end")).drop("run_id")


def group_ingest_stalls(samples: DataFrame) -> DataFrame:
    """Runs of samples in which a group's total committed offset stayed flat while messages kept arriving."""
    totals = samples.groupBy(*GROUP_KEY, "sample_time").agg(
        F.sum(F.coalesce(F.col("current_offset"), F.lit(0))).alias("committed"),
        F.sum("log_end_offset").alias("end"))
    w = Window.partitionBy(*GROUP_KEY).orderBy("sample_time")
    marked = (totals.withColumn("__prev_time", F.lag("sample_time").over(w))
                    .withColumn("__stalled", F.coalesce(
                        (F.col("committed") == F.lag("committed").over(w)) & (F.col("end") > F.lag("end").over(w)),
                        F.lit(False))))
    runs = flagged_runs(marked, GROUP_KEY, "sample_time", F.col("__stalled"))
    return runs.groupBy(*GROUP_KEY, "run_id").agg(
        F.min_by("__prev_time", "sample_time").alias("stall_start"),
        F.max("sample_time").alias("stall_end"),
        F.count(F.lit(1)).alias("samples"),
        F.max_by(F.col("end") - F.col("committed"), "sample_time").cast("bigint").alias("messages_behind")
    ).drop("run_id")


# ---------------------------------------------------------------- loaders over a data folder

def _status(spark, data_dir):
    return read_table(spark, data_dir, "consumer_status")


def _samples(spark, data_dir):
    return read_table(spark, data_dir, "offset_samples")


def run_consumer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumer_report(_status(spark, data_dir))


def run_consumer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumer_summary(_status(spark, data_dir))


def run_consumer_exceptions(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return consumer_exceptions(_status(spark, data_dir), **params)


def run_dashboard_consumer_health(spark: SparkSession, data_dir: str, database: str = "ingest_lab",
                                  table: str = "queue_tenant_events_000") -> DataFrame:
    return dashboard_consumer_health(_status(spark, data_dir), database, table)


def run_consumer_exception_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumer_exception_growth(_status(spark, data_dir))


def run_commit_stall_alert(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return commit_stall_alert(_status(spark, data_dir), **params)


def run_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumer_lag(_samples(spark, data_dir))


def run_partition_stall_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_stall_intervals(_samples(spark, data_dir))


def run_group_ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_ingest_stalls(_samples(spark, data_dir))


# ---------------------------------------------------------------- the same results in SQL

_LATEST = """(SELECT * FROM consumer_status
  QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY snapshot_time DESC) = 1)"""
_EXC = "coalesce(len(exceptions), 0)::INTEGER"

CONSUMER_REPORT_SQL = f"""
SELECT consumer_id, host, database, "table", snapshot_time, len(assignments)::INTEGER AS assigned_partitions,
       list_transform(assignments, lambda a: a.topic) AS topics,
       list_transform(assignments, lambda a: a.partition_id) AS partitions,
       list_transform(assignments, lambda a: a.current_offset) AS current_offsets,
       num_messages_read, num_commits, last_poll_time, last_commit_time, is_currently_used,
       {_EXC} AS recent_exceptions
FROM {_LATEST}
"""

CONSUMER_SUMMARY_SQL = f"""
SELECT host, count(*)::BIGINT AS consumers, sum(is_currently_used)::BIGINT AS active_consumers,
       sum(num_messages_read)::BIGINT AS messages_read, sum(num_commits)::BIGINT AS commits,
       sum({_EXC})::BIGINT AS recent_exceptions, max(last_poll_time) AS latest_poll, max(last_commit_time) AS latest_commit
FROM {_LATEST} GROUP BY host
"""

CONSUMER_EXCEPTIONS_SQL = f"""
WITH e AS (SELECT host, consumer_id, unnest(exceptions) AS e FROM {_LATEST})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY e.time DESC NULLS LAST, consumer_id ASC NULLS FIRST,
                                     e.text ASC NULLS FIRST)::INTEGER AS rank,
         host, consumer_id, e.time AS exception_time, e.text AS exception_text
  FROM e)
WHERE rank <= 20
"""

DASHBOARD_CONSUMER_HEALTH_SQL = """
SELECT consumer_id, host, coalesce(len(assignments), 0)::INTEGER AS assigned_partitions,
       list_transform(coalesce(assignments, []), lambda a: a.partition_id) AS partitions,
       list_transform(coalesce(assignments, []), lambda a: a.current_offset) AS current_offsets,
       num_messages_read, num_commits, last_poll_time, last_commit_time, is_currently_used,
       coalesce(len(exceptions), 0)::INTEGER AS recent_exceptions
FROM consumer_status WHERE database = 'ingest_lab' AND "table" = 'queue_tenant_events_000'
QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY snapshot_time DESC) = 1
"""

CONSUMER_EXCEPTION_GROWTH_SQL = """
WITH c AS (
  SELECT consumer_id, snapshot_time, host, exceptions, coalesce(len(exceptions), 0)::INTEGER AS current_count,
         lag(coalesce(len(exceptions), 0)::INTEGER) OVER (PARTITION BY consumer_id ORDER BY snapshot_time) AS previous_count
  FROM consumer_status)
SELECT consumer_id, snapshot_time, host, previous_count, current_count,
       (SELECT x.text FROM (SELECT unnest(exceptions) AS x) ORDER BY x.time DESC NULLS LAST, x.text DESC NULLS LAST LIMIT 1)
         AS newest_text
FROM c WHERE current_count > previous_count
"""

COMMIT_STALL_ALERT_SQL = """
WITH s AS (
  SELECT *, (epoch_us(snapshot_time) - epoch_us(last_commit_time)) / 1e6 > 600 AND is_currently_used = 1 AS st
  FROM consumer_status),
p AS (SELECT *, coalesce(lag(st) OVER (PARTITION BY consumer_id ORDER BY snapshot_time), false) AS prev_st FROM s),
r AS (
  SELECT *, sum(CASE WHEN st AND NOT prev_st THEN 1 ELSE 0 END)
              OVER (PARTITION BY consumer_id ORDER BY snapshot_time) AS run_id
  FROM p)
SELECT consumer_id, min(snapshot_time) AS stall_start, max(snapshot_time) AS stall_end, count(*)::BIGINT AS snapshots,
       arg_max(last_commit_time, snapshot_time) AS last_commit_time
FROM r WHERE st GROUP BY consumer_id, run_id
"""

CONSUMER_LAG_SQL = """
WITH l AS (
  SELECT consumer_group, topic, kafka_partition, sample_time, current_offset, log_end_offset,
         log_end_offset - current_offset AS lag
  FROM offset_samples
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, kafka_partition ORDER BY sample_time DESC) = 1)
SELECT *, coalesce(sum(lag) OVER g, 0)::BIGINT AS group_lag,
       coalesce(lag > 0, false) AND count(*) OVER g > 1
         AND count(*) FILTER (WHERE lag = 0) OVER g = count(*) OVER g - 1 AS blocked
FROM l WINDOW g AS (PARTITION BY consumer_group, topic)
"""

PARTITION_STALL_INTERVALS_SQL = """
WITH s AS (
  SELECT *, coalesce(current_offset = lag(current_offset) OVER w AND log_end_offset > lag(log_end_offset) OVER w,
                     false) AS st
  FROM offset_samples WINDOW w AS (PARTITION BY consumer_group, topic, kafka_partition ORDER BY sample_time)),
p AS (SELECT *, coalesce(lag(st) OVER (PARTITION BY consumer_group, topic, kafka_partition ORDER BY sample_time),
                          false) AS prev_st FROM s),
r AS (
  SELECT *, sum(CASE WHEN st AND NOT prev_st THEN 1 ELSE 0 END)
              OVER (PARTITION BY consumer_group, topic, kafka_partition ORDER BY sample_time) AS run_id
  FROM p)
SELECT consumer_group, topic, kafka_partition, min(sample_time) AS stall_start, max(sample_time) AS stall_end,
       count(*)::BIGINT AS samples, arg_max(log_end_offset - current_offset, sample_time) AS lag_at_end
FROM r WHERE st GROUP BY consumer_group, topic, kafka_partition, run_id
"""

GROUP_INGEST_STALLS_SQL = """
WITH t AS (
  SELECT consumer_group, topic, sample_time, sum(coalesce(current_offset, 0)) AS committed, sum(log_end_offset) AS "end"
  FROM offset_samples GROUP BY ALL),
s AS (
  SELECT *, lag(sample_time) OVER w AS prev_time,
         coalesce(committed = lag(committed) OVER w AND "end" > lag("end") OVER w, false) AS st
  FROM t WINDOW w AS (PARTITION BY consumer_group, topic ORDER BY sample_time)),
p AS (SELECT *, coalesce(lag(st) OVER (PARTITION BY consumer_group, topic ORDER BY sample_time), false) AS prev_st
      FROM s),
r AS (
  SELECT *, sum(CASE WHEN st AND NOT prev_st THEN 1 ELSE 0 END)
              OVER (PARTITION BY consumer_group, topic ORDER BY sample_time) AS run_id
  FROM p)
SELECT consumer_group, topic, arg_min(prev_time, sample_time) AS stall_start, max(sample_time) AS stall_end,
       count(*)::BIGINT AS samples, arg_max("end" - committed, sample_time)::BIGINT AS messages_behind
FROM r WHERE st GROUP BY consumer_group, topic, run_id
"""
