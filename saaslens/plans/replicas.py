"""Reports over replica state samples and the replication queue: latest health per replicated
table, per-host summaries, coordination paths, the one-line health tuple, outage and recovery
times, recent and stuck queue entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.operators import flagged_runs, pick_per_key, ranked_top_k
from saaslens.sources.tables import read_table

TABLE_KEY = ["host", "database", "table"]


def latest_replica_state(status: DataFrame, columns=None) -> DataFrame:
    """The newest sample of each (host, database, table), with ``columns`` (default: all).

    The latest row travels as one struct through the aggregation, so the scan reads only the
    columns asked for; each report passes just the ones it uses.
    """
    return pick_per_key(status, TABLE_KEY, [("snapshot_time", True)], columns)


def replica_health(status: DataFrame) -> DataFrame:
    """Latest state of each replicated table on each host, with queue, log gap and delay."""
    latest = latest_replica_state(status, [
        "snapshot_time", "replica_name", "is_leader", "is_readonly", "is_session_expired", "future_parts",
        "parts_to_check", "queue_size", "inserts_in_queue", "merges_in_queue", "log_max_index", "log_pointer",
        "absolute_delay", "active_replicas", "replica_path"])
    return latest.select(
        "host", "database", "table", "snapshot_time", "replica_name", "is_leader", "is_readonly",
        "is_session_expired", "future_parts", "parts_to_check", "queue_size", "inserts_in_queue",
        "merges_in_queue", (F.col("log_max_index") - F.col("log_pointer")).alias("log_gap"),
        "absolute_delay", "active_replicas", "replica_path")


def replica_summary(status: DataFrame) -> DataFrame:
    """Per host over each table's latest state: tables, read-only, expired sessions, queue, worst delay."""
    latest = latest_replica_state(status, ["is_readonly", "is_session_expired", "queue_size", "absolute_delay"])
    return latest.groupBy("host").agg(
        F.count(F.lit(1)).alias("replicated_tables"),
        F.sum("is_readonly").cast("bigint").alias("readonly_tables"),
        F.sum("is_session_expired").cast("bigint").alias("expired_sessions"),
        F.sum("queue_size").cast("bigint").alias("total_queue_size"),
        F.max("absolute_delay").alias("max_delay_s"))


def dashboard_replica_health(status: DataFrame) -> DataFrame:
    """Dashboard panel: per host total queue, worst delay and whether any table is read-only."""
    latest = latest_replica_state(status, ["queue_size", "absolute_delay", "is_readonly"])
    return latest.groupBy("host").agg(
        F.sum("queue_size").cast("bigint").alias("replication_queue"),
        F.max("absolute_delay").alias("max_delay_seconds"),
        F.max("is_readonly").alias("readonly"))


def replica_paths(status: DataFrame) -> DataFrame:
    """Replica name and coordination paths per host and table, flagging tables registered under
    more than one coordination path."""
    latest = latest_replica_state(status, ["replica_name", "zookeeper_path", "replica_path"])
    per_table = latest.groupBy("database", "table").agg(
        (F.countDistinct("zookeeper_path") > 1).alias("path_mismatch"))
    return latest.join(per_table, ["database", "table"], "left").select(
        "host", "database", "table", "replica_name", "zookeeper_path", "replica_path",
        F.coalesce(F.col("path_mismatch"), F.lit(False)).alias("path_mismatch"))


def replication_state_tuple(status: DataFrame, expected_replicas: int = 2) -> DataFrame:
    """Per replicated table at its newest poll: 'replicas:readonly:expired:queued' and whether healthy."""
    per_poll = status.groupBy("database", "table", "snapshot_time").agg(
        F.count(F.lit(1)).alias("replicas"),
        F.sum("is_readonly").cast("bigint").alias("readonly"),
        F.sum("is_session_expired").cast("bigint").alias("expired"),
        F.sum("queue_size").cast("bigint").alias("queued"))
    latest = pick_per_key(per_poll, ["database", "table"], [("snapshot_time", True)])
    state = F.concat_ws(":", *[F.col(c).cast("string") for c in ("replicas", "readonly", "expired", "queued")])
    return latest.select("database", "table", "snapshot_time", state.alias("state")).withColumn(
        "healthy", F.col("state") == F.lit(f"{int(expected_replicas)}:0:0:0"))


def replica_recovery_time(status: DataFrame, expected_replicas: int = 2) -> DataFrame:
    """Outages of each replicated table from its polls and the time until it was healthy again.

    A poll is healthy when ``expected_replicas`` hosts answered and every answer shows a writable
    replica with an empty queue and all replicas active.
    """
    ok_row = ((F.col("is_readonly") == 0) & (F.col("queue_size") == 0)
              & F.coalesce(F.col("active_replicas") == F.col("total_replicas"), F.lit(False)))
    polls = status.groupBy("database", "table", "snapshot_time").agg(
        F.countDistinct("host").alias("__hosts"),
        F.bool_and(ok_row).alias("__all_ok"))
    w = Window.partitionBy("database", "table").orderBy("snapshot_time")
    polls = polls.withColumn("__next", F.lead("snapshot_time").over(w))
    unhealthy = ~((F.col("__hosts") == expected_replicas) & F.col("__all_ok"))
    runs = flagged_runs(polls, ["database", "table"], "snapshot_time", unhealthy)
    out = runs.groupBy("database", "table", "run_id").agg(
        F.min("snapshot_time").alias("outage_start"),
        F.count(F.lit(1)).alias("unhealthy_snapshots"),
        F.max_by("__next", "snapshot_time").alias("recovered_at"))
    secs = (F.unix_micros("recovered_at") - F.unix_micros("outage_start")) / F.lit(1_000_000.0)
    return out.select("database", "table", "outage_start", "unhealthy_snapshots", "recovered_at",
                      secs.alias("recovery_s"))


def replication_queue_recent(queue: DataFrame, k: int = 50) -> DataFrame:
    """The k newest replication queue entries with tries and last error."""
    order = [F.col("create_time").desc(), F.col("host").asc(), F.col("database").asc(), F.col("table").asc(),
             F.col("new_part_name").asc(), F.col("type").asc(), F.col("num_tries").desc()]
    return ranked_top_k(queue, order, k).select(
        "rank", "host", "database", "table", "type", "create_time", "source_replica", "new_part_name",
        "num_tries", "last_exception")


def replica_queue_stuck_tasks(queue: DataFrame, min_tries: int = 10) -> DataFrame:
    """Entries retried at least ``min_tries`` times, per table, host and task type."""
    rows = queue.where(F.col("num_tries") >= min_tries)
    worst = F.max(F.struct("num_tries", F.unix_micros("create_time").alias("t"), "last_exception"))
    return rows.groupBy("host", "database", "table", "type").agg(
        F.count(F.lit(1)).alias("stuck_tasks"),
        F.max("num_tries").alias("max_tries"),
        F.min("create_time").alias("oldest_create_time"),
        F.coalesce(worst["last_exception"], F.lit("")).alias("last_exception"))


# ---------------------------------------------------------------- loaders over a data folder

def _status(spark, data_dir):
    return read_table(spark, data_dir, "replica_status")


def run_replica_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica_health(_status(spark, data_dir))


def run_replica_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica_summary(_status(spark, data_dir))


def run_dashboard_replica_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_replica_health(_status(spark, data_dir))


def run_replica_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica_paths(_status(spark, data_dir))


def run_replication_state_tuple(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return replication_state_tuple(_status(spark, data_dir), **params)


def run_replica_recovery_time(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return replica_recovery_time(_status(spark, data_dir), **params)


def run_replication_queue_recent(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return replication_queue_recent(read_table(spark, data_dir, "replication_queue"), **params)


def run_replica_queue_stuck_tasks(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return replica_queue_stuck_tasks(read_table(spark, data_dir, "replication_queue"), **params)


# ---------------------------------------------------------------- the same results in SQL

_LATEST = """(SELECT * FROM replica_status
  QUALIFY row_number() OVER (PARTITION BY host, database, "table" ORDER BY snapshot_time DESC) = 1)"""

REPLICA_HEALTH_SQL = f"""
SELECT host, database, "table", snapshot_time, replica_name, is_leader, is_readonly, is_session_expired,
       future_parts, parts_to_check, queue_size, inserts_in_queue, merges_in_queue,
       log_max_index - log_pointer AS log_gap, absolute_delay, active_replicas, replica_path
FROM {_LATEST}
"""

REPLICA_SUMMARY_SQL = f"""
SELECT host, count(*)::BIGINT AS replicated_tables, sum(is_readonly)::BIGINT AS readonly_tables,
       sum(is_session_expired)::BIGINT AS expired_sessions, sum(queue_size)::BIGINT AS total_queue_size,
       max(absolute_delay) AS max_delay_s
FROM {_LATEST} GROUP BY host
"""

DASHBOARD_REPLICA_HEALTH_SQL = f"""
SELECT host, sum(queue_size)::BIGINT AS replication_queue, max(absolute_delay) AS max_delay_seconds,
       max(is_readonly) AS readonly
FROM {_LATEST} GROUP BY host
"""

REPLICA_PATHS_SQL = f"""
WITH l AS {_LATEST}
SELECT host, database, "table", replica_name, zookeeper_path, replica_path,
       count(DISTINCT zookeeper_path) OVER (PARTITION BY database, "table") > 1 AS path_mismatch
FROM l
"""

REPLICATION_STATE_TUPLE_SQL = """
WITH polls AS (
  SELECT database, "table", snapshot_time, count(*) AS replicas, sum(is_readonly) AS ro,
         sum(is_session_expired) AS ex, sum(queue_size) AS q
  FROM replica_status GROUP BY database, "table", snapshot_time
  QUALIFY row_number() OVER (PARTITION BY database, "table" ORDER BY snapshot_time DESC) = 1)
SELECT database, "table", snapshot_time, concat_ws(':', replicas, ro, ex, q) AS state,
       concat_ws(':', replicas, ro, ex, q) = '2:0:0:0' AS healthy
FROM polls
"""

REPLICA_RECOVERY_TIME_SQL = """
WITH polls AS (
  SELECT database, "table", snapshot_time,
         count(DISTINCT host) = 2 AND bool_and(is_readonly = 0 AND queue_size = 0
                                               AND coalesce(active_replicas = total_replicas, false)) AS healthy
  FROM replica_status GROUP BY ALL),
seq AS (
  SELECT *, lead(snapshot_time) OVER w AS next_time,
         coalesce(lag(healthy) OVER w, true) AS prev_healthy
  FROM polls WINDOW w AS (PARTITION BY database, "table" ORDER BY snapshot_time)),
runs AS (
  SELECT *, sum(CASE WHEN NOT healthy AND prev_healthy THEN 1 ELSE 0 END)
              OVER (PARTITION BY database, "table" ORDER BY snapshot_time) AS run_id
  FROM seq)
SELECT database, "table", min(snapshot_time) AS outage_start, count(*)::BIGINT AS unhealthy_snapshots,
       arg_max(next_time, snapshot_time) AS recovered_at,
       (epoch_us(arg_max(next_time, snapshot_time)) - epoch_us(min(snapshot_time))) / 1e6 AS recovery_s
FROM runs WHERE NOT healthy
GROUP BY database, "table", run_id
"""

REPLICATION_QUEUE_RECENT_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY create_time DESC, host, database, "table", new_part_name, type,
                                     num_tries DESC)::INTEGER AS rank,
         host, database, "table", type, create_time, source_replica, new_part_name, num_tries, last_exception
  FROM replication_queue)
WHERE rank <= 50
"""

REPLICA_QUEUE_STUCK_TASKS_SQL = """
SELECT host, database, "table", type, count(*)::BIGINT AS stuck_tasks, max(num_tries) AS max_tries,
       min(create_time) AS oldest_create_time,
       coalesce(arg_max(last_exception, (num_tries, create_time, last_exception)), '') AS last_exception
FROM replication_queue WHERE num_tries >= 10
GROUP BY ALL
"""
