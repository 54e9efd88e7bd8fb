"""Operational roll-ups across the telemetry: the node list, the union of alert rows, an
expectation table for validation runs, a one-table support snapshot of every report, the
smoke load of fixed probe events, failure-domain triage and the latest mutation per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.operators import pick_per_key
from saaslens.plans import consumers, events, queries, replicas, storage
from saaslens.session import ensure_checkpoint_dir, new_work_path
from saaslens.sources.tables import EVENT_COLUMNS, read_table

# Telemetry tables that carry a host column.
HOST_TABLES = ["query_log", "storage_parts", "table_catalog", "replica_status", "replication_queue", "consumer_status"]


def cluster_nodes(tables: dict[str, DataFrame]) -> DataFrame:
    """Every host value seen in the telemetry and the sorted names of the tables reporting it."""
    seen = reduce(DataFrame.unionByName, [
        df.select(F.col("host"), F.lit(name).alias("source")).distinct() for name, df in tables.items()])
    return (seen.where(F.col("host").isNotNull())
                .groupBy("host").agg(F.array_sort(F.collect_set("source")).alias("sources")))


# ---------------------------------------------------------------- alerts

ALERT_COLUMNS = ["rule", "subject", "observed_at", "value", "detail"]


def _alert(df: DataFrame, rule: str, subject: Column, observed_at: Column, value: Column, detail: Column) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), subject.cast("string").alias("subject"),
                     observed_at.cast("timestamp").alias("observed_at"), value.cast("double").alias("value"),
                     detail.cast("string").alias("detail"))


def alert_rules(offsets: DataFrame, consumer_status: DataFrame, replica_status: DataFrame, query_log: DataFrame,
                parts: DataFrame, event_table: DataFrame, max_parts: int = 100, max_idle_s: int = 600,
                expected_replicas: int = 2, retention_days: int = 7, as_of=None) -> DataFrame:
    """One table of alert rows from every rule: a partition lagging while the others keep up,
    rising consumer exceptions, stalled commits, missing or unhealthy replicas, recurring memory
    errors, too many active parts, and event data older than the retention window."""
    lag = consumers.consumer_lag(offsets).where("blocked")
    lagging = _alert(lag, "partition_lagging",
                     F.concat_ws("/", "consumer_group", "topic", F.col("kafka_partition").cast("string")),
                     F.col("sample_time"), F.col("lag"), F.concat(F.lit("group lag "), F.col("group_lag").cast("string")))
    growth = consumers.consumer_exception_growth(consumer_status)
    rising = _alert(growth, "consumer_exceptions_rising", F.col("consumer_id"), F.col("snapshot_time"),
                    F.col("current_count"), F.col("newest_text"))
    stalls = consumers.commit_stall_alert(consumer_status, max_idle_s)
    stalled = _alert(stalls, "commits_stalled", F.col("consumer_id"), F.col("stall_end"), F.col("snapshots"),
                     F.concat(F.lit("last commit "), F.col("last_commit_time").cast("string")))
    state = replicas.replication_state_tuple(replica_status, expected_replicas).where(~F.col("healthy"))
    missing = _alert(state, "replicas_unhealthy", F.concat_ws(".", "database", "table"), F.col("snapshot_time"),
                     F.split("state", ":")[0], F.col("state"))
    memory = queries.memory_error_recurrence(query_log)
    recurring = _alert(memory, "memory_errors_recurring", F.concat_ws("@", "user", "host"), F.col("last_seen"),
                       F.col("failures"), F.concat(F.lit("max memory "), F.col("max_memory").cast("string")))
    many = storage.too_many_parts_alert(parts, max_parts)
    too_many = _alert(many, "too_many_parts", F.concat_ws(".", "host", "database", "table", "partition_id"),
                      F.lit(None), F.col("active_parts"),
                      F.concat(F.lit("avg rows per part "), F.col("avg_rows_per_part").cast("string")))
    past = events.retention_by_partition(event_table, as_of, retention_days).where(
        F.col("rows_after") < F.col("rows_before"))
    retention = _alert(past, "data_past_retention", F.col("event_month"), F.col("min_ts_before"),
                       F.col("rows_before") - F.col("rows_after"),
                       F.concat(F.lit("rows older than "), F.lit(str(retention_days)), F.lit(" days")))
    return reduce(DataFrame.unionByName, [lagging, rising, stalled, missing, recurring, too_many, retention])


# ---------------------------------------------------------------- expectation table

def run_checks(event_table: DataFrame, parts: DataFrame, replica_status: DataFrame, expected_replicas: int = 2,
               max_parts: int = 100) -> DataFrame:
    """Expectation table of a validation run: check, expected, actual, passed."""
    def check(df: DataFrame, name: str, expected: str, actual: Column) -> DataFrame:
        return df.agg(actual.cast("string").alias("actual")).select(
            F.lit(name).alias("check"), F.lit(expected).alias("expected"), "actual",
            (F.col("actual") == F.lit(expected)).alias("passed"))

    duplicates = (events.event_dedup_check(event_table).agg(F.max("duplicate_rows").alias("rows"), F.max("reused_ids").alias("ids"))
                  .select(F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.lit("0").alias("expected"),
                                                      F.col(found).cast("string").alias("actual"), (F.col(found) == 0).alias("passed"))
                                             for name, found in (("event_rows_without_duplicates", "rows"), ("event_ids_unique", "ids"))]))))
    state = replicas.replication_state_tuple(replica_status, expected_replicas)
    sync = storage.reconcile_replica_rows(parts, expected_replicas)
    crowded = storage.too_many_parts_alert(parts, max_parts)
    return reduce(DataFrame.unionByName, [
        duplicates,
        check(state, "replicated_tables_healthy", "0", F.count_if(~F.col("healthy"))),
        check(sync, "replica_rows_in_sync", "0", F.count_if(~F.col("in_sync"))),
        check(crowded, "partitions_with_too_many_parts", "0", F.count(F.lit(1))),
    ])


# ---------------------------------------------------------------- support snapshot

def diagnostics_bundle(tables: dict[str, DataFrame]) -> DataFrame:
    """Every diagnostic report over the telemetry tables, kept together as (report, row as JSON)."""
    ql, parts, cat = tables["query_log"], tables["storage_parts"], tables["table_catalog"]
    rs, rq, cs, off = tables["replica_status"], tables["replication_queue"], tables["consumer_status"], tables["offset_samples"]
    reports = {
        "cluster_nodes": cluster_nodes({n: tables[n] for n in HOST_TABLES}),
        "running_queries": queries.running_queries(ql),
        "expensive_queries": queries.expensive_queries(ql),
        "query_failures": queries.query_failures(ql),
        "query_summary_by_host": queries.query_summary_by_host(ql),
        "storage_summary": storage.storage_summary(parts),
        "partition_distribution": storage.partition_distribution(parts),
        "largest_parts": storage.largest_parts(parts),
        "ttl_definitions": storage.ttl_definitions(cat),
        "stream_tables": storage.stream_tables(cat),
        "replica_health": replicas.replica_health(rs),
        "replica_summary": replicas.replica_summary(rs),
        "replica_paths": replicas.replica_paths(rs),
        "replication_queue_recent": replicas.replication_queue_recent(rq),
        "consumer_report": consumers.consumer_report(cs),
        "consumer_summary": consumers.consumer_summary(cs),
        "consumer_exceptions": consumers.consumer_exceptions(cs),
        "consumer_lag": consumers.consumer_lag(off),
    }
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in reports.items()])


def write_bundle(bundle: DataFrame, path: str) -> None:
    """Write a snapshot folder with one sub-folder of JSON lines per report."""
    bundle.write.partitionBy("report").json(path)


# ---------------------------------------------------------------- smoke load

# The fixed smoke events: id, tenant, user, type, service, region, status, duration (ms),
# version, time (UTC) and payload.
SMOKE_EVENTS = [
    ("00000000-0000-4000-8000-000000000001", 101, 1001, "api_request", "api", "eu-central-1", 200, 84, "v1.0.0", "2026-09-17 14:45:00.100", '{"path":"/api/orders","method":"GET"}'),
    ("00000000-0000-4000-8000-000000000002", 101, 1002, "api_request", "api", "eu-central-1", 500, 932, "v1.0.0", "2026-09-17 14:45:01.200", '{"path":"/api/orders","method":"POST"}'),
    ("00000000-0000-4000-8000-000000000003", 101, 1003, "login", "auth", "eu-central-1", 200, 121, "v1.0.0", "2026-09-17 14:45:02.300", '{"provider":"password"}'),
    ("00000000-0000-4000-8000-000000000004", 102, 2001, "payment_processed", "billing", "eu-west-1", 200, 245, "v1.0.1", "2026-09-17 14:45:03.400", '{"currency":"USD","amount":49.99}'),
    ("00000000-0000-4000-8000-000000000005", 102, 2002, "payment_failed", "billing", "eu-west-1", 503, 1502, "v1.0.1", "2026-09-17 14:45:04.500", '{"currency":"USD","reason":"upstream_timeout"}'),
    ("00000000-0000-4000-8000-000000000006", 102, 2003, "job_completed", "worker", "eu-west-1", 200, 320, "v1.0.1", "2026-09-17 14:45:05.600", '{"job":"invoice_generation"}'),
    ("00000000-0000-4000-8000-000000000007", 103, 3001, "api_request", "api", "us-east-1", 429, 43, "v1.1.0", "2026-09-17 14:45:06.700", '{"path":"/api/search","method":"GET"}'),
    ("00000000-0000-4000-8000-000000000008", 103, 3002, "login_failed", "auth", "us-east-1", 401, 72, "v1.1.0", "2026-09-17 14:45:07.800", '{"provider":"password","reason":"invalid_credentials"}'),
]


def smoke_events(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame(
        SMOKE_EVENTS, "event_id string, tenant_id bigint, user_id bigint, event_type string, service_name string, "
                      "region string, status_code int, duration_ms bigint, deployment_version string, "
                      "event_timestamp string, payload string")
    return rows.withColumn("event_timestamp", F.col("event_timestamp").cast("timestamp")).select(*EVENT_COLUMNS)


def smoke_event_load(spark: SparkSession, table_path: str) -> DataFrame:
    """Load the smoke events into the month-partitioned event table at ``table_path`` unless their
    ids are already present, then report for each smoke id how many copies are visible."""
    ensure_checkpoint_dir(spark)
    smoke = smoke_events(spark)
    ids = [r[0] for r in SMOKE_EVENTS]
    existing = spark.read.parquet(table_path).where(F.col("event_id").isin(ids)).select("event_id")
    new = smoke.join(existing, "event_id", "left_anti").checkpoint(eager=True)
    (new.withColumn("event_month", (F.year("event_timestamp") * 100 + F.month("event_timestamp")).cast("int"))
        .write.mode("append").partitionBy("event_month").parquet(table_path))
    visible = (spark.read.parquet(table_path).where(F.col("event_id").isin(ids))
                    .groupBy("event_id").agg(F.count(F.lit(1)).alias("copies")))
    return (smoke.select("event_id").join(visible, "event_id", "left")
                 .select("event_id", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"))
                 .withColumn("visible_once", F.col("copies") == 1)
                 .join(new.select("event_id", F.lit(True).alias("loaded_now")), "event_id", "left")
                 .withColumn("loaded_now", F.coalesce("loaded_now", F.lit(False))))


# ---------------------------------------------------------------- mutations

def mutation_status(mutations: DataFrame) -> DataFrame:
    """Latest mutation per table from a mutation listing (database, table, command, is_done,
    parts_to_do, create_time, latest_fail_reason): command, done, parts left, last failure."""
    tie = ("mutation_id", True) if "mutation_id" in mutations.columns else ("command", False)
    latest = pick_per_key(mutations, ["database", "table"], [("create_time", True), tie],
                          ["create_time", "command", "is_done", "parts_to_do", "latest_fail_reason"])
    return latest.select("database", "table", "create_time", "command", "is_done", "parts_to_do",
                         "latest_fail_reason")


def queued_mutations(queue: DataFrame) -> DataFrame:
    """A mutation listing rebuilt from the replication queue, for clusters whose own mutation
    listing is not collected.

    Every queued ``MUTATE_PART`` task is a part some replica still has to rewrite, so per table:
    ``parts_to_do`` counts distinct (host, part) tasks (repeated queue rows count once),
    ``create_time`` is the newest task, ``latest_fail_reason`` the error of the newest failed task
    ('' when none failed) and ``is_done`` is 0, since only unfinished work stays queued. The
    mutation text itself is not in the queue; ``command`` names the task type.
    """
    tasks = queue.where(F.col("type") == "MUTATE_PART")
    failed = F.when(F.col("last_exception") != "", F.struct("create_time", "last_exception"))
    return tasks.groupBy("database", "table").agg(
        F.lit("MUTATE_PART").alias("command"),
        F.lit(0).alias("is_done"),
        F.countDistinct("host", "new_part_name").alias("parts_to_do"),
        F.max("create_time").alias("create_time"),
        F.coalesce(F.max(failed)["last_exception"], F.lit("")).alias("latest_fail_reason"))


# ---------------------------------------------------------------- loaders over a data folder

def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def run_cluster_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_nodes(_tables(spark, data_dir, HOST_TABLES))


def run_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["offset_samples", "consumer_status", "replica_status", "query_log",
                                  "storage_parts", "saas_events"])
    return alert_rules(t["offset_samples"], t["consumer_status"], t["replica_status"], t["query_log"],
                       t["storage_parts"], t["saas_events"])


def run_run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, ["saas_events", "storage_parts", "replica_status"])
    return run_checks(t["saas_events"], t["storage_parts"], t["replica_status"])


def run_diagnostics_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics_bundle(_tables(spark, data_dir, HOST_TABLES + ["offset_samples"]))


def run_write_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the support snapshot into a fresh folder below the shared folder and report, from
    the written files, how many rows each report holds."""
    path = new_work_path(spark, "support-bundle")
    write_bundle(run_diagnostics_bundle(spark, data_dir), path)
    written = spark.read.schema("row string, report string").json(path)
    return written.groupBy("report").agg(F.count(F.lit(1)).alias("rows"))


def run_mutation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutation_status(read_table(spark, data_dir, "mutations"))


# ---------------------------------------------------------------- the same results in SQL

CLUSTER_NODES_SQL = "SELECT host, list_sort(list(DISTINCT source)) AS sources FROM (" + " UNION ALL ".join(
    f"SELECT DISTINCT host, '{n}' AS source FROM {n}" for n in HOST_TABLES) + ") WHERE host IS NOT NULL GROUP BY host"

MUTATION_STATUS_SQL = """
SELECT database, "table", create_time, command, is_done, parts_to_do, latest_fail_reason
FROM mutations
QUALIFY row_number() OVER (PARTITION BY database, "table" ORDER BY create_time DESC, mutation_id DESC) = 1
"""
