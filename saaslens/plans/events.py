"""Reports over the typed event table: KPI blocks, dashboard tiles and series, dataset profiles,
delivery checks, probe markers and retention assessment.

Each report is a function of DataFrames and parameters; ``run_<name>(spark, data_dir, ...)``
loads the tables from a data folder first. The ``*_SQL`` constants state the same results in
plain SQL over tables named like the inputs, and serve as executable specifications in tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.functions import event_month, lower_quantile, newest_time
from saaslens.functions.sqltext import avg2_sql, fold_sql, size_sql
from saaslens.sources.tables import EVENT_COLUMNS, read_table

# Default KPI filter: the tenant, service, event type and month of the layout study.
KPI_TENANT = 101
KPI_SERVICE = "api"
KPI_EVENT_TYPE = "api_request"
KPI_START = "2026-03-01 00:00:00"
KPI_END = "2026-04-01 00:00:00"

# Default dashboard range (both ends inclusive) and bucket width in seconds.
DASHBOARD_FROM = "2026-03-01 00:00:00"
DASHBOARD_TO = "2026-04-01 00:00:00"
BUCKET_SECONDS = 60


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _is_error() -> Column:
    return F.col("status_code") >= 400


def _kpi_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_is_error()).alias("errors"),
        F.round(F.avg("duration_ms"), 2).alias("avg_duration_ms"),
        lower_quantile("duration_ms", 0.95).alias("p95_duration_ms"),
    ]


def month_bounds(start, end) -> Column:
    """``event_month`` between the months of ``start`` and ``end``.

    Spark prunes partitions only on the partition column itself, so a time range on a
    month-partitioned table is also stated on ``event_month``; the scan then lists and opens only
    the month folders that can hold matching rows.
    """
    return (F.col("event_month") >= event_month(_ts(start))) & (F.col("event_month") <= event_month(_ts(end)))


def time_range(events: DataFrame, start, end, end_inclusive: bool) -> Column:
    ts = F.col("event_timestamp")
    cond = (ts >= _ts(start)) & ((ts <= _ts(end)) if end_inclusive else (ts < _ts(end)))
    if "event_month" in events.columns:
        cond = cond & month_bounds(start, end)
    return cond


def kpi_filter(events: DataFrame, tenant=KPI_TENANT, service=KPI_SERVICE, event_type=KPI_EVENT_TYPE,
               start=KPI_START, end=KPI_END) -> DataFrame:
    """Rows of one tenant, service and event type in the half-open range [start, end)."""
    return events.where((F.col("tenant_id") == F.lit(tenant)) & (F.col("service_name") == F.lit(service))
                        & (F.col("event_type") == F.lit(event_type)) & time_range(events, start, end, False))


def tenant_kpi_block(events: DataFrame, tenant=KPI_TENANT, service=KPI_SERVICE, event_type=KPI_EVENT_TYPE,
                     start=KPI_START, end=KPI_END) -> DataFrame:
    """Requests, errors (status >= 400), mean duration (2 places) and exact p95 duration.

    All five predicates reach the Parquet scan as pushed filters; on a table sorted by
    (tenant, service, type, time) row-group statistics skip almost everything.
    """
    return kpi_filter(events, tenant, service, event_type, start, end).agg(*_kpi_aggregates())


def tenant_kpi_monthly(events: DataFrame) -> DataFrame:
    """The KPI block for every (tenant, service, event type, month) in one aggregation pass."""
    return (events.withColumn("event_month", event_month("event_timestamp"))
                  .groupBy("tenant_id", "service_name", "event_type", "event_month")
                  .agg(*_kpi_aggregates()))


def dashboard_overview(events: DataFrame, start=DASHBOARD_FROM, end=DASHBOARD_TO) -> DataFrame:
    """Stat tiles for an inclusive range: events, error events, active tenants, exact p95 duration."""
    rows = events.where(time_range(events, start, end, True))
    return rows.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_is_error()).alias("error_events"),
        F.countDistinct("tenant_id").alias("active_tenants"),
        lower_quantile("duration_ms", 0.95).alias("p95_duration_ms"))


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """Floor an instant to a multiple of ``width_seconds`` counted from the Unix epoch (exact, in micros)."""
    us = F.unix_micros(ts)
    width_us = F.lit(int(width_seconds) * 1_000_000).cast("bigint")
    return F.timestamp_micros(us - F.pmod(us, width_us))


def event_volume_buckets(events: DataFrame, start=DASHBOARD_FROM, end=DASHBOARD_TO,
                         width_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Events and errors per fixed-width bucket in an inclusive range; empty buckets are absent."""
    ts = F.col("event_timestamp")
    rows = events.where(time_range(events, start, end, True))
    return (rows.groupBy(bucket_start(ts, width_seconds).alias("bucket_start"))
                .agg(F.count(F.lit(1)).alias("events"), F.count_if(_is_error()).alias("errors")))


def approx_distinct_profile(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact row count and HyperLogLog estimates of distinct event ids, users and tenants.

    Each estimate merges one mergeable HLL sketch per task (2^``lg_k`` buckets, a few KB held as one
    binary buffer); ``lg_k`` 14 gives about 0.8 % standard error, far inside a 5 % bound.
    """
    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("bigint")

    return events.agg(
        F.count(F.lit(1)).alias("rows"),
        estimate("event_id").alias("approx_event_ids"),
        estimate("user_id").alias("approx_users"),
        estimate("tenant_id").alias("approx_tenants"))


def approx_latency_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 duration per (service, event type) from mergeable quantile sketches.

    With ``accuracy`` 10000 the rank error is at most 1/10000 of the group's rows.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (events.groupBy("service_name", "event_type")
                  .agg(F.count(F.lit(1)).alias("events"), q.alias("__q"))
                  .select("service_name", "event_type", "events",
                          F.col("__q")[0].cast("bigint").alias("p50_ms"),
                          F.col("__q")[1].cast("bigint").alias("p95_ms"),
                          F.col("__q")[2].cast("bigint").alias("p99_ms")))


def event_id_group_count(events: DataFrame) -> DataFrame:
    """Group by event id (null is one group): number of groups, largest group, groups of 2+ rows.

    A two-phase hash aggregate: partial counts per task, shuffle by id, final counts; it falls
    back to sort-based aggregation and spills instead of failing when memory runs short, and a
    hot id collapses map-side.
    """
    per_id = events.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.count(F.lit(1)).alias("groups"),
        F.max("n").alias("max_group_rows"),
        F.count_if(F.col("n") >= 2).alias("groups_over_one"))


def event_dedup_check(events: DataFrame) -> DataFrame:
    """Rows against unique ids: duplicate whole rows, ids reused by differing rows, extra rows.

    First distinct whole rows with their multiplicity, then one row per id with the number of
    distinct rows it names. Both steps aggregate partially before their shuffle, so neither a
    redelivered row nor a hot id lands whole in one task.
    """
    distinct_rows = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_id = distinct_rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("c").alias("n"))
    rows = F.coalesce(F.sum("n"), F.lit(0))
    unique_ids = F.count("event_id")
    return per_id.agg(
        rows.cast("bigint").alias("rows"),
        unique_ids.alias("unique_ids"),
        (rows - F.coalesce(F.sum("variants"), F.lit(0))).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("event_id").isNotNull() & (F.col("variants") >= 2)).alias("reused_ids"),
        (rows - unique_ids).cast("bigint").alias("extra_rows"))


def marker_visibility(events: DataFrame, marker_version: str = "probe") -> DataFrame:
    """Probe markers (deployment_version = 'probe') per payload: copies, ids, first seen, exactly once."""
    markers = events.where(F.col("deployment_version") == F.lit(marker_version))
    return (markers.groupBy("payload")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.countDistinct("event_id").alias("event_ids"),
                        F.min("event_timestamp").alias("first_seen"))
                   .withColumn("exactly_once", F.col("copies") == 1))


def latest_event_time(events: DataFrame) -> Column:
    """The newest event time (the default clock for retention reports)."""
    return newest_time(events, "event_timestamp")


def retention_assess(events: DataFrame, as_of=None, intended_days: int = 7, configured_days: int = 365) -> DataFrame:
    """Rows inside/outside the intended window and rows kept only because the configured window is longer."""
    clock = latest_event_time(events) if as_of is None else _ts(as_of)
    ts = F.col("event_timestamp")
    intended_cut = clock - F.make_dt_interval(days=F.lit(intended_days))
    configured_cut = clock - F.make_dt_interval(days=F.lit(configured_days))
    older_intended = F.count_if(ts < intended_cut)
    older_configured = F.count_if(ts < configured_cut)
    return events.agg(
        F.count(F.lit(1)).alias("total"),
        older_intended.alias("older_than_intended"),
        F.count_if(ts >= intended_cut).alias("inside_intended"),
        older_configured.alias("older_than_configured"),
        (older_intended - older_configured).alias("retained_by_mismatch"))


def retention_by_partition(events: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Per month partition: rows and time span before and after applying the retention window."""
    clock = latest_event_time(events) if as_of is None else _ts(as_of)
    ts = F.col("event_timestamp")
    kept = ts >= clock - F.make_dt_interval(days=F.lit(days))
    kept_ts = F.when(kept, ts)
    return (events.withColumn("event_month", event_month(ts))
                  .groupBy("event_month")
                  .agg(F.count(F.lit(1)).alias("rows_before"),
                       F.count_if(kept).alias("rows_after"),
                       F.min(ts).alias("min_ts_before"), F.max(ts).alias("max_ts_before"),
                       F.min(kept_ts).alias("min_ts_after"), F.max(kept_ts).alias("max_ts_after")))


# ---------------------------------------------------------------- loaders over a data folder

def run_tenant_kpi_block(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return tenant_kpi_block(read_table(spark, data_dir, "saas_events"), **params)


def run_tenant_kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenant_kpi_monthly(read_table(spark, data_dir, "saas_events"))


def run_dashboard_overview(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return dashboard_overview(read_table(spark, data_dir, "saas_events"), **params)


def run_event_volume_buckets(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return event_volume_buckets(read_table(spark, data_dir, "saas_events"), **params)


def run_approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_profile(read_table(spark, data_dir, "saas_events"))


def run_approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_latency_quantiles(read_table(spark, data_dir, "saas_events"))


def run_event_id_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_id_group_count(read_table(spark, data_dir, "saas_events"))


def run_event_dedup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_dedup_check(read_table(spark, data_dir, "saas_events"))


def run_marker_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return marker_visibility(read_table(spark, data_dir, "saas_events"))


def run_retention_assess(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return retention_assess(read_table(spark, data_dir, "saas_events"), **params)


def run_retention_by_partition(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return retention_by_partition(read_table(spark, data_dir, "saas_events"), **params)


# ---------------------------------------------------------------- the same results in SQL

_MONTH_SQL = ("(year(event_timestamp AT TIME ZONE 'UTC') * 100"
              " + month(event_timestamp AT TIME ZONE 'UTC'))::INTEGER")

TENANT_KPI_BLOCK_SQL = f"""
SELECT count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors,
       {avg2_sql('duration_ms')} AS avg_duration_ms,
       quantile_disc(duration_ms, 0.95)::BIGINT AS p95_duration_ms
FROM saas_events
WHERE tenant_id = 101 AND service_name = 'api' AND event_type = 'api_request'
  AND event_timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

TENANT_KPI_MONTHLY_SQL = f"""
SELECT tenant_id, service_name, event_type, {_MONTH_SQL} AS event_month,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors,
       {avg2_sql('duration_ms')} AS avg_duration_ms,
       quantile_disc(duration_ms, 0.95)::BIGINT AS p95_duration_ms
FROM saas_events
GROUP BY ALL
"""

DASHBOARD_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_events,
       count(DISTINCT tenant_id)::BIGINT AS active_tenants,
       quantile_disc(duration_ms, 0.95)::BIGINT AS p95_duration_ms
FROM saas_events
WHERE event_timestamp BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

EVENT_VOLUME_BUCKETS_SQL = """
SELECT time_bucket(INTERVAL '60 seconds', event_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors
FROM saas_events
WHERE event_timestamp BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1
"""

EVENT_ID_GROUP_COUNT_SQL = """
SELECT count(*)::BIGINT AS groups, max(n)::BIGINT AS max_group_rows,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS groups_over_one
FROM (SELECT event_id, count(*) AS n FROM saas_events GROUP BY event_id)
"""

EVENT_DEDUP_CHECK_SQL = """
WITH distinct_rows AS (
  SELECT event_id, tenant_id, user_id, event_type, service_name, region, status_code, duration_ms,
         deployment_version, event_timestamp, payload, count(*) AS c
  FROM saas_events GROUP BY ALL),
per_id AS (SELECT event_id, count(*) AS variants, sum(c) AS n FROM distinct_rows GROUP BY event_id)
SELECT coalesce(sum(n), 0)::BIGINT AS rows,
       count(event_id)::BIGINT AS unique_ids,
       (coalesce(sum(n), 0) - coalesce(sum(variants), 0))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE event_id IS NOT NULL AND variants >= 2)::BIGINT AS reused_ids,
       (coalesce(sum(n), 0) - count(event_id))::BIGINT AS extra_rows
FROM per_id
"""

MARKER_VISIBILITY_SQL = """
SELECT payload, count(*)::BIGINT AS copies, count(DISTINCT event_id)::BIGINT AS event_ids,
       min(event_timestamp) AS first_seen, count(*) = 1 AS exactly_once
FROM saas_events WHERE deployment_version = 'probe'
GROUP BY payload
"""

RETENTION_ASSESS_SQL = """
WITH c AS (SELECT max(event_timestamp) AS as_of FROM saas_events)
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE event_timestamp < as_of - INTERVAL 7 DAY)::BIGINT AS older_than_intended,
       count(*) FILTER (WHERE event_timestamp >= as_of - INTERVAL 7 DAY)::BIGINT AS inside_intended,
       count(*) FILTER (WHERE event_timestamp < as_of - INTERVAL 365 DAY)::BIGINT AS older_than_configured,
       (count(*) FILTER (WHERE event_timestamp < as_of - INTERVAL 7 DAY)
        - count(*) FILTER (WHERE event_timestamp < as_of - INTERVAL 365 DAY))::BIGINT AS retained_by_mismatch
FROM saas_events, c
"""

RETENTION_BY_PARTITION_SQL = f"""
WITH c AS (SELECT max(event_timestamp) AS as_of FROM saas_events)
SELECT {_MONTH_SQL} AS event_month,
       count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE event_timestamp >= as_of - INTERVAL 7 DAY)::BIGINT AS rows_after,
       min(event_timestamp) AS min_ts_before, max(event_timestamp) AS max_ts_before,
       min(event_timestamp) FILTER (WHERE event_timestamp >= as_of - INTERVAL 7 DAY) AS min_ts_after,
       max(event_timestamp) FILTER (WHERE event_timestamp >= as_of - INTERVAL 7 DAY) AS max_ts_after
FROM saas_events, c
GROUP BY 1
"""
