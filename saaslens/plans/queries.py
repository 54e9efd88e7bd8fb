"""Reports over the query log: slow, failed, running and repeated queries, per-host summaries,
per-query costs, failure triage and recurring memory-limit failures.

The clock of the "last two hours" reports is a parameter ``as_of``; by default it is the newest
``event_time`` in the log, computed once before the report is planned so the window's bounds
are constants that reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.functions import collapse_ws, lower_quantile, newest_time, readable_size
from saaslens.operators import distinct_rows, pick_per_key
from saaslens.functions.sqltext import avg2_sql, fold_sql, size_sql
from saaslens.sources.tables import read_table

FINISH = "QueryFinish"
START = "QueryStart"
EXCEPTION_TYPES = ["ExceptionBeforeStart", "ExceptionWhileProcessing"]
SELF_QUERY_MARKER = "system.query_log"
MEMORY_LIMIT_CODE = 241
DASHBOARD_USER = "dashboard_reader"

# Failure domains by error code: input that cannot be parsed, memory limit exceeded, missing privilege.
ERROR_DOMAINS = {27: "ingestion", 241: "memory", 497: "access"}


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _clock(log: DataFrame, as_of, column: str = "event_time") -> Column:
    return newest_time(log, column) if as_of is None else _ts(as_of)


def _last_hours(log: DataFrame, as_of, hours: int = 2) -> Column:
    clock = _clock(log, as_of)
    t = F.col("event_time")
    return (t >= clock - F.make_dt_interval(hours=F.lit(hours))) & (t <= clock)


def _not_self() -> Column:
    return F.locate(SELF_QUERY_MARKER, F.lower(F.col("query"))) == 0


def _profile(key: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("profile_events"), F.lit(key)), F.lit(0)).cast("bigint")


def query_summary_by_host(log: DataFrame, as_of=None) -> DataFrame:
    """Per host, finished queries of two hours: count, mean, exact p95 and max duration, rows, bytes, memory."""
    rows = log.where((F.col("type") == FINISH) & _last_hours(log, as_of) & _not_self())
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("completed_queries"),
        F.round(F.avg("query_duration_ms"), 2).alias("avg_duration_ms"),
        lower_quantile("query_duration_ms", 0.95).alias("p95_duration_ms"),
        F.max("query_duration_ms").alias("max_duration_ms"),
        F.sum("read_rows").alias("rows_read"),
        F.sum("read_bytes").alias("bytes_read"),
        F.max("memory_usage").alias("max_query_memory"))


def running_queries(log: DataFrame, as_of=None) -> DataFrame:
    """Queries started at or before ``as_of`` with no end record between their start and ``as_of``.

    Ends are reduced to the newest end per (host, query_id) first; a start is still running when
    that newest end is missing or older than the start. This keeps the join one-to-one per key even
    when a client reuses one query id for thousands of runs.
    """
    clock = _clock(log, as_of, "event_time_microseconds")
    t = F.col("event_time_microseconds")
    starts = distinct_rows(log.where((F.col("type") == START) & (t <= clock) & _not_self()))
    ends = (log.where(F.col("type").isin(FINISH, "ExceptionWhileProcessing") & (t <= clock))
               .groupBy("host", "query_id").agg(F.max("event_time_microseconds").alias("__last_end")))
    running = (starts.join(ends, ["host", "query_id"], "left")
                     .where(F.col("__last_end").isNull() | (F.col("__last_end") < t)))
    elapsed = (F.unix_micros(clock) - F.unix_micros(t)) / F.lit(1_000_000.0)
    return running.select("host", "query_id", "user", t.alias("started"), elapsed.alias("elapsed_s"),
                          collapse_ws("query", 180).alias("query_short")).orderBy(F.desc("elapsed_s"), "host", "query_id")


def query_metrics_by_id(log: DataFrame) -> DataFrame:
    """Cost of each finished query id from its newest finish record, with selected parts and marks."""
    finished = log.where(F.col("type") == FINISH).select(
        "query_id", "host", "event_time", "event_time_microseconds", "query_duration_ms", "read_rows",
        "read_bytes", "memory_usage", _profile("SelectedParts").alias("selected_parts"),
        _profile("SelectedMarks").alias("selected_marks"))
    latest = pick_per_key(finished, ["query_id"],
                          [("event_time_microseconds", True), ("query_duration_ms", True), ("host", False)])
    return latest.select("query_id", "host", "event_time", "query_duration_ms", "read_rows", "read_bytes",
                         "memory_usage", "selected_parts", "selected_marks")


def latest_query_record(log: DataFrame) -> DataFrame:
    """The newest record per query id, whatever its type (an end record beats a start at the same instant)."""
    rows = log.select("query_id", "host", "event_time_microseconds", "type", "user", "query_duration_ms",
                      "exception_code", (F.col("type") == START).cast("int").alias("__is_start"))
    latest = pick_per_key(rows, ["query_id"], [("event_time_microseconds", True), ("__is_start", False),
                                              ("query_duration_ms", True), ("host", False), ("type", False)])
    return latest.select("query_id", "host", "event_time_microseconds", "type", "user", "query_duration_ms",
                         "exception_code")


def failures_by_error_code(log: DataFrame, start=None, end=None) -> DataFrame:
    """Failed queries per error code: count, users, first/last seen and the newest message."""
    cond = F.col("type").isin(EXCEPTION_TYPES)
    if start is not None:
        cond = cond & (F.col("event_time") >= _ts(start))
    if end is not None:
        cond = cond & (F.col("event_time") <= _ts(end))
    rows = log.where(cond)
    newest = F.min(F.struct((-F.unix_micros("event_time_microseconds")).alias("t"),
                            F.col("host"), F.col("query_id"), F.col("exception")))
    return rows.groupBy("exception_code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("user").alias("users"),
        F.min("event_time_microseconds").alias("first_seen"),
        F.max("event_time_microseconds").alias("last_seen"),
        newest["exception"].alias("latest_exception"))


def query_run_summary(log: DataFrame) -> DataFrame:
    """Per query id run repeatedly: runs, mean/median/min/max duration, median rows, marks and memory.

    Medians are lower medians (the smallest value with at least half the runs at or below it).
    """
    runs = distinct_rows(log.where(F.col("type") == FINISH)).withColumn(
        "__marks", _profile("SelectedMarks"))
    return runs.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.round(F.avg("query_duration_ms"), 2).alias("avg_duration_ms"),
        lower_quantile("query_duration_ms", 0.5).alias("median_duration_ms"),
        F.min("query_duration_ms").alias("min_duration_ms"),
        F.max("query_duration_ms").alias("max_duration_ms"),
        F.round(F.avg("read_rows"), 2).alias("avg_read_rows"),
        lower_quantile("read_rows", 0.5).alias("median_read_rows"),
        lower_quantile("__marks", 0.5).alias("median_selected_marks"),
        lower_quantile("memory_usage", 0.5).alias("median_memory"))


def error_domain(code: Column) -> Column:
    expr = F.lit("other")
    for value, domain in reversed(list(ERROR_DOMAINS.items())):
        expr = F.when(code == F.lit(value), F.lit(domain)).otherwise(expr)
    return expr


def triage_classify(log: DataFrame) -> DataFrame:
    """Every failed query labelled with its failure domain from the error code."""
    rows = log.where(F.col("type").isin(EXCEPTION_TYPES)).select(
        "host", "query_id", "event_time_microseconds", "type", "exception_code")
    return rows.dropDuplicates().withColumn("domain", error_domain(F.col("exception_code")))


def memory_error_recurrence(log: DataFrame, start=None, end=None, min_failures: int = 2) -> DataFrame:
    """(host, user) pairs with at least ``min_failures`` memory-limit failures in the range."""
    cond = (F.col("exception_code") == MEMORY_LIMIT_CODE) & F.col("type").isin(EXCEPTION_TYPES)
    if start is not None:
        cond = cond & (F.col("event_time") >= _ts(start))
    if end is not None:
        cond = cond & (F.col("event_time") <= _ts(end))
    rows = distinct_rows(log.where(cond))
    return (rows.groupBy("host", "user")
                .agg(F.count(F.lit(1)).alias("failures"),
                     F.min("event_time_microseconds").alias("first_seen"),
                     F.max("event_time_microseconds").alias("last_seen"),
                     F.max("memory_usage").alias("max_memory"))
                .where(F.col("failures") >= min_failures))


STAGE_ORDER = ["baseline", "failure", "recovery"]


def stage_comparison(log: DataFrame, runs: dict[str, str] | None = None) -> DataFrame:
    """Baseline, failure and recovery runs of each heavy query side by side, in that fixed order.

    A query is identified by its folded, lower-cased text. Its memory-limit failures form the
    failure stage; finished runs before the first failure are the baseline, finished runs after
    it the recovery. Only queries with a failure and a finished run are shown.
    ``runs`` names the query id of each stage instead; then exactly these runs are compared.
    """
    fingerprint = F.lower(collapse_ws("query"))
    ends = distinct_rows(log.where(F.col("type").isin(FINISH, *EXCEPTION_TYPES))).withColumn(
        "query_text", fingerprint)
    if runs:
        stage_of = F.coalesce(*[F.when(F.col("query_id") == query_id, F.lit(stage)) for stage, query_id in runs.items()])
        return _summarise_stages(ends.withColumn("stage", stage_of))
    bounds = (ends.where(F.col("exception_code") == MEMORY_LIMIT_CODE)
                  .groupBy("query_text")
                  .agg(F.min("event_time_microseconds").alias("__first_fail")))
    t = F.col("event_time_microseconds")
    staged = ends.join(bounds, "query_text").withColumn(
        "stage",
        F.when(F.col("exception_code") == MEMORY_LIMIT_CODE, F.lit("failure"))
         .when((F.col("type") == FINISH) & (t < F.col("__first_fail")), F.lit("baseline"))
         .when(F.col("type") == FINISH, F.lit("recovery")))
    summary = _summarise_stages(staged)
    finished = summary.where(F.col("stage") != "failure").select("query_text").distinct()
    return summary.join(finished, "query_text", "left_semi").orderBy("query_text", "stage_rank")


def _summarise_stages(staged: DataFrame) -> DataFrame:
    """One row per query text and stage, in stage order; rows without a stage are left out."""
    staged = staged.where(F.col("stage").isNotNull())
    rank = F.when(F.col("stage") == "baseline", 1).when(F.col("stage") == "failure", 2).otherwise(3)
    summary = staged.groupBy("query_text", "stage").agg(
        F.count(F.lit(1)).alias("runs"),
        lower_quantile("query_duration_ms", 0.5).alias("median_duration_ms"),
        F.max("memory_usage").alias("max_memory"),
        readable_size(F.max("memory_usage")).alias("max_memory_text"),
        lower_quantile("read_rows", 0.5).alias("median_read_rows"),
        F.min("event_time_microseconds").alias("first_run"),
        F.max("event_time_microseconds").alias("last_run"),
        F.max("exception_code").alias("exception_code"))
    return (summary.withColumn("stage_rank", rank.cast("int"))
                   .orderBy("query_text", "stage_rank")
                   .select("query_text", "stage_rank", "stage", "runs", "median_duration_ms", "max_memory",
                           "max_memory_text", "median_read_rows", "first_run", "last_run", "exception_code"))


# ---------------------------------------------------------------- loaders over a data folder

def _log(spark, data_dir):
    return read_table(spark, data_dir, "query_log")


def run_query_summary_by_host(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return query_summary_by_host(_log(spark, data_dir), **params)


def run_running_queries(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return running_queries(_log(spark, data_dir), **params)


def run_query_metrics_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_metrics_by_id(_log(spark, data_dir))


def run_latest_query_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_query_record(_log(spark, data_dir))


def run_failures_by_error_code(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return failures_by_error_code(_log(spark, data_dir), **params)


def run_query_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_run_summary(_log(spark, data_dir))


def run_triage_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage_classify(_log(spark, data_dir))


def run_memory_error_recurrence(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return memory_error_recurrence(_log(spark, data_dir), **params)


def run_stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_comparison(_log(spark, data_dir))


# ---------------------------------------------------------------- the same results in SQL





_CLOCK = "(SELECT max(event_time) FROM query_log)"
_LAST_2H = f"event_time >= {_CLOCK} - INTERVAL 2 HOUR AND event_time <= {_CLOCK}"
_NOT_SELF = "strpos(lower(query), 'system.query_log') = 0"

EXPENSIVE_QUERIES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY query_duration_ms DESC, event_time_microseconds DESC, host, query_id)::INTEGER AS rank,
         host, event_time, "user", query_id, query_duration_ms, read_rows,
         {size_sql('read_bytes')} AS read_bytes_text, {size_sql('memory_usage')} AS memory_text,
         {fold_sql('query', 180)} AS query_short
  FROM query_log WHERE type = 'QueryFinish' AND {_LAST_2H} AND {_NOT_SELF})
WHERE rank <= 15
"""

DASHBOARD_EXPENSIVE_QUERIES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY query_duration_ms DESC, event_time_microseconds DESC, host, query_id)::INTEGER AS rank,
         host, query_id, query_duration_ms, read_rows,
         {size_sql('read_bytes')} AS read_bytes_text, {size_sql('memory_usage')} AS memory_text,
         {fold_sql('query', 160)} AS query_short
  FROM query_log WHERE type = 'QueryFinish' AND {_LAST_2H} AND "user" <> 'dashboard_reader')
WHERE rank <= 10
"""

QUERY_FAILURES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY event_time_microseconds DESC, host, query_id)::INTEGER AS rank,
         host, event_time, "user", type, exception_code, left(exception, 240) AS exception_short,
         {fold_sql('query', 160)} AS query_short
  FROM query_log
  WHERE type IN ('ExceptionBeforeStart', 'ExceptionWhileProcessing') AND {_LAST_2H} AND {_NOT_SELF})
WHERE rank <= 20
"""

QUERY_SUMMARY_BY_HOST_SQL = f"""
SELECT host, count(*)::BIGINT AS completed_queries, {avg2_sql('query_duration_ms')} AS avg_duration_ms,
       quantile_disc(query_duration_ms, 0.95)::BIGINT AS p95_duration_ms, max(query_duration_ms) AS max_duration_ms,
       sum(read_rows)::BIGINT AS rows_read, sum(read_bytes)::BIGINT AS bytes_read, max(memory_usage) AS max_query_memory
FROM query_log WHERE type = 'QueryFinish' AND {_LAST_2H} AND {_NOT_SELF}
GROUP BY host
"""

RUNNING_QUERIES_SQL = """
WITH c AS (SELECT max(event_time_microseconds) AS as_of FROM query_log),
starts AS (SELECT DISTINCT q.* FROM query_log q, c
           WHERE type = 'QueryStart' AND event_time_microseconds <= as_of
             AND strpos(lower(query), 'system.query_log') = 0)
SELECT s.host, s.query_id, s."user", s.event_time_microseconds AS started,
       (epoch_us(c.as_of) - epoch_us(s.event_time_microseconds)) / 1e6 AS elapsed_s,
       left(regexp_replace(s.query, '[ \\t\\n]+', ' ', 'g'), 180) AS query_short
FROM starts s, c
WHERE NOT EXISTS (SELECT 1 FROM query_log e
                  WHERE e.host = s.host AND e.query_id = s.query_id
                    AND e.type IN ('QueryFinish', 'ExceptionWhileProcessing')
                    AND e.event_time_microseconds >= s.event_time_microseconds
                    AND e.event_time_microseconds <= c.as_of)
"""

QUERY_METRICS_BY_ID_SQL = """
SELECT query_id, host, event_time, query_duration_ms, read_rows, read_bytes, memory_usage,
       coalesce(profile_events['SelectedParts'], 0)::BIGINT AS selected_parts,
       coalesce(profile_events['SelectedMarks'], 0)::BIGINT AS selected_marks
FROM query_log WHERE type = 'QueryFinish'
QUALIFY row_number() OVER (PARTITION BY query_id
                           ORDER BY event_time_microseconds DESC, query_duration_ms DESC, host) = 1
"""

LATEST_QUERY_RECORD_SQL = """
SELECT query_id, host, event_time_microseconds, type, "user", query_duration_ms, exception_code
FROM query_log
QUALIFY row_number() OVER (PARTITION BY query_id
                           ORDER BY event_time_microseconds DESC, (type = 'QueryStart')::INT,
                                    query_duration_ms DESC, host, type) = 1
"""

FAILURES_BY_ERROR_CODE_SQL = """
SELECT exception_code, count(*)::BIGINT AS failures, count(DISTINCT "user")::BIGINT AS users,
       min(event_time_microseconds) AS first_seen, max(event_time_microseconds) AS last_seen,
       arg_min(exception, (-epoch_us(event_time_microseconds), host, query_id, exception)) AS latest_exception
FROM query_log WHERE type IN ('ExceptionBeforeStart', 'ExceptionWhileProcessing')
GROUP BY exception_code
"""

RECENT_QUERIES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY event_time_microseconds DESC, host, query_id, query_duration_ms DESC)::INTEGER AS rank,
         host, event_time_microseconds, query_id, "user", query_duration_ms, read_rows, read_bytes, memory_usage,
         {fold_sql('query', 160)} AS query_short
  FROM query_log WHERE type = 'QueryFinish')
WHERE rank <= 20
"""

QUERY_RUN_SUMMARY_SQL = f"""
WITH runs AS (SELECT DISTINCT * FROM query_log WHERE type = 'QueryFinish')
SELECT query_id, count(*)::BIGINT AS runs, {avg2_sql('query_duration_ms')} AS avg_duration_ms,
       quantile_disc(query_duration_ms, 0.5)::BIGINT AS median_duration_ms,
       min(query_duration_ms) AS min_duration_ms, max(query_duration_ms) AS max_duration_ms,
       {avg2_sql('read_rows')} AS avg_read_rows,
       quantile_disc(read_rows, 0.5)::BIGINT AS median_read_rows,
       quantile_disc(coalesce(profile_events['SelectedMarks'], 0), 0.5)::BIGINT AS median_selected_marks,
       quantile_disc(memory_usage, 0.5)::BIGINT AS median_memory
FROM runs GROUP BY query_id
"""

TRIAGE_CLASSIFY_SQL = """
SELECT DISTINCT host, query_id, event_time_microseconds, type, exception_code,
       CASE exception_code WHEN 27 THEN 'ingestion' WHEN 241 THEN 'memory' WHEN 497 THEN 'access' ELSE 'other' END AS domain
FROM query_log WHERE type IN ('ExceptionBeforeStart', 'ExceptionWhileProcessing')
"""

MEMORY_ERROR_RECURRENCE_SQL = """
SELECT host, "user", count(*)::BIGINT AS failures, min(event_time_microseconds) AS first_seen,
       max(event_time_microseconds) AS last_seen, max(memory_usage) AS max_memory
FROM (SELECT DISTINCT * FROM query_log
      WHERE exception_code = 241 AND type IN ('ExceptionBeforeStart', 'ExceptionWhileProcessing'))
GROUP BY host, "user" HAVING count(*) >= 2
"""
