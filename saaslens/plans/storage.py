"""Reports over storage parts and table definitions: per-table and per-partition sizes, the
largest parts, small-part and too-many-parts signals, replica row reconciliation, retention
savings, retention clauses and stream-table settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.functions import collapse_ws, newest_time, readable_size
from saaslens.operators import ranked_top_k
from saaslens.functions.sqltext import avg2_sql, fold_sql, size_sql
from saaslens.sources.tables import read_table

# Databases that belong to the engine itself, left out of user-facing storage reports.
SYSTEM_DATABASES = ["system", "information_schema", "INFORMATION_SCHEMA"]


def _active() -> Column:
    return F.col("active") == 1


def _user_tables() -> Column:
    return ~F.col("database").isin(SYSTEM_DATABASES)


def storage_summary(parts: DataFrame) -> DataFrame:
    """Per table and host: active parts, rows, bytes (also readable) and rows-per-part spread."""
    rows = parts.where(_active() & _user_tables())
    return (rows.groupBy("host", "database", "table")
                .agg(F.count(F.lit(1)).alias("active_parts"),
                     F.sum("rows").alias("total_rows"),
                     F.sum("bytes_on_disk").alias("bytes_on_disk"),
                     F.round(F.avg("rows"), 2).alias("avg_rows_per_part"),
                     F.min("rows").alias("smallest_part_rows"),
                     F.max("rows").alias("largest_part_rows"))
                .select("host", "database", "table", "active_parts", "total_rows", "bytes_on_disk",
                        readable_size("bytes_on_disk").alias("bytes_text"), "avg_rows_per_part",
                        "smallest_part_rows", "largest_part_rows"))


def partition_distribution(parts: DataFrame) -> DataFrame:
    """Per table partition and host: active parts, rows, bytes and the oldest/newest change."""
    rows = parts.where(_active() & _user_tables())
    return rows.groupBy("host", "database", "table", "partition_id").agg(
        F.count(F.lit(1)).alias("parts"),
        F.sum("rows").alias("rows"),
        F.sum("bytes_on_disk").alias("bytes_on_disk"),
        F.min("modification_time").alias("oldest_change"),
        F.max("modification_time").alias("newest_change"))


def largest_parts(parts: DataFrame, k: int = 20) -> DataFrame:
    """The k largest active parts by bytes on disk."""
    rows = parts.where(_active() & _user_tables())
    order = [F.col("bytes_on_disk").desc(), F.col("host").asc(), F.col("database").asc(),
             F.col("table").asc(), F.col("name").asc()]
    return ranked_top_k(rows, order, k).select(
        "rank", "host", "database", "table", "partition_id", "name", "rows", "bytes_on_disk", "level",
        "modification_time")


def small_file_report(parts: DataFrame, tiny_rows: int = 1000) -> DataFrame:
    """Per table and host: active parts, rows, bytes, rows-per-part spread and parts below ``tiny_rows``."""
    rows = parts.where(_active())
    return rows.groupBy("host", "database", "table").agg(
        F.count(F.lit(1)).alias("active_parts"),
        F.sum("rows").alias("active_rows"),
        F.sum("bytes_on_disk").alias("active_bytes"),
        F.min("rows").alias("min_rows_per_part"),
        F.max("rows").alias("max_rows_per_part"),
        F.round(F.avg("rows"), 2).alias("avg_rows_per_part"),
        F.count_if(F.col("rows") < tiny_rows).alias("tiny_parts"))


def too_many_parts_alert(parts: DataFrame, max_parts: int = 100) -> DataFrame:
    """Partitions on a host holding more than ``max_parts`` active parts (too many small inserts)."""
    rows = parts.where(_active())
    return (rows.groupBy("host", "database", "table", "partition_id")
                .agg(F.count(F.lit(1)).alias("active_parts"),
                     F.sum("rows").alias("rows"),
                     F.round(F.avg("rows"), 2).alias("avg_rows_per_part"))
                .where(F.col("active_parts") > max_parts))


def reconcile_replica_rows(parts: DataFrame, expected_replicas: int = 2) -> DataFrame:
    """Per table: hosts holding it, active parts, min/max active rows over hosts, and whether copies agree."""
    per_host = parts.groupBy("database", "table", "host").agg(
        F.coalesce(F.sum(F.when(_active(), F.col("rows"))), F.lit(0)).alias("__rows"),
        F.count_if(_active()).alias("__parts"))
    return (per_host.groupBy("database", "table")
                    .agg(F.count(F.lit(1)).alias("hosts"),
                         F.sum("__parts").alias("active_parts"),
                         F.min("__rows").alias("min_rows"),
                         F.max("__rows").alias("max_rows"))
                    .withColumn("in_sync", (F.col("hosts") == expected_replicas)
                                & (F.col("min_rows") == F.col("max_rows"))))


def retention_storage_delta(parts: DataFrame, cutoff_month: int) -> DataFrame:
    """Bytes and rows that dropping month partitions older than ``cutoff_month`` would free."""
    rows = parts.where(_active())
    month = F.when(F.col("partition").rlike("^[0-9]{6}$"), F.col("partition").cast("int"))
    expires = F.coalesce(month < F.lit(int(cutoff_month)), F.lit(False))
    keep_bytes = F.sum(F.when(~expires, F.col("bytes_on_disk")).otherwise(0))
    keep_rows = F.sum(F.when(~expires, F.col("rows")).otherwise(0))
    return (rows.groupBy("host", "database", "table")
                .agg(F.sum("bytes_on_disk").alias("bytes_before"), keep_bytes.alias("bytes_after"),
                     F.sum("rows").alias("rows_before"), keep_rows.alias("rows_after"))
                .select("host", "database", "table", "bytes_before", "bytes_after",
                        (F.col("bytes_before") - F.col("bytes_after")).alias("bytes_freed"),
                        "rows_before", "rows_after"))


RETENTION_DAYS = r"(?is)\bttl\b.*?(?:\binterval\s+([0-9]+)\s+day\b|\btointervalday\s*\(\s*([0-9]+)\s*\))"


def retention_policy_audit(catalog: DataFrame, parts: DataFrame, as_of=None, intended_days: int = 7) -> DataFrame:
    """Per merge-tree table, deployed against intended retention, and the storage that each keeps.

    ``unwanted_bytes`` are kept against the intention, ``overdue_bytes`` against the table's own policy: the
    first without the second means a wrong policy, both mean overdue cleanup. A month is past d days once it
    ended that long before ``as_of`` (by default the newest change of any part).
    """
    clock = newest_time(parts, "modification_time") if as_of is None else F.to_timestamp(F.lit(as_of))
    days = F.coalesce(*(F.nullif(F.regexp_extract("engine_full", RETENTION_DAYS, group), F.lit("")) for group in (1, 2)))
    tables = (catalog.where(F.col("engine").contains("MergeTree") & _user_tables())
              .select("host", "database", "name", days.try_cast("bigint").alias("configured_days")).dropDuplicates(["host", "database", "name"]))

    month = F.when(F.col("partition").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"), F.col("partition"))
    ended = F.add_months(F.make_date(F.substring(month, 1, 4).cast("int"), F.substring(month, 5, 2).cast("int"), F.lit(1)), 1)
    age = F.floor((F.unix_micros(clock) - F.unix_micros(ended.cast("timestamp"))) / F.lit(86_400_000_000).cast("decimal(12,0)"))
    kept = (parts.where(_active()).groupBy("host", "database", F.col("table").alias("name"), age.cast("bigint").alias("age"))
            .agg(F.sum("bytes_on_disk").alias("bytes")))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("bytes"))), F.lit(0))

    return (tables.join(kept, ["host", "database", "name"], "left").groupBy("host", "database", "name", "configured_days")
            .agg(total(F.lit(True)).alias("active_bytes"), total(F.col("age") >= intended_days).alias("unwanted_bytes"),
                 total(F.col("age") >= F.col("configured_days")).alias("overdue_bytes"))
            .select("host", "database", "name", "configured_days",
                    F.coalesce(F.col("configured_days") > intended_days, F.lit(True)).alias("policy_wrong"),
                    "active_bytes", "unwanted_bytes", "overdue_bytes"))


def ttl_definitions(catalog: DataFrame) -> DataFrame:
    """For every merge-tree table: whether its definition holds a TTL clause, and its folded start."""
    rows = catalog.where(F.col("engine").contains("MergeTree") & _user_tables())
    has_ttl = F.when(F.locate("ttl", F.lower(F.col("create_table_query"))) > 0, F.lit("YES")).otherwise(F.lit("NO"))
    return (rows.dropDuplicates(["host", "database", "name"])
                .select("host", "database", "name", "engine", has_ttl.alias("has_ttl"),
                        collapse_ws("create_table_query", 220).alias("table_definition")))


SKIP_SETTING = r"kafka_skip_broken_messages = ([0-9]+)"


def stream_tables(catalog: DataFrame) -> DataFrame:
    """Stream-consumer tables per host with their settings; ``skips_broken`` when N broken messages may be skipped."""
    rows = catalog.where(F.col("engine") == "Kafka").dropDuplicates(["host", "database", "name"])
    n = F.regexp_extract(F.col("engine_full"), SKIP_SETTING, 1)
    skips = F.coalesce(F.when(n != "", n).try_cast("decimal(38,0)") > 0, F.lit(False))
    return rows.select("host", "database", "name", "engine_full", skips.alias("skips_broken"))


def disk_usage(disks: DataFrame) -> DataFrame:
    """Total, free and used percentage of each disk per host, from a disk listing
    (host, name, path, total_space, free_space)."""
    used = F.col("total_space") - F.col("free_space")
    pct = F.when(F.col("total_space") > 0, F.round(used * 100.0 / F.col("total_space"), 2))
    return disks.select("host", "name", "path", "total_space", "free_space",
                        readable_size("total_space").alias("total_text"),
                        readable_size("free_space").alias("free_text"),
                        pct.alias("used_percent"))


# ---------------------------------------------------------------- loaders over a data folder

def _parts(spark, data_dir):
    return read_table(spark, data_dir, "storage_parts")


def run_retention_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_policy_audit(read_table(spark, data_dir, "table_catalog"), read_table(spark, data_dir, "storage_parts"))


def run_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return disk_usage(read_table(spark, data_dir, "disks"))


def run_storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_summary(_parts(spark, data_dir))


def run_partition_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_distribution(_parts(spark, data_dir))


def run_largest_parts(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return largest_parts(_parts(spark, data_dir), **params)


def run_small_file_report(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return small_file_report(_parts(spark, data_dir), **params)


def run_too_many_parts_alert(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return too_many_parts_alert(_parts(spark, data_dir), **params)


def run_reconcile_replica_rows(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return reconcile_replica_rows(_parts(spark, data_dir), **params)


def run_retention_storage_delta(spark: SparkSession, data_dir: str, cutoff_month: int = 202602) -> DataFrame:
    return retention_storage_delta(_parts(spark, data_dir), cutoff_month)


def run_ttl_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ttl_definitions(read_table(spark, data_dir, "table_catalog"))


def run_stream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_tables(read_table(spark, data_dir, "table_catalog"))


# ---------------------------------------------------------------- the same results in SQL

_USER = "active = 1 AND database NOT IN ('system', 'information_schema', 'INFORMATION_SCHEMA')"




STORAGE_SUMMARY_SQL = f"""
SELECT host, database, "table", count(*)::BIGINT AS active_parts, sum(rows)::BIGINT AS total_rows,
       sum(bytes_on_disk)::BIGINT AS bytes_on_disk, {size_sql('sum(bytes_on_disk)')} AS bytes_text,
       {avg2_sql('rows')} AS avg_rows_per_part, min(rows) AS smallest_part_rows, max(rows) AS largest_part_rows
FROM storage_parts WHERE {_USER}
GROUP BY ALL
"""

PARTITION_DISTRIBUTION_SQL = f"""
SELECT host, database, "table", partition_id, count(*)::BIGINT AS parts, sum(rows)::BIGINT AS rows,
       sum(bytes_on_disk)::BIGINT AS bytes_on_disk, min(modification_time) AS oldest_change,
       max(modification_time) AS newest_change
FROM storage_parts WHERE {_USER}
GROUP BY ALL
"""

DISK_USAGE_SQL = """
SELECT host, name, path, total_space, free_space,
       CASE WHEN total_space > 0 THEN round((total_space - free_space) * 100.0 / total_space, 2) END AS used_percent
FROM disks
"""

LARGEST_PARTS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY bytes_on_disk DESC, host, database, "table", name)::INTEGER AS rank,
         host, database, "table", partition_id, name, rows, bytes_on_disk, level, modification_time
  FROM storage_parts WHERE {_USER})
WHERE rank <= 20
"""

SMALL_FILE_REPORT_SQL = f"""
SELECT host, database, "table", count(*)::BIGINT AS active_parts, sum(rows)::BIGINT AS active_rows,
       sum(bytes_on_disk)::BIGINT AS active_bytes, min(rows) AS min_rows_per_part, max(rows) AS max_rows_per_part,
       {avg2_sql('rows')} AS avg_rows_per_part, count(*) FILTER (WHERE rows < 1000)::BIGINT AS tiny_parts
FROM storage_parts WHERE active = 1
GROUP BY ALL
"""

TOO_MANY_PARTS_ALERT_SQL = f"""
SELECT host, database, "table", partition_id, count(*)::BIGINT AS active_parts, sum(rows)::BIGINT AS rows,
       {avg2_sql('rows')} AS avg_rows_per_part
FROM storage_parts WHERE active = 1
GROUP BY ALL HAVING count(*) > 100
"""

RECONCILE_REPLICA_ROWS_SQL = """
WITH per_host AS (
  SELECT database, "table", host, coalesce(sum(rows) FILTER (WHERE active = 1), 0) AS r,
         count(*) FILTER (WHERE active = 1) AS p
  FROM storage_parts GROUP BY ALL)
SELECT database, "table", count(*)::BIGINT AS hosts, sum(p)::BIGINT AS active_parts,
       min(r)::BIGINT AS min_rows, max(r)::BIGINT AS max_rows, (count(*) = 2 AND min(r) = max(r)) AS in_sync
FROM per_host GROUP BY ALL
"""

RETENTION_STORAGE_DELTA_SQL = """
WITH p AS (SELECT *, coalesce(regexp_full_match("partition", '[0-9]{6}') AND "partition"::INTEGER < 202602, false) AS expires
           FROM storage_parts WHERE active = 1)
SELECT host, database, "table", sum(bytes_on_disk)::BIGINT AS bytes_before,
       sum(CASE WHEN expires THEN 0 ELSE bytes_on_disk END)::BIGINT AS bytes_after,
       (sum(bytes_on_disk) - sum(CASE WHEN expires THEN 0 ELSE bytes_on_disk END))::BIGINT AS bytes_freed,
       sum(rows)::BIGINT AS rows_before, sum(CASE WHEN expires THEN 0 ELSE rows END)::BIGINT AS rows_after
FROM p GROUP BY ALL
"""

TTL_DEFINITIONS_SQL = """
SELECT DISTINCT ON (host, database, name) host, database, name, engine,
       CASE WHEN strpos(lower(create_table_query), 'ttl') > 0 THEN 'YES' ELSE 'NO' END AS has_ttl,
       left(regexp_replace(create_table_query, '[ \\t\\n]+', ' ', 'g'), 220) AS table_definition
FROM table_catalog
WHERE strpos(engine, 'MergeTree') > 0 AND database NOT IN ('system', 'information_schema', 'INFORMATION_SCHEMA')
"""

STREAM_TABLES_SQL = """
SELECT DISTINCT ON (host, database, name) host, database, name, engine_full,
       coalesce(TRY_CAST(nullif(regexp_extract(engine_full, 'kafka_skip_broken_messages = ([0-9]+)', 1), '') AS HUGEINT) > 0,
                false) AS skips_broken
FROM table_catalog WHERE engine = 'Kafka'
"""
