"""What an outage did to tenants, and what it left behind on replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.sources.tables import EVENT_COLUMNS, read_table

BLOCK_SECONDS = 3600
PART_LEVELS = r"^_([0-9]+)_([0-9]+)_[0-9]+(_[0-9]+)?\z"


def tenant_outages(events: DataFrame, min_errors: int = 3) -> DataFrame:
    """Periods in which a tenant got nothing but errors from a service, and when it recovered.

    A run of failing instants is told by the number of good instants before it; the next good instant, its
    recovery, has equally many before it. Instants are counted in blocks of an hour that carry on the count
    of earlier ones, so a busy tenant is spread over many tasks. Copies of a row count once.
    """
    block = ["series", "block"]
    failed = F.coalesce(F.col("status_code") >= 400, F.lit(False))
    details = [c for c in EVENT_COLUMNS if c not in ("tenant_id", "service_name", "event_timestamp")]
    # Only errors are counted, so all good events of an instant may become one row. One shuffle serves all that follows.
    rows = (events.where("event_timestamp IS NOT NULL")
            .select(F.struct("tenant_id", "service_name").alias("series"),
                    F.floor(F.unix_seconds("event_timestamp") / BLOCK_SECONDS).alias("block"), F.col("event_timestamp").alias("at"),
                    failed.alias("failed"), *(F.when(failed, F.col(c)).alias(c) for c in details))
            .repartition(*block).distinct())
    inside = Window.partitionBy(*block).orderBy("at")
    seen = (rows.withColumn("down", F.bool_and("failed").over(Window.partitionBy(*block, "at")))
            .withColumn("starts", ~F.col("at").eqNullSafe(F.lag("at").over(inside)))
            .withColumn("good", (F.col("starts") & ~F.col("down")).cast("long"))
            .withColumn("follows", F.coalesce(F.lag("down").over(inside), F.lit(True)))
            .withColumn("run", F.sum("good").over(inside) - (~F.col("down")).cast("long")))
    earlier = Window.partitionBy("series").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (seen.groupBy(*block).agg(F.sum("good").alias("good"))
               .select(*block, F.coalesce(F.sum("good").over(earlier), F.lit(0)).alias("carried")))
    down, up = F.when(F.col("down"), F.col("at")), F.when(~F.col("down"), F.col("at"))
    return (seen.where("down OR (starts AND follows)").join(carried, block)
            .groupBy("series", (F.col("run") + F.col("carried")).alias("run"))
            .agg(F.min(down).alias("outage_start"), F.max(down).alias("last_error_at"), F.min(up).alias("recovered_at"),
                 F.count_if("down").alias("errors"), F.countDistinct(F.when(F.col("down") & (F.col("user_id") != 0), F.col("user_id"))).alias("users"))
            .where(F.col("errors") >= max(min_errors, 1))
            .select("series.*", "outage_start", "last_error_at", "recovered_at", "errors", "users"))


def replica_missing_parts(parts: DataFrame) -> DataFrame:
    """The active parts of one replica that hold blocks another replica of the table lacks.

    A part's name tells its first and last block. For each host, the blocks below a number are summed up in
    order of the blocks, so what it holds of a part is a difference of two sums, however it merged its own parts.
    """
    table = ["database", "table"]
    place = [*table, "partition_id"]
    levels = F.expr("substr(name, length(partition_id) + 1)")
    held = (parts.where(F.col("active") == 1).where(F.startswith("name", "partition_id") & levels.rlike(PART_LEVELS))
            .select("host", *place, F.col("name").alias("part"), "rows", "bytes_on_disk",
                    F.regexp_extract(levels, PART_LEVELS, 1).try_cast("long").alias("first"),
                    (F.regexp_extract(levels, PART_LEVELS, 2).try_cast("long") + 1).alias("end"))
            .where("end > first").dropDuplicates())
    hosts = parts.select("host", *table).distinct()

    # Ranges that add to what the host's earlier parts hold, without overlap.
    before = Window.partitionBy("host", *place).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (held.select("host", *place, "first", "end").distinct()
              .withColumn("first", F.greatest("first", F.max("end").over(before))).where("end > first"))
    # Each range is asked once for every host, whoever lists it.
    asked = held.select(*place, "first", "end").distinct().join(hosts, table)
    steps = ranges.select("host", *place, F.col("first").alias("at"), (F.col("end") - F.col("first")).alias("size"), "end",
                          F.lit(None).cast("struct<first:long,end:long>").alias("asked"))
    for edge in ("first", "end"):
        steps = steps.unionByName(asked.select("host", *place, F.col(edge).alias("at"), F.lit(0).alias("size"), F.lit(None).cast("long").alias("end"),
                                               F.struct("first", "end").alias("asked")))
    so_far = Window.partitionBy("host", *place).orderBy("at")
    # Of the last range that starts up to here, what lies beyond does not count.
    below = F.sum("size").over(so_far) - F.greatest(F.coalesce(F.max("end").over(so_far), F.col("at")) - F.col("at"), F.lit(0))
    at_end = F.col("at") == F.col("asked.end")
    found = (steps.withColumn("below", below).where("asked IS NOT NULL").groupBy("host", *place, "asked")
             .agg((F.max(F.when(at_end, F.col("below"))) - F.max(F.when(~at_end, F.col("below")))).alias("present"))
             .select("host", *place, "asked.*", "present").where("present < end - first"))
    return (held.withColumnRenamed("host", "source_host").join(found, [*place, "first", "end"]).where("host != source_host")
            .select("host", "source_host", *place, "part", "rows", "bytes_on_disk", (F.col("end") - F.col("first")).alias("blocks"),
                    (F.col("end") - F.col("first") - F.col("present")).alias("missing_blocks")))


def run_tenant_outages(spark: SparkSession, data_dir: str, min_errors: int = 3) -> DataFrame:
    return tenant_outages(read_table(spark, data_dir, "saas_events"), min_errors)


def run_replica_missing_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica_missing_parts(read_table(spark, data_dir, "storage_parts"))


# ---------------------------------------------------------------- the same results in SQL

TENANT_OUTAGES_SQL = """
WITH e AS (SELECT DISTINCT * FROM saas_events),
instants AS (
  SELECT tenant_id, service_name, event_timestamp AS instant, bool_and(coalesce(status_code >= 400, false)) AS down, count(*) AS n
  FROM e GROUP BY ALL),
runs AS (
  SELECT *, lead(instant) OVER w AS next_at, count(*) FILTER (WHERE NOT down) OVER w AS run
  FROM instants WINDOW w AS (PARTITION BY tenant_id, service_name ORDER BY instant)),
outages AS (
  SELECT tenant_id, service_name, min(instant) AS outage_start, max(instant) AS last_error_at, sum(n)::BIGINT AS errors
  FROM runs WHERE down GROUP BY tenant_id, service_name, run HAVING sum(n) >= 3)
SELECT o.tenant_id, o.service_name, outage_start, last_error_at, r.next_at AS recovered_at, errors,
       count(DISTINCT user_id) FILTER (WHERE user_id <> 0) AS users
FROM outages o JOIN runs r ON r.tenant_id = o.tenant_id AND r.service_name = o.service_name AND r.instant = o.last_error_at
JOIN e ON e.tenant_id = o.tenant_id AND e.service_name = o.service_name AND e.event_timestamp BETWEEN outage_start AND last_error_at
GROUP BY ALL
"""

REPLICA_MISSING_PARTS_SQL = r"""
WITH named AS (
  SELECT DISTINCT host, database, "table", partition_id, name, rows, bytes_on_disk, substr(name, length(partition_id) + 1) AS levels
  FROM storage_parts WHERE active = 1 AND starts_with(name, partition_id)),
held AS (
  SELECT *, CAST(split_part(levels, '_', 2) AS BIGINT) AS a, CAST(split_part(levels, '_', 3) AS BIGINT) AS b
  FROM named WHERE regexp_full_match(levels, '_[0-9]+_[0-9]+_[0-9]+(_[0-9]+)?')),
blocks AS (SELECT DISTINCT host, database, "table", partition_id, unnest(range(a, b + 1)) AS block FROM held),
hosts AS (SELECT DISTINCT host, database, "table" FROM storage_parts),
needed AS (
  SELECT h.host, s.host AS source_host, s.database, s."table", s.partition_id, s.name, s.rows, s.bytes_on_disk,
         b - a + 1 AS blocks, unnest(range(a, b + 1)) AS block
  FROM held s JOIN hosts h ON h.database = s.database AND h."table" = s."table" AND h.host <> s.host)
SELECT n.host, source_host, n.database, n."table", n.partition_id, name AS part, rows, bytes_on_disk, blocks, count(*) AS missing_blocks
FROM needed n ANTI JOIN blocks b ON b.host = n.host AND b.database = n.database AND b."table" = n."table"
  AND b.partition_id = n.partition_id AND b.block = n.block
GROUP BY ALL
"""
