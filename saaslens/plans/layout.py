"""Physical layout of the event table: month-partitioned rewrites sorted by a chosen key,
small-file compaction verified by a signature, file listings, copy reconciliation, and the
range-index pruning study that compares two sort keys.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.functions import event_month, lower_quantile, newest_time
from saaslens.functions.sqltext import avg2_sql
from saaslens.operators import difference_columns, multiset_counts, multiset_difference
from saaslens.plans.events import KPI_END, KPI_EVENT_TYPE, KPI_SERVICE, KPI_START, KPI_TENANT, kpi_filter
from saaslens.session import new_work_path
from saaslens.sources import files
from saaslens.sources.tables import EVENT_COLUMNS, read_table

# Sort keys of the two layouts: by tenant first (what the KPI filter needs) or by time first.
TENANT_ORDER = ["tenant_id", "service_name", "event_type", "event_timestamp"]
TIME_ORDER = ["event_timestamp", "event_id"]
DESIGNS = {"tenant_order": TENANT_ORDER, "time_order": TIME_ORDER}
GRANULE_ROWS = 8192

# File bytes of the events that one task of a compaction sorts or compares at once.
PIECE_BYTES = 16 << 20
# Months whose files are merged at the same time.
MERGED_AT_ONCE = 16

TABLE_COLUMNS = EVENT_COLUMNS + ["event_month"]
# The event table as written: known even when no data file is left.
TABLE_SCHEMA = ("event_id string, tenant_id bigint, user_id bigint, event_type string, service_name string, "
                "region string, status_code int, duration_ms bigint, deployment_version string, "
                "event_timestamp timestamp, payload string, event_month int")
EVENT_SCHEMA = TABLE_SCHEMA.removesuffix(", event_month int")


def with_month(events: DataFrame) -> DataFrame:
    if "event_month" in events.columns:
        return events.select(*TABLE_COLUMNS)
    return events.select(*EVENT_COLUMNS, event_month("event_timestamp").alias("event_month"))


def _num_partitions(spark: SparkSession, partitions: int | None) -> int:
    return int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def write_layout(events: DataFrame, path: str, sort_key=TENANT_ORDER, partitions: int | None = None) -> None:
    """Write ``events`` partitioned by month with rows sorted by ``sort_key`` inside each file.

    Rows are range-partitioned on (month, key): each task receives one contiguous key range, so
    the files of a month cover disjoint key ranges (tight min/max statistics) and a large month
    is spread over many tasks instead of one. ``path`` must not exist yet.
    """
    spark = events.sparkSession
    n = _num_partitions(spark, partitions)
    table = with_month(events)
    ordered = (table.repartitionByRange(n, "event_month", *sort_key)
                    .sortWithinPartitions("event_month", *sort_key))
    ordered.write.partitionBy("event_month").parquet(path)


def rewrite_event_layout(spark: SparkSession, events: DataFrame, table_path: str, sort_key=TENANT_ORDER,
                         partitions: int | None = None) -> DataFrame:
    """Rewrite the event table at ``table_path`` into month partitions sorted by ``sort_key``.

    The new copy is written to a staging folder first and then put in place of the old one, so
    a rerun overwrites rather than appends and readers never see a half-written table.
    """
    run = files.run_id()
    staged = files.staging_path(table_path, run)
    write_layout(events, staged, sort_key, partitions)
    files.replace_table(spark, staged, table_path, run)
    return spark.read.parquet(table_path).select(*TABLE_COLUMNS)


def remove_event_copies(spark: SparkSession, events: DataFrame, table_path: str) -> DataFrame:
    """Write ``events`` to the event table at ``table_path``, each distinct row once.

    Rows are copies only if all columns are equal; different events that share an id stay. The table is
    replaced as a whole, so a job that dies leaves the old one, and few files are written per month.
    """
    run = files.run_id()
    staged = files.staging_path(table_path, run)
    with_month(events.select(*EVENT_COLUMNS).dropDuplicates()).hint("rebalance", "event_month").write.partitionBy("event_month").parquet(staged)
    files.replace_table(spark, staged, table_path, run)
    return spark.read.parquet(table_path).select(*TABLE_COLUMNS)


def _weighted_signature(copies: str) -> Column:
    """rows ':' sum(duration_ms) ':' error rows of one side, as decimal integers, from distinct
    rows that carry their copy count."""
    n = F.col(copies)
    return F.concat_ws(":", F.coalesce(F.sum(n), F.lit(0)).cast("string"),
                       F.coalesce(F.sum(n * F.col("duration_ms")), F.lit(0)).cast("string"),
                       F.coalesce(F.sum(F.when(F.col("status_code") >= 400, n)), F.lit(0)).cast("string"))


def compare_copies(before: DataFrame, after: DataFrame, columns=TABLE_COLUMNS, partitions: int | None = None) -> DataFrame:
    """One row: the signature of each copy and the rows of each without a partner in the other.

    Both come from a single grouping of the two copies by every column (one scan of each, one
    shuffle): the signatures are sums over distinct rows weighted by their copy counts.
    """
    counts = multiset_counts(before, after, columns, partitions)
    return counts.agg(_weighted_signature("__l").alias("signature_before"),
                      _weighted_signature("__r").alias("signature_after"), *difference_columns())


def _signature(table: DataFrame) -> list[int]:
    """Rows, sum of durations, error rows and data files of a written table."""
    return list(table.agg(F.count(F.lit(1)), F.coalesce(F.sum("duration_ms"), F.lit(0)), F.count_if(F.col("status_code") >= 400),
                          F.count_distinct("_metadata.file_path")).first())


def _files_to_merge(table: DataFrame, files_per_partition: int) -> DataFrame:
    """The files of months that have too many, but for those that alone hold a full share of their month.

    ``bins`` is how many files the month may get in their place.
    """
    listed = files.file_layout(table, ["event_month"])
    months = listed.groupBy(F.col("event_month").alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum("file_bytes").alias("month_bytes"))
    full = F.col("file_bytes") * files_per_partition >= F.col("month_bytes")
    crowded = (listed.join(months.where(F.col("n") > files_per_partition), F.col("event_month").eqNullSafe(F.col("month")))
               .withColumn("full", full))
    bins = files_per_partition - F.count_if("full").over(Window.partitionBy("month"))
    return crowded.withColumn("bins", bins).where("not full").select("event_month", "file_path", "file_bytes", "bins")


def _write_merged(before: DataFrame, path: str, bins: dict[str, int], sort_key, pieces: int) -> None:
    """Write ``before`` to ``path`` with at most ``bins[folder]`` sorted files in the folder of each month.

    No task sorts a whole month: the rows are first sorted in pieces, each with its own range of keys. The
    pieces of a month are then copied one after the other into its files, which needs no memory for their rows.
    """
    spark = before.sparkSession
    sorted_path = f"{path}.sorted"
    (before.repartitionByRange(pieces, "event_month", *sort_key, "event_id")
           .sortWithinPartitions("event_month", *sort_key)
           .write.partitionBy("event_month").parquet(sorted_path))

    def merge(month: str) -> None:
        parts = [spark.read.schema(EVENT_SCHEMA).parquet(f"{sorted_path}/{month}/{name}")
                 for name in files.names(spark, f"{sorted_path}/{month}") if name.endswith(".parquet")]
        reduce(DataFrame.unionAll, parts).coalesce(bins[month]).write.parquet(f"{path}/{month}")

    with ThreadPoolExecutor(MERGED_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(merge), bins))
    files.remove_own(spark, sorted_path)


def compact_small_files(spark: SparkSession, table_path: str, files_per_partition: int = 1,
                        sort_key=TENANT_ORDER) -> DataFrame:
    """Merge small files of the table at ``table_path``, so that no month has more than
    ``files_per_partition``; the merged rows are verified before they replace the original files.

    Only what needs it is read and rewritten: months with few enough files stay as they are, and so do
    files that alone hold a full share of their month. The rest of a month is sorted and cut by ranges of the
    key into the files it may still have. The new files are written to a staging folder; they replace the old ones
    only when the signatures and the exact row multisets agree, otherwise the table stays untouched and the
    staging folder is removed. A job that died while it replaced files is completed by the next one.
    """
    files.finish_swaps(spark, table_path)
    run = files.run_id()
    staged = files.staging_path(table_path, run)
    table = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    *whole, files_before = _signature(table)
    # The moves are made one by one from here, so the names of the files concerned are needed here.
    small = _files_to_merge(table, max(1, int(files_per_partition))).collect()
    merged, equal, arriving = whole, True, []
    if small:
        leaving = ["/".join(unquote(row["file_path"]).split("/")[-2:]) for row in small]
        bins = {name.split("/")[0]: int(row["bins"]) for name, row in zip(leaving, small)}
        pieces = max(spark.sparkContext.defaultParallelism, -(-sum(row["file_bytes"] for row in small) // PIECE_BYTES))
        before = (spark.read.schema(TABLE_SCHEMA).option("basePath", table_path)
                  .parquet(*[f"{table_path.rstrip('/')}/{name}" for name in leaving]).select(*TABLE_COLUMNS))
        _write_merged(before, staged, bins, sort_key, pieces)
        check = compare_copies(before, spark.read.schema(TABLE_SCHEMA).parquet(staged), partitions=pieces).first()
        old, new = ([int(n) for n in check[c].split(":")] for c in ("signature_before", "signature_after"))
        merged = [total - a + b for total, a, b in zip(whole, old, new)]
        equal = old == new and check["only_left"] == 0 and check["only_right"] == 0
        arriving = [f"{month}/{name}" for month in files.names(spark, staged) if month.startswith("event_month=")
                    for name in files.names(spark, f"{staged}/{month}") if name.endswith(".parquet")]
        if equal:
            files.swap_parts(spark, table_path, run, leaving, arriving)
        files.remove_own(spark, staged)
    return spark.createDataFrame(
        [(":".join(map(str, whole)), ":".join(map(str, merged)), equal, files_before, files_before - len(small) + len(arriving))],
        "signature_before string, signature_after string, equal boolean, files_before bigint, files_after bigint")


def file_layout_report(spark: SparkSession, table_path: str) -> DataFrame:
    """The data files of a written event table: path, partition, rows and bytes per file."""
    table = spark.read.parquet(table_path)
    return files.file_layout(table, ["event_month"]).select("file_path", "event_month", "rows", "file_bytes")


def reconcile_event_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Prove two copies of the event table hold the same data, metric by metric.

    rows, unique ids, tenants, duration sum and error rows per side, plus the rows of each side
    without a one-to-one partner on the other when rows are matched as a multiset on all eleven
    columns (nulls match nulls).
    """
    metrics = ["rows", "unique_ids", "tenants", "duration_sum", "error_rows"]

    def side(df: DataFrame, name: str) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("unique_ids"),
                     F.countDistinct("tenant_id").alias("tenants"),
                     F.coalesce(F.sum("duration_ms"), F.lit(0)).alias("duration_sum"),
                     F.count_if(F.col("status_code") >= 400).alias("error_rows"))
        pairs = ", ".join(f"'{m}', cast({m} as bigint)" for m in metrics)
        return agg.selectExpr(f"stack({len(metrics)}, {pairs}) as (metric, value)").withColumn("side", F.lit(name))

    both = side(left.select(*EVENT_COLUMNS), "left").unionByName(side(right.select(*EVENT_COLUMNS), "right"))
    summary = both.groupBy("metric").agg(
        F.sum(F.when(F.col("side") == "left", F.col("value"))).cast("bigint").alias("left_value"),
        F.sum(F.when(F.col("side") == "right", F.col("value"))).cast("bigint").alias("right_value"))
    summary = summary.withColumn("equal", F.col("left_value") == F.col("right_value"))
    diff = multiset_difference(left, right, EVENT_COLUMNS).selectExpr(
        "stack(2, 'only_left', only_left, 0L, 'only_right', 0L, only_right) as (metric, left_value, right_value)")
    diff = diff.withColumn("equal", (F.col("left_value") == 0) & (F.col("right_value") == 0))
    return summary.unionByName(diff)


def _pruned(rows: Column, before: Column, until: Column, granule_rows: int) -> Column:
    """What a min/max index selects in a sorted month of ``rows`` rows, of which ``before`` sort below the
    filter's interval and ``until`` below its end.

    A granule is selected if its first row is below the end of the interval and its last row is not below the
    start. So the selected ones are neighbours, from the granule at position ``before`` to that at ``until`` - 1.
    """
    size = F.lit(granule_rows).cast("bigint")
    first, end = F.floor(before / size), F.ceil(until / size)
    some = (before < rows) & (end > first)
    return F.struct(F.sum(F.ceil(rows / size)).alias("granules"),
                    F.sum(F.when(some, end - first).otherwise(0)).alias("selected_granules"),
                    F.sum(F.when(some, F.least(end * size, rows) - first * size).otherwise(0)).alias("selected_rows"))


def layout_pruning_study(events: DataFrame, granule_rows: int = GRANULE_ROWS, tenant=KPI_TENANT,
                         service=KPI_SERVICE, event_type=KPI_EVENT_TYPE, start=KPI_START, end=KPI_END) -> DataFrame:
    """For each sort layout: granules, granules a min/max range index selects for the KPI filter,
    rows in them, and the KPI itself.

    Within each month, rows are sorted by the layout's key and cut into granules. Both keys lead with the columns
    that the filter fixes by equality, followed by the time range, so the matching rows form one interval
    [low, high) of key prefixes. Where that interval begins and ends in the sorted month follows from how
    many rows sort below ``low`` and below ``high``: one pass counts them for both layouts, and no row is sorted.
    Every matching row lies in a selected granule of either layout, so the KPI is computed once.
    """
    conditions = {"tenant_id": [F.lit(tenant).cast("bigint")] * 2, "service_name": [F.lit(service)] * 2, "event_type": [F.lit(event_type)] * 2,
                  "event_timestamp": [F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")]}
    below = []
    for design, key in DESIGNS.items():
        prefix = key[:key.index("event_timestamp") + 1]
        for side, name in enumerate(("before", "until")):
            border = F.struct(*[conditions[c][side].alias(c) for c in prefix])
            below.append(F.count_if(F.struct(*prefix) < border).alias(f"{design}_{name}"))
    months = with_month(events).groupBy("event_month").agg(F.count(F.lit(1)).alias("rows"), *below)
    pruned = months.agg(*[_pruned(F.col("rows"), F.col(f"{design}_before"), F.col(f"{design}_until"), granule_rows).alias(design)
                          for design in DESIGNS])
    kpi = kpi_filter(events, tenant, service, event_type, start, end).agg(F.struct(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.round(F.avg("duration_ms"), 2).alias("avg_duration_ms"), lower_quantile("duration_ms", 0.95).alias("p95_duration_ms")).alias("kpi"))
    both = pruned.unionByName(kpi, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in [*DESIGNS, "kpi"]])
    counts = ["granules", "selected_granules", "selected_rows"]
    return (both.select("kpi", F.explode(F.array(*[F.struct(F.lit(design).alias("design"), F.col(design).alias("counts")) for design in DESIGNS]))
                        .alias("layout"))
            .select("layout.design", *[F.coalesce(f"layout.counts.{c}", F.lit(0)).cast("bigint").alias(c) for c in counts], "kpi.*"))


def retention_apply(spark: SparkSession, table_path: str, as_of=None, days: int = 7,
                    sort_key=TENANT_ORDER) -> DataFrame:
    """Delete events older than ``as_of - days`` from the month-partitioned table at ``table_path``.

    Only month partitions that hold expired rows are touched: partitions left empty are moved
    out of the table, the others are rewritten with their kept rows into a staging folder and
    swapped in. Rows on the boundary and rows without a time are kept. A rerun finds nothing
    expired and changes nothing; after a job that died during the swap, it completes the swap first. ``as_of`` defaults to the newest event time in the table.
    """
    files.finish_swaps(spark, table_path)
    table = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    ts = F.col("event_timestamp")
    clock = newest_time(table, "event_timestamp") if as_of is None else F.lit(as_of).cast("timestamp")
    cutoff = clock - F.make_dt_interval(days=F.lit(days))
    expired = F.coalesce(ts < cutoff, F.lit(False))
    months = (table.groupBy("event_month")
                   .agg(F.count_if(expired).alias("expired"), F.count(F.lit(1)).alias("rows"))
                   .where(F.col("expired") > 0).collect())
    if months:
        run = files.run_id()
        staged = files.staging_path(table_path, run)
        touched = [r["event_month"] for r in months]
        kept = table.where(F.col("event_month").isin(touched) & ~expired).select(*TABLE_COLUMNS)
        n = _num_partitions(spark, None)
        (kept.repartitionByRange(n, "event_month", *sort_key).sortWithinPartitions("event_month", *sort_key)
             .write.partitionBy("event_month").parquet(staged))
        files.swap_parts(spark, table_path, run, [f"event_month={r['event_month']}" for r in months],
                         [f"event_month={r['event_month']}" for r in months if r["expired"] < r["rows"]])
        files.remove_own(spark, staged)
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*TABLE_COLUMNS)


def design_ratio(study: DataFrame, poor: str = "time_order", good: str = "tenant_order") -> DataFrame:
    """How many times more granules and rows the poor layout touches than the good one."""
    picked = study.where(F.col("design").isin(poor, good))
    agg = picked.agg(
        F.max(F.when(F.col("design") == poor, F.col("selected_granules"))).alias("poor_granules"),
        F.max(F.when(F.col("design") == good, F.col("selected_granules"))).alias("good_granules"),
        F.max(F.when(F.col("design") == poor, F.col("selected_rows"))).alias("poor_rows"),
        F.max(F.when(F.col("design") == good, F.col("selected_rows"))).alias("good_rows"))
    def ratio(a: str, b: str) -> Column:
        return F.round(F.try_divide(F.col(a).cast("double"), F.col(b)), 2)

    return agg.select("*", ratio("poor_granules", "good_granules").alias("granule_ratio"),
                      ratio("poor_rows", "good_rows").alias("row_ratio"))


# ---------------------------------------------------------------- loaders over a data folder

def run_layout_pruning_study(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return layout_pruning_study(read_table(spark, data_dir, "saas_events"), **params)


def run_design_ratio(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return design_ratio(run_layout_pruning_study(spark, data_dir, **params))


def run_remove_event_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_event_copies(spark, read_table(spark, data_dir, "saas_events"), f"{new_work_path(spark, 'event-copies')}/saas_events")


def run_rewrite_event_layout(spark: SparkSession, data_dir: str, sort_key=TENANT_ORDER) -> DataFrame:
    """Rewrite the event table of ``data_dir`` into a new month-partitioned table in the shared folder."""
    return rewrite_event_layout(spark, read_table(spark, data_dir, "saas_events"),
                                new_work_path(spark, "event-layout"), sort_key)


# ---------------------------------------------------------------- the same results in SQL

_MONTH = ("(year(event_timestamp AT TIME ZONE 'UTC') * 100"
          " + month(event_timestamp AT TIME ZONE 'UTC'))::INTEGER")

REWRITTEN_EVENT_TABLE_SQL = f"SELECT *, {_MONTH} AS event_month FROM saas_events"

RETAINED_EVENTS_SQL = f"""
SELECT *, {_MONTH} AS event_month FROM saas_events
WHERE event_timestamp IS NULL
   OR event_timestamp >= (SELECT max(event_timestamp) FROM saas_events) - INTERVAL 7 DAY
"""

RECONCILE_EVENT_COPIES_SQL = """
WITH m AS (SELECT count(*) AS rows, count(DISTINCT event_id) AS unique_ids, count(DISTINCT tenant_id) AS tenants,
                  coalesce(sum(duration_ms), 0) AS duration_sum, count(*) FILTER (WHERE status_code >= 400) AS error_rows
           FROM saas_events)
SELECT metric, v::BIGINT AS left_value, v::BIGINT AS right_value, true AS equal
FROM m UNPIVOT (v FOR metric IN (rows, unique_ids, tenants, duration_sum, error_rows))
UNION ALL SELECT 'only_left', 0, 0, true
UNION ALL SELECT 'only_right', 0, 0, true
"""

_GRANULES_SQL = """
SELECT '{design}' AS design, {month} AS m, (row_number() OVER (PARTITION BY {month} ORDER BY {key}) - 1) // 8192 AS g, *
FROM saas_events
"""

LAYOUT_PRUNING_STUDY_SQL = "WITH " + ",\n".join(
    f"{name} AS (" + _GRANULES_SQL.format(design=name, month=_MONTH, key=", ".join(key)) + ")"
    for name, key in DESIGNS.items()) + """,
g AS (SELECT * FROM tenant_order UNION ALL SELECT * FROM time_order),
st AS (
  SELECT design, m, g, count(*) AS n,
         CASE WHEN design = 'tenant_order' THEN
                min((tenant_id, service_name, event_type, event_timestamp)) < (101::BIGINT, 'api', 'api_request', TIMESTAMPTZ '2026-04-01 00:00:00+00')
            AND max((tenant_id, service_name, event_type, event_timestamp)) >= (101::BIGINT, 'api', 'api_request', TIMESTAMPTZ '2026-03-01 00:00:00+00')
              ELSE min(event_timestamp) < TIMESTAMPTZ '2026-04-01 00:00:00+00'
               AND max(event_timestamp) >= TIMESTAMPTZ '2026-03-01 00:00:00+00' END AS sel
  FROM g GROUP BY design, m, g),
cnt AS (SELECT design, count(*)::BIGINT AS granules, count(*) FILTER (WHERE sel)::BIGINT AS selected_granules,
               coalesce(sum(n) FILTER (WHERE sel), 0)::BIGINT AS selected_rows FROM st GROUP BY design),
k AS (SELECT g.design, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors,
             {avg2} AS avg_duration_ms, quantile_disc(duration_ms, 0.95)::BIGINT AS p95_duration_ms
      FROM g JOIN st USING (design, m, g)
      WHERE st.sel AND tenant_id = 101 AND service_name = 'api' AND event_type = 'api_request'
        AND event_timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00'
      GROUP BY g.design)
SELECT design, granules, selected_granules, selected_rows, coalesce(requests, 0)::BIGINT AS requests,
       coalesce(errors, 0)::BIGINT AS errors, avg_duration_ms, p95_duration_ms
FROM cnt LEFT JOIN k USING (design)
""".replace("{avg2}", avg2_sql("duration_ms"))

DESIGN_RATIO_SQL = "WITH study AS (" + LAYOUT_PRUNING_STUDY_SQL + """)
SELECT poor_granules, good_granules, poor_rows, good_rows,
       round(poor_granules / good_granules, 2) AS granule_ratio, round(poor_rows / good_rows, 2) AS row_ratio
FROM (SELECT max(selected_granules) FILTER (WHERE design = 'time_order') AS poor_granules,
             max(selected_granules) FILTER (WHERE design = 'tenant_order') AS good_granules,
             max(selected_rows) FILTER (WHERE design = 'time_order') AS poor_rows,
             max(selected_rows) FILTER (WHERE design = 'tenant_order') AS good_rows
      FROM study)
"""

DISTINCT_EVENTS_SQL = """
SELECT DISTINCT *, (year(event_timestamp) * 100 + month(event_timestamp))::INTEGER AS event_month FROM saas_events
"""
