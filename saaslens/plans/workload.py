"""What the query log says about the load that table design and memory limits must serve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.operators import distinct_rows
from saaslens.operators.quantile import group_quantile
from saaslens.sources.tables import read_table

MEMORY_LIMIT_CODE = 241
DAY_MICROS = 86_400_000_000
SLICE_MICROS = 60_000_000


def query_pattern(query: Column) -> Column:
    """The query with ``?`` for quoted texts and for numbers that stand alone, white-space runs as one
    space, and A-Z in lower case."""
    unquoted = F.regexp_replace(query, "'[^']*'", "?")
    unnumbered = F.regexp_replace(unquoted, "(?<![A-Za-z0-9_])[0-9]+(?![A-Za-z0-9_])", "?")
    folded = F.trim(F.regexp_replace(unnumbered, "[ \\t\\n\\r]+", " "))
    return F.translate(folded, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def workload_patterns(log: DataFrame) -> DataFrame:
    """Runs, failures, cost and memory of every query pattern; exact repeated rows count once.

    Sums and memory cover finished runs only, and memory is null for a pattern that never finished.
    """
    ended = distinct_rows(log.where(F.col("type").isin("QueryFinish", "ExceptionBeforeStart", "ExceptionWhileProcessing")))
    runs = F.col("type") == "QueryFinish"
    marks = F.coalesce(F.try_element_at("profile_events", F.lit("SelectedMarks")), F.lit(0))
    shaped = ended.select(query_pattern(F.col("query")).alias("pattern"), runs.alias("run"), "user", "exception_code",
                          *[F.when(runs, c).alias(name) for name, c in (
                              ("duration", F.col("query_duration_ms")), ("rows", F.col("read_rows")),
                              ("marks", marks), ("memory", F.col("memory_usage")))])
    total = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
        ("duration", "total_duration_ms"), ("rows", "total_read_rows"), ("marks", "total_selected_marks"))]
    # One row per pattern and user first: a pattern's users are then counted without a set in one task.
    per_user = shaped.groupBy("pattern", "user").agg(
        F.count_if("run").alias("runs"), F.count_if(~F.col("run")).alias("failures"),
        F.count_if(~F.col("run") & (F.col("exception_code") == MEMORY_LIMIT_CODE)).alias("memory_failures"),
        *total, F.max("memory").alias("max_memory"))
    sums = ["runs", "failures", "memory_failures", "total_duration_ms", "total_read_rows", "total_selected_marks"]
    patterns = per_user.groupBy("pattern").agg(*(F.sum(c).alias(c) for c in sums), F.count("user").alias("users"),
                                               F.max("max_memory").alias("max_memory"))
    return (patterns.join(group_quantile(shaped, ["pattern"], "memory", 95, "p95_memory"), "pattern", "left")
            .select("pattern", "runs", "failures", "memory_failures", "users", *sums[3:], "p95_memory", "max_memory"))


def concurrent_query_load(log: DataFrame) -> DataFrame:
    """Per host and UTC date: queries, the most of them running at once, and the most memory held at once.

    A query runs from its start up to, not including, its end, and counts on every date it touches.
    Starts and ends are swept in time order. A day is cut into minutes: the sums of whole minutes, at most
    1440 a day, say what runs when a minute begins, so each minute is swept by itself.
    """
    ended = distinct_rows(log.where(F.col("type").isin("QueryFinish", "ExceptionWhileProcessing") & (F.col("query_duration_ms") > 0)))
    end = F.unix_micros("event_time_microseconds")
    spans = ended.select("host", "memory_usage", end.alias("end"), (end - F.col("query_duration_ms") * 1000).alias("start"))

    def day_of(instant: Column) -> Column:
        return F.floor(instant / F.lit(DAY_MICROS).cast("decimal(12,0)")).cast("long")

    days = F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("end") - 1)))
    clipped = (spans.withColumn("day", days)
               .withColumn("start", F.greatest("start", F.col("day") * DAY_MICROS))
               .withColumn("end", F.least("end", (F.col("day") + 1) * DAY_MICROS)))
    changes = clipped.select("host", "day", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).cast("long").alias("begun"), F.lit(1).cast("long").alias("queries"), F.col("memory_usage").alias("memory")),
        F.struct(F.col("end").alias("at"), F.lit(0).cast("long").alias("begun"), F.lit(-1).cast("long").alias("queries"), (-F.col("memory_usage")).alias("memory")))))
    minute = F.call_function("div", F.col("at") - F.col("day") * DAY_MICROS, F.lit(SLICE_MICROS)).alias("minute")
    instants = (changes.groupBy("host", "day", minute, "at")
                .agg(F.sum("begun").alias("begun"), F.sum("queries").alias("queries"), F.sum("memory").alias("memory")))

    earlier = Window.partitionBy("host", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (instants.groupBy("host", "day", "minute").agg(F.sum("queries").alias("queries"), F.sum("memory").alias("memory"))
               .select("host", "day", "minute", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("queries", "memory"))))
    upto = Window.partitionBy("host", "day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (instants.withColumn("open", F.sum("queries").over(upto)).withColumn("held", F.sum("memory").over(upto))
               .join(carried, ["host", "day", "minute"])
               .select("host", "day", "at", "begun", (F.col("open") + F.col("queries_before")).alias("open"),
                       (F.col("held") + F.col("memory_before")).alias("held")))
    most = F.max(F.when(F.col("open") > 0, F.struct("held", (-F.col("at")).alias("back"))))
    return (running.groupBy("host", "day").agg(F.sum("begun").alias("queries"), F.max("open").alias("peak_queries"), most.alias("most"))
            .select("host", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "queries", "peak_queries",
                    F.col("most.held").alias("peak_memory"), F.timestamp_micros(-F.col("most.back")).alias("peak_memory_at")))


def run_workload_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload_patterns(read_table(spark, data_dir, "query_log"))


def run_concurrent_query_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_query_load(read_table(spark, data_dir, "query_log"))
