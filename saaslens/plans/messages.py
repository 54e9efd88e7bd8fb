"""Batch jobs over landed stream messages: contract validation, what reached the stream,
arrival gaps, strict (stop-at-first-bad-message) loading, idempotent loading of missing events,
and serialising event rows back into keyed stream messages, and a profile of the fields that arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.operators.bloom import may_match
from saaslens.session import ensure_checkpoint_dir, new_work_path
from saaslens.sources.messages import (
    INGESTED_COLUMNS,
    MESSAGE_KEY,
    is_one_object,
    object_parses,
    unique_messages,
    valid_events,
    validate_messages,
)
from saaslens.sources.tables import EVENT_COLUMNS, read_table


def validate_event_messages(messages: DataFrame) -> DataFrame:
    """One row per message key with ``valid`` and its sorted rule violations."""
    checked = validate_messages(unique_messages(messages))
    return checked.select(*MESSAGE_KEY, "valid", "violations")


def ingest_visibility(messages: DataFrame) -> DataFrame:
    """Per topic: messages, redelivered copies, unique valid event ids, first/last arrival and rate."""
    checked = validate_messages(unique_messages(messages))
    per_topic = checked.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.countDistinct(F.when(F.col("valid"), F.col("event_id"))).alias("unique_event_ids"),
        F.min("broker_time").alias("first_arrival"),
        F.max("broker_time").alias("last_arrival"))
    elapsed = (F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / F.lit(1_000_000.0)
    return (per_topic.withColumn("elapsed_s", elapsed)
                     .withColumn("rate_per_s", F.when(F.col("elapsed_s") > 0, F.col("messages") / F.col("elapsed_s"))
                                 .otherwise(F.lit(0.0))))


def message_arrival_gaps(messages: DataFrame, min_gap_s: float = 60, bucket_s: int = 3600) -> DataFrame:
    """Gaps longer than ``min_gap_s`` between consecutive distinct arrival times in a partition.

    A stream partition can hold a third of all messages, so the times are not ordered per
    partition in one task. They are cut into ``bucket_s`` time buckets: consecutive times are paired
    inside each bucket, and the first time of a bucket is paired with the last time of the
    previous non-empty bucket, found from a small per-bucket summary.
    """
    part = ["topic", "kafka_partition"]
    times = messages.select(*part, "broker_time").where(F.col("broker_time").isNotNull()).distinct()
    times = times.withColumn("__b", F.floor(F.unix_micros("broker_time") / F.lit(bucket_s * 1_000_000)))
    inside = Window.partitionBy(*part, "__b").orderBy("broker_time")
    times = times.withColumn("__prev", F.lag("broker_time").over(inside))
    bounds = times.groupBy(*part, "__b").agg(F.max("broker_time").alias("__last"))
    bounds = bounds.withColumn("__prev_last", F.lag("__last").over(Window.partitionBy(*part).orderBy("__b")))
    paired = (times.join(bounds.select(*part, "__b", "__prev_last"), [*part, "__b"])
                   .withColumn("gap_start", F.coalesce("__prev", "__prev_last")))
    gap = (F.unix_micros("broker_time") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return (paired.where(F.col("gap_start").isNotNull())
                  .select(*part, "gap_start", F.col("broker_time").alias("gap_end"), gap.alias("gap_s"))
                  .where(F.col("gap_s") > F.lit(float(min_gap_s))))


def strict_blocked_partitions(validated: DataFrame) -> DataFrame:
    """Per stream partition, the first offset whose message is invalid (where strict loading stops)."""
    return (validated.where(~F.col("valid"))
                     .groupBy("topic", "kafka_partition")
                     .agg(F.min("kafka_offset").alias("blocked_offset")))


def strict_ingest_events(messages: DataFrame) -> DataFrame:
    """Strict loading: a partition stops at its first invalid message; other partitions go on."""
    checked = validate_messages(unique_messages(messages))
    blocked = strict_blocked_partitions(checked)
    kept = (checked.join(blocked, ["topic", "kafka_partition"], "left")
                   .where(F.col("blocked_offset").isNull() | (F.col("kafka_offset") < F.col("blocked_offset"))))
    return valid_events(kept)


def blocked_partitions(messages: DataFrame) -> DataFrame:
    """Where strict loading stands still: per stream partition its first invalid message and what is wrong with it."""
    stop = F.min(F.struct("kafka_offset", "violations"))
    return (validate_messages(unique_messages(messages)).where(~F.col("valid"))
            .groupBy("topic", "kafka_partition").agg(stop.alias("stop"))
            .select("topic", "kafka_partition", F.col("stop.kafka_offset").alias("blocked_offset"), "stop.violations"))


def message_field_profile(messages: DataFrame) -> DataFrame:
    """Which fields and JSON types producers send per topic, how often and since when.

    Looks at values that are one JSON object. An event field that a message lacks counts as ``missing``, and
    of a name that a message repeats, the last value counts. Every value is one pass of built-in expressions.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    kinds = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

    def json_type(value: Column) -> Column:
        kind, name = F.schema_of_variant(value), F.lit("number")
        for prefix, plain in kinds.items():
            name = F.when(kind.startswith(prefix), plain).otherwise(name)
        return name

    def fields(parsed: Column) -> Column:
        entries, names = F.map_entries(parsed["fields"]), F.map_keys(parsed["fields"])
        last = F.filter(entries, lambda e, at: ~F.array_contains(F.slice(names, at + 2, F.size(names)), e["key"]))
        sent = F.transform(F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last),
                           lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
        lacking = F.transform(F.array_except(F.array(*map(F.lit, EVENT_COLUMNS)), names),
                              lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")))
        return F.when(is_one_object(parsed), F.concat(sent, lacking))

    parses = F.array(F.struct(*object_parses("value"), F.from_json("value", "map<string,variant>").alias("fields")))
    found = unique_messages(messages).select("topic", "broker_time", F.inline(F.flatten(F.array_compact(F.transform(parses, fields)))))
    return (found.groupBy("topic", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"))
            .withColumn("expected", F.col("field").isin(EVENT_COLUMNS)))


def load_missing_events(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Valid stream events whose (lower-cased) event id is not yet in the event table.

    The messages are checked once and checkpointed. A filter of their ids then goes to every task that reads
    the event table, so only ids that may match are shuffled to the exact anti join. There each candidate
    meets at most one partner, and a null id never suppresses one.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    candidates = valid_events(validate_messages(unique_messages(messages))).checkpoint(eager=True)
    known = may_match(events.select(F.lower("event_id").alias("event_id")), "event_id",
                      candidates.select("event_id"), candidates.count()).distinct()
    return (candidates.join(known, "event_id", "left_anti")
                      .select(*EVENT_COLUMNS, *MESSAGE_KEY))


def append_missing_events(spark: SparkSession, messages: DataFrame, table_path: str) -> DataFrame:
    """Append the missing events to the month-partitioned event table at ``table_path``.

    The rows to add are checkpointed first (in the session's checkpoint folder), so the returned
    DataFrame keeps naming exactly the rows appended even after the table has grown; a rerun
    finds their ids present and appends nothing.
    """
    ensure_checkpoint_dir(spark)
    existing = spark.read.parquet(table_path)
    missing = load_missing_events(messages, existing).checkpoint(eager=True)
    (missing.withColumn("event_month", F.year("event_timestamp") * 100 + F.month("event_timestamp"))
            .select(*[c for c in INGESTED_COLUMNS if c in existing.columns or c == "event_month"])
            .write.mode("append").partitionBy("event_month").parquet(table_path))
    return missing


PUBLISH_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def publish_event_messages(events: DataFrame) -> DataFrame:
    """Event rows as keyed stream messages: key = tenant id as text, value = compact JSON of the 11
    fields (nulls omitted, time as 'YYYY-MM-DD HH:MM:SS.mmm' UTC). One message per row."""
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]),
                      {"timestampFormat": PUBLISH_TIMESTAMP_FORMAT, "ignoreNullFields": "true"})
    return events.select(F.col("tenant_id").cast("string").alias("msg_key"), value.alias("value"))


def write_event_messages(published: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Write published messages to a Kafka topic (``kafka_options`` with bootstrap servers and topic)
    or, without a broker, as JSON lines into the new folder ``path``."""
    if kafka_options:
        (published.select(F.col("msg_key").alias("key"), "value")
                  .write.format("kafka").options(**kafka_options).save())
    else:
        published.write.json(path)


# ---------------------------------------------------------------- loaders over a data folder

def _messages(spark, data_dir):
    return read_table(spark, data_dir, "event_messages")


def run_validate_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_event_messages(_messages(spark, data_dir))


def run_ingest_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_visibility(_messages(spark, data_dir))


def run_message_arrival_gaps(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return message_arrival_gaps(_messages(spark, data_dir), **params)


def run_blocked_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocked_partitions(_messages(spark, data_dir))


def run_strict_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_ingest_events(_messages(spark, data_dir))


def run_load_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_missing_events(_messages(spark, data_dir), read_table(spark, data_dir, "saas_events"))


def run_message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_field_profile(_messages(spark, data_dir))


def run_publish_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all event rows as messages into a new folder below the shared one, and return what it holds."""
    published = publish_event_messages(read_table(spark, data_dir, "saas_events"))
    path = new_work_path(spark, "published-messages")
    write_event_messages(published, path)
    return spark.read.schema(published.schema).json(path)


# ---------------------------------------------------------------- the same results in SQL

# The contract checks written once as SQL over event_messages, one row per message key.
_CHECKED_SQL = r"""
WITH m AS (SELECT topic, kafka_partition, kafka_offset, any_value(value) AS value, any_value(broker_time) AS broker_time,
                  count(*) AS copies
           FROM event_messages GROUP BY topic, kafka_partition, kafka_offset),
j AS (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj FROM m),
f AS (SELECT *,
        CASE WHEN is_obj THEN json_type(value, '$.event_id') END AS k_id,
        CASE WHEN is_obj THEN json_type(value, '$.event_timestamp') END AS k_ts,
        CASE WHEN is_obj THEN json_extract_string(value, '$.event_id') END AS t_id,
        CASE WHEN is_obj THEN json_extract_string(value, '$.event_timestamp') END AS t_ts,
        CASE WHEN is_obj THEN [json_type(value, '$.event_type'), json_type(value, '$.service_name'), json_type(value, '$.region'),
                               json_type(value, '$.deployment_version'), json_type(value, '$.payload')] END AS k_text,
        CASE WHEN is_obj THEN [CASE WHEN json_type(value, '$.tenant_id') = 'VARCHAR' THEN json_extract_string(value, '$.tenant_id')
                                    WHEN json_type(value, '$.tenant_id') <> 'NULL' THEN json_extract(value, '$.tenant_id')::VARCHAR END,
                               CASE WHEN json_type(value, '$.user_id') = 'VARCHAR' THEN json_extract_string(value, '$.user_id')
                                    WHEN json_type(value, '$.user_id') <> 'NULL' THEN json_extract(value, '$.user_id')::VARCHAR END,
                               CASE WHEN json_type(value, '$.status_code') = 'VARCHAR' THEN json_extract_string(value, '$.status_code')
                                    WHEN json_type(value, '$.status_code') <> 'NULL' THEN json_extract(value, '$.status_code')::VARCHAR END,
                               CASE WHEN json_type(value, '$.duration_ms') = 'VARCHAR' THEN json_extract_string(value, '$.duration_ms')
                                    WHEN json_type(value, '$.duration_ms') <> 'NULL' THEN json_extract(value, '$.duration_ms')::VARCHAR END]
        END AS t_int
      FROM j),
c AS (SELECT *,
        len(list_filter(k_text, lambda k: k IS NULL OR k = 'NULL')) > 0 OR k_id IS NULL OR k_id = 'NULL'
          OR k_ts IS NULL OR k_ts = 'NULL' OR len(list_filter(t_int, lambda t: t IS NULL)) > 0 AS r_missing,
        len(list_filter(k_text, lambda k: k IS NOT NULL AND k NOT IN ('VARCHAR', 'NULL'))) > 0
          OR (k_id IS NOT NULL AND k_id NOT IN ('VARCHAR', 'NULL'))
          OR (k_ts IS NOT NULL AND k_ts NOT IN ('VARCHAR', 'NULL'))
          OR len(list_filter(t_int, lambda t: t IS NOT NULL AND NOT regexp_full_match(t, '-?[0-9]+'))) > 0 AS r_type,
        k_id = 'VARCHAR' AND NOT regexp_full_match(t_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AS r_uuid,
        k_ts = 'VARCHAR' AND (NOT regexp_full_match(t_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z)')
                              OR TRY_CAST(replace(replace(t_ts, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NULL) AS r_ts,
        (t_int[1] IS NOT NULL AND regexp_full_match(t_int[1], '-?[0-9]+') AND coalesce(TRY_CAST(t_int[1] AS DECIMAL(38,0)) NOT BETWEEN 0 AND 4294967295, true))
          OR (t_int[2] IS NOT NULL AND regexp_full_match(t_int[2], '-?[0-9]+') AND coalesce(TRY_CAST(t_int[2] AS DECIMAL(38,0)) NOT BETWEEN 0 AND 9223372036854775807, true))
          OR (t_int[3] IS NOT NULL AND regexp_full_match(t_int[3], '-?[0-9]+') AND coalesce(TRY_CAST(t_int[3] AS DECIMAL(38,0)) NOT BETWEEN 0 AND 65535, true))
          OR (t_int[4] IS NOT NULL AND regexp_full_match(t_int[4], '-?[0-9]+') AND coalesce(TRY_CAST(t_int[4] AS DECIMAL(38,0)) NOT BETWEEN 0 AND 4294967295, true)) AS r_range
      FROM f),
checked AS (
  SELECT *, CASE WHEN NOT is_obj THEN ['not_json']
                 ELSE list_filter(['bad_timestamp', 'bad_type', 'bad_uuid', 'missing_field', 'out_of_range'],
                                  lambda x, i: [coalesce(r_ts, false), coalesce(r_type, false), coalesce(r_uuid, false),
                                                coalesce(r_missing, false), coalesce(r_range, false)][i]) END AS violations
  FROM c)
"""

VALIDATE_EVENT_MESSAGES_SQL = _CHECKED_SQL + """
SELECT topic, kafka_partition, kafka_offset, len(violations) = 0 AS valid, violations FROM checked
"""

INGEST_VISIBILITY_SQL = _CHECKED_SQL + """
SELECT topic, count(*)::BIGINT AS messages, (sum(copies) - count(*))::BIGINT AS copies,
       count(DISTINCT CASE WHEN len(violations) = 0 THEN lower(t_id) END)::BIGINT AS unique_event_ids,
       min(broker_time) AS first_arrival, max(broker_time) AS last_arrival,
       (epoch_us(max(broker_time)) - epoch_us(min(broker_time))) / 1e6 AS elapsed_s,
       CASE WHEN epoch_us(max(broker_time)) > epoch_us(min(broker_time))
            THEN count(*) / ((epoch_us(max(broker_time)) - epoch_us(min(broker_time))) / 1e6) ELSE 0 END AS rate_per_s
FROM checked GROUP BY topic
"""

MESSAGE_ARRIVAL_GAPS_SQL = """
WITH t AS (SELECT DISTINCT topic, kafka_partition, broker_time FROM event_messages WHERE broker_time IS NOT NULL),
p AS (SELECT *, lag(broker_time) OVER (PARTITION BY topic, kafka_partition ORDER BY broker_time) AS gap_start FROM t)
SELECT topic, kafka_partition, gap_start, broker_time AS gap_end,
       (epoch_us(broker_time) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(broker_time) - epoch_us(gap_start)) / 1e6 > 60
"""

_PARSED_SQL = """
SELECT lower(t_id) AS event_id,
       t_int[1]::BIGINT AS tenant_id, t_int[2]::BIGINT AS user_id,
       json_extract_string(value, '$.event_type') AS event_type,
       json_extract_string(value, '$.service_name') AS service_name,
       json_extract_string(value, '$.region') AS region,
       t_int[3]::INTEGER AS status_code, t_int[4]::BIGINT AS duration_ms,
       json_extract_string(value, '$.deployment_version') AS deployment_version,
       date_trunc('millisecond', TRY_CAST(replace(replace(t_ts, 'T', ' '), 'Z', '') AS TIMESTAMP)) AT TIME ZONE 'UTC' AS event_timestamp,
       json_extract_string(value, '$.payload') AS payload,
       (year(TRY_CAST(replace(replace(t_ts, 'T', ' '), 'Z', '') AS TIMESTAMP)) * 100
        + month(TRY_CAST(replace(replace(t_ts, 'T', ' '), 'Z', '') AS TIMESTAMP)))::INTEGER AS event_month,
       topic, kafka_partition, kafka_offset
"""

STRICT_INGEST_EVENTS_SQL = _CHECKED_SQL + """,
blocked AS (SELECT topic, kafka_partition, min(kafka_offset) AS b FROM checked WHERE len(violations) > 0 GROUP BY ALL)
""" + _PARSED_SQL + """
FROM checked LEFT JOIN blocked USING (topic, kafka_partition)
WHERE len(violations) = 0 AND (b IS NULL OR kafka_offset < b)
"""

LOAD_MISSING_EVENTS_SQL = _CHECKED_SQL + _PARSED_SQL.replace("       (year(TRY_CAST(replace(replace(t_ts, 'T', ' '), 'Z', '') AS TIMESTAMP)) * 100\n        + month(TRY_CAST(replace(replace(t_ts, 'T', ' '), 'Z', '') AS TIMESTAMP)))::INTEGER AS event_month,\n", "") + """
FROM checked
WHERE len(violations) = 0
  AND lower(t_id) NOT IN (SELECT lower(event_id) FROM saas_events WHERE event_id IS NOT NULL)
"""

MESSAGE_FIELD_PROFILE_SQL = f"""
WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, any_value(value) AS value, any_value(broker_time) AS broker_time
  FROM event_messages GROUP BY ALL),
objects AS (SELECT topic, kafka_partition, kafka_offset, broker_time, value::JSON AS value FROM m
            WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
sent AS (
  SELECT topic, kafka_partition, kafka_offset, broker_time, e.key AS field,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM objects o, json_each(o.value) e),
lacking AS (
  SELECT o.topic, o.kafka_partition, o.kafka_offset, o.broker_time, f.field, 'missing' AS json_type
  FROM objects o CROSS JOIN (SELECT unnest({EVENT_COLUMNS}) AS field) f
  ANTI JOIN sent s ON s.topic = o.topic AND s.kafka_partition = o.kafka_partition AND s.kafka_offset = o.kafka_offset AND s.field = f.field)
SELECT topic, field, json_type, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       field IN {tuple(EVENT_COLUMNS)} AS expected
FROM (FROM sent UNION ALL FROM lacking) GROUP BY ALL
"""
