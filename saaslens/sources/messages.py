"""Raw stream messages: the 11-field event contract, validation and parsing.

A message value must be one JSON object holding all eleven event fields, non-null:

* ``event_id``: a UUID (8-4-4-4-12 hexadecimal digits, any letter case), as a JSON string;
* ``tenant_id`` and ``duration_ms`` in 0..4294967295, ``status_code`` in 0..65535, ``user_id`` in
  0..9223372036854775807, each written in decimal digits as a JSON number or a JSON string
  (``"125"`` is accepted, ``12.0`` or ``"NOT_A_NUMBER"`` are not);
* ``event_type``, ``service_name``, ``region``, ``deployment_version``, ``payload``: JSON strings
  (the payload is kept as text and need not be JSON);
* ``event_timestamp``: text ``YYYY-MM-DD HH:MM:SS[.fff]`` or ``YYYY-MM-DDTHH:MM:SS[.fff]Z``, a real
  UTC date-time.

Extra fields are ignored. Each message gets the sorted list of rule codes it breaks; an empty list
means valid. Everything is built-in Spark expressions: ``try_parse_json`` tells the JSON kind of
each field, ``from_json`` with all-string fields keeps each token's literal text (``12.0`` stays
``12.0``), and ``try_cast`` checks ranges and dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaslens.functions.columns import UUID_PATTERN, event_month
from saaslens.sources.tables import EVENT_COLUMNS

# Identity of a stream message.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

# Integer fields and their accepted ranges (unsigned 32-bit, unsigned 16-bit, signed 64-bit).
INTEGER_RANGES = {
    "tenant_id": (0, 4294967295),
    "user_id": (0, 9223372036854775807),
    "status_code": (0, 65535),
    "duration_ms": (0, 4294967295),
}
INTEGER_TYPES = {"tenant_id": "bigint", "user_id": "bigint", "status_code": "int", "duration_ms": "bigint"}
TEXT_FIELDS = ["event_type", "service_name", "region", "deployment_version", "payload"]

# Rule codes, in sorted order.
RULES = ["bad_timestamp", "bad_type", "bad_uuid", "missing_field", "not_json", "out_of_range"]

INTEGER_TEXT = r"^-?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z)\z"

# Put behind a value inside a list, this shows whether anything else follows the value's first object.
_END = "end of value"
_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])


def _kind(variant: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def object_parses(value: str) -> list[Column]:
    """Two parses of a value that tell whether it is one JSON object: as a variant, and as part of a list."""
    listed = F.concat(F.lit("["), F.col(value), F.lit(f', "{_END}"]'))
    return [F.try_parse_json(F.col(value)).alias("v"), F.from_json(listed, "array<string>").alias("all")]


def is_one_object(parsed: Column) -> Column:
    alone = (F.size(parsed["all"]) == 2) & (parsed["all"][1] == _END)
    return F.coalesce(F.schema_of_variant(parsed["v"]).startswith("OBJECT") & alone, F.lit(False))


def _check(parsed: Column) -> Column:
    """All rules and parsed fields of one message from its two parses, as one struct."""
    v, t = parsed["v"], parsed["t"]
    is_object = is_one_object(parsed)

    def text(f):
        return t[f]

    def is_string(f):
        return F.coalesce(_kind(v, f) == "STRING", F.lit(False))

    missing = F.lit(False)
    for f in EVENT_COLUMNS:
        missing = missing | text(f).isNull()
    bad_type = F.lit(False)
    out_of_range = F.lit(False)
    for f, (lo, hi) in INTEGER_RANGES.items():
        present = text(f).isNotNull()
        well_formed = text(f).rlike(INTEGER_TEXT)
        bad_type = bad_type | (present & ~well_formed)
        number = text(f).try_cast("decimal(38,0)")
        out_of_range = out_of_range | (present & well_formed
                                       & (number.isNull() | (number < F.lit(lo)) | (number > F.lit(hi))))
    for f in TEXT_FIELDS + ["event_id", "event_timestamp"]:
        bad_type = bad_type | (text(f).isNotNull() & ~is_string(f))
    id_text = text("event_id")
    bad_uuid = id_text.isNotNull() & is_string("event_id") & ~id_text.rlike(UUID_PATTERN)
    ts_text = text("event_timestamp")
    parsed_ts = F.when(ts_text.rlike(TIMESTAMP_TEXT), ts_text.try_cast("timestamp"))
    bad_ts = ts_text.isNotNull() & is_string("event_timestamp") & parsed_ts.isNull()

    checks = {"bad_timestamp": bad_ts, "bad_type": bad_type, "bad_uuid": bad_uuid,
              "missing_field": missing, "out_of_range": out_of_range}
    rule_list = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES if r != "not_json"]))
    violations = F.when(is_object, rule_list).otherwise(F.array(F.lit("not_json")))

    fields = [violations.alias("violations"), F.lower(id_text).alias("event_id")]
    for f in EVENT_COLUMNS[1:]:
        if f in INTEGER_TYPES:
            fields.append(text(f).try_cast(INTEGER_TYPES[f]).alias(f))
        elif f == "event_timestamp":
            fields.append(F.date_trunc("millisecond", parsed_ts).alias(f))
        else:
            fields.append(text(f).alias(f))
    return F.struct(*fields)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``violations`` (sorted rule codes), ``valid`` and the parsed event columns.

    Parsed columns are only meaningful on valid rows: ``event_id`` lower-cased, integers typed,
    ``event_timestamp`` a UTC instant truncated to milliseconds, strings verbatim, and
    ``event_month``.

    Each value is parsed into a variant (to tell the JSON kind of every field), into text fields (to
    keep every token's literal text) and as part of a list (to see text behind the object). The parses are bound once per row as
    the element of a one-element array that a ``transform`` lambda reads, so every rule reuses them.
    The checked struct leaves through ``inline`` (one output row per message): a later filter on
    ``valid`` or ``violations`` stays above the generator instead of being pushed below it, where
    it would repeat every check.
    """
    # A field that a message repeats counts once, with its last value.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parses = F.array(F.struct(*object_parses("value"), F.from_json(F.col("value"), _TEXT_SCHEMA).alias("t")))
    out = messages.select(*messages.columns, F.inline(F.transform(parses, _check)))
    return (out.withColumn("valid", F.size("violations") == 0)
               .withColumn("event_month", event_month("event_timestamp")))


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity with the number of times it was delivered.

    Redelivered copies are identical rows, so any copy stands for all. Keeping the value as an
    aggregate output (not a grouping key) also keeps later filters on the checks above the
    shuffle, so validation runs spread over the shuffle partitions.
    """
    others = [c for c in messages.columns if c not in MESSAGE_KEY]
    return (messages.groupBy(*MESSAGE_KEY)
                    .agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")))


INGESTED_COLUMNS = EVENT_COLUMNS + ["event_month"] + MESSAGE_KEY


def valid_events(validated: DataFrame) -> DataFrame:
    """Parsed event rows of the valid messages, with the month key and the message identity."""
    return validated.where(F.col("valid")).select(*INGESTED_COLUMNS)


QUARANTINE_COLUMNS = MESSAGE_KEY + ["violations", "raw_value", "broker_time"]


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Dead-letter rows: position, failing rules, the raw value byte for byte, broker time."""
    return validated.where(~F.col("valid")).select(
        *MESSAGE_KEY, "violations", F.col("value").alias("raw_value"), "broker_time")
