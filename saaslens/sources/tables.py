"""Table loading.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data folder. The Parquet
footer carries the schema, so nothing is inferred; filters and projections written downstream
reach the scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saaslens.session import pin_utc

# The tables this package reads: the event table, the raw stream messages, and the telemetry
# of the store that holds them.
TABLES = [
    "saas_events",
    "event_messages",
    "query_log",
    "storage_parts",
    "table_catalog",
    "replica_status",
    "replication_queue",
    "consumer_status",
    "offset_samples",
    "role_members",
    "role_privileges",
    "access_needs",
    "disks",
    "mutations",
]

# Column order of the event table (also the field order of a stream message).
EVENT_COLUMNS = [
    "event_id",
    "tenant_id",
    "user_id",
    "event_type",
    "service_name",
    "region",
    "status_code",
    "duration_ms",
    "deployment_version",
    "event_timestamp",
    "payload",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; pins the session time zone to UTC."""
    pin_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def union_hosts(per_host: dict[str, DataFrame]) -> DataFrame:
    """The same table read from several nodes, as one DataFrame tagged with a ``host`` column."""
    from functools import reduce

    from pyspark.sql import functions as F

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [df.withColumn("host", F.lit(host)) for host, df in per_host.items()])
