"""Recovery of strict stream loading: skip what stops it, load what waits behind, and report every stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.session import new_work_path
from saaslens.sources.tables import read_table
from saaslens.streaming.ingest import ingest_batch, read_events, read_quarantine
from saaslens.streaming.offsets import BLOCK_BITS

_SERIES = ["topic", "kafka_partition"]
_BLOCK = [*_SERIES, "block"]


def find_stops(messages: DataFrame) -> DataFrame:
    """Every run of invalid messages that follow each other in a stream partition.

    ``messages`` has the position of each message once, and ``violations``: null or empty if it is valid.
    Offsets are handled in blocks. A block's sums say how many messages, and how many valid ones, come
    before it, so a busy partition is spread over many tasks and a run goes on across block borders:
    its messages are those with equally many valid ones before them.
    """
    invalid = F.coalesce(F.size("violations") > 0, F.lit(False))
    placed = messages.select(*_SERIES, "kafka_offset", "violations", (~invalid).cast("long").alias("valid"),
                             F.shiftright("kafka_offset", BLOCK_BITS).alias("block"))
    before = Window.partitionBy(*_SERIES).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    series = Window.partitionBy(*_SERIES)
    sums = placed.groupBy(*_BLOCK).agg(F.count(F.lit(1)).alias("n"), F.sum("valid").alias("good"))
    blocks = sums.select(*_BLOCK, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "good")),
                         F.sum("n").over(series).alias("n_all"), F.sum("good").over(series).alias("good_all"))
    inside = Window.partitionBy(*_BLOCK).orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (placed.withColumn("place", F.count(F.lit(1)).over(inside)).withColumn("good", F.sum("valid").over(inside))
               .where("valid = 0").join(blocks, _BLOCK)
               .withColumn("good", F.col("good") + F.col("good_before"))
               .withColumn("waiting", F.col("n_all") - F.col("n_before") - F.col("place") + 1))
    runs = (counted.groupBy(*_SERIES, "good", "good_all")
            .agg(F.min("kafka_offset").alias("blocked_offset"), (F.max("kafka_offset") + 1).alias("resume_offset"),
                 F.count(F.lit(1)).alias("skipped_messages"), F.max("waiting").alias("waiting_messages"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("violations")))).alias("violations"))
            .withColumn("block", F.shiftright("blocked_offset", BLOCK_BITS)))

    # The next stop is in the same block, or the first one of the next block that has any.
    firsts = (runs.groupBy(*_BLOCK).agg(F.min("good").alias("first"))
              .select(*_BLOCK, F.lead("first").over(Window.partitionBy(*_SERIES).orderBy("block")).alias("later")))
    following = F.lead("good").over(Window.partitionBy(*_BLOCK).orderBy("blocked_offset"))
    loaded = F.coalesce("following", "later", "good_all") - F.col("good")
    return (runs.withColumn("following", following).join(firsts, _BLOCK)
            .select(*_SERIES, "blocked_offset", "resume_offset", "skipped_messages", "violations", "waiting_messages",
                    loaded.alias("loaded_messages")))


def recover_blocked_partitions(messages: DataFrame, events_path: str, skipped_path: str) -> DataFrame:
    """Load every valid message that the event table lacks, keep the others aside, and return all stops.

    Skipped messages keep their position, raw value and violations at ``skipped_path``. Messages are
    checked once; a repeated run adds nothing. The stops are found in what was written.
    """
    ingest_batch(messages, events_path, skipped_path)
    spark = messages.sparkSession
    position = [*_SERIES, "kafka_offset"]
    loaded = read_events(spark, events_path).select(*position, F.lit(None).cast("array<string>").alias("violations"))
    return find_stops(loaded.unionByName(read_quarantine(spark, skipped_path).select(*position, "violations")))


def run_recover_blocked_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stops of the landed messages, recovered into a new event table."""
    work = new_work_path(spark, "stream-recovery")
    return recover_blocked_partitions(read_table(spark, data_dir, "event_messages"), f"{work}/events", f"{work}/skipped")
