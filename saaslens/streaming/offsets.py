"""Which stream messages a job has already taken in: one bit for every offset.

Offsets of a stream partition fall into blocks of 32,768; a block's bits are one small binary value. The
set is exact however messages are cut into batches, needs no order, and a redelivered old message reads
back the bits of its block instead of the data that was written from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.sources import files

BLOCK_BITS = 15
SEEN_SCHEMA = "topic string, kafka_partition int, block bigint, seen binary"
SNAPSHOT_EVERY = 64
_BLOCK = ["topic", "kafka_partition", "block"]


def _block() -> Column:
    return F.shiftright("kafka_offset", BLOCK_BITS).alias("block")


def _place() -> Column:
    return F.col("kafka_offset").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def offsets_of(messages: DataFrame) -> DataFrame:
    """The offsets of all messages as rows of ``SEEN_SCHEMA``."""
    return messages.groupBy("topic", "kafka_partition", _block()).agg(F.bitmap_construct_agg(_place()).alias("seen"))


def unseen(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """The messages whose offset is not in ``seen`` (which may list a block several times)."""
    blocks = messages.select("topic", "kafka_partition", _block()).distinct()
    known = (seen.join(blocks, _BLOCK, "left_semi").groupBy(*_BLOCK).agg(F.bitmap_or_agg("seen").alias("seen")))
    place = _place()
    byte = F.conv(F.hex(F.substring("seen", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    taken = F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return (messages.withColumn("block", _block()).join(known, _BLOCK, "left")
            .where(F.col("seen").isNull() | ~taken).select(*messages.columns))


class OffsetLedger:
    """The offsets that a table holds, kept in a folder beside it, for one writer at a time.

    Every append has a number. Its offsets are written as ``open-<number>`` before the table's own files and
    renamed to ``done-<number>`` after them. An append that was cut off leaves its entry open; the next one
    looks up in the table which of those offsets arrived. Once in a while ``all-<number>`` sums up all entries
    so far, so that few of them are read. ``positions`` reads the topic, partition and offset of the table's rows.
    """

    def __init__(self, spark: SparkSession, path: str, positions: Callable[[], DataFrame]):
        self.spark, self.path, self.positions = spark, path.rstrip("/"), positions

    def _numbers(self, kind: str) -> list[int]:
        return sorted(int(name.rsplit("-", 1)[1]) for name in files.names(self.spark, self.path) if name.startswith(f"{kind}-"))

    def _entry(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}-{number}"

    def _add(self, kind: str, number: int, offsets: DataFrame) -> None:
        staging = files.staging_path(self.path, files.run_id())
        offsets.write.parquet(staging)
        files.rename(self.spark, staging, self._entry(kind, number))

    def _settle(self) -> None:
        """Close the entries of appends that were cut off with what the table holds of them."""
        if not files.exists(self.spark, self.path):
            self._add("done", 0, offsets_of(self.positions()))
        for number in set(self._numbers("open")) - set(self._numbers("done")):
            blocks = self.spark.read.schema(SEEN_SCHEMA).parquet(self._entry("open", number)).select(*_BLOCK).distinct()
            arrived = self.positions().withColumn("block", _block()).join(blocks, _BLOCK, "left_semi")
            self._add("done", number, offsets_of(arrived))

    def taken(self) -> DataFrame:
        """The offsets in the table, as rows of ``SEEN_SCHEMA``."""
        self._settle()
        summed = self._numbers("all")[-1:]
        later = [n for n in self._numbers("done") if not summed or n > summed[0]]
        entries = [self._entry("all", n) for n in summed] + [self._entry("done", n) for n in later]
        return self.spark.read.schema(SEEN_SCHEMA).parquet(*entries)

    def append(self, rows: DataFrame, write: Callable[[DataFrame], None]) -> None:
        """Call ``write`` with those of ``rows`` whose offset the table lacks."""
        new = unseen(rows, self.taken())
        number = self._numbers("done")[-1] + 1
        self._add("open", number, offsets_of(new))
        if not self.spark.read.schema(SEEN_SCHEMA).parquet(self._entry("open", number)).isEmpty():
            write(new)
        files.rename(self.spark, self._entry("open", number), self._entry("done", number))
        if number % SNAPSHOT_EVERY == 0:
            self._add("all", number, self.taken().groupBy(*_BLOCK).agg(F.bitmap_or_agg("seen").alias("seen")))
