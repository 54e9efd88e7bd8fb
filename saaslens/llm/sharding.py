"""Contiguous, byte-balanced shards from a distributed prefix sum.

Documents are ordered by id. Every partition of that order reports its total size; the running sum
of those totals gives each partition its global offset, and the global position of a document in
bytes decides its shard: the byte range is cut at equal targets. Only one total per partition
reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saaslens.llm.common import documents, settle, utf8_bytes

RECORD_OVERHEAD = 16


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of one sorted partition and sum the sizes before each of them."""
    part = TaskContext.get().partitionId()
    rows = size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column("size")
        sums = pc.add(pc.cumulative_sum(sizes), size)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([part] * batch.num_rows, pa.int32()),
             pa.array(range(rows, rows + batch.num_rows), pa.int64()), pc.subtract(sums, sizes)],
            [*batch.schema.names, "part", "row_before", "bytes_before"])
        rows += batch.num_rows
        size = sums[-1].as_py()


def record_bytes(text: Column, overhead: int = RECORD_OVERHEAD) -> Column:
    """The size with which a document counts."""
    return utf8_bytes(text) + overhead


def text_checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def shard_at(position: Column, total: int, n_shards: int) -> Column:
    """The shard that holds a byte position before ``total``. Whole numbers only: a rounded quotient
    would put the end of a large corpus into a shard after the last."""
    scaled = position.cast("decimal(20,0)") * F.lit(n_shards).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")


def shard_by_bytes(docs: DataFrame, n_shards: int = 40, overhead: int = RECORD_OVERHEAD) -> DataFrame:
    """Deal the documents to shards: all their columns, with ``shard`` and ``slot`` (the place in the shard).

    A document counts with the UTF-8 length of its text plus ``overhead`` bytes. Shards hold
    contiguous id ranges; a document belongs to the shard in which its middle byte falls, so the
    size of a shard differs from the mean by at most one document. Slots count from 0 without gaps.

    Null ids sort first; a null text counts as empty; repeated rows each get their own slot; an
    empty table gives no rows; existing columns ``shard`` and ``slot`` are overwritten. With fewer
    documents than shards, or documents larger than a shard, some shards stay empty.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("document"),
                        record_bytes(F.col("text"), overhead).alias("size"))
    order = [F.col("document.doc_id"), text_checksum(F.col("document.text")), F.col("size")]
    counters = StructType().add("part", "integer").add("row_before", "long").add("bytes_before", "long")
    numbered = settle(
        sized.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_running_totals, StructType(sized.schema.fields + counters.fields)),
        "shard-documents")

    totals = numbered.groupBy("part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")) \
                     .orderBy("part").collect()
    total = sum(t["size"] for t in totals)
    offsets = numbered.sparkSession.createDataFrame(
        list(zip([t["part"] for t in totals],
                 accumulate([t["size"] for t in totals], initial=0),
                 accumulate([t["rows"] for t in totals], initial=0))),
        "part int, part_bytes long, part_rows long")
    middle = F.col("part_bytes") + F.col("bytes_before") + F.expr("size div 2")
    placed = (numbered.join(F.broadcast(offsets), "part")
              .withColumn("shard", shard_at(middle, total, n_shards))
              .withColumn("row", F.col("part_rows") + F.col("row_before")))
    starts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(starts), "shard")
            .select("document.*", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def run_shard_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_by_bytes(documents(spark, data_dir)).select(
        "doc_id", record_bytes(F.col("text")).alias("size"), text_checksum(F.col("text")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
