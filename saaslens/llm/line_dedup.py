"""Line de-duplication that can be undone document by document.

The state is a table of exact reference counts: for every long line, how many documents hold it and
which is the last of them. A line held by enough documents is common, and all documents but the last
drop it. The common lines of each shard of the table also stand in a cuckoo filter, which supports
deletion; documents test their lines against these small filters, so that only lines that may be
common travel to the exact table. Filters that are small together go to the documents; beyond that, lines
go to the filter of their shard. The number of shards follows the number of common lines. Adding and removing documents adjusts counts and filters, and the
result equals a fresh build over the documents that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import byte_map, documents, free_name, settle

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Shards double whenever a filter would hold more common lines than this on average.
LINES_PER_SHARD = 200_000
FILTER_SHARDS = 64
# Filters up to this size in all are sent to every task; larger ones stay, and the lines come to them.
MAX_FILTER_BYTES = 64_000_000
# Each filter that stays is copied to so many tasks, which share its lines: one line may be in a third of all documents.
FILTER_COPIES = 64

_LOWER = byte_map(True, lambda b: True)
_CONTINUATION = bytes(range(0x80, 0xC0))
_BLANKS = b" \t\n\x0b\x0c\r"
_REFERENCES = "high long, low long, doc_id long"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of an already lower-cased line without outer blanks; None if it is too short."""
    line = line.strip(_BLANKS)
    if len(line) < min_chars or len(line.translate(None, _CONTINUATION)) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    return [line_key(line, min_chars) for line in (text or "").encode().translate(_LOWER).split(b"\n")]


def _references(min_chars: int, filters: Broadcast | None = None, shards: int = FILTER_SHARDS):
    """Rows (high, low, doc_id) for the distinct long lines of each document, or those a filter may hold."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = None if filters is None else {shard: CuckooFilter.load(data) for shard, data in filters.value}
        for batch in batches:
            keys, owners = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = {key for key in _keys(text, min_chars) if key}
                keys.extend(found)
                owners.extend([doc_id] * len(found))
            pairs = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            owner = np.array(owners, np.int64)
            if loaded is not None:
                held = _maybe_common(loaded, pairs, shards)
                pairs, owner = pairs[held], owner[held]
            yield pd.DataFrame({"high": pairs[:, 0], "low": pairs[:, 1], "doc_id": owner})
    return scan


class CuckooFilter:
    """A set of 64-bit keys that may err towards yes: buckets of four 16-bit marks, with deletion.

    A key's mark lies in one of two buckets, each computable from the other and the mark. Keys whose
    marks find no place after many moves are kept whole in ``rest``.
    """

    SLOTS, MOVES = 4, 200

    def __init__(self, expected: int):
        size = 1 << max(2, int(np.ceil(np.log2(max(expected, 1) / (self.SLOTS * 0.8)))))
        self.table = np.zeros((size, self.SLOTS), np.uint16)
        self.rest: list[int] = []

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        marks = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = keys & np.uint64(len(self.table) - 1)
        return marks, first.astype(np.int64), self._other(first.astype(np.int64), marks)

    def _other(self, bucket, mark):
        return bucket ^ ((np.int64(0x5BD1E995) * np.asarray(mark).astype(np.int64)) & (len(self.table) - 1))

    def add(self, keys: np.ndarray) -> None:
        for key, mark, bucket, other in zip(keys, *self._places(keys)):
            for move in range(self.MOVES):
                place = next((b for b in (bucket, other) if not self.table[b].all()), None)
                if place is not None:
                    self.table[place, int(np.argmin(self.table[place]))] = mark
                    break
                slot = move % self.SLOTS
                mark, self.table[other, slot] = self.table[other, slot], mark
                bucket, other = other, int(self._other(other, mark))
            else:
                # The mark moved last has no place: rebuildable only from its bucket pair, kept whole.
                self.rest.append(int(bucket) << 16 | int(mark))

    def discard(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        for mark, bucket, other in zip(*self._places(keys)):
            for place in (bucket, other):
                slots = np.flatnonzero(self.table[place] == mark)
                if len(slots):
                    self.table[place, slots[0]] = 0
                    break
            else:
                whole = next((r for r in (int(b) << 16 | int(mark) for b in (bucket, other)) if r in self.rest), None)
                if whole is not None:
                    self.rest.remove(whole)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, bucket, other = self._places(keys)
        found = (self.table[bucket] == marks[:, None]).any(axis=1) | (self.table[other] == marks[:, None]).any(axis=1)
        if self.rest:
            found |= np.isin(bucket << 16 | marks, self.rest) | np.isin(other << 16 | marks, self.rest)
        return found

    def dump(self) -> bytes:
        return np.int64(len(self.table)).tobytes() + self.table.tobytes() + np.array(self.rest, np.int64).tobytes()

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        loaded, size = cls(1), int(np.frombuffer(data, np.int64, 1)[0])
        end = 8 + size * cls.SLOTS * 2
        loaded.table = np.frombuffer(data[8:end], np.uint16).reshape(size, cls.SLOTS).copy()
        loaded.rest = np.frombuffer(data[end:], np.int64).tolist()
        return loaded


def _maybe_common(filters: dict[int, CuckooFilter], pairs: np.ndarray, n_shards: int) -> np.ndarray:
    held, shards = np.zeros(len(pairs), bool), pairs[:, 0] & (n_shards - 1)
    for shard, members in filters.items():
        rows = np.flatnonzero(shards == shard)
        held[rows] = members.contains(pairs[rows, 1])
    return held


def _test_at_filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines that may be common, from rows sorted by shard in which each shard's filter precedes its lines."""
    at, members = None, None
    for batch in batches:
        for shard, rows in batch.groupby("shard", sort=False):
            is_filter = rows["data"].notna()
            if is_filter.any():
                at, members = shard, CuckooFilter.load(rows["data"][is_filter].iloc[0])
            lines = rows[~is_filter]
            # A shard without a filter has no common line.
            if shard == at and len(lines):
                yield lines.loc[members.contains(lines["low"].to_numpy(np.int64)), ["high", "low", "doc_id"]]


def _change_filter(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Apply the lines of one shard that became common or ceased to be; outgrown filters are rebuilt."""
    keys = changes["low"].to_numpy(np.int64)
    now, before = changes["now"].to_numpy(bool), changes["before"].to_numpy(bool)
    members = CuckooFilter.load(old["data"].iloc[0]) if len(old) else None
    if members is None or now.sum() > members.table.size * 0.85:
        members = CuckooFilter(int(now.sum()))
        members.add(keys[now])
    else:
        members.discard(keys[before & ~now])
        members.add(keys[now & ~before])
    return pd.DataFrame({"shard": [key[0]], "data": [members.dump()]})


@dataclass(frozen=True)
class LineIndex:
    """Reference counts (high, low, n_docs, last_doc) and the cuckoo filters (shard, data) over them.

    Documents without an id take no part. A document is one row; a repeated row counts again.
    """

    counts: DataFrame
    filters: DataFrame
    min_chars: int = MIN_CHARS
    min_documents: int = MIN_DOCUMENTS
    shards: int = FILTER_SHARDS

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
        spark = docs.sparkSession
        return cls(spark.createDataFrame([], "high long, low long, n_docs long, last_doc long"),
                   spark.createDataFrame([], "shard int, data binary"), min_chars, min_documents).add(docs)

    @staticmethod
    def _shard(shards: int) -> Column:
        return F.col("high").bitwiseAND(shards - 1).cast("int").alias("shard")

    def _lines(self, docs: DataFrame, filters: Broadcast | None = None) -> DataFrame:
        """The distinct long lines of every document with an id; with filters, only those that may be common."""
        return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .mapInPandas(_references(self.min_chars, filters, self.shards), _REFERENCES))

    def _maybe_common_lines(self, docs: DataFrame) -> DataFrame:
        size = self.filters.agg(F.sum(F.octet_length("data"))).first()[0] or 0
        if size <= MAX_FILTER_BYTES:
            return self._lines(docs, docs.sparkSession.sparkContext.broadcast([tuple(row) for row in self.filters.collect()]))
        lines = self._lines(docs).select(self._shard(self.shards), F.pmod("doc_id", F.lit(FILTER_COPIES)).cast("int").alias("copy"),
                                         F.lit(None).cast("binary").alias("data"), "high", "low", "doc_id")
        # Zeros, not nulls: pandas would turn the 64-bit keys beside a null into floats.
        filters = self.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(FILTER_COPIES - 1))).alias("copy"), "data",
                                      *[F.lit(0).cast("long").alias(c) for c in ("high", "low", "doc_id")])
        return (lines.unionByName(filters).repartition("shard", "copy")
                .sortWithinPartitions("shard", "copy", F.col("data").isNull())
                .mapInPandas(_test_at_filters, _REFERENCES))

    def _count(self, docs: DataFrame) -> DataFrame:
        lines = self._lines(docs)
        return lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))

    def _updated(self, merged: DataFrame) -> LineIndex:
        """Settle rows (high, low, n_docs, last_doc, n_before) and bring the filters up to date."""
        merged = settle(merged, "line-counts")
        common = F.col("n_docs") >= self.min_documents
        was_common = F.col("n_before") >= self.min_documents
        shards, n_common = self.shards, merged.where(common).count()
        while shards * LINES_PER_SHARD < n_common:
            shards *= 2
        changes = merged.where(common | was_common).select(
            self._shard(shards), "low", common.alias("now"), was_common.alias("before"))
        # With more shards, every filter is built anew.
        old = self.filters if shards == self.shards else self.filters.limit(0)
        filters = (old.groupBy("shard").cogroup(changes.groupBy("shard"))
                   .applyInPandas(_change_filter, "shard int, data binary"))
        return replace(self, counts=merged.where("n_docs > 0").drop("n_before"), filters=settle(filters, "line-filters"), shards=shards)

    def add(self, docs: DataFrame) -> LineIndex:
        """Take in documents that the index does not hold."""
        old = self.counts.withColumn("n_before", F.col("n_docs"))
        new = self._count(docs).withColumn("n_before", F.lit(0).cast("long"))
        return self._updated(old.unionByName(new).groupBy("high", "low").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"), F.sum("n_before").alias("n_before")))

    def remove(self, docs: DataFrame, remaining: DataFrame) -> LineIndex:
        """Take out documents; ``remaining`` are those that stay, read only to find the last holder of
        lines that lost theirs."""
        gone = self._count(docs).withColumnsRenamed({"n_docs": "n_gone", "last_doc": "last_gone"})
        left = settle(self.counts.join(gone, ["high", "low"], "left")
                      .select("high", "low", (F.col("n_docs") - F.coalesce("n_gone", F.lit(0))).alias("n_docs"), "last_doc",
                              F.col("n_docs").alias("n_before"),
                              F.coalesce(F.col("last_gone") == F.col("last_doc"), F.lit(False)).alias("lost")), "line-removal")
        lost = left.where("lost and n_docs > 0").select("high", "low")
        found = (self._lines(remaining)
                 .join(lost, ["high", "low"], "left_semi").groupBy("high", "low").agg(F.max("doc_id").alias("found")))
        return self._updated(left.join(found, ["high", "low"], "left")
                             .select("high", "low", "n_docs", F.coalesce("found", "last_doc").alias("last_doc"), "n_before"))

    def drop_common_lines(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from every document but the last that holds them.

        Adds ``kept_text`` (the other lines, joined by line feeds), ``n_lines`` before and ``n_dropped``;
        existing columns of these names are replaced. A null or empty text is one empty line; an empty
        table stays empty.
        """
        dropping, drops, rewritten = (free_name(docs, name) for name in ("dropping_doc", "drops", "rewritten"))
        common = self.counts.where(F.col("n_docs") >= self.min_documents)
        dropped_lines = (self._maybe_common_lines(docs).join(common, ["high", "low"]).where("doc_id < last_doc")
                         .groupBy(F.col("doc_id").alias(dropping)).agg(F.collect_set(F.struct("high", "low")).alias(drops)))
        min_chars = self.min_chars

        @F.pandas_udf("kept_text string, n_lines long, n_dropped long")
        def rewrite(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
            rows = []
            for text, drop in zip(texts, dropped):
                lines = (text or "").split("\n")
                total = len(lines)
                if drop is not None and len(drop):
                    keys = {np.array([d["high"], d["low"]], "<i8").tobytes() for d in drop}
                    lines = [line for line, key in zip(lines, _keys(text, min_chars)) if key not in keys]
                rows.append(("\n".join(lines), total, total - len(lines)))
            return pd.DataFrame(rows, columns=["kept_text", "n_lines", "n_dropped"])

        kept = docs.columns
        return (docs.join(dropped_lines, F.col("doc_id").cast("long") == F.col(dropping), "left")
                .withColumn(rewritten, rewrite("text", drops))
                .select(*[c for c in kept if c not in ("kept_text", "n_lines", "n_dropped")], f"{rewritten}.*"))


def run_drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long lines that at least five documents share."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return LineIndex.build(docs).drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
