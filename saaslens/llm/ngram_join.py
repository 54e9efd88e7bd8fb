"""Jaccard self-join of documents on word n-grams: a prefix join over groups.

Two sets can only reach the threshold if they share one of their first few n-grams in any common order,
so only such prefixes are compared; rare n-grams come first, which keeps their lists short. Documents with
equal sets count once, and documents with an equal prefix and size form one group. Groups that share a
prefix n-gram and whose sizes are compatible become candidates; their members are then compared in full.
N-grams that stand in many prefixes only count in twos: one alone would chain unrelated documents to families
that grow with the corpus. Large families of near copies are compared block by block, and only one link per
document leaves a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.llm.common import byte_map, documents, settle
from saaslens.llm.components import connected_components, local_roots

# Cells of the frequency sketch that orders the n-grams; four bytes each go to every task.
SKETCH_CELLS = 1 << 20
_SKETCH_CHUNK = 1 << 12
# N-grams in at most so many prefixes form pairs of groups; more frequent ones only together with a second one.
PAIRED_HOLDERS = 128
# All pairs of a document's frequent n-grams are looked up if it has at most so many.
PAIRED_GRAMS = 64
BLOCK_DOCUMENTS = 500
# Tables of up to so many ids go to the tasks that read the texts or prefixes; larger ones are shuffled.
BROADCAST_DOCUMENTS = 2_000_000
_COLUMNS = 4_096
_SPARSE_HOLDERS = 48

_LOWER = byte_map(True, lambda b: True)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def ngram_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams; a shorter text is one n-gram."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        grams = (grams ^ codes[k:len(codes) - size + k + 1]) * _MIX
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _sketch(n: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, cells = WordHashes(), np.zeros(SKETCH_CELLS, np.int32)
        for batch in batches:
            for text in batch["text"]:
                cells[(ngram_set(text, n, hashes) & np.uint64(SKETCH_CELLS - 1)).astype(np.int64)] += 1
        yield pd.DataFrame({"chunk": range(SKETCH_CELLS // _SKETCH_CHUNK),
                            "counts": [c.tobytes() for c in cells.reshape(-1, _SKETCH_CHUNK)]})
    return count


def _sum_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch["chunk"], batch["counts"]):
            totals.setdefault(chunk, np.zeros(_SKETCH_CHUNK, np.int64))
            totals[chunk] += np.frombuffer(counts, np.int32)
    yield pd.DataFrame({"chunk": list(totals), "counts": [total.tobytes() for total in totals.values()]})


def ngram_order(docs: DataFrame, n: int) -> np.ndarray:
    """How common the n-grams of each sketch cell are: 0 for chance, then the logarithm of the excess.

    The sketch counts all documents and has a fixed size, whatever the input.
    """
    chunks = (docs.select("text").mapInPandas(_sketch(n), "chunk int, counts binary")
              .repartition("chunk").mapInPandas(_sum_chunks, "chunk int, counts binary").collect())
    counts = np.zeros((SKETCH_CELLS // _SKETCH_CHUNK, _SKETCH_CHUNK), np.int64)
    for row in chunks:
        counts[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    mean = counts.mean()
    excess = counts.ravel() - mean - 3 * np.sqrt(mean)
    return np.where(excess > 1, 1 + np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)


def _profiles(n: int, percent: int, shared_order):
    """Per document: size and key of its set, and the prefix, its key and the place in the common order where it ends.

    Similar sets share two n-grams of such prefixes, unless one is all that they need.
    """
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, order = WordHashes(), shared_order.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = ngram_set(text, n, hashes)
                level = order[(grams & np.uint64(SKETCH_CELLS - 1)).astype(np.int64)]
                length = min(len(grams), len(grams) - (percent * len(grams) + 99) // 100 + 2)
                chosen = np.lexsort((grams, level))[:length]
                prefix = grams[chosen]
                end = int(level[chosen[-1]]) << 56 | int(prefix[-1]) >> 8 if length else 0
                rows.append((doc_id, len(grams), hashlib.blake2b(grams.tobytes(), digest_size=16).digest(),
                             hashlib.blake2b(prefix.tobytes(), digest_size=16).digest(), prefix.astype(np.int64), end))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "prefix_key", "prefix", "prefix_end"])
    return profile


def _sets(n: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield batch.drop(columns="text").assign(grams=[ngram_set(t, n, hashes).astype(np.int64) for t in batch["text"]])
    return build


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections (the diagonal stays empty).

    N-grams of few sets are counted pair by pair, the others by products of 0/1 matrices.
    """
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    total = np.zeros((len(sets), len(sets)), np.float32)

    few = (counts[codes] > 1) & (counts[codes] <= _SPARSE_HOLDERS)
    few_owners, few_codes = owners[few], codes[few]
    for step in range(1, _SPARSE_HOLDERS):
        same = np.flatnonzero(few_codes[step:] == few_codes[:-step])
        if not len(same):
            break
        np.add.at(total, (few_owners[same], few_owners[same + step]), 1)
    total += total.T

    many = counts[codes] > _SPARSE_HOLDERS
    owners, codes = owners[many], (np.cumsum(counts > _SPARSE_HOLDERS) - 1)[codes[many]]
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, _COLUMNS):
        low, high = np.searchsorted(codes, [first, first + _COLUMNS])
        table = np.zeros((len(sets), int(codes[high - 1]) - first + 1), np.float32)
        table[owners[low:high], codes[low:high] - first] = 1
        total += table @ table.T
    np.fill_diagonal(total, 0)
    return total


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose intersection is at least ``percent`` of their union."""
    common, sizes = overlaps(sets), np.array([len(s) for s in sets], np.int64)
    left, right = np.nonzero(common * 100 >= percent * np.maximum(sizes[:, None], sizes[None, :]).astype(np.float32))
    both = common[left, right].astype(np.int64)
    close = 100 * both >= percent * (sizes[left] + sizes[right] - both)
    return left[close], right[close]


def _verify(percent: int):
    """Compare the members of two blocks of a family, and link each to the first of its component."""
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        roots = local_roots(len(rows), *similar_pairs(rows["grams"].tolist(), percent))
        linked = np.flatnonzero(roots != np.arange(len(rows)))
        ids = rows["doc_id"].to_numpy(np.int64)
        return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})
    return verify


def broadcast_if_small(settled: DataFrame) -> DataFrame:
    """Mark a written table of ids for broadcast if its counted rows allow it."""
    return F.broadcast(settled) if settled.count() <= BROADCAST_DOCUMENTS else settled


def _families(groups: DataFrame, percent: int) -> DataFrame:
    """Edges between groups of (group_id, n_shingles, prefix, prefix_end) that may hold similar documents.

    For n-grams in few prefixes, group pairs are counted. Up to the end of the prefix that ends first, all
    common n-grams are known, but for those in many prefixes; with everything after it, they must reach the
    overlap that the threshold needs. Groups that share only n-grams in many prefixes are left to
    ``_frequent_families``.
    """
    lists = groups.select("group_id", "n_shingles", "prefix_end", F.explode("prefix").alias("gram"))
    shared = settle(lists.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("holders > 1"),
                    "ngram-shared")
    frequent = settle(shared.where(F.col("holders") > PAIRED_HOLDERS).groupBy("group_id", "n_shingles")
                      .agg(F.array_sort(F.collect_set("gram")).alias("grams")), "ngram-frequent")

    hidden = broadcast_if_small(frequent.select("group_id", F.size("grams").alias("hidden")))
    few = (shared.where(F.col("holders") <= PAIRED_HOLDERS).drop("holders").join(hidden, "group_id", "left")
           .withColumn("hidden", F.coalesce("hidden", F.lit(0))))
    other = few.select("gram", *[F.col(c).alias(f"{c}_2") for c in ("group_id", "n_shingles", "prefix_end", "hidden")])
    pairs = (few.join(other, "gram").where(_in_order(percent))
             .withColumn("first_size", F.when(F.col("prefix_end") <= F.col("prefix_end_2"), F.col("n_shingles"))
                         .otherwise(F.col("n_shingles_2")))
             .groupBy(F.col("group_id").alias("a"), F.col("group_id_2").alias("b"), "n_shingles", "n_shingles_2", "first_size",
                      F.least("hidden", "hidden_2").alias("hidden"))
             .agg(F.count(F.lit(1)).alias("common")))
    behind = F.greatest(F.ceil(F.col("first_size") * percent / 100) - 2, F.lit(0))
    reachable = F.col("common") + F.col("hidden") + behind
    likely = pairs.where(reachable * (100 + percent) >= (F.col("n_shingles") + F.col("n_shingles_2")) * percent)
    return likely.select("a", "b").unionByName(_frequent_families(frequent, percent))


def _in_order(percent: int) -> Column:
    """Whether a pair has the smaller group first, and sizes that allow it to be similar."""
    return (F.expr("n_shingles < n_shingles_2 or n_shingles = n_shingles_2 and group_id < group_id_2")
            & (F.col("n_shingles") * 100 >= F.col("n_shingles_2") * percent))


def _frequent_families(frequent: DataFrame, percent: int) -> DataFrame:
    """Edges between groups that share frequent n-grams: (group_id, n_shingles, grams), ``grams`` in order.

    One common n-gram says little, and to connect all that share it would chain most of a large corpus. So groups
    must share two, unless one is all they need. Only n-grams of a group that has very many frequent ones stand
    alone. What few groups share gives pairs. What many share comes from large families of near copies: these
    groups are sorted by size, and all between two gaps that break the size condition are connected.
    """
    crowded = F.size("grams") > PAIRED_GRAMS
    entries = frequent.select("group_id", "n_shingles", "grams", F.posexplode("grams").alias("place", "gram"))
    alone = F.max(crowded | (F.col("n_shingles") * percent <= 100)).over(Window.partitionBy("gram"))
    seconds = F.slice("grams", F.col("place") + 2, F.size("grams"))
    lists = (entries.withColumn("alone", alone)
             .select("group_id", "n_shingles", "gram", F.explode(F.when(F.col("alone"), F.array("gram")).otherwise(seconds)).alias("second")))
    shared = settle(lists.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("gram", "second"))).where("holders > 1"),
                    "ngram-frequent-pairs")

    few = shared.where(F.col("holders") <= PAIRED_HOLDERS)
    other = few.select("gram", "second", F.col("group_id").alias("group_id_2"), F.col("n_shingles").alias("n_shingles_2"))
    likely = (few.join(other, ["gram", "second"]).where(_in_order(percent))
              .select(F.col("group_id").alias("a"), F.col("group_id_2").alias("b")))

    by_size = Window.partitionBy("gram", "second").orderBy("n_shingles", "group_id")
    fits = F.lag("n_shingles").over(by_size) * 100 >= F.col("n_shingles") * percent
    starts = (shared.where(F.col("holders") > PAIRED_HOLDERS)
              .select("gram", "second", "group_id", "n_shingles", F.when(fits, None).otherwise(F.col("group_id")).alias("start")))
    run = F.last("start", ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    chained = starts.select(F.col("group_id").alias("a"), run.alias("b")).where("a != b")
    return likely.unionByName(chained).distinct()


def join_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Find the components of documents whose n-gram sets overlap by at least ``percent`` of their union.

    Returns (doc_id, n_shingles, component_id): the size of the document's set of distinct word n-grams and
    the smallest document id reachable by links, itself included. Words are separated by ASCII white space,
    and A-Z are lower-cased. A text with fewer than n words is one n-gram; a null or empty text has none and
    links with nothing. Equal texts link at once. Rows without an id are left out; a repeated id
    is one document per row. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = docs.sparkSession.sparkContext.broadcast(ngram_order(docs, n))
    profiles = settle(docs.mapInPandas(
        _profiles(n, percent, order),
        "doc_id long, n_shingles long, set_key binary, prefix_key binary, prefix array<long>, prefix_end long"), "ngram-profiles")

    sets = settle(profiles.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("prefix_key").alias("prefix_key")),
        "ngram-sets")
    groups = settle(sets.groupBy("n_shingles", "prefix_key").agg(F.min("first_id").alias("group_id")), "ngram-groups")
    groups = broadcast_if_small(groups)
    prefixes = profiles.select(F.col("doc_id").alias("group_id"), "prefix", "prefix_end")
    family_edges = settle(_families(groups.join(prefixes, "group_id"), percent), "ngram-candidates")
    in_group = (sets.join(groups, ["n_shingles", "prefix_key"]).where("first_id != group_id")
                .select(F.col("first_id").alias("a"), F.col("group_id").alias("b")))
    members = connected_components(family_edges.unionByName(in_group)).withColumnsRenamed(
        {"node": "doc_id", "component": "family"})

    # Large families are cut into strata of two neighbouring size classes: documents further apart in
    # size cannot be similar.
    families = members.groupBy("family").agg((F.count(F.lit(1)) > BLOCK_DOCUMENTS).alias("large"))
    size_class = F.floor(F.log("n_shingles") / (1.001 * math.log(100 / percent))).cast("int")
    strata = F.when(F.col("large"), F.array(size_class, size_class - 1)).otherwise(F.array(F.lit(0)))
    layered = (members.join(sets.select(F.col("first_id").alias("doc_id"), "n_shingles"), "doc_id").join(families, "family")
               .select("doc_id", "family", F.explode(strata).alias("stratum")))
    sizes = layered.groupBy("family", "stratum").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = layered.join(sizes, ["family", "stratum"]).withColumn("block", block)
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    placed = broadcast_if_small(settle(placed, "ngram-families"))
    links = (docs.join(placed, "doc_id")
             .select("doc_id", "text", "family", "stratum", pairs.alias("pairs"))
             .mapInPandas(_sets(n), "doc_id long, family long, stratum int, pairs array<struct<low: int, high: int>>, grams array<long>")
             .select("doc_id", "family", "stratum", "grams", F.inline("pairs"))
             .groupBy("family", "stratum", "low", "high").applyInPandas(_verify(percent), "a long, b long"))
    components = connected_components(links).withColumnRenamed("node", "first_id")

    by_set = (sets.join(components, "first_id", "left")
              .select("set_key", F.coalesce("component", "first_id").alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def run_join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents over 4-word shingles at a similarity of 0.85."""
    return join_documents(documents(spark, data_dir), n=4, percent=85)
