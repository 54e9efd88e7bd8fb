"""Resampling documents so that their words resemble those of a target corpus.

Every run of words is a feature and falls into one of ``BUCKETS`` buckets. A bucket's gain says how much
more often the target has it than the documents; a document's weight is the mean gain of its features.

The weights are sums of whole numbers, taken bit by bit: plane i of a document holds bit i of all its
bucket counts, plane j of the gains holds bit j of all gains. The buckets in which both planes have a
bit add 2^(i+j) each, so an AND and a count of bits replace the products. Drawing without replacement
then takes the highest weights after adding random noise that depends only on the document's id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import documents, settle
from saaslens.llm.decontamination import word_blocks
from saaslens.sources.tables import read_table

BUCKETS = 10_000
# Gains are thousandths of a natural logarithm, in two's complement. Their size is below 1000 ln(2^64).
GAIN_BITS = 17
# Documents whose planes are compared at once.
GROUP_DOCUMENTS = 64
_PADDED = -BUCKETS % 64 + BUCKETS

IMPORTANCE = "n_words long, n_features long, weight long"


def count_features(text: str | None, max_words: int) -> tuple[int, np.ndarray]:
    """Words of a text, and how many runs of 1 to ``max_words`` consecutive words fall into each bucket."""
    counts, n_words, before = np.zeros(_PADDED, np.int64), 0, []
    for words in word_blocks(text):
        n_words += len(words)
        joined = before + words
        for size in range(1, max_words + 1):
            # Only runs that end in this block; the others were counted with the one before.
            run = joined[max(0, len(before) - size + 1):]
            features = run if size == 1 else map(b" ".join, zip(*(run[i:] for i in range(size))))
            hashes = np.fromiter(map(crc32, features), np.uint32)
            counts += np.bincount(hashes % BUCKETS, minlength=_PADDED)
        before = joined[len(joined) - max_words + 1:] if max_words > 1 else []
    return n_words, counts


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes of ``bits`` lowest bits of each row of whole numbers, 64 buckets to a machine word."""
    planes = [np.packbits((values >> bit & 1).astype(np.uint8), axis=-1, bitorder="little") for bit in range(bits)]
    return np.stack(planes, axis=-2).view(np.uint64)


def weighted_sums(counts: np.ndarray, gain_planes: np.ndarray) -> np.ndarray:
    """The exact sum of count times gain for every row of counts."""
    counted = bit_planes(counts, int(counts.max(initial=0)).bit_length() or 1)
    sums = np.zeros(len(counts), np.int64)
    for j, gains in enumerate(gain_planes):
        common = np.bitwise_count(counted & gains).sum(axis=-1, dtype=np.int64)
        plane = (common << np.arange(counted.shape[1])).sum(axis=-1) << j
        sums += -plane if j == len(gain_planes) - 1 else plane
    return sums


def corpus_counts(docs: DataFrame, max_words: int) -> np.ndarray:
    """Features of all texts per bucket. One row per bucket and partition is shuffled, one per bucket collected."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_PADDED, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += count_features(text, max_words)[1]
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used.astype(np.int32), "n": total[used]})

    table = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        table[row[0]] = row[1]
    return table


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both smoothed shares, rounded down."""
    in_target, in_corpus = float(target.sum()) + len(target), float(corpus.sum()) + len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, max_words: int = 1, into: str = "importance") -> DataFrame:
    """Add a struct of ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down) to every document.

    A text that is null or has no word has no features and weight 0; repeated rows count, and are weighed,
    each; empty tables give the smoothed shares of nothing. An existing column ``into`` is replaced.
    """
    gains = np.zeros(_PADDED, np.int64)
    gains[:BUCKETS] = bucket_gains(corpus_counts(target, max_words), corpus_counts(docs, max_words))
    shared = docs.sparkSession.sparkContext.broadcast(bit_planes(gains, GAIN_BITS))

    @F.pandas_udf(IMPORTANCE)
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for start in range(0, len(texts), GROUP_DOCUMENTS):
            n_words, counts = zip(*(count_features(text, max_words) for text in texts[start:start + GROUP_DOCUMENTS]))
            counts = np.stack(counts)
            features = counts.sum(axis=1)
            parts.append(pd.DataFrame({"n_words": n_words, "n_features": features,
                                       "weight": weighted_sums(counts, shared.value) // np.maximum(features, 1)}))
        return pd.concat(parts) if parts else pd.DataFrame({"n_words": [], "n_features": [], "weight": []}, dtype=np.int64)

    return docs.withColumn(into, weigh.asNondeterministic()(F.col("text")))


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a hash of the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.log(-F.log((drawn + 0.5) / 4294967296.0)) * -1000).cast("long")


def draw_documents(weighed: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
                   importance: str = "importance") -> DataFrame:
    """Rank the documents drawn: ``score`` and ``rank`` join the fields of the ``importance`` struct.

    Of all documents with at least ``min_words`` words, ``percent`` in 100 are drawn, highest score first
    and the smaller id among equals; the others keep a null rank. Hand over only the columns that the
    result needs, as all of them are sorted.

    Documents without an id share the noise of an empty id; rows that repeat an id take ranks of their own.
    """
    kept = [c for c in weighed.columns if c != importance]
    found = F.col(f"`{importance}`")
    scored = settle(weighed.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("document"), found.alias("importance"),
                                   (found["weight"] + _noise(F.col("doc_id"), seed)).alias("score")), "resampling-scores")
    enough = F.col("importance.n_words") >= min_words
    quota = scored.where(enough).count() * percent // 100

    # Number the sorted rows: the high bits of the row number name the partition, the low 33 count inside it.
    order = [(~enough).asc(), F.col("score").desc(), F.col("document.doc_id").asc()]
    numbered = settle(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("place", F.monotonically_increasing_id()), "resampling-order")
    part = F.shiftright("place", 33)
    sizes = numbered.groupBy(part.alias("part")).count().orderBy("part").collect()
    offsets = weighed.sparkSession.createDataFrame(
        list(zip([s["part"] for s in sizes], accumulate([s["count"] for s in sizes], initial=1))), "part long, first_rank long")
    rank = F.col("first_rank") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (numbered.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select("document.*", F.struct("importance.*", "score", F.when(rank <= quota, rank).alias("rank")).alias(importance)))


def run_resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents weighed against the benchmark's words, a tenth of them drawn."""
    weighed = weigh_documents(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return draw_documents(weighed.drop("text")).select(
        "doc_id", "importance.n_features", "importance.weight", "importance.score", "importance.rank")
