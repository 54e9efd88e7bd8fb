"""A corpus pipeline: from raw documents to balanced shards of a training mixture.

Every stage is a function of (spark, docs, data folder). Its result is written and read again before the
next one, so a stage that fails is repeated from files, and rows drawn once stay drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import documents, settle
from saaslens.llm.decontamination import is_contaminated, mark_passages
from saaslens.llm.language_mixture import UNDETERMINED, detect_documents
from saaslens.llm.ngram_join import broadcast_if_small, join_documents
from saaslens.llm.sharding import shard_by_bytes
from saaslens.llm.source_mixture import mix_sources
from saaslens.session import new_work_path
from saaslens.sources.files import remove_own
from saaslens.sources.tables import read_table

# A document stays if one language has at least this share of its text.
MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those in which no language prevails."""
    found = detect_documents(docs, into="detected_language")
    return (found.where((F.col("detected_language.lang_pred") != UNDETERMINED)
                        & (F.col("detected_language.score") >= MIN_LANGUAGE_SHARE))
            .select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component (5-word shingles, 0.8).

    Of rows that repeat an id one stays; rows without an id are not compared and stay. Only ids are shuffled:
    most documents stay as they are, and the ids of the others are few enough to go to the tasks that read the texts.
    """
    ids = join_documents(docs).groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept"),
                                                     F.count(F.lit(1)).alias("n"))
    others = settle(ids.where("not kept or n > 1"), "near-copies")
    repeated = others.where("kept").select("doc_id")
    return (docs.join(broadcast_if_small(others.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
            .unionByName(docs.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth consists of benchmark passages."""
    marked = mark_passages(docs, read_table(spark, data_dir, "benchmark"), into="benchmark_passages")
    return marked.where(~is_contaminated(F.col("benchmark_passages"))).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat every document as often as the mixture takes it; those it does not take go."""
    mixed = mix_sources(docs, into="source_mixture")
    return mixed.select(*docs.columns, F.explode("source_mixture.draws").alias("mixture_draw")).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document of the mixture in one of 40 shards of nearly equal bytes."""
    return shard_by_bytes(docs)


STAGES = [
    ("identify languages", keep_identified_languages),
    ("drop near copies", drop_near_copies),
    ("drop benchmark text", drop_contaminated),
    ("mix sources", mix_to_target_weights),
    ("assign shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's documents are removed once those of the next stage are written.
    """
    docs, before = documents(spark, data_dir), None
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        folder = new_work_path(spark, name.replace(" ", "-"))
        result.write.parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
        if before:
            remove_own(spark, before)
        before = folder
    return docs
