"""Mix sources to target weights and deal the mixture to output shards.

Every source is cut into permuted blocks of its documents. A source's target fixes how many blocks
the mixture draws from it; these quotas go down a binary tree of output shards, and at every node
the blocks of each source that go left follow a multivariate hypergeometric draw, so every shard gets
an exact number of blocks and a fair sample of the sources. Each shard then draws its own disjoint
blocks and shuffles them locally. Everything is a DataFrame expression; only tables with a few hundred
rows per source are ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.llm.common import documents, settle

WEIGHTS = (3, 1, 2)
BLOCKS = 256
# Sources whose quotas share one splitting tree; more sources use several trees.
SOURCES_PER_TREE = 1024
_WORD = r"[^\x20\x09-\x0D]+"


def _draw(seed: int, *keys: str | Column) -> Column:
    """A repeatable random number for a row."""
    return F.xxhash64(F.lit(seed), *keys)


def source_targets(sizes: DataFrame, share: float = 1.5, repeat_cap: float = 2.0,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target size per source from rows of (source_key, source_size).

    Sources in key order weigh ``weights``, repeating, and share ``share`` times all sizes. No target
    passes ``repeat_cap`` times its source's size; the excess goes to the others by weight. That
    fixed point is found at once: sources are sorted by the level at which they fill up, and the
    first one that the common level does not fill gives the level for all later ones.
    """
    by_key, by_level = Window.orderBy("source_key"), Window.orderBy("fills_at", "source_key")
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranked = (sizes.withColumn("place", F.row_number().over(by_key) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1))
              .withColumn("cap", F.col("source_size") * F.lit(float(repeat_cap)))
              .withColumn("fills_at", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything) * share)
              .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.col("weight_left"))
              .withColumn("open_level", F.when(F.col("fills_at") > F.col("level"), F.col("level"))))
    first_open = F.first("open_level", ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("cap"), F.coalesce(first_open * F.col("weight"), F.col("cap")))
    return ranked.select("source_key", "place", "source_size", target.alias("target"))


def _split_quotas(units: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Deal each source's quota of anonymous blocks to shards down the splitting tree.

    At a node with N blocks for m shards, the first N * (m div 2) div m blocks in random order go
    left: the number per source is then a multivariate hypergeometric draw.
    """
    tokens = (units.groupBy("tree", "source_key").agg(F.count(F.lit(1)).alias("quota"))
              .repartition("tree")
              .select("tree", "source_key", F.explode(F.sequence(F.lit(1).cast("long"), "quota")).alias("token"),
                      F.lit(0).alias("low"), F.lit(n_shards).alias("high")))
    for level in range((n_shards - 1).bit_length()):
        node = Window.partitionBy("tree", "low")
        left_shards = F.expr("(high - low) div 2")
        left_quota = F.floor(F.count(F.lit(1)).over(node) * left_shards / (F.col("high") - F.col("low")))
        place = F.row_number().over(node.orderBy(_draw(seed + level, "source_key", "token"), "source_key", "token"))
        middle = F.col("low") + left_shards
        goes_left = place <= left_quota
        splits = F.col("high") - F.col("low") > 1
        tokens = (tokens.withColumns({"goes_left": goes_left, "middle": middle, "splits": splits})
                  .select("tree", "source_key", "token",
                          F.when(F.col("splits") & ~F.col("goes_left"), F.col("middle")).otherwise(F.col("low")).alias("low"),
                          F.when(F.col("splits") & F.col("goes_left"), F.col("middle")).otherwise(F.col("high")).alias("high")))
    return tokens.select("source_key", F.col("low").alias("shard"))


def mix_sources(docs: DataFrame, n_shards: int = 40, share: float = 1.5, repeat_cap: int = 2,
                weights: tuple[int, ...] = WEIGHTS, seed: int = 17, into: str = "mixture") -> DataFrame:
    """Decide how often, and into which shards, the mixture takes every document.

    Adds a struct column ``into`` to the rows of (doc_id, source, text, ...): ``size`` counts words of the
    text, ``source_size`` and ``target`` are those of its source, and ``draws`` lists one (copy, shard, place)
    per time the document is taken; sorting a shard by ``place`` shuffles it. Whole documents are taken,
    at most ``repeat_cap`` times, so a source's total misses its target by about half a document. The
    result depends only on the rows and the seed.

    A null source is a source of its own, last in order; a null or empty text has size 0 and is not
    taken; rows without an id and repeated rows take part like others, repeated rows sharing their
    draws; an empty table gives no rows. An existing column named like ``into`` is replaced.
    """
    number = _draw(seed, "doc_id", F.length("text"))
    keys = F.struct(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~")).alias("source_key"),
        F.pmod(number, F.lit(BLOCKS)).cast("int").alias("block"),
        F.pmod(F.shiftright(number, 16), F.lit(BLOCKS)).cast("int").alias("part"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
    sized = settle(docs.select(keys.alias("keys")).select("keys.*"), "mixture-sizes")

    blocks = settle(sized.groupBy("source_key", "block").agg(F.sum("size").alias("block_size")), "mixture-blocks")
    targets = settle(source_targets(blocks.groupBy("source_key").agg(F.sum("block_size").alias("source_size")),
                                    share, repeat_cap, weights), "mixture-targets")

    # Whole passes take every block; the remainder takes the first blocks, and part of one more.
    whole = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0)).cast("int")
    upto = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    drawn = (blocks.join(targets, "source_key")
             .withColumn("whole", whole)
             .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("before", F.coalesce(F.sum("block_size").over(upto), F.lit(0)))
             .withColumn("room", F.when(F.col("whole") < repeat_cap, F.col("rest") - F.col("before")).otherwise(0.0)))
    edge = drawn.where("room > 0 and room < block_size").select("source_key", "block", "room")
    within = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = (sized.join(edge, ["source_key", "block"])
           .groupBy("source_key", "block", "part").agg(F.sum("size").alias("part_size"), F.first("room").alias("room"))
           .withColumn("before", F.coalesce(F.sum("part_size").over(within), F.lit(0)))
           .where("before + part_size / 2 <= room")
           .groupBy("source_key", "block").agg(F.max("part").alias("last_part")))
    last_part = F.when(F.col("room") >= F.col("block_size"), BLOCKS - 1).otherwise(F.coalesce("last_part", F.lit(-1)))
    tree = F.floor(F.col("place") / SOURCES_PER_TREE).cast("int")
    passes = F.filter(F.array(*[F.struct(F.lit(k).alias("copy"),
                                         F.when(F.col("whole") > k, BLOCKS - 1)
                                          .when((F.col("whole") == k) & (F.col("room") > 0), F.col("last_part"))
                                          .otherwise(-1).alias("last_part")) for k in range(repeat_cap)]),
                      lambda p: p["last_part"] >= 0)
    units = settle(drawn.join(cut, ["source_key", "block"], "left").withColumn("last_part", last_part)
                   .select(tree.alias("tree"), "source_key", "block", F.inline(passes)), "mixture-units")

    order_units = Window.partitionBy("source_key").orderBy(_draw(seed + 99, "source_key", "copy", "block"), "copy", "block")
    order_shards = Window.partitionBy("source_key").orderBy("shard")
    dealt = (units.withColumn("n", F.row_number().over(order_units))
             .join(_split_quotas(units, n_shards, seed + 1).withColumn("n", F.row_number().over(order_shards)),
                   ["source_key", "n"])
             .groupBy("source_key", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard", "last_part"))).alias("units")))

    own = F.col(into)
    empty = F.array().cast("array<struct<copy: int, shard: int, place: bigint>>")
    draws = F.transform(F.filter(F.col("dealt.units"), lambda u: u["last_part"] >= own["part"]),
                        lambda u: F.struct(u["copy"].alias("copy"), u["shard"].alias("shard"),
                                           F.xxhash64(F.lit(seed), F.col("docs.doc_id"), u["copy"]).alias("place")))
    per_source = targets.select("source_key", "source_size", "target").alias("targets")
    return (docs.withColumn(into, keys).alias("docs")
            .join(per_source, own["source_key"] == F.col("targets.source_key"))
            .join(dealt.alias("dealt"), (own["source_key"] == F.col("dealt.source_key")) & (own["block"] == F.col("dealt.block")), "left")
            .select(*[F.col(f"docs.`{c}`") for c in docs.columns if c != into],
                    F.struct(own["size"].alias("size"), F.col("targets.source_size"), F.col("targets.target"),
                             F.when(own["size"] > 0, F.coalesce(draws, empty)).otherwise(empty).alias("draws")).alias(into)))


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mixture takes of every document."""
    mixed = mix_sources(documents(spark, data_dir).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mixture.size", "mixture.source_size", "mixture.target",
                        (F.col("mixture.size") * F.size("mixture.draws")).alias("taken"),
                        F.array_join(F.col("mixture.draws.shard").cast("array<string>"), ",").alias("shards"))
