"""Near-duplicate vectors through navigable small-world graphs, one hierarchy per shard.

The distinct vectors of a label are dealt to shards of bounded size. Each shard builds a hierarchical
graph in which every vector knows some of its nearest ones, then all vectors of the label search every
shard. Searches run for many vectors at once. An audit compares a sample of searches with an exact scan
of the shard and widens the beam until enough links are found; every link is verified by its cosine in double
precision. A task returns link counts and one edge per vector, never all pairs of a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import settle
from saaslens.llm.components import connected_components, local_roots
from saaslens.sources.tables import read_table

SHARD_VECTORS = 2_048
NEIGHBOURS = 16
BUILD_BEAM = 48
SEARCH_BEAM = 32
BATCH = 256
AUDIT_VECTORS = 64
AUDIT_RECALL = 0.995
# Single precision guides the search; links this close below the threshold are still verified.
_SLACK = 1e-4


@dataclass
class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors.

    ``layers[0]`` links all vectors, every higher layer a random sixteenth of those below. Missing
    neighbours are -1.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 3) -> SmallWorld:
        vectors = vectors.astype(np.float32)
        n = len(vectors)
        heights = np.minimum(np.random.default_rng(seed).geometric(1 - 1 / NEIGHBOURS, n) - 1, 4)
        heights[0] = heights.max()
        order = np.argsort(-heights, kind="stable")
        graph = cls(vectors, [np.full((n, NEIGHBOURS * (2 if level == 0 else 1)), -1, np.int32)
                              for level in range(heights.max() + 1)], int(order[0]))
        done = 1
        while done < n:
            # Higher vectors come first, and a batch at most doubles the graph.
            batch = order[done:done + min(done, BATCH)]
            starts = np.full((len(batch), 1), graph.entry)
            for level in range(len(graph.layers) - 1, -1, -1):
                joining = heights[batch] >= level
                found, near = graph.search_layer(vectors[batch], starts, level, BUILD_BEAM if joining.any() else 1)
                starts = found[:, :1]
                if joining.any():
                    graph._link(batch[joining], found[joining], near[joining], level)
            done += len(batch)
        return graph

    def _link(self, batch: np.ndarray, found: np.ndarray, near: np.ndarray, level: int) -> None:
        """Join new vectors to what their searches found and to each other, in both directions."""
        among = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(among, -np.inf)
        close = np.argsort(-among, axis=1)[:, :NEIGHBOURS]
        ids = np.concatenate([found, batch[close]], axis=1)
        near = np.concatenate([near, np.take_along_axis(among, close, axis=1)], axis=1)
        ids[~np.isfinite(near)] = -1
        links = self.layers[level]
        links[batch] = self._spread(ids, near, links.shape[1])
        source, target = np.repeat(batch, links.shape[1]), links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(touched), counts.max(initial=1)), -1, np.int64)
        incoming[np.repeat(np.arange(len(touched)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        for rows in np.array_split(np.arange(len(touched)), len(touched) // BATCH + 1):
            both = np.concatenate([links[touched[rows]], incoming[rows]], axis=1)
            near = np.einsum("ij,ikj->ik", self.vectors[touched[rows]], self.vectors[both])
            near[both < 0] = -np.inf
            links[touched[rows]] = self._spread(both, near, links.shape[1])

    def _spread(self, ids: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
        """Choose neighbours in different directions: one is passed over if it is closer to a chosen one
        than to the vector itself; those passed over fill what is left."""
        order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_BEAM + NEIGHBOURS]
        ids, near = np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)
        points = self.vectors[ids]
        mutual = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        repeated = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            repeated[:, k] = (ids[:, :k] == ids[:, k:k + 1]).any(axis=1) | (ids[:, k] < 0)
            blocked = (chosen[:, :k] & (mutual[:, k, :k] > near[:, k:k + 1])).any(axis=1)
            chosen[:, k] = ~repeated[:, k] & ~blocked & (chosen[:, :k].sum(axis=1) < keep)
        rank = np.where(chosen, 0, np.where(repeated, 2, 1))
        order = np.argsort(rank, axis=1, kind="stable")[:, :keep]
        result = np.where(np.take_along_axis(rank, order, axis=1) < 2, np.take_along_axis(ids, order, axis=1), -1)
        return np.pad(result, ((0, 0), (0, keep - result.shape[1])), constant_values=-1)

    def search_layer(self, queries: np.ndarray, starts: np.ndarray, level: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search for all queries at once: the best ids and similarities, best first."""
        links, rows = self.layers[level], np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        seen[rows, starts] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        ids[:, :starts.shape[1]] = starts
        near[:, :starts.shape[1]] = np.einsum("ij,ikj->ik", queries, self.vectors[starts])
        open_ = ids >= 0
        steps = max(1, beam // 8)
        active = np.arange(len(queries))
        while len(active):
            rank = np.where(open_[active], near[active], -np.inf)
            best = np.argpartition(-rank, steps - 1, axis=1)[:, :steps] if steps < beam else np.argsort(-rank, axis=1)
            usable = np.isfinite(np.take_along_axis(rank, best, axis=1))
            at = active[:, None]
            open_[at, best] &= ~usable
            nodes = np.where(usable, ids[at, best], -1)
            reached = np.where((nodes >= 0)[:, :, None], links[nodes], -1).reshape(len(active), -1)
            reached = np.sort(reached, axis=1)
            new = ~seen[at, reached]
            new[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            # Pack the new ones to the left, so that few columns are compared.
            width = int(new.sum(axis=1).max())
            if width:
                pick = np.argsort(~new, axis=1, kind="stable")[:, :width]
                reached = np.where(np.take_along_axis(new, pick, axis=1), np.take_along_axis(reached, pick, axis=1), -1)
                seen[at, reached] = True
                close = np.einsum("ij,ikj->ik", queries[active], self.vectors[reached])
                close[reached < 0] = -np.inf
                all_ids = np.concatenate([ids[active], reached], axis=1)
                all_near = np.concatenate([near[active], close], axis=1)
                all_open = np.concatenate([open_[active], reached >= 0], axis=1)
                keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
                ids[active], near[active] = np.take_along_axis(all_ids, keep, axis=1), np.take_along_axis(all_near, keep, axis=1)
                open_[active] = np.take_along_axis(all_open, keep, axis=1)
            active = active[open_[active].any(axis=1)]
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) at least ``least`` similar. A beam that is full of links is doubled."""
        queries, pairs = queries.astype(np.float32), []
        for first in range(0, len(queries), BATCH):
            todo, width = np.arange(first, min(first + BATCH, len(queries))), beam
            while len(todo):
                width = min(width, len(self.vectors))
                starts = np.full((len(todo), 1), self.entry)
                for level in range(len(self.layers) - 1, 0, -1):
                    starts = self.search_layer(queries[todo], starts, level, 1)[0]
                ids, near = self.search_layer(queries[todo], starts, 0, width)
                hit = near >= least
                full = hit.all(axis=1) & (width < len(self.vectors))
                row, column = np.nonzero(hit & ~full[:, None])
                pairs.append((todo[row], ids[row, column]))
                todo, width = todo[full], width * 4
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def audited_links(graph: SmallWorld, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Search with beams that are widened until a sample of searches finds ``AUDIT_RECALL`` of its links."""
    sample = np.random.default_rng(len(queries)).permutation(len(queries))[:AUDIT_VECTORS]
    truth = int((queries[sample].astype(np.float32) @ graph.vectors.T >= least).sum())
    beam = SEARCH_BEAM
    while beam < len(graph.vectors) and len(graph.within(queries[sample], least, beam)[0]) < AUDIT_RECALL * truth:
        beam *= 2
    return graph.within(queries, least, beam)


def _unpack(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["copies"], np.int64), np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)


def _pack_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Build the graph of one shard and pack it with its vectors into one row."""
    rows = rows.sort_values("vec_id")
    vectors = np.array(rows["embedding"].tolist(), np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld.build(vectors)
    return pd.DataFrame({"space": [key[0]], "shard": [key[1]], "shards": rows["shards"].iloc[:1].to_numpy(),
                         "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                         "copies": [rows["copies"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
                         "layers": [[layer.tobytes() for layer in graph.layers]], "entry": [graph.entry]})


def _search_shard(least: float):
    """Let the vectors of one shard search the graph of another, or of their own."""
    def search(key: tuple, indexes: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        ids, copies, vectors = _unpack(indexes.iloc[0])
        probe_ids, probe_copies, queries = _unpack(probes.iloc[0])
        layers = [np.frombuffer(layer, np.int32).reshape(len(ids), -1) for layer in indexes["layers"].iloc[0]]
        left, right = audited_links(SmallWorld(vectors.astype(np.float32), layers, int(indexes["entry"].iloc[0])),
                                    queries, least - _SLACK)
        own = key[1] == key[2]
        if own:
            # A link found from either end counts for both.
            pairs = np.unique(np.minimum(left, right) * len(ids) + np.maximum(left, right))
            left, right = pairs // len(ids), pairs % len(ids)
            left, right = left[left != right], right[left != right]
        true = np.concatenate([np.einsum("ij,ij->i", queries[a], vectors[b]) >= least for a, b in
                               zip(np.array_split(left, len(left) // 100_000 + 1), np.array_split(right, len(right) // 100_000 + 1))])
        left, right = left[true], right[true]
        offset = 0 if own else len(probe_ids)
        nodes = probe_ids if own else np.concatenate([probe_ids, ids])
        n_links = (np.bincount(left, copies[right], len(nodes)) + np.bincount(right + offset, probe_copies[left], len(nodes))).astype(np.int64)
        order = np.argsort(nodes)
        place = np.argsort(order)
        roots = nodes[order][local_roots(len(nodes), place[left], place[right + offset])][place]
        linked = n_links > 0
        return pd.DataFrame({"vec_id": nodes[linked], "n_links": n_links[linked], "root": roots[linked]})
    return search


def link_vectors(vectors: DataFrame, least: float = 0.93, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Takes (vec_id, embedding, label) and returns (vec_id, n_links, component_id, kept): how many other
    vectors it links with, the smallest id reachable by links, and whether that is its own.

    A vector that is null, empty or zero, or that holds a null or a non-finite number, and one without a
    label, links with nothing; nor do vectors of different lengths. Equal vectors always link and are
    searched once. Rows without an id are left out; other columns are ignored.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))
    space = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    keyed = settle(vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, space).alias("space"),
        F.when(usable, F.md5(F.concat_ws(",", space, embedding.cast("array<string>")))).alias("content"),
        F.when(usable, embedding).alias("embedding")), "vectors")

    distinct = settle(keyed.where("space is not null").groupBy("content").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("space").alias("space"),
        F.first("embedding").alias("embedding")), "distinct-vectors")
    counts = distinct.groupBy("space").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).cast("int").alias("shards"))
    shards = settle(distinct.join(counts, "space")
                    .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))
                    .select("space", "shard", "shards", "vec_id", "copies", "embedding")
                    .groupBy("space", "shard").applyInPandas(
                        _pack_shard, "space string, shard int, shards int, ids binary, copies binary, vectors binary, "
                                     "layers array<binary>, entry int"), "vector-graphs")

    indexes = shards.withColumn("low", F.col("shard")).withColumn("high", F.explode(F.expr("sequence(shard, shards - 1)")))
    probes = shards.drop("layers").withColumn("high", F.col("shard")).withColumn("low", F.explode(F.expr("sequence(0, shard)")))
    found = settle(indexes.groupBy("space", "low", "high").cogroup(probes.groupBy("space", "low", "high"))
                   .applyInPandas(_both_present(_search_shard(least)), "vec_id long, n_links long, root long"), "vector-links")

    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    by_content = (distinct.select("content", "vec_id", "copies").join(links, "vec_id", "left")
                  .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                  .select("content", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "vec_id").alias("component_id")))
    return (keyed.select("vec_id", "content").join(by_content, "content", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _both_present(search):
    """Empty shards have no row; a pair with one of them finds nothing."""
    def run(key: tuple, indexes: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        if len(indexes) and len(probes):
            return search(key, indexes, probes)
        return pd.DataFrame({"vec_id": [], "n_links": [], "root": []}).astype("int64")
    return run


def run_link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all vectors at a cosine of 0.93."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
