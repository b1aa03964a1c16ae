"""Approximate nearest neighbours by cosine, with a pruned graph per shard.

Vectors are dealt into shards of bounded size. In each, every vector searches the
graph greedily for its own neighbours and keeps those edges that no kept neighbour
makes superfluous; a relaxed comparison leaves some long edges, so that few steps
lead anywhere. A query walks each shard's graph with a beam, and the best finds of
all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.storage import stored
from clickscope.sources.tables import read_table

SHARD_VECTORS = 4096
QUERY_BLOCK = 1024
DEGREE = 24
BEAM = 48
#: A neighbour is dropped if one that is kept lies this many times nearer to it than the vector itself.
RELAXATION = 1.2


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps very small and very large ones in range
    scaled = vectors / largest
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def with_dummy(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)])


def beam_search(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, entry: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the ``beam`` nearest vectors that each query finds, nearest first.

    All queries step together: each expands the nearest vector that it has not expanded yet.
    The last row of ``vectors`` is a dummy to which missing edges lead.
    """
    rows = np.arange(len(queries))
    ids = np.full((len(queries), beam), -1)
    distances = np.full((len(queries), beam), np.inf, np.float32)
    expanded = np.ones((len(queries), beam), bool)
    ids[:, 0], expanded[:, 0] = entry, False
    distances[:, 0] = 2 - 2 * queries @ vectors[entry]
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[:, [entry, -1]] = True
    while True:
        waiting = np.where(expanded, np.inf, distances)
        best = waiting.argmin(axis=1)
        active = np.flatnonzero(np.isfinite(waiting[rows, best]))
        if not len(active):
            return ids, distances
        expanded[active, best[active]] = True
        found = graph[ids[active, best[active]]]
        new = ~seen[active[:, None], found]
        seen[active[:, None], found] = True
        near = np.where(new, 2 - 2 * np.einsum("qnd,qd->qn", vectors[found], queries[active]), np.inf)
        all_distances = np.concatenate([distances[active], near], axis=1)
        order = np.argsort(all_distances, axis=1, kind="stable")[:, :beam]
        take = lambda kept, more: np.take_along_axis(np.concatenate([kept[active], more], axis=1), order, axis=1)
        ids[active], expanded[active] = take(ids, found), take(expanded, ~new)
        distances[active] = np.take_along_axis(all_distances, order, axis=1)


def prune(owners: np.ndarray, candidates: np.ndarray, vectors: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """The edges that each owner keeps: nearest first, without those that a kept one makes superfluous."""
    none = len(vectors) - 1
    away = 2 - 2 * np.einsum("ocd,od->oc", vectors[candidates], vectors[owners])
    away[(candidates == none) | (candidates == owners[:, None])] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(away, order, axis=1)
    own = vectors[candidates]
    between = 2 - 2 * own @ own.transpose(0, 2, 1)
    kept, rows = np.full((len(owners), degree), none), np.arange(len(owners))
    for edge in range(degree):
        nearest = away.argmin(axis=1)
        alive = np.isfinite(away[rows, nearest])
        if not alive.any():
            break
        kept[alive, edge] = candidates[alive, nearest[alive]]
        away[relaxation**2 * between[rows, nearest] <= away] = np.inf  # distances are squared
        away[rows, nearest] = np.inf
    return kept


def build_graph(vectors: np.ndarray, seed: int = 0, batch: int = 256) -> tuple[np.ndarray, int]:
    """Edges of every unit vector (``len(vectors)`` stands for none), and where searches start."""
    count = len(vectors)
    padded = with_dummy(vectors)
    rng = np.random.default_rng(seed)
    graph = np.full((count + 1, DEGREE), count)
    graph[:count] = rng.integers(0, count, (count, DEGREE))
    entry = int((vectors @ vectors.mean(axis=0)).argmax())
    for relaxation in (1.0, RELAXATION):
        order = rng.permutation(count)
        for begin in range(0, count, batch):
            owners = order[begin:begin + batch]
            found, _ = beam_search(padded[owners], padded, graph, entry, BEAM)
            found[found < 0] = count
            graph[owners] = prune(owners, np.hstack([found, graph[owners]]), padded, DEGREE, relaxation)
            # the new neighbours link back, and prune if they get too many edges
            source, target = np.repeat(owners, DEGREE), graph[owners].ravel()
            source, target = source[target < count], target[target < count]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            linked, first, links = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, links)
            for part in range(0, int(links.max(initial=0)), DEGREE):
                mine = (place >= part) & (place < part + DEGREE)
                back = np.full((count + 1, DEGREE), count)
                back[target[mine], place[mine] - part] = source[mine]
                for some in np.array_split(linked, -(-len(linked) // 512)):
                    graph[some] = prune(some, np.hstack([graph[some], back[some]]), padded, DEGREE, relaxation)
    return graph[:count], entry


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int, *, id_col: str, vector_col: str) -> DataFrame:
    """One row per shard: its vectors, the ids that bear each of them, and its graph.

    Equal vectors stand in the graph once, with their ``k + 1`` smallest ids: no query
    for ``k`` neighbours can return more of them. Shards hold vectors of one length.
    """
    own = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    shards = max(1, -(-own.count() // SHARD_VECTORS))
    equal = Window.partitionBy("v").orderBy("id")
    dealt = (own.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
             .select("id", "v", F.size("v").alias("width"), F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard")))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        values, member = np.unique(np.stack(rows["v"].to_numpy()) + 0.0, axis=0, return_inverse=True)
        bearers = rows["id"].groupby(member.ravel()).agg(list)
        graph, entry = build_graph(unit(values))
        return pd.DataFrame({"width": [int(key[0])], "shard": [int(key[1])], "entry": [entry], "vectors": [values.tobytes()],
                             "graph": [graph.astype("<i4").tobytes()], "ids": [bearers.tolist()]})

    # A fixed number of partitions: graphs take long to build, however few bytes their vectors have.
    return dealt.repartition(shards, "width", "shard").groupBy("width", "shard").applyInPandas(
        build, "width int, shard int, entry int, vectors binary, graph binary, ids array<array<long>>")


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5, *, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` nearest rows of ``vectors`` found, except the one with its own id.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision;
    ties go to the smaller id. Vectors that are null, zero, or hold a null or a number
    that is not finite take no part, and vectors of different lengths never meet.
    Further columns are left out; without vectors the result is empty.
    """
    index = stored(build_index(vectors, k, id_col=id_col, vector_col=vector_col), "vector-index")
    asked = queries.where(usable(vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.size(vector_col).alias("width"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    blocked = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("width", "block")
               .agg(F.collect_list(F.struct("id", "v")).alias("queries")))

    @F.pandas_udf("array<struct<query_id:long,vec_id:long,score:double>>")
    def search(asked: pd.Series, width: pd.Series, entry: pd.Series, values: pd.Series, graph: pd.Series,
               ids: pd.Series) -> pd.Series:
        results = []
        for block, d, start, raw, edges, bearers in zip(asked, width, entry, values, graph, ids):
            originals = np.frombuffer(raw).reshape(-1, d)
            wanted = np.stack([q["v"] for q in block]).astype(float)
            found, _ = beam_search(unit(wanted), with_dummy(unit(originals)), np.frombuffer(edges, "<i4").reshape(-1, DEGREE), start, BEAM)
            hits = []
            for query, vector, near in zip(block, wanted, found):
                near = near[near >= 0]
                cosine = (originals[near] @ vector) / (np.linalg.norm(originals[near], axis=1) * np.linalg.norm(vector))
                mine = [(-c, i) for c, n in zip(cosine.tolist(), near) for i in bearers[n] if i != query["id"]]
                hits += [{"query_id": query["id"], "vec_id": i, "score": -c} for c, i in sorted(mine)[:k]]
            results.append(hits)
        return pd.Series(results)

    # Each pair of a block and a shard is searched by itself, spread over as many partitions as there are pairs.
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    pair = ["width", "shard", "block"]
    asking = blocked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).repartition(blocks * shards, *pair)
    asked_of = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).repartition(blocks * shards, *pair)
    found = (asking.join(asked_of, pair)
             .select(F.explode(search("queries", "width", "entry", "vectors", "graph", "ids")).alias("hit")).select("hit.*"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % every == 0), vectors)
