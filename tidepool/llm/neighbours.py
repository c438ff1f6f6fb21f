"""Nearest neighbours by largest inner product, from one small-world graph per shard.

Distinct vectors are dealt into shards by hash.  A task builds each shard's
hierarchical navigable small-world graph and stores it as flat neighbour
arrays; blocks of queries then walk the graphs side by side, and the shards'
results are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import read, staged

#: Vectors in a shard, and queries that walk a graph together.
SHARD_ROWS, BLOCK_QUERIES = 8192, 1024
#: Links per node (twice as many on the ground layer), and candidates they are chosen from.
LINKS, CANDIDATES = 16, 48
#: Nodes that a search keeps in view.
BEAM = 160


@dataclass
class Graph:
    """``layers[l][i]`` are the neighbours of node ``i``, itself where there are fewer.

    Higher layers hold the first nodes only, so a node keeps its number.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]


def _level_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes their lengths equal.

    Between these the nearest by distance are the nearest by inner product
    with any query that has a zero there.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _links(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbour array of one layer: spread-out near nodes, linked in both directions."""
    n = len(vectors)
    near = min(CANDIDATES, n - 1)
    own = np.arange(n)[:, None]
    if near <= 0:
        return np.repeat(own, links, axis=1).astype(np.int32)
    chosen = np.empty((n, near), np.int64)
    ranks = np.empty((n, near), np.float32)
    for a in range(0, n, 512):
        rows = np.arange(a, min(a + 512, n))
        close = vectors[rows] @ vectors.T
        close[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-close, near - 1, axis=1)[:, :near]
        score = np.take_along_axis(close, found, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        found, score = np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)
        between = np.einsum("ikd,ild->ikl", vectors[found], vectors[found])
        kept = np.zeros(found.shape, bool)
        for k in range(near):  # a candidate closer to a kept neighbour than to the node is reached through it
            kept[:, k] = (np.where(kept, between[:, k], -np.inf).max(axis=1) < score[:, k]) & (kept.sum(axis=1) < links // 2)
        chosen[rows], ranks[rows] = found, np.where(kept, score + 1e6, score)
    best = np.argsort(-ranks, axis=1, kind="stable")[:, : links // 2]
    ahead, weight = np.take_along_axis(chosen, best, axis=1), np.take_along_axis(ranks, best, axis=1)
    source = np.concatenate([np.repeat(own, ahead.shape[1], axis=1).ravel(), ahead.ravel()])
    target = np.concatenate([ahead.ravel(), np.repeat(own, ahead.shape[1], axis=1).ravel()])
    # Own choices first, then the links that others made to the node.
    weight = np.concatenate([weight.ravel() + 1e7, weight.ravel()])
    order = np.lexsort((-weight, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    layer = np.repeat(own, links, axis=1).astype(np.int32)
    inside = place < links
    layer[source[inside], place[inside]] = target[inside]
    return layer


def build(vectors: np.ndarray) -> Graph:
    """Graph of the vectors in the given order, which should be random."""
    points = _level_vectors(vectors)
    layers = [_links(points, 2 * LINKS)]
    size = len(points) // LINKS
    while size >= LINKS:
        layers.append(_links(points[:size], LINKS))
        size //= LINKS
    return Graph(points, layers)


def search(graph: Graph, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query ``beam`` near nodes, best first; -1 where there are fewer."""
    q = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    rows, n = np.arange(len(q)), len(graph.vectors)
    score = lambda nodes: np.einsum("qkd,qd->qk", graph.vectors[nodes], q)
    at = np.zeros(len(q), np.int64)
    value = score(at[:, None])[:, 0]
    for layer in graph.layers[:0:-1]:
        while True:
            around = layer[at]
            found = score(around)
            best = found.argmax(axis=1)
            better = found[rows, best] > value
            if not better.any():
                break
            at, value = np.where(better, around[rows, best], at), np.where(better, found[rows, best], value)
    seen = np.zeros((len(q), n + 1), bool)
    seen[rows, at] = True
    seen[:, n] = True  # stands for no node
    nodes = np.full((len(q), beam), n)
    scores = np.full((len(q), beam), -np.inf, np.float32)
    done = np.ones((len(q), beam), bool)
    nodes[:, 0], scores[:, 0], done[:, 0] = at, value, False
    active = rows
    while len(active):
        first = np.argmax(~done[active], axis=1)
        around = graph.layers[0][nodes[active, first]].astype(np.int64)
        done[active, first] = True
        around = np.sort(around, axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = n
        around[seen[active[:, None], around]] = n
        seen[active[:, None], around] = True
        found = np.einsum("qkd,qd->qk", graph.vectors[np.minimum(around, n - 1)], q[active])
        found[around == n] = -np.inf
        both = np.concatenate([scores[active], found], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :beam]
        scores[active] = np.take_along_axis(both, order, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], around], axis=1), order, axis=1)
        done[active] = np.take_along_axis(np.concatenate([done[active], around == n], axis=1), order, axis=1)
        active = active[~done[active].all(axis=1)]
    return np.where(np.isfinite(scores), nodes, -1)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _nodes(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per distinct vector with the smallest ``copies`` of its ids.

    More copies can't be among a query's nearest, as ties go to smaller ids.
    """
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") <= copies)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest(
    embeddings: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest found.

    Queries are the rows where ``is_query`` holds; a query never finds its own
    id.  Scores are inner products in double precision; ties go to the smaller
    id.  Only vectors of equal dimension are compared, and unusable vectors
    take no part.
    """
    rows = embeddings.where(usable(F.col(vector))).select(
        F.col(id_column).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks")
    )
    nodes = staged(_nodes(rows.select("vec_id", "vector"), k + 1), "nodes")
    shards = max(1, -(-nodes.count() // SHARD_ROWS))
    asked = rows.where("asks").select("vec_id", "vector")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    dealt = [F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard")]

    def index(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        # Any fixed shuffle gives random layers; this one does not depend on the order of rows.
        group = group.assign(_first=[ids[0] for ids in group["ids"]]).sort_values("_first", ignore_index=True)
        group = group.iloc[np.random.default_rng(0).permutation(len(group))]
        original = _matrix(group["vector"])
        graph = build(original)
        counts = np.array([len(ids) for ids in group["ids"]])
        return pd.DataFrame({
            "size": [key[0]], "shard": [key[1]], "vectors": [original.tobytes()],
            "layers": [[layer.astype(np.int32).tobytes() for layer in graph.layers]],
            "ids": [np.concatenate(group["ids"].to_numpy()).astype(np.int64).tobytes()], "counts": [counts.tobytes()],
        })

    schema = "size int, shard long, vectors binary, layers array<binary>, ids binary, counts binary"
    graphs = staged(nodes.select("*", *dealt).groupBy("size", "shard").applyInPandas(index, schema), "graphs")

    def walk(key: tuple, group: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(group) and len(graph):
            stored = graph.iloc[0]
            original = np.frombuffer(stored["vectors"]).reshape(-1, key[0])
            layers = [
                np.frombuffer(layer, np.int32).reshape(-1, LINKS * (1 if level else 2)) for level, layer in enumerate(stored["layers"])
            ]
            ids, counts = np.frombuffer(stored["ids"], np.int64), np.frombuffer(stored["counts"], np.int64)
            starts = np.cumsum(counts) - counts
            queries = _matrix(group["vector"])
            for own, query, near in zip(group["vec_id"], queries, search(Graph(_level_vectors(original), layers), queries)):
                near = near[near >= 0]
                score = np.array([float(np.dot(original[i], query)) for i in near])
                copies = counts[near]
                spread = np.repeat(starts[near] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                candidates, values = ids[spread], np.repeat(score, copies)
                order = np.lexsort((candidates, -values))
                order = order[candidates[order] != own][:k]
                found["query_id"] += [own] * len(order)
                found["vec_id"] += candidates[order].tolist()
                found["score"] += values[order].tolist()
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    # Every block of queries meets every shard once.  Cogrouping needs keys of equal types.
    keys = ["size", "shard", "block"]
    numbers = lambda count: F.explode(F.expr(f"sequence(0L, {count - 1}L)"))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")
    sent = asked.select("*", F.size("vector").alias("size"), block.alias("block"), numbers(shards).alias("shard"))
    copied = graphs.select("*", numbers(blocks).alias("block"))
    merged = sent.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInPandas(walk, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
