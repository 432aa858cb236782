"""Approximate nearest neighbours by a robust-pruned directed graph per shard.

Each shard of vectors gets a graph: greedy searches from a common entry point
propose neighbours for every vector, and pruning keeps those that no kept
neighbour already leads towards, with some slack so that long edges stay.  A
query walks the graph of every shard with a beam of best vectors so far.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.llm.workspace import Workspace

SHARD_ROWS = 8192
QUERY_ROWS = 8192  # queries that one task answers on one shard
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 256
SLACK = 1.2
_AT_ONCE = 512


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best points found for each query (-1 where fewer), by inner product, best first."""
    n_queries, n = len(queries), len(points)
    every = np.arange(n_queries)[:, None]
    found = np.full((n_queries, beam), -1)
    score = np.full((n_queries, beam), -np.inf, np.float32)
    opened = np.ones((n_queries, beam), bool)
    seen = np.zeros((n_queries, n + 1), bool)
    seen[:, n] = True  # the place of missing edges
    start = np.broadcast_to(entry[:beam], (n_queries, min(beam, len(entry))))
    found[:, : start.shape[1]] = start
    score[:, : start.shape[1]] = queries @ points[entry[:beam]].T
    opened[:, : start.shape[1]] = False
    seen[every, start] = True
    active = np.arange(n_queries)
    while len(active):
        waiting = np.where(opened[active], -np.inf, score[active])
        best = waiting.argmax(1)
        more = waiting[np.arange(len(active)), best] > -np.inf
        active, best = active[more], best[more]
        if not len(active):
            break
        opened[active, best] = True
        near = edges[found[active, best]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        near_score = np.einsum("qrd,qd->qr", points[np.where(new, near, 0)], queries[active])
        near_score[~new] = -np.inf
        all_score = np.concatenate((score[active], near_score), 1)
        order = np.argsort(-all_score, 1, kind="stable")[:, :beam]
        rows = np.arange(len(active))[:, None]
        score[active] = all_score[rows, order]
        found[active] = np.concatenate((found[active], near), 1)[rows, order]
        opened[active] = np.concatenate((opened[active], ~new), 1)[rows, order]
    return np.where(score > -np.inf, found, -1)


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, slack: float) -> np.ndarray:
    """Choose up to ``DEGREE`` diverse neighbours of each point in ``own`` from its candidates (-1: none)."""
    n = len(points)
    vectors = points[np.maximum(candidates, 0)]
    # Squared distances between unit vectors.
    far = 2 - 2 * np.einsum("qcd,qd->qc", vectors, points[own])
    far[(candidates < 0) | (candidates == own[:, None])] = np.inf
    out = np.full((len(own), DEGREE), n)
    rows = np.arange(len(own))
    for i in range(DEGREE):
        best = far.argmin(1)
        left = far[rows, best] < np.inf
        if not left.any():
            break
        out[left, i] = candidates[rows, best][left]
        between = 2 - 2 * np.einsum("qcd,qd->qc", vectors, vectors[rows, best])
        far[slack * slack * between <= far] = np.inf
        far[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every unit vector (``len(points)`` marks a missing one) and the entry points."""
    n = len(points)
    rng = np.random.default_rng(n)
    entry = np.unique(np.append((points @ points.mean(0)).argmax(), rng.integers(0, n, 8)))
    edges = rng.integers(0, n, (n, DEGREE))
    for slack in (1.0, SLACK):
        order = rng.permutation(n)
        for a in range(0, n, _AT_ONCE):
            own = order[a : a + _AT_ONCE]
            found = beam_search(points, edges, points[own], entry, BUILD_BEAM)
            known = np.where(edges[own] < n, edges[own], -1)
            edges[own] = prune(points, own, _distinct(np.concatenate((found, known), 1)), slack)
            _add_backward(points, edges, own, slack)
    return edges, entry


def _distinct(candidates: np.ndarray) -> np.ndarray:
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    return candidates


def _add_backward(points: np.ndarray, edges: np.ndarray, own: np.ndarray, slack: float) -> None:
    """Let the new neighbours of ``own`` point back, pruning those that get too many."""
    n = len(points)
    source, target = np.repeat(own, DEGREE), edges[own].ravel()
    source, target = source[target < n], target[target < n]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    changed, first, counts = np.unique(target, return_index=True, return_counts=True)
    for a in range(0, len(changed), _AT_ONCE):
        part, size = changed[a : a + _AT_ONCE], counts[a : a + _AT_ONCE]
        back = np.full((len(part), int(size.max())), -1)
        row = np.repeat(np.arange(len(part)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        back[row, place] = source[first[a] : first[a] + size.sum()]
        known = np.where(edges[part] < n, edges[part], -1)
        edges[part] = prune(points, part, _distinct(np.concatenate((known, back), 1)), slack)


def _matrix(column: pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def _with_graph(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("first_id")
    points = _unit(_matrix(rows.column("vector")))
    edges, entry = build_graph(points)
    place = np.arange(len(points))
    return rows.append_column("place", pa.array(place.astype(np.int32))).append_column(
        "entry", pa.array(np.isin(place, entry))
    ).append_column("edges", pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32())))


def build_index(vectors: DataFrame, k: int, work: Workspace, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Graphs over all distinct vectors of ``vectors(vec_id, embedding)``.

    Equal vectors share a place in the graph, which keeps the ``k + 1``
    smallest of their ids; no more can be among a query's ``k`` nearest.
    """
    alike = ["length", "hash_a", "hash_b"]
    keyed = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
    ).select("*", F.size("vector").alias("length"), F.xxhash64("vector").alias("hash_a"), F.xxhash64(F.lit(1), "vector").alias("hash_b"))
    first = keyed.withColumn("n", F.row_number().over(Window.partitionBy(*alike).orderBy("vec_id"))).where(F.col("n") <= k + 1)
    points = first.groupBy(*alike).agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = work.save(points, "points")
    shards = max(1, math.ceil(points.count() / shard_rows))
    points = points.select(
        "length", F.pmod("hash_a", F.lit(shards)).cast("int").alias("shard"), F.element_at("ids", 1).alias("first_id"), "ids", "vector"
    )
    schema = "length int, shard int, first_id long, ids array<long>, vector array<double>, place int, entry boolean, edges array<int>"
    return work.save(points.groupBy("length", "shard").applyInArrow(_with_graph, schema), "graph")


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: not null or empty, all parts finite, not all zero."""
    part_ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(part_ok & F.exists("embedding", lambda x: x != 0))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` by cosine, as far as the graphs lead to them.

    Both have ``vec_id`` (unique) and ``embedding``; a row is no neighbour of
    its own.  Vectors without a direction take no part, and vectors of another
    length than the query's are no neighbours of it.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    work = Workspace(vectors.sparkSession, "vector-graph")
    graph = build_index(usable(vectors), k, work)
    asked = usable(queries).select(
        F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("length")
    )
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    shards = graph.select(F.col("length").alias("of"), F.col("shard").alias("shard")).distinct()
    asked = asked.join(shards, F.col("length") == F.col("of")).drop("of")
    graph = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not rows.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        rows = rows.sort_by("place")
        exact, asked = _matrix(rows.column("vector"), np.float64), _matrix(queries.column("vector"), np.float64)
        points, units = _unit(exact), _unit(asked)
        edges = _matrix(rows.column("edges"), np.int64)
        entry = np.flatnonzero(rows.column("entry").to_numpy())
        ids = rows.column("ids").to_pylist()
        own_ids = queries.column("query_id").to_pylist()
        length = np.linalg.norm(exact, axis=1)
        out = []
        for a in range(0, len(units), _AT_ONCE):
            best = beam_search(points, edges, units[a : a + _AT_ONCE], entry, beam)
            for i, found in enumerate(best, a):
                found = found[found >= 0]
                score = exact[found] @ asked[i] / (length[found] * np.linalg.norm(asked[i]))
                hits = [(-s, v) for s, p in zip(score.tolist(), found.tolist()) for v in ids[p] if v != own_ids[i]]
                out += [(own_ids[i], v, -s) for s, v in sorted(hits)[:k]]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))], names)

    cells = ["length", "shard", "block"]
    found = asked.groupBy(*cells).cogroup(graph.groupBy(*cells)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth of ``embeddings``."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
