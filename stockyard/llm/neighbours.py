"""Approximate nearest neighbours by cosine, in robust-pruned directed graphs.

Vectors are dealt to shards, and each shard becomes one graph (Subramanya et al.,
"DiskANN", NeurIPS 2019): a greedy search for every vector proposes neighbours, and
pruning keeps a proposal only if no nearer kept neighbour is ``RELAXED`` times closer to
it, which leaves short and long edges in different directions. A query walks every
shard's graph with a beam, and the shards' answers are merged.

Equal vectors are one node that remembers their smallest ids, which is all that a search
for ``k`` neighbours can return, so any number of copies costs one node. Searches of many
vectors advance together in numpy arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import materialize

#: Distinct vectors of a shard, edges of a node, width of the beam, relaxation of pruning.
SHARD, DEGREE, BEAM, RELAXED = 8192, 32, 64, 1.2
#: Queries that one task sends through a shard, and vectors that search together.
QUERIES, TOGETHER = 4096, 512
#: Most neighbours a search can ask for.
MOST = 20


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _beam_search(vectors: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each query, nearest first, with their cosines; -1 fills short rows."""
    n = len(queries)
    found = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, np.float32)
    done = np.zeros((n, beam), bool)
    found[:, 0], near[:, 0] = entry, queries @ vectors[entry]
    active = np.arange(n)
    while len(active):
        open_ = ~done[active] & (found[active] >= 0)
        active, open_ = active[open_.any(1)], open_[open_.any(1)]
        if not len(active):
            break
        # Entries are sorted, so the first open one is the nearest.
        at = open_.argmax(1)
        done[active, at] = True
        new = edges[found[active, at]]
        score = np.einsum("qed,qd->qe", vectors[new], queries[active])
        known = (new < 0) | (new[:, :, None] == found[active][:, None, :]).any(2)
        score[known] = -np.inf
        ids = np.concatenate([found[active], new], 1)
        scores = np.concatenate([near[active], score], 1)
        flags = np.concatenate([done[active], known], 1)
        order = np.argsort(-scores, 1, kind="stable")[:, :beam]
        scores = np.take_along_axis(scores, order, 1)
        found[active] = np.where(scores == -np.inf, -1, np.take_along_axis(ids, order, 1))
        near[active], done[active] = scores, np.take_along_axis(flags, order, 1)
    return found, near


def _prune(vectors: np.ndarray, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours for each node out of its row of proposals."""
    proposed = np.where(proposed == nodes[:, None], -1, proposed)
    own = 2 - 2 * np.einsum("ncd,nd->nc", vectors[proposed], vectors[nodes])
    own[proposed < 0] = np.inf
    order = np.argsort(own, 1, kind="stable")
    proposed, own = np.take_along_axis(proposed, order, 1), np.take_along_axis(own, order, 1)
    points = vectors[proposed]
    between = 2 - 2 * np.einsum("ncd,nkd->nck", points, points)
    kept = np.full((len(nodes), DEGREE), -1)
    rows = np.arange(len(nodes))
    for i in range(DEGREE):
        best = own.argmin(1)
        use = own[rows, best] < np.inf
        if not use.any():
            break
        kept[use, i] = proposed[rows, best][use]
        covered = RELAXED ** 2 * between[rows, best] <= own
        covered[rows, best] = True
        own[covered] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (``-1`` fills short rows) and entry node for unit vectors."""
    n = len(vectors)
    rng = np.random.default_rng(n)
    entry = int((vectors @ vectors.mean(0)).argmax())
    edges = rng.integers(0, n, (n, min(DEGREE, n)))
    edges = np.pad(edges, ((0, 0), (0, DEGREE - edges.shape[1])), constant_values=-1)
    for _ in range(2):
        order = rng.permutation(n)
        for at in range(0, n, TOGETHER):
            nodes = order[at:at + TOGETHER]
            found, _ = _beam_search(vectors, edges, entry, vectors[nodes], BEAM)
            edges[nodes] = _prune(vectors, nodes, np.concatenate([found, edges[nodes]], 1))
            # Every new edge is offered in the other direction too.
            source, target = np.repeat(nodes, DEGREE), edges[nodes].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            changed, begin, size = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(begin, size)
            offers = np.full((len(changed), int(size.max(initial=0))), -1)
            offers[np.repeat(np.arange(len(changed)), size), place] = source
            for low in range(0, len(changed), TOGETHER):
                part = slice(low, low + TOGETHER)
                wide = offers[part][:, :int(size[part].max())]
                edges[changed[part]] = _prune(
                    vectors, changed[part], np.concatenate([edges[changed[part]], wide], 1))
    return edges, entry


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    # The largest component first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return (rows / np.sqrt((rows * rows).sum(1, keepdims=True))).astype(np.float32)


def build_index(vectors: DataFrame) -> DataFrame:
    """Graphs over all rows of ``vectors`` (vec_id, embedding), written once.

    Returns ``length, shard, node, ids, embedding, edges, entry``: a row for each distinct
    vector with its smallest ids. Rows without ``vec_id`` and vectors that are null, zero or
    not finite take no part. A shard holds vectors of one length, since no others compare.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"))
    # Copies are cut down to their smallest ids in two steps, the first spread over tasks.
    smallest = lambda found: F.slice(F.sort_array(F.array_distinct(found)), 1, MOST + 1)
    distinct = (usable.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt"))
                .agg(smallest(F.collect_set("vec_id")).alias("ids"))
                .groupBy("embedding").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids")))
    distinct = materialize(distinct, "vectors")
    shards = max(1, -(-distinct.count() // SHARD))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first").reset_index(drop=True)
        edges, entry = build_graph(_unit(np.stack(rows["embedding"])))
        return pd.DataFrame({"length": rows["length"], "shard": rows["shard"],
                             "node": np.arange(len(rows)), "ids": rows["ids"], "embedding": rows["embedding"],
                             "edges": list(edges), "entry": entry})

    graphs = (distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
              .withColumns({"first": F.col("ids")[0], "length": F.size("embedding")})
              .groupBy("length", "shard").applyInPandas(
                  build, "length int, shard int, node int, ids array<long>, embedding array<double>, "
                         "edges array<int>, entry int"))
    return materialize(graphs, "graphs")


def search_index(index: DataFrame, queries: DataFrame, k: int = 5, beam: int = BEAM) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for every query.

    ``queries`` (vec_id, embedding) follow the rules of :func:`build_index`; a row of the
    index with the query's own id is no answer to it, nor is a vector of another length.
    ``score`` is the cosine in double
    precision; ties go to the smaller ``vec_id``. ``k`` is at most 20.
    """
    if not 1 <= k <= MOST:
        raise ValueError(f"k must be between 1 and {MOST}")
    asked = queries.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("query_id"),
        F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["query_id"])
    blocks = max(1, -(-asked.count() // QUERIES))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # The stated queries meet every shard, block by block.
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    sent = asked.withColumns({"length": F.size("embedding"), "shard": every(shards)})
    group = ["length", "shard", "block"]

    def search(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if graph.empty or asked.empty:
            return pd.DataFrame({c: [] for c in columns})
        graph = graph.sort_values("node")
        exact, wanted = np.stack(graph["embedding"]), np.stack(asked["embedding"])
        vectors, edges = _unit(exact), np.stack(graph["edges"])
        length = np.sqrt((exact * exact).sum(1))
        ids, out = graph["ids"].to_numpy(), []
        for at in range(0, len(asked), TOGETHER):
            part = wanted[at:at + TOGETHER]
            found, _ = _beam_search(vectors, edges, int(graph["entry"].iloc[0]), _unit(part), beam)
            for query, vector, nodes in zip(asked["query_id"].iloc[at:], part, found):
                nodes = nodes[nodes >= 0]
                score = exact[nodes] @ vector / length[nodes] / np.sqrt(vector @ vector)
                near = [(-s, i) for s, node in zip(score, nodes) for i in ids[node] if i != query]
                out += [(query, i, -s) for s, i in sorted(near)[:k]]
        return pd.DataFrame(out, columns=columns)

    found = (index.withColumn("block", every(blocks)).groupBy(*group)
             .cogroup(sent.groupBy(*group))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
