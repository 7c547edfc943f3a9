"""Graph steps as iterated DataFrame joins: connected components and ancestor closure.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is two aggregations and two joins over the edge list, the
number of rounds grows with the logarithm of the graph size, not its
diameter, and no vertex's neighbourhood is ever collected in one place.
The edge list is checkpointed every round to the session's reliable
checkpoint folder, which keeps plans short and lets a lost executor's work
be recomputed from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge with ``a != b``."""
    e = edges.where(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest vertex of ``u``'s neighbourhood."""
    both = _undirected(edges)
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(m, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    both = _undirected(edges)
    down = both.where(F.col("b") < F.col("a"))
    m = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = (down.join(m, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(m.select("a", F.col("m").alias("b")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as (larger, smaller)."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest vertex.

    With edges as (larger, smaller), that holds exactly when no vertex is
    both a leaf and a centre and every leaf has one centre. One aggregation
    over the vertices decides it.
    """
    roles = (edges.select(F.col("a").alias("v"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
             .unionByName(edges.select(F.col("b").alias("v"), F.lit(0).alias("leaf"),
                                       F.lit(1).alias("centre")))
             .groupBy("v").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre")))
    bad = roles.where((F.col("leaf") > 1) | ((F.col("leaf") >= 1) & (F.col("centre") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` for every vertex of ``edges``; component = smallest vertex.

    Edges with a NULL end are ignored; a self loop makes its vertex a
    single-vertex component.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    base = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    vertices = base.select(F.col("a").alias("v")).unionByName(base.select(F.col("b").alias("v"))) \
        .distinct()
    current = _canonical(base).checkpoint()
    while not _is_star_forest(current):
        current = _canonical(_small_star(_canonical(_large_star(current)))).checkpoint()
    # At convergence every component is a star around its smallest vertex.
    star = current.groupBy("a").agg(F.min("b").alias("component"))
    return (vertices.join(star, vertices["v"] == star["a"], "left")
            .select(F.col("v").alias("vertex"),
                    F.coalesce("component", "v").alias("component")))


def ancestor_closure(nodes: DataFrame, key: str, parent: str, root_value=0) -> DataFrame:
    """``node, ancestor, depth`` for every node of a parent-pointer table.

    Paths stop at ``root_value``, at a parent missing from ``nodes`` (which is
    still listed) and before a node already on the path, so loops end and no
    node is its own ancestor. One join per level; the frontier shrinks to
    nothing after the deepest path.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = nodes.select(F.col(key).alias("_k"), F.col(parent).alias("_p"))
    known = nodes.select(F.col(key).alias("_known")).distinct()
    frontier = links.select(F.col("_k").alias("node"), F.col("_k").alias("at"),
                            F.lit(0).alias("depth"), F.array(F.col("_k")).alias("path"))
    found = []
    while True:
        step = (frontier.join(links, frontier["at"] == links["_k"])
                .where(F.col("_p").isNotNull() & (F.col("_p") != F.lit(root_value))
                       & ~F.array_contains("path", F.col("_p")))
                .select("node", F.col("_p").alias("at"), (F.col("depth") + 1).alias("depth"),
                        F.array_append("path", F.col("_p")).alias("path")))
        step = step.checkpoint()
        if step.limit(1).count() == 0:
            break
        found.append(step.select("node", F.col("at").alias("ancestor"), "depth"))
        frontier = step.join(known, step["at"] == known["_known"], "left_semi")
    if not found:
        return nodes.sparkSession.createDataFrame(
            [], "node bigint, ancestor bigint, depth int")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select("node", "ancestor", F.col("depth").cast("int").alias("depth"))
