"""Graph operators on ``nodes(id)`` and ``edges(src, dst)`` DataFrames.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. (SoCC 2014), which converge in O(log^2 n) rounds instead of the
graph's diameter. PageRank is a power iteration whose sink redistribution is
one scalar per round instead of sink x node edges.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.operators.iterate import cut_lineage

log = logging.getLogger(__name__)


def known_edges(nodes: DataFrame, edges: DataFrame, keep_repeats: bool = True) -> DataFrame:
    """Edges ``(src, dst)`` whose two ends are both node ids."""
    ids = nodes.select("id").distinct()
    e = (
        edges.select("src", "dst")
        .join(ids.select(F.col("id").alias("src")), "src", "left_semi")
        .join(ids.select(F.col("id").alias("dst")), "dst", "left_semi")
    )
    return e if keep_repeats else e.distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest id of its
    # closed neighbourhood.
    adj = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    m = adj.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return (
        adj.where(F.col("y") > F.col("x"))
        .join(m, "x")
        .select(F.col("y").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to its smallest
    # neighbour. Edges are stored with u > v.
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    moved = e.join(m, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    # Converged when every node that has a smaller neighbour has exactly one,
    # and that neighbour has no smaller neighbour itself.
    roles = e.select(F.col("u").alias("node"), F.lit(1).alias("as_u"), F.lit(0).alias("as_v")).unionByName(
        e.select(F.col("v").alias("node"), F.lit(0).alias("as_u"), F.lit(1).alias("as_v"))
    )
    bad = (
        roles.groupBy("node")
        .agg(F.sum("as_u").alias("su"), F.max("as_v").alias("mv"))
        .where((F.col("su") > 1) | ((F.col("su") >= 1) & (F.col("mv") == 1)))
    )
    return bad.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)``: component is the smallest node id in it.

    Edges are undirected; edges to unknown ids, repeats and self-loops are
    ignored and nodes without edges are alone.
    """
    e = known_edges(nodes, edges).where(F.col("src") != F.col("dst"))
    e = e.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    e = cut_lineage(e)
    for rounds in range(1, max_rounds + 1):
        e = cut_lineage(_small_star(_large_star(e)))
        if _is_star_forest(e):
            log.info("connected components converged after %d rounds", rounds)
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return (
        nodes.select("id").distinct()
        .join(e.select(F.col("u").alias("id"), F.col("v").alias("root")), "id", "left")
        .select("id", F.coalesce("root", "id").alias("component"))
    )


def components_by_size(components: DataFrame, lo: int, hi: int) -> DataFrame:
    """Members of components with ``lo <= size <= hi``, with ``size``."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(
        F.col("size").between(lo, hi)
    )
    return components.join(sizes, "component")


def out_degree(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)``: out-edges per node, repeats counted."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def sinks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes with no out-edge among ``edges``."""
    return nodes.join(edges.select(F.col("src").alias("id")), "id", "left_anti")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 0.01, max_iter: int = 100
) -> DataFrame:
    """``(id, rank)`` by power iteration with sink redistribution.

    ``edges`` must have both ends in ``nodes``; repeats count. Ranks start at
    ``1/n``. A sink links to every other node but not to itself, so with ``S``
    the rank held by sinks:
    ``r'(v) = (1-d)/n + d * (sum_{u->v} r(u)/out(u) + (S - [v sink] r(v)) / (n-1))``.
    Stops after the first round whose total absolute change is below ``tol``
    (or after ``max_iter`` rounds) and returns that round's ranks.
    """
    return pagerank_with_rounds(nodes, edges, damping, tol, max_iter)[0]


def pagerank_with_rounds(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 0.01, max_iter: int = 100
) -> tuple[DataFrame, int, float]:
    """The ranks of :func:`pagerank`, the number of rounds and the last total change."""
    ids = nodes.select("id").distinct()
    n = ids.count()
    if n <= 1:
        return ids.select("id", F.lit(1.0).alias("rank")), n, 0.0
    outd = out_degree(edges)
    shares = cut_lineage(
        edges.join(outd.select(F.col("id").alias("src"), "out_degree"), "src").select(
            "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("share")
        )
    )
    state = cut_lineage(
        ids.join(outd, "id", "left").select(
            "id", F.col("out_degree").isNull().alias("is_sink"), F.lit(1.0 / n).alias("rank")
        )
    )
    sink_mass = state.where("is_sink").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for it in range(1, max_iter + 1):
        contrib = (
            shares.join(state.select(F.col("id").alias("src"), F.col("rank").alias("r_src")), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("r_src") * F.col("share")).alias("c"))
        )
        spread = (F.lit(sink_mass) - F.when(F.col("is_sink"), F.col("rank")).otherwise(F.lit(0.0))) / (n - 1)
        nxt = cut_lineage(
            state.join(contrib, "id", "left").select(
                "id",
                "is_sink",
                (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + spread)).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        change, sink_mass = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("is_sink"), F.col("rank"))), F.lit(0.0)),
        ).first()
        state = nxt.select("id", "is_sink", "rank")
        if change < tol:
            log.info("pagerank converged after %d rounds", it)
            break
    return state.select("id", "rank"), it, change


def undirected_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(u, v)`` with ``u < v``: each pair of different known nodes that an edge joins, once."""
    e = known_edges(nodes, edges).where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()


def clustering(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, degree, triangles, clustering)`` of every node, edges taken as undirected.

    Every edge is pointed from its end of lower degree to the other. A node then
    has at most ``sqrt(2 * edges)`` outgoing edges, hubs included, and each
    triangle is found once, from its lowest corner: pairs of that corner's
    outgoing edges are joined with the edge that closes them.
    """
    pairs = cut_lineage(undirected_edges(nodes, edges))
    ends = pairs.select(F.explode(F.array("u", "v")).alias("id"))
    degrees = cut_lineage(ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")))
    rank = lambda end: degrees.select(F.col("id").alias(end), F.struct("degree", F.col("id").alias("node")).alias(f"{end}_rank"))
    ranked = pairs.join(rank("u"), "u").join(rank("v"), "v")
    low, high = F.least("u_rank", "v_rank"), F.greatest("u_rank", "v_rank")
    pointed = cut_lineage(ranked.select(low["node"].alias("low"), high["node"].alias("high")))
    other = pointed.select("low", F.col("high").alias("third"))
    open_ = pointed.join(other, "low").where(F.col("high") < F.col("third"))
    closed = open_.join(pairs.select(F.col("u").alias("high"), F.col("v").alias("third")), ["high", "third"])
    corners = closed.select(F.explode(F.array("low", "high", "third")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    known = nodes.select("id").distinct().join(degrees, "id", "left").join(counts, "id", "left").fillna(0, ["degree", "triangles"])
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return known.select("id", "degree", "triangles", F.when(F.col("degree") > 1, F.col("triangles") / possible).alias("clustering"))


def shortest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, steps, previous)``: shortest ways from the node with most neighbours.

    ``previous`` is the smallest neighbour one step nearer to the start; both are
    NULL for nodes that cannot be reached. Each round moves the frontier on by
    one step and joins only its own edges.
    """
    pairs = undirected_edges(nodes, edges)
    both = cut_lineage(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    known = nodes.select("id").distinct()
    start = both.groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "id").first()
    start = start or known.orderBy("id").first()
    if start is None:
        return known.select("id", F.lit(None).cast("int").alias("steps"), F.col("id").alias("previous"))
    frontier = cut_lineage(
        known.where(F.col("id") == start["id"]).select("id", F.lit(0).alias("steps"), F.lit(None).cast("long").alias("previous"))
    )
    reached, steps = frontier, 0
    while not frontier.isEmpty():
        steps += 1
        found = both.join(frontier.select(F.col("id").alias("u")), "u").groupBy(F.col("v").alias("id")).agg(F.min("u").alias("previous"))
        frontier = cut_lineage(found.join(reached, "id", "left_anti").select("id", F.lit(steps).alias("steps"), "previous"))
        reached = cut_lineage(reached.unionByName(frontier))
    log.info("all reachable nodes found after %d steps", steps - 1)
    return known.join(reached, "id", "left").select("id", "steps", "previous")
