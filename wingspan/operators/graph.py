"""Graph algorithms as iterated DataFrame joins and aggregations.

Vertices are ``(id)`` frames and edges ``(src, dst[, weight])`` frames.
Every loop cuts its lineage with a reliable checkpoint every few rounds, so
plans do not grow with the round count and a lost executor recomputes from
the last checkpoint only. Loops that run to convergence stop when a round
changes nothing; a round limit, when given, is an error if reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.session import checkpoint_root

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def pagerank(vertices: DataFrame, edges: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """rank(v) = (1 - d) + d * sum(rank(u) / outdegree(u)) over edges u -> v, from 1.0, ``rounds`` times.

    ``edges`` must be distinct. Vertices without in-edges get 1 - d.
    """
    e = edges.select("src", "dst").join(
        edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")), "src").persist()
    ranks = vertices.select("id", F.lit(1.0).alias("rank"))
    for i in range(1, rounds + 1):
        contrib = (e.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") / F.col("_deg")).alias("_in")))
        ranks = vertices.select("id").join(contrib, "id", "left").select(
            "id", (F.lit(1 - damping) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        ranks = _cut(ranks, i)
    return ranks


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops removed, distinct."""
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every vertex with the smallest id in its component (edges taken as undirected).

    Labels propagate one hop per round; the loop stops when no label changes.
    """
    e = undirected(edges).persist()
    labels = vertices.select("id", F.col("id").alias("label"))
    i = 0
    while True:
        i += 1
        nb = e.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("_nb"))
        new = labels.join(nb, "id", "left").select("id", F.least("label", F.coalesce("_nb", "label")).alias("label"))
        new = _cut(new, i).persist()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "id").filter(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
        if max_rounds is not None and i >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def shortest_paths(vertices: DataFrame, edges: DataFrame, source_id, max_rounds: int | None = None) -> DataFrame:
    """Least total weight from ``source_id`` and the fewest hops among least-weight paths.

    Bellman-Ford relaxation: each round extends the current best (weight,
    hops) of every vertex by one edge and keeps the lexicographic minimum;
    it stops when no vertex improves. Unreachable vertices get nulls.
    """
    e = edges.select("src", "dst", "weight").persist()
    best = vertices.filter(F.col("id") == F.lit(source_id)).select(
        "id", F.struct(F.lit(0.0).alias("w"), F.lit(0).alias("h")).alias("b"))
    i = 0
    while True:
        i += 1
        ext = e.join(best.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.struct((F.col("b.w") + F.col("weight")).alias("w"), (F.col("b.h") + 1).alias("h")).alias("b"))
        new = best.unionByName(ext).groupBy("id").agg(F.min("b").alias("b"))
        new = _cut(new, i).persist()
        improved = new.join(best.withColumnRenamed("b", "_old"), "id", "left").filter(
            F.col("_old").isNull() | (F.col("b") < F.col("_old"))).limit(1).count()
        best = new
        if improved == 0:
            break
        if max_rounds is not None and i >= max_rounds:
            raise RuntimeError(f"shortest paths did not converge in {max_rounds} rounds")
    return vertices.select("id").join(best, "id", "left").select("id", F.col("b.w").alias("weight"), F.col("b.h").alias("hops"))


def reachability(edges: DataFrame) -> DataFrame:
    """All (src, dst) joined by a directed path of one or more edges, with the fewest hops.

    Breadth-first from every source at once: the frontier holds pairs first
    reached in the last round; it is extended by one edge and pairs already
    known are removed, until the frontier is empty.
    """
    e = edges.select("src", "dst").distinct().persist()
    known = e.select("src", "dst", F.lit(1).alias("min_hops"))
    known = _cut(known, 0).persist()
    frontier = known
    hops = 1
    while True:
        hops += 1
        step = (frontier.select("src", F.col("dst").alias("mid")).join(e.withColumnRenamed("src", "mid").withColumnRenamed("dst", "nxt"), "mid")
                .select("src", F.col("nxt").alias("dst")).distinct())
        frontier = step.join(known.select("src", "dst"), ["src", "dst"], "left_anti").select(
            "src", "dst", F.lit(hops).alias("min_hops"))
        frontier = _cut(frontier, 0).persist()
        if frontier.limit(1).count() == 0:
            return known
        known = _cut(known.unionByName(frontier), 0).persist()


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph.

    Edges are oriented from lower to higher (degree, id), so each vertex only
    pairs up its higher-ranked neighbours: the wedge count stays O(m^1.5)
    even around hubs. Closed wedges are triangles; each is credited to its
    three vertices.
    """
    u = undirected(edges)
    deg = u.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    ranked = u.join(deg.select(F.col("id").alias("src"), F.col("d").alias("ds")), "src").join(
        deg.select(F.col("id").alias("dst"), F.col("d").alias("dd")), "dst")
    fwd = ranked.filter(F.struct("ds", "src") < F.struct("dd", "dst")).select("src", "dst").persist()
    wedges = fwd.alias("a").join(fwd.alias("b"), F.col("a.src") == F.col("b.src")).filter(
        F.col("a.dst") < F.col("b.dst")).select(F.col("a.src").alias("v"), F.col("a.dst").alias("x"), F.col("b.dst").alias("y"))
    closed = wedges.join(u.select(F.col("src").alias("x"), F.col("dst").alias("y")), ["x", "y"])
    credit = closed.select(F.explode(F.array("v", "x", "y")).alias("id"))
    counts = credit.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return vertices.select("id").join(counts, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
