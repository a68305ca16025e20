"""Jobs on the route network: airports as vertices, flown airport pairs as edges."""

from __future__ import annotations

from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wingspan.operators import graph as G
from wingspan.plans.common import DISTINCT_HISTORY_SQL, distinct_history
from wingspan.plans.delays import most_frequent
from wingspan.session import checkpoint_root
from wingspan.sources.tables import history, read_table


def route_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct flown airport pairs, checkpointed so that the history is read once for vertices, edges and all rounds."""
    checkpoint_root(spark)
    return history(spark, base, ["Origin", "Dest"]).distinct().checkpoint()


def airports_flown(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("Origin", "Dest")).alias("id")).distinct()


def directed_edges(pairs: DataFrame, self_loops: bool = False) -> DataFrame:
    e = pairs.select(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).distinct()
    return e if self_loops else e.filter(F.col("src") != F.col("dst"))


def airport_pagerank(spark: SparkSession, base: str, rounds: int = 20) -> DataFrame:
    """PageRank of airports over distinct flown routes, 20 rounds from 1.0."""
    pairs = route_pairs(spark, base)
    r = G.pagerank(airports_flown(pairs), directed_edges(pairs), rounds)
    return r.select(F.col("id").alias("airport"), "rank")


def pagerank_sql(edges_sql: str, vertices_sql: str, rounds: int = 20) -> str:
    """PageRank unrolled into ``rounds`` chained CTEs (DuckDB)."""
    parts = [f"e AS ({edges_sql})", f"v AS ({vertices_sql})",
             "deg AS (SELECT src, count(*) d FROM e GROUP BY src)", "r0 AS (SELECT id, 1.0::DOUBLE rank FROM v)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT v.id, 0.15 + 0.85 * coalesce(c.s, 0) rank FROM v LEFT JOIN "
            f"(SELECT e.dst id, sum(r.rank / deg.d) s FROM e JOIN deg USING (src) JOIN r{i-1} r ON r.id = e.src GROUP BY e.dst) c "
            f"ON c.id = v.id)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, rank FROM r{rounds}"


PAGERANK_SQL = pagerank_sql(
    "SELECT DISTINCT Origin src, Dest dst FROM flight_history WHERE Origin <> Dest",
    "SELECT DISTINCT a id FROM (SELECT Origin a FROM flight_history UNION SELECT Dest FROM flight_history)",
).replace("SELECT id, rank FROM r20", "SELECT id airport, rank FROM r20")


def airport_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the undirected route network: smallest code and size."""
    pairs = route_pairs(spark, base)
    lab = G.connected_components(airports_flown(pairs), directed_edges(pairs))
    size = lab.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return lab.join(size, "label").select(F.col("id").alias("airport"), F.col("label").alias("component"), "size")


COMPONENTS_SQL = """WITH RECURSIVE
e AS (SELECT DISTINCT Origin a, Dest b FROM flight_history UNION SELECT DISTINCT Dest, Origin FROM flight_history),
v AS (SELECT DISTINCT a id FROM e),
r(s, t) AS (SELECT id, id FROM v UNION SELECT r.s, e.b FROM r JOIN e ON e.a = r.t),
c AS (SELECT s airport, min(t) component FROM r GROUP BY s)
SELECT airport, component, count(*) OVER (PARTITION BY component) size FROM c"""


def airport_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Triangles through each airport of the undirected simple route graph."""
    pairs = route_pairs(spark, base)
    t = G.triangle_counts(airports_flown(pairs), directed_edges(pairs))
    return t.select(F.col("id").alias("airport"), "triangles")


TRIANGLES_SQL = """WITH
u AS (SELECT DISTINCT least(Origin, Dest) a, greatest(Origin, Dest) b FROM flight_history WHERE Origin <> Dest),
v AS (SELECT DISTINCT a id FROM (SELECT Origin a FROM flight_history UNION SELECT Dest FROM flight_history)),
t AS (SELECT x.a p, x.b q, y.b r FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b),
c AS (SELECT id, count(*) n FROM (SELECT p id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY id)
SELECT v.id airport, CAST(coalesce(n, 0) AS BIGINT) triangles FROM v LEFT JOIN c USING (id)"""


def airport_shortest_distance(spark: SparkSession, base: str) -> DataFrame:
    """Least flown mileage and hops from the busiest origin to every airport."""
    h = history(spark, base, ["Origin", "Dest", "Distance"])
    src = most_frequent(h, "Origin").first()["Origin"]
    w = h.filter(F.col("Distance").isNotNull()).groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(
        F.min("Distance").alias("weight"))
    sp = G.shortest_paths(airports_flown(h), w, src)
    return sp.select(F.col("id").alias("airport"), F.col("weight").alias("miles"), F.col("hops").cast("int"))


def airport_reachability(spark: SparkSession, base: str) -> DataFrame:
    """All ordered airport pairs joined by a directed path, with the fewest hops."""
    pairs = route_pairs(spark, base)
    r = G.reachability(directed_edges(pairs, self_loops=True))
    return r.select("src", "dst", F.col("min_hops").cast("int"))


def airport_neighbor_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per airport, its busier in-neighbours (more departures) and their mean departure delay."""
    d = distinct_history(spark, base, ["Origin", "Dest", "DepDelay"])
    dep = d.groupBy("Origin").agg(F.count(F.lit(1)).alias("departures"), F.avg("DepDelay").alias("mean_dep"))
    e = d.select("Origin", "Dest").distinct()
    src = dep.select(F.col("Origin"), F.col("departures").alias("du"), "mean_dep")
    dst = dep.select(F.col("Origin").alias("Dest"), F.col("departures").alias("dv"))
    j = e.join(src, "Origin").join(dst, "Dest", "left").filter(F.col("du") > F.coalesce("dv", F.lit(0)))
    return j.groupBy(F.col("Dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("busier_neighbors"), F.avg("mean_dep").alias("mean_neighbor_dep_delay"))


NEIGHBOR_DELAY_SQL = f"""WITH {DISTINCT_HISTORY_SQL},
dep AS (SELECT Origin a, count(*) n, avg(DepDelay) m FROM dh GROUP BY Origin),
e AS (SELECT DISTINCT Origin, Dest FROM dh)
SELECT e.Dest airport, count(*) busier_neighbors, avg(u.m) mean_neighbor_dep_delay
FROM e JOIN dep u ON u.a = e.Origin LEFT JOIN dep v ON v.a = e.Dest
WHERE u.n > coalesce(v.n, 0) GROUP BY e.Dest"""


def carrier_subgraph_top_airports(spark: SparkSession, base: str, carrier: str | None = None) -> DataFrame:
    """Top five airports by PageRank in one carrier's own network (default: the carrier with most rows)."""
    h = history(spark, base, ["Carrier", "Origin", "Dest"])
    if carrier is None:
        carrier = most_frequent(h, "Carrier").first()["Carrier"]
    ap = read_table(spark, base, "airports", ["airport_code", "airport_name", "state"])
    codes = F.broadcast(ap.select("airport_code"))
    sub = (h.filter(F.col("Carrier") == carrier)
           .join(codes.withColumnRenamed("airport_code", "Origin"), "Origin", "left_semi")
           .join(codes.withColumnRenamed("airport_code", "Dest"), "Dest", "left_semi"))
    e = directed_edges(sub)
    v = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    r = G.pagerank(v, e, 20)
    top = r.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(5)
    top = top.withColumn("pos", F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("id").asc())))
    return top.join(F.broadcast(ap), top.id == ap.airport_code).select(
        F.col("pos").cast("int"), F.col("id").alias("airport"), "airport_name", "state", "rank")


SUBGRAPH_SQL = pagerank_sql(
    """SELECT DISTINCT Origin src, Dest dst FROM flight_history
       WHERE Origin <> Dest AND Carrier = (SELECT Carrier FROM flight_history GROUP BY Carrier ORDER BY count(*) DESC, Carrier LIMIT 1)
         AND Origin IN (SELECT airport_code FROM airports) AND Dest IN (SELECT airport_code FROM airports)""",
    "SELECT DISTINCT id FROM (SELECT src id FROM e UNION SELECT dst FROM e)",
).replace("SELECT id, rank FROM r20", """SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) pos, id airport, airport_name, state, rank
FROM r20 JOIN airports ON airport_code = id ORDER BY pos LIMIT 5""")


def airport_power_iteration_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Power-iteration clustering of airports on symmetric flight-count affinities."""
    d = distinct_history(spark, base, ["Origin", "Dest"]).filter(F.col("Origin") != F.col("Dest"))
    a = d.select(F.least("Origin", "Dest").alias("a"), F.greatest("Origin", "Dest").alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    ids = a.select(F.explode(F.array("a", "b")).alias("airport")).distinct()
    from wingspan.operators.sequence import consecutive_ids
    ids = consecutive_ids(ids, ["airport"], "vid")
    e = (a.join(ids.select(F.col("airport").alias("a"), F.col("vid").alias("src")), "a")
         .join(ids.select(F.col("airport").alias("b"), F.col("vid").alias("dst")), "b").select("src", "dst", "weight"))
    pic = PowerIterationClustering(k=k, maxIter=30, initMode="degree", weightCol="weight")
    c = pic.assignClusters(e)
    return c.join(ids, c.id == ids.vid).select("airport", F.col("cluster").cast("int"))
