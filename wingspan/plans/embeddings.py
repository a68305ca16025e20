"""Jobs over embedding vectors: summaries, similarity, projection, clustering, classifiers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier, OneVsRest
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan.operators.matrix import gramian
from wingspan.operators.sequence import consecutive_ids
from wingspan.plans.text import split_by_id
from wingspan.sources.tables import read_table


def vectors(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "embeddings", ["vec_id", "embedding", "label"]).filter(F.col("embedding").isNotNull())
    return e.withColumn("embedding", F.col("embedding").cast("array<double>"))


def dimension(df: DataFrame) -> int:
    """The common vector length (one aggregate; the vectors have a single length)."""
    return int(df.agg(F.max(F.size("embedding"))).first()[0])


def embedding_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dimension: count, mean, sample variance, extremes, non-zeros, L1 and L2 norms."""
    e = vectors(spark, base)
    x = e.select(F.posexplode("embedding").alias("dim", "x"))
    return x.groupBy("dim").agg(
        F.count(F.lit(1)).alias("count"), F.avg("x").alias("mean"), F.var_samp("x").alias("variance"),
        F.min("x").alias("min"), F.max("x").alias("max"), F.sum((F.col("x") != 0).cast("long")).alias("num_nonzeros"),
        F.sum(F.abs("x")).alias("norm_l1"), F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm_l2")).select(
        F.col("dim").cast("int"), "count", "mean", "variance", "min", "max", "num_nonzeros", "norm_l1", "norm_l2")


SUMMARY_SQL = """WITH x AS (SELECT CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) dim, CAST(unnest(embedding) AS DOUBLE) x
                FROM embeddings WHERE embedding IS NOT NULL)
SELECT dim, count(*) count, avg(x) mean, var_samp(x) variance, min(x) min, max(x) max,
       CAST(count(*) FILTER (WHERE x <> 0) AS BIGINT) num_nonzeros, sum(abs(x)) norm_l1, sqrt(sum(x * x)) norm_l2
FROM x GROUP BY dim"""


def embedding_column_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Cosine similarity of every pair of dimensions (columns of the vector matrix)."""
    e = vectors(spark, base)
    g = gramian(e, "embedding", dimension(e))
    diag = g.filter(F.col("i") == F.col("j")).select(F.col("i").alias("k"), F.col("value").alias("n2"))
    off = g.filter(F.col("i") < F.col("j"))
    a = diag.select(F.col("k").alias("i"), F.col("n2").alias("ni"))
    b = diag.select(F.col("k").alias("j"), F.col("n2").alias("nj"))
    j = off.join(F.broadcast(a), "i").join(F.broadcast(b), "j")
    sim = F.when((F.col("ni") > 0) & (F.col("nj") > 0), F.col("value") / F.sqrt(F.col("ni") * F.col("nj")))
    return j.select("i", "j", sim.alias("similarity"))


COLUMN_SIMILARITY_SQL = """WITH x AS (SELECT vec_id, CAST(generate_subscripts(embedding, 1) - 1 AS INTEGER) d, CAST(unnest(embedding) AS DOUBLE) v
                FROM embeddings WHERE embedding IS NOT NULL),
g AS (SELECT a.d i, b.d j, sum(a.v * b.v) s FROM x a JOIN x b USING (vec_id) GROUP BY ALL),
n AS (SELECT i, s FROM g WHERE i = j)
SELECT g.i, g.j, CASE WHEN ni.s > 0 AND nj.s > 0 THEN g.s / sqrt(ni.s * nj.s) END similarity
FROM g JOIN n ni ON ni.i = g.i JOIN n nj ON nj.i = g.j WHERE g.i < g.j"""


def embedding_pca(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Coordinates on the top-k principal components (sign: largest entry positive) and variance shares."""
    e = vectors(spark, base).withColumn("v", array_to_vector("embedding"))
    m = PCA(k=k, inputCol="v", outputCol="p").fit(e)
    pc = m.pc.toArray()
    # Flip each component so its largest-magnitude entry is positive; k x d numbers, model-sized.
    comps = []
    for c in range(k):
        col = pc[:, c]
        sign = 1.0 if col[abs(col).argmax()] >= 0 else -1.0
        comps.append([float(sign * v) for v in col])
    explained = [float(v) for v in m.explainedVariance.toArray()]
    coords = F.array(*[F.aggregate(F.zip_with("embedding", F.array(*[F.lit(v) for v in comp]), lambda a, b: a * b),
                                   F.lit(0.0), lambda acc, x: acc + x) for comp in comps])
    return e.select("vec_id", coords.alias("pc"), F.array(*[F.lit(v) for v in explained]).alias("explained"))


def kmeans_assign(e: DataFrame, k: int = 10, seed: int = 5) -> DataFrame:
    """k-means run to a fixed point: every vector with its nearest mean, every mean the average of its members.

    Spark ML's k-means|| gives the start; Lloyd rounds then continue until no
    vector changes its cluster, so the reported means are exact member averages.
    """
    v = e.withColumn("v", array_to_vector("embedding")).persist()
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50, tol=1e-12).fit(v)
    before, means = None, np.array(model.clusterCenters())
    packed = v.select("embedding").mapInArrow(pack, "vectors binary").persist()
    while True:
        moved, sizes, sums = lloyd_round(packed, before, means)
        if not moved:
            break
        before, means = means, np.where(sizes > 0, sums / np.maximum(sizes, 1), means)
    packed.unpersist()
    v.unpersist()

    def assign(batches):
        for b in batches:
            d2 = squared_distances(matrix(b.column("embedding"), means.shape[1]), means)
            own = d2.argmin(1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own, pa.int32()), pa.array(np.sqrt(d2[np.arange(len(own)), own]))],
                                             ["vec_id", "embedding", "cluster", "distance"])

    rows = e.select("vec_id", "embedding")
    return rows.mapInArrow(assign, T.StructType([*rows.schema.fields, T.StructField("cluster", T.IntegerType()),
                                                 T.StructField("distance", T.DoubleType())]))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def pack(batches):
    """The numbers of many vectors as one value, which every round can read without taking rows apart."""
    for b in batches:
        if len(b):
            yield pa.RecordBatch.from_arrays([pa.array([b.column(0).flatten().to_numpy(zero_copy_only=False).tobytes()])], ["vectors"])


def squared_distances(x: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Squared distance of every vector (rows) to every mean (columns)."""
    d2 = np.empty((len(x), len(means)))
    for i in range(0, len(x), 512):  # few enough to stay in the processor's cache
        for j, m in enumerate(means):
            apart = x[i:i + 512] - m
            d2[i:i + 512, j] = np.einsum("ij,ij->i", apart, apart)
    return d2


def lloyd_round(packed: DataFrame, before: np.ndarray | None, means: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors are nearest to another of ``means`` than of ``before``, and each cluster's size and sum.

    Every task sends one k x d block of sums.
    """
    k, d = means.shape

    def blocks(batches):
        moved, sums = 0, np.zeros((k, d + 1))
        for b in batches:
            for vectors in b.column(0):
                x = np.frombuffer(vectors.as_buffer()).reshape(-1, d)
                own = squared_distances(x, means).argmin(1)
                moved += len(own) if before is None else int((squared_distances(x, before).argmin(1) != own).sum())
                members = np.eye(k)[own]
                sums[:, 0] += members.sum(0)
                sums[:, 1:] += members.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([moved]), pa.array([sums.ravel()])], ["moved", "sums"])

    parts = packed.mapInArrow(blocks, "moved long, sums array<double>").collect()
    total = np.sum([p.sums for p in parts], axis=0).reshape(k, d + 1)
    return sum(p.moved for p in parts), total[:, :1], total[:, 1:]


def embedding_kmeans(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Each vector's cluster (0..k-1) and its Euclidean distance to that cluster's mean."""
    return kmeans_assign(vectors(spark, base), k).select("vec_id", "cluster", "distance")


def embedding_silhouette(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the k-means clustering, computed by Spark ML from cluster sums."""
    a = kmeans_assign(vectors(spark, base), k).select("cluster", array_to_vector("embedding").alias("v")).persist()
    ev = ClusteringEvaluator(featuresCol="v", predictionCol="cluster", metricName="silhouette",
                             distanceMeasure="squaredEuclidean")
    score = float(ev.evaluate(a))
    a.unpersist()
    return spark.createDataFrame([(score,)], "silhouette double")


def embedding_gaussian_mixture(spark: SparkSession, base: str, k: int = 5, components: int = 8) -> DataFrame:
    """Soft clustering: each vector's most likely component and its membership probabilities.

    The mixture is fitted on the leading ``components`` principal components:
    full covariances in all 64 dimensions need far more points per component
    than small inputs have, and the projection keeps the fit well-conditioned.
    """
    e = vectors(spark, base).withColumn("raw", array_to_vector("embedding"))
    proj = PCA(k=min(components, dimension(e)), inputCol="raw", outputCol="v").fit(e)
    v = proj.transform(e)
    m = GaussianMixture(k=k, seed=9, featuresCol="v", maxIter=50, tol=1e-4).fit(v)
    return m.transform(v).select("vec_id", F.col("prediction").cast("int").alias("component"),
                                 vector_to_array("probability").alias("probability"))


def close_pairs(e: DataFrame, radius: float, slab: int = 8192) -> DataFrame:
    """All pairs ``vec_a < vec_b`` at most ``radius`` apart, with their exact distance.

    Vectors are ordered by their projection on a random direction and cut into
    slabs of ``slab`` vectors. A projection never lengthens a distance, so only
    slabs whose projections come within ``radius`` are compared, and no pair is
    lost. A task holds two slabs at a time, however many vectors there are.
    """
    if e.isEmpty():
        return e.sparkSession.createDataFrame([], "vec_a long, vec_b long, distance double")
    d = dimension(e)
    direction = np.random.default_rng(21).normal(size=d)
    direction = F.array(*[F.lit(float(x)) for x in direction / np.linalg.norm(direction)])
    at = F.aggregate(F.zip_with("embedding", direction, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    rows = consecutive_ids(e.select("vec_id", "embedding", at.alias("at")), ["at", "vec_id"], "n")
    rows = rows.withColumn("slab", F.floor((F.col("n") - 1) / slab)).persist()
    slabs = rows.groupBy("slab").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    a, b = slabs.select(F.col("slab").alias("a"), "high"), slabs.select(F.col("slab").alias("b"), "low")
    # The slack covers the rounding of the projections. One row per two slabs.
    near = a.join(F.broadcast(b), (F.col("a") <= F.col("b")) & (F.col("low") - F.col("high") <= radius * (1 + 1e-9) + 1e-9)).select("a", "b")
    left = rows.join(F.broadcast(near), F.col("slab") == F.col("a"))
    right = rows.join(F.broadcast(near.filter("a < b")), F.col("slab") == F.col("b"))
    sides = left.unionByName(right).select("a", "b", "slab", "vec_id", "embedding")

    def compare(t: pa.Table) -> pa.Table:
        ids, x = t["vec_id"].to_numpy(), matrix(t["embedding"].combine_chunks(), d)
        first = t["slab"].to_numpy() == t["a"][0].as_py()
        second = ~first if t["a"][0].as_py() != t["b"][0].as_py() else first
        ids_a, x, ids_b, y = ids[first], x[first], ids[second], x[second]
        # One product gives every squared distance less that of the radius; the distances of pairs come from the differences.
        own, norms = np.square(x).sum(1), np.square(y).sum(1)
        wide_x = np.column_stack([-2 * x, np.ones(len(x)), own - min(radius * radius, 1e300)])
        wide_y = np.column_stack([y, norms, np.ones(len(y))]).T
        rounding = 1e-9 * (own.max() + norms.max())
        found = []
        for i in range(0, len(x), 256):
            part = x[i:i + 256]
            p, q = np.nonzero(wide_x[i:i + 256] @ wide_y <= rounding)
            if second is first:
                p, q = p[q > p + i], q[q > p + i]
            distance = np.sqrt(np.square(part[p] - y[q]).sum(1))
            keep = (distance <= radius) & (ids_a[p + i] != ids_b[q])
            p, q = ids_a[p[keep] + i], ids_b[q[keep]]
            found.append((np.minimum(p, q), np.maximum(p, q), distance[keep]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["vec_a", "vec_b", "distance"])

    return sides.groupBy("a", "b").applyInArrow(compare, "vec_a long, vec_b long, distance double")


def embedding_near_pairs(spark: SparkSession, base: str, radius: float | None = None, reference_vectors: int = 2000) -> DataFrame:
    """Vector pairs within Euclidean ``radius``, found by a random projection and checked exactly.

    Without ``radius`` it is the 0.1 % quantile of all pairwise distances,
    rounded to 2 decimals. About ``reference_vectors`` vectors tell how far to
    look for it; the quantile itself is counted over all pairs. The radius
    used is returned in every row.
    """
    e = vectors(spark, base).filter(F.col("vec_id").isNotNull()).distinct().persist()
    if radius is not None:
        return close_pairs(e, radius).withColumn("radius", F.lit(float(radius)))
    same = e.groupBy("vec_id").count().agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("own")).first()
    n = same["n"] or 0
    wanted = math.ceil(0.001 * (n * n - (same["own"] or 0)) / 2)
    if not wanted:
        return close_pairs(e, 0.0).withColumn("radius", F.lit(0.0))
    ref = e if n <= reference_vectors else e.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n)) < reference_vectors)
    reach = 1.05 * (close_pairs(ref, math.inf).agg(F.percentile_approx("distance", 0.001, 100000)).first()[0] or 0.0) + 0.01
    while True:
        pairs = close_pairs(e, reach).persist(StorageLevel.DISK_ONLY)
        below = 0
        for distance, count in sorted(pairs.groupBy(F.round("distance", 2)).count().collect()):
            below += count
            if below >= wanted:
                return pairs.filter(F.col("distance") <= distance).withColumn("radius", F.lit(distance))
        pairs.unpersist()
        reach *= 1.25


def embedding_perceptron(spark: SparkSession, base: str) -> DataFrame:
    """Feed-forward network (one hidden layer of 32) classifying labels; held-out predictions."""
    e = vectors(spark, base).filter(F.col("label").isNotNull()).withColumn("v", array_to_vector("embedding"))
    e = e.withColumn("y", F.col("label").cast("double"))
    train, test = split_by_id(e, "vec_id")
    d = dimension(e)
    labels = int(e.agg(F.max("label")).first()[0]) + 1
    mlp = MultilayerPerceptronClassifier(featuresCol="v", labelCol="y", layers=[d, 32, labels], seed=17, maxIter=300)
    p = mlp.fit(train).transform(test)
    return p.select("vec_id", "label", "prediction", vector_to_array("probability").alias("probability"))


def embedding_svm_ovr(spark: SparkSession, base: str) -> DataFrame:
    """One-versus-rest linear SVMs over the labels; held-out predictions."""
    e = vectors(spark, base).filter(F.col("label").isNotNull()).withColumn("v", array_to_vector("embedding"))
    e = e.withColumn("y", F.col("label").cast("double"))
    train, test = split_by_id(e, "vec_id")
    ovr = OneVsRest(classifier=LinearSVC(maxIter=100, regParam=0.01), featuresCol="v", labelCol="y", parallelism=4)
    p = ovr.fit(train).transform(test)
    return p.select("vec_id", "label", "prediction")
