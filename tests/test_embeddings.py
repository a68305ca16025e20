import numpy as np
import pytest

from tests.oracle import assert_matches, duck
from wingspan.plans import embeddings as E


@pytest.mark.parametrize("job,sql", [
    (E.embedding_summary, E.SUMMARY_SQL),
    (E.embedding_column_similarity, E.COLUMN_SIMILARITY_SQL),
], ids=["summary", "column_similarity"])
def test_embeddings_match_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql, digits=5)


def matrix(base):
    d = duck(base, "SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL ORDER BY vec_id")
    return d.vec_id.to_numpy(), np.stack(d.embedding.to_numpy()).astype(float)


def test_kmeans_fixed_point_and_silhouette(spark, sf001):
    ids, x = matrix(sf001)
    got = E.embedding_kmeans(spark, sf001).toPandas().set_index("vec_id").loc[ids]
    c = got.cluster.to_numpy()
    k = 10
    assert sorted(set(c)) == list(range(k))
    means = np.stack([x[c == j].mean(0) for j in range(k)])
    d2 = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert (d2.argmin(1) == c).all()
    assert np.allclose(got.distance.to_numpy(), np.sqrt(d2[np.arange(len(c)), c]), atol=1e-6)
    dist = ((x[:, None, :] - x[None]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = c == c[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, c == j].mean() for j in range(k) if j != c[i])
        s.append((b - a) / max(a, b))
    sil = E.embedding_silhouette(spark, sf001).first().silhouette
    assert sil == pytest.approx(np.mean(s), abs=1e-6)


def test_pca_against_numpy(spark, sf001):
    ids, x = matrix(sf001)
    got = E.embedding_pca(spark, sf001).toPandas().set_index("vec_id").loc[ids]
    cov = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:3]
    comps = v[:, order]
    for j in range(3):
        if comps[np.abs(comps[:, j]).argmax(), j] < 0:
            comps[:, j] *= -1
    assert np.allclose(np.stack(got.pc.to_numpy()), x @ comps, atol=1e-6)
    assert np.allclose(got.explained.iloc[0], w[order] / w.sum(), atol=1e-6)


def test_near_pairs_exact_and_complete(spark, sf001):
    ids, x = matrix(sf001)
    got = E.embedding_near_pairs(spark, sf001).toPandas()
    r = got.radius.iloc[0]
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(-1))
    iu = np.triu_indices(len(x), 1)
    assert r == round(float(np.quantile(d[iu], 0.001)), 2) or abs(r - np.quantile(d[iu], 0.001)) < 0.01
    truth = {(ids[i], ids[j]) for i, j in zip(*iu) if d[i, j] <= r}
    found = set(zip(got.vec_a, got.vec_b))
    assert found <= truth and len(found) >= 0.9 * len(truth)


def test_mixture_probabilities(spark, sf0001):
    g = E.embedding_gaussian_mixture(spark, sf0001).toPandas()
    for p, c in zip(g.probability, g.component):
        assert sum(p) == pytest.approx(1.0) and int(np.argmax(p)) == c


def test_close_pairs_across_slabs(spark):
    x = np.random.default_rng(3).normal(size=(300, 4)).round(1)
    x[200:220] = x[0]
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    for radius in (0.0, 0.9):
        got = {(r.vec_a, r.vec_b): r.distance for r in E.close_pairs(df, radius, slab=32).collect()}
        assert got == {(i, j): pytest.approx(d[i, j]) for i, j in zip(*np.triu_indices(300, 1)) if d[i, j] <= radius}
    assert E.close_pairs(df.limit(0), 1.0).count() == 0


def test_radius_counts_every_pair(spark, sf001):
    _, x = matrix(sf001)
    d = np.sort(np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))[np.triu_indices(len(x), 1)])
    exact = round(float(d[int(np.ceil(0.001 * len(d))) - 1]), 2)
    assert E.embedding_near_pairs(spark, sf001, reference_vectors=20).first().radius == exact


def test_lloyd_round_sums_members_and_counts_moves(spark):
    x = np.random.default_rng(5).normal(size=(1500, 3))
    df = spark.createDataFrame([(row.tolist(),) for row in x], "embedding array<double>").repartition(3)
    before, means = x[:4], x[4:8]
    near = [((x[:, None] - m[None]) ** 2).sum(-1).argmin(1) for m in (before, means)]
    moved, sizes, sums = E.lloyd_round(df.mapInArrow(E.pack, "vectors binary"), before, means)
    assert moved == (near[0] != near[1]).sum() and sizes.ravel().tolist() == np.bincount(near[1], minlength=4).tolist()
    assert np.allclose(sums, [x[near[1] == j].sum(0) for j in range(4)])
