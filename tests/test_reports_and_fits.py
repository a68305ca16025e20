"""Reports against SQL, and fits and factors against NumPy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from wingspan.operators.days import fill_days
from wingspan.operators.label_sets import label_set_metrics
from wingspan.operators.overlap import set_overlaps
from wingspan.operators.polynomial import polynomial_fit
from wingspan.operators.tall_matrix import orthonormal, singular_vectors, triangle
from wingspan.plans import factors, fits, reports


@pytest.mark.parametrize("job, sql", [
    (reports.monthly_state_report, reports.STATE_REPORT_SQL), (reports.origin_delay_calendar_fill, reports.CALENDAR_FILL_SQL),
    (reports.carrier_route_overlap, reports.ROUTE_OVERLAP_SQL)])
def test_reports_match_sql(spark, sf0001, job, sql):
    assert_matches(job(spark, sf0001), sf0001, sql)


def test_changed_text_changes_the_report(spark, sf0001):
    got = reports.monthly_state_report(spark, sf0001, "SELECT count(*) AS n FROM flights WHERE Diverted = 1").first()["n"]
    assert got == duck(sf0001, f"WITH {reports.CURRENT_FLIGHTS_SQL} SELECT count(*) n FROM cur WHERE Diverted = 1")["n"][0]


@pytest.mark.parametrize("gap", [7, 8, 15])
def test_gaps_are_filled_from_both_ends(spark, gap):
    first = dt.date(2024, 2, 20)
    day = [first + dt.timedelta(days=i) for i in range(gap + 2)]
    rows = spark.createDataFrame([("a", day[0], 1.0), ("a", day[3], None), ("a", day[-1], 2.0), ("b", day[1], None)], "k string, d date, v double")
    got = {(r.k, r.d): (r.v, r.source) for r in fill_days(rows, rows, "k", "d", "v", day[0], day[-1], 7, 7).collect()}
    want = [(1.0, "observed")] + [(1.0, "earlier") if i <= 7 else (2.0, "later") if gap + 1 - i <= 7 else (None, None) for i in range(1, gap + 1)] + [(2.0, "observed")]
    assert [got["a", d] for d in day] == want
    assert all(got["b", d] == (None, None) for d in day) and len(got) == 2 * len(day)


def test_overlaps_match_python_sets(spark):
    rng = np.random.default_rng(3)
    sets = {c: set(rng.integers(0, 30, 12).tolist()) for c in "abcdef"} | {"z": {99}}
    rows = spark.createDataFrame([(c, i) for c, s in sets.items() for i in s] * 2, "c string, i int")
    got = {(r.a, r.b): (r.size_a, r.size_b, r.common) for r in set_overlaps(rows, "c", ["i"]).collect()}
    assert got == {(a, b): (len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a in sets for b in sets if a < b and sets[a] & sets[b]}


def test_polynomial_fit_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x, d = rng.normal(10, 30, 500).round(), rng.uniform(60, 2800, 500).round()
    y = 3 + 0.9 * x + 0.002 * x * x - 0.004 * d + 1e-6 * d * d + 1e-4 * x * d + rng.normal(0, 5, 500)
    rows = spark.createDataFrame(list(zip(x.tolist(), d.tolist(), y.tolist())), "x double, d double, y double")
    got = polynomial_fit(rows, ["x", "d"], "y")
    assert list(got) == ["intercept", "x", "x^2", "d", "x*d", "d^2", "n", "r2", "rmse"]
    terms = np.stack([np.ones(500), x, x * x, d, x * d, d * d], 1)
    size = np.linalg.norm(terms, axis=0)
    b = np.linalg.lstsq(terms / size, y, rcond=None)[0] / size
    assert np.allclose([*got.values()][:6], b, rtol=1e-6)
    assert np.isclose(got["rmse"], np.sqrt(np.mean((y - terms @ b) ** 2))) and np.isclose(got["r2"], 1 - np.var(y - terms @ b) / np.var(y))
    assert polynomial_fit(rows.limit(0), ["x", "d"], "y")["n"] == 0


def test_survival_fit_has_the_greatest_likelihood(spark):
    rng = np.random.default_rng(7)
    n = 600
    terms = np.stack([rng.integers(0, 2, n), rng.uniform(5, 23, n), rng.integers(0, 2, n)], 1).astype(float)
    log_t = 4 + terms @ [0.2, 0.01, -0.1] + 0.3 * np.log(rng.exponential(size=n))
    left = log_t < np.log(75)
    log_t = np.where(left, log_t, np.log(75))
    rows = spark.createDataFrame([(float(np.exp(t)), float(g), *map(float, x)) for t, g, x in zip(log_t, left, terms)],
                                 "t double, left double, hub double, dep_hour double, summer double")
    found = fits.fit_departure_times(rows)
    assert [k for k, _ in found] == ["intercept", "hub", "dep_hour", "summer", "scale"]

    def likelihood(p):
        e = (log_t - p[0] - terms @ p[1:4]) / p[4]
        return float(np.sum(np.where(left, e - np.log(p[4]), 0) - np.exp(e)))

    best = np.array([v for _, v in found])
    for i in range(5):
        for step in (-2e-3, 2e-3):
            assert likelihood(best + step * np.eye(5)[i]) < likelihood(best)


def test_cancelled_flights_are_censored(spark):
    day = dt.date(2024, 7, 1)
    rows = [(day, "A", 1330, None, 1), (day, "A", 600, 15.0, 0), (day, "B", 600, -60.0, 0), (day, "B", None, 1.0, 0), (day, "B", 600, float("nan"), 0)]
    got = fits.departure_times(spark.createDataFrame(rows, "FlightDate date, Origin string, CRSDepTime int, DepDelay double, Cancelled int")).collect()
    assert [tuple(r) for r in got] == [(60.0, 0.0, 1.0, 13.5, 1.0), (75.0, 1.0, 1.0, 6.0, 1.0)]  # two each: A comes first


def test_label_sets_worked_out_by_hand(spark):
    rows = [("a", [0.0, 1.0], [1.0]), ("b", [2.0], [2.0]), ("c", [0.0], [1.0, 2.0])]
    got = {r.k: (r.subset_accuracy, r.hamming_loss, r.micro_f1) for r in label_set_metrics(
        spark.createDataFrame(rows, "k string, actual array<double>, predicted array<double>")).collect()}
    want = {"a": (0, 1 / 3, 2 / 3), "b": (1, 0, 1), "c": (0, 1, 0), None: (1 / 3, 4 / 9, 4 / 8)}
    assert all(np.allclose(got[k], want[k]) for k in want) and len(got) == 4


def test_factors_match_numpy(spark):
    rng = np.random.default_rng(9)
    a = rng.normal(size=(400, 6)) * [1, 10, 0.1, 3, 5, 1] + 2
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(a)], "id long, v array<double>").repartition(40)
    sign = np.linalg.qr(a)
    flip = np.sign(np.diag(sign.R))
    assert np.allclose(triangle(rows, "v", 6), sign.R * flip[:, None])
    q, r = orthonormal(rows, "v", 6, "id")
    got = np.array([x.q for x in q.orderBy("id").collect()])
    assert np.allclose(got, sign.Q * flip) and np.allclose(got @ r, a)
    u, s = singular_vectors(rows, "v", 6, 3)
    left = np.array([x.u for x in rows.select("id", u.alias("u")).orderBy("id").collect()])
    want = np.linalg.svd(a, full_matrices=False)
    assert np.allclose(s, want.S[:3]) and np.allclose(np.abs(left), np.abs(want.U[:, :3])) and np.allclose(left.T @ left, np.eye(3))


@pytest.mark.parametrize("size", [3, 60])
def test_dependent_columns_and_few_rows(spark, size):
    a = np.random.default_rng(2).normal(size=(size, 5))
    a[:, 2] = a[:, 0] - a[:, 1]
    a[:, 4] = 0
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(a)], "id long, v array<double>")
    q, r = orthonormal(rows, "v", 5, "id")
    q = np.array([x.q for x in q.orderBy("id").collect()])
    assert q.shape == (size, min(size, 5)) and np.allclose(q.T @ q, np.eye(q.shape[1]))
    assert np.allclose(q @ r, a) and np.allclose(r, np.triu(r)) and (np.diag(r) >= -1e-12).all()
    _, s = singular_vectors(rows, "v", 5, 5)
    assert len(s) == 3


def test_embedding_factors_cover_all_vectors(spark, sf0001):
    rows, width = factors.matrix_rows(spark, sf0001)
    q = np.array([r.q for r in factors.embedding_qr(spark, sf0001).collect()])
    assert q.shape == (rows.count(), width) and np.allclose(q.T @ q, np.eye(width))
    u = factors.embedding_svd(spark, sf0001).select("u", F.size("s").alias("k")).toPandas()
    u, k = np.stack(u["u"]), u["k"][0]
    assert len(u) == len(q) and np.allclose(u.T @ u, np.eye(k))
