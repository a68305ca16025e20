import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from wingspan.functions.distributions import chi2_sf, kolmogorov_sf, t_two_sided
from wingspan.plans import statistics


def test_tail_probabilities_known_values():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-9)
    assert t_two_sided(1.959963984540054, 1e7) == pytest.approx(0.05, rel=1e-5)
    assert kolmogorov_sf(1.3580986393225505 / math.sqrt(100), 100) == pytest.approx(0.05, rel=1e-6)


def test_feature_correlation_matches_sql(spark, sf001):
    assert_matches(statistics.flight_feature_correlation(spark, sf001), sf001, statistics.FEATURE_CORRELATION_SQL)


def test_chi_square_statistics_match_sql(spark, sf001):
    got = statistics.carrier_bucket_chi_square(spark, sf001).drop("p_value")
    assert_matches(got, sf001, statistics.CHI_SQUARE_STATISTIC_SQL)
    for r in statistics.carrier_bucket_chi_square(spark, sf001).collect():
        assert r.p_value == pytest.approx(chi2_sf(r.statistic, r.dof), abs=1e-12)


def test_feature_selection_picks_three(spark, sf001):
    rows = statistics.feature_chi_square_select(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == sorted(["Carrier", "Origin", "Dest", "Route", "DayOfWeek", "FlightMonth"])
    assert sum(r.selected for r in rows) == 3
    carrier = next(r for r in rows if r.feature == "Carrier")
    ref = {r.test: r for r in statistics.carrier_bucket_chi_square(spark, sf001).collect()}["independence"]
    assert carrier.statistic == pytest.approx(ref.statistic) and carrier.dof == ref.dof


def test_ks_statistic_brute_force(spark, sf0001):
    import numpy as np
    x = np.sort(duck(sf0001, """SELECT DepDelay FROM flight_history WHERE DepDelay IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNum, Origin ORDER BY loaded_at DESC, record_id DESC) = 1
        """).DepDelay.to_numpy())
    mu, sd = x.mean(), x.std(ddof=1)
    cdf = np.array([0.5 * math.erfc(-(v - mu) / (sd * math.sqrt(2))) for v in x])
    n = len(x)
    i = np.arange(1, n + 1)
    d = max((i / n - cdf).max(), (cdf - (i - 1) / n).max())
    r = statistics.dep_delay_ks_normal(spark, sf0001).first()
    assert r.n == n and r.statistic == pytest.approx(d, abs=1e-9)
    assert r.p_value == pytest.approx(kolmogorov_sf(d, n), abs=1e-12)


def test_chi_square_of_millions_of_rows(spark):
    rows = spark.range(4_000_000).select(F.lit("same").alias("feature"), (F.col("id") % 2).cast("string").alias("value"), (F.col("id") % 2).alias("label"))
    r = statistics.chi_square_tables(rows).first()
    assert (r.statistic, r.dof) == (pytest.approx(4_000_000), 1)


def test_uniform_fit_of_billions(spark):
    r = statistics.uniform_fit(spark.createDataFrame([(3_000_000_000,), (1_000_000_000,)], "o long")).first()
    assert (r.statistic, r.dof) == (pytest.approx(1e9), 1)
