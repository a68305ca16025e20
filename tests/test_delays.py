import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from wingspan.plans import delays, network

CASES = [
    (delays.routes_above_carrier_mean, delays.ROUTES_ABOVE_CARRIER_MEAN_SQL),
    (delays.carrier_weekday_pivot, delays.WEEKDAY_PIVOT_SQL),
    (delays.carrier_cumulative_cancellations, delays.CUMULATIVE_CANCELLATIONS_SQL),
    (delays.most_delayed_flights, delays.MOST_DELAYED_SQL),
    (delays.top_delays_per_origin, delays.TOP_DELAYS_PER_ORIGIN_SQL),
    (delays.delay_rollup_carrier_origin_month, delays.ROLLUP_SQL),
    (delays.origin_rolling_delay, delays.ROLLING_DELAY_SQL),
    (delays.arr_delay_histogram, delays.HISTOGRAM_SQL),
    (delays.arr_delay_density, delays.DENSITY_SQL),
    (delays.route_linear_fit, delays.LINEAR_FIT_SQL),
    (delays.carrier_delay_outliers, delays.OUTLIERS_SQL),
    (network.carrier_network_size, network.NETWORK_SIZE_SQL),
    (network.carrier_route_rank, network.ROUTE_RANK_SQL),
    (network.route_changes_between_years, network.ROUTE_CHANGES_SQL),
    (network.orphan_airport_flights, network.ORPHAN_SQL),
    (network.route_distance_coverage, network.DISTANCE_COVERAGE_SQL),
    (network.busiest_routes, network.BUSIEST_ROUTES_SQL),
    (network.route_matrix_two_hop, network.TWO_HOP_SQL),
    (network.airport_pair_distances, network.PAIR_DISTANCES_SQL),
    (network.tail_daily_itinerary, network.ITINERARY_SQL),
    (network.tail_delay_propagation, network.DELAY_PROPAGATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_route_percentiles_within_rank_error(spark, sf001):
    got = delays.route_delay_percentiles(spark, sf001).toPandas()
    exact = duck(sf001, """
        WITH cur AS (SELECT * FROM flight_history QUALIFY row_number() OVER (
            PARTITION BY FlightDate, Carrier, FlightNum, Origin ORDER BY loaded_at DESC, record_id DESC) = 1)
        SELECT Origin, Dest, list(ArrDelay ORDER BY ArrDelay) v FROM cur WHERE ArrDelay IS NOT NULL GROUP BY ALL""")
    m = got.merge(exact, on=["Origin", "Dest"])
    assert len(m) == len(exact) == len(got)
    import math
    for _, r in m.iterrows():
        n = len(r.v)
        assert r.n == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = max(1, math.ceil(p * n))
            tol = max(1, 0.001 * n)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_distinct_tails_within_error(spark, sf001):
    got = network.daily_distinct_tails_approx(spark, sf001).toPandas()
    exact = duck(sf001, """SELECT FlightDate, Origin, count(DISTINCT TailNum) e FROM flight_history
                           WHERE TailNum IS NOT NULL GROUP BY ALL""")
    got["FlightDate"] = got.FlightDate.astype(str)
    exact["FlightDate"] = exact.FlightDate.astype(str).str[:10]
    m = got.merge(exact, on=["FlightDate", "Origin"])
    assert len(m) == len(exact) == len(got)
    bad = m[(m.e >= 10) & ((m.tails_approx - m.e).abs() > 0.2 * m.e) | (m.e < 10) & ((m.tails_approx - m.e).abs() > 2)]
    assert bad.empty
