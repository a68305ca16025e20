import pytest

from tests.oracle import assert_matches
from wingspan.plans import delays, features

CASES = [
    (features.flight_route_key, features.ROUTE_KEY_SQL),
    (features.flight_calendar_features, features.CALENDAR_FEATURES_SQL),
    (features.flight_delay_bucket, features.DELAY_BUCKET_TABLE_SQL),
    (features.flight_distance_table, features.DISTANCE_TABLE_SQL),
    (features.flight_history_dedupe, features.HISTORY_DEDUPE_SQL),
    (features.flight_category_index, features.CATEGORY_INDEX_SQL),
    (features.history_impute_delays, features.IMPUTE_DELAYS_SQL),
    (features.feature_standardize, features.STANDARDIZE_SQL),
    (delays.carrier_delay_distribution, delays.DELAY_DISTRIBUTION_SQL),
    (delays.flight_daily_delays, delays.DAILY_DELAYS_SQL),
    (delays.route_delay_stats, delays.ROUTE_DELAY_STATS_SQL),
    (delays.carrier_delay_moments, delays.DELAY_MOMENTS_SQL),
    (delays.dep_arr_delay_correlation, delays.DELAY_CORRELATION_SQL),
    (delays.route_worst_flight, delays.WORST_FLIGHT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)
