"""Plan shapes that matter at scale: pruned scans, broadcast lookups, partial limits before shuffles."""

from wingspan.plans import delays, features


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(delays.route_delay_stats(spark, sf0001))
    schema = p[p.index("ReadSchema: struct<"):].split(">")[0]
    for unused in ["TailNum", "CRSDepTime", "Distance"]:
        assert unused not in schema, schema


def test_dedupe_limits_groups_before_the_shuffle(spark, sf0001):
    p = plan(delays.carrier_delay_distribution(spark, sf0001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_departure_zones_join_is_broadcast(spark, sf0001):
    p = plan(features.flight_departure_utc(spark, sf0001))
    assert "BroadcastHashJoin" in p
