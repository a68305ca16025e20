import datetime as dt

from pyspark.sql import functions as F
from wingspan.sources.requests import decode, first_copies, read_messages

SCHEMA = "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary, msg_ts timestamp"


def msgs(spark, values):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, 0, "t", None, v, t0 + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_reasons_and_normalisation(spark):
    # Made-up request payloads for the test, valid and broken.
    good = b'{"RequestId": "r1", "FlightDate": "2024-03-05", "Carrier": " kx", "FlightNum": 12, "Origin": "abc ", "Dest": "DEF", "DepDelay": "7", "RequestedAt": "2024-03-04T10:00:00.000Z"}'
    values = [
        good,
        None,
        b"",
        b'{"RequestId": "r2", "FlightDate": "2024-03-05"',
        b"\xff\xfe\x00junk",
        b"[1, 2]",
        b'{"RequestId": "", "FlightDate": "2024-03-05", "Carrier": "KX", "Origin": "A", "Dest": "B"}',
        b'{"RequestId": "r3", "FlightDate": "03/05/2024", "Carrier": "KX", "Origin": "A", "Dest": "B"}',
        b'{"RequestId": "r4", "FlightDate": "2024-02-30", "Carrier": "KX", "Origin": "A", "Dest": "B"}',
        b'{"RequestId": "r5", "FlightDate": "2024-03-05", "Carrier": "  ", "Origin": "A", "Dest": "B"}',
        b'{"RequestId": "r6", "FlightDate": "2024-03-05", "Carrier": "KX", "Origin": "A", "Dest": "B", "DepDelay": "soon", "RequestedAt": "yesterday"}',
        good + b" and more",
        good + b"] more",
        good + b"} more",
        good + b"," + good,
        good.replace(b'"7"', b'"NaN"') + b" \n",
        good.replace(b'"7"', b'"1e1"'),
        good.replace(b"2024-03-05", b""),
    ]
    out = decode(msgs(spark, values)).orderBy("msg_offset").collect()
    assert [r.reason for r in out] == [None, "null_value", "not_json", "not_json", "not_json", "not_json",
                                       "missing_field", "bad_date", "bad_date", "missing_field", None,
                                       "not_json", "not_json", "not_json", "not_json", None, None, "missing_field"]
    a = out[0]
    assert (a.Carrier, a.Origin, a.Dest, a.DepDelay, a.FlightNum) == ("KX", "ABC", "DEF", 7.0, 12)
    assert a.FlightDate == dt.date(2024, 3, 5) and a.RequestedAt == dt.datetime(2024, 3, 4, 10, 0)
    assert out[10].DepDelay is None and out[10].RequestedAt is None
    assert (out[15].DepDelay, out[16].DepDelay) == (None, 10.0)


def test_each_message_is_parsed_once(spark):
    valid = decode(msgs(spark, [b"{}"])).filter(F.col("reason").isNull())
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_first_copies_keep_lowest_offset(spark, sf001):
    d = decode(read_messages(spark, sf001)).filter(F.col("reason").isNull())
    f = first_copies(d)
    assert f.count() == f.select("RequestId").distinct().count() == d.select("RequestId").distinct().count()
    lowest = d.groupBy("RequestId").agg(F.min("msg_offset").alias("m"))
    assert f.join(lowest, "RequestId").filter(F.col("m") != F.col("msg_offset")).count() == 0


def test_asof_backward_edge_rows(spark):
    from wingspan.operators.asof import asof_backward
    t = dt.datetime
    left = spark.createDataFrame([
        (1, "a", t(2024, 1, 2, 10, 0)),   # exact time match, tie broken by the larger id
        (2, "a", t(2024, 1, 5, 0, 1)),    # only a match days earlier
        (3, "b", t(2024, 1, 1, 0, 0)),    # nothing earlier
        (4, None, t(2024, 1, 1, 0, 5)),   # null key never matches, even in the same bucket
    ], "id int, k string, lt timestamp")
    right = spark.createDataFrame([
        ("a", t(2024, 1, 2, 10, 0), 7, 1.0), ("a", t(2024, 1, 2, 10, 0), 9, 2.0), ("a", t(2024, 1, 2, 11, 0), 1, 3.0),
        ("b", t(2024, 1, 1, 0, 1), 1, 4.0), (None, t(2024, 1, 1), 1, 5.0),
    ], "k string, rt timestamp, rid int, v double")
    got = {r.id: r.v for r in asof_backward(left, right, ["k"], "lt", "rt", ["v"], "rid").collect()}
    assert got == {1: 2.0, 2: 3.0, 3: None, 4: None}
