"""Comparing, patching, loading and pairing tables."""

import datetime as dt
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from wingspan.functions.flight import first_of_month
from wingspan.operators.cogroup import side_by_side
from wingspan.operators.compare import apply_changes, compare_tables, patch_values
from wingspan.operators.named_table import load_parts
from wingspan.plans import changes
from wingspan.session import work_path
from wingspan.sources.tables import history

NAN = float("nan")
OLD = [(1, "a", 1.0), (2, "b", None), (3, None, NAN), (4, "d", 4.0), (5, "e", 5.0)]
NEW = [(1, "a", 1.0), (2, "b", 2.0), (3, None, NAN), (4, None, 4.5), (6, "f", None)]


def test_changes_between_two_states(spark):
    old, new = (spark.createDataFrame(r, "id int, s string, x double") for r in (OLD, NEW))
    found = compare_tables(old, new, ["id"], ["s", "x"])
    assert {r.id: (r.change, r.changed) for r in found.collect()} == {
        2: ("corrected", ["x"]), 4: ("corrected", ["s", "x"]), 5: ("removed", []), 6: ("added", [])}
    assert sorted(map(repr, apply_changes(old, found, ["id"]).collect())) == sorted(map(repr, new.collect()))
    assert compare_tables(new, new, ["id"], ["s", "x"]).count() == 0


def test_patching_is_pandas_update(spark):
    frames = [pd.DataFrame({"id": [r[0] for r in rows], "x": [np.nan if r[2] is None else r[2] for r in rows]}).set_index("id") for rows in (OLD, NEW)]
    old, new = (spark.createDataFrame(r, "id int, s string, x double").withColumn("x", F.when(~F.isnan("x"), F.col("x"))) for r in (OLD, NEW))
    for overwrite in (True, False):
        want = frames[0].copy()
        want.update(frames[1], overwrite=overwrite)
        got = patch_values(old, new, ["id"], ["x"], overwrite)
        assert got.columns == old.columns
        assert {r.id: r.x for r in got.collect()} == {i: None if np.isnan(x) else x for i, x in want["x"].items()}


def test_delivery_changes_match_sql(spark, sf0001):
    assert_matches(changes.history_delivery_changes(spark, sf0001), sf0001, changes.DELIVERY_CHANGES_SQL)


def test_loading_replaces_only_given_parts(spark):
    table = f"wingspan_parts_{uuid.uuid4().hex[:8]}"

    def load(*rows):
        load_parts(spark.createDataFrame(rows, "day int, v int"), table, "day", work_path(spark, "parts"))
        return sorted((r.day, r.v) for r in spark.table(table).select("day", "v").collect())

    assert load((1, 1), (1, 2), (2, 3)) == [(1, 1), (1, 2), (2, 3)]
    assert load((2, 4), (3, 5)) == [(1, 1), (1, 2), (2, 4), (3, 5)]
    assert load((2, 4), (3, 5)) == [(1, 1), (1, 2), (2, 4), (3, 5)]


def test_daily_figures_match_sql_and_survive_a_second_load(spark, sf0001):
    assert_matches(changes.carrier_day_summary_refresh(spark, sf0001), sf0001, changes.CARRIER_DAYS_SQL)
    rows = history(spark, sf0001).withColumn("FlightMonth", first_of_month()).persist()
    table = f"wingspan_days_{uuid.uuid4().hex[:8]}"
    first, last = dt.date(2023, 5, 1), dt.date(2023, 7, 1)
    seen = []
    for month in (first, dt.date(2023, 6, 1), last, first, last):
        changes.load_delivery(rows, month, max(month, last) if seen else month, table, work_path(spark, "days"))
        seen.append(sorted(map(tuple, spark.table(table).collect())))
    assert seen[2] and seen[2] == seen[3] == seen[4]
    rows.unpersist()


def test_two_tables_side_by_side(spark):
    left = spark.createDataFrame([("a", 2, 1.0), ("a", 1, None), (None, 3, 3.0)], "k string, i int, v double")
    right = spark.createDataFrame([("a", 9), ("b", 8), (None, 7)], "k string, j int")
    got = side_by_side(left, right, ["k"], ["i"], ["v", "i"], ["j"], ["j"], ("l", "r")).collect()
    assert {r.k: ([tuple(x) for x in r.l], [x.j for x in r.r]) for r in got} == {
        "a": ([(None, 1), (1.0, 2)], [9]), "b": ([], [8]), None: ([(3.0, 3)], [7])}


def test_versions_and_requests_appear_once(spark, sf0001):
    got = changes.history_version_cogroup(spark, sf0001).toPandas()
    records = [v["record_id"] for r in got["versions"] for v in r]
    assert len(records) == len(set(records)) == duck(sf0001, "SELECT count(DISTINCT record_id) n FROM flight_history")["n"][0]
    asked = [v["RequestId"] for r in got["requests"] for v in r]
    assert asked and len(asked) == len(set(asked))
    assert not got.duplicated(["FlightDate", "Carrier", "FlightNum", "Origin"]).any()
    assert all([(v["loaded_at"], v["record_id"]) for v in r] == sorted((v["loaded_at"], v["record_id"]) for v in r) for r in got["versions"])
