import os
import tempfile

import pytest

from tests.oracle import assert_matches
from wingspan.sources.requests import decode
from wingspan.sources.tables import table_path
from wingspan.streaming import history as sh


def stage(spark, src_df, order, parts, folder):
    """Lay the rows of a table out as several landing files, in ``order``, written in one job."""
    src_df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    paths = []
    for i, f in enumerate(files):
        p = os.path.join(folder, f"file-{i:03d}")
        os.makedirs(p)
        os.link(os.path.join(folder, f), os.path.join(p, f))
        paths.append(p)
    return paths


def land(paths, landing, upto):
    """Move staged files into the landing folder (the stream's source), a few at a time."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_history_stream_equals_batch_across_restart(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="wingspan-test-")
    raw = spark.read.parquet(table_path(sf001, "flight_history"))
    paths = stage(spark, raw, "loaded_at", 6, os.path.join(tmp, "staged"))
    landing = os.path.join(tmp, "landing")
    os.makedirs(landing)
    root = os.path.join(tmp, "run")
    land(paths, landing, 3)
    sh.history_file_stream_ingest(spark, sf001, source=landing, root=root, files_per_trigger=1)
    land(paths, landing, 6)
    out = sh.history_file_stream_ingest(spark, sf001, source=landing, root=root, files_per_trigger=2)
    assert_matches(out, sf001, sh.FILE_STREAM_INGEST_SQL)


def test_welch_stream_ends_with_the_test_on_all_flights(spark, sf001):
    assert_matches(sh.delay_welch_test_stream(spark, sf001).drop("p_value"), sf001, sh.WELCH_STATISTIC_SQL)
