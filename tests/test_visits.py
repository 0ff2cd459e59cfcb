"""Visits from the session log, and batches that read only the part of a table they need."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same
from conftest import duck_for
from reelrank.plans import streams
from reelrank.sources.tables import read_table
from reelrank.streaming import ratings_stream
from reelrank.streaming.store import PARTS
from reelrank.streaming.visits_stream import VISITS, merge_visits


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visits_match_sql_over_batches_and_a_restart(spark, scale):
    src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    base, root = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="visits-")
    log = pq.read_table(f"{src}/session_log.parquet")
    log = log.take(sorted(range(log.num_rows), key=lambda i: (i * 7919) % log.num_rows))  # many late entries
    os.makedirs(f"{base}/session_log.parquet")
    for part in range(4):
        pq.write_table(log.slice(part * 800, 800 if part < 3 else None), f"{base}/session_log.parquet/part-{part}.parquet")
        if part in (1, 3):
            got = streams.stream_app_visits(spark, base, root=root, max_files=1)
    want = duck_for(src).sql(streams.STREAM_APP_VISITS_SQL).df()
    assert_same(got.toPandas(), want)
    assert_same(streams.stream_app_visits(spark, src).toPandas(), want)


def test_exactly_thirty_minutes_is_still_the_same_visit(spark):
    noon, idle, tick = dt.datetime(2026, 1, 1, 12), dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    visits = [(1, noon, noon + idle), (1, noon + 2 * idle, noon + 2 * idle), (2, noon, noon + tick), (2, noon + idle + 2 * tick, noon + 3 * idle)]
    got = merge_visits(spark.createDataFrame([(*v, 1, 0, 0) for v in visits], VISITS)).orderBy("session_id", "started_at").collect()
    assert [(r.session_id, r.n_entries) for r in got] == [(1, 2), (2, 1), (2, 1)]


def test_a_batch_opens_only_the_parts_of_its_users(spark, small):
    state = ratings_stream.RatingStreamState(tempfile.mkdtemp(prefix="parts-"))
    events = read_table(spark, small, "rating_events")
    ratings_stream._process_batch(state, ("user_stats",), {}, events, 0)
    before = state.user_stats.read(spark).filter("user_id = 7").collect()
    # For this test every file outside user 7's part is made unreadable.
    own = spark.sql(f"SELECT pmod(xxhash64(7L), {PARTS}) AS part").first().part
    for path in glob.glob(f"{state.root}/current/*/*/_part=*/*.parquet"):
        if f"_part={own}/" not in path:
            with open(path, "wb") as f:
                f.write(b"broken")
    ratings_stream._process_batch(state, ("user_stats",), {}, events.filter("user_id = 7"), 1)
    assert state.user_stats.read(spark).filter("user_id = 7").collect() == before != []
    with pytest.raises(Exception):
        state.current.read(spark).collect()
