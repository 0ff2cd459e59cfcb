"""Streams give the batch answer whatever the batch boundaries, and after a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same
from conftest import TABLES
from reelrank.plans import profiles, ratings, streams
from reelrank.sources.tables import read_table
from reelrank.streaming import ratings_stream
from reelrank.streaming.store import KeyedTable


def _split_feed(src: str, parts: int) -> tuple[str, list]:
    """A copy of the tables whose rating feed is a folder of `parts` files in a
    shuffled order (so late events cross batch boundaries)."""
    base = tempfile.mkdtemp(prefix="feed-")
    for t in TABLES:
        if t != "rating_events":
            os.symlink(f"{src}/{t}.parquet", f"{base}/{t}.parquet")
    table = pq.read_table(f"{src}/rating_events.parquet")
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(order)
    os.makedirs(f"{base}/rating_events.parquet")
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    return base, chunks


def test_upserts_independent_of_batches(spark, small):
    base, chunks = _split_feed(small, 3)
    for i, c in enumerate(chunks):
        pq.write_table(c, f"{base}/rating_events.parquet/part-{i}.parquet")
    got = streams.stream_rating_upserts(spark, base, max_files=1).toPandas()
    want = ratings.upsert_ratings(spark, small).toPandas()
    assert_same(got, want)


def test_restart_resumes(spark, small):
    base, chunks = _split_feed(small, 3)
    root = tempfile.mkdtemp(prefix="stream-")
    for i, c in enumerate(chunks[:2]):
        pq.write_table(c, f"{base}/rating_events.parquet/part-{i}.parquet")
    streams.stream_item_averages(spark, base, root=root, max_files=1)
    pq.write_table(chunks[2], f"{base}/rating_events.parquet/part-2.parquet")
    got = streams.stream_item_averages(spark, base, root=root, max_files=1).toPandas()
    want = ratings.app_item_averages(spark, small).toPandas()
    assert_same(got, want)


def test_retried_batch_is_harmless(spark, small):
    root = tempfile.mkdtemp(prefix="retry-")
    state = ratings_stream.RatingStreamState(root)
    events = read_table(spark, small, "rating_events")
    first, second = events.randomSplit([0.5, 0.5], seed=3)
    ratings_stream._process_batch(state, ("movie_sums",), {}, first, 0)
    ratings_stream._process_batch(state, ("movie_sums",), {}, second, 1)
    # Batch 1 fails after writing and is run again by the engine: same input, same id.
    ratings_stream._process_batch(state, ("movie_sums",), {}, second, 1)
    got = state.current.read(spark).toPandas()
    assert_same(got, ratings.upsert_ratings(spark, small).toPandas())
    sums = state.movie_sums.read(spark).toPandas()
    want = ratings.app_item_averages(spark, small).toPandas()
    assert sorted(zip(sums.movie_id, sums.n)) == sorted(zip(want.movie_id, want.total_ratings))


def test_registration_restart_decides_once(spark, small):
    base = tempfile.mkdtemp(prefix="signups-")
    for t in TABLES:
        if t != "signup_requests":
            os.symlink(f"{small}/{t}.parquet", f"{base}/{t}.parquet")
    table = pq.read_table(f"{small}/signup_requests.parquet").sort_by("seq")
    os.makedirs(f"{base}/signup_requests.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{base}/signup_requests.parquet/part-0.parquet")
    root = tempfile.mkdtemp(prefix="reg-")
    streams.stream_user_registration(spark, base, root=root)
    pq.write_table(table.slice(half), f"{base}/signup_requests.parquet/part-1.parquet")
    got = streams.stream_user_registration(spark, base, root=root).toPandas()
    assert got.seq.is_unique and len(got) == table.num_rows
    assert_same(got, profiles.register_users(spark, small).toPandas())


def test_derived_streams_across_batches(spark, small):
    from reelrank.operators import ratings as rt
    from reelrank.plans import recommend

    base, chunks = _split_feed(small, 3)
    for i, c in enumerate(chunks):
        pq.write_table(c, f"{base}/rating_events.parquet/part-{i}.parquet")
    recs = streams.stream_recommendation_refresh(spark, base, max_files=1).toPandas()
    events = spark.read.parquet(f"{small}/rating_events.parquet")
    touched = rt.validate_ratings(events).filter("valid").select("user_id").distinct()
    want = recommend.personalized_recommendations(spark, small).join(touched, "user_id", "left_semi").toPandas()
    assert_same(recs, want[list(recs.columns)])
    stats = streams.stream_user_rating_stats(spark, base, max_files=1).toPandas()
    assert_same(stats, profiles.user_rating_stats(spark, small).toPandas())
    prof = streams.stream_liked_profiles(spark, base, max_files=1).toPandas()
    assert_same(prof, recommend.liked_taste_profiles(spark, small).toPandas()[list(prof.columns)])
    recent = streams.stream_recent_ratings(spark, base, max_files=1).toPandas()
    assert_same(recent, ratings.recent_ratings(spark, small).toPandas())


def test_profile_page_stream_across_batches(spark, small):
    base, chunks = _split_feed(small, 3)
    for i, c in enumerate(chunks):
        pq.write_table(c, f"{base}/rating_events.parquet/part-{i}.parquet")
    got = streams.stream_member_profile_page(spark, base, max_files=1).toPandas()
    assert_same(got, profiles.member_profile_page(spark, small).toPandas())


def _changes(k: int, batch: int) -> list:
    return [(k, batch), (k, -batch)]


def test_full_copies_give_the_same_table(spark):
    schema = spark.createDataFrame([], "k long, v long").schema
    root = tempfile.mkdtemp(prefix="store-")
    plain, full = KeyedTable(root + "/a", ["k"], schema), KeyedTable(root + "/b", ["k"], schema, full_every=2)
    want = {}
    for batch in range(7):
        keys = [batch % 3, batch % 4, 9]
        rows = {k: _changes(k, batch) for k in keys if (k + batch) % 3}  # the other keys lose their rows
        want |= {k: rows.get(k, []) for k in keys}
        for table in (plain, full, full):  # the second is retried each time
            table.commit(spark, batch, spark.createDataFrame([r for v in rows.values() for r in v], schema),
                         spark.createDataFrame([(k,) for k in set(keys)], "k long"))
    expected = sorted(r for v in want.values() for r in v)
    assert sorted(map(tuple, plain.read(spark).collect())) == expected
    assert sorted(map(tuple, full.read(spark).collect())) == expected
    assert len(os.listdir(f"{root}/b/full")) == 2 and len(os.listdir(f"{root}/b/changes")) < 7


def test_a_batch_writes_only_its_own_users(spark, small):
    state = ratings_stream.RatingStreamState(tempfile.mkdtemp(prefix="own-"))
    events = read_table(spark, small, "rating_events")
    ratings_stream._process_batch(state, ("user_stats",), {}, events, 0)
    ratings_stream._process_batch(state, ("user_stats",), {}, events.filter("user_id = 3").limit(5), 1)
    for table in (state.current, state.user_stats):
        written = spark.read.parquet(f"{table.root}/changes/batch=1")
        assert [r.user_id for r in written.select("user_id").distinct().collect()] == [3]
    assert written.count() <= 2
    assert_same(state.current.read(spark).toPandas(), ratings.upsert_ratings(spark, small).toPandas())


def test_each_batch_reads_its_events_once(spark, small):
    state = ratings_stream.RatingStreamState(tempfile.mkdtemp(prefix="reads-"))
    events = read_table(spark, small, "rating_events")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    for batch_id, rows in enumerate((events, events.filter("user_id < 9"))):
        before = seen.value
        ratings_stream._process_batch(state, ("user_stats", "movie_sums"), {}, rows.mapInArrow(counted, rows.schema), batch_id)
        # The first batch also looks for one valid event before it starts.
        assert seen.value - before <= rows.count() * (2 if batch_id == 0 else 1)
    assert_same(state.current.read(spark).toPandas(), ratings.upsert_ratings(spark, small).toPandas())


def test_a_read_error_stops_the_batch(spark, small):
    state = ratings_stream.RatingStreamState(tempfile.mkdtemp(prefix="broken-"))
    events = read_table(spark, small, "rating_events")
    ratings_stream._process_batch(state, (), {}, events, 0)
    for folder, _, names in os.walk(f"{state.current.root}/changes/batch=0"):
        for name in names:
            if name.startswith("part-"):
                with open(f"{folder}/{name}", "wb") as f:
                    f.write(b"not a table")  # damaged on purpose, for this test
                os.remove(f"{folder}/.{name}.crc")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        ratings_stream._process_batch(state, (), {}, events, 1)
    assert state.current._batches(spark, "changes") == [0]


def test_members_table_takes_both_feeds_and_resumes(spark, small):
    base = tempfile.mkdtemp(prefix="members-")
    feeds = {}
    for t in TABLES:
        if t in ("signup_requests", "preference_patches"):
            feeds[t] = pq.read_table(f"{small}/{t}.parquet").sort_by("seq")
            os.makedirs(f"{base}/{t}.parquet")
        else:
            os.symlink(f"{small}/{t}.parquet", f"{base}/{t}.parquet")
    # Newer preference updates come first, and the second half of both feeds after a restart.
    feeds["preference_patches"] = feeds["preference_patches"].sort_by([("seq", "descending")])
    root = tempfile.mkdtemp(prefix="members-")
    for part in range(2):
        for t, table in feeds.items():
            half = -(-table.num_rows // 2)
            pq.write_table(table.slice(part * half, half), f"{base}/{t}.parquet/part-{part}.parquet")
        got = streams.stream_members_table(spark, base, root=root)
    assert got.select("user_id").distinct().count() == got.count()
    first = got.filter("signup_seq IS NULL")
    members = read_table(spark, small, "members")
    assert_same(first.select("user_id", "genres", "favorite_genres").toPandas(),
                profiles.merge_preferences(spark, small).toPandas())
    assert_same(first.select("user_id", "username", "email", "created_at").toPandas(),
                members.select("user_id", "username", "email", "created_at").toPandas())
    added = got.filter("signup_seq IS NOT NULL").selectExpr(
        "signup_seq AS seq", "username", "email", "genres", "favorite_genres", "created_at")
    attempts = read_table(spark, small, "signup_requests").selectExpr(
        "seq", "preferences.genres", "preferences.favorite_genres", "requested_at AS created_at")
    accepted = profiles.register_users(spark, small).filter("accepted").drop("accepted").join(attempts, "seq")
    assert_same(added.toPandas(), accepted.toPandas())
    unknown = read_table(spark, small, "preference_patches").join(members, "user_id", "left_anti")
    assert spark.read.parquet(f"{root}/patches_rejected").count() == unknown.count()
