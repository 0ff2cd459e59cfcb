"""Properties: sign-ups equal a sequential loop; upserts ignore order, repeats and splits."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators import ratings as rt
from reelrank.operators import users as us

NAMES = ["a", "b", "c", " a", "B", "", None]
MAILS = ["x@e", "X@e", "y@e", "z@e", "", None]


def _sequential(members, attempts):
    taken_u = {u for u, _ in members}
    taken_e = {e for _, e in members}
    out = {}
    for seq, u, e in attempts:
        u2 = u.strip() if u is not None else None
        e2 = e.lower() if e is not None else None
        ok = bool(u2) and bool(e2) and u2 not in taken_u and e2 not in taken_e
        if ok:
            taken_u.add(u2)
            taken_e.add(e2)
        out[seq] = ok
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(MAILS)), min_size=1, max_size=12))
def test_signups_equal_sequential_loop(spark, attempts):
    members = [("c", "z@e")]
    rows = [(i + 1, u, e) for i, (u, e) in enumerate(attempts)]
    m = spark.createDataFrame([(1, u, e) for u, e in members], "user_id long, username string, email string")
    # Made-up sign-up attempts drawn from a small pool of names and addresses.
    a = spark.createDataFrame(rows, "seq long, username string, email string").withColumn(
        "preferences", F.lit(None).cast("struct<genres:array<string>,favorite_genres:array<string>>")).withColumn(
        "requested_at", F.current_timestamp())
    got = {r.seq: r.accepted for r in us.register_users(m, a).collect()}
    assert got == _sequential(members, rows)


def test_long_chains_of_signups_take_few_tables(spark, monkeypatch):
    from reelrank.operators import components

    written = []
    for module in (us, components):
        monkeypatch.setattr(module, "materialize", lambda rows, job, write=module.materialize: (written.append(job), write(rows, job))[1])
    # Made-up attempts: each shares its name with the one before and its address with the one after.
    chain = [(f"n{i // 2}", f"m{(i + 1) // 2}@e") for i in range(1_000)]
    crowd = [("n400", f"x{i}@e") for i in range(300)] + [(f"y{i}", "m300@e") for i in range(300)]
    rows = [(i, *attempt) for i, attempt in enumerate(chain + crowd + [("alone", "alone@e")], 1)]
    a = spark.createDataFrame(rows, "seq long, username string, email string").withColumn(
        "preferences", F.lit(None).cast("struct<genres:array<string>,favorite_genres:array<string>>")).withColumn(
        "requested_at", F.current_timestamp())
    m = spark.createDataFrame([(1, "c", "z@e")], "user_id long, username string, email string")
    got = {r.seq: r.accepted for r in us.register_users(m, a).collect()}
    assert got == _sequential([("c", "z@e")], rows)
    assert len(written) < 60


def test_upserts_ignore_order_repeats_and_partitioning(spark, small):
    events = spark.read.parquet(f"{small}/rating_events.parquet")
    want = sorted(map(tuple, rt.current_ratings(events).collect()))
    rows = events.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, events.schema).repartition(5)
    doubled = shuffled.unionByName(events)
    assert sorted(map(tuple, rt.current_ratings(doubled).collect())) == want
    current = rt.current_ratings(events)
    again = rt.merge_current(current, events)
    assert sorted(map(tuple, again.collect())) == want
