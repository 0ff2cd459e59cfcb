"""A feed where one user holds a third of all events still gives the SQL answers."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same
from conftest import TABLES, duck_for
from reelrank.operators import ratings as rt
from reelrank.plans import inputs, profiles, ratings, recommend


@pytest.fixture(scope="module")
def hot_base(small):
    """The small tables with extra events: half as many again, all by user 7 (so user 7
    holds a third of the feed), re-rating the same movies at shifted times."""
    base = tempfile.mkdtemp(prefix="hot-")
    for t in TABLES:
        if t != "rating_events":
            os.symlink(f"{small}/{t}.parquet", f"{base}/{t}.parquet")
    ev = pq.read_table(f"{small}/rating_events.parquet")
    n = ev.num_rows
    extra = ev.slice(0, n // 2)
    top = pc.max(ev["seq"]).as_py()
    extra = extra.set_column(extra.schema.get_field_index("user_id"), "user_id",
                             pa.array([7] * extra.num_rows, pa.int64()))
    extra = extra.set_column(extra.schema.get_field_index("seq"), "seq",
                             pa.array(range(top + 1, top + 1 + extra.num_rows), pa.int64()))
    pq.write_table(pa.concat_tables([ev, extra]), f"{base}/rating_events.parquet")
    return base


@pytest.mark.parametrize("mod,name", [(ratings, "upsert_ratings"), (ratings, "recent_ratings"),
                                      (profiles, "favorite_genre"), (profiles, "user_rating_stats"),
                                      (recommend, "personalized_recommendations")],
                         ids=lambda x: x if isinstance(x, str) else "")
def test_hot_user_matches_sql(spark, hot_base, mod, name):
    got = getattr(mod, name)(spark, hot_base).toPandas()
    want = duck_for(hot_base).sql(getattr(mod, name.upper() + "_SQL")).df()
    assert_same(got, want)


def test_hot_user_history(spark, hot_base):
    current = inputs.current_ratings(spark, hot_base)
    got = rt.rating_history(current, inputs.catalog(spark, hot_base)).toPandas()
    want = duck_for(hot_base).sql(ratings.RATING_HISTORY_SQL).df()
    assert_same(got, want)
