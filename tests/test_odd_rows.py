"""Oracle checks on the small copy of the tables with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from conftest import duck_for
from reelrank.plans import catalog, profiles, ratings, recommend

CASES = [(catalog, "import_catalog"), (catalog, "extract_title_year"), (catalog, "item_rating_stats"),
         (catalog, "genre_page_counts"), (catalog, "lookup_movies"), (ratings, "clean_ratings"),
         (ratings, "validate_rating_events"), (ratings, "upsert_ratings"), (ratings, "split_ratings"),
         (ratings, "rating_history"), (profiles, "user_rating_stats"), (profiles, "favorite_genre"),
         (profiles, "resolve_genre_filters"), (profiles, "register_users"), (profiles, "merge_preferences"),
         (recommend, "load_factors"), (recommend, "factor_parse_report"), (recommend, "request_taste_profiles"),
         (recommend, "recommend_from_factors"), (recommend, "personalized_recommendations")]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_odd_rows_match_sql(spark, odd, duck_odd, mod, name):
    got = getattr(mod, name)(spark, odd).toPandas()
    want = duck_odd.sql(getattr(mod, name.upper() + "_SQL")).df()
    assert_same(got, want)
