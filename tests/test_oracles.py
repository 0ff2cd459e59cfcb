"""Every job that has a SQL statement of its answer matches it, run in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same
from reelrank.plans import catalog, profiles, ratings, recommend

CASES = {
    catalog: ["import_catalog", "item_rating_stats", "refresh_item_averages", "browse_catalog",
              "catalog_page_count", "genre_page_counts", "search_titles", "search_catalog_page",
              "lookup_movies", "extract_title_year", "catalog_with_app_averages",
              "catalog_search_ranked"],
    ratings: ["clean_ratings", "validate_rating_events", "upsert_ratings", "app_item_averages", "dataset_stats",
              "sample_ratings", "split_ratings", "liked_movies", "rating_history", "recent_ratings"],
    profiles: ["user_rating_stats", "user_genre_counts", "favorite_genre", "profile_statistics",
               "resolve_genre_filters", "member_profile_page", "register_users", "merge_preferences"],
    recommend: ["load_factors", "factor_parse_report", "factor_info_users", "factor_info_movies", "model_stats",
                "request_taste_profiles", "liked_taste_profiles", "resolve_profiles",
                "cold_start_recommendations", "recommend_from_factors", "top_k_from_factors",
                "member_profile_tiers", "personalized_recommendations", "genre_filtered_recommendations",
                "rate_refresh_changes"],
}

PARAMS = [(mod, name) for mod, names in CASES.items() for name in names]


@pytest.mark.parametrize("mod,name", PARAMS, ids=[n for _, n in PARAMS])
def test_matches_sql(spark, medium, duck_medium, mod, name):
    got = getattr(mod, name)(spark, medium).toPandas()
    want = duck_medium.sql(getattr(mod, name.upper() + "_SQL")).df()
    assert_same(got, want)


STREAMS = ["stream_rating_upserts", "stream_rating_quarantine", "stream_item_averages", "stream_user_rating_stats",
           "stream_recent_ratings", "stream_liked_profiles", "stream_recommendation_refresh",
           "stream_user_registration", "stream_preference_merge", "stream_member_profile_page"]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql(spark, medium, duck_medium, name):
    from reelrank.plans import streams

    got = getattr(streams, name)(spark, medium).toPandas()
    want = duck_medium.sql(getattr(streams, name.upper() + "_SQL")).df()
    assert_same(got, want[list(got.columns)] if set(want.columns) == set(got.columns) else want)


def test_filter_first_page_matches_sql(spark, medium, duck_medium):
    got = recommend.personalized_recommendations(spark, medium, overfetch=None).toPandas()
    want = duck_medium.sql(recommend.PERSONALIZED_FILTER_FIRST_SQL).df()
    assert_same(got, want)
    # Filtering first never yields fewer rows than filtering after the cut.
    after = recommend.personalized_recommendations(spark, medium).toPandas()
    assert len(got) >= len(after)


@pytest.mark.parametrize("term", ["the", "THE", "ridge", "(19", "zzz"])
def test_search_terms_match_sql(spark, medium, duck_medium, term):
    got = catalog.search_titles(spark, medium, term).toPandas()
    sql = catalog.SEARCH_TITLES_TERM_SQL.replace("{term}", "'" + term.lower() + "'")
    assert_same(got, duck_medium.sql(sql).df())
    page = catalog.search_catalog_page(spark, medium, term, page=2).toPandas()
    browse2 = catalog.BROWSE_CATALOG_SQL.replace("OFFSET 0", "OFFSET 20")
    want = duck_medium.sql(f"SELECT * FROM ({browse2}) WHERE contains(lower(title), '{term.lower()}')").df()
    assert_same(page, want)
