"""Jobs that write tables: outputs, replacement on re-run and rejected rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from reelrank.plans import catalog, profiles, ratings, recommend


def test_import_catalog_job_replaces(spark, small):
    out = tempfile.mkdtemp(prefix="cat-")
    first = catalog.import_catalog_job(spark, small, out)
    again = catalog.import_catalog_job(spark, small, out)
    assert first == again
    assert first["catalog"] == catalog.import_catalog(spark, small).count()
    assert first["rejected"] == catalog.extract_title_year(spark, small).filter(~F.col("has_title")).count()


def test_refresh_writes_new_version(spark, small):
    out = tempfile.mkdtemp(prefix="cat-")
    catalog.import_catalog_job(spark, small, out)
    n = catalog.refresh_item_averages_job(spark, f"{out}/catalog", f"{small}/movie_ratings.parquet", f"{out}/v2")
    assert n == catalog.refresh_item_averages(spark, small).count()


def test_upsert_job_is_repeatable(spark, small):
    out = tempfile.mkdtemp(prefix="cur-")
    assert ratings.upsert_ratings_job(spark, small, f"{out}/c") == ratings.upsert_ratings_job(spark, small, f"{out}/c")


def test_quarantine_job(spark, small):
    out = tempfile.mkdtemp(prefix="q-")
    n = ratings.quarantine_rejected_events(spark, small, out)
    assert n == ratings.validate_rating_events(spark, small).filter(~F.col("valid")).count()


def test_register_and_merge_jobs(spark, small):
    out = tempfile.mkdtemp(prefix="m-")
    r = profiles.register_users_job(spark, small, out)
    decided = profiles.register_users(spark, small)
    n_members = spark.read.parquet(f"{small}/members.parquet").count()
    assert r["members"] == n_members + decided.filter("accepted").count()
    grown = spark.read.parquet(f"{out}/members")
    assert grown.select("user_id").distinct().count() == r["members"]
    assert grown.select("username").distinct().count() == r["members"]
    m = profiles.merge_preferences_job(spark, small, out + "/p")
    assert m["members"] == n_members
    merged = profiles.merge_preferences(spark, small).filter("genres IS NULL AND favorite_genres IS NULL")
    unset = spark.read.parquet(f"{small}/members.parquet").filter("preferences IS NULL").join(merged, "user_id", "left_semi")
    kept = spark.read.parquet(f"{out}/p/members").join(unset.select("user_id"), "user_id", "left_semi")
    assert kept.filter("preferences IS NULL").count() == unset.count() > 0


def test_recommendation_and_export_jobs(spark, small):
    out = tempfile.mkdtemp(prefix="r-")
    assert recommend.personalized_recommendations_job(spark, small, f"{out}/recs") == \
        recommend.personalized_recommendations(spark, small).count()
    counts = recommend.export_factors_job(spark, small, out)
    assert counts["movie"] == recommend.load_factors(spark, small).filter("side = 'movie'").count()
