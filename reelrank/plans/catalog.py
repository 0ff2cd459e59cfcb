"""Catalog jobs: import, rating statistics, browse, search and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as ops
from reelrank.operators import ratings as rt
from reelrank.plans import inputs
from reelrank.sources.tables import read_table

# The catalog as the import makes it, in SQL over the raw export `movie_catalog`.
IMPORTED_CATALOG_SQL = r"""
WITH raw AS (SELECT DISTINCT movie_id, title, genres FROM movie_catalog),
p AS (
  SELECT movie_id, genres AS raw_genres,
         regexp_replace(CASE WHEN regexp_matches(title, '(.+)\s+\((\d{4})\)$')
                             THEN regexp_extract(title, '(.+)\s+\((\d{4})\)$', 1) ELSE title END,
                        '^\s+|\s+$', '', 'g') AS title,
         CASE WHEN regexp_matches(title, '(.+)\s+\((\d{4})\)$')
              THEN CAST(regexp_extract(title, '(.+)\s+\((\d{4})\)$', 2) AS INTEGER) END AS release_year
  FROM raw)
SELECT movie_id, title,
       CASE WHEN raw_genres IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter(string_split(raw_genres, '|'), lambda g: g <> '(no genres listed)') END AS genres,
       release_year, 0.0::DOUBLE AS average_rating, 0::BIGINT AS total_ratings,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at
FROM p WHERE title IS NOT NULL AND title <> ''
"""

IMPORT_CATALOG_SQL = f"SELECT * FROM ({IMPORTED_CATALOG_SQL})"

EXTRACT_TITLE_YEAR_SQL = r"""
WITH raw AS (SELECT DISTINCT movie_id, title FROM movie_catalog),
p AS (
  SELECT movie_id, title AS raw_title,
         regexp_replace(CASE WHEN regexp_matches(title, '(.+)\s+\((\d{4})\)$')
                             THEN regexp_extract(title, '(.+)\s+\((\d{4})\)$', 1) ELSE title END,
                        '^\s+|\s+$', '', 'g') AS title,
         CASE WHEN regexp_matches(title, '(.+)\s+\((\d{4})\)$')
              THEN CAST(regexp_extract(title, '(.+)\s+\((\d{4})\)$', 2) AS INTEGER) END AS release_year
  FROM raw)
SELECT movie_id, raw_title, title, release_year,
       (raw_title IS NOT NULL AND title <> '') AS has_title
FROM p
"""

ITEM_RATING_STATS_SQL = """
SELECT movie_id, avg(rating) AS average_rating, count(*) AS total_ratings
FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY movie_id
"""

REFRESH_ITEM_AVERAGES_SQL = f"""
WITH c AS ({IMPORTED_CATALOG_SQL}), s AS ({ITEM_RATING_STATS_SQL})
SELECT c.movie_id, c.title, c.genres, c.release_year,
       coalesce(s.average_rating, c.average_rating) AS average_rating,
       coalesce(s.total_ratings, c.total_ratings) AS total_ratings, c.created_at
FROM c LEFT JOIN s USING (movie_id)
"""

BROWSE_CATALOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS position,
       movie_id, title, genres, release_year
FROM (SELECT * FROM ({IMPORTED_CATALOG_SQL}) ORDER BY movie_id LIMIT 20 OFFSET 0)
"""

CATALOG_PAGE_COUNT_SQL = f"""
SELECT count(*) AS total, CAST(ceil(count(*) / 20.0) AS BIGINT) AS total_pages
FROM ({IMPORTED_CATALOG_SQL})
"""

GENRE_PAGE_COUNTS_SQL = f"""
WITH pairs AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM ({IMPORTED_CATALOG_SQL}))
SELECT genre, count(*) AS n_movies, CAST(ceil(count(*) / 20.0) AS BIGINT) AS total_pages
FROM pairs WHERE genre <> '' GROUP BY genre
"""

LOOKUP_MOVIES_SQL = f"""
WITH ids AS (SELECT DISTINCT unnest(liked_movie_ids) AS movie_id FROM rec_requests),
c AS ({IMPORTED_CATALOG_SQL})
SELECT ids.movie_id, c.movie_id IS NOT NULL AS found, c.title, c.genres, c.release_year
FROM ids LEFT JOIN c USING (movie_id)
WHERE ids.movie_id IS NOT NULL
"""

# Current app ratings: the last valid event per (user, movie) by (rated_at, seq).
_APP_STATS_SQL = """
SELECT movie_id, avg(rating) AS average_rating, count(*) AS total_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, seq DESC) AS rn
  FROM rating_events
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)) t
WHERE rn = 1 GROUP BY movie_id
"""

CATALOG_WITH_APP_AVERAGES_SQL = f"""
WITH c AS ({IMPORTED_CATALOG_SQL}), s AS ({_APP_STATS_SQL})
SELECT c.movie_id, c.title, c.genres, c.release_year,
       coalesce(s.average_rating, c.average_rating) AS average_rating,
       coalesce(s.total_ratings, c.total_ratings) AS total_ratings, c.created_at
FROM c LEFT JOIN s USING (movie_id)
"""

# The search term of the registered search jobs: empty keeps every movie.
DEFAULT_TERM = ""

# Titles containing a term, ignoring case; `{term}` is the lower-cased term, quoted.
SEARCH_TITLES_TERM_SQL = f"""
SELECT movie_id, title, genres, release_year FROM ({IMPORTED_CATALOG_SQL})
WHERE contains(lower(title), {{term}})
"""

SEARCH_CATALOG_PAGE_TERM_SQL = f"""
SELECT * FROM ({BROWSE_CATALOG_SQL}) WHERE contains(lower(title), {{term}})
"""

SEARCH_TITLES_SQL = SEARCH_TITLES_TERM_SQL.replace("{term}", "'" + DEFAULT_TERM + "'")
SEARCH_CATALOG_PAGE_SQL = SEARCH_CATALOG_PAGE_TERM_SQL.replace("{term}", "'" + DEFAULT_TERM + "'")

CATALOG_SEARCH_RANKED_SQL = f"""
SELECT CAST((n - 1) // 20 + 1 AS BIGINT) AS page, CAST((n - 1) % 20 + 1 AS INTEGER) AS position,
       movie_id, title, genres, release_year, average_rating, total_ratings
FROM (SELECT *, row_number() OVER (ORDER BY movie_id) AS n FROM ({REFRESH_ITEM_AVERAGES_SQL})
      WHERE contains(lower(title), 'in'))
"""


def import_catalog(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """The movie catalog made from the raw export (see `operators.catalog.import_catalog`)."""
    return inputs.catalog(spark, base, as_of)


def import_catalog_job(spark: SparkSession, base: str, out_dir: str, as_of: str | None = None) -> dict:
    """Import and write the catalog, replacing an earlier import; rejected rows go to
    `{out_dir}/catalog_rejected`. Returns the written row counts."""
    raw = read_table(spark, base, "movie_catalog")
    catalog, rejected = ops.import_catalog(raw, inputs.as_of_column(as_of))
    catalog.write.mode("overwrite").parquet(f"{out_dir}/catalog")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/catalog_rejected")
    stored = spark.read.parquet(f"{out_dir}/catalog")
    return {"catalog": stored.count(), "rejected": spark.read.parquet(f"{out_dir}/catalog_rejected").count()}


def extract_title_year(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_titles(read_table(spark, base, "movie_catalog"))


def item_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.item_rating_stats(read_table(spark, base, "movie_ratings"))


def refresh_item_averages(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    stats = ops.item_rating_stats(read_table(spark, base, "movie_ratings"))
    return ops.merge_item_stats(inputs.catalog(spark, base, as_of), stats)


def refresh_item_averages_job(spark: SparkSession, catalog_dir: str, ratings_path: str, out_dir: str) -> int:
    """Write a new version of a stored catalog with fresh statistics.

    A job cannot overwrite the files it reads, so the refreshed catalog goes to
    `out_dir` (the next version) and the old version is left for its readers.
    """
    if out_dir.rstrip("/") == catalog_dir.rstrip("/"):
        raise ValueError("out_dir must differ from catalog_dir")
    catalog = spark.read.parquet(catalog_dir)
    ratings = spark.read.parquet(ratings_path)
    ops.merge_item_stats(catalog, ops.item_rating_stats(ratings)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).count()


def catalog_with_app_averages(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    stats = rt.app_item_averages(inputs.current_ratings(spark, base))
    return ops.merge_item_stats(inputs.catalog(spark, base, as_of), stats)


def browse_catalog(spark: SparkSession, base: str, page: int = 1, limit: int = 20,
                   genre: str | None = None) -> DataFrame:
    return ops.browse_catalog(inputs.catalog(spark, base), page, limit, genre)


def catalog_page_count(spark: SparkSession, base: str, genre: str | None = None, limit: int = 20) -> DataFrame:
    return ops.catalog_page_count(inputs.catalog(spark, base), genre, limit)


def genre_page_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.genre_page_counts(inputs.catalog(spark, base))


def search_titles(spark: SparkSession, base: str, term: str = DEFAULT_TERM) -> DataFrame:
    return ops.search_titles(inputs.catalog(spark, base), term)


def search_catalog_page(spark: SparkSession, base: str, term: str = DEFAULT_TERM, page: int = 1,
                        limit: int = 20, genre: str | None = None) -> DataFrame:
    return ops.search_catalog_page(inputs.catalog(spark, base), term, page, limit, genre)


def catalog_search_ranked(spark: SparkSession, base: str, term: str = "in", genre: str | None = None,
                          limit: int = 20) -> DataFrame:
    """All pages of a title search over the whole catalog, with rating statistics."""
    return ops.search_pages(refresh_item_averages(spark, base), term, limit, genre)


def lookup_movies(spark: SparkSession, base: str) -> DataFrame:
    reqs = read_table(spark, base, "rec_requests")
    ids = reqs.select(F.explode("liked_movie_ids").alias("movie_id")).filter(
        F.col("movie_id").isNotNull()).distinct()
    return ops.lookup_movies(ids, inputs.catalog(spark, base))

