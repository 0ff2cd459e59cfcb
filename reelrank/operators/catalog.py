"""Catalog operators: import, statistics, browsing and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.functions import text
from reelrank.operators.ratings import rank_within

CATALOG_COLUMNS = ["movie_id", "title", "genres", "release_year", "average_rating",
                   "total_ratings", "created_at"]


def parse_titles(raw: DataFrame) -> DataFrame:
    """One row per distinct movie_id with the raw title, display title, year and a
    flag for titles the import would reject (null, or empty once trimmed).

    Repeated catalog rows are exact copies, so a whole-row `distinct` is exact; it
    plans as a hash aggregate (keeping strings through `dropDuplicates` would force a
    sort-based one).
    """
    raw = raw.select("movie_id", "title").distinct()
    shown = text.display_title(F.col("title"))
    return raw.select(
        "movie_id",
        F.col("title").alias("raw_title"),
        shown.alias("title"),
        text.release_year(F.col("title")).alias("release_year"),
        (F.col("title").isNotNull() & (shown != "")).alias("has_title"),
    )


def _parsed_catalog(raw: DataFrame) -> DataFrame:
    shown = text.display_title(F.col("title"))
    return raw.select(
        "movie_id",
        F.col("title").alias("raw_title"),
        shown.alias("title"),
        text.genre_list(F.col("genres")).alias("genres"),
        text.release_year(F.col("title")).alias("release_year"),
        (F.col("title").isNotNull() & (shown != "")).alias("has_title"),
    )


def import_catalog(raw: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Turn the raw export into catalog rows, and return (catalog, rejected).

    Titles lose their trailing year, genres become a list without the "no genres"
    marker, rating statistics start at zero and `created_at` is `as_of`. Rows with
    no title after trimming are rejected; `rejected` keeps them with a reason.
    """
    parsed = _parsed_catalog(raw.select("movie_id", "title", "genres").distinct())
    catalog = parsed.filter("has_title").select(
        "movie_id", "title", "genres", "release_year",
        F.lit(0.0).alias("average_rating"), F.lit(0).cast("bigint").alias("total_ratings"),
        as_of.cast("timestamp").alias("created_at"))
    rejected = parsed.filter(~F.col("has_title")).select(
        "movie_id", "raw_title", F.lit("title is missing or blank").alias("reject_reason"))
    return catalog, rejected


def catalog_members(raw: DataFrame) -> DataFrame:
    """Ids that the import keeps (non-blank title); duplicates are harmless for the
    semi and anti joins this feeds, so no deduplication shuffle is spent here."""
    return raw.filter(F.col("title").isNotNull() & (text.display_title(F.col("title")) != "")).select("movie_id")


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Unrounded mean and count of ratings per movie; null and NaN stars are skipped.

    A plain hash aggregate: partial sums and counts are combined before the shuffle,
    so a blockbuster movie costs no more than any other key.
    """
    usable = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
                            & ~F.isnan("rating"))
    return usable.groupBy("movie_id").agg(
        F.avg("rating").alias("average_rating"), F.count(F.lit(1)).alias("total_ratings"))


def merge_item_stats(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Write statistics into catalog rows; movies without statistics keep theirs and
    unknown movies are not added."""
    s = stats.select("movie_id", F.col("average_rating").alias("_avg"),
                     F.col("total_ratings").alias("_n"))
    return (catalog.join(s, "movie_id", "left")
            .withColumn("average_rating", F.coalesce("_avg", "average_rating"))
            .withColumn("total_ratings", F.coalesce("_n", "total_ratings"))
            .select(*CATALOG_COLUMNS))


def filter_by_genre(catalog: DataFrame, genre: str | None) -> DataFrame:
    """Movies listing exactly `genre`; an empty or missing genre keeps all."""
    if not genre:
        return catalog
    return catalog.filter(F.array_contains("genres", genre))


def _check_page(page: int, limit: int) -> None:
    if page < 1 or limit < 1:
        raise ValueError(f"page and limit must be at least 1, got page={page}, limit={limit}")


def browse_catalog(catalog: DataFrame, page: int = 1, limit: int = 20, genre: str | None = None) -> DataFrame:
    """One page of the (optionally genre-filtered) catalog in movie_id order.

    `orderBy(...).offset().limit()` plans as a single top-k (TakeOrderedAndProject),
    so only page * limit rows per partition are kept before the merge.
    """
    _check_page(page, limit)
    skip = (page - 1) * limit
    rows = filter_by_genre(catalog, genre).orderBy("movie_id").offset(skip).limit(limit)
    return rows.select(
        (F.row_number().over(Window.orderBy("movie_id"))).cast("int").alias("position"),
        "movie_id", "title", "genres", "release_year")


def catalog_page_count(catalog: DataFrame, genre: str | None = None, limit: int = 20) -> DataFrame:
    _check_page(1, limit)
    kept = filter_by_genre(catalog, genre)
    return kept.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("total_pages"))


def genre_page_counts(catalog: DataFrame, limit: int = 20) -> DataFrame:
    """Movies per distinct genre and the browse pages they fill.

    A movie that lists a genre twice counts once: the (genre, movie) pairs are
    de-duplicated by the aggregation key rather than by a separate distinct.
    """
    pairs = catalog.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
    return (pairs.filter(F.col("genre") != "")
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
            .select("genre", "n_movies",
                    F.ceil(F.col("n_movies") / F.lit(limit)).cast("bigint").alias("total_pages")))


def title_contains(title: Column, term: str) -> Column:
    """Case-insensitive literal substring test (no pattern characters, no trimming)."""
    return F.lower(title).contains(F.lit(term.lower()))


def search_titles(catalog: DataFrame, term: str) -> DataFrame:
    rows = catalog if term == "" else catalog.filter(title_contains(F.col("title"), term))
    return rows.select("movie_id", "title", "genres", "release_year")


def search_catalog_page(catalog: DataFrame, term: str, page: int = 1, limit: int = 20,
                        genre: str | None = None) -> DataFrame:
    """The page view's search box: only the loaded page is searched, and positions
    keep their place on the unfiltered page."""
    page_rows = browse_catalog(catalog, page, limit, genre)
    if term == "":
        return page_rows
    return page_rows.filter(title_contains(F.col("title"), term))


def search_pages(catalog: DataFrame, term: str, limit: int = 20, genre: str | None = None) -> DataFrame:
    """Every result page of a title search over the whole catalog, in movie_id order.

    Rows are numbered over range partitions, so no task has to hold all results.
    """
    _check_page(1, limit)
    found = filter_by_genre(catalog, genre)
    if term:
        found = found.filter(title_contains(F.col("title"), term))
    ranked = rank_within(found.withColumn("_all", F.lit(0)), "_all", [F.col("movie_id")])
    before = F.col("rank") - 1
    return ranked.select(
        (F.floor(before / limit) + 1).cast("bigint").alias("page"), (before % limit + 1).cast("int").alias("position"),
        "movie_id", "title", "genres", "release_year", "average_rating", "total_ratings")


def lookup_movies(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows for a table of movie ids, with `found` false for unknown ids."""
    cat = catalog.select("movie_id", "title", "genres", "release_year", F.lit(True).alias("_hit"))
    return ids.join(cat, "movie_id", "left").select(
        "movie_id", F.coalesce("_hit", F.lit(False)).alias("found"), "title", "genres", "release_year")
