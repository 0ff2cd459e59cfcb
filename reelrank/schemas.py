"""Declared schemas of the service's tables and of the outputs other jobs consume.

Reading with a declared schema avoids an inference pass and pins every type: ids are
`bigint`, stars `double`, times `timestamp` (UTC).
"""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

GENRE_LIST = ArrayType(StringType())

PREFERENCES = StructType([
    StructField("genres", GENRE_LIST),
    StructField("favorite_genres", GENRE_LIST),
])

MOVIE_CATALOG = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

MOVIE_RATINGS = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("rated_ts", TimestampType()),
])

RATING_EVENTS = StructType([
    StructField("seq", LongType()),
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("rated_at", TimestampType()),
    StructField("received_at", TimestampType()),
])

MEMBERS = StructType([
    StructField("user_id", LongType()),
    StructField("username", StringType()),
    StructField("email", StringType()),
    StructField("preferences", PREFERENCES),
    StructField("created_at", TimestampType()),
])

SIGNUP_REQUESTS = StructType([
    StructField("seq", LongType()),
    StructField("username", StringType()),
    StructField("email", StringType()),
    StructField("preferences", PREFERENCES),
    StructField("requested_at", TimestampType()),
])

PREFERENCE_PATCHES = StructType([
    StructField("seq", LongType()),
    StructField("user_id", LongType()),
    StructField("genres", GENRE_LIST),
    StructField("favorite_genres", GENRE_LIST),
    StructField("patched_at", TimestampType()),
])

FACTOR_TEXT = StructType([
    StructField("id", LongType()),
    StructField("features", StringType()),
])

REC_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("user_id", LongType()),
    StructField("liked_movie_ids", ArrayType(LongType())),
    StructField("genres", StringType()),
    StructField("result_limit", IntegerType()),
    StructField("requested_at", TimestampType()),
])

SESSION_LOG = StructType([
    StructField("entry", LongType()),
    StructField("session_id", LongType()),
    StructField("user_id", LongType()),
    StructField("action", StringType()),
    StructField("movie_ids", ArrayType(LongType())),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("logged_at", TimestampType()),
])

TABLES = {
    "movie_catalog": MOVIE_CATALOG,
    "movie_ratings": MOVIE_RATINGS,
    "rating_events": RATING_EVENTS,
    "members": MEMBERS,
    "signup_requests": SIGNUP_REQUESTS,
    "preference_patches": PREFERENCE_PATCHES,
    "user_vectors": FACTOR_TEXT,
    "movie_vectors": FACTOR_TEXT,
    "rec_requests": REC_REQUESTS,
    "session_log": SESSION_LOG,
}

# Typed factor vectors after parsing.
FACTORS = StructType([
    StructField("side", StringType()),
    StructField("id", LongType()),
    StructField("features", ArrayType(FloatType())),
    StructField("n_dims", IntegerType()),
])

# Long-form ranked suggestions produced by the scoring engine.
RANKED = StructType([
    StructField("query_id", LongType()),
    StructField("rank", IntegerType()),
    StructField("movie_id", LongType()),
    StructField("score", DoubleType()),
])

# Ratings file layout of the training job (CSV export).
RATINGS_CSV = StructType([
    StructField("userId", StringType()),
    StructField("movieId", StringType()),
    StructField("rating", StringType()),
    StructField("timestamp", StringType()),
])

CATALOG_CSV = StructType([
    StructField("movieId", StringType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

__all__ = [n for n in dir() if n.isupper()] + ["BooleanType", "DoubleType", "IntegerType"]
