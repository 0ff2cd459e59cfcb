"""Rating rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The like threshold of the recommendation page (inclusive).
LIKE_THRESHOLD = 3.5


def usable_training_rating(user: Column, movie: Column, rating: Column) -> Column:
    """Training rows keep non-null ids and a non-NaN rating in [0, 5]."""
    return (user.isNotNull() & movie.isNotNull() & rating.isNotNull() & ~F.isnan(rating)
            & (rating >= 0.0) & (rating <= 5.0))


def reject_reason(user: Column, movie: Column, rating: Column) -> Column:
    """Why a submitted rating breaks the app's rules, or null when it is valid.

    Valid: both ids and the rating present, rating not NaN, 0.5 <= rating <= 5 and a
    whole multiple of 0.5.
    """
    return (F.when(user.isNull(), F.lit("missing user_id"))
            .when(movie.isNull(), F.lit("missing movie_id"))
            .when(rating.isNull(), F.lit("missing rating"))
            .when(F.isnan(rating), F.lit("rating is NaN"))
            .when((rating < 0.5) | (rating > 5.0), F.lit("rating outside 0.5..5"))
            .when(rating * 2.0 != F.floor(rating * 2.0), F.lit("rating not a multiple of 0.5")))


def is_valid_event(user: Column, movie: Column, rating: Column) -> Column:
    """The same rule as `reject_reason(...) IS NULL`, written as a conjunction so the
    null and range tests are pushed down to the Parquet scan."""
    return (user.isNotNull() & movie.isNotNull() & rating.isNotNull() & ~F.isnan(rating)
            & (rating >= 0.5) & (rating <= 5.0) & (rating * 2.0 == F.floor(rating * 2.0)))
