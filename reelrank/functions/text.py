"""Title, genre and name normalisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title ends in a blank-separated four-digit year in parentheses, at the very end of
# the text: "Name (1999)". `\z` anchors at the true end (Java's `$` would also accept a
# final line break). The match is searched leftmost, as a non-anchored pattern does.
TITLE_YEAR_PATTERN = r"(.+)\s+\((\d{4})\)\z"

# Genre pieces that mean "no genre".
NO_GENRES = "(no genres listed)"

# Leading and trailing white space, line breaks included.
EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def title_year_match(raw_title: Column) -> Column:
    return raw_title.rlike(TITLE_YEAR_PATTERN)


def display_title(raw_title: Column) -> Column:
    """The title without its trailing year, trimmed; the raw text, trimmed, when no year."""
    parsed = F.when(title_year_match(raw_title),
                    F.regexp_extract(raw_title, TITLE_YEAR_PATTERN, 1)).otherwise(raw_title)
    return strip_space(parsed)


def release_year(raw_title: Column) -> Column:
    return F.when(title_year_match(raw_title),
                  F.regexp_extract(raw_title, TITLE_YEAR_PATTERN, 2).cast("int"))


def genre_list(raw_genres: Column) -> Column:
    """Split pipe-delimited genres, keeping order, case, padding and empty pieces, and
    dropping the "no genres" marker. Null text gives an empty list."""
    return F.when(raw_genres.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_remove(F.split(raw_genres, r"\|", -1), NO_GENRES))


def comma_list(text: Column) -> Column:
    """Split a typed comma list, trim each piece and drop the empty ones."""
    pieces = F.transform(F.split(text, ",", -1), lambda p: strip_space(p))
    return F.filter(pieces, lambda p: p != "")
