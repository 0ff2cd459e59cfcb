"""Title search that forgives typing errors, for a table of search terms.

A term is cut into one part more than the errors allowed, so each matching title holds at
least one part unchanged. Parts are looked up by their first letters (three, or two for a
short part) in an index of the titles' letter groups; only the titles found there are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize

MAX_EDITS = 2
#: Shortest term: each of its parts has two letters at least.
MIN_LETTERS = 2 * (MAX_EDITS + 1)
_PAIRS = 2_000  # compared at a time
_COPIED_PARTS = 100_000  # parts of terms that may be copied to every task, some 10 MB


def part_edits(terms: list[str], titles: list[str]) -> np.ndarray:
    """Fewest insertions, deletions or replacements that turn each term into some part of its title.

    One column of the edit table is held for all pairs at once; a match may begin at any
    character (row 0 stays 0) and end at any (the least last row counts).
    """
    def codes(texts: list[str], filler: int) -> np.ndarray:
        width = max(map(len, texts))
        return np.array([[*map(ord, t), *[filler] * (width - len(t))] for t in texts], np.int32).reshape(len(texts), width).T

    term, title = codes(terms, -1), codes(titles, -2)
    length = np.array([len(t) for t in terms])
    column = np.repeat(np.arange(len(term) + 1)[:, None], len(terms), axis=1)
    every = np.arange(len(terms))
    best = column[length, every]
    for letter in title:
        diagonal = column[:-1] + (term != letter)
        for row in range(1, len(column)):
            left = column[row] + 1
            column[row] = np.minimum(np.minimum(left, column[row - 1] + 1), diagonal[row - 1])
        best = np.minimum(best, column[length, every])
    return best


def _letter_groups(text: str, size: int):
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(size)))


def search_with_typos(catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, movie_id, title, edits) for every movie whose title holds a term with at most two errors.

    `terms` (term) are compared with lower-cased titles, blanks and punctuation included.
    A term shorter than six letters is an error, as any title would hold it with two.
    """
    checked = F.when(F.char_length("term") >= MIN_LETTERS, F.col("term")).otherwise(
        F.raise_error(F.concat(F.lit(f"a search term needs {MIN_LETTERS} letters: "), F.col("term"))).cast("string"))
    terms = terms.where("term IS NOT NULL").select(checked.alias("term")).distinct()
    part = F.expr(f"char_length(term) div {MAX_EDITS + 1}")
    starts = [F.substring(F.col("term"), part * i + 1, F.least(part, F.lit(3))) for i in range(MAX_EDITS + 1)]
    wanted = materialize(terms.select("term", F.explode(F.array_distinct(F.array(*starts))).alias("letters")), "search_terms")
    # The index has some sixty rows per title, which Spark's estimate of its size leaves out: it must
    # stay where the titles lie. Titles are few bytes but much work, so every core gets some.
    join = "broadcast" if wanted.count() <= _COPIED_PARTS else "merge"
    tasks = 3 * catalog.sparkSession.sparkContext.defaultParallelism
    titles = catalog.select(F.lower("title").alias("lowered")).repartition(tasks, "lowered").distinct()
    index = titles.select("lowered", F.explode(F.array_distinct(F.concat(
        _letter_groups("lowered", 2), _letter_groups("lowered", 3)))).alias("letters"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.iloc[np.argsort(batch["lowered"].map(len).to_numpy(), kind="stable")]  # long titles apart
            for i in range(0, len(batch), _PAIRS):
                pairs = batch.iloc[i:i + _PAIRS]
                edits = part_edits(pairs["term"].tolist(), pairs["lowered"].tolist())
                yield pairs.assign(edits=edits.astype(np.int32))[edits <= MAX_EDITS]

    found = (index.join(wanted.hint(join), "letters").select("term", "lowered").distinct()
             .mapInPandas(compare, "term string, lowered string, edits int"))
    return (catalog.select("movie_id", "title", F.lower("title").alias("lowered")).join(found, "lowered")
            .select("term", "movie_id", "title", "edits"))


def mistyped_words(titles: DataFrame) -> DataFrame:
    """Search terms (term) with a typical slip: each long word of a title, its third and fourth letter swapped."""
    word = F.explode(F.regexp_extract_all(F.lower("title"), F.lit(rf"\p{{L}}{{{MIN_LETTERS},}}"), F.lit(0)))
    cut = lambda start, length: F.substring(F.col("word"), F.lit(start), length)
    return titles.select(word.alias("word")).distinct().select(F.concat(
        cut(1, F.lit(2)), cut(4, F.lit(1)), cut(3, F.lit(1)), cut(5, F.char_length("word"))).alias("term")).distinct()
