"""How far each source's choice of words lies from other sources and from its whole language.

Every task folds whole documents into stripes: for each term the number of documents that
hold it and its occurrences by source. A full table of stripes is handed on and started
anew, so memory is bounded and one row for each term, not for each occurrence, is shuffled.
Stripes of the same term are merged, and the merged ones give the divergences directly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize

#: Documents of a language that must hold a term.
MIN_DOCS = 3
#: Terms that a source's report lists.
TOP_TERMS = 200
#: Shares are whole numbers of billionths.
_UNIT = 1_000_000_000
#: Pairs of term and source that a task gathers before it hands its stripes on.
_HELD = 400_000
#: Cells (terms times sources) that are in memory at a time.
_CELLS = 1_000_000
#: Bytes of a text as its terms see them: letters, lower-case if they are ASCII, or a blank.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and of characters beyond ASCII, only A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_LETTERS).split()


def _stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, sources, counts): occurrences by source; a null source counts the documents."""
    def rows(stripes: dict) -> pd.DataFrame:
        found = [(lang, term.decode(), list(stripe), list(stripe.values()))
                 for lang, own in stripes.items() for term, stripe in own.items()]
        return pd.DataFrame(found, columns=["lang", "term", "sources", "counts"])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stripes: dict[str, dict[bytes, dict]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                own = stripes.setdefault(lang, {})
                for term, n in Counter(terms(text)).items():
                    stripe = own.get(term)
                    if stripe is None:
                        stripe = own[term] = {None: 0}
                    stripe[None] += 1
                    if source not in stripe:
                        stripe[source] = 0
                        held += 1
                    stripe[source] += n
                if held >= _HELD:
                    yield rows(stripes)
                    stripes, held = {}, 0
        yield rows(stripes)

    return docs.mapInPandas(fold, "lang string, term string, sources array<string>, counts array<long>")


def _merge(stripes: DataFrame, min_docs: int) -> DataFrame:
    """One stripe (lang, term, sources, counts) for each term that enough documents hold."""
    entry = F.explode(F.arrays_zip("sources", "counts")).alias("entry")
    source, n = F.col("source"), F.col("n")
    return (stripes.repartition("lang", "term").select("lang", "term", entry)
            .groupBy("lang", "term", F.col("entry.sources").alias("source")).agg(F.sum("entry.counts").alias("n"))
            .groupBy("lang", "term").agg(F.max(F.when(source.isNull(), n)).alias("docs"),
                                         F.collect_list(F.when(source.isNotNull(), F.struct("source", "n"))).alias("found"))
            .where(F.col("docs") >= min_docs).select("lang", "term", F.col("found.source").alias("sources"), F.col("found.n").alias("counts")))


def _share(count, total):
    """1 + floor(_UNIT * (count + 1) / total), digit by digit, so that no product leaves 64 bits."""
    share, rest = np.divmod(np.asarray(count, np.int64) + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _divergence(p, q):
    return (p - q) * (p - q) // q


class _Language:
    """Sizes of a language's sources, and the divergences of its terms summed up so far."""

    def __init__(self, groups: pd.DataFrame):
        self.name, n_terms = groups["lang"].iloc[0], int(groups["n_terms"].iloc[0])
        self.sources = groups["source"].to_numpy()
        self.number = {source: i for i, source in enumerate(self.sources)}
        counts = groups["n"].to_numpy(np.int64)
        self.totals, self.total = counts + n_terms, int(counts.sum()) + n_terms
        unseen = _share(0, self.totals)
        self.unseen = _divergence(unseen[:, None], unseen[None, :])  # of a term that neither source has
        self.pairs = np.zeros_like(self.unseen)

    def add(self, stripes: pd.DataFrame) -> pd.DataFrame:
        """Add merged stripes to `pairs`; returns the terms that a source uses more than its language does."""
        row = np.repeat(np.arange(len(stripes)), stripes["counts"].map(len))
        source = np.array([self.number[s] for own in stripes["sources"] for s in own], np.int64)
        counts = np.zeros((len(stripes), len(self.sources)), np.int64)
        counts[row, source] = np.concatenate(stripes["counts"].tolist())
        shares = _share(counts, self.totals)
        self.pairs += self.unseen * len(stripes)
        for s in np.unique(source):  # put right the pairs of which at least one source has the term
            has = row[source == s]
            own, other = shares[has, s][:, None], shares[has]
            self.pairs[s] += (_divergence(own, other) - self.unseen[s]).sum(axis=0)
            self.pairs[:, s] += np.where(counts[has] == 0, _divergence(other, own) - self.unseen[:, s], 0).sum(axis=0)
        p, q = shares[row, source], _share(counts.sum(axis=1), self.total)[row]
        more = np.flatnonzero(p > q)
        return pd.DataFrame({"lang": self.name, "source": self.sources[source[more]], "part": "term",
                             "item": stripes["term"].to_numpy()[row[more]], "value": _divergence(p, q)[more]})

    def pair_rows(self) -> pd.DataFrame:
        a, b = np.nonzero(~np.eye(len(self.sources), dtype=bool))
        return pd.DataFrame({"lang": self.name, "source": self.sources[a], "part": "pair", "item": self.sources[b],
                             "value": self.pairs[a, b]})


def source_divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in `docs`.

    A term's share of a source is 1 + floor(10^9 * (n + 1) / (N + V)), for n of the source's N
    occurrences of the V terms that at least `min_docs` documents of the language hold. Two
    shares p and q diverge by floor((p - q)^2 / q). Part `pair` sums this over all terms for
    each other source; part `term` lists the terms that the source uses most beyond its
    language. Ranks follow the value, then the item. Null texts, languages and sources read as
    empty; a source without terms is listed, too, and repeated rows count as often as they occur.

    The sizes of all sources are sent to every task. The result holds a row for each ordered
    pair of a language's sources, so that table is about as long as the root of the result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    merged = materialize(_merge(_stripes(docs), min_docs), "stripes")
    sizes = (merged.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e"))
             .groupBy("lang", F.col("e.sources").alias("source")).agg(F.sum("e.counts").alias("n")))
    known = materialize(docs.select("lang", "source").distinct(), "sources")
    groups = (known.join(sizes, ["lang", "source"], "left").join(merged.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang")
              .na.fill(0).orderBy("lang", "source").toPandas())
    shared = docs.sparkSession.sparkContext.broadcast(groups)

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages = {lang: _Language(own) for lang, own in shared.value.groupby("lang")}
        for batch in batches:
            for lang, stripes in batch.groupby("lang"):
                step = max(1, _CELLS // len(languages[lang].sources))
                for i in range(0, len(stripes), step):
                    yield languages[lang].add(stripes.iloc[i:i + step])
        for language in languages.values():
            yield language.pair_rows()

    found = materialize(merged.mapInPandas(audit, "lang string, source string, part string, item string, value long"), "divergences")
    others = (known.join(known.withColumnRenamed("source", "item"), "lang").where("source != item")
              .selectExpr("lang", "source", "'pair' AS part", "item", "0L AS value"))
    pairs = others.union(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).union(best)
