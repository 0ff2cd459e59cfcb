"""Document quality rules: a threshold table compiled into one Spark projection.

Everything is a built-in column expression, so the rules run inside the scan's own
stage: no shuffle, no Python, whatever the number or length of the documents.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of these characters part words.
BLANKS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words counted when looking for repeated wording.
WINDOW = 5

#: Frequent function words by language, in lower case.
STOP_WORDS = {
    "en": "a an and are as at be by for from has have he her his i in is it not of on or she that the their they "
          "this to was we were which with you",
    "de": "auf aus bei das dem den der des die ein eine einer er es für im ist mit nicht sich sie sind und von war zu",
    "fr": "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une",
    "es": "al como con del el en es esta la las lo los más no para pero por que se sin su un una y",
}
#: Those of all languages, as texts often mix them.
_ANY_STOP_WORD = sorted({word for words in STOP_WORDS.values() for word in words.split()})


class Rule(NamedTuple):
    """A document passes when `low <= measure <= high`; an open side is None.

    A measure that is null says nothing about the document, which then passes.
    """

    measure: str
    low: float | None
    high: float | None


#: Production thresholds; each measure is a key of `_ratios`.
RULES = (
    Rule("n_words", 10, None),
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.05, None),
    Rule("dup_line_ratio", None, 0.35),
)


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and use it several times in `body`."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words lying in a five-word window that occurs twice or more in `words`."""
    def grams(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(w, i + k) for k in range(1, WINDOW)]))

    def covered(g: Column) -> Column:
        ordered = F.array_sort(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _let(ordered, lambda s: F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"])
                                                   | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))))
        starts = F.array_sort(F.transform(repeats, lambda x: x["i"]))
        steps = _let(starts, lambda p: F.transform(
            p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(grams(words), lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long"))
                .otherwise(covered(g)))


def _has_stop_words(docs: DataFrame) -> Column:
    """True where `lang` (such as "en" or "en-GB") names a language with stop words; an unknown one has none."""
    if "lang" not in docs.columns:
        return F.lit(False)
    return F.coalesce(F.lower(F.regexp_extract("lang", "^[A-Za-z]+", 0)).isin(*STOP_WORDS), F.lit(False))


def _measures(text: Column, has_stop_words: Column) -> Column:
    """The counts of one document as a struct; `n_stop_words` is null in languages without a list."""
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return _let(words, lambda w: _let(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(ls).cast("long").alias("n_lines"),
        F.when(has_stop_words, F.size(F.filter(w, lambda x: F.lower(x).isin(_ANY_STOP_WORD))).cast("long"))
        .alias("n_stop_words"))))


def _ratios(m: Column) -> dict[str, Column]:
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    return {
        "n_words": m["n_words"],
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        # One stop word is granted, so that a sentence or two without any still pass.
        "stop_word_ratio": (m["n_stop_words"] + 1) / words,
        "dup_line_ratio": m["n_dup_lines"] / lines,
    }


def compile_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean column that is true when every rule of the table holds."""
    verdict, ratios = F.lit(True), _ratios(measures)
    for rule in rules:
        if rule.low is not None:
            verdict = verdict & F.coalesce(ratios[rule.measure] >= rule.low, F.lit(True))
        if rule.high is not None:
            verdict = verdict & F.coalesce(ratios[rule.measure] <= rule.high, F.lit(True))
    return verdict


def score_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with a struct column `quality`: the counts, `base_failed` and `kept`.

    Words are runs of characters other than ASCII white space. `base_failed` marks
    documents of fewer than ten words or with over a fifth of their words in repeated
    five-word windows; `kept` also asks for every rule of the table. The stop-word rule
    needs a column `lang` and holds only for languages with a list. A null text counts
    as empty and fails. Rows are neither merged nor dropped, and an own column named
    `quality` is replaced.
    """
    measured = docs.withColumn("quality", _measures(F.coalesce(F.col(text), F.lit("")), _has_stop_words(docs)))
    m = F.col("quality")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return measured.withColumn("quality", m.withField("base_failed", failed)
                               .withField("kept", ~failed & compile_rules(m, rules)))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of `docs` that pass the rules, with their own columns."""
    measures = _measures(F.coalesce(F.col("text"), F.lit("")), _has_stop_words(docs))
    return docs.where(_let(measures, lambda m: (m["n_words"] >= 10)
                           & (100 * m["n_repeat_words"] <= 20 * m["n_words"]) & compile_rules(m, rules)))
