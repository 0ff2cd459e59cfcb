"""Quality rules against a plain Python count."""

import re
from collections import Counter

from pyspark.sql import functions as F

from reelrank.llm.quality import keep_good_documents, score_quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a a a a a a a",
    "x y z\x0bw  \r\nq", "same line\nsame line\n\n \nsame line \nother", "#*$ %&| <> plain words",
    "the cat sat on the mat and then it went to see the dog in the yard by the road",
    "naïve über 漢字 " * 40, "word%d " * 3, " ".join(f"w{i}" for i in range(30_000)),
]


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(TEXTS)], "doc_id long, text string, quality double")
    for row in score_quality(docs).select("text", "quality.*").collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == expected(row.text), row.text and row.text[:50]
        assert row.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])
        assert not (row.kept and row.base_failed)


def test_keeps_prose_and_own_columns_only(spark):
    prose = TEXTS[10]
    docs = spark.createDataFrame([(1, prose, "a"), (1, prose, "a"), (2, "$$$ " + "no*** " * 20, "b"), (None, None, None)],
                                 "doc_id long, text string, kept string")
    good = keep_good_documents(docs)
    assert good.columns == docs.columns
    assert [r.doc_id for r in good.collect()] == [1, 1]
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_keeps_clean_texts_of_any_length(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(500_001)), lambda i: F.concat(F.lit("the w"), i.cast("string")))
    docs = spark.range(1).select(F.array_join(words, " ").alias("text"))
    row = score_quality(docs).select("quality.*").first()
    assert row.n_words == 1_000_002 and row.kept
    assert keep_good_documents(docs).count() == 1


def test_stop_words_count_in_any_case_and_only_where_known(spark):
    finnish = ("Vanha kalastaja lähti aamulla järvelle, koska tuuli oli tyyntynyt yön aikana. Veneessä hän söi eväät, "
               "katseli lintuja ja odotti kärsivällisesti, kunnes verkko painui syvälle.")
    listing = " ".join(f"item{i}" for i in range(40))
    capitals = "THE CAT SAT ON THE MAT AND THEN IT WENT TO SEE THE DOG IN THE YARD BY THE OLD STONE ROAD"
    rows = [("capitals", capitals, "en", True), ("finnish", finnish, "fi", True), ("no language", finnish, None, True),
            ("listing", listing, "en", False), ("region", listing, "en-GB", False)]
    docs = spark.createDataFrame(rows, "name string, text string, lang string, good boolean")
    assert {r.name: r.kept for r in score_quality(docs).select("name", "quality.kept").collect()} == {r[0]: r[3] for r in rows}
    assert {r.name for r in keep_good_documents(docs).collect()} == {r[0] for r in rows if r[3]}
