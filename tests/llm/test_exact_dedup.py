"""Exact duplicates against a plain dictionary of texts."""

import random
import re
from collections import defaultdict

from reelrank.llm.exact_dedup import exact_duplicates


def test_groups_match_a_dictionary(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a b", "ab", "a\x0bb ", "a b", "A b", "éx", "éx"]
    base = ["".join(rng.choices("abc \n", k=70)) for _ in range(3)]
    # The same length and beginning, and other endings.
    texts += [start + end for start in base for end in ("", "x", "y", " x", "x ", "x") for _ in range(2)]
    texts += ["long " * 60_000, "long" * 60_000, "hot"] + ["hot"] * 300
    rows = [(i * 7 % len(texts), text, "own") for i, text in enumerate(texts)]
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    want = {doc_id: (min(group)[1], len(group), doc_id == min(group)[1]) for group in groups.values() for _, doc_id in group}
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(3)
    got = exact_duplicates(docs, ("digest",)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(rows)
    assert {r.digest for r in got} == {"own"}


def test_one_row_of_repeated_and_missing_ids_is_kept(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (5, "other"), (None, "alone"), (9, "ab")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == [("5", "5", 1, True), ("5", "5", 4, False), ("5", "5", 4, True), ("9", "5", 4, False),
                   ("None", "5", 4, False), ("None", "None", 1, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0
