"""Divergences of sources against exact arithmetic on plain counters."""

import random
import re
from collections import Counter, defaultdict

from reelrank.llm import source_audit
from reelrank.llm.source_audit import source_divergences


def plain(rows, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    want = set()
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= 3]
        own = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(c):
            total = sum(c[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (c[term] + 1) // total for term in kept}

        whole, of = shares(sum(own.values(), Counter())), {source: shares(c) for source, c in own.items()}
        for source, p in of.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item) for item, q in of.items() if item != source]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                want |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return want


def test_divergences_match_plain_counters(spark):
    rng = random.Random(5)
    words = ["The", "the", "café", "Été", "漢字", "x1y", "don't", "a_b", "end."] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "c", None]), " ".join(rng.choices(words, k=rng.randint(0, 30))))
            for _ in range(150)]
    rows += [("en", "silent", None), ("rare", "a", "once"), ("rare", "b", "twice"), ("lone", "a", "x x\nx"), ("en", "a", "the " * 50_000)]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    for top in (200, 3):
        got = source_divergences(docs, top_terms=top).collect()
        assert {tuple(r) for r in got} == plain(rows, top) and len(got) == len(plain(rows, top))
    assert source_divergences(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact():
    for count, total in [(0, 3), (10**13, 10**13 + 7), (123_456_789_012, 9 * 10**14)]:
        assert int(source_audit._share(count, total)) == 1 + 10**9 * (count + 1) // total
