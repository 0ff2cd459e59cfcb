"""Repeat removal against a count of every 200-byte string."""

import random
from collections import Counter

import numpy as np

from reelrank.llm.suffix_dedup import cut_repeats, deep_shallow_order, remove_repeats


def expected(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeéf", k=rng.randint(1, 9))) for _ in range(n))


def test_matches_a_count_of_every_string(spark):
    rng = random.Random(3)
    passages = [prose(rng, k) for k in (20, 45, 60, 100, 300)]
    texts = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "z" * 500, "ab" * 400, prose(rng, 30) * 8]
    for i in range(120):
        p = rng.choice(passages)
        a, b = sorted(rng.choices(range(len(p)), k=2))
        texts.append(prose(rng, rng.randint(0, 60)) + p[a:b] + prose(rng, rng.randint(0, 40)) + rng.choice([p, "", p[:230]]))
    texts += texts[-4:] + [texts[-1]] * 5
    for i in range(20):
        t = list(texts[60])
        t[rng.randrange(len(t))] = "#"
        texts.append("".join(t))
    rows = [(None if i % 40 == 7 else i % 100, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int").repartition(3)
    got = {r.id: (r._bytes, r._removed, r._runs, bytes(r._kept)) for r in remove_repeats(docs).collect()}
    want = expected(texts)
    assert len(got) == len(texts)
    for i, w in enumerate(want):
        assert got[i] == w, i
    assert remove_repeats(docs.limit(0)).count() == 0


def test_order_of_strings_with_long_common_prefixes():
    rng = random.Random(4)
    strings, group = [], []
    for g in range(40):
        shared = bytes(rng.choices(b"ab", k=rng.choice([0, 5, 24, 60])))
        for _ in range(rng.randint(1, 40)):
            strings.append(shared + bytes(rng.choices(b"ab", k=rng.randint(0, 12))))
            group.append(g)
    order = deep_shallow_order(strings, np.array(group))
    assert sorted(order) == list(range(len(strings)))
    assert [(group[i], strings[i]) for i in order] == sorted(zip(group, strings))


def test_long_texts_and_own_columns_of_the_same_names(spark):
    rng = random.Random(6)
    long, passage = prose(rng, 130_000), prose(rng, 60)
    assert len(long.encode()) > 1 << 19
    rows = [(1, long[:400_000] + "#" + passage + "#" + long[400_000:], "a", "k", 0), (2, "x%" + passage + "%y", "b", "k", 0), (3, None, "c", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _kept string, n_chars int")
    left = {r._id: r.text for r in cut_repeats(docs).collect()}
    assert left == {"a": long[:400_000] + "##" + long[400_000:], "b": "x%%y", "c": None}
    assert cut_repeats(docs).columns == docs.columns and remove_repeats(docs).where("_removed > 0").count() == 2
