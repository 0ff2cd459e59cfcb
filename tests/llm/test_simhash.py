"""SimHash components against all pairs."""

import random

import numpy as np
import xxhash

from reelrank.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """Smallest index reachable through pairs of values at most two bits apart."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= 2 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_documents_match_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [None, "", "  ", "One two", "one TWO", "É é", "a b c", "a\tb\n c d"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(1, 300))
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [slow_fingerprint(t) for t in texts]
    assert [fingerprint(t) for t in texts] == prints
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    want = components(prints)
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, want))}
    kept = drop_near_duplicates(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_links_of_crowded_keys(spark):
    # Thousands of fingerprints that agree in 40 bits and more, and chains two bits apart.
    rng = np.random.default_rng(2)
    crowd = {int(x) for x in rng.integers(0, 1 << 18, 5000)}
    far = [(1 << 40) | 1, (1 << 40) | 7, (1 << 63) | 5, (1 << 63) | 6, 1 << 50]
    values = sorted(crowd) + far
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = link_fingerprints(spark.createDataFrame(rows, "doc_id long, fp long")).collect()
    root = np.arange(len(values))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for r in links:
        x, y = sorted((find(r.a), find(r.b)))
        root[y] = x
    want = list(range(len(values)))
    place = {v: i for i, v in enumerate(values)}

    def find2(i):
        while want[i] != i:
            want[i] = want[want[i]]
            i = want[i]
        return i

    flips = [1 << i for i in range(64)] + [(1 << i) | (1 << j) for i in range(64) for j in range(i)]
    for v in values:
        for f in flips:
            if v ^ f in place:
                x, y = sorted((find2(place[v]), find2(place[v ^ f])))
                want[y] = x
    assert [int(find(i)) for i in range(len(values))] == [find2(i) for i in range(len(values))]


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (9, "a b c"), (9, "other words here")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(docs).collect())
    assert got == [(-1, -1), (-1, -1), (4, 4), (9, 4), (9, 4)]
    assert len(drop_near_duplicates(docs).collect()) == 3
    assert near_duplicates(docs.limit(0)).count() == 0
