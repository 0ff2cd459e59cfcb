"""Merkle manifests against a tree built node by node."""

from hashlib import sha256

from pyspark.sql import functions as F

from reelrank.llm.merkle import check_rows, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """The root of `nodes`, and the siblings that each of them meets on the way to it."""
    siblings, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            for leaf in spans[i]:
                siblings[leaf] += [nodes[j] for j in (i ^ 1,) if j < len(nodes)]
        spans = [sum(spans[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def test_trees_match_a_plain_loop(spark):
    # One tree of three blocks with a lone last leaf, small ones, a null and an empty name.
    rows = [(tree, i * 3 % n, f"text {i}") for tree, n in [("en", 8_193), (None, 1), ("", 2), ("é", 5), ("z", 4_096)] for i in range(n)]
    rows += [("z", None, None)]
    table = spark.createDataFrame(rows, "tree string, id long, text string").dropDuplicates()
    leaf = row_digest(F.col("id"), F.col("text"))
    got = check_rows(table.select("tree", "id", leaf.alias("leaf"), F.when(F.col("id") % 5 == 1, F.sha2("text", 256)).alias("candidate"))).collect()
    want, trees = {}, {}
    for tree, i, text in rows:
        trees.setdefault(tree, []).append((i is not None, i, digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text))), text))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {tree: grow([row[2] for row in sorted(own, key=lambda r: (r[0], r[1] or 0, r[2]))]) for tree, own in trees.items()}
    root, above = grow([built[tree][0] for tree in order])
    for tree, own in trees.items():
        subroot, siblings = built[tree]
        for (_, i, node, _), beside in zip(sorted(own, key=lambda r: (r[0], r[1] or 0, r[2])), siblings):
            want[node, subroot] = (i, root, digest(*beside, *above[order.index(tree)]))
    assert len(got) == len(rows) == len(want)
    assert {(r.leaf, r.subroot): (r.id, r.root, r.proof_sha256) for r in got} == want
    assert all(r.verified == (r.folded_root == root) == (r.id is None or r.id % 5 != 1) for r in got)


def test_a_changed_leaf_leads_to_the_root_of_the_changed_tree(spark):
    leaves = [digest(str(i)) for i in range(11)]
    rows = [("t", i, leaf, digest("new") if i == 6 else None) for i, leaf in enumerate(leaves)]
    schema = "tree string, id long, leaf string, candidate string"
    got = {r.id: r.folded_root for r in check_rows(spark.createDataFrame(rows, schema)).collect()}
    assert got[6] == grow(leaves[:6] + [digest("new")] + leaves[7:])[0] != got[5] == grow(leaves)[0]
    assert check_rows(spark.createDataFrame([], schema)).count() == 0
