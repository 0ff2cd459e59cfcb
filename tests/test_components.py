"""Connected components of an edge table."""

import random

from reelrank.operators import components


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda rows, job: (job == "chosen" and rounds.append(job), write(rows, job))[1])
    nodes = list(range(0, 3000, 3))
    edges = list(zip(nodes, nodes[1:]))
    random.Random(4).shuffle(edges)
    edges += [(5000 + i, 4999) for i in range(1, 200)] + [(7, 8), (8, 7), (1, 1)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {n: 0 for n in nodes} | {n: 4999 for n in [4999, *range(5001, 5200)]} | {7: 7, 8: 7}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert len(rounds) <= 10
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
