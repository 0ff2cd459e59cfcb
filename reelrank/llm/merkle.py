"""Merkle trees over the rows of a table, and a check of any row against the root.

A node is the SHA-256 of its children's digests. While hashing them, a parent keeps a copy
of the hash state before each child. To try another digest in a child's place, the state
before it is resumed and takes in that digest and the siblings to its right; nothing to the
left is hashed again.

Large trees are built in blocks of neighbouring nodes: one task turns a block into a single
node a few levels up, and these nodes form the next, much shorter table.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ratings import rank_within
from reelrank.session import materialize

#: Children of a node, and levels that one task builds: blocks hold 4,096 nodes.
ARITY, LEVELS = 2, 12
BLOCK = ARITY ** LEVELS


class Slot(NamedTuple):
    """A child's place below its parent: the hash state before it, and the digests beside it."""

    before: object
    left: bytes
    right: bytes


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in order, each as its length in bytes, a colon and its text; null is `-`."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def climb(digests: list[bytes], levels: int) -> tuple[list[list[Slot]], bytes]:
    """The slots of each of `levels` levels above `digests`, and the digest they end in."""
    slots = []
    for _ in range(levels):
        level, parents = [], []
        for i in range(0, len(digests), ARITY):
            run, state = digests[i:i + ARITY], hashlib.sha256()
            for k, child in enumerate(run):
                level.append(Slot(state.copy(), b"".join(run[:k]), b"".join(run[k + 1:])))
                state.update(child)
            parents.append(state.hexdigest().encode())
        slots.append(level)
        digests = parents
    return slots, digests[0]


def fold(path: list[Slot], digest: bytes) -> bytes:
    """The root that `digest` leads to from the bottom of `path`."""
    for slot in path:
        state = slot.before.copy()
        state.update(digest + slot.right)
        digest = state.hexdigest().encode()
    return digest


def _climb_block(block: pd.DataFrame) -> tuple[list[list[Slot]], bytes]:
    """`climb` for a sorted block. Only a tree's first block can be its last, and then ends in one node."""
    levels, width = (0, len(block)) if block["pos"].iloc[0] == 0 else (LEVELS, 1)
    while width > 1:
        levels, width = levels + 1, -(-width // ARITY)
    return climb([d.encode() for d in block["digest"]], levels)


def _path(slots: list[list[Slot]], i: int) -> list[Slot]:
    return [level[i // ARITY ** h] for h, level in enumerate(slots)]


def _build(nodes: DataFrame) -> list[DataFrame]:
    """`nodes` (tree, pos, digest) and the shorter tables above them, up to one node for each tree."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "pos": block["pos"].iloc[:1] // BLOCK,
                             "digest": [_climb_block(block)[1].decode()]})

    tables = [nodes]
    while not tables[-1].where("pos > 0").isEmpty():
        tables.append(materialize(tables[-1].groupBy("tree", F.expr(f"pos div {BLOCK}")).applyInPandas(
            top, "tree string, pos long, digest string"), "nodes"))
    return tables


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """`nodes` with `path`, the digests left and right of each step to the root, and those of `above`."""
    schema = "tree string, pos long, digest string, path array<string>, subroot string, root string"

    def paths(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        slots, _ = _climb_block(block)
        own = [[side.decode() for slot in _path(slots, i) for side in (slot.left, slot.right)] for i in range(len(block))]
        return block.assign(path=[[*p, *top["path"].iloc[0]] for p in own], subroot=top["subroot"].iloc[0], root=top["root"].iloc[0])

    return _with_block_tops(nodes, above).applyInPandas(paths, schema)


def _with_block_tops(nodes: DataFrame, above: DataFrame):
    return nodes.groupBy("tree", F.expr(f"pos div {BLOCK}")).cogroup(above.groupBy("tree", "pos"))


def check_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of `rows` (tree, id, leaf, candidate) and fold every candidate to the root.

    Each value of `tree` has a tree of its own over its leaves by id; their subroots, by
    `tree`, form the last one. Null comes first in both orders, and rows that share an id
    follow each other by leaf. Adds subroot, root, `proof_sha256` (of the siblings on the way
    up), `folded_root` (from the candidate, or the leaf where that is null) and `verified`.
    An empty table gives no rows.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), "id", "leaf", "candidate")
    leaves = rank_within(leaves, "tree", [F.col("id"), F.col("leaf")]).withColumn("pos", F.expr("rank - 1L")).drop("rank")
    # Ids travel as text: pandas would turn long ones beside a null into floats.
    leaves = materialize(leaves.withColumnRenamed("leaf", "digest").withColumn("id", F.col("id").cast("string")), "leaves")
    trees = _build(leaves.select("tree", "pos", "digest"))
    subroots = trees[-1].selectExpr("'' AS forest", "tree", "digest")
    subroots = materialize(rank_within(subroots, "forest", [F.col("tree")]), "subroots")
    forest = _build(subroots.selectExpr("'' AS tree", "rank - 1L AS pos", "digest"))
    above = forest[-1].selectExpr("tree", "pos", "digest", "CAST(array() AS array<string>) AS path", "'' AS subroot", "digest AS root")
    for nodes in reversed(forest[:-1]):
        above = _descend(nodes, above)
    above = (above.join(subroots.selectExpr("tree AS own", "rank - 1L AS pos"), "pos")
             .selectExpr("own AS tree", "0L AS pos", "digest", "path", "digest AS subroot", "root"))
    for nodes in reversed(trees[1:-1]):
        above = _descend(nodes, above)

    def check(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        slots, _ = _climb_block(block)
        sides = [side.encode() for side in top["path"].iloc[0]]
        upper = [Slot(hashlib.sha256(left), left, right) for left, right in zip(sides[::2], sides[1::2])]
        proofs, folded = [], []
        for i, digest in enumerate(block["candidate"].fillna(block["digest"])):
            path = _path(slots, i) + upper
            proofs.append(hashlib.sha256(b"".join(slot.left + slot.right for slot in path)).hexdigest())
            folded.append(fold(path, digest.encode()).decode())
        root = top["root"].iloc[0]
        return pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": top["subroot"].iloc[0], "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    checked = _with_block_tops(leaves, above).applyInPandas(
        check, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return checked.withColumn("id", F.col("id").cast(rows.schema["id"].dataType))
