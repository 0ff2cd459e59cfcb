"""Removes every byte covered by a 200-byte string that occurs twice or more in a corpus.

A suffix array of all positions would be many times the corpus, so only some suffixes are
sorted. Each 200-byte window names an anchor, the 48-byte string in it with the smallest
hash; equal windows name equal anchors. Neighbouring windows mostly share theirs, so one
row stands for some 75 of them:

1. Rows meet by anchor. Runs of windows whose whole text recurs are settled there, and
   anchors seen once are dropped.
2. What is left are the edges of repeated passages. Their suffixes from the anchor on are
   put in order by deep-shallow sorting: multikey quicksort to a shallow depth, then a blind
   trie for each group that is still equal. The strings before the anchor are ordered in the
   same way. A window recurs if another suffix shares both its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import whole_groups
from reelrank.session import materialize

LENGTH = 200
ANCHOR = 48
#: Bytes that multikey quicksort compares before blind tries take over.
SHALLOW = 24
_SPAN = LENGTH - ANCHOR + 1
_TILE = 1 << 19  # window starts hashed at a time
_WORD = 8
_ROWS = 500  # texts cut at a time
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_tables() -> tuple[np.ndarray, ...]:
    """A number for each byte, and the powers of the base and of its inverse."""
    size = 2 * _TILE + 2 * LENGTH
    letters = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    return letters, _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)


def _runs(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in texts laid end to end: first window, windows, anchor, key, hash of the run."""
    letters, powers, inverse = tables
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(letters[data] * powers[:n], out=sums[1:])
    grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:n - ANCHOR + 1]
    low = ((grams * _MIX) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= _SPAN:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (_SPAN - size)], low[_SPAN - size:])
    anchors = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, np.maximum(ends - LENGTH + 1, starts), -1)
    at = np.flatnonzero(np.cumsum(inside)[:len(anchors)] > 0)
    if not len(at):
        return (at,) * 5
    own = anchors[at]
    first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)]))
    count = np.diff(np.append(first, len(at)))
    begin, anchor = at[first], own[first]
    shape = (count * 256 + anchor - begin).astype(np.uint64)
    whole = (sums[begin + count - 1 + LENGTH] - sums[begin]) * inverse[begin]
    return begin, count, anchor, grams[anchor].view(np.int64), (whole ^ (shape * _MIX)).view(np.int64)


def _tiles(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (text number, offset, bytes) of about one tile; long texts are cut with an overlap."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, max(len(text) - LENGTH + 1, 0), _TILE):
            part = text[offset:offset + _TILE + LENGTH - 1]
            group.append((i, offset, part))
            size += len(part)
            if size >= _TILE:
                yield group
                group, size = [], 0
    if group:
        yield group


def _utf8(text) -> bytes:
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tables = _hash_tables()
    for batch in batches:
        ids, hashes = batch["id"].to_numpy(), batch["text_hash"].to_numpy()
        for group in _tiles([_utf8(t) for t in batch["text"]]):
            lengths = np.array([len(part) for _, _, part in group])
            ends = np.cumsum(lengths)
            starts = ends - lengths
            begin, count, anchor, key, run = _runs(np.frombuffer(b"".join(p for _, _, p in group), np.uint8), ends, starts, tables)
            part = np.searchsorted(ends, begin, side="right")
            row = np.array([i for i, _, _ in group])[part] if len(begin) else begin
            offset = np.array([o for _, o, _ in group])[part] - starts[part] if len(begin) else begin
            yield pd.DataFrame({"id": ids[row], "text_hash": hashes[row], "key": key, "run": run,
                                "place": (begin + offset) << 16 | count << 8 | (anchor - begin)})


class _BlindTrie:
    """Orders strings that share a long prefix: nodes hold only the depth at which strings part."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list | int = 0  # a leaf is a string's number, a node [depth, {byte: child}]
        self.same: dict[int, list[int]] = {0: [0]}
        for i in range(1, len(strings)):
            self._insert(i)

    def _byte(self, i: int, depth: int) -> int:
        s = self.strings[i]
        return s[depth] if depth < len(s) else -1

    def _insert(self, i: int) -> None:
        node, s = self.root, self.strings[i]
        while isinstance(node, list):  # blind descent: bytes between the nodes aren't read
            node = node[1].get(self._byte(i, node[0]), next(iter(node[1].values())))
        other = self.strings[node]
        if s == other:
            self.same[node].append(i)
            return
        size = max(len(s), len(other))
        depth = size - ((int.from_bytes(s.ljust(size, b"\0"), "big")
                         ^ int.from_bytes(other.ljust(size, b"\0"), "big")).bit_length() + 7) // 8
        depth = min(depth, len(s), len(other))
        self.same[i] = [i]
        parent, node, step = None, self.root, 0
        while isinstance(node, list) and node[0] < depth:
            parent, step = node, self._byte(i, node[0])
            node = node[1].get(step)
        if isinstance(node, list) and node[0] == depth:
            node[1][self._byte(i, depth)] = i
            return
        fork = [depth, {self._byte(self._leaf(node), depth): node, self._byte(i, depth): i}]
        if parent is None:
            self.root = fork
        else:
            parent[1][step] = fork

    def _leaf(self, node) -> int:
        while isinstance(node, list):
            node = next(iter(node[1].values()))
        return node

    def order(self) -> list[int]:
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack += [child for _, child in sorted(node[1].items(), key=lambda x: x[0], reverse=True)]
            else:
                out += self.same[node]
        return out


def deep_shallow_order(strings: list[bytes], group: np.ndarray, depth: int = 0) -> np.ndarray:
    """Order of `strings` within equal values of `group` (sorted); all of a group share their first `depth` bytes."""
    deepest = depth + SHALLOW
    words = np.frombuffer(b"".join(s[depth:deepest].ljust(SHALLOW, b"\0") for s in strings), ">u8").reshape(-1, SHALLOW // _WORD)
    out = np.arange(len(strings))
    cuts = np.flatnonzero(np.diff(group)) + 1
    stack = [(a, b, 0) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(strings)]) if b - a > 1]
    while stack:
        a, b, column = stack.pop()
        part = out[a:b]
        if column == words.shape[1]:
            out[a:b] = part[_BlindTrie([strings[i] for i in part]).order()]
            continue
        values = words[part, column]
        pivot = values[len(values) // 2]
        less, more = values < pivot, values > pivot
        i, j = a + int(less.sum()), b - int(more.sum())
        out[a:b] = np.concatenate([part[less], part[~less & ~more], part[more]])
        stack += [x for x in ((a, i, column), (i, j, column + 1), (j, b, column)) if x[1] - x[0] > 1]
    return out


def _shared_prefix(strings: list[bytes], order: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Bytes that each string shares with the one before it in `order`; -1 at the start of a group."""
    out = np.full(len(order), -1)
    for a in range(0, len(order), 20_000):
        part = order[max(a - 1, 0):a + 20_000]
        table = np.frombuffer(b"".join(strings[i].ljust(width, b"\0") for i in part), np.uint8).reshape(-1, width)
        sizes = np.array([len(strings[i]) for i in part])
        differ = table[1:] != table[:-1]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        shared = np.minimum(shared, np.minimum(sizes[1:], sizes[:-1]))
        to = slice(max(a, 1), max(a, 1) + len(shared))
        out[to] = np.where(group[part[1:]] == group[part[:-1]], shared, -1)
    return out


def repeated_windows(texts: list[bytes], anchors: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each text and each distance d before its anchor: does the window starting there occur in another text of its group?"""
    suffixes = [t[a:] for t, a in zip(texts, anchors)]
    heads = [t[:a][::-1] for t, a in zip(texts, anchors)]
    by_suffix = deep_shallow_order(suffixes, group, ANCHOR)
    by_head = deep_shallow_order(heads, group)
    after, before = (_shared_prefix(s, o, group, LENGTH) for s, o in ((suffixes, by_suffix), (heads, by_head)))
    n = len(texts)
    found = np.zeros((n, _SPAN), bool)
    for d in range(_SPAN):
        a, b = np.empty(n, np.int64), np.empty(n, np.int64)
        a[by_suffix] = np.cumsum(after < LENGTH - d)
        b[by_head] = np.cumsum(before < d)
        both = a * (n + 1) + b
        order = np.argsort(both)
        equal = np.flatnonzero(both[order[1:]] == both[order[:-1]])
        found[order[equal], d] = found[order[equal + 1], d] = True
    return found


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in whole_groups(batches, "key"):
        place = rows["place"].to_numpy()
        begin, near = place >> 16, place & 255
        found = repeated_windows(rows["bytes"].tolist(), near, rows["key"].to_numpy())
        edge = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, first = np.nonzero(edge == 1)
        last = np.nonzero(edge == -1)[1] - 1
        anchor = (begin + near)[row]
        yield pd.DataFrame({"id": rows["id"].to_numpy()[row], "text_hash": rows["text_hash"].to_numpy()[row],
                            "span": (anchor - last) << 32 | (anchor - first + LENGTH)})


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, len(b), _ROWS)):
        kept, counts = [], []
        for text, value in zip(batch.column("text"), batch.column("_spans")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            spans = np.unique(np.array(value.values, np.int64)) if value.is_valid else np.empty(0, np.int64)
            begin, end = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
            first = np.flatnonzero(np.append(True, begin[1:] > end[:-1])) if len(spans) else spans
            begin, end = begin[first].tolist(), end[np.append(first[1:] - 1, -1)].tolist() if len(spans) else []
            kept.append(b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)])))
            counts.append((len(data), len(data) - len(kept[-1]), len(begin)))
        table = np.array(counts, np.int64).reshape(-1, 3)
        own = [(n, batch.column(n)) for n in ("own", "text")]
        new = [("kept", pa.array(kept, pa.binary()))] + [(n, pa.array(table[:, i])) for i, n in enumerate(("bytes", "removed", "runs"))]
        yield pa.RecordBatch.from_arrays([c for _, c in own + new], names=[n for n, _ in own + new])


def _remaining(docs: DataFrame) -> DataFrame:
    """(own, text, kept, bytes, removed, runs) for every row; `own` holds its other columns, whatever their names."""
    own = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    keyed = docs.select(own.alias("own"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"),
                        F.xxhash64("text").alias("_text_hash"))
    texts = keyed.select(F.col("_id").alias("id"), F.col("_text_hash").alias("text_hash"), "text").where(
        F.octet_length("text") >= LENGTH)
    rows = texts.mapInPandas(_anchor_rows, "id long, text_hash long, key long, run long, place long")
    meeting = Window.partitionBy("key").orderBy("run")
    sides = [F.lag("run").over(meeting), F.lead("run").over(meeting)]
    known = rows.select("*", *[F.coalesce(s == F.col("run"), F.lit(False)).alias(n) for s, n in zip(sides, ("same_a", "same_b"))],
                        *[F.coalesce(s != F.col("run"), F.lit(False)).alias(n) for s, n in zip(sides, ("other_a", "other_b"))])
    runs = materialize(known.selectExpr("id", "text_hash", "key", "place", "same_a OR same_b AS whole", "other_a OR other_b AS edge")
                       .where("whole OR edge"), "runs")
    # Text of the runs that are only partly repeated, and of one or two that they may repeat.
    edges = runs.where("edge").groupBy("id", "text_hash").agg(F.collect_list(F.struct("key", "place")).alias("edges"))
    place = F.col("edge.place")
    begin, count = F.shiftright(place, 16), F.shiftright(place, 8).bitwiseAND(255)
    strings = (texts.join(edges, ["id", "text_hash"]).select("id", "text_hash", F.encode("text", "UTF-8").alias("all"), F.explode("edges").alias("edge"))
               .select("id", "text_hash", "edge.key", "edge.place",
                       F.substring("all", (begin + 1).cast("int"), (count + (LENGTH - 1)).cast("int")).alias("bytes")))
    settled = strings.repartition("key").sortWithinPartitions("key").mapInPandas(_settle, "id long, text_hash long, span long")
    whole = runs.where("whole").select("id", "text_hash", F.expr(
        f"shiftleft(shiftright(place, 16), 32) | (shiftright(place, 16) + (shiftright(place, 8) & 255) + {LENGTH - 1})").alias("span"))
    spans = (whole.union(settled).groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash"))
             .agg(F.collect_set("span").alias("_spans")))
    joined = keyed.join(spans, ["_id", "_text_hash"], "left").select("own", "text", "_spans")
    own_type = joined.schema["own"].dataType.simpleString()
    return joined.mapInArrow(_cut_out, f"own {own_type}, text string, kept binary, bytes long, removed long, runs long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with `_kept` (the remaining bytes), `_bytes`, `_removed` and `_runs` (maximal removed runs).

    Every copy of a repeated string goes, the first one as well. Texts shorter than 200
    bytes, null ones included, stay whole. Rows that repeat or lack a doc_id are texts of
    their own, so copies of a row remove each other. Own columns of those names are replaced.
    """
    new = {f"_{c}": F.col(c) for c in ("kept", "bytes", "removed", "runs")}
    own = [F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in docs.columns if c not in new]
    return _remaining(docs).select(*own, *[column.alias(name) for name, column in new.items()])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with the repeated strings cut out of `text`; characters that a cut would split go, too.

    All rows stay, those without any text left as well; a column `n_chars` is brought up to date.
    """
    @F.pandas_udf("string")
    def decode(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))

    text = F.when(F.col("removed") > 0, decode("kept")).otherwise(F.col("text"))
    left = _remaining(docs).select("own", text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[new.get(c, F.col("own")[c]).alias(c) for c in docs.columns])
