"""Packs tokenised documents into training sequences with bounded-space online packing.

Each task keeps a fixed number of open windows. A document's last piece goes where it
fits best; if it fits nowhere, the fullest window is topped up from it and emitted. What is
left open at the end of a task is merged, first within the task and then between tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.byte_bpe import Vocabulary, WordIds
from reelrank.session import materialize

WINDOW = 1024
OPEN_WINDOWS = 8
#: Tasks whose leftovers are merged by one task, each at most one window.
MERGED_TASKS = 64
_ROWS = 5_000  # handed on at a time
_END = b"\0\0\0\0"
_SCHEMA = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, ids binary, task int, leftover boolean")


class _Piece(NamedTuple):
    doc_id: object
    start: int
    ids: bytes  # four bytes a token
    doc_tokens: int

    def cut(self, n: int) -> tuple[_Piece, _Piece]:
        return self._replace(ids=self.ids[:4 * n]), self._replace(start=self.start + n, ids=self.ids[4 * n:])


def _size(pieces: list[_Piece]) -> int:
    return sum(len(p.ids) for p in pieces) // 4


def _refill(pieces: list[_Piece], window: int) -> list[list[_Piece]]:
    """Pieces in order, cut into full windows; only the last may be short."""
    out, room = [], 0
    for piece in pieces:
        while piece.ids:
            if not room:
                out.append([])
                room = window
            head, piece = piece.cut(min(room, len(piece.ids) // 4))
            out[-1].append(head)
            room -= len(head.ids) // 4
    return out


class _Packer:
    def __init__(self, window: int, open_windows: int):
        self.window, self.most = window, open_windows
        self.open: list[tuple[int, list[_Piece]]] = []  # (free, pieces)

    def add(self, piece: _Piece) -> Iterator[list[_Piece]]:
        """Place one document; yields the windows that became full."""
        while len(piece.ids) >= 4 * self.window:
            head, piece = piece.cut(self.window)
            yield [head]
        while piece.ids:
            size = len(piece.ids) // 4
            fits = [w for w in self.open if w[0] >= size]
            if not fits and len(self.open) < self.most:
                self.open.append((self.window - size, [piece]))
                return
            target = min(fits or self.open, key=lambda w: w[0])
            self.open.remove(target)
            head, piece = piece.cut(min(size, target[0]))
            free = target[0] - len(head.ids) // 4
            target[1].append(head)
            if free:
                self.open.append((free, target[1]))
            else:
                yield target[1]

    def close(self) -> list[list[_Piece]]:
        pieces = [p for _, window in sorted(self.open, key=lambda w: w[0]) for p in window]
        self.open = []
        return _refill(pieces, self.window)


def _rows(windows: list[list[_Piece]], first_id: int, task: int, keep_ids: bool, leftover: bool) -> list[tuple]:
    rows = []
    for k, window in enumerate(windows):
        offset = 0
        for p in window:
            n = len(p.ids) // 4
            rows.append((p.doc_id, p.start, n, zlib.crc32(p.ids), p.doc_tokens, first_id + k, offset,
                         p.ids if keep_ids or leftover else None, task, leftover))
            offset += n
    return rows


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset.

    A document is its token ids and a closing id 0; a null text is the closing id alone.
    Sequences hold `window` tokens; the few that remain after the merge have a power of two
    of them, so none needs padding. `ids` holds the piece's ids as little-endian unsigned
    32-bit integers, or null without `keep_ids`. Rows that repeat or lack a doc_id are packed
    like any other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = _SCHEMA.format(id=id_type)
    columns = [c.split()[0] for c in schema.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, task = vocabulary.use(WordIds), TaskContext.get().partitionId()
        packer, next_id = _Packer(window, open_windows), task << 32
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                if len(rows) >= _ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
                ids = (words.encode(text) if text else b"") + _END
                full = list(packer.add(_Piece(None if pd.isna(doc_id) else doc_id, 0, ids, len(ids) // 4)))
                rows += _rows(full, next_id, task, keep_ids, False)
                next_id += len(full)
            yield pd.DataFrame(rows, columns=columns)
        words.clear()
        last = packer.close()
        full = [w for w in last if _size(w) == window]
        rows = _rows(full, next_id, task, keep_ids, False)
        rows += _rows(last[len(full):], next_id + len(full), task, keep_ids, True)
        yield pd.DataFrame(rows, columns=columns)

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["sequence_id", "offset"])
        windows = _refill([_Piece(None if pd.isna(d) else d, s, i, t) for d, s, i, t in
                           zip(pieces["doc_id"].astype(object), pieces["start"], pieces["ids"], pieces["doc_tokens"])], window)
        short = windows.pop() if _size(windows[-1]) < window else []
        while short:
            part = 1 << (_size(short).bit_length() - 1)
            head, *tail = _refill(short, part)
            windows.append(head)
            short = [p for w in tail for p in w]
        rows = _rows(windows, int(pieces["sequence_id"].iloc[-1]), int(pieces["task"].iloc[0]), keep_ids, False)
        return pd.DataFrame(rows, columns=columns)

    packed = materialize(docs.select("doc_id", "text").mapInPandas(pack, schema), "packed")
    merged = packed.where("leftover").groupBy(F.expr(f"task div {MERGED_TASKS}")).applyInPandas(merge, schema)
    return packed.where("NOT leftover").union(merged).drop("task", "leftover")
