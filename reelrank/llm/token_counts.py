"""Word-piece counts by a linear longest-match automaton.

A trie holds the vocabulary. Where a word leaves the trie, the node's failure link leads to
the node that stands for what remains after the longest pieces were taken off, and the
node knows how many they were. So each byte of a word is read once and no piece is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reelrank.llm.byte_bpe import Vocabulary

_KEPT_WORDS = 400_000


class PieceCounter(dict):
    """Word (UTF-8 bytes) -> number of pieces when the longest piece is taken first.

    Vocabulary entries that begin with a space start a word, the others continue one. All
    single bytes must be entries, so every word can be cut up.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.step: dict[int, int] = {}  # node * 256 + byte -> node
        accepts, order = [False], [(0, 0, 0)]
        for piece in sorted(ranks, key=len):
            node = 0
            for byte in piece:
                key = node * 256 + byte
                if key not in self.step:
                    self.step[key] = len(accepts)
                    accepts.append(False)
                    order.append((len(accepts) - 1, node, byte))
                node = self.step[key]
            accepts[node] = True
        # A parent's entry comes before its children's, and shorter strings before longer ones.
        depth = [0] * len(accepts)
        for node, parent, _ in order[1:]:
            depth[node] = depth[parent] + 1
        self.link, self.popped = [0] * len(accepts), [0] * len(accepts)
        for node, parent, byte in sorted(order[1:], key=lambda x: depth[x[0]]):
            if accepts[node]:
                self.popped[node] = 1
                continue
            count, at = self.popped[parent], self.link[parent]
            while at * 256 + byte not in self.step:
                count += self.popped[at]
                at = self.link[at]
            self.link[node], self.popped[node] = self.step[at * 256 + byte], count

    def __missing__(self, word: bytes) -> int:
        step, link, popped = self.step, self.link, self.popped
        node = count = 0
        for byte in b" " + word:
            while (following := step.get(node * 256 + byte)) is None:
                count += popped[node]
                node = link[node]
            node = following
        while node:
            count += popped[node]
            node = link[node]
        self[word] = count
        return count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of `docs`, from its whole text.

    Words are runs of characters other than ASCII white space. Null and blank texts have no
    tokens. Rows that repeat or lack a doc_id are counted like any other.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = vocabulary.use(PieceCounter)
        for batch in batches:
            if len(pieces) > _KEPT_WORDS:
                pieces.clear()
            words = [(text or "").encode("utf-8", "replace").split() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": np.array([len(w) for w in words], np.int64),
                                "n_tokens": np.array([sum(map(pieces.__getitem__, w)) for w in words], np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {id_type}, n_words long, n_tokens long")
