"""Byte-level BPE vocabularies, and texts cut into words that encode on their own."""

from __future__ import annotations

import base64
import json
import re
from collections import OrderedDict

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

#: Split pattern of the vocabulary: BPE never merges across its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK_BEFORE_SPACE = re.compile(r"\s ")
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
#: Words kept in a worker's memory, and the longest of them in characters.
_KEPT_WORDS, _KEPT_CHARS = 250_000, 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id from a `.tiktoken` rank file or a byte-level tokenizer's `.json`."""
    if not path.endswith(".json"):
        with open(path, "rb") as f:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    # In the file a printable byte stands for itself and the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


def split_words(text: str) -> list[str]:
    """Cut `text` before spaces; the parts' token ids, joined, are those of the whole text."""
    if _BLANK_BEFORE_SPACE.search(text):
        return _LONE_SPACE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class WordIds(dict):
    """Word -> its token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        if len(word) <= _KEPT_CHARS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > _KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, split_words(text)))


class Vocabulary:
    """A vocabulary that tasks share: read once by the driver and broadcast (50,000 short entries)."""

    _made: OrderedDict = OrderedDict()

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.shared = spark.sparkContext.broadcast(read_ranks(path))

    def use(self, make):
        """`make(ranks)`, built once in each Python worker."""
        key = (self.path, make)
        if key not in self._made:
            self._made[key] = make(self.shared.value)
        return self._made[key]
