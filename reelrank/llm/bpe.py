"""Byte-level BPE over a corpus: every distinct word is encoded once, wherever it occurs.

Texts are exploded into words with their positions. A bounded table holds the most common
words, so no word that many rows share is ever shuffled; all others meet by word, are encoded
once and travel back to their texts, which are put together again by position. On their way out
words travel in packed lists, one for each slice of documents and partition of words.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.byte_bpe import PATTERN, Vocabulary, WordIds, split_words

#: Bounds of the broadcast table: words, and characters in each.
COMMON_WORDS, COMMON_CHARS = 250_000, 24
#: Documents whose words are in memory at a time.
_SLICE = 500
#: Different words, and characters of text, that a task counts before it passes its counts on.
_COUNTED_WORDS, _COUNTED_CHARS = 250_000, 32_000_000
#: Words seen this often in one such count are also counted whole, not only by their parts.
_WHOLE = 5
#: Packed lists of words that are in memory at a time.
_LISTS = 50
_matches = regex.compile(PATTERN).findall


def _parts(word: str) -> list[str]:
    """Matches of the split pattern; letters after a letter or blank are one, which needs no search."""
    return [word] if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()) else _matches(word)


def _slices(batches: Iterator[pd.DataFrame], size: int = _SLICE) -> Iterator[pd.DataFrame]:
    return (batch.iloc[i:i + size].copy() for batch in batches for i in range(0, len(batch), size))


def _record_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, _SLICE) for batch in batches for i in range(0, len(batch), _SLICE))


def _cut(text: str, known: dict) -> Iterator[str]:
    """The words of `text`; one that isn't `known` is cut at every match of the split pattern."""
    for word in split_words(text):
        if word in known:
            yield word
        else:
            yield from _parts(word)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, byte by byte: first the lowest byte of each, then the next."""
    return zstandard.compress(numbers.reshape(-1, 1).view(np.uint8).T.tobytes(), 3)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _common_words(docs: DataFrame, vocabulary: Vocabulary) -> dict[str, bytes]:
    """The most frequent words of all documents with their ids; the choice affects speed alone.

    A task counts every word and passes on those it met more than once.
    """
    def totals(whole: Counter) -> pd.DataFrame:
        words = Counter()
        for word, n in whole.items():
            parts = _parts(word)
            if n >= _WHOLE and len(parts) > 1:
                parts.append(word)
            for part in parts:
                if len(part) <= COMMON_CHARS:
                    words[part] += n
        words = {word: n for word, n in words.items() if n > 1}
        return pd.DataFrame({"word": list(words), "n": list(words.values())}).astype({"word": object, "n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole, size = Counter(), 0
        for batch in batches:
            for text in batch["text"].dropna():
                whole.update(split_words(text))
                size += len(text)
                if len(whole) > _COUNTED_WORDS or size > _COUNTED_CHARS:
                    yield totals(whole)
                    whole, size = Counter(), 0
        yield totals(whole)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = vocabulary.use(WordIds)
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "ids": [ids[w] for w in batch["word"]]})

    top = (docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(COMMON_WORDS))
    found = top.select("word").mapInPandas(encode, "word string, ids binary").toPandas()
    return dict(zip(found["word"], map(bytes, found["ids"])))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids) for every row of `docs`: the token ids of the whole text, an array of int.

    Null and empty texts have no ids. Rows that repeat or lack a doc_id are encoded like any
    other.
    """
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = _common_words(docs, vocabulary)
    numbers = spark.sparkContext.broadcast({word: i for i, word in enumerate(common, 1)})
    table = spark.sparkContext.broadcast([b"", *common.values()])
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("a"),
                        F.crc32(text).alias("b"))  # a, b: which text a word came from

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rare words and their places, sorted, in one row for each partition that encodes them."""
        known = numbers.value
        for batch in _slices(batches):
            rare = sorted((crc32(w.encode()) % n_parts, w, a, b, i)
                          for text, a, b in zip(batch["text"], batch["a"], batch["b"])
                          for i, w in enumerate(_cut(text, known)) if w not in known)
            rows = []
            for part, group in groupby(rare, itemgetter(0)):
                _, words, *places = zip(*group)
                rows.append((part, zstandard.compress(json.dumps(words).encode(), 3), _pack(np.array(places, "<i8"))))
            yield pd.DataFrame(rows, columns=["part", "words", "places"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_ids = vocabulary.use(WordIds)
        for batch in _slices(batches, _LISTS):
            places = [_unpack(p, "<i8").reshape(3, -1) for p in batch["places"]]
            words = (w for packed in batch["words"] for w in json.loads(zstandard.decompress(packed)))
            a, b, positions = np.concatenate(places, axis=1)
            ids = [i.tobytes() + word_ids.encode(w) for i, w in zip(positions.astype("<u4"), words)]
            yield pd.DataFrame({"a": a, "b": b, "ids": ids})

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Texts as the numbers of their common words, 0 for a rare one."""
        known = numbers.value
        for batch in _slices(batches):
            yield batch.assign(words=[_pack(np.array([known.get(w, 0) for w in _cut(t, known)], "<u4"))
                                      for t in batch.pop("text")])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _record_slices(batches):
            out = []
            for words, rare in zip(batch.column("words"), batch.column("rare")):
                parts = list(map(table.value.__getitem__, _unpack(words.as_py(), "<u4").tolist()))
                for piece in rare.as_py() or ():
                    parts[int.from_bytes(piece[:4], "little")] = piece[4:]
                out.append(b"".join(parts))
            ends = np.cumsum([0, *map(len, out)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rare = (keyed.select("text", "a", "b").mapInPandas(explode, "part int, words binary, places binary")
            .repartitionById(n_parts, F.col("part")).mapInPandas(encode, "a long, b long, ids binary")
            .groupBy("a", "b").agg(F.collect_set("ids").alias("rare")))  # repeated rows bring the same words
    texts = keyed.mapInPandas(number, f"doc_id {id_type}, a long, b long, words binary")
    return texts.join(rare, ["a", "b"], "left").select("doc_id", "words", "rare").mapInArrow(
        assemble, f"doc_id {id_type}, ids array<int>")


class TokenBytes(list):
    """Token id -> its bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__([b""] * (max(ranks.values()) + 1))
        for token, i in ranks.items():
            self[i] = token


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`encoded` (doc_id, ids) with the decoded bytes as `data`; null ids give no bytes."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary.use(TokenBytes)
        for batch in _record_slices(batches):
            data = [b"".join(map(table.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                    for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(data, pa.binary())],
                                             names=["doc_id", "ids", "data"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, data binary")
