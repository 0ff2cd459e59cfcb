"""Packing, sharding and token counts against plain Python."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm.byte_bpe import Vocabulary, WordIds, read_ranks
from reelrank.llm.packing import pack_documents
from reelrank.llm.sharding import _cells, hilbert_index, shard_documents, write_shards
from reelrank.llm.token_counts import PieceCounter, count_tokens

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "  a  b ", "it's we'll  <|endoftext|>\n\n x", "tab\t end \n", "  x　 y \x1c z!\x1c",
         "漢字 ñandú 🙂🙂 " * 30, "one two three four " * 2000, "!" * 3000, "word\n\nword \n word", "short"]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def test_both_vocabulary_files_encode_like_the_tokenizer(tokenizer):
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"):
        words = WordIds(read_ranks(os.path.join(TOKENIZERS, name)))
        for text in TEXTS[1:]:
            assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("keep_ids", [True, False])
def test_packing_places_every_token_once(spark, tokenizer, keep_ids):
    rows = [(i, t) for i, t in enumerate(TEXTS * 6)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    pieces = pack_documents(docs, Vocabulary(spark, os.path.join(TOKENIZERS, "byte_bpe_50k.json")), keep_ids=keep_ids).collect()
    by_doc = {k: sorted(g, key=lambda p: p.start) for k, g in itertools.groupby(
        sorted(pieces, key=lambda p: -1 if p.doc_id is None else p.doc_id), key=lambda p: p.doc_id)}
    assert len(by_doc) == len(rows)
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for p in by_doc[doc_id]:
            part = ids[at:at + p.length].tobytes()
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(part))
            assert p.ids == (part if keep_ids else None)
            at += p.length
        assert at == len(ids)
    sizes = []
    for _, window in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        at = 0
        for p in window:
            assert p.offset == at
            at += p.length
        sizes.append(at)
    assert all(s <= 1024 and s & (s - 1) == 0 for s in sizes)
    assert sum(s < 1024 for s in sizes) <= 10


def test_packing_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, Vocabulary(spark, os.path.join(TOKENIZERS, "byte_bpe_50k.json"))).count() == 0


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 2), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        path = cells[np.argsort(index)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("n", [0, 5, 16, 1003])
def test_shards_are_even_and_gapless(spark, n):
    rows = [(None if i == 3 else i % 700, None if i % 50 == 0 else "same" if i % 3 == 0 else "é" * i, "en", None, 7) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    got = shard_documents(docs).collect()
    assert len(got) == n
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(k, [])) for k in range(16)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    want = sorted((-1 if r[0] is None else r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.size, r.text_crc32) for r in got) == want


def greedy(word, pieces):
    left, n = b" " + word, 0
    while left:
        left = left[next(k for k in range(len(left), 0, -1) if left[:k] in pieces):]
        n += 1
    return n


def test_counts_take_the_longest_piece_first(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    ranks = read_ranks(path)
    rows = [(i, t) for i, t in enumerate(TEXTS + ["internationalisation unbelievableness xyzzyplugh abcabcabcabd"])]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), Vocabulary(spark, path)).collect()
    for (_, text), r in zip(rows, got):
        words = (text or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(w, ranks) for w in words))
    tiny = {bytes([b]): b for b in range(256)} | {x: 0 for x in (b" a", b" abcd", b"bc", b"cde", b"bcdx", b"dd")}
    counter = PieceCounter(tiny)
    for n in range(1, 7):
        for word in itertools.product(b"abcdx", repeat=n):
            assert counter[bytes(word)] == greedy(bytes(word), tiny)


def test_written_shards_follow_the_curve_and_keep_own_columns(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice(["en", "de", None]), f"s{i % 4}", "own", 99) for i in range(90)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string, shard int")
    write_shards(docs, str(tmp_path / "shards"), 7)
    got = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(got.columns) == sorted(docs.columns) and {r.size for r in got.collect()} == {"own"}
    cells = docs.select("doc_id", *[c.alias(f"c{i}") for i, c in enumerate(_cells(docs))]).distinct().collect()
    curve = dict(zip([r.doc_id for r in cells], hilbert_index(np.array([[r.c0, r.c1, r.c2] for r in cells])).tolist()))
    shards = [[curve[r.doc_id] for r in got.where(f"shard = {n}").collect()] for n in range(7)]
    assert sum(shards, []) == sorted(curve[r[0]] for r in rows)
    assert {len(s) for s in shards} == {25, 26}
