"""BPE over a table: the same ids as the tokenizer library, and an exact round trip."""

import os

import tiktoken

from reelrank.llm import bpe
from reelrank.llm.byte_bpe import PATTERN, Vocabulary, read_ranks

TEXTS = [None, "", " ", "  a  b ", "it's we'll  <|endoftext|>\n\n x", "tab\t end \n", "  x　 y \x1c z!\x1c", "x",
         "漢字 ñandú 🙂🙂 " * 30, "one two three four " * 2000, "!" * 3000, "unusualword7 " * 3, "x"]


def test_ids_and_round_trip(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, "again", 1)] + [(11, TEXTS[11], 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    vocabulary = Vocabulary(spark, path)
    for common in (3, 100_000):  # most words by the shuffle, then most from the table
        monkeypatch.setattr(bpe, "COMMON_WORDS", common)
        got = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect()
        key = lambda r: (-1 if r[0] is None else r[0], r[1])
        want = sorted(((r[0], encoding.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows), key=key)
        assert sorted(((r.doc_id, r.ids, bytes(r.data)) for r in got), key=key) == want
    assert bpe.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_common_words_come_from_all_documents(spark, monkeypatch):
    vocabulary = Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["early"] * 1500 + [f"late-{i} late-{i}" for i in range(1500)]  # one partition, sorted by source
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    monkeypatch.setattr(bpe, "COMMON_WORDS", 5)
    for counted in (bpe._COUNTED_WORDS, 100):  # counts passed on once, then many times
        monkeypatch.setattr(bpe, "_COUNTED_WORDS", counted)
        assert set(bpe._common_words(docs, vocabulary)) >= {"early", "late", " late", "-"}
