"""Splitting, merging and decoding against the library whose vocabulary is used."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from retention_lake.llm import bytepairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
VOCABULARY = bytepairs.vocabulary(RANKS)
#: Letters of English endings, white space of several kinds, symbols, accents and other scripts.
LETTERS = "strevmldlxX'' \n\t\u00a0\u3000.,!17½éß漢😀\x00\u0301"
LIBRARY = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={})


def encode(*texts):
    """The tokens of each of several texts that lie next to each other."""
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    ids, first = VOCABULARY.encode(np.frombuffer(b"".join(data), np.uint8), offsets)
    return [ids[a:b] for a, b in zip(first, first[1:])]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text(st.sampled_from(LETTERS), max_size=24) | st.text(max_size=12), min_size=1, max_size=3))
def test_equals_the_library(texts):
    for text, ids in zip(texts, encode(*texts), strict=True):
        assert ids.tolist() == LIBRARY.encode_ordinary(text)
        assert VOCABULARY.decode(ids) == text.encode()


def test_every_code_point_has_the_librarys_class():
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(f"{chr(p)}a1" for p in points[::7])
    assert encode(text)[0].tolist() == LIBRARY.encode_ordinary(text)


def test_long_slices_and_texts_over_several_chunks(monkeypatch):
    monkeypatch.setattr(bytepairs, "CHUNK", 7)
    text = "they'll've  said 'really'\n\n 'twas 12½   we're'" * 9
    assert encode(text)[0].tolist() == LIBRARY.encode_ordinary(text)
    assert VOCABULARY.decode(encode(" " * 300_000 + "ab" * 100_000)[0]) == b" " * 300_000 + b"ab" * 100_000


def test_rows_keep_their_ids_and_offsets(spark):
    rows = [(1, "naïve 'll don't", "x"), (1, "naïve 'll don't", "y"), (2, None, "z"), (3, "", "z"), (None, "a b", "z"), (4, "<|endoftext|>", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    tokens = bytepairs.encoded(docs, RANKS)
    got = sorted(map(tuple, tokens.select("doc_id", "ids").collect()), key=str)
    assert got == sorted(((i, LIBRARY.encode_ordinary(t or "")) for i, t, _ in rows), key=str)
    for row in tokens.where("doc_id = 1").collect():
        assert [VOCABULARY.tokens[i] for i in row["ids"]] == ["naïve 'll don't".encode()[a:b] for a, b in zip([0, *row["ends"]], row["ends"])]
    back = bytepairs.decoded(tokens, RANKS).collect()
    assert sorted(bytes(r["data"]) for r in back) == sorted((t or "").encode() for _, t, _ in rows)
    assert bytepairs.decoded(bytepairs.encoded(docs.limit(0), RANKS), RANKS).count() == 0
