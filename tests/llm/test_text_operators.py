"""Text operators against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from retention_lake.llm import bottomk, hashtree, packing, recompression, winnowing
from retention_lake.llm.words import FOLDED, split_words

SPACED = r"[^\x20\x09-\x0D]+"


def _low(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts() -> list[str | None]:
    """Random prose with copies, edited copies, a shared passage, runs and odd texts, all made up for the test."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 4)))
    passage = " ".join(word() for _ in range(45))
    texts: list[str | None] = [" ".join(word() for _ in range(draw.randint(1, 150))) for _ in range(60)]
    for t in texts[:12]:
        texts.append(t)
        words = t.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words).upper() if len(texts) % 3 else " ".join(words))
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(20, 30)]
    return [*texts, None, "", " \n\t ", "one", "One", "a " * 90, "a b " * 60, "x " * 35, "long " * 3000, "it's  <|endoftext|> here\n\n ok "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 - 20, t, "x", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n_words int").repartition(5)


@pytest.fixture(scope="module")
def texts(docs) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in docs.collect()}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for k, t in texts.items():
        w = re.findall(SPACED, _low(t))
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in bottomk.near_duplicates(docs).collect()}
    assert got == {k: (len(s), find(k), find(k) == k) for k, s in sets.items()}
    assert sum(not kept for *_, kept in got.values()) >= 12


def test_repeats_equal_brute_force(docs, texts):
    words = {k: re.findall(SPACED, t or "") for k, t in texts.items()}
    seen = defaultdict(int)
    for w in words.values():
        for i in range(len(w) - 34):
            seen[tuple(w[i:i + 35])] += 1
    got = {r.doc_id: r for r in recompression.without_repeats(docs).collect()}
    assert got.keys() == words.keys()
    for k, w in words.items():
        keep = [True] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        assert re.findall(SPACED, got[k].text or "") == [x for x, y in zip(w, keep, strict=True) if y]
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(w) - sum(keep))
        if all(keep):
            assert got[k].text == texts[k]


def test_contamination_equals_brute_force(spark, docs, texts):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _low(t))
    taken = [t for t in texts.values() if t and len(find(t)) > 30]
    rows = [(i, " ".join(t.split()[5:5 + n])) for i, (t, n) in enumerate(zip(taken, [3, 9, 10, 11, 25, 1, 7] * 3, strict=False))]
    items = spark.createDataFrame([*rows, (100, None), (101, " "), (102, rows[3][1])], "item_id long, text string")
    windows = defaultdict(set)
    for r in items.collect():
        w = find(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(r.item_id))
    got = {r.doc_id: r for r in winnowing.contaminated(docs, items).collect()}
    assert got.keys() == texts.keys()
    for k, t in texts.items():
        w, hit, found = find(t), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i:i + size])):
                    found |= ids
                    hit |= set(range(i, i + size))
        assert (got[k].n_words, got[k].n_hit, got[k].items) == (len(w), len(hit), sorted(found))


def test_packing_holds_every_token(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.packed_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(by_doc[k], key=lambda r: r.piece):
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert r.length == 256 or r.piece == 0
            at += r.length
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    lengths = np.array([r.length for r in rows])
    assert packing.fewest_sequences(lengths, 256) <= len(by_sequence) <= packing.fewest_sequences(lengths, 256) + 2


def test_white_space_without_end_is_tokenized():
    """The library's own pattern fails on the first text."""
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    text = "it's <|endoftext|>" + " " * 1_100_000 + "end<|endoftext|>"
    assert packing.token_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_a_long_text_hash_as_those_of_short_ones(monkeypatch):
    column = pa.array([" ".join(f"wörd{i % 700}" for i in range(5000)) + " " + "x" * 3000 + " end"])
    whole = next(split_words(column, FOLDED))
    monkeypatch.setattr("retention_lake.llm.words.SLICE_BYTES", 1000)
    sliced = next(split_words(column, FOLDED))
    assert (whole.hash == sliced.hash).all() and len(whole.hash) == 5002


def test_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(3)
    for _ in range(50):
        lengths = draw.integers(1, 101, draw.integers(1, 60))
        sequence, offset, gaps = packing.best_fit(lengths, 100)
        assert packing.fewest_sequences(lengths, 100) <= len(gaps)
        assert (np.bincount(sequence, lengths) + gaps == 100).all() and (offset + lengths <= 100).all()


def test_new_shard_takes_documents_only_for_itself(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 9 = 0, null, repeat('é', id % 50)) as text")
    rows = hashtree.sharded(docs, shards=10).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {10}
    for shard in range(10):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 250
    for n in (1, 2, 7, 10, 23):
        grown = {r.doc_id: r.grown_shard for r in hashtree.sharded(docs, shards=n).collect()}
        assert grown == {r.doc_id: r.shard for r in hashtree.sharded(docs, shards=n + 1).collect()}
    row = next(r for r in rows if r.doc_id == 49)
    assert (row.size, row.text_crc32) == (16 + 98, zlib.crc32(("é" * 49).encode()))


@pytest.mark.parametrize("run", [bottomk.near_duplicates, recompression.without_repeats, hashtree.sharded,
                                 lambda d: winnowing.contaminated(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).collect() == []


def test_large_groups_of_near_copies_are_compared_once(spark, monkeypatch):
    """Made-up copies of one text, each with a few words of its own, and texts that share only a passage."""
    monkeypatch.setattr(bottomk, "SKETCH_BLOCK", 30)
    monkeypatch.setattr(bottomk, "SET_BLOCK", 20)
    draw, base = random.Random(7), [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(240):
        words = [*base] if i % 3 else [*base[:40], *(f"x{draw.random()}" for _ in range(60))]
        for _ in range(i % 4):
            words[draw.randrange(len(words))] = f"y{i}"
        texts[i] = " ".join(words)
    shingles = {i: {tuple(t.split()[j:j + 5]) for j in range(len(t.split()) - 4)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if 100 * len(shingles[i] & shingles[j]) >= 85 * len(shingles[i] | shingles[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in bottomk.near_duplicates(docs).collect()} == root
