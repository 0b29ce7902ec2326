"""Near words and their forms against comparing every two words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from retention_lake.llm import variants as v


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _by_pairs(words):
    out = set()
    for w, n in words.items():
        near = sorted((-words[x], x) for x in words if _near(w, x))
        form = near[0] if near and -near[0][0] >= 2 * n else None
        out.add((w, form and form[1], n, len(near), form and -form[0]))
    return out


def _words(rng, n):
    """Made-up words: strings of few letters, and slips of them."""
    words = {"".join(rng.choice("abmné") for _ in range(rng.randint(5, 9))) for _ in range(n)}
    for w in sorted(words)[:n // 2]:
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1:], w[:i] + rng.choice("axzÿ") + w[i:], w[:i] + "ö" + w[i + 1:]}
    return {w: rng.choice((3, 4, 6, 12, 24, 50)) for w in sorted(words)}


def test_equals_comparing_every_two_words(spark, monkeypatch):
    for below in (1000, 5):
        monkeypatch.setattr(v, "BELOW", below)
        words = _words(random.Random(below), 250) | {"x" * 400: 9, "x" * 401: 3, "x" * 399 + "y": 3}
        got = v.variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
        assert {(r["word"], r["form"], r["n"], r["n_near"], r["form_n"]) for r in got} == _by_pairs(words)
        form = {r["word"]: r["form"] for r in got}
        for r in got:
            last = r["word"]
            while form[last]:
                last = form[last]
            assert r["root"] == last


def test_long_chains_and_empty_tables(spark):
    words = {"a" * (5 + i): 3 * 2 ** i for i in range(9)}
    got = v.variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {r["root"] for r in got.collect()} == {"a" * 13}
    assert v.variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_runs_and_slips(spark, monkeypatch):
    rows = [(i, t, 1) for i, t in enumerate(["Ärger DON'T naïve×x ÀÉ÷ĀB", None, "", "one two three " * 60, "l'été 3D\tÿ"])] + [(None, "odd", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run int")
    want = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            want[run if h % 3 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    for size in (v.SLICE, 7):  # long texts are read in slices
        monkeypatch.setattr(v, "SLICE", size)
        got = v.word_counts(docs, slip_every=3).collect()
        assert {r["word"]: r["n"] for r in got} == want
    assert {r["word"] for r in v.word_counts(docs, shortest=5, slip_every=3).collect()} == {w for w in want if len(w) >= 5}
