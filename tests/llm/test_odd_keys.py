"""Rows whose id is null or repeated: each counts as a row of its own.  All texts and vectors are made up."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from retention_lake.llm import bottomk, caps, grading, hashtree, maintext, packing, recompression, toxicity, warc, winnowing
from retention_lake.session import new_work_dir

LONG = " ".join(f"w{i}" for i in range(60))
OTHER = " ".join(f"v{i}" for i in range(50))
ROWS = [(1, LONG), (1, LONG), (2, OTHER), (2, "few words"), (2, f"{LONG} more"), (None, OTHER), (None, None), (None, "alone"), (3, "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)


def test_repeats(docs):
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in recompression.without_repeats(docs).collect())
    assert got == Counter([(1, 60, 60), (1, 60, 60), (2, 50, 50), (2, 2, 0), (2, 61, 60), (None, 50, 50), (None, 0, 0), (None, 1, 0), (3, 0, 0)])


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, "v1 v2 v3 v4 v5 v6 v7 v8 v9 v10"), (None, "few words"), (None, None)], "item_id long, text string")
    got = Counter((r.doc_id, r.n_hit, tuple(r["items"])) for r in winnowing.contaminated(docs, items).collect())
    assert got == Counter([(1, 0, ()), (1, 0, ()), (2, 10, ("1",)), (2, 2, ("",)), (2, 0, ()), (None, 10, ("1",)), (None, 0, ()), (None, 0, ()), (3, 0, ())])


def test_packing(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = packing.pieces(docs, ranks, 64)
    got = packing.packed(whole, 64)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert Counter(got.select(columns).collect()) == Counter(whole.select(columns).collect())
    ends = Counter()
    for r in sorted(got.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


def test_near_duplicates(docs):
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in bottomk.near_duplicates(docs).collect())
    assert sum(got.values()) == len(ROWS)
    assert got[1, 56, 1, True] == 2 and got[2, 57, 1, False] == 1 and got[3, 0, 3, True] == 1
    assert got[None, 46, None, True] == got[None, 0, None, True] == got[None, 1, None, True] == 1


def test_vectors(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 1.0]), (4, [1.0, 0.01]), (None, [0.0, 2.0]), (None, [-1.0, 0.0]), (None, None), (6, None)]
    got = Counter(tuple(r) for r in caps.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    assert got == Counter([(5, 2, 4, False), (5, 2, 4, False), (4, 2, 4, True), (5, 1, 5, True), (None, 1, 5, False),
                           (None, 0, None, True), (None, 0, None, True), (6, 0, 6, True)])


def test_archives(spark, docs):
    folder = new_work_dir(spark, "archives")
    pages = docs.selectExpr("doc_id as page_id", "cast(null as string) as url", "text as html")
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(pages, folder, least_shards=2), folder).collect())
    assert got == Counter([(1, len(LONG), "response", None), (1, len(LONG), "response", None), (2, len(OTHER), "response", None),
                           (2, 9, "response", None), (2, len(LONG) + 5, "response", None), (None, len(OTHER), "revisit", 2),
                           (None, 0, "revisit", 3), (None, 5, "response", None), (3, 0, "response", None)])


def test_rows_handled_one_by_one(spark, docs):
    pages = docs.selectExpr("doc_id as page_id", "'u' as url", "text as html")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, 1, 1), (3, None, None)], "doc_id long, toxic int, grade int")
    ids = Counter(i for i, _ in ROWS)
    placed = hashtree.sharded(docs, shards=3).collect()
    assert Counter(r.doc_id for r in placed) == ids
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert Counter(r.page_id for r in maintext.extracted(pages, maintext.learn_weights(pages)).collect()) == ids
    assert Counter(r.doc_id for r in toxicity.toxicity(docs, toxicity.fit(docs, labels)).collect()) == ids
    assert Counter(r.doc_id for r in grading.graded(docs, grading.fit(docs, labels, levels=2)).collect()) == ids
