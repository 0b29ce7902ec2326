"""The stages of the corpus pipeline, on small made-up documents."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from retention_lake.llm import bottomk
from retention_lake.session import new_work_dir


def test_copies_from_80_percent_are_dropped(spark):
    """Texts of 8 and 9 words share 4 of 5 shingles, wherever the fifth falls among their hashes."""
    rows = []
    for i in range(40):
        words = [f"t{i}w{j}" for j in range(9)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:8]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in left) == list(range(0, 80, 2))
    assert all(r.kept for r in bottomk.near_duplicates(docs, percent=85).collect())


def _text(name: str, count: int = 60) -> str:
    return " ".join(f"{name}{i}" for i in range(count))


def _left(stage, spark, rows, folder="") -> Counter:
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return Counter(tuple(r) for r in stage(spark, docs, folder).collect())


def test_repeated_rows_leave_one(spark):
    rows = [(1, _text("a")), (1, _text("a")), (None, _text("b")), (None, _text("b")), (None, _text("c")), (7, _text("c")), (5, _text("c")),
            (5, _text("d")), (None, None), (None, None)]
    left = _left(corpus_pipeline.drop_near_duplicates, spark, rows)
    assert left == Counter([(1, _text("a")), (None, _text("b")), (5, _text("c")), (5, _text("d")), (None, None), (None, None)])
    assert _left(corpus_pipeline.cut_repeats, spark, list(left.elements())) == left


def test_repeats_are_cut_from_their_own_row(spark):
    rows = [(1, _text("a") + " one"), (1, "other text"), (None, _text("a") + " two"), (None, "more text"),
            (None, _text("d")), (None, _text("d"))]
    left = [(1, "one"), (1, "other text"), (None, "two"), (None, "more text"), (None, ""), (None, "")]
    assert _left(corpus_pipeline.cut_repeats, spark, rows) == Counter(left)


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up labels and a made-up benchmark item."""
    path = new_work_dir(spark, "corpus")
    spark.createDataFrame([(i, i % 2) for i in range(100, 500)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, _text("q", 12))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_leaks_are_dropped_by_row(spark, folder):
    rows = [(1, _text("q")), (1, _text("a")), (None, _text("q", 20)), (None, _text("b"))]
    assert _left(corpus_pipeline.drop_benchmark_leaks, spark, rows, folder) == Counter([(1, _text("a")), (None, _text("b"))])


def test_toxic_texts_are_dropped_by_row(spark, folder):
    """The word Zzyx! stands for toxic speech."""
    clean = "some plain words about the weather of today"
    learnt = [(i, f"{clean} {i}" + " Zzyx! Zzyx!" * (i % 2)) for i in range(100, 500)]
    rows = [(1, f"{clean} Zzyx! Zzyx!"), (1, clean), (None, f"{clean} Zzyx! Zzyx!"), (None, clean)]
    left = _left(corpus_pipeline.drop_toxic, spark, [*learnt, *rows], folder)
    assert left == Counter([(1, clean), (None, clean), *[r for r in learnt if r[0] % 2 == 0]])
