"""The corpus jobs' result columns, recomputed in plain Python over small made-up tables, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from retention_lake.llm import jobs
from retention_lake.session import new_work_dir

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(2, "two short"), (10, "The cat sat on the mat and looked at ten green birds."), (9, None), (3, "!?"), (11, "never to be found in any text")]


def _texts() -> dict[int, str | None]:
    """Made-up texts: shared passages, odd white space, letters of many scripts, none at all."""
    draw = random.Random(5)
    words = lambda n: " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))
    shared = words(40)
    item = ITEMS[1][1]
    return {1: f"{words(20)}\t{shared}\n\n{words(5)}", 2: f"{shared}  {words(9)} ", 3: None, 4: "", 5: " \r\n\x0b ", 6: f"x {item.upper()} TWO, short!",
            7: "two-short", 8: "Żółw naïve 漢字 🙂 two", 9: f"{shared} {shared}", 10: " ".join(item.split()[:9]), 11: words(34), 12: words(3000)}


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "corpus_jobs")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    write(list(_texts().items()), "doc_id long, text string", "documents")
    write(ITEMS, "item_id long, text string", "benchmark")
    write([(3, "u3", "<p>Ä b</p>"), (1, "u1", None), (2, "u2", "<p>Ä b</p>"), (4, "u4", "")], "page_id long, url string, html string", "pages")
    return path


def _rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _fold(text: str | None) -> list[str]:
    return FOLDED.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_leaks_name_their_items(spark, folder):
    expected = {}
    for doc, text in _texts().items():
        words, hit, items = _fold(text), set(), set()
        for item, question in ITEMS:
            asked = _fold(question)
            width = min(10, len(asked))
            for i in range(len(asked) - width + 1 if asked else 0):
                for at in range(len(words) - width + 1):
                    if words[at:at + width] == asked[i:i + width]:
                        hit |= set(range(at, at + width))
                        items.add(str(item))
        expected[doc] = (len(words), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit))
    assert expected[6][2] == 2
    assert _rows(jobs.benchmark_leaks(spark, folder)) == expected


def test_what_repeats_leave(spark, folder):
    words = {doc: SPACED.findall(text or "") for doc, text in _texts().items()}
    starts = {}
    for doc, w in words.items():
        for i in range(len(w) - 34):
            starts.setdefault(tuple(w[i:i + 35]), []).append((doc, i))
    gone = {(doc, i + k) for places in starts.values() if len(places) > 1 for doc, i in places for k in range(35)}
    kept = {doc: [x for i, x in enumerate(w) if (doc, i) not in gone] for doc, w in words.items()}
    assert kept[9] == []
    assert _rows(jobs.documents_without_repeats(spark, folder)) == {
        doc: (len(w), len(w) - len(kept[doc]), _sha(" ".join(kept[doc]))) for doc, w in words.items()}


def test_shards_hold_every_document_once(spark, folder):
    rows = _rows(jobs.document_shards(spark, folder))
    data = {doc: (text or "").encode() for doc, text in _texts().items()}
    assert {doc: r[:3] for doc, r in rows.items()} == {doc: (len(d) + 16, zlib.crc32(d), "key") for doc, d in data.items()}
    slots = {}
    for _, _, _, shard, slot, grown in rows.values():
        assert 0 <= shard < 40 and grown in (shard, 40)
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_tokens_decode_to_the_text(spark, folder):
    assert {doc: r[2] for doc, r in _rows(jobs.document_tokens(spark, folder)).items()} == {doc: _sha(text or "") for doc, text in _texts().items()}


def test_archives_store_equal_pages_once(spark, folder):
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    full, none = digest("<p>Ä b</p>"), digest("")
    assert _rows(jobs.archived_pages(spark, folder)) == {1: (0, none, "response", None), 2: (11, full, "response", None), 3: (11, full, "revisit", 2), 4: (0, none, "revisit", 1)}


def test_the_whole_pipeline(spark):
    """The word Zzyx! stands for toxic speech."""
    path = new_work_dir(spark, "corpus_run")
    draw = random.Random(7)
    clean = lambda: " ".join(f"plain{draw.randrange(10 ** 6)}" for _ in range(30))
    texts = {i: clean() + " Zzyx! Zzyx! Zzyx!" * (i % 2) for i in range(400)}
    leak = "one question that only the benchmark asks in these very words today"
    texts |= {1000: texts[0], 1002: f"{clean()} {leak}"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, path).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(0, 400, 2))
    ends = {}
    for r in packed:
        ends.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
