"""Vectors, models and pages, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import time

import numpy as np
import pytest

from retention_lake.llm import caps, grading, maintext, toxicity, warc
from retention_lake.session import new_work_dir


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((300, 16))
    near = base[:40].repeat(5, axis=0) + 0.07 * draw.standard_normal((200, 16))
    vectors = [*np.vstack([base, near, base[:3]]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0] * 15]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, *odd])]
    got = {r.vec_id: r for r in caps.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() > 100
    for i in range(len(vectors), len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


@pytest.mark.parametrize("size, n", [(2, 10**5), (16, 10**6), (16, 10**7), (64, 10**7)])
def test_large_tables_find_as_many_links(size, n):
    """Random pairs at a cosine of 0.95 to 0.96 share a filter, however many vectors the books are made for."""
    count, passed = caps.filter_plan(size, n, 0.95)
    rotation, books = caps._books(size, count)
    shared = []
    for seed, cosine in enumerate(np.linspace(0.95, 0.96, 8)):
        x, y = (caps._decode(v @ rotation, books, passed) for v in caps._pairs(size, cosine, 250, seed=10 + seed))
        shared += [len(np.intersect1d(a, b)) > 0 for a, b in zip(x, y, strict=True)]
    assert np.mean(shared) >= 0.997


def test_network_gradients():
    draw = np.random.default_rng(0)
    network = toxicity.Network(np.arange(3, dtype=np.uint64))
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    inputs, mask = draw.standard_normal((5, 4, 16)), (np.arange(5)[:, None] < np.array([5, 3, 1, 4]))[:, :, None]
    run = lambda: network.gradients(inputs, mask, np.array([1, 0, 1, 0]), np.ones(4))
    _, slopes, _ = run()
    for name in ("forth_state", "back_in", "attend", "focus", "out", "bias"):
        at = (0,) * network.weights[name].ndim
        network.weights[name][at] += 1e-3
        up = run()[0]
        network.weights[name][at] -= 2e-3
        assert (up - run()[0]) / 2e-3 == pytest.approx(slopes[name][at], abs=2e-3)
        network.weights[name][at] += 1e-3


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: some hold a marked word far into the text, some are noise between marks."""
    draw = np.random.default_rng(4)
    words = np.array(["".join(draw.choice(list("abcdefg"), 4)) for _ in range(80)])
    rows = []
    for i in range(600):
        text = draw.choice(words, draw.integers(5, 160)).tolist()
        toxic, noise = i % 5 == 0, i % 7 == 0
        if toxic:
            text[draw.integers(len(text))] = "Zzyx!"
        rows.append((i, "% ".join(text) if noise else " ".join(text), int(toxic), 0 if noise else 2 - int(toxic)))
    return spark.createDataFrame([*rows, (600, None, None, None), (601, "", None, None)], "doc_id long, text string, toxic int, grade int")


def _ranked(good, bad) -> float:
    return float(np.mean([(g > np.array(bad)).mean() for g in good]))


def test_toxicity_on_held_out_texts(labelled):
    model = toxicity.fit(labelled, labelled.where("doc_id < 400"))
    score = {r.doc_id: r.score for r in toxicity.toxicity(labelled, model).collect()}
    held = labelled.where("doc_id between 400 and 599").collect()
    assert _ranked([score[r.doc_id] for r in held if r.toxic], [score[r.doc_id] for r in held if not r.toxic]) > 0.95
    assert len(score) == 602 and 0 <= score[600] == score[601] < 0.5


def test_grades_on_held_out_texts(labelled):
    model = grading.fit(labelled, labelled.where("doc_id < 400"), levels=3)
    rows = {r.doc_id: r for r in grading.graded(labelled, model).collect()}
    held = labelled.where("doc_id between 400 and 599").collect()
    assert _ranked([rows[r.doc_id].reaches[0] for r in held if r.grade], [rows[r.doc_id].reaches[0] for r in held if not r.grade]) > 0.95
    assert all(r.reaches[0] >= r.reaches[1] for r in rows.values()) and rows[600].expected_grade == rows[601].expected_grade == 0


def test_archives_round_trip(spark):
    pages = [(i, f"http://example.org/{i}", f"<p>page {i} é</p>" * (i % 40)) for i in range(200)]
    pages += [(500, None, None), (501, "http://example.org/a b\r\nX: y", "<p>page 3 é</p>" * 3), (502, "u", "a\r\n\r\nWARC/1.1\r\n")]
    folder = new_work_dir(spark, "archives")
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, least_shards=4, file_bytes=2000)
    files = manifest.collect()
    assert sum(f.records for f in files) == len(pages) and len(files) > len({f.shard for f in files}) > 1
    first: dict[str, int] = {}
    for page_id, _, html in pages:
        first.setdefault(html or "", page_id)
    got = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        r, data, source = got[page_id], (html or "").encode(), first[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if source == page_id else ("revisit", source))
        assert r.html == (data.decode() if source == page_id else None)


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a = "</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Menu one</a></li><li>Menu two</li></ul></nav><div class="cookie-notice">We use cookies, many of them</div>
<article><h1>A &amp; B</h1><p>First <b>par</b>agraph with
 several words<br>and a break.<p>Second, never closed.<div class="ad">Buy this now</div><!-- no --><p>1 &lt; 2</p>
<form><p>Sign up</form><p>End.</p></article><div id="comments"><p>Nice article, I read it twice and liked it</p></div>
<footer>&copy; example</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>"), (5, "u", "plain words")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in maintext.extracted(pages, maintext.learn_weights(pages)).collect()}
    assert got[1].split("\n") == ["A & B", "First paragraph with several words and a break.", "Second, never closed.", "1 < 2", "End."]
    assert [got[i] for i in (2, 3, 4, 5)] == ["", "", "", "plain words"]


@pytest.mark.parametrize("start, end", [
    ('<div class="layout has-sidebar">', "</div>"), ('<div class="no-comments">', "</div>"), ('<form id="page">', "</form>"),
    ('<main><div class="layout has-sidebar">', "</div></main>"), ('<div class="has-sidebar">', "")])
def test_wrappers_named_like_asides_keep_the_article(start, end):
    """Made-up page whose article lies in an element with a name like those of asides."""
    weights = {"text": 1.0}
    wrapped = PAGE.replace("<article>", f"{start}<article>").replace("</article>", f"</article>{end}")
    assert maintext.main_text(wrapped, weights) == maintext.main_text(PAGE, weights) != ""
    words = " ".join(f"word{i}" for i in range(40))
    assert maintext.main_text(f'<body><div class="has-sidebar"><p>{words}</p><div class="sidebar">Links</div></div></body>', weights) == words


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ('<div id="content">', "</div>")])
def test_short_sections_and_those_beyond_adverts_stay(start, end):
    """Made-up article of sections, with a long advert between them."""
    weights = {"text": 1.0, "section": -5.0, "/section": -5.0}
    long, other, advert = (" ".join(f"{w}{i}" for i in range(n)) for w, n in (("a", 60), ("b", 40), ("buy", 200)))
    sections = ["Short start", long, other, "Short end"]
    inner = "".join(f"<section><p>{s}</p></section>" + f'<div class="ad">{advert}</div>' * (s == long) for s in sections)
    page = f"<body><header><p>Site name</p></header>{start}{inner}{end}<footer>Imprint</footer></body>"
    assert maintext.main_text(page, weights).split("\n") == sections


@pytest.mark.parametrize("block", ['<h1 id="social-media">', '<h2 id="related-work">', '<section id="search-trees">', '<p class="ad-hoc">', '<section id="comments">'])
def test_names_taken_from_headings_hide_nothing(block):
    """Made-up article with a block that is named after its own text."""
    words, tag = " ".join(f"word{i}" for i in range(40)), block[1:block.index(" ")]
    page = f"<body><article><p>{words}</p>{block}Named text</{tag}><div class='share-links'>Share</div></article></body>"
    assert maintext.main_text(page, {"text": 1.0}) == f"{words}\nNamed text"


def test_site_headers_stay_out_without_an_article():
    words = " ".join(f"word{i}" for i in range(40))
    page = f"<body><header><h1>Site name</h1></header><div><section><header><h2>Title</h2></header><p>{words}</p></section></div></body>"
    assert maintext.main_text(page, {"text": 1.0}) == f"Title\n{words}"


@pytest.mark.parametrize("part, n", [("<div <a ", 125_000), ('<a href="x> word ', 60_000), ("<div></section>word", 50_000), ("<a b='x y \" ", 80_000)])
def test_broken_pages_take_seconds(part, n):
    started = time.monotonic()
    maintext.main_text(part * n, {"text": 1.0})
    assert time.monotonic() - started < 20
