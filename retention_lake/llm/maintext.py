"""Main text of web pages as the best-scoring stretch of the page.

A page is a sequence of words and tags.  Words score above zero and tags below,
by weights learned from pages whose own markup names the article.  One linear
scan finds the contiguous stretch with the highest sum, which is extended to the
whole element that encloses it.  Menus, notices, adverts and the like score zero
and never enter the text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_texts

#: Elements that never belong to the main text.
ASIDE = frozenset("nav footer aside form script style noscript template iframe svg button select textarea head menu dialog object canvas".split())
#: Words in class, id or role of blocks that mark such elements; names of several words have only these and ``PLACES``.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related search share sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
PLACES = frozenset("area bar block bottom box col column container content desktop global inner item items left links list main mobile outer page panel right "
                   "row section site top widget wrap wrapper".split())
#: Elements that such names hide.  Headings and paragraphs are often named after their own text, sections by their id.
NAMED = frozenset("div section header table ul ol dl details center figure".split())
#: Elements within a line; all others end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong "
    "sub sup time tt u var wbr".split())
#: Elements that hold whole sections of a page.
CONTAINERS = frozenset("html body article main section div header table td".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "textarea")}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Start and end in the page, whether an end tag, name (empty for comments and what isn't shown) and attributes.
Tag = tuple[int, int, bool, str, str]


def _tags(page: str) -> list[Tag]:
    """All tags, comments and scripts of a page, in time that grows with its length.

    An open quote that nothing closes doesn't swallow what follows its tag.
    That can happen once for each kind of quote, since no further one follows.
    """
    found, at, last = [], page.find("<"), page.rfind(">")
    while at >= 0:
        end = at + 1
        if page.startswith("<!--", at):
            end = (page.find("-->", at + 4) + 3) if page.find("-->", at + 4) >= 0 else len(page)
            found.append((at, end, False, "", ""))
        elif at > last:
            break
        elif page[end] in "!?":
            end = page.find(">", at) + 1
            found.append((at, end, False, "", ""))
        elif tag := _TAG.match(page, at) or _LOOSE_TAG.match(page, at):
            end, name = tag.end(), tag[2].lower()
            if name in _RAW and not tag[1]:
                close = _RAW[name].search(page, end)
                end, name = close.end() if close else len(page), ""
            found.append((at, end, bool(tag[1]), name, tag[3]))
        at = page.find("<", end)
    return found


def _marked(value: str) -> bool:
    """Whether a class, id or role has a name made of ``ASIDE_NAMES``, if need be with ``PLACES``."""
    for name in value.strip("\"'").lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if any(w in ASIDE_NAMES for w in words) and all(w in ASIDE_NAMES or w in PLACES for w in words):
            return True
    return False


def _aside(name: str, attributes: str) -> bool:
    return name in ASIDE or (name in NAMED and "=" in attributes and any(
        _marked(value) for kind, value in _NAMES.findall(attributes) if name != "section" or kind.lower() != "id"))


def _wrappers(page: str, tags: list[Tag]) -> set[int]:
    """Where elements start that are named like asides, or are forms, but wrap the article.

    They hold the longest article (or main element, without articles), or most
    words of the page; the latter doesn't count for elements apart from the
    article, nor for those with a whole name like ``comments``.
    """
    opened: dict[str, list[tuple[int, int, str | None]]] = {}
    wrapping, articles = [], []
    at = words = 0

    def close(name: str, entry: tuple[int, int, str | None], end: int) -> None:
        start, before, attributes = entry
        if name in MAIN:
            articles.append((name == "article", words - before, -start, end))
        elif attributes is not None:
            wrapping.append((start, end, words - before, attributes))

    for start, end, closing, name, attributes in tags:
        words += len(page[at:start].split())
        at = end
        if not name or name in EMPTY:
            continue
        if not closing:
            named = name in ("form", "header") or (name not in ASIDE and _aside(name, attributes))
            opened.setdefault(name, []).append((start, words, attributes if named else None))
        elif opened.get(name):
            close(name, opened[name].pop(), start)
    words += len(page[at:].split())
    for name, entries in opened.items():
        for entry in entries:
            close(name, entry, len(page))
    _, _, first, last = max(articles, default=(False, 0, 0, len(page)))
    first = -first
    found = set()
    for start, end, held, attributes in wrapping:
        around = bool(articles) and start < first and last <= end
        whole = any(n in ASIDE_NAMES for _, value in _NAMES.findall(attributes) for n in value.strip("\"'").lower().split())
        if around or (2 * held > words and not whole and first <= start and end <= last):
            found.add(start)
    return found


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Kind (``text`` or the tag, ends with a slash in front), text, whether it lies in the article, and whether in an aside."""
    at, article, sections, hidden, depth = 0, 0, 0, "", 0
    tags = _tags(page)
    wrappers = _wrappers(page, tags)
    for start, stop, end, name, attributes in tags:
        if start > at:
            yield "text", page[at:start], article > 0, bool(hidden)
        at = stop
        if not name:
            continue
        if name == "section":
            sections = max(0, sections + (-1 if end else 1))
        site_header = name == "header" and not article and not sections
        if hidden:
            if name == hidden:
                depth += -1 if end else 1
            if not depth or (hidden == "head" and name == "body") or (end and name in ("body", *MAIN)):
                hidden, depth = "", 0
                if end and name not in MAIN:
                    yield f"/{name}", "", False, True
                    continue
            elif name not in MAIN:
                continue
        elif not end and name not in EMPTY and start not in wrappers and (site_header or _aside(name, attributes)):
            hidden, depth = name, 1
            yield name, "", False, True
            continue
        if name in MAIN:
            article = max(0, article + (-1 if end else 1))
            yield ("/" if end else "") + name, "", False, bool(hidden)
        else:
            yield ("/" if end else "") + name, "", article > 0, bool(hidden)
    if at < len(page):
        yield "text", page[at:], article > 0, bool(hidden)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each kind of token lies within and without the articles that pages name."""
    total: Counter = Counter()
    for batch in batches:
        for page in batch.column("html").to_pylist():
            for kind, text, inside, aside in tokens(page):
                total[kind if kind.lstrip("/") in _KNOWN else "other", inside and not aside] += len(text.split()) if kind == "text" else 1
    yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "n": n} for (k, i), n in total.items()],
                                     pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))


_KNOWN = INLINE | EMPTY | ASIDE | MAIN | frozenset(
    "text html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th section header figure figcaption blockquote pre".split())


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of words and tags from the pages that mark their article, compared with the rest of those pages.

    The weight is the log of how much likelier a token is inside than outside,
    held above zero for words and below zero for tags.  Without such pages, words get 1 and tags -1.
    """
    marked = pages.select(F.col("html").cast("string").alias("html")).where(F.lower("html").rlike("<(article|main)[\\s>]"))
    counts = map_texts(marked, _count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()
    n = Counter({(r["kind"], r["inside"]): r["n"] for r in counts})
    total = {i: sum(v for (_, inside), v in n.items() if inside == i) for i in (True, False)}
    weights = {}
    for kind in {k for k, _ in n}:
        odds = math.log((n[kind, True] + 0.5) / (total[True] + 1)) - math.log((n[kind, False] + 0.5) / (total[False] + 1))
        weights[kind] = max(odds, 0.2) if kind == "text" else min(odds, -0.2)
    return weights


def _enclosing(parts: list[tuple[str, str, bool, bool]], first: int, end: int) -> tuple[int, int]:
    """The stretch from ``first`` to ``end``, extended to the article or main element around it, else to the nearest container.

    A stretch that reaches beyond articles is extended to the whole of those it touches.
    """
    opened, elements, depth = [], [], Counter()
    for i, (kind, _, _, aside) in enumerate(parts):
        name = kind.lstrip("/")
        if aside or name not in CONTAINERS:
            continue
        if kind == name:
            opened.append((name, i))
            depth[name] += 1
        elif depth[name]:
            while True:
                last, start = opened.pop()
                depth[last] -= 1
                elements.append((start, i, last in MAIN))
                if last == name:
                    break
    elements += [(start, len(parts), name in MAIN) for name, start in opened]
    around = [e for e in elements if e[0] < first and end <= e[1]]
    touched = [e for e in elements if e[2] and e[0] < end and first < e[1]]
    if articles := [e for e in around if e[2]]:
        return max(articles)[:2]
    if touched:
        return min(first, *(e[0] for e in touched)), max(end, *(e[1] for e in touched))
    return max(around)[:2] if around else (0, len(parts))


def main_text(page: str, weights: dict[str, float]) -> str:
    """Blocks of the best-scoring stretch, one per line, character references decoded and white space reduced."""
    word, best, total, start, span = weights.get("text", 1.0), 0.0, 0.0, 0, (0, 0)
    parts = list(tokens(page))
    for i, (kind, text, _, aside) in enumerate(parts):
        value = 0.0 if aside else weights.get(kind, -1.0) if kind != "text" else word * len(text.split())
        if total <= 0:
            total, start = 0.0, i
        total += value
        if total > best:
            best, span = total, (start, i + 1)
    first, end = span
    if best > 0:  # a short section, heading or last line weighs less than its tags
        first, end = _enclosing(parts, first, end)
    blocks = [[]]
    for kind, text, _, aside in parts[first:end]:
        if kind == "text":
            if not aside:
                blocks[-1].append(text)
        elif kind.lstrip("/") == "br":
            blocks[-1].append(" ")
        elif kind.lstrip("/") not in INLINE:
            blocks.append([])
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extracted(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` for every page; null, empty and wordless pages give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return map_texts(pages, run, "page_id long, url string, text string")
