"""Spelling variants: rare words grouped under the common word they differ from by one letter.

Letters fall into groups, and a word is its count of letters in each.  One
inserted, deleted or replaced letter adds at most one letter to one group and
takes at most one from another.  Words form a trie by these counts, group after
group, and a search goes down it with a budget of one surplus and one deficit.

The upper part of the trie is spread over tasks: a word lies below one node and
looks below every node that its budget reaches.  Of two words one looks for the
other, never both.  Below a node the search is depth first, all words that look
there at once, and the words at its leaves are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_groups, map_texts, saved, whole_groups
from .words import text_bytes

#: Letter groups; a letter's group is its code point modulo their number.
GROUPS = 12
#: Most words that lie below one node of the upper trie, as long as it can be split further.
BELOW = 8000
#: Words at a leaf of the lower trie, and pairs that are compared at once.
LEAF, PAIRS = 300, 1 << 17
#: Finer letter groups, which keep each of a-z apart; leaves compare words by them before they look at the letters.
FINE = 32
#: Letters of a text that are searched at once; words and letters after which a task passes on its counts.
SLICE, HELD_WORDS, HELD_TEXT = 1 << 20, 1 << 18, 1 << 26
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_RUN, _GAP = re.compile(rb"[a-z\xC0-\xFF]+"), re.compile(rb"[^a-z\xC0-\xFF]")


def _runs(text: str) -> Iterator[Counter]:
    """How often each run of letters occurs, a byte per letter, for one slice of the text after the other."""
    letters = text.encode("latin-1", "replace").lower()  # other scripts become question marks; only A-Z change case
    at = 0
    while at < len(letters):
        gap = _GAP.search(letters, at + SLICE)
        stop = gap.start() if gap else len(letters)
        yield Counter(_RUN.findall(letters, at, stop))
        at = stop


def word_counts(docs: DataFrame, shortest: int = 0, slip_every: int | None = None) -> DataFrame:
    """``word, n`` for the runs of Latin letters in all texts, with A-Z lower-cased.

    With ``slip_every``, one run in so many, chosen by hash of document and run, first loses a letter, as slips of
    the pen do.  Words of fewer than ``shortest`` letters are left out.  Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, read = Counter(), 0
        flushed = lambda: pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                start = zlib.crc32(f"{name.as_py() or ''}:".encode())
                for runs in _runs(text.as_py() or ""):
                    for run, n in runs.items():
                        if slip_every:
                            h = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                            if h % slip_every == 0:
                                at = h % len(run)
                                run = run[:at] + run[at + 1:]
                        if len(run) >= shortest:
                            held[run] += n
                read += len(text.as_py() or "")
                if len(held) > HELD_WORDS or read > HELD_TEXT:
                    yield flushed()
                    held.clear()
                    read = 0
        yield flushed()

    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return map_texts(texts, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _node_weights() -> list[int]:
    """A number for each letter group, such that sums of counts times numbers tell counts apart."""
    return [int(x) for x in np.random.default_rng(5).integers(1 << 25, 1 << 26, GROUPS)]


def _count(group: int) -> str:
    """SQL for how many letters of a group the word has."""
    return f"length(word) - length(translate(word, '{''.join(x for x in _LETTERS if ord(x) % GROUPS == group)}', ''))"


def _one_letter_apart(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether rows of letters, padded at both ends by the caller's layout, differ by one edit; words are distinct."""
    shorter, longer = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    width = a.shape[1]
    place = np.arange(width)
    head = np.where((a == b) & (place < shorter[:, None]), 1, 0).cumprod(1).sum(1)
    back = lambda x, size: np.take_along_axis(x, np.maximum(size[:, None] - 1 - place, 0), 1)
    tail = np.where((back(a, size_a) == back(b, size_b)) & (place < shorter[:, None]), 1, 0).cumprod(1).sum(1)
    return (longer - shorter <= 1) & (head + tail >= longer - 1)


class _Below:
    """The words below one node: those that lie there, and those that look there."""

    def __init__(self, letters: np.ndarray, offsets: np.ndarray, guest: np.ndarray):
        self.size = np.diff(offsets)
        self.letters, self.offsets = letters, offsets
        owner = np.repeat(np.arange(len(guest)), self.size)
        inside = letters[offsets[0]:offsets[-1]].astype(np.int64)
        tally = lambda groups: np.bincount(owner * groups + inside % groups, minlength=len(guest) * groups).reshape(-1, groups)
        self.counts = tally(GROUPS)
        fine = tally(FINE).astype(np.float32 if self.size.max() < 2000 else np.float64)  # holds all sums below exactly
        square, one = (fine * fine).sum(1, keepdims=True), np.ones((len(guest), 1), fine.dtype)
        self.left, self.right = np.hstack([fine, square, one]), np.hstack([-2 * fine, one, square])
        self.home = np.flatnonzero(~guest)
        self.home = self.home[np.lexsort(self.counts[self.home].T[::-1])]
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.guest = guest

    def search(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words, by number, whose letter counts the budget can bridge."""
        looking = np.arange(len(self.guest))
        stack = [(0, 0, len(self.home), looking, np.ones(len(looking), np.int8), np.ones(len(looking), np.int8))]
        while stack:
            level, low, high, looking, surplus, deficit = stack.pop()
            if level == GROUPS or high - low <= LEAF:
                yield from self._leaf(self.home[low:high], looking)
                continue
            column = self.counts[self.home[low:high], level]
            edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
            own = self.counts[looking, level]
            for a, b in zip(edges, edges[1:]):
                more = own - column[a]
                s, d = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
                go = (s >= 0) & (d >= 0)
                if go.any():
                    stack.append((level + 1, low + a, low + b, looking[go], s[go], d[go]))

    def _leaf(self, home: np.ndarray, looking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs whose finer counts differ by one surplus and one deficit at most: a squared distance of up to 2."""
        rows, right = max(1, 8 * PAIRS // len(home)), self.right[home].T
        for a in range(0, len(looking), rows):
            part = looking[a:a + rows]
            i, j = np.divmod(np.flatnonzero(self.left[part] @ right <= 2), len(home))
            i, j = part[i], home[j]
            fits = (np.abs(self.size[i] - self.size[j]) <= 1) & (self.guest[i] | (i < j))  # two words that lie here meet once
            if fits.any():
                yield i[fits], j[fits]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words that are one letter apart."""
        left, right, waiting, n = [], [], [], 0
        for pair in self.search():
            waiting.append(pair)
            n += len(pair[0])
            if n >= PAIRS:
                self._verify(waiting, left, right)
                waiting, n = [], 0
        self._verify(waiting, left, right)
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *left]), np.concatenate([none, *right])

    def _verify(self, waiting: list, left: list, right: list) -> None:
        if not waiting:
            return
        a, b = (np.concatenate(x) for x in zip(*waiting, strict=True))
        longest = np.maximum(self.size[a], self.size[b])
        order = np.argsort(longest, kind="stable")
        a, b, longest = a[order], b[order], longest[order]
        at = 0
        while at < len(a):  # rows as wide as their longest word, so that one very long word doesn't widen all
            wide = max(int(longest[at]) * 3 // 2, 8)
            stop = min(int(np.searchsorted(longest, wide, "right")), at + max(1, 16 * PAIRS // wide))
            x, y = a[at:stop], b[at:stop]
            place = np.arange(int(longest[stop - 1]))
            row = lambda w: self.letters[np.minimum(self.offsets[w][:, None] + place, len(self.letters) - 1)]
            near = _one_letter_apart(row(x), row(y), self.size[x], self.size[y])
            left.append(x[near])
            right.append(y[near])
            at = stop


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, ["node"]):
        words = table.column("word").combine_chunks()
        words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
        data, offsets = text_bytes(words)
        base, stop = int(offsets[0]), int(offsets[-1])
        letters = np.frombuffer(data[base:stop].tobytes().decode().encode("latin-1"), np.uint8)
        lead = np.flatnonzero(data[base:stop] & 0xC0 != 0x80)
        offsets = np.searchsorted(lead, offsets - base)
        guest, n = table.column("guest").to_numpy(), table.column("n").to_numpy()
        left, right = [], []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a > 1 and not guest[a:b].all():
                x, y = _Below(letters, offsets[a:b + 1], guest[a:b]).pairs()
                left.append(x + a)
                right.append(y + a)
        if left:
            x, y = np.concatenate(left), np.concatenate(right)
            both, other = np.concatenate([x, y]), np.concatenate([y, x])
            for k in range(0, len(both), PAIRS):
                i, j = pa.array(both[k:k + PAIRS]), pa.array(other[k:k + PAIRS])
                yield pa.RecordBatch.from_arrays([words.take(i), words.take(j), pa.array(n[other[k:k + PAIRS]])], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct ``word``, of the letters that ``word_counts`` finds, and ``n``.  Returns ``word, near, near_n``.
    """
    weights = _node_weights()
    counted = saved(words.select("word", "n", *[F.expr(_count(g)).alias(f"c{g}") for g in range(GROUPS)]), "letter_counts")
    node = lambda levels: " + ".join(f"{weights[g]}L * c{g}" for g in range(levels))
    for levels in range(4, GROUPS + 1):  # as few levels above as leave few words below each node
        largest = counted.groupBy(F.expr(node(levels)).alias("node")).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= BELOW:
            break
    above = weights[:levels]
    reach = {w for w in above} | {a - b for a in above for b in above if a > b}
    looked = F.explode(F.lit([0, *sorted(reach)]))
    rows = (counted.select("word", "n", F.expr(node(levels)).alias("own"), looked.alias("step"))
            .select((F.col("own") + F.col("step")).alias("node"), (F.col("step") > 0).alias("guest"), "word", "n"))
    return map_texts(in_groups(rows, ["node"]), _near_pairs, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to from each word: ``word, root``.  Each turn doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def variants(words: DataFrame) -> DataFrame:
    """Group each word under the most frequent word that is one letter away, if that is at least twice as frequent.

    ``words`` is as for ``near_words``.  Returns ``word, form, root, n, n_near, form_n``: the frequent neighbour or
    null, where forms lead in the end (the word itself without a form), and the number of neighbours.  Of equally
    frequent neighbours the first in code-point order counts.  An empty table gives no rows.
    """
    words = saved(words, "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    found = saved(words.join(best, "word", "left").withColumn("has", F.coalesce(-F.col("best.minus_n") >= 2 * F.col("n"), F.lit(False))).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("has"), F.col("best.near")).alias("form"),
        F.when(F.col("has"), -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
