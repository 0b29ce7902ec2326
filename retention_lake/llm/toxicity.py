"""Toxicity of whole texts by a small recurrent network.

A text is read in overlapping windows of words.  Each word enters as its own
vector, if the training sample has it often enough, and as the mean of its
character trigrams' vectors, which covers words never seen.  A gated recurrent
layer reads the window in both directions, attention weighs the places, and a
document scores as its most toxic window.  Training and scoring are plain
numpy; scoring runs where the texts are.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_texts
from .words import PLAIN, Words, mix, ranges, split_words

#: Words of a window, and from one window's start to the next.
WINDOW, STEP = 48, 36
#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE = 2000
#: Steps of an epoch, at least; a small sample is read several times.
LEAST_STEPS = 40
#: Sample documents that must hold a word before it gets a vector; trigram vectors; sizes of a vector and of a state.
LEAST_DOCUMENTS, TRIGRAMS, VECTOR, STATE = 4, 4096, 8, 8


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and row of every window; the windows of a text overlap and cover it."""
    count = np.diff(words.first)
    per_row = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STEP)), 0)
    turn, row = ranges(np.zeros(len(count), np.int64), per_row)
    start = words.first[row] + turn * STEP
    return start, np.minimum(WINDOW, words.first[row + 1] - start), row


def _trigrams(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers of the chosen words, and the place in ``which`` that each belongs to."""
    at, owner = ranges(words.start[which], words.end[which] - words.start[which])
    letters = PLAIN.values[words.data]
    here, none = letters[at], np.uint64(0)
    before = np.where(at > words.start[which][owner], letters[at - 1], none)
    after = np.where(at + 1 < words.end[which][owner], letters[np.minimum(at + 1, len(letters) - 1)], none)
    return (mix(before * np.uint64(3) + here * np.uint64(5) + after * np.uint64(7)) % np.uint64(TRIGRAMS)).astype(np.int64), owner


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters, forward pass and gradients.  Inputs are rows of word vectors, with a mask for short windows."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 1):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary = vocabulary
        self.weights = {"word": np.zeros((len(vocabulary) + 1, VECTOR), np.float32),
                        "trigram": (0.1 * draw.standard_normal((TRIGRAMS, VECTOR))).astype(np.float32),
                        "attend": normal(2 * STATE, STATE), "focus": normal(STATE),
                        "out": normal(2 * STATE), "bias": np.zeros(1, np.float32)}
        for way in ("forth", "back"):
            self.weights |= {f"{way}_in": normal(2 * VECTOR, 3 * STATE), f"{way}_state": normal(STATE, 3 * STATE),
                             f"{way}_bias": np.zeros(3 * STATE, np.float32)}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word's vector; 0 for words without one."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0) if len(self.vocabulary) else np.zeros(len(hashes), np.int64)

    def vectors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the distinct words, and each word's row among them."""
        _, which, row = np.unique(words.hash, return_index=True, return_inverse=True)
        gram, owner = _trigrams(words, which)
        first = np.searchsorted(owner, np.arange(len(which)))
        total = np.add.reduceat(self.weights["trigram"][gram], first, axis=0) if len(which) else np.zeros((0, VECTOR), np.float32)
        mean = total / (words.end - words.start)[which][:, None]
        return np.hstack([self.weights["word"][self.lookup(words.hash[which])], mean]).astype(np.float32), row

    def _read(self, way: str, gates: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
        """States at every place, read in one direction; ``gates`` holds what the inputs add."""
        steps = range(gates.shape[0]) if way == "forth" else range(gates.shape[0] - 1, -1, -1)
        state = np.zeros((gates.shape[1], STATE), np.float32)
        states = np.zeros((*gates.shape[:2], STATE), np.float32)
        inner = self.weights[f"{way}_state"]
        for t in steps:
            from_state = state @ inner
            both = _sigmoid(gates[t, :, :2 * STATE] + from_state[:, :2 * STATE])
            reset, keep = both[:, :STATE], both[:, STATE:]
            new = np.tanh(gates[t, :, 2 * STATE:] + reset * from_state[:, 2 * STATE:])
            after = np.where(mask[t], new + keep * (state - new), state)
            if trace is not None:
                trace.append((t, state, reset, keep, new, from_state[:, 2 * STATE:]))
            states[t] = state = after
        return states

    def logits(self, gates: dict, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        traces = {"forth": None, "back": None} if keep is None else {"forth": [], "back": []}
        states = np.concatenate([self._read(w, gates[w], mask, traces[w]) for w in ("forth", "back")], axis=2)
        hidden = np.tanh(states @ self.weights["attend"])
        score = np.where(mask[:, :, 0], hidden @ self.weights["focus"], -1e9)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep |= {"traces": traces, "states": states, "hidden": hidden, "share": share, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gates(self, vectors: np.ndarray) -> dict:
        return {w: vectors @ self.weights[f"{w}_in"] + self.weights[f"{w}_bias"] for w in ("forth", "back")}

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, dict, np.ndarray]:
        """Loss, gradients of the layers, and the gradient of the inputs (places x windows x vector)."""
        w, k = self.weights, {}
        chance = _sigmoid(self.logits(self.gates(inputs), mask, k))
        loss = -float(np.sum(weight * np.where(labels > 0, np.log(chance + 1e-7), np.log(1 - chance + 1e-7))))
        error = (weight * (chance - labels)).astype(np.float32)
        grads = {"out": k["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * w["out"]
        states, share, hidden = k["states"], k["share"], k["hidden"]
        share_error = (states * pooled).sum(axis=2)
        score = share * (share_error - (share * share_error).sum(axis=0))
        inner = score[:, :, None] * w["focus"] * (1 - hidden ** 2)
        grads |= {"focus": np.einsum("tbh,tb->h", hidden, score), "attend": np.einsum("tbs,tbh->sh", states, inner)}
        state_error = share[:, :, None] * pooled + inner @ w["attend"].T
        input_error = np.zeros_like(inputs)
        for way, part in (("forth", slice(0, STATE)), ("back", slice(STATE, None))):
            own, at_inner = w[f"{way}_state"], np.zeros_like(w[f"{way}_state"])
            gate_error = np.zeros((*mask.shape[:2], 3 * STATE), np.float32)
            carried = np.zeros((mask.shape[1], STATE), np.float32)
            for t, before, reset, keep, new, from_state in reversed(k["traces"][way]):
                total = carried + state_error[t][:, part]
                live = np.where(mask[t], total, 0)
                new_error = live * (1 - keep) * (1 - new ** 2)
                reset_error = new_error * from_state * reset * (1 - reset)
                keep_error = live * (before - new) * keep * (1 - keep)
                gate_error[t] = np.concatenate([reset_error, keep_error, new_error], axis=1)
                to_state = np.concatenate([reset_error, keep_error, new_error * reset], axis=1)
                at_inner += before.T @ to_state
                carried = to_state @ own.T + live * keep + np.where(mask[t], 0, total)
            grads |= {f"{way}_state": at_inner, f"{way}_bias": gate_error.sum(axis=(0, 1)),
                      f"{way}_in": np.einsum("tbv,tbg->vg", inputs, gate_error)}
            input_error += gate_error @ w[f"{way}_in"].T
        return loss, grads, input_error


def _places(start: np.ndarray, length: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Word at each place of each window, and which places are filled; as places x windows."""
    longest = int(length.max(initial=1))
    at = np.arange(longest)[:, None]
    return np.minimum(start + at, limit - 1), (at < length)[:, :, None]


def _score_rows(network: Network, words: Words, empty: float) -> np.ndarray:
    start, length, row = _windows(words)
    scores = np.full(len(words), empty)
    if len(start):
        vectors, number = network.vectors(words)
        gates, logits = network.gates(vectors), np.zeros(len(start), np.float32)
        for some in np.array_split(np.arange(len(start)), -(-len(start) // 2048)):
            at, mask = _places(start[some], length[some], len(number))
            logits[some] = network.logits({w: g[number[at]] for w, g in gates.items()}, mask)
        has = np.flatnonzero(np.diff(words.first))
        scores[has] = _sigmoid(np.maximum.reduceat(logits.astype(np.float64), np.searchsorted(row, has)))
    return scores


@dataclass
class _Sample:
    """Labelled texts as numbers of distinct words; each distinct word has its trigrams stored once."""

    number: np.ndarray
    start: np.ndarray
    length: np.ndarray
    doc: np.ndarray
    names: np.ndarray
    documents: np.ndarray
    gram: np.ndarray
    gram_first: np.ndarray


def _sample(texts: pa.Array) -> _Sample:
    hashes, windows, known, shift = [], [], [], 0
    for words in split_words(texts, PLAIN):
        start, length, row = _windows(words)
        windows.append(np.stack([start + shift, length, row + words.row]).astype(np.int32))
        name, which = np.unique(words.hash, return_index=True)
        gram, owner = _trigrams(words, which)
        count = np.bincount(owner, minlength=len(which))
        row_of = np.repeat(np.arange(len(words)), np.diff(words.first)).astype(np.uint64)
        _, seen = np.unique(words.hash + mix(row_of + np.uint64(1)), return_index=True)
        known.append((name, gram.astype(np.int16), count, np.bincount(np.searchsorted(name, words.hash[seen]), minlength=len(name))))
        hashes.append(words.hash)
        shift += len(words.hash)
    name, gram, count, documents = (np.concatenate(x) for x in zip(*known, strict=True))
    names, which, again = np.unique(name, return_index=True, return_inverse=True)
    at, _ = ranges((np.cumsum(count) - count)[which], count[which])
    number = np.concatenate([np.searchsorted(names, h).astype(np.int32) for h in hashes])
    return _Sample(number, *np.concatenate(windows, axis=1), names, np.bincount(again, documents),
                   gram[at], np.concatenate([[0], np.cumsum(count[which])]))


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 8, batch: int = 256, seed: int = 1) -> Network:
    """Fit a network to labelled texts.

    At first every window carries its document's label.  Later only the most
    toxic window of each document does, since a toxic text need not be toxic throughout.
    """
    x = _sample(texts)
    network = Network(x.names[x.documents >= LEAST_DOCUMENTS], seed)
    word_row = network.lookup(x.names)
    draw, w = np.random.default_rng(seed), network.weights
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0

    def inputs(some: np.ndarray):
        at, mask = _places(x.start[some], x.length[some], len(x.number))
        used, place = np.unique(x.number[at], return_inverse=True)
        size = x.gram_first[used + 1] - x.gram_first[used]
        at, owner = ranges(x.gram_first[used], size)
        chars = np.add.reduceat(w["trigram"][x.gram[at]], np.cumsum(size) - size, axis=0) / size[:, None]
        vectors = np.concatenate([w["word"][word_row[used]], chars], axis=1).astype(np.float32)
        return vectors, place.reshape(mask.shape[:2]), mask, used, x.gram[at], owner, size[:, None]

    chosen = np.arange(len(x.start))
    for epoch in range(epochs):
        if epoch >= 2:
            logits = np.zeros(len(x.start), np.float32)
            for some in np.array_split(np.arange(len(x.start)), -(-len(x.start) // 2048)):
                vectors, place, mask, *_ = inputs(some)
                logits[some] = network.logits({k: g[place] for k, g in network.gates(vectors).items()}, mask)
            order = np.lexsort((-logits, x.doc))
            chosen = order[np.append(True, x.doc[order][1:] != x.doc[order][:-1])]
        elif len(chosen) > 8 * SAMPLE:
            chosen = draw.choice(len(x.start), 8 * SAMPLE, replace=False)
        passes = max(1, round(LEAST_STEPS * batch / len(chosen)))
        order = np.concatenate([draw.permutation(chosen) for _ in range(passes)])
        for some in np.array_split(order, max(1, len(order) // batch)):
            vectors, place, mask, used, gram, owner, size = inputs(some)
            label, weight = toxic[x.doc[some]].astype(np.float32), np.full(len(some), 1 / len(some), np.float32)
            _, grads, back = network.gradients(vectors[place], mask, label, weight)
            per_word = np.stack([np.bincount(place.ravel(), back[:, :, i].ravel(), len(used)) for i in range(2 * VECTOR)], axis=1)
            grads["word"] = np.stack([np.bincount(word_row[used], per_word[:, i], len(w["word"])) for i in range(VECTOR)], axis=1)
            per_gram = (per_word[:, VECTOR:] / size)[owner]
            grads["trigram"] = np.stack([np.bincount(gram, per_gram[:, i], TRIGRAMS) for i in range(VECTOR)], axis=1)
            grads["word"][0] = 0
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g ** 2 - square[k])
                w[k] -= (0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return network


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> bytes:
    """Fit on at most ``sample`` toxic and as many other documents of ``labels`` (``doc_id, toxic``).

    The sample is the same in every run.  Rows without a label, and documents without words, are left out.
    """
    known = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    some = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for t in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(some[0].union(some[1])), "doc_id").where("text is not null").orderBy("doc_id").toArrow()
    if not len(rows):
        return pickle.dumps((None, 0.0))
    toxic = rows.column("toxic").to_numpy()
    column = pa.concat_arrays(rows.column("text").cast(pa.large_string()).chunks)
    if not any(len(w.hash) for w in split_words(column, PLAIN)):
        return pickle.dumps((None, float(toxic.mean())))
    return pickle.dumps((train(column, toxic), float(toxic.mean())))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, usual = pickle.loads(model.value)
        for batch in batches:
            for words in split_words(batch.column("text"), PLAIN):
                scores = np.full(len(words), usual) if network is None else _score_rows(network, words, usual * 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(words.row, len(words)), pa.array(scores)],
                                                 ["doc_id", "score"])

    return run


def toxicity(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, score`` for every document: from 0 to 1, higher for texts like those labelled toxic.

    ``docs`` has ``doc_id`` (not null) and ``text``.  Texts without words, null included, get half the sample's toxic share.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(docs, _score(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")
