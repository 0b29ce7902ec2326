"""Filter orders against applying the filters one by one."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from retention_lake.llm.interactions import filter_interactions, shapley_weights


def _one_by_one(docs, labels):
    """Apply every order of the filters to the rows, one filter after the other."""
    label = {i: (q, t) for i, q, t in labels}
    least = defaultdict(list)
    for doc_id, text, _ in docs:
        least[text or ""].append(doc_id)
    rows = defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, failed in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text) is not None, doc_id > min(least[text])), strict=True) if failed}
        rows[source or ""].append((fails, *label.get(doc_id, (None, None))))
    out, share = {}, defaultdict(int)
    for part, here in rows.items():
        for order in permutations("ABCDE"):
            left = here
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                share[part, f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in here) - len(gone), sum(r[0] == {f} for r in here),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)]
    return {(*k, *v, share[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_filters_applied_one_by_one(spark):
    long, varied = "word " * 250, " ".join(f"w{i}" for i in range(300))
    docs = [(1, long, "a"), (2, long, "b"), (3, varied, "a"), (4, varied + " | x", "a"), (5, None, None), (6, "", "b"), (7, "ABC DEF", "b"),
            (8, varied.upper(), "a"), (9, varied, "b"), (10, "\t\x0b naïve 50%", ""), (11, varied, "a"), (12, "ABC DEF", "a"), (13, " ", "a")]
    labels = [(1, 1, 0), (2, 1, 1), (3, 1, 0), (4, 0, 1), (7, None, 1), (9, 1, None), (99, 1, 1)]
    got = filter_interactions(spark.createDataFrame(docs, "doc_id long, text string, source string"),
                              spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r) for r in got.collect()} == _one_by_one(docs, labels)


def test_repeated_rows_and_ids_and_empty_tables(spark):
    schema, marks = "doc_id long, text string, source string, toxic string", "doc_id long, quality int, toxic int"
    rows = [(1, "same", "a", "x"), (1, "same", "a", "x"), (None, "same", "a", "x"), (None, None, "a", "x")]
    got = filter_interactions(spark.createDataFrame(rows, schema), spark.createDataFrame([(1, 1, 0), (1, 0, 1)], marks))
    last = got.where("filter_order = 'EABCD' and step = 1").first()
    assert (last["kept"], last["removed"], last["good_lost"], last["toxic_lost"]) == (2, 2, 1, 1)
    assert filter_interactions(spark.createDataFrame([], schema), spark.createDataFrame([], marks)).count() == 0


def test_weights_share_out_the_total():
    weights = shapley_weights(3)
    assert [sum(w[s] for w in weights) for s in range(8)] == [0, 0, 0, 0, 0, 0, 0, 6]
    assert weights[0] == [0, 2, -1, 1, -1, 1, -2, 2]
