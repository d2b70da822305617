"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

from itertools import permutations

import pytest

from flightlab.llm import filter_audit as FA


def _failures(rows):
    """Each document's failed filters, worked out directly."""
    out = []
    for doc_id, text, _, _ in rows:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        out.append("".join(letter for letter, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and i < doc_id for i, t, _, _ in rows)}.items() if fails))
    return out


def _audit(rows, labels):
    quality, toxic = ({i for i, *l in labels if l[k] == 1} for k in (0, 1))
    failed = _failures(rows)
    out = {}
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in mine) - len(gone), sum(d[1] == f for d in mine),
                    sum(d[0] in quality for d in gone), sum(d[0] in toxic for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_audit_equals_filtering_in_every_order(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose + " A#", "short", "", None, "same " * 80, "same " * 80, "BIG " + prose.upper(), prose, "short",
             "é" * 19 + "A", "é" * 20 + "A", "a\x0bb\x1cc d " * 30, " ".join(f"w{i % 65}" for i in range(100)),
             "x|", prose + " long" * 30_000, "short"]
    rows = [(i * 7 % 17, t, ("hot", "hot", "b", None, "")[i % 5], "clash") for i, t in enumerate(texts)]
    labels = [(i, (1, 0, None)[i % 3], (0, 1)[i % 2]) for i in range(0, 17, 2)] + [(99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, digest string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = FA.audit_orders(FA.failed_filters(docs, marks), list(FA.FILTERS)).collect()
    want = _audit(rows, labels)
    assert len(got) == len(want) == 3 * 120 * 5
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got} == want


def test_odd_documents(spark):
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (1, "a", None), (1, "a", None)],
                                 "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = FA.failed_filters(docs, marks).groupBy("failed").sum("n").where("`sum(n)` != 0").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (17, 3)]
    assert FA.audit_orders(FA.failed_filters(docs.limit(0), marks), list(FA.FILTERS)).count() == 0


@pytest.mark.parametrize("n", [1, 3, 6])
def test_orders_are_counted_once_per_path(n):
    states = FA.FilterStates(n)
    used = [e for o in permutations(range(n)) for e in states.order(o)]
    through = states.reaching[states.state] * states.leaving[states.after]
    assert all(used.count(e) == through[e] for e in range(len(states.state)))
