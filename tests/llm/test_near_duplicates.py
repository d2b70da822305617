"""Near-duplicates against a comparison of all pairs, and components of graphs."""

from __future__ import annotations

import itertools
import random

from flightlab.llm import near_duplicates as ND
from flightlab.llm.components import connected_components


def _components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def _texts():
    r = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {}
    for family in range(12):
        base = [r.choice(vocabulary) for _ in range(r.choice([6, 40, 150, 400]))]
        for _ in range(9):
            words = list(base)
            for _ in range(r.choice([0, 1, 2, 4])):
                words[r.randrange(len(words))] = r.choice(vocabulary)
            texts[len(texts) * 3] = " ".join(words)
    return texts | {1: "", 2: None, 4: "one two", 5: "One  TWO", 7: " \t\n", 8: "É two", 10: "é two"}


def _brute(texts):
    def shingles(text):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in (text or "").split()]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    return {i: len(s) for i, s in sets.items()}, _components(texts, links)


def _check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in texts.items()], "doc_id long, text string, component string, node long")
    sizes, groups = _brute(texts)
    rows = ND.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == sizes
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_components_equal_those_of_all_pairs(spark):
    _check(spark, _texts())


def test_neighbourhoods_cut_into_blocks_give_the_same_components(spark, monkeypatch):
    monkeypatch.setattr(ND, "BLOCK_DOCS", 3)
    _check(spark, _texts())


def test_null_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = ND.near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (9, "a b")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, True), (3, 3, True), (3, 3, True), (9, 3, False)]
    assert ND.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_components_of_a_chain_a_ring_and_a_loop(spark):
    links = [(i, i + 1) for i in range(30, 60)] + [(7, 5), (5, 6), (6, 7), (9, 9)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 30 for i in range(30, 61)}, 5: 5, 6: 5, 7: 5}
