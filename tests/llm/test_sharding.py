"""Shards are even, whole and numbered without gaps; copies and metadata stay together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from flightlab.llm import sharding as SH

SCHEMA = "doc_id long, text string, source string, lang string, size string"


def _check(docs, got, shards, slack):
    text = defaultdict(list)
    for d in docs:
        text[d[0]].append((d[1] or "").encode())
    by = defaultdict(list)
    for r in got:
        by[r["shard"]].append(r)
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in got) == sorted(
        (i or -1, len(t) + 1, zlib.crc32(t)) for i, ts in text.items() for t in ts)
    for rows in by.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    sizes = [sum(r["size"] for r in by[s]) for s in range(shards)]
    assert set(by) <= set(range(shards)) and max(sizes) - min(sizes) <= slack * sum(sizes) / shards, sizes


@pytest.mark.parametrize("shards", [8, 5, 1])
def test_even_shards_with_copies_together(spark, shards):
    r = random.Random(6)
    docs = [(i, f"{i} " * r.randrange(1, 80), f"s{r.randrange(12) if i % 3 else 0}", r.choice(["en", "de", None]), "x")
            for i in range(4000)]
    docs += [(9000 + i, f"copied {i % 40}" * 3, f"s{i % 12}", "en", "x") for i in range(400)]
    got = SH.shard_documents(spark.createDataFrame(docs, SCHEMA), shards=shards).collect()
    _check(docs, got, shards, 0.05)
    copies = defaultdict(set)
    for row in got:
        if row["doc_id"] >= 9000:
            copies[row["doc_id"] % 40].add(row["shard"])
    assert all(len(s) == 1 for s in copies.values())
    if shards == 8:  # a source fills few shards, though it would meet all eight if dealt at random
        where = defaultdict(set)
        for row in got:
            if row["doc_id"] < 4000:
                where[docs[row["doc_id"]][2]].add(row["shard"])
        assert sum(map(len, where.values())) / len(where) < 5


def test_very_many_copies_are_spread(spark):
    docs = [(i, "the same text" if i % 3 == 0 else f"text number {i}", "one", "en", "x") for i in range(6000)]
    docs += [(7000, "long " * 900, None, None, "x"), (None, None, None, None, "x"), (7001, "", "", "", "x")] + docs[:4]
    got = SH.shard_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    _check(docs, got, 8, 0.2)


def test_few_or_no_documents(spark):
    docs = [(1, "a", "x", "en", "x"), (2, "b", "x", "en", "x")]
    _check(docs, SH.shard_documents(spark.createDataFrame(docs, SCHEMA)).collect(), 8, 8)
    assert SH.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
