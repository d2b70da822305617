"""Mixing, extraction, search and ordering on small tables built here."""

from __future__ import annotations

import os

import numpy as np
import pytest
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import functions as F

from flightlab.llm import main_text as MT
from flightlab.llm import mixing as MX
from flightlab.llm import nearest as NN
from flightlab.llm import pseudo_likelihood as PL
from flightlab.llm import training_order as TO


def _targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by repeated capping, source by source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("rows_per_range", [20_000, 7])
def test_mix_meets_its_targets(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(MX, "ROWS_PER_RANGE", rows_per_range)
    r = np.random.default_rng(2)
    rows = [(i, s, int(r.integers(0, 60)), "x") for i, s in enumerate(
        ["big"] * 200 + ["a"] * 5 + [None] * 30 + ["b", "Z"] + ["mid"] * 60)] + [(900, "none", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, target string")
    sizes = {}
    for _, s, n, _ in rows:
        sizes[s] = sizes.get(s, 0) + n
    want = _targets(sizes)
    mix = MX.mix_sources(docs, F.col("n"), F.lit(1.0)).withColumn("taken", F.col("epochs") * F.col("size") + F.col("part"))
    got = mix.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(rows) and all(0 <= g["taken"] <= 3 * g["size"] for g in got)
    for s in sizes:
        mine = [g for g in got if g["source"] == s]
        assert all(abs(g["target"] - want[s]) < 1e-6 and g["source_size"] == sizes[s] for g in mine)
        assert abs(sum(g["taken"] for g in mine) - want[s]) <= 0.5
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, MX.mix_sources(
        docs.repartition(5), F.col("n"), F.lit(1.0)).withColumn("taken", F.col("epochs") * F.col("size") + F.col("part")).collect()))


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, n long")
    assert MX.mix_sources(empty, F.col("n"), F.lit(1.0)).count() == 0


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
<nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div><main><article><h1>Caf&eacute; &amp; more %d</h1>
<p>First   <b>bold</b>
line %d<br>goes on<p>Second &lt;p&gt; a < b<script>var x = "</p>";</script></p><form><input>Sign up</form>
<div class="comments"><p>Nice post!</p></div></article></main><aside>Links</aside><!-- <p>gone</p> --><footer>(c)</footer></body></html>"""


def test_article_without_furniture():
    assert MT.main_text(PAGE % (1, 2)) == "Café & more 1\n\nFirst bold line 2 goes on\n\nSecond <p> a < b"
    assert MT.main_text("") == "" and MT.main_text("plain &amp text") == "plain & text"
    assert MT.main_text("<p>open <i>tags<p>everywhere</div></p>x<scr") == "open tags\n\neverywhere\n\nx"


@pytest.mark.parametrize("name,kept", [
    ("content-sidebar-wrap", True), ("has-sidebar", True), ("no-sidebar wide", True), ("comments-wrapper", False),
    ("main-nav", False), ("cookie-banner container", False)])
def test_names_of_wrappers_and_of_furniture(name, kept):
    page = f'<div class="{name}"><article><p>Story</p></article></div>'
    assert MT.main_text(page) == ("Story" if kept else "")


def test_the_longer_main_part_counts():
    assert MT.main_text("<main><p>The long story</p></main><article>Teaser</article>") == "The long story"


def test_deep_nesting_keeps_the_text():
    assert MT.main_text("<div class='a'>x" * 20_000) == "\n\n".join("x" * 20_000)


def test_branches_that_repeat_over_a_site_are_cut(spark):
    page = '<body><div class="box7"><p>Same words</p></div><div class="text"><p>Story %d</p></div></body>'
    rows = [(i, f"https://Site.example/{i}", page % i, "x") for i in range(8)]
    rows += [(20, "https://single.example/", page % 20, "x"), (21, None, None, "x"), (21, "odd", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in MT.extract_main_text(pages).collect()}
    assert all(got[i] == (f"Story {i}", 7) for i in range(8))
    assert got[20][0] == "Same words\n\nStory 20" and got[21] == ("", 0)
    assert MT.extract_main_text(pages.limit(0)).count() == 0


def test_the_tree_alone_finds_menus_and_footers(spark):
    def page(i):
        menu = "".join(f"<li>Topic {i * 7 + k}</li>" for k in range(4))
        story = "".join(f"<p>Paragraph {k} of story {i}, long enough to matter</p>" for k in range(1 + i % 6))
        return f"<body><nav><ul>{menu}</ul></nav><div><h1>Story {i}</h1>{story}</div><footer><p>All rights</p></footer></body>", story

    rows = [(i, "https://site.example/", page(i)[0]) for i in range(12)]
    got = MT.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), by_name=False).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        i: f"Story {i}\n\n" + page(i)[1].replace("</p><p>", "\n\n")[3:-4] for i in range(12)}


def test_copied_pages_do_not_cut_the_text_of_their_site(spark):
    page = '<body><div class="wrap"><%s><p>Story %d</p></%s></div></body>'
    rows = [(i, "https://copies.example/", page % ("section", max(i, 15), "section")) for i in range(20)]
    rows += [(20 + i, "https://same.example/", page % ("article", 1, "article")) for i in range(5)]
    got = {r["page_id"]: r["text"] for r in MT.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {max(i, 15) if i < 20 else 1}" for i in range(25)}


def test_cut_branches_leave_a_page_its_main_text():
    wrapped = "<div><article><p>Story</p></article></div><p>Seen 7 times</p>"
    assert MT.main_text(wrapped, frozenset([MT._key("/div")])) == "Story\n\nSeen 7 times"
    assert MT.main_text("<div><p>Story</p></div>", frozenset([MT._key("/div")])) == "Story"


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(NN, "LEAST_ROWS", 0)  # the search itself, not the small-table guarantee
    monkeypatch.setattr(NN, "BLOCK_VECTORS", 500)
    r = np.random.default_rng(3)
    x = r.normal(size=(1500, 12)) * r.uniform(0.5, 2, size=(1500, 1))
    x[100:160] = x[100]  # one common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(3000, None, "x"), (3020, [0.0] * 12, "x"), (3040, [float("nan")] * 12, "x"), (3060, [1.0], "x"), (3080, [None] * 12, "x")]
    table = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<double>, first string")
    got = NN.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    assert set(got.query_id) == set(range(0, 1500, 20))
    for query, mine in got.groupby("query_id"):
        mine = mine.sort_values("rank")
        scores = x @ x[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(12))) if i != query][:20]
        hits += len(set(order) & set(mine.vec_id))
        assert mine["rank"].tolist() == list(range(1, 21)) and query not in set(mine.vec_id)
        np.testing.assert_allclose(mine.score, scores[mine.vec_id], rtol=1e-12)
        assert (np.diff(mine.score) <= 0).all()
    assert hits >= 0.9 * 20 * 75
    few = NN.nearest_neighbours(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]
    assert NN.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 1000])
def test_slots_are_a_permutation_that_the_key_picks(count):
    numbers = np.arange(count)
    assert sorted(TO.permuted(numbers, count, 1)) == numbers.tolist()
    assert count < 60 or (TO.permuted(numbers, count, 1) != TO.permuted(numbers, count, 2)).any()


def test_written_shards_read_back_from_any_slot(spark, tokenizers, scratch):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    texts = ["", None, "short", "many words " * 60, "Öl <|endoftext|> 日本"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot long")
    ordered = TO.in_training_order(docs, ranks, tokens=16, shard_sequences=4)
    rows = sorted(ordered.collect(), key=lambda r: r["slot"])
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    encoding = TO.load_ranks(ranks)
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["token_ids"], "<u2")[:r["length"]] for r in mine])
        assert ids[-1] == 50256 and encoding.decode(ids[:-1].tolist()) == (text or "")
    index = TO.write_shards(ordered, f"file://{scratch}/shards", 16, 4).persist()
    assert sorted(r["slot"] for r in index.collect()) == list(range(len(rows)))
    back = TO.with_token_ids(index.repartition(3), 16).collect()
    assert {r["slot"]: bytes(r["token_ids"]) for r in back} == {r["slot"]: bytes(r["token_ids"]) for r in rows}
    for first in (0, 3, 4, 9):
        read = [s.tobytes() for s in TO.read_slots(f"file://{scratch}/shards", first, 16, 4)]
        assert read == [bytes(r["token_ids"]) for r in rows[first:]]


def test_every_sequence_lies_in_its_shard_file(spark, tokenizers, scratch):
    docs = spark.createDataFrame([(i, f"text {i} " * 300) for i in range(9)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = TO.ordered_sequences(spark, scratch).collect()
    assert {r["doc_id"] for r in rows} == set(range(9))
    for r in rows:
        store, path = FileSystem.from_uri(r["file"])
        with store.open_input_file(path) as f:
            assert f.read_at(len(r["token_ids"]), r["offset"]) == bytes(r["token_ids"])


def test_shuffled_words_are_less_likely(spark):
    r = np.random.default_rng(5)
    sentence = "the old dog sleeps near a warm fire while cold rain falls on dark hills".split()
    texts = [" ".join(sentence * 20) for _ in range(200)]
    mixed = [" ".join(r.permutation(sentence * 20)) for _ in range(5)]
    rows = [(i, t, 0) for i, t in enumerate(texts + mixed)] + [(900, None, 0), (901, "", 0)]
    got = {r["doc_id"]: r for r in PL.score_pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string, n long")).collect()}
    assert min(got[i]["log_likelihood"] for i in range(200)) > max(got[i]["log_likelihood"] for i in range(200, 205))
    assert got[0]["n_words"] == 300 and got[900]["log_likelihood"] == 0 and got[901]["mean_log_likelihood"] is None
    assert PL.score_pseudo_likelihood(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rare_words_are_less_likely_than_common_ones_of_their_class(spark):
    common = [f"w{i}" for i in range(PL.OWN_CLASSES)]
    # Words made up for the test; the second is one that shares a class with the first.
    steady = "steady"
    rare = next(w for w in (f"xq{i}" for i in range(10_000)) if (
        xxhash.xxh3_64_intdigest(w) - xxhash.xxh3_64_intdigest(steady)) % PL.SHARED_CLASSES == 0)
    texts = [" ".join(common)] * 40 + [steady] * 19 + [f"w1 w2 {w} w3 w4" for w in (steady, rare)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r["log_likelihood"] for r in PL.score_pseudo_likelihood(docs).collect()}
    assert len(got) == len(texts) and abs(got[59] - got[60] - np.log(20)) < 1e-4


def test_class_probabilities_sum_to_one():
    net = PL.WindowNetwork(np.full(PL.CLASSES, 1 / PL.CLASSES))
    around = [3, 9]
    total = sum(np.exp(net.log_probabilities(np.array([*around, c, 5, 7], np.uint8))[2]) for c in range(PL.CLASSES))
    assert abs(total - 1) < 1e-4
