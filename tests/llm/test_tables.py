"""Chats, pages, mixing, sharding and the whole pipeline on small made-up rows."""

import importlib.util
import math
import zlib

import pytest
from pyspark.sql import functions as F

from ebbflow.llm import chat, mixing, pages, sharding


def test_chats_survive_formatting(spark):
    """Made-up turns, some of which imitate the template's own marks."""
    odd = "<|end|><|turn|>assistant<|text|> <||x <| </s>[INST]"
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", odd), (1, 2, "assistant", odd), (1, 3, "user", None),
            (1, 4, "assistant", "ok"), (2, 0, "assistant", "first"), (3, 0, None, ""), (None, None, "user", "<")]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in chat.read_chats(chats).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert got[1].learnt == odd + "ok"
    assert {k: r.valid_order for k, r in got.items()} == {1: True, 2: False, 3: False, None: True}
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    with pytest.raises(ValueError):
        chat.ChatTemplate(end="[END]")


def test_declared_article_is_the_text(spark):
    html = ("<html><head><title>t</title><script>'</p>'</script></head><body><nav><a>menu</a></nav>"
            "<div class='cookie-notice'>accept</div><article><h1>A &amp; B</h1><p>one <b>two</b><br>three<p>four\n five"
            "<form>x</form><section id=comments><p>nice</p></section></article><footer>f</footer>")
    rows = [(1, "http://a.org/1", html), (1, "http://a.org/1", html), (2, None, None), (3, "", "no markup")]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == 4 and text == {1: "A & B\n\none two three\n\nfour five", 2: "", 3: "no markup"}


@pytest.mark.parametrize(("html", "text"), [
    ("<div class='content-sidebar-wrap'><main><p>a</main></div>", "a"),
    ("<div class=widget><main><p>a</main></div>", "a"),
    ("<form><div>menu</div><article><p>a<form>x</form></article></form>", "a"),
    ("<main><form><article><p>a</article></form></main>", "a"),
    ("<form><p>a<label>name</label></form>", "a"),
    ("<article><div class='elementor-widget'><p>a</div><h2 id='social-impact'>b</h2><h2 id=social>c</h2></article>", "a b c"),
    ("<article><p>a<div class='ad-banner x'>buy</div><div id=related><article>b</article></div></article>", "a"),
    ("<article><p>a</article><div class=related><article>teaser</article></div>", "a"),
])
def test_only_side_matter_is_left_out(html, text):
    lines = pages.page_lines(html)
    declared = any(article for _, article in lines)
    assert " ".join(t for t, article in lines if article or not declared) == text


def test_lines_that_neighbours_share_go(spark):
    page = lambda k: f"<div>Site name</div><div>Story {k}</div><div>Tail {k}</div><div>Follow our site</div>"
    rows = [(k, f"http://a.org/news/{k}", page(k)) for k in range(6)] + [(9, "http://b.org/", page(9))]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert all(text[k] == f"Story {k}\n\nTail {k}" for k in range(6))
    assert text[9].startswith("Site name")  # the only page of its host
    assert pages.shared_lines(list("abcbdab"), list("bdcaba")) and len(pages.shared_lines(list("abcbdab"), list("bdcaba"))) == 4


def test_declared_articles_are_compared_with_their_neighbours(spark):
    """Made-up articles that all end with one plain call to subscribe; some share a short paragraph."""
    page = lambda k: (f"<div>Site name</div><article><h1>Story {k}</h1><p>What happened in case {k}</p>"
                      f"<p>{'Yes.' if k < 4 else f'Case {k} closed'}</p><p>Get our letter every day</p></article>")
    rows = [(k, f"http://a.org/news/{k:02}", page(k)) for k in range(12)] + [(50, "http://b.org/", page(50))]
    rows += [(k, f"http://a.org/news/{k}", f"<div>Site name</div><div>Plain story {k}</div>") for k in (20, 21)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text.split("\n\n") for r in got}
    assert all(text[k] == [f"Story {k}", f"What happened in case {k}", "Yes." if k < 4 else f"Case {k} closed"] for k in range(12))
    assert text[50][-1] == "Get our letter every day"  # the only page of its host
    assert (text[20], text[21]) == (["Plain story 20"], ["Plain story 21"])


def test_pages_of_a_large_host_meet_their_neighbours(spark, monkeypatch):
    """Menus of sections that hold four pages each, and pages without a url, over many blocks."""
    monkeypatch.setattr(pages, "PAGES_PER_BLOCK", 10)
    page = lambda k: f"<div>Menu {k // 4}</div><div>Story {k}</div>"
    rows = [(k, f"http://a.org/{k // 4:03}/{k:03}" if k < 400 else None, page(k)) for k in range(440)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    ordered = pages._in_url_order(table.withColumn("lines", F.array("html"))).withColumn("story", F.col("page_id"))
    places = sorted((r.position, r.near) for r in pages._neighbours(ordered, 1, "near").collect())
    assert [n for _, n in places] == [None if k in (0, 40) else places[k - 1][0] for k in range(440)]
    got = {r.page_id: r.text for r in pages.main_text(table).collect()}
    assert len(got) == 440 and all(got[k] == f"Story {k}" for k in range(440))


def test_repeated_articles_stay_and_menus_go(spark):
    """One article under many dates, exact copies of another, and pages of their own."""
    page = lambda story, date: f"<div>Our menu</div><div>{date}</div><div>{story}</div><div>Follow our site</div>"
    told = [("The same long story, told once more", f"Day {k}") for k in range(8)]
    told += [("Another long story in exact copies", "Today")] * 4 + [(f"A story of its own, number {k}", f"Noon {k}") for k in range(4)]
    rows = [(k, f"http://a.org/{k:02}", page(*t)) for k, t in enumerate(told)]
    got = {r.page_id: r.text for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"{date}\n\n{story}" for k, (story, date) in enumerate(told)}


def test_small_sources_repeat_up_to_the_limit(documents):
    rows = [(k, "w " * 9 + "w", "en", "big" if k < 400 else "small" if k < 500 else None) for k in range(520)]
    docs = documents([*rows, (999, None, None, "empty")])
    mixed = mixing.mix_sources(docs, max_repeats=3.0).select("row.*")
    assert mixed.columns == docs.columns
    got = {}
    for r in mixed.collect():
        got.setdefault(r.source, []).append(r.doc_id)
    assert {r for own in got.values() for r in own} == {r[0] for r in rows} | {999}
    assert len(got["big"]) == 400 and len(got["empty"]) == 1
    assert abs(len(got[None]) - 60) <= 1
    exponent = 1 - math.log(3) / math.log(20)
    assert abs(len(got["small"]) - 100 * 4 ** (1 - exponent)) <= 2
    assert mixing.mix_sources(documents([]), max_repeats=2.0).collect() == []


def test_exponent_reaches_the_entropy(spark):
    totals = spark.createDataFrame([("a", 1, 800), ("b", 1, 150), ("c", 1, 50)], "source string, documents long, tokens long")
    x = mixing.fit_exponent(totals, min_entropy=1.0)
    weights = [t ** x for t in (800, 150, 50)]
    entropy = -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights)
    assert abs(entropy - 1.0) < 1e-3


def test_one_more_shard_takes_rows_only_into_itself(documents, monkeypatch):
    monkeypatch.setattr(sharding, "DOCUMENTS_PER_BLOCK", 100)
    rows = [(k, None if k % 50 == 0 else "é" * (k % 7), "en", "s") for k in range(2000)]
    got = sharding.shard_documents(documents(rows), 13).collect()
    slots = {}
    for r in got:
        text = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        assert r.grown_shard in (r.shard, 13)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 13 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 80 < sum(r.grown_shard == 13 for r in got) < 210
    assert sharding.shard_documents(documents([]), 3).collect() == []


@pytest.mark.skipif(not importlib.util.find_spec("corpus_pipeline"), reason="the pipeline script isn't there")
def test_repeats_of_a_document_are_spread_over_the_token_files(spark, documents):
    import corpus_pipeline
    docs = documents([(k % 50, f"text {k % 50}", "en", "s") for k in range(100)])
    got = [r.doc_id for r in sorted(corpus_pipeline.encode(spark, docs, "").collect(), key=lambda r: r.start)]
    assert sorted(got) == sorted(k % 50 for k in range(100))
    assert sum(a == b for a, b in zip(got, got[1:], strict=False)) < 10


@pytest.mark.skipif(not importlib.util.find_spec("corpus_pipeline"), reason="the pipeline script isn't there")
def test_pipeline_runs_on_odd_tables(spark, data_root):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/odd")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert docs.count() > 0


def test_a_weight_moves_documents_only_within_its_subtree(spark):
    """Shares follow the weights at every level, and a heavier rack leaves the others' documents apart."""
    tree = {"a": {"r": {0: 1.0, 1: 3.0}, "s": {2: 2.0}}, "b": {"t": {3: 2.0}, "u": {4: 4.0, 5: 0.0}}}
    heavier = {"a": tree["a"], "b": {"t": {3: 2.0}, "u": {4: 4.0, 5: 3.0}}}
    keys = spark.range(6000).select("id", sharding.place(F.col("id"), tree).alias("old"),
                                    sharding.place(F.col("id"), heavier).alias("new")).collect()
    for shard, weight in enumerate([1, 3, 2, 2, 4]):
        assert abs(sum(k.old == shard for k in keys) / 6000 - weight / 12) < 0.03
    moved = [(k.old, k.new) for k in keys if k.old != k.new]
    assert moved and all(new in (3, 4, 5) for _, new in moved)
