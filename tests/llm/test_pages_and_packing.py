"""Web pages, archives, URLs and packed sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from llm_texts import prose
from tokenizers import Tokenizer

from tallyspark.llm import html_text, packing, url_filter, web_archive

PAGE = """<!doctype html><head><title>no</title><style>p{}</style><body><h1>Head</h1>one<p>a <b>b</b>c<p>x &amp;<br>y
<ul><li>first<li>second<ol start=3><li>inner</ol></ul><div hidden>no</div><div style="display: none">no</div>
<table><tr><th>Name<th>Qty<tr><td>apple<td>10</table><pre>k
  v</pre>1 < 2 <script>x = "</p>"</script>"""


def test_page_is_laid_out_as_shown():
    shown = html_text.render(html_text.build_tree(PAGE))
    assert shown == "Head\n\none\n\na bc\n\nx &\ny\n\n- first\n- second\n  3. inner\n\nName   Qty\napple  10\n\nk\n  v\n\n1 < 2"


@pytest.mark.parametrize("tag", ['<a href="x"">', "<a title=Bob's>", '<a "x>', "<a x=1'/>", '<a b="1"c=\'>\'>', "<a b = '>' c=>", "<a href=/x/?a=\"b>"])
def test_stray_quotes_end_with_their_tag(tag):
    assert html_text.render(html_text.build_tree(f"one {tag}two</a> three")) == "one two three"


def test_only_the_attributes_themselves_hide_an_element():
    shown = ['title="a hidden gem"', 'data-style="display:none"', "class=hidden", 'title="style=display:none"']
    unseen = ["hidden", 'HIDDEN=""', "a=1 hidden=hidden", "style='color: red; display : none'", "style=visibility:hidden"]
    assert [html_text.render(html_text.build_tree(f"<div {x}><b>text</b></div>")) for x in shown + unseen] == ["text"] * 4 + [""] * 5


def test_cells_keep_their_paragraphs_and_lists():
    page = "<table><tr><td colspan=2>Title<tr><td><p>First.<p>Second.<ul><li>a<li>b</ul><td>side<tr><td>x<td>1<tr><td>long<td>2</table>end"
    shown = html_text.render(html_text.build_tree(page))
    assert shown == "Title\n\nFirst.\n\nSecond.\n\n- a\n- b\n\nside\n\nx      1\nlong   2\n\nend"
    inner = "<table><tr><td><table><tr><td>a<td>b<tr><td>cc<td>d</table><td>e</table>"
    assert html_text.render(html_text.build_tree(inner)) == "a   b\ncc  d\n\ne"


def test_long_cells_are_not_padded():
    page = "<table>" + f"<tr><td>{'word ' * 2000}<td>1" + "<tr><td>a<td>2" * 2000 + "</table>"
    assert len(html_text.render(html_text.build_tree(page))) < len(page)


def test_two_line_breaks_leave_a_blank_line():
    assert html_text.render(html_text.build_tree("a<br>b<br><br>c<div>d</div><br>e")) == "a\nb\n\nc\nd\n\ne"


def test_odd_pages_give_defined_text(spark):
    html = [None, "", "plain", "<p", "</div></td>x", "<td>a<td>b", "<div>" * 5000 + "deep", "<!-- a > b -->z", "<ul>loose<li>"]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string")
    rows = html_text.visible_text(pages).orderBy("page_id").collect()
    assert [r.text for r in rows] == [None, "", "plain", "", "x", "ab", "deep", "z", "loose"]


def test_archives_give_back_every_page(spark, scratch):
    html = [None, "", "<p>é\r\nWARC/1.1\r\n\r\n</p>", "same", "same", "x" * 100_000, "same"]
    rows = [(k, f"http://host{k % 2}.example/{k}" if k else None, h) for k, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = web_archive.archive_pages(pages, f"{scratch}/archives").collect()
    by_page = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found}
    assert by_page == {0: (0, "revisit", 1), 1: (0, "response", None), 2: (len(html[2].encode()), "response", None), 3: (4, "revisit", 6), 4: (4, "revisit", 6), 5: (100_000, "response", None), 6: (4, "response", None)}
    assert [(r.url_key, r.page_id) for r in found] == sorted((r.url_key, r.page_id) for r in found)
    assert web_archive.archive_pages(pages.where("false"), f"{scratch}/none").collect() == []


def test_runs_merge_in_order():
    rng = random.Random(4)
    for n in range(9):
        runs = [sorted((str(rng.randrange(20)), "", rng.randrange(9)) for _ in range(rng.randrange(12))) for _ in range(n)]
        assert list(web_archive.merge_runs(runs)) == sorted(e for r in runs for e in r)


def test_urls_follow_the_longest_rule_then_the_trees(spark):
    fixed = ["http://A.Example.NET/en/1?x", "https://example.net/de", "http://b.example.com/de/1", "http://fr.org/fr/", None, "no url", "http://notexample.com/de/1"]
    names = [f"http://{'free-bets-' if k % 2 else ''}{prose(k, 1)[0]}.example.com/en/{k}" for k in range(300)]
    pages = spark.createDataFrame(list(enumerate([*fixed, *names])), "page_id long, url string")
    rows = url_filter.judge_urls(pages, url_filter.label_by_name(pages)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows[:7]] == [("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de", "net/"), ("b.example.com", "/de/1", "example.com/de/"), ("fr.org", "/fr/", "org/fr/"), ("", "", None), ("", "", None), ("notexample.com", "/de/1", None)]
    assert [r.verdict for r in rows[:4]] == ["allow", "block", "block", "allow"]
    right = sum((r.verdict == "block") == ("free-bets" in r.host) for r in rows[7:])
    assert right >= 0.95 * len(names)
    none = url_filter.judge_urls(pages, url_filter.label_by_name(pages.where("false")))
    assert none.where("rule IS NULL AND verdict = 'block'").count() == 0


@pytest.mark.parametrize("capacity", [7, 30, 2048])
def test_packing_places_every_length_once(capacity):
    rng = np.random.default_rng(capacity)
    for size in (0, 1, 5, 60, 3000):
        counts = np.bincount(rng.integers(1, capacity + 1, size), minlength=capacity + 1)
        runs, sequences = packing.pack_lengths(counts)
        filled, placed = np.zeros(sequences, dtype=int), np.zeros_like(counts)
        for k, (length, rank, first, _) in enumerate(runs):
            end = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else counts[length]
            filled[first : first + end - rank] += length
            placed[length] += end - rank
        assert (placed == counts).all() and (filled <= capacity).all() and (filled > 0).all()
        assert sequences <= 1.25 * (counts @ np.arange(capacity + 1)) / capacity + 1


def test_packed_sequences_hold_all_tokens_in_order(spark, documents):
    texts = [None, "", "<|endoftext|> a", *(" ".join(prose(s, s * s)) for s in range(25)), "word\n" * 3000]
    docs = documents(texts)
    placed = packing.pack_documents(docs, length=256).checkpoint()
    sequences = {r.sequence_id: r.ids for r in packing.assemble_sequences(docs, placed).collect()}
    assert all(0 < len(ids) <= 256 for ids in sequences.values())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    back = {k: [] for k in range(len(texts))}
    for r in placed.orderBy("doc_id", "piece").collect():
        assert r.start == len(back[r.doc_id]) and (r.length == 256 or r.piece == 0)
        back[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
    assert all(ids == [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 0] for k, ids in back.items())
    assert packing.pack_documents(docs.where("false")).collect() == []
