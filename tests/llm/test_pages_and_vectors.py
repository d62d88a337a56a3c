"""Web archives, page texts and vector search on small made-up rows."""

import base64
import hashlib
import time

import numpy as np
import pytest
import zstandard

from changeloom.llm.page_text import extract_main_text, main_text
from changeloom.llm.vector_search import cosines, nearest_vectors
from changeloom.llm.warc import DICTIONARY_MAGIC, read_archives, write_archives
from changeloom.session import new_work_dir


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://a.example/{i}\r\nX: 1", f"<html><p>page {i % 150} {'text ' * 80}</p></html>") for i in range(300)]
    rows += [(900, None, None), (901, "", ""), (None, "http://b.example/é", "\x00é"), (902, None, "x" * 200000)]
    rows += [(-5, None, "below zero"), (7_000, None, "below zero"), (-2 ** 63, None, "least"), (2 ** 63 - 1, None, "least")]
    return spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")


def test_archives_hold_every_page(spark, pages):
    path = new_work_dir(spark, "archives")
    write_archives(pages, path)
    got = read_archives(spark, path).collect()
    expected = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert len(got) == len(expected)
    full = {r.page_id: bytes(r.payload) for r in got if r.record_type == "response"}
    for r in got:
        payload = expected[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert full[r.page_id if r.record_type == "response" else r.refers_to] == payload
        if r.record_type == "revisit":
            assert r.refers_to == min(i for i, p in expected.items() if i is not None and p == payload) < r.page_id


def test_archive_files_are_plain_zstandard_after_the_dictionary(spark, pages):
    path = new_work_dir(spark, "archives")
    write_archives(pages, path)
    for row in spark.read.format("binaryFile").load(path).collect():
        content = bytes(row.content)
        assert int.from_bytes(content[:4], "little") == DICTIONARY_MAGIC
        size = int.from_bytes(content[4:8], "little")
        known = zstandard.ZstdCompressionDict(content[8:8 + size]) if size else None
        reader = zstandard.ZstdDecompressor(dict_data=known).stream_reader(content[8 + size:], read_across_frames=True)
        assert reader.read().startswith(b"WARC/1.1\r\n")


def test_no_pages_and_short_payloads(spark, pages):
    path = new_work_dir(spark, "archives")
    write_archives(pages, path, min_payload=1_000_000)
    assert read_archives(spark, path).filter("record_type = 'revisit'").count() == 0


PAGE = """<!DOCTYPE html><head><title>No</title><script>var t="</p>";</script></head><body>
<nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">Accept</div>
<article><h1>A &amp;amp; B</h1><p>One <b>bo</b>ld<br>line&nbsp;two<p>Three<form>Mail <input></form>
<div class="tags">%s</div><section id="comments"><p>First!</p></section></article>
<aside>More</aside><footer>&copy; Us</footer></body>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE % "") == "A &amp; B One bold line two Three"
    assert main_text("") == main_text("<p>") == main_text("<nav>x") == ""
    assert main_text("plain <i>te</i>xt") == "plain text"
    assert main_text("<ul><li>a<li>b</ul></b></div>" + "<div>" * 3000 + "c") == "a b c"


def test_no_page_is_lost_to_an_open_head_or_a_form():
    assert main_text("<head><title>T</title><body><p>Text one.</p></body>") == "Text one."
    assert main_text("<head><title>T</title><meta x><p>Text one.") == main_text("<head><title>T</title>Text one.") == "Text one."
    assert main_text("<form><article><p>Text</p></article><button>Go</button></form>") == "Text"
    assert main_text("<form><p>All of the text</p><select><option>1</select></form>") == "All of the text"


def test_deeply_nested_elements_take_linear_time():
    began = time.time()
    assert main_text("<div>" * 100_000 + "deep" + "</div>" * 100_000) == "deep"
    assert time.time() - began < 20


def test_names_never_skip_the_article():
    assert main_text('<div class="with-sidebar"><article class="post comments-open">Text</article></div>') == "Text"
    assert main_text('<div class="sidebar">Links<main id="search"><p>Text</p></main></div>') == "Text"
    assert main_text('<main><div class="comments"><article class="promo">Text</article></div></main>') == "Text"
    assert main_text('<div class="has-banner">Text<div class="big Banner"><ul><li>Buy</ul></div></div>') == "Text"
    replies = '<div id="comments"><article>Reply</article></div>'
    assert main_text(f"<article>Text{replies}</article>{replies}") == "Text"


def test_recurring_subtrees_are_deleted_per_host(spark):
    def page(i):
        return f"<body><div>Read our other stories</div><div>Story {i} {'word ' * 20}</div><p>End {i}</p></body>"

    rows = [(i, f"https://Site.example/{i}", page(i)) for i in range(40)]
    rows += [(100, "https://other.example/", page(100)), (101, None, None)]
    rows += [(200 + i, "https://copies.example/", page(7)) for i in range(30)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    texts = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert len(texts) == len(rows)
    assert all(texts[i].text.startswith(f"Story {i}") for i in range(40))
    assert texts[100].text.startswith("Read our") and texts[101].text == "" and texts[101].n_chars == 0
    assert "Story 7" in texts[200].text


def test_templates_on_few_pages_of_a_large_host(spark):
    notice = "<div>Closed on Monday</div>"
    rows = [(i, f"https://site.example/{i}", f"{notice if i < 12 else ''}<p>Story {i} {'word ' * 20}</p>")
            for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert all(r.text.startswith("Story") for r in extract_main_text(pages).collect())


def test_copies_of_an_article_are_no_template(spark):
    sections = "".join(f"<section>Part {k} {'word ' * 20}</section>" for k in range(3))
    rows = [(i, f"https://site.example/{i}", f"<article>{sections}</article><p>{i}</p>") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {main_text(sections)}


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(8)
    data = rng.standard_normal((1500, 16)).astype(np.float32)
    data[200:700] = data[200]  # one vector on a third of the rows
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] + [1.0] * 15), (2003, [None] + [1.0] * 15),
           (2004, [1.0] * 3), (2005, [float("inf")] + [1.0] * 15), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 1500, 50))
    hits = 0
    for q, got in found.items():
        scores = cosines(data.astype(np.float64), data[q].astype(np.float64))
        best = [i for _, i in sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]]
        hits += len(set(best) & {v for v, _ in got.values()})
        assert sorted(got) == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(scores[v], abs=1e-12) for v, score in got.values())
    assert hits >= 0.9 * 5 * len(found)
    assert [found[250][k][0] for k in range(1, 6)] == [200, 201, 202, 203, 204]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
