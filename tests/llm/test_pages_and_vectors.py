"""Web archives, page texts and vector links on small made-up rows, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from evmart.llm.page_text import main_text, page_lines, without_shared
from evmart.llm.vector_dedup import vector_links
from evmart.llm.warc import archived_pages, read_archives, write_archives

PAGES = "page_id long, url string, html string, digest string"


def test_archives_give_back_every_payload(spark, scratch):
    texts = [None, "", "short", "short", "é字" * 9000, "x" * 200, "x" * 200, "0\r\n\r\nWARC/1.1\r\n" * 50]
    pages = spark.createDataFrame([(i, f"http://a.x/{i} b" if i else None, text, "own") for i, text in enumerate(texts)], PAGES)
    write_archives(pages, f"{scratch}/warc", segment=1000, per_file=7)
    payloads = {int(r["page_id"]): bytes(r["payload"]).decode() for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert payloads == {i: "" if i == 6 else text or "" for i, text in enumerate(texts)}
    found = {int(r["page_id"]): r for r in archived_pages(spark, f"{scratch}/warc").collect()}
    assert [found[i]["payload_bytes"] for i in range(8)] == [len((text or "").encode()) for text in texts]
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {6: "5"}


def test_repeated_pages_have_records_of_their_own(spark, scratch):
    long, short = "é字" * 5000, "short"
    rows = [(1, long), (1, long), (2, long), (3, short), (3, short), (3, "another text"), (4, None), (None, long), (None, long), (None, short)]
    pages = spark.createDataFrame([(i, None, html, "own") for i, html in rows], PAGES)
    write_archives(pages, f"{scratch}/warc", segment=1000)
    found = archived_pages(spark, f"{scratch}/warc").collect()
    expected = sorted((str(i), len((html or "").encode())) for i, html in rows)
    assert sorted((str(r["page_id"]), r["payload_bytes"]) for r in found) == expected
    assert sorted(str((r["page_id"], r["refers_to"])) for r in found if r["record_type"] == "revisit") == sorted(map(str, [("1", "1"), ("2", "1"), (None, "1"), (None, "1")]))
    write_archives(pages.where("false"), f"{scratch}/none")
    assert archived_pages(spark, f"{scratch}/none").isEmpty()


def test_articles_lose_furniture_and_other_pages_what_they_share(spark):
    rows = [
        (1, "http://a.x/1", "<div>Menu</div><div>one text</div><div>Foot</div>"),
        (2, "https://a.x/2?q", "<div>Menu</div><p>two</p><div>Foot</div>"),
        (3, "http://b.x/", "<p>Menu</p>alone"),
        (4, None, None),
        (5, "http://a.x/3", '<nav>n</nav><article>x<b>y</b><p>z &amp; &lt;w&gt;</p><div class="user-comments">no</div></article><footer>q'),
        (6, "http://a.x/3", ""),
    ]
    pages = spark.createDataFrame([(*row, "own") for row in rows], PAGES)
    found = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert found == {1: "one text", 2: "two", 3: "Menu alone", 4: "", 5: "xy z & <w>", 6: ""}
    assert len(without_shared(list("abcbdab"), list("bdcaba"))) == 3  # the longest common subsequence has four letters
    assert main_text(pages.where("false")).isEmpty()


def test_copies_of_a_page_keep_their_text(spark):
    def page(text, seen=""):
        return f"<div>Menu</div><div>{text}</div><div>{seen}</div><div>Foot</div>"

    long = "a long article that is served under several addresses " * 3
    urls = {
        "http://a.x/1": page("one text"), "http://a.x/1?from=mail": page("one text"), "http://a.x/2": page("two"),
        "http://b.x/1?a": page(long, "1"), "http://b.x/1?b": page(long, "2"), "http://b.x/1?c": page(long, "3"), "http://b.x/2": page("two"),
        "http://c.x/1": page("only"), "http://c.x/2": page("only"),
    }
    pages = spark.createDataFrame([(i, url, html, "own") for i, (url, html) in enumerate(urls.items())], PAGES)
    texts = [r["text"] for r in main_text(pages).orderBy("page_id").collect()]
    assert texts == ["one text", "one text", "two", *(f"{long}{n}" for n in (1, 2, 3)), "two", "Menu only Foot", "Menu only Foot"]


def test_names_hide_furniture_but_no_article():
    shown = [
        '<article class="post has-comments">text</article>',
        '<main class="no-sidebar">text</main>',
        '<main id="header">text</main>',
        '<div class="content with-sidebar"><article>text</article></div>',
        '<div class="sidebar"><article>text</article></div>',
        '<div class="content with-sidebar">text</div>',
        '<article>text<div class="comments"><article>no</article></div></article>',
        '<article>text</article><div id="comments"><article>no</article></div>',
        '<article>text<p class="ad">no</p><p class="share-buttons">no</p><p class="big site-header">no</p></article>',
    ]
    assert [page_lines(html)[0] for html in shown] == [["text"]] * len(shown)


def test_elements_without_end_tags_end_where_the_next_begins():
    pages = {
        '<article><p>a<p class="ad">no<p>text</article>': ["a", "text"],
        '<article><ul><li>a<li class="ad"><b>no<p>no<li>text<ul><li>inner</ul>more</ul></article>': ["a", "text", "inner", "more"],
        '<article><p class="ad">no<div>text</div><table><tr><td class="ad">no<td>b<tr><th>c</table></article>': ["text", "b", "c"],
        '<article><dl><dt class="ad">no<dd>text</dl><div class="ad"><p>no<p>no</div>end</article>': ["text", "end"],
    }
    assert {html: page_lines(html)[0] for html in pages} == pages


def brute_force_links(ids, points):
    """n_links and the smallest linked id of every vector, from all pairs."""
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.array(ids)
    while True:
        least = np.array([label[row].min() for row in linked])
        if (least == label).all():
            return linked.sum(1) - 1, label
        label = least


@pytest.mark.parametrize("size", [3, 16, 64])
def test_vectors_link_as_by_brute_force(spark, size):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(900, size))
    # Links of random direction, some in chains, most vectors without any.
    points = np.concatenate([centres, centres[:300] + draw.normal(size=(300, size)) * 0.2, centres[:200] + draw.normal(size=(200, size)) * 0.3])
    points[5] = points[4]
    ids = [*range(len(points) - 2), 7, 7]  # one id in three rows
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] * size, [1.0, 2.0], [2.0, 4.1], [5.0]]
    rows = [(i, p if p is None else list(p), 0) for i, p in [*zip(ids, points.tolist()), *enumerate(odd, 5000)]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies int")
    found = sorted(map(tuple, vector_links(vectors, list_rows=30).collect()))
    expected = [(i, *map(int, row)) for i, row in zip(ids, zip(*brute_force_links(ids, points)))]
    expected += [(5000 + i, int(i in (5, 6)), 5005 if i == 6 else 5000 + i) for i in range(len(odd))]
    assert sum(n for _, n, _ in expected) > 300 and found == sorted(expected)
    assert vector_links(vectors.where("false")).isEmpty()
