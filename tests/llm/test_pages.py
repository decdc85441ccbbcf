"""Archives, main text and address rules on made-up pages."""
import base64
import fnmatch
import hashlib
import random

import pytest

from nimbuspark.llm import main_text, url_filter, web_archive
from nimbuspark.llm.labelled_pages import labelled_pages

PAGES = "page_id long, url string, html string"


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 3)
    monkeypatch.setattr(web_archive, "FOUND_ROWS", 5)
    rows = [(i, f"http://{'abc'[i % 3]}.example.com/{i // 4}", f"<p>é {i % 7}\r\n\r\n</p>" * (i % 5)) for i in range(60)]
    rows += [(60, None, None), (60, None, None), (None, "no address", "<p>é 1\r\n\r\n</p>"), (61, "http://x/\r\ny", "\x00")]
    pages = spark.createDataFrame(rows, PAGES)
    captures = web_archive.write_archives(pages, str(tmp_path / "warc"))
    shards = web_archive.write_index(captures, str(tmp_path / "warc"))
    found = web_archive.find_pages(pages, shards).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert sorted((str(r["page_id"]), r["payload_digest"]) for r in found) == sorted((str(i), digest(h)) for i, _, h in rows)
    content = {r["payload_digest"]: bytes(r["payload"]).decode() for r in found if r["record_type"] == "response"}
    assert content == {digest(h): h or "" for _, _, h in rows}
    largest = {digest(h): max(i for i, _, other in rows if i is not None and digest(other) == digest(h)) for _, _, h in rows}
    for r in found:
        leads = r["record_type"] == "response"
        assert r["refers_to"] == (None if leads else largest[r["payload_digest"]])
        assert not leads or r["page_id"] == largest[r["payload_digest"]]
        assert r["payload_bytes"] == len(content[r["payload_digest"]].encode())
    one = web_archive.find_pages(spark.createDataFrame([("http://a.example.com/3",), ("http://none/",)], "url string"), shards).collect()
    assert sorted(r["page_id"] for r in one) == [i for i, u, _ in rows if u == "http://a.example.com/3"]


def test_no_pages_give_no_records(spark):
    assert web_archive.archived(spark.createDataFrame([], PAGES)).collect() == []
    assert main_text.extract_pages(spark.createDataFrame([], PAGES)).collect() == []
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES)).collect() == []


def test_main_text_of_pages_never_seen():
    field = main_text.trained_field()
    right = total = 0
    for html, labels in labelled_pages(100, seed=77):
        blocks = main_text.leaf_blocks(html)
        assert len(blocks) == len(labels)
        found = field.decode([main_text.block_features(*block) for block in blocks])
        right, total = right + sum(a == b for a, b in zip(found, labels)), total + len(labels)
    assert right / total > 0.97


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""),
    ("<nav><a href='/a>b'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three&nbsp;<b>f</b>our.<p>Last.</article><footer>&copy; x</footer>",
     "A & B\nOne two three four.\nLast."),
    ("<script>var a='</p>';</script><article><!-- no --><p>Yes.</p></span></article><div class=comments><p>Nice one.</p></div>", "Yes."),
])
def test_main_text_of_small_pages(html, text):
    assert main_text.main_text(html, main_text.trained_field()) == text


# Parts inside an article, written by hand, unlike the pages that the field learns from.
@pytest.mark.parametrize("part", [
    "<form><p>Some other words that readers do not want.</p></form>", "<footer>Printed in the old town by three brothers.</footer>",
    "<nav><p>Go to the harbour or to the market.</p></nav>", "<div class=comments><p>I liked the part about the boats.</p></div>",
    "<aside><p>Our shop sells warm coats.<p>Come and see.</aside>", '<div class="main-menu"><p>News, boats and weather.</p></div>',
    "<section id='reader-comments'><h3>Ann says</h3><p>It rained all day in our village too.</p></section>",
    "<script>document.write('<p>x</p>')</script>", "<div class='cookie-notice'>We keep a few crumbs of what you read.</div>"])
@pytest.mark.parametrize("open_paragraph", ["<p>Story sentence.</p>", "<p>Story sentence."])
def test_parts_inside_an_article_are_left_out(part, open_paragraph):
    html = f"<body><article>{open_paragraph}{part}<p>More of the <b>story</b> follows here.</p></article></body>"
    assert main_text.main_text(html, main_text.trained_field()) == "Story sentence.\nMore of the story follows here."


def test_elements_end_as_in_browsers():
    def texts(html):
        return [(text, "in aside" in around, "in li" in around) for text, around, _ in main_text.leaf_blocks(html)]

    assert texts("<p>a<aside><p>b<p>c</aside>d") == [("a", False, False), ("b", True, False), ("c", True, False), ("d", False, False)]
    assert texts("<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul>f") == [(t, False, t != "f") for t in "abcdef"]
    assert texts("<table><tr><td>a<td>b<tr><td><p>c</table>d") == [(t, False, False) for t in "abcd"]


def test_deeply_nested_and_unclosed_markup_ends():
    field = main_text.trained_field()
    assert main_text.main_text("<div>" * 50_000 + "<article><p>" + "word " * 50 + ".", field).startswith("word word")
    main_text.main_text("<a '" * 50_000, field)
    main_text.main_text("<!-- " * 50_000, field)


def test_labels_are_the_most_likely_ones():
    field = main_text.Field()
    r = random.Random(3)
    for _ in range(50):
        field.weights = {str(i): r.uniform(-2, 2) for i in range(7)}
        field.steps[:] = [[r.uniform(-2, 2) for _ in range(2)] for _ in range(2)]
        score = lambda labels: sum(field.weights[str(i)] * b for i, b in enumerate(labels)) + sum(
            field.steps[a, b] for a, b in zip(labels, labels[1:]))
        best = max(([n >> i & 1 for i in range(7)] for n in range(128)), key=score)
        assert field.decode([[str(i)] for i in range(7)]) == best


def test_address_rules(spark):
    urls = {
        "http://WWW.Example.com/en/a?b#c": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"), "https://a.net/es": ("a.net", "/es", None, "allow"),
        "http://net/fr/": ("net", "/fr/", "net/fr/", "block"), "http://a.com": ("a.com", "", None, "allow"),
        "//a.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://casino-1.org/": ("casino-1.org", "/", None, "block"),
        "x://y://a.net/fr/?z": ("y:", "//a.net/fr/", None, "allow"),
    }
    rows = url_filter.judge_urls(spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], PAGES)).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == list(urls.values())


def test_automaton_equals_globs_one_by_one():
    r = random.Random(8)
    globs = ["".join(r.choices(["a", "b", ".", "**"], k=r.randint(1, 12))) for _ in range(40)]
    texts = ["".join(r.choices("ab.", k=r.randint(0, 12))) for _ in range(300)]
    fits = url_filter.RuleAutomaton([url_filter.Rule(g, "block") for g in globs]).match(texts)
    for i, text in enumerate(texts):
        assert fits[i].tolist() == [fnmatch.fnmatchcase(text, g) for g in globs]
