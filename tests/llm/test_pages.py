"""Page texts and URL rules on invented pages."""

import time

import pytest

from marketflow.llm.html_text import extract_text, learned_tree, main_text
from marketflow.llm.url_rules import build_trie, judge_urls, longest_rule, split_url

PROSE = "Some plain words that tell a story without any link in it. " * 4


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("plain words", "plain words"), ("<p>a<b>b</b>&nbsp;\n c &lt;i&gt; &amp", "ab c <i> &"),
    ("<script>var t='</p>';</script><style>p{}</style><!-- <p>no</p> --><article><h1>T</h1><p>one<p>two</article>", "T\none\ntwo"),
    ("<article><p>x <a href='/y'>linked words only here</a></p><div class='user-comments'><p>me too</p></div></article>", "x linked words only here"),
    (f"<nav><a>Home</a></nav><header>Site</header><main><p>{PROSE}</p></main><aside>more</aside><form>Name</form><footer>c</footer>", PROSE.strip()),
    (f"<div><a>One</a></div><div><a>Two</a></div><div><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p></div>", f"{PROSE.strip()}\nYes.\n{PROSE.strip()}"),
    ("<article>a < b<script>never closed", "a < b"),
])
def test_main_text(html, text):
    assert main_text(html, learned_tree()) == text


@pytest.mark.parametrize("html", [
    f"<article><h2 id='related-work'>Title</h2><p>{PROSE}</p></article>",
    f"<article><div class='article-header'><h1>Title</h1></div><p>{PROSE}</p><div class='share'>Share it</div></article>",
    f"<nav><a>Home</a></nav><div class='content has-sidebar'><h1>Title</h1><p>{PROSE}</p></div><div class='sidebar'>Find more</div>",
    f"<form><a>Home</a><h1>Title</h1><p>{PROSE}</p></form>", f"<div class='comments-list'><h1>Title</h1><p>{PROSE}</p></div>",
    f"<article><h1>Title</h1><div class='widget'><p>{PROSE}</p></div></article>",
])
def test_names_of_wrappers_lose_no_article_text(html):
    assert main_text(html, learned_tree()) == f"Title\n{PROSE.strip()}"


@pytest.mark.parametrize("foreign", [
    "<p class='ad'>Buy {0}", "<ul><li class='comment'><p>I say {0}</p></ul>", "<table><tr><td class='notice'>Note {0}<td> </table>",
    "<section class='comments'><article><p>I say {0}</p></article></section>", "<article class='comment'>I say {0}</article>",
])
def test_adverts_notices_and_comments_go_wherever_they_stand(foreign):
    # Made-up adverts and comments.
    page = f"<article><div class='header'><h1>Title</h1></div><p>{PROSE}{foreign.format(PROSE)}<p>{PROSE}<ul><li>One<li>Two</ul></article>"
    assert main_text(page, learned_tree()) == f"Title\n{PROSE.strip()}\n{PROSE.strip()}\nOne\nTwo"


@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize("size", [10, 48, 60, 300])
@pytest.mark.parametrize("part", [
    "<form><p>{}</p></form>", "<div class='sidebar'>{}</div>", "<div class='footer'><p>{}</p></div>", "<div id='site-menu'>{}</div>", "<div class='ad-box'>{}</div>",
])
def test_named_parts_go_whatever_their_size(article, size, part):
    part = part.format("stay with us " * (size // 3))
    text = f"<h1>Title</h1><p>{PROSE}</p>{{}}<p>{PROSE}</p>"
    wanted = f"Title\n{PROSE.strip()}\n{PROSE.strip()}"
    assert main_text(article.format(text.format(part)), learned_tree()) == wanted
    assert main_text(article.format(text.format("")) + part, learned_tree()) == wanted


@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
def test_adverts_within_a_paragraph_go_and_linked_paragraphs_stay(article):
    # A made-up advert.
    page = f"<h1>Title</h1><p>One <span class='ad'>Buy <b>now</b> <a href='/x'>here</a></span>two {PROSE}</p><p><a href='/y'>A whole line that is a link</a></p><p>{PROSE}</p>"
    wanted = f"Title\nOne two {PROSE.strip()}\nA whole line that is a link\n{PROSE.strip()}"
    assert main_text(article.format(page), learned_tree()) == wanted


def test_pages_built_of_widgets_keep_their_text():
    widgets = "".join(f"<div class='page-widget'><p>{PROSE}</p></div>" for _ in range(5))
    page = f"<div class='menu'><a>Home</a></div><h1>Title</h1>{widgets}<div class='footer'>Write to us at any time</div>"
    assert main_text(page, learned_tree()) == "\n".join(["Title", *[PROSE.strip()] * 5])


@pytest.mark.parametrize("piece", [
    "<a ", "<a<", "<a '", '<a "', "<a '\"", "<div>", "<li>", "<td></td>", "</b></i></div>", "<!", "<!--", "&", "<p class='", "<script", "<a b=c ", "<div><li></p>",
])
def test_malformed_pages_take_linear_time(piece):
    page = "<table><td><table>" + "<div>" * 20_000 + piece * (1_000_000 // len(piece)) + "</ul>" * 20_000
    start = time.process_time()
    main_text(page, learned_tree())
    assert time.process_time() - start < 20


def test_extracted_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<article>é\U0001f600</article>", "old")], "page_id long, html string, text string")
    assert sorted(extract_text(pages, "html", ["page_id", "text"]).collect()) == [(1, "", 0), (2, "é\U0001f600", 2)]
    assert extract_text(pages.limit(0), "html", []).count() == 0


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("allow", "a.org/x"), ("block", "a.org/x")]


@pytest.mark.parametrize(("url", "rule"), [
    ("http://x.net/", "net/"), ("http://NET/a/b", "net/"), ("http://x.net", None), ("http://www.example.net/en/1?q#f", "example.net/en/"),
    ("http://www.example.net/en", "net/"), ("http://badexample.net/en/", "net/"), ("https://example.com/de/", "example.com/de/"),
    ("https://example.com/den/", None), ("x.net/", None), ("", None), (None, None), ("http://b.a.org/xyz/1", "a.org/x"), ("http://q.net?/en/", None),
])
def test_longest_rule_against_all_rules(url, rule):
    host, path = split_url(url)
    fits = lambda r: (f".{host}").endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])
    assert rule == max((r for _, r in RULES if fits(r)), key=len, default=None)
    found = longest_rule(build_trie(RULES), host, path)
    assert (found and found[0]) == rule
    if rule == "a.org/x":
        assert found[1] == "block"


def test_judged_columns(spark):
    pages = spark.createDataFrame([(1, "HTTP://A.Net/En/?x", 0), (2, None, 0)], "page_id long, url string, host int")
    found = judge_urls(pages, "url", ["page_id", "host"], RULES, default="block")
    assert sorted(found.collect()) == [(1, "a.net", "/En/", "net/", "block"), (2, "", "", None, "block")]
