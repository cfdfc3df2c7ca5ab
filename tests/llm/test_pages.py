"""Page operators on made-up pages."""

import random
import re

from corpusrank.llm import html_text, url_filter

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title {0}</h1><p>First  <b>bold</b>&amp; more {0}<p>Second<br>line {0}</p><aside>Side</aside>
<form>Your mail</form><p>Read our rules</p><div>Own {0}</div><script>x</script></article>
<div id="comments"><p>Nice!</p></div><footer>&copy; us</footer></body>"""


def test_main_text(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(4)]
    rows += [(10, None, None), (11, "x", ""), (12, "http://b.example/", "plain <i>text</i>"), (13, "http://b.example/", "<p>unclosed <b>text")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in html_text.extract_pages(pages).collect()}
    # "Read our rules" stands on every page of the host, but in the article.
    assert found[1] == "Title 1\nFirst bold& more 1\nSecond line 1\nRead our rules\nOwn 1"
    assert [found[i] for i in (10, 11, 12, 13)] == ["", "", "plain text", "unclosed text"]


def test_template_of_pages_without_an_article(spark):
    page = "<body><nav><ul><li>Home</li><li>News</li></ul></nav><h1>{0}</h1><div><p>Text {0}</p></div><section>Read our rules</section></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(4)] + [(i, f"http://copies.example/{i}", page.format(0)) for i in range(4, 8)]
    found = {r.page_id: r.text for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "1\nText 1"
    # One page under four addresses does not tell what belongs to the template.
    assert found[5] == "0\nText 0\nRead our rules"


def test_template_after_a_very_long_page(spark):
    page = "<body>{0}<section>Read our rules</section></body>"
    body = lambda i: "".join(f"<h2>Head {i} {k}</h2><p>Text {i} {k}</p>" for k in range(1500 if i == 0 else 2))
    rows = [(i, f"http://a.example/{i}", page.format(body(i))) for i in range(4)]
    found = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert len(found) == 4 and not any("Read our rules" in r.text for r in found)


def test_captions_are_text_of_the_article():
    page = "<article><p>One</p><figure><img src='x'><figcaption>A mill in 1900</figcaption></figure><p>Two</p></article>"
    assert html_text.main_text(page) == "One\nA mill in 1900\nTwo"


def test_text_goes_on_after_a_marked_element_in_the_line():
    page = """<article><p>One <span class="ad">Buy <span>this</span> now</span> two <a class="share" href="#">Share</a>three.</p>
    <span class="comments-link">5 comments</span><p>Four <a class="share">Share<p>Five</p></article>"""
    assert html_text.main_text(page) == "One two three.\nFour\nFive"


def test_names_that_only_mention_an_aside_keep_their_text():
    page = """<div class="layout with-sidebar"><div class="site has-nav"><article><p>One</p><section id="search-algorithms">Two</section>
    <p class="notice-of-copyright">Three</p><div class="site-search top">Find</div><div class="main ad">Buy</div></article></div></div>"""
    assert html_text.main_text(page) == "One\nTwo\nThree"


def test_a_teaser_does_not_replace_the_page():
    page = "<main><p>The page's own long text, in several words.</p><article>Read on</article></main>"
    assert html_text.main_text(page) == "The page's own long text, in several words.\nRead on"


def test_one_odd_page_leaves_the_template_as_it_is(spark):
    page = "<body><h1>{0}</h1><div><p>Text {0}</p></div>{1}<section>Read our rules</section></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<h2>More</h2><div>Of it</div>" * (i % 4))) for i in range(50)]
    rows += [(50, "http://a.example/lost", "<body><h1>Not found</h1></body>"), (51, "http://a.example/empty", "<i></i>")]
    rows += [(52, "http://b.example/", "<p>Alone</p>"), (53, None, "<p>No address</p>")]
    for partitions, large_hosts in ((1, 500), (7, 500), (7, 1), (3, 2)):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
        found = {r.page_id: r.text for r in html_text.extract_pages(pages, large_hosts=large_hosts).collect()}
        assert len(found) == len(rows) and found[52] == "Alone" and found[53] == "No address"
        assert found[48] == "48\nText 48" and found[49] == "49\nText 49\nMore\nOf it"
        assert found[50] == "Not found" and not any("rules" in text for text in found.values())


def test_no_pages(spark):
    assert html_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def stream(paths, text=None):
    return html_text.template_stream([(p, text or p, False) for p in paths])


def test_repeated_groups_stand_once():
    slots = stream("abcbcbcdd")
    assert "".join(s.path for s in slots) == "abcd" and [s.text for s in slots] == ["a", None, None, None]
    assert "".join(s.path for s in stream("habab" * 400)) == "hab"


def test_alignment_makes_slots_optional_or_variable():
    pages = [html_text.template_stream([("h", "Title", False), ("p", t, False), *extra])
             for t, extra in (("a", []), ("b", [("x", "ad", False)]), ("c", []))]
    wrapper = []
    for page in pages:
        wrapper = html_text.align(wrapper, page)
    assert [(s.path, s.lead, s.pages) for s in wrapper] == [("h", 3, 3), ("p", 1, 3), ("x", 1, 1)]


def test_alignment_against_a_plain_one():
    draw = random.Random(3)
    for _ in range(300):
        a, b = ([html_text.Slot(p, None, 0, 1) for p in draw.choices("abcdefghijkl", k=draw.randint(0, 12))] for _ in range(2))
        pairs = html_text.matching_slots(a, b)
        assert all(a[i].path == b[k].path for i, k in pairs)
        assert all(i < j and k < m for (i, k), (j, m) in zip(pairs, pairs[1:]))
        merged = html_text.align(a, b)
        assert len(merged) == len(a) + len(b) - len(pairs)
        for side in (a, b):
            rest = iter(merged)
            assert all(any(s.path == m.path for m in rest) for s in side)
        if len({s.path for s in a}) == len(a) and len({s.path for s in b}) == len(b):
            best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, s in enumerate(a):
                for k, t in enumerate(b):
                    best[i + 1][k + 1] = best[i][k] + 1 if s.path == t.path else max(best[i][k + 1], best[i + 1][k])
            assert len(pairs) == best[-1][-1]


def test_site_rules(spark):
    urls = ["http://a.org/x", "http://EXAMPLE.org/en/12?q", "http://b.example.org/es/", "http://example.org/e", "https://x.com/fr/a#b",
            "x.com/de/", None, "http://x.com/de/1", "http://notexample.net/", "http://best-casino.net/", "http://a.org", "http://a.org/x"]
    rules = url_filter.site_rules(spark, [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                                          ("com/fr/", "allow"), ("com/de/", "block")]).union(url_filter.host_word_rules(spark))
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, token string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block") and found[6] == ("", "", None, "allow") == found[5]
    assert [found[i][2:] for i in (0, 2, 3, 4, 7, 8, 9, 10, 11)] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block"),
        (None, "allow"), (None, "block"), (None, "allow"), ("org/", "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def plain_verdict(url, rules):
    """Host, path, rule and verdict by trying every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path, host = re.split("[?#]", rest[len(host):])[0], re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [(-len(rule), rule, action) for rule, action in rules
            if f".{host}".endswith("." + rule[:rule.index("/")]) and path.startswith(rule[rule.index("/"):])]
    return (host, path, *(min(fits)[1:] if fits else (None, "allow")))


def test_site_rules_against_trying_each(spark):
    draw = random.Random(9)
    name = lambda: draw.choice(["a", "b", "ab", "a-b", "org", "B"])
    host = lambda: ".".join(name() for _ in range(draw.randint(1, 3)))
    path = lambda: "".join("/" + draw.choice(["a", "ab", "b.c", "", "é", "a_b"]) for _ in range(draw.randint(0, 3)))
    rules = sorted({(f"{host().lower()}{path() or '/'}", "block") for _ in range(60)})
    rules = [(rule, draw.choice(["allow", "block"])) for rule, _ in rules]
    urls = [f"{draw.choice(['http', 'HTTPS'])}://{host()}{path()}{draw.choice(['', '?q=/a/b', '#/a', '?u=x://a.org/b'])}" for _ in range(400)]
    urls += [None, "", "a.org/b", "://", "://a", "http:///a/b", "http://a.org:80/a"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), url_filter.site_rules(spark, rules))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert found.where("rule is not null").count() > 50
