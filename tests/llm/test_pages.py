"""Page text and URL verdicts on made-up pages."""

from postlens.llm.html_text import extract_pages, main_text
from postlens.llm.url_filter import judge_urls

LONG = "The river rose in the night, and by morning, the lower fields were under water again."


def test_article_without_its_frame():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice"><p>{LONG} We use cookies.</p></div><article><h1>High&nbsp;water</h1><p>{LONG}<p>Short &amp; <b>bold</b>
      line.<br>Next.</p><ul><li>One</li><li>Two</li></ul><form><p>Sign up</p></form><script>if (a < b) "</p>"</script></article>
      <section id="comments"><p>{LONG}</p></section><aside>{LONG}</aside><footer>End</footer></body></html>"""
    assert main_text(page) == f"High water\n{LONG}\nShort & bold line. Next.\nOne\nTwo"


def test_article_found_by_points():
    page = f'<body><div><a href=1>{LONG}</a></div><div><div><p>{LONG}</p><p>{LONG}</p><p>As.</p></div></div><div class="sidebar">x</div></body>'
    assert main_text(page) == f"{LONG}\n{LONG}\nAs."


def test_attribute_values_are_not_names():
    article = f"<p>{LONG}</p><p>{LONG}</p>"
    whole = f"{LONG}\n{LONG}"
    assert main_text(f'<div style="overflow:hidden">{article}</div>') == whole
    assert main_text(f'<div><p title="the hidden valley">{LONG}</p><p data-class="ad" alt="class=ad">{LONG}</p></div>') == whole
    assert main_text(f'<div><p>See <a style="overflow:hidden" href=x>this</a> now.</p>{article}</div>') == f"See this now.\n{whole}"
    assert main_text(f'<div><p hidden>Not shown.</p><p HIDDEN="">Nor this.</p><p aria-hidden="true">Nor this.</p>{article}</div>') == whole


def test_only_whole_class_names_count():
    article = f"<p>{LONG}</p><p>{LONG}</p>"
    whole = f"{LONG}\n{LONG}"
    for name in ("navy", "commentary", "post category-social", "adverb", "share-price-story"):
        assert main_text(f'<div><div class="{name}">{article}</div></div>') == whole
        assert main_text(f'<div><p class="{name}">{LONG}</p><p>{LONG}</p></div>') == whole
    for name in ("site-footer", "ad", "AD-slot-3", "cookie_banner", "wide comments-section"):
        assert main_text(f'<div>{article}<div class="{name}"><p>{LONG}</p></div></div>') == whole
    # The only text of a page is its article, whatever it is called.
    assert main_text(f'<body class="x"><div class="widget">{article}</div></body>') == whole


def test_dropped_elements_end_where_they_close():
    assert main_text(f'<p>a <span class="ad">b <span>c</span> LEAK <span/></span></span> {LONG}</p>') == f"a {LONG}"
    assert main_text(f'<div><p>{LONG}</p><div class="ad">b <div>c</div> LEAK</div></div>') == LONG


def test_pages_of_the_tables_give_their_article(spark, data_root):
    import re
    from html import unescape

    def plain(page):
        """The article element's lines, by plain replacement."""
        article = re.search(r"<article[^>]*>(.*?)</article>", page or "", re.DOTALL)
        blocks = re.split(r"</?(?:p|h\d|div|ul|li|table|tr|td|section|blockquote|pre)\b[^>]*>", article[1]) if article else []
        return [" ".join(unescape(re.sub("<[^>]+>", "", re.sub("<br[^>]*>", " ", x))).split()) for x in blocks]

    rows = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    pages = {r.page_id: r.html for r in rows.collect()}
    for r in extract_pages(rows).collect():
        assert r.text == "\n".join(line for line in plain(pages[r.page_id]) if line)


def test_odd_pages(spark):
    pages = [(1, None, None), (2, "u", ""), (3, "u", "plain"), (4, "u", "<p>open <a href='x"), (5, "u", "<!-- no end"), (5, "u", "<b>x</b>y")]
    found = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in found][:3] == ["", "", "plain"] and found[2].n_chars == 5
    assert found[4].text == "" and found[5].text == "xy"


def test_rules_and_templates(spark):
    urls = ["https://A.example.com/en/1?x", "http://www.example.com/en/2", "http://b.com/x#y", "http://c.net/es/5", "http://c.net", None, "no scheme",
            "http://d.org/p/7.html"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    by_id = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert by_id == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        2: ("b.com", "/x", "com/", "allow"), 3: ("c.net", "/es/5", "net/es/", "block"), 4: ("c.net", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("d.org", "/p/7.html", None, "allow")}


def test_templates_follow_the_labels_of_their_host(spark):
    urls = [f"http://bad.net/es/{i}" for i in range(40)] + ["http://bad.net/pt/1", "http://good.org/pt/1"]
    found = {r.host + r.path: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert found["bad.net/pt/1"] == "block" and found["good.org/pt/1"] == "allow"


def test_templates_are_as_deep_as_the_rules(spark):
    rules = (("block", "site.org/a/b/c/ads/"), ("allow", "site.org/a/b/c/news/"))
    urls = [f"http://site.org/a/b/c/{part}/{i}" for part in ("ads", "news") for i in range(40)]
    urls += ["http://site.org/a/b/c/ads", "http://site.org/a/b/c/news"]
    found = {r.path: (r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert found["/a/b/c/ads"] == (None, "block") and found["/a/b/c/news"] == (None, "allow")
