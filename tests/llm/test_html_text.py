"""Made-up pages of one site, with and without an article element, and the given pages."""

import html
import re

import pytest

from daybook.llm.html_text import extract_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="home"><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div><div id=x1><b>Site slogan</b> since 1999</div>{open}<h1>Title {n}</h1>
<p>First &amp; <i>only</i><br>line {n}<p>Sec<b>ond</b>  para {n}<script>var t = "</p>";</script>
<ul><li>one {n}<li>two {n}</ul><div class="box">Like us everywhere</div><form>Your name <input></form>{close}
<div class="comments"><article>Nice read {n}</article></div><aside>Elsewhere</aside><footer>&copy; site</footer></body></html>"""


def page(n, article=True):
    return PAGE.format(n=n, open="<article>" if article else "<div>", close="</article>" if article else "</div>")


def text(n):
    return f"Title {n}\n\nFirst & only line {n}\n\nSecond para {n}\n\none {n}\n\ntwo {n}"


@pytest.mark.parametrize("article", [True, False])
def test_site_template_goes_and_the_article_stays(spark, article):
    pages = [(n, f"http://Site.org/{n}", page(n, article)) for n in range(6)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'old' AS text", "1 AS node", "2 AS host")
    assert {r["page_id"]: r["text"] for r in extract_text(df).collect()} == {n: text(n) for n in range(6)}


def test_few_or_copied_pages_make_no_template(spark):
    pages = [(n, "http://a.org/", page(1)) for n in range(9)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    want = text(1) + "\n\nLike us everywhere"
    assert {r["text"] for r in extract_text(df).collect()} == {want}


def test_labels_do_not_take_the_article_along(spark):
    """The pages are made up."""
    body = '<h2 class="section-header">Part</h2><p>Long enough to be the text.</p><figure><img><figcaption>A view</figcaption></figure><div class="share-box">Share</div>'
    want = "Part\n\nLong enough to be the text.\n\nA view"
    others = '<div class="comments"><article>A comment that is much longer than all the text of the article it was written about, and then some.</article></div>'
    pages = [
        f'<div class="content-sidebar-wrap"><main>{body}</main><div class="sidebar">Side</div></div>',
        f'<div class="no-sidebar"><div id="x"><article class="post social">{body}</article></div></div>{others}',
        f"<article>{body}</article>{others}",
        f'<div class="widget"><article>{body}</article></div><div>Slogan</div>',
        f'<div>{body}</div><div class="related-posts"><article>Other</article></div>',
    ]
    df = spark.createDataFrame([(n, f"http://{n}.org/", p) for n, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(df).collect()} == {n: want for n in range(len(pages))}


def test_names_inside_an_article_may_tell_its_subject(spark):
    """The page is made up."""
    subject = '<div class="market-share">Half of all sales</div><section id="social-history"><p>Then</p></section><div class="ad-hoc notes">Now</div>'
    boxes = '<div class="share">A</div><div class="post social-links">B</div><div id="post-comments">C</div><div class="ads">D</div>'
    df = spark.createDataFrame([(1, "http://a.org/", f"<article>{subject}{boxes}</article>")], "page_id long, url string, html string")
    assert extract_text(df).first()["text"] == "Half of all sales\n\nThen\n\nNow"


def test_template_stands_on_a_share_of_the_pages(spark):
    """Five near copies among twenty pages keep their common body; what all pages have goes."""
    body = lambda n: "<p>The same report</p>" if n < 5 else f"<p>Report {n}</p>"
    pages = [(n, "http://a.org/", f"<div>Slogan</div><h1>Title {n}</h1><div>{body(n)}</div>") for n in range(20)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {n: f"Title {n}\n\n" + ("The same report" if n < 5 else f"Report {n}") for n in range(20)}


def test_odd_pages(spark):
    pages = [
        (1, None, None), (1, None, ""), (None, "x", "plain &lt;text&gt;"), (2, "http://b.org", "<p>un<b>closed <p>next</div></p>"),
        (3, "http://b.org", "<" * 500), (4, "http://b.org", "<div>" * 3000 + "deep"), (5, "http://b.org", "a" * 300_000), (5, "http://b.org", "a" * 300_000),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted(((str(r["page_id"]), r["text"]) for r in extract_text(df).collect()))
    assert got == sorted(
        [("1", ""), ("1", ""), ("None", "plain <text>"), ("2", "unclosed\n\nnext"), ("3", "<" * 500), ("4", "deep"), ("5", "a" * 300_000), ("5", "a" * 300_000)]
    )
    assert extract_text(df.where("page_id > 9")).count() == 0


def test_given_pages(spark, small):
    """Their articles are plain enough to be cut out by pattern."""
    want = {}
    for r in spark.read.parquet(f"{small}/pages.parquet").collect():
        inside = re.search(r"<article>(.*?)(?:</article>|<footer|$)", r["html"] or "", re.S)
        blocks = re.split(r"</?(?:p|h1|div|ul|li)\b[^>]*>", re.sub(r"<!--.*?-->|<script.*?</script>", "", inside[1], flags=re.S)) if inside else []
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", b.replace("<br>", " "))).split()) for b in blocks]
        want[r["page_id"]] = "\n\n".join(b for b in blocks if b)
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_texts(spark, small).collect()}
    assert got == {i: (t, len(t)) for i, t in want.items()}
