"""Main texts of pages: exact on whole tables, and on made pages of several layouts."""

import html as entities
import re
import time

from ledgerline.llm import html, queries

PAGES = "page_id long, url string, html string, host string, tree string, template string, slot string"


def _texts(spark, rows):
    pages = spark.createDataFrame([(i, url, page, "x", "x", "x", "x") for i, (url, page) in enumerate(rows)], PAGES)
    got = html.extract_main_text(pages).collect()
    assert all(r.n_chars == len(r.text) for r in got)
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_whole_table(spark, sf001):
    got = {r.page_id: r for r in queries.page_texts(spark, sf001).collect()}
    pages = queries.read(spark, sf001, "pages").collect()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search("<article>(.*?)</article>", page.html, re.S)[1]
        blocks = (" ".join(entities.unescape(re.sub("<[^>]*>", "", x.replace("<br>", " "))).split()) for x in re.split("</?(?:p|h1)>", article))
        assert (got[page.page_id].url, got[page.page_id].text) == (page.url, "\n".join(filter(None, blocks)))


def test_template_of_plain_markup(spark):
    """Nothing here is named: only the comparison of pages tells the template from the content."""
    page = ("<html><body><div><p>Shop news of the week</p></div><div><h1>{0} title</h1><p>First of {0} &amp; more.</p><p>Then\n  <i>{0}</i> ends</p></div>"
            "<div><p>All rights reserved</p></div></body></html>")
    texts = _texts(spark, [(f"http://plain.test/{i}", page.format(f"story{i}")) for i in range(6)])
    assert texts == [f"story{i} title\nFirst of story{i} & more.\nThen story{i} ends" for i in range(6)]


def test_copies_and_shared_parts_keep_their_text(spark):
    """Only one story has a quote, and it exists under two addresses; two others share a subheading."""
    page = "<html><body><div><p>Shop news</p></div><article><h1>{0}</h1><p>Text of {0}</p>{1}</article><div>All rights reserved</div></body></html>"
    extra = ["<blockquote>Said once</blockquote>"] * 2 + ["<h2>Background</h2>"] * 2 + [""] * 16
    rows = [(f"http://{host}.test/{i}", page.format(f"story{host}x{max(i, 1)}", more)) for host in range(20) for i, more in enumerate(extra)]
    ends = ["\nSaid once"] * 2 + ["\nBackground"] * 2 + [""] * 16
    assert _texts(spark, rows) == [f"story{host}x{max(i, 1)}\nText of story{host}x{max(i, 1)}{end}" for host in range(20) for i, end in enumerate(ends)]


def test_named_parts_go(spark):
    page = ("<head><title>t</title></head><body class='comment-page'><header>Site {0}</header><div id=cookieNotice>Accept {0}</div><main><h1>Head {0}</h1>"
            "<table><tr><td>a{0}<td>b</table><aside>See {0}</aside><form>Mail {0}</form><script>x({0})</script><style>p{{}}</style><ul><li>one {0}<li>two</ul>"
            "<section class='comments'><p>Nice {0}!</p></section></main><footer>Page {0}</footer></body>")
    assert _texts(spark, [(f"http://named.test/{i}", page.format(i)) for i in range(3)]) == [f"Head {i}\na{i} b\none {i}\ntwo" for i in range(3)]


def test_names_do_not_hide_the_article(spark):
    pages = ["<div class='content has-sidebar'><article class='post category-social'><p>Text {0}</p></article></div>",
             "<div class='sidebar'><main id=promo><p>Text {0}</p><div class='comments-area'><article>Nice {0}!</article></div></main></div>",
             "<article><p>Text {0}</p></article><div id=comments><article class=comment>Nice {0}!</article></div>",
             "<div class='has-header'><p>Text {0}</p></div><div class='site-footer'>Seen {0} times</div>"]
    rows = [(f"http://names{n}.test/{i}", page.format(i)) for n, page in enumerate(pages) for i in range(3)]
    assert _texts(spark, rows) == [f"Text {i}" for _ in pages for i in range(3)]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(None, None), (None, "<p>no url"), ("http://a.test", ""), ("http://a.test", None), ("no scheme", "just text &lt;b&gt; &#x41;&nbsp;x"),
            ("http://b.test", "<p>un<b>closed<p>tags</i></div>"), ("http://c.test", deep), ("http://d.test", "<p>" + "long text " * 50_000), ("http://e.test", "<!-- <p>no</p> --><![CDATA[x]]><p>yes</p>")]
    got = _texts(spark, rows + [("http://f.test", "<p>copy</p>")] * 4)
    assert got[:7] == ["", "no url", "", "", "just text <b> A x", "unclosed\ntags", "deep"]
    assert len(got[7]) == 499_999 and got[8].endswith("yes") and got[9:] == ["copy"] * 4
    assert html.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_trees_align_in_order():
    left = ["", [["h1", []], ["div", [["p", []]]], ["ul", []]]]
    right = ["", [["div", []], ["div", [["p", []]]], ["ul", []], ["p", []]]]
    assert html.match_trees(left, right) == {(): (), (1,): (1,), (1, 0): (1, 0), (2,): (2,)}


def test_shared_headings_of_marked_articles_stay(spark):
    page = "<body><p>Our recipes</p><article><h1>Pie {0}</h1><h2>Ingredients</h2><p>Flour {0}</p><h2>Method</h2><p>Bake {0}</p></article></body>"
    texts = _texts(spark, [(f"http://food.test/{i}", page.format(i)) for i in range(12)])
    assert texts == [f"Pie {i}\nIngredients\nFlour {i}\nMethod\nBake {i}" for i in range(12)]


def test_long_pages_align_fast():
    long = ["", [["h2", []], ["p", []]] * 4000]
    shorter = ["", long[1][:3000] + [["ul", []]] + long[1][3002:]]
    began = time.process_time()
    found = html.match_trees(long, shorter)
    assert time.process_time() - began < 2 and len(found) == 7999 and found[(7999,)] == (7998,)
