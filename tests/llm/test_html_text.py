import time

import pytest

from orchard.llm.html_text import Page, extract_main_text

#: Pages made up for the test: one site whose template has a box that no tag or class gives away.
TEMPLATE = (
    '<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><nav>menu</nav><!-- no -->'
    '<div class="x1">Best shop of the town since {year}</div><article><h1>Title {k}</h1><p class="z9">Read on every day</p>'
    "<p>Text <b>num</b>ber {k}&nbsp;&amp; more<p>last \n line {k} &lt;b&gt;</article>"
    '<div id="comment-list"><p>I agree {k}</p></div><form>send</form><footer>end</footer>'
)


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "url", "html", "host", "main_text"]
    return {r.page_id: r.main_text for r in result.collect()}


def test_boilerplate_of_a_site_is_cut(spark):
    rows = [(k, f"https://one.example/{k}", TEMPLATE.format(k=k, year=1900), "h") for k in range(24)]
    rows += [(100, "https://two.example/", TEMPLATE.format(k=100, year=1900), None)]
    rows += [(101, None, TEMPLATE.format(k=101, year=1900), None), (102, "https://one.example/", None, None), (103, "x", "", None)]
    found = texts(spark, rows)
    assert found[3] == "Title 3 Text number 3 & more last line 3 <b>"
    assert found[100] == "Title 100 Read on every day Text number 100 & more last line 100 <b>"
    assert found[101].startswith("Title 101 Read on")
    assert found[102] == found[103] == ""


def test_copies_of_an_article_are_no_template(spark):
    page = TEMPLATE.format(k=1, year=1900)
    found = texts(spark, [(k, "https://one.example/", page, None) for k in range(24)])
    assert set(found.values()) == {"Title 1 Read on every day Text number 1 & more last line 1 <b>"}


def test_pages_without_an_article_element(spark):
    html = '<body><div class="top menu">M</div><p>a<b>b</b>c<ul><li>x<li>y</ul><div id=cookie-notice>no</div><p>z &am<br>end'
    assert texts(spark, [(1, None, html, None), (2, None, "<div>" * 3000 + "deep", None)]) == {1: "abc x y z &am end", 2: "deep"}


def test_template_of_a_small_site_is_cut(spark):
    found = texts(spark, [(k, "https://few.example/", TEMPLATE.format(k=k, year=1900), None) for k in (1, 2)])
    assert found[1] == "Title 1 Text number 1 & more last line 1 <b>"


def test_layout_classes_do_not_empty_a_page():
    """Made-up pages whose layout is named after a part that it has or lacks."""
    side = '<div class="sidebar">Latest news</div><div id="comments"><p>I agree with all of it</p></div>'
    for page in (
        f'<body class="right-sidebar"><div><p>The whole story</div>{side}',
        f'<body><div class="content no-sidebar"><h1>The</h1><p>whole story of a day</div>{side}',
        f'<body><main><div class="content no-sidebar"><p>The whole story of a day{side}</div></main>',
        f'<body><form id="page"><div class="has-header"><article>The whole story of a day</article>{side}</div></form>',
    ):
        assert Page(page).text(set()).removesuffix(" of a day") == "The whole story"


def test_sections_named_after_their_subject_stay():
    page = Page(
        '<article><h2 id="advertising">Ads</h2><div id="related-work"><p>Earlier papers</p></div>'
        '<section class="alert-history">Old alerts</section><div class="related-posts">More</div><p class="ad-slot">Buy</p>'
        "<p>All of it is part of a long story</article>"
    )
    assert page.text(set()) == "Ads Earlier papers Old alerts All of it is part of a long story"


@pytest.mark.parametrize(
    "broken",
    ["<a href='x ", '<a title="', "<a <b", "<! ", "<b class=' class=' ", "<div>", "<li><ul><b><b>", "<b></p>", "<p>x<li>", "<!-- <script> "],
)
def test_broken_pages_take_linear_time(broken):
    """Made-up pages that repeat one fault: ten times the text may take about ten times as long."""
    seconds = []
    for n in (10_000, 100_000):
        start = time.process_time()
        page = Page(broken * n)
        page.places()
        page.text(set())
        seconds.append(time.process_time() - start)
    assert seconds[1] < 40 * seconds[0] + 0.5


def test_marked_elements_are_part_of_the_style_tree():
    assert len(Page('<body class="no-sidebar"><div class="no-menu"><p>text').places()) == 3


def test_no_pages(spark):
    assert texts(spark, []) == {}
