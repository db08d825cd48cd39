"""Exact search against brute force, page text against known articles. Vectors and pages are made up."""

from __future__ import annotations

import math
import random
import time

from pyspark.sql import functions as F

from pagelake.llm import nearest, wrappers


def test_search_equals_brute_force(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 420)]  # ties
    odd = [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (504, [0.0] * 8)]
    table = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<float>")
    whole = nearest.whole_vectors(table, F.col("embedding"))
    stored = {r.vec_id: r.v for r in whole.collect()}
    assert set(stored) == {i for i, _ in vectors} | {504}
    assert all(x == math.floor(256 * y) for r in table.where("vec_id < 300").collect() for x, y in zip(stored[r.vec_id], r.embedding))
    want = []
    for q in (i for i in stored if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(stored[q], v)), i) for i, v in stored.items() if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, nearest.top_k(whole, F.col("vec_id") % 50 == 0).collect())) == sorted(want)
    assert nearest.top_k(whole.where("false"), F.col("vec_id") % 50 == 0).count() == 0
    assert nearest.top_k(whole.where("vec_id in (50, 51)"), F.col("vec_id") % 50 == 0).count() == 1


def test_page_text(spark):
    def page(title: str, paragraphs: list[str]) -> str:
        body = "".join(f"<p>{p}</p>" for p in paragraphs)
        return (
            "<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li>Home<li>News</ul></nav><div class='ad'>Buy</div>"
            f"<div><h1>{title}</h1>{body}<script>a<b</script><div id=comments>Nice!</div></div><footer>&copy; us</footer></body></html>"
        )

    stories = {i: (f"Title {i}", [f"Some text &amp; more {i} {k}" * 5 for k in range(i % 4 + 1)]) for i in range(12)}
    rows = [(i, f"http://site{i % 2}.example/{i}", page(*s)) for i, s in stories.items()]
    rows += [(90, None, None), (91, "no url", ""), (92, "http://alone.example", "plain <b>te</b>xt"), (93, "http://deep.example", "<div>" * 3000 + "deep")]
    found = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, (title, paragraphs) in stories.items():
        assert found[i] == "\n".join([title, *paragraphs]).replace("&amp;", "&")
    assert (found[90], found[91], found[92], found[93]) == ("", "", "plain text", "deep")


def test_page_text_keeps_all_that_differs_between_pages(spark):
    layouts = {
        "head": "<main><h1>Title {0}</h1><div>text {0}</div></main>",
        "two": "<main><section>long text {0} of this page</section><div>more {0}</div></main>",
        "logo": "<div>Logo</div><h1>T {0}</h1><div>article {0}</div>",
        "same": "<div class=top>Logo</div><div class=story><h2>T {0}</h2>story {0}</div><p>Imprint</p>",
    }
    want = {"head": "Title {0}\ntext {0}", "two": "long text {0} of this page\nmore {0}", "logo": "T {0}\narticle {0}", "same": "T {0}\nstory {0}"}
    pages = {100 * k + i: (name, i) for k, name in enumerate(layouts) for i in range(5)}
    rows = [(n, f"http://{name}.example/{i}", f"<html><body>{layouts[name].format(i)}</body></html>") for n, (name, i) in pages.items()]
    found = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: want[name].format(i) for n, (name, i) in pages.items()}


def texts(spark, pages: dict[int, str], host: str = "http://large.example") -> dict[int, str]:
    rows = [(i, host, f"<body>{html}</body>") for i, html in pages.items()]
    return {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_every_page_of_a_host_shapes_its_wrapper(spark):
    pages = {i: f"<div>Shop</div><article>only {i}</article>" for i in range(40)}
    pages |= {i: f"<div>Shop</div><article>first {i}</article><article>second {i}</article>" for i in range(40, 43)}
    pages |= {i: f"<div>{'Sale' if i == 99 else 'Shop'}</div><p>{i}</p>" for i in range(50, 100)}
    want = {i: f"only {i}" for i in range(40)} | {i: f"first {i}\nsecond {i}" for i in range(40, 43)} | {i: str(i) for i in range(50, 99)}
    assert texts(spark, pages) == want | {99: "Sale\n99"}


def test_template_text_is_found_around_optional_and_repeated_parts(spark):
    def page(i: int) -> str:
        notice = "<section>Closed on Monday</section>" if i % 3 == 0 else ""
        story = "".join(f"<h2>Part {i}.{k}</h2><p>text {i}.{k}</p>" for k in range(i % 4 + 1))
        return f"<div>Shop</div>{notice}{story}<address>Main Street 1</address>"

    want = {i: "\n".join(f"Part {i}.{k}\ntext {i}.{k}" for k in range(i % 4 + 1)) for i in range(30)}
    found = texts(spark, {i: page(i) for i in range(30)})
    assert found == {i: ("Closed on Monday\n" if i % 3 == 0 else "") + text for i, text in want.items()}


def test_no_text_is_forgotten_while_pages_are_aligned(spark):
    pages = [wrappers.Wrapper(1, [[7, {text: 1}]]) for text in [*range(100), *[1000] * 101]]
    assert wrappers.aligned(pages).fixed() == [{"place": 7, "text": 1000}]
    rows = [("h", [(7, n), (8, 1 if n % 5 < 3 else n), (9, 2)]) for n in range(100, 120)]
    seen = spark.createDataFrame(rows, "host string, parts array<struct<place: bigint, text: bigint>>")
    kept = {tuple(map(tuple, r.parts)): r.pages for r in wrappers.shared_parts(seen).collect()}
    assert kept == {((8, 1), (9, 2)): 12, ((9, 2),): 8}


def test_copies_of_a_page_keep_their_text(spark):
    assert set(texts(spark, {i: "<h1>Title</h1><p>text</p>" for i in range(20)}).values()) == {"Title\ntext"}


def test_what_stands_aside_goes_and_the_article_stays_whole():
    article = "<h1>T</h1><div class='social history'>a</div><p id='related-work'>b</p>"
    aside = "<div class='reader-feedback'>c</div><div class='related-posts'>d</div><ul id=comments><li>e</ul>"
    assert wrappers.page_text(f"<div>Menu</div><article>{article}{aside}</article><p>(c) us</p>", None) == "T\na\nb"
    assert wrappers.page_text("<div>" * 500 + "<nav>Menu</nav>text", None) == "text"


def test_broken_tags_leave_no_markup_and_take_linear_time():
    assert wrappers.page_text('<p title="x>Hello</p><p class="y">there &lt;b&gt; 1 < 2</p><p unfinished', None) == "Hello\nthere <b> 1 < 2"
    assert wrappers.page_text('<p title="a > b">kept</p>', None) == "kept"
    start = time.monotonic()
    for piece in ("<a ", "<a '", '<p title="x>', "<b><hr>", "</p>", "<!-"):
        wrappers.page_text(piece * (1_000_000 // len(piece)), None)
    assert time.monotonic() - start < 60


def test_other_columns_survive_whatever_their_names(spark):
    rows = spark.createDataFrame([(1, None, "<p>a</p>", 2, 3, 4, 5)], "page_id long, url string, html string, host int, fixed int, page int, `a.b` int")
    assert wrappers.extract(rows).first().asDict() == {"page_id": 1, "url": None, "html": "<p>a</p>", "host": 2, "fixed": 3, "page": 4, "a.b": 5, "text": "a"}
