from starmart.llm import pages

# Made-up pages of one site: menu, notice and footer around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="top cookie-notice">We use cookies</div>
<article><h1>{title} &amp; more</h1><p><b>First<br>line<p>{text}</p><div class="ad">Buy</div><form>Mail <input></form></article>
<div id="comments"><p>Nice read</p></div><footer>&copy; Site</footer></body></html>"""


def brute_lcs(a, b):
    best = {(-1, -1): 0}
    for i in range(len(a)):
        for j in range(len(b)):
            best[i, j] = max(best.get((i - 1, j), 0), best.get((i, j - 1), 0),
                             best.get((i - 1, j - 1), 0) + 1 if a[i] == b[j] else 0)
    return best.get((len(a) - 1, len(b) - 1), 0)


def test_shared_lines_are_a_longest_common_subsequence():
    for a, b in [("abcabba", "cbabac"), ("", "x"), ("aaaa", "aa"), ("xaybzc", "abcxyz")]:
        got = sorted(pages.shared_lines(list(a), list(b)))
        assert len(got) == brute_lcs(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in got)


def test_extracts_articles_and_differences_plain_pages(spark):
    plain = "<div>Shop</div><div>{}</div><div>Call us</div>"
    rows = [(1, "https://a.example/x/1", PAGE.format(title="One", text="Same  text")),
            (2, "https://a.example/x/2?p=1", PAGE.format(title="Two", text="Same  text")),
            (3, "https://b.example/p/1", plain.format("Red shoes")), (4, "https://b.example/p/2", plain.format("Blue hat")),
            (5, None, None), (6, "no url", ""), (7, "https://c.example/", "<p>cut &am <a href='x"), (7, "https://c.example/", "<p>cut")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS id").coalesce(1)
    got = sorted((r.page_id, r.text, r.n_chars) for r in pages.extract_pages(df).collect())
    texts = ["One & more\n\nFirst line\n\nSame text", "Two & more\n\nFirst line\n\nSame text", "Red shoes", "Blue hat",
             "", "", "cut", "cut &am"]
    assert got == [(i, t, len(t)) for (i, _, _), t in zip(rows, texts)]
    assert pages.extract_pages(df.limit(0)).count() == 0
    for kind in ("smallint", "decimal(20,0)", "binary"):
        same = pages.extract_pages(df.withColumn("page_id", df.page_id.cast("string").cast(kind)))
        assert same.schema["page_id"].dataType.simpleString() == kind and same.count() == len(rows)
        assert sorted(r.text for r in same.collect()) == sorted(texts)


def test_names_of_wrappers_do_not_make_the_text_frame():
    page = """<body class="single has-sidebar menu"><div class="sidebar"><p>Intro<article class="post comments-open related">
<p>Text</p><div class="ad">Buy</div></article></div><div id='menu'>Home</div></body>"""
    assert pages.lines(page) == [("Intro", False, False), ("Text", True, False), ("Buy", True, True), ("Home", False, True)]


def test_copies_of_a_page_do_not_take_its_text():
    def texts(*rows):
        return [t for _, _, t in pages.page_texts((i, None, "a.example", path, pages.lines(page)) for i, (path, page) in enumerate(rows))]
    plain = "<div>Shop</div><div>{}</div><div>Call us</div>"
    red, blue = plain.format("Red shoes for long walks"), plain.format("Blue hat against the sun")
    assert texts(("/1", red), ("/1", red), ("/1/print", red + "<p>1"), ("/2", blue)) == [
        "Red shoes for long walks"] * 2 + ["Red shoes for long walks\n\n1", "Blue hat against the sun"]
    assert texts(("/1", red), ("/1", red)) == ["Shop\n\nRed shoes for long walks\n\nCall us"] * 2


def test_shared_lines_decide_outside_articles():
    page = "<div>Shop</div><div>By {0}</div><article><h2>Summary</h2><p>Story of {0}</p></article>"
    rows = [(i, None, "a.example", f"/{i}", pages.lines(page.format(name))) for i, name in enumerate(["Ann", "Bob", "Cleo", "Dan"])]
    assert [t for _, _, t in pages.page_texts(rows)] == [f"By {n}\n\nSummary\n\nStory of {n}" for n in ["Ann", "Bob", "Cleo", "Dan"]]


def test_adverts_and_comments_are_found_on_any_element():
    page = """<article><p>One<p class="ad">Buy<p>Two<div class="ad-box">Buy</div><ul><li class="comment">Nice<li>Three
<ul><li class=comment><p>Bad<li>Four</ul><li>Five</ul><ol class="commentlist"><li>Hm</ol><table><tr><td class="sponsored">Buy<td>Six
<tr><td>Seven</table></article>"""
    assert [t for t, _, frame in pages.lines(page) if not frame] == ["One", "Two", "Three", "Four", "Five", "Six", "Seven"]
