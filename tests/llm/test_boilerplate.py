import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from folioflow.llm.boilerplate import drop_site_boilerplate, page_lines


def rows_of(host, n, line):
    return [(f"http://{host}/{i}", f"<nav>Home</nav><p>{line} {i}</p><p>{line} {i}</p><footer>Terms &amp; news</footer>") for i in range(n)]


def test_drops_what_a_site_repeats(spark):
    rows = rows_of("A.example", 10, "story") + rows_of("b.example", 3, "tale")
    rows += [("http://u:p@a.example:80?x", "<p>Home<p>shared</p>"), ("https://a.example", "<p>shared</p>"), ("no url", "<p>Home</p>"),
             (None, "<p>Home</p>"), ("http://a.example/", None), ("http://a.example/", ""), ("http://a.example/", "<p>" + "x " * 200000)]
    pages = spark.createDataFrame([(i, *r, "extra") for i, r in enumerate(rows)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in drop_site_boilerplate(pages).collect()}
    assert len(got) == len(rows)
    assert [(got[i].n_lines, got[i].n_dropped, got[i].text) for i in range(10)] == [(4, 2, f"story {i}\nstory {i}") for i in range(10)]
    assert [got[i].text for i in (10, 11, 12)] == [f"tale {i}\ntale {i}" for i in range(3)]
    assert [got[i].text for i in range(13, 19)] == ["shared", "shared", "Home", "Home", "", ""]
    assert len(got[19].text) == 399999
    assert drop_site_boilerplate(pages.limit(0)).count() == 0


def test_visible_lines(spark):
    html = "<title>T</title><script>var a='<p>';</script><!-- no\n<p> --><p>a<b>b</b><br> c &lt;d&gt;\n\ne</p>"
    assert spark.createDataFrame([(html,)], "h string").select(page_lines(F.col("h"))).first()[0] == ["T", "ab", "c <d>", "e"]


def test_equals_counting_lines_in_memory(spark):
    rng = random.Random(2)
    rows = [(i, f"http://h{int(rng.paretovariate(0.7)) % 9}/{i}", "".join(f"<p>line {int(rng.paretovariate(0.6)) % 40}" for _ in range(rng.randrange(9))))
            for i in range(300)]
    pages, found = defaultdict(list), {}
    for i, url, html in rows:
        pages[url.split("/")[2]].append((i, html.split("<p>")[1:]))
    for own in pages.values():
        n = Counter(line for _, lines in own for line in set(lines))
        for i, lines in own:
            found[i] = "\n".join(line for line in lines if n[line] == 1 or n[line] <= 0.2 * len(own))
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    assert {r.page_id: r.text for r in drop_site_boilerplate(df).collect()} == found
