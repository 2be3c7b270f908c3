"""Each part that Spark chooses from a page's elements, against plain Python on the same pages."""

import os

import page_reader
import pyarrow.parquet as pq
import pytest

from bizgleaner.operators import pages

# Small pages made up for the test: broken markup, several containers, nested ones, rows without cells.
MADE_UP = [
    None, "", "<", "</p></div></table>", "<table><td>x", "<a href='x'><a href='y'>", "&#xZZ;", "<p>no body</p>",
    '<div class="cities-container"><ul><li><a href="/tx/a">A</a></li><li class="x-state"><a href="/tx">T</a></li>'
    '<li><a>none</a></li></ul></div><div class="cities-container"><li><a href="/ca/b">B</a></div>',
    '<div class="categories-wrapper"><ul><li><a href="/c/1">One  &nbsp;x<li><a href="/c/2">Two</ul></div>',
    '<div class="list-container"><div class="card top"><a href=" /b/1 ">A</a><p><a href="/no">n</a></p></div></div>',
    '<div class="business-details"><h1 class="name">A<br>B</h1><p>no class</p><div class="name">C<ul><li>1<li>2</ul></div>'
    '<div class="external-links-container"><b>Go</b> <a>x</a><a href="/y">y</a></div><a class="" href="/z">z</a></div>',
    '<div class="business-details"></div><div class="external-links-container"><i><a href="?q=1">w</a></i></div>',
    '<div class="panel-container"><div class="panel-details"> a <p>b</p></div><div class="panel-details">c</div></div>',
    "<body>one <b>two</b><script>no</script></body> three <a href='/ConTact'>n</a><a href='/CONTACT'>y</a>",
    '<table class="x inner_table"><tr><th>1</th><td> 2 </td><td>3</td><td>4</td></tr><tr></tr><tr><td>5</td></tr></table>'
    '<table class="inner_table"><tbody><tr><td><table><tr><td>in</td></tr></table></td><td>6</td></tr></tbody></table>',
]


def _compare(spark, htmls):
    base, parts = "https://www.dir.example/d/p", list(page_reader.PARTS)
    df = spark.createDataFrame(list(enumerate(htmls)), "n int, html string").selectExpr("*", f"'{base}' AS url")
    got = {r["n"]: r.asDict(recursive=True) for r in pages.extract(df, parts, keep=["n"]).collect()}
    assert len(got) == len(htmls)
    for n, html in enumerate(htmls):
        assert got[n] == {"n": n, **page_reader.extract(html, base, parts)}, html


def test_parts_of_made_up_pages(spark):
    _compare(spark, MADE_UP)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_parts_of_stored_pages(spark, data_dir, name):
    htmls = [html for table in ("web_pages", "zip_pages")
             for html in pq.read_table(os.path.join(data_dir, name, f"{table}.parquet"), columns=["html"])["html"].to_pylist()]
    _compare(spark, htmls)
