from __future__ import annotations

import io
import random

import pyarrow as pa

from tickerlake.llm import page_templates, warc


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, id string, host string")


def test_archives_give_the_pages_back(spark):
    long = "<p>" + "ä text " * 300
    rows = [(1, "http://a.example/ü?x=1", long, "x", "y"), (2, None, long, "x", "y"), (3, "u\r\nv", "short", "", ""),
            (4, "u", "short", "", ""), (5, "u", None, "", "")]
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to)
           for r in warc.archive_pages(spark, _pages(spark, rows), split_bytes=100).collect()}
    n = len(long.encode())
    assert got == {1: (n, "revisit", 2), 2: (n, "response", None), 3: (5, "response", None),
                   4: (5, "response", None), 5: (0, "response", None)}
    assert warc.archive_pages(spark, _pages(spark, [])).count() == 0


def test_every_record_has_one_split():
    rng = random.Random(8)
    digest = "00" * 20
    records = [warc.build_record(i, None, rng.randbytes(rng.randint(0, 900)) + warc.MAGIC * 3, digest) for i in range(60)]
    data = b"".join(records)
    for step in (1, 7, 333, 5000, len(data)):
        if step < 7:
            data, count = b"".join(records[:3]), 3
        else:
            data, count = b"".join(records), 60
        file = pa.PythonFile(io.BytesIO(data), mode="r")
        found = [warc.parse_record(m)["record_id"] for start in range(0, len(data), step)
                 for m in warc.members(file, start, start + step, len(data))]
        assert found == [f"urn:page:{i}" for i in range(count)]


def test_main_text_of_marked_pages():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</ul></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Big &amp; small</h1><p>One<br>two <b>three</b>
    <script>var a = "</p>";</script><p>Caf&eacute;&nbsp;x <form><input>Sign up</form></article>
    <section id="comments"><p>Nice!</section><footer>&copy; me</footer>"""
    assert page_templates.main_text(page) == "Big & small\nOne two three\nCafé x"
    assert page_templates.main_text(None) == page_templates.main_text("<p>") == ""
    assert page_templates.main_text("1 < 2 and <i>so</i>") == "1 < 2 and so"


def test_names_do_not_hide_the_article():
    for page in ('<article class="post has-comments"><p>Text</article>', '<article class="widget"><p>Text</article>',
                 '<div class="layout no-sidebar"><p>Text</div>', '<div class="social"><main><p>Text</main></div>',
                 '<div class="page-widget"><article><p>Text</article></div><div class="related"><article>More</article></div>',
                 '<article><p>Text</article><article class="comment">Nice!</article>',
                 '<div class="share-price"><p>Text</div><div class="siteFooter">us</div>'):
        assert page_templates.main_text(page) == "Text", page


def test_icons_and_formulas_leave_the_text_around_them():
    icon = '<svg class="i" viewBox="0 0 1 1"/>'
    page = f"""<div>{icon}<p>Half is <math><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>tex</annotation></math> here</p>
    <svg><title>drawn</title></svg><p>End <math/></p></div>"""
    assert page_templates.main_text(page) == "Half is 1 2 here\nEnd"


def test_templates_are_deduced_from_unmarked_pages(spark):
    """Pages made of plain divisions: only what changes from page to page is their text."""
    rows = [(i, "http://plain.example/x", f"<div><div>Our shop</div><div>Story {i} is here</div><div>Call us</div></div>",
             "", "") for i in range(12)]
    rows += [(100 + i, "http://small.example", "<div><div>Our shop</div></div>", "", "") for i in range(3)]
    got = {r.page_id: r.text for r in page_templates.extract_main_text(spark, _pages(spark, rows)).collect()}
    assert got == {i: f"Story {i} is here" for i in range(12)} | {100 + i: "Our shop" for i in range(3)}
    assert page_templates.extract_main_text(spark, _pages(spark, [])).count() == 0


def test_each_layout_has_its_own_template(spark):
    """Two layouts on 60% and 40% of the pages of a host; a passage that half of its articles share stays."""
    rows = []
    for i in range(50):
        x = "ab"[i % 5 < 2]
        menu, shared = f"<div class='{x}'><div>Menu {x}</div>", i % 2
        rows += [(i, "http://plain.example", f"{menu}<section><p>Story {i}</p>{'<p>Shared</p>' * shared}</section></div>",
                  "", ""),
                 (100 + i, "http://marked.example", f"{menu}<article>Story {i}{'<ul><li>Shared</ul>' * shared}</article></div>",
                  "", "")]
    got = {r.page_id: r.text for r in page_templates.extract_main_text(spark, _pages(spark, rows)).collect()}
    assert got == {at + i: f"Story {i}" + "\nShared" * (i % 2) for i in range(50) for at in (0, 100)}
