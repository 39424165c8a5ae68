"""Main text of pages and web archives; the pages are made up for these tests."""

import base64
import hashlib
import io
import random
import struct
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from tiffin.llm.html import extract_text, shared_lines, text_blocks
from tiffin.llm.warc import read_archives, write_archives, zip_members

PAGES = "page_id bigint, url string, html string, text string, marks int"


def test_article_text_without_its_surroundings():
    page = (
        "<html><head><title>t</title></head><body><div class='menu'><div>x</div>y</div><script>var a='<p>';</script>"
        "<article><header><h1>Head &amp; line</h1></header><p>One\n <b>t</b>wo<br>three<p class=ad>buy<p>four"
        "<form><p>no</form><section id='comments'><p>c</section><!-- > --></article><footer>f</footer>"
    )
    assert text_blocks(page) == (["Head & line", "One two three", "four"], [])
    assert text_blocks(None) == text_blocks("") == text_blocks("<nav>only") == ([], [])


def test_names_of_wrappers_and_sections_dont_hide_the_article():
    for wrapper in ("class='content-sidebar-wrap'", "class='site has-sidebar'", "class='site sidebar'", "id=menu"):
        page = f"<body><div {wrapper}><p>x</p><article><p>One<section id='related-work'><p>Two</section></article></div>"
        assert text_blocks(page)[0] == ["One", "Two"]
    page = "<article><p>One<div class='related-posts'><article>no</article></div></article><div id=comments><article>no</article></div>"
    assert text_blocks(page) == (["One"], [])
    assert text_blocks("<div class='site-footer'>no</div><div class='content-sidebar-wrap'>One</div>") == ([], ["One"])


def test_elements_left_open_end_with_their_parent():
    for start in ("<head><title>t</title><body>", "<head><meta charset=utf-8><noscript>x<body>", "<head><title>t</title>"):
        assert text_blocks(f"<html>{start}<article><p>One</article>") == (["One"], [])
        assert text_blocks(f"<html>{start}<b>One</b> two") == ([], ["One two"])
    assert text_blocks("<head><title>t</title>One") == ([], ["One"])
    for name in ("button", "svg", "select", "iframe", "noscript", "template"):
        assert text_blocks(f"<article><div>One<{name}>x</div><p>Two</article>") == (["One", "Two"], [])
        assert text_blocks(f"<article><p>One<{name}><i>x</i></{name}>two</article>") == (["One two"], [])
    assert text_blocks("<article><p>One <svg/>two</div> three<table><tr><td class=ad>x<tr><td>Four") == (["One two", "three", "Four"], [])
    assert text_blocks("<article>One<script>x</article><p>Two") == (["One"], [])


def test_attributes_are_read_as_browsers_do():
    for attributes in ("class=it's", "title='a>b'", 'data-x = "<p>" y', "data-class=ad", 'title="class=ad"', "a='\"' b", 'x"y', "alt=5\"", "a<b"):
        assert text_blocks(f"<article><p>One<p {attributes}>Two</p>Three</article>")[0] == ["One", "Two", "Three"]
    for attributes in ("class=ad", "CLASS = 'ad'", 'x=1 class="big ad"', "class=ad class=x", "role=search"):
        assert text_blocks(f"<article><p>One<p {attributes}>Two</p>Three</article>")[0] == ["One", "Three"]
    assert text_blocks("<div role=main><p>One</div><p>Two") == (["One"], ["Two"])
    assert text_blocks("<p>1 < 2 and <3</p>") == ([], ["1 < 2 and <3"])


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(1000):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 9))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found, rest = shared_lines(a, b), iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in found)


def test_lines_of_the_nearest_page_are_deleted(spark):
    frame = "<body><p>Site name</p><p>{}</p><p>All about us</p></body>"
    rows = [
        (1, "http://a.org/x/1", frame.format("first"), "", 0), (2, "http://a.org/x/2", frame.format("second"), "", 0),
        (3, "http://a.org/y/3?q=1", frame.format("third"), "", 0), (4, "http://b.org/1", frame.format("alone"), "", 0),
        (5, None, frame.format("lost"), "", 0), (6, "http://a.org/x/6", None, "", 0),
        (7, "http://a.org/x/7", "<article><p>Site name</p></article>", "", 0),
    ]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    whole = "Site name\n{}\nAll about us"
    assert {i: r.text for i, r in got.items()} == {
        1: "first", 2: "second", 3: "third", 4: whole.format("alone"), 5: whole.format("lost"), 6: "", 7: "Site name",
    }
    assert got[1].n_chars == 5 and got[6].n_chars == 0
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_articles_are_compared_with_their_neighbours_and_stay_whole(spark):
    page = "<nav>Menu</nav><p>Site name</p><article><p>{}</p><p>Read this too</p></article>"
    rows = [(i, f"http://a.org/{i}", page.format(f"text {i}"), "", 0) for i in (1, 2, 2, 3)]
    rows += [(2, "http://a.org/2", page.format("other"), "", 0), (None, "http://b.org/1", page.format("alone"), "", 0),
             (None, "http://a.org/4", page.format("text 4"), "", 0), (5, None, page.format("lost"), "", 0),
             (6, "http://a.org/6", "<p>Site name</p><p>Read this too</p>", "", 0)]
    got = sorted((r.text.split("\n"), r.n_shared) for r in extract_text(spark.createDataFrame(rows, PAGES)).collect())
    own = {"text 1": 1, "text 2": 1, "text 3": 1, "text 4": 1, "other": 1, "alone": 0, "lost": 0}
    want = [([text, "Read this too"], n) for text, n in own.items()] + [(["text 2", "Read this too"], 1), (["Read this too"], 1)]
    assert got == sorted(want)


def test_pages_of_a_flat_folder_are_compared_with_their_neighbours(spark):
    frame, other = "<p>Site name</p><p>{}</p><p>About us</p>", "<p>Another layout</p><p>{}</p>"
    rows = [(i, f"http://a.org/{i}", (other if i in (100, 139) else frame).format(f"t{i // 4}"), "", 0) for i in range(100, 140)]
    rows += [(1, "http://a.orga/1", frame.format("alone"), "", 0)]
    rows[0] = (100, "http://a.org/100", other.format("first"), "", 0)
    rows[39] = (139, "http://a.org/139", other.format("last"), "", 0)
    want = {i: f"t{i // 4}" for i in range(101, 139)}
    want |= {100: "Another layout\nfirst", 139: "Another layout\nlast", 1: "Site name\nalone\nAbout us"}
    for coalesce in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert got == want


def test_archives_return_what_was_written(spark, scratch_dir):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 200_000, "b"]
    rows = [(9 - i, None if i == 5 else f"http://a.org/{i} é", h, "", 0) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, PAGES)
    got = {r.page_id: r for r in read_archives(write_archives(pages, f"{scratch_dir}/all")).collect()}
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in got.items()} == {
        i: (len((h or "").encode()), digest(h)) for i, _, h, *_ in rows
    }
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        9: ("revisit", 8), 8: ("response", None), 7: ("revisit", 6), 6: ("response", None), 5: ("response", None), 4: ("response", None),
    }
    assert bytes(got[5].payload) == b"x" * 200_000 and bytes(got[9].payload) == b""
    larger = read_archives(write_archives(pages, f"{scratch_dir}/larger", min_revisit_bytes=1)).where("record_type = 'revisit'")
    assert [r.page_id for r in larger.collect()] == [9]
    assert read_archives(write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/none")).count() == 0


def test_reading_is_spread_over_tasks(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(i, None, rng.randbytes(1 << 19).hex(), "", 0) for i in range(24)]
    files = write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), f"{scratch_dir}/one")
    assert files.count() == 1 and files.first().path.startswith("file:")
    plain = files.selectExpr("regexp_replace(path, '^file:/*', '/') AS path")
    for archives in (files, plain):
        read = read_archives(archives).select("page_id", F.spark_partition_id().alias("task")).collect()
        assert sorted(r.page_id for r in read) == list(range(24)) and len({r.task for r in read}) >= 3


def test_zip64_directory():
    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as archive:
        archive.writestr("a.txt", "hello")
    data = plain.getvalue()
    want = zip_members(pa.BufferReader(data))
    end = data.rfind(b"PK\x05\x06")
    count, length, start = struct.unpack("<HII", data[end + 10:end + 20])
    # The same archive, made up to look as if its directory needed 64-bit places.
    wide = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, count, count, length, start)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, end, 1)
    last = struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    assert zip_members(pa.BufferReader(data[:end] + wide + locator + last)) == want
    at, size, method = want["a.txt"]
    assert data[at:at + size] == b"hello" and method == 0
