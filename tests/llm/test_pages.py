"""Page operators: addresses, visible text and archives."""

from __future__ import annotations

import gzip
import hashlib
import re

import pytest

from tarmac.llm.html import build_tree, extract_text, render
from tarmac.llm.urls import judge_urls, thin_addresses
from tarmac.llm.warc import convert_archives, original_keys, parse_arc, read_archives

ENTRIES = [("com/", "allow", 0), ("example.com/en/", "block", 0), ("net/es/", "block", 0), ("bad.org", "block", 1), (None, "block", 1)]


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        (None, ("", "", None, "allow")),
        ("no address", ("", "", None, "allow")),
        ("http://A.COM", ("a.com", "", None, "allow")),
        ("https://www.Example.com/en/x?y#z", ("www.example.com", "/en/x", "example.com/en/", "block")),
        ("http://example.com?/en/", ("example.com", "", None, "allow")),
        ("http://x.net/es", ("x.net", "/es", None, "allow")),
        ("http://x.net/es/1", ("x.net", "/es/1", "net/es/", "block")),
        ("http://very.bad.org/any#x", ("very.bad.org", "/any", "bad.org", "block")),
        ("http://notbad.org/", ("notbad.org", "/", None, "allow")),
        ("a://b://c.com/", ("b:", "//c.com/", None, "allow")),
    ],
)
def test_verdicts(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "clash"), (1, url, "clash")], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(ENTRIES, "entry string, verdict string, rank int"))
    assert [tuple(r) for r in got.select("host", "path", "rule", "verdict").collect()] == [expected] * 2


def test_very_long_addresses(spark):
    urls = ["http://bad.org" + "/folder" * 60_000, "http://" + "a." * 60_000 + "bad.org/x", "http://x.net/es/" + "y" * 300_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(ENTRIES, "entry string, verdict string, rank int")).orderBy("page_id")
    assert [r.rule for r in got.select("rule").collect()] == ["bad.org", "bad.org", "net/es/"]


def test_addresses_of_thin_pages_are_listed_alone(spark):
    rows = [
        (1, "http://A.com/x/?q=1", "<p>two words<script>not these words</script>"),
        (2, "http://a.com/x/", None),
        (3, "http://a.com/x/more", "<b>three</b> more words"),
        (4, "http://sub.a.com/x/", "one two three four"),
        (5, "http://a.com", "thin"),
        (6, "http://a.com/seen", "thin"),
        (7, "http://a.com/seen#later", "now it has text"),
        (8, "http://a.com/open", "one <style>all of this is style"),
        (9, None, "thin"),
        (10, "http://a.com/less", "1 < 2 <" + "<" * 100_000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    thin = thin_addresses(pages, 3)
    assert {r.entry for r in thin.collect()} == {"a.com/x/?", "a.com?", "a.com/open?"}
    got = judge_urls(pages, thin.selectExpr("entry", "'block' AS verdict", "0 AS rank"))
    assert {r.page_id for r in got.filter("verdict = 'block'").collect()} == {1, 2, 5, 8}


def text_of(page: str) -> str:
    return render(build_tree(page))


def test_layout():
    page = """<head><title>no</title></head>Hi <b>there</b> &amp; you<p>one<p>two <span style="display:none">no</span>end
    <ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><table><tr><th>Name<th>Age<tr><td>Al<td>7</table>
    <pre>\n a\n   b</pre><div hidden>no</div>x<br>y<script>var a="</p>";</script>"""
    assert text_of(page) == (
        "Hi there & you\n\none\n\ntwo end\n\n- a\n- b\n  3. x\n  4. y\n\nName  Age\nAl    7\n\n a\n   b\n\nx\ny"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<table><colgroup><col><col><tbody><tr><td>a<td>b</table>", "a  b"),
        ("<table><caption>c<tr><td>a<td>b</table>", "c\na  b"),
        ("<table><tr>stray<td>a<td>b</tr></table>", "stray\na  b"),
        ("<table><tbody><form><tr><td>a<td>b</tr></form><p>more</p></tbody></table>", "more\n\na  b"),
        ("<table><tr><form><td>a</td><td>b</td></form></tr></table>", "a  b"),
        ('<a title="the hidden truth">text</a><i data-x="style=\'display:none\'">too</i>', "texttoo"),
        ("x<b HIDDEN>no</b><b style=display:none>no</b><b style='color:red; visibility: hidden'>no</b>", "x"),
    ],
)
def test_all_visible_text_is_kept(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<table><tr><td><p>one<p>two<ul><li>a<li>b</ul><pre>x\n\n\n  y</pre></table>", "one\n\ntwo\n\n- a\n- b\n\nx\n\n\n  y"),
        ("<table><tr><td>menu<td><table><tr><td>a<td>b<tr><td>cc<td>d</table></table>", "menu\n\na   b\ncc  d"),
        ("<table><tr><td>a<br>bb<td>c<tr><td>d<td>e<br>f</table>", "a   c\nbb\nd   e\n    f"),
        (f"<table><tr><td>{'word ' * 12}<td>1<tr><td>x<td>2</table>", f"{'word ' * 12} 1\nx{' ' * 60}2"),
        (f"<table><tr><td>{'word ' * 20}<td>1<tr><td>x<td>2</table>", f"{'word ' * 16} 1\n{('word ' * 4).strip()}\nx{' ' * 80}2"),
    ],
)
def test_cells_keep_their_lines(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<pre><code>if x:\n    <b>y</b>()\n\nz  = 1\n</code></pre>", "if x:\n    y()\n\nz  = 1"),
        ("<pre>a<br>  b<span hidden>no</span><div>c</div>d</pre>e", "a\n  b\nc\nd\n\ne"),
        ("<ul><li><pre>a\n b</pre><li>c</ul>", "- a\n   b\n\n- c"),
        ("<table><tr><td><pre>a\n  b</pre><td>c</table>", "a    c\n  b"),
    ],
)
def test_preformatted_text_keeps_lines_and_indent(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize("depth", [160, 500, 20_000])
def test_any_depth_keeps_layout_and_hides_what_is_hidden(depth):
    inner = "<p hidden>SECRET</p><table><tr><td>a<td>b</table><pre><code>x\n y</code></pre>"
    for tag in ("div", "b"):
        assert text_of(f"<{tag}>" * depth + inner + f"</{tag}>" * depth + "end") == "a  b\n\nx\n y\n\nend"
    assert text_of("<table><tr><td>" * min(depth, 500) + inner) == "a  b\n\nx\n y"
    assert text_of("<div hidden>" + "<div>" * depth + "SECRET" + "</div>" * depth + "</div>shown") == "shown"


@pytest.mark.parametrize("page", ["", "<", "<<a", "</p>", "a<b", "<table><td>x", "<div>" * 3000 + "x", "<a href='>" * 300])
def test_broken_pages_are_rendered(page):
    assert isinstance(text_of(page), str)


def test_texts_of_a_table(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, None), (2, "")], "page_id long, html string")
    assert sorted(map(str, extract_text(pages).collect())) == sorted(
        ["Row(page_id=1, text='a')"] * 2 + ["Row(page_id=None, text='')", "Row(page_id=2, text='')"]
    )


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A made-up legacy archive."""
    about = f"{version} 0 test\nnames of the fields\n".encode()
    between = "" if version == 1 else "200 - - 0 file.arc "
    parts = [(f"filedesc://file.arc 0.0.0.0 19960101000000 text/plain {between}{len(about)}\n").encode() + about]
    parts += [f"{url} 1.2.3.4 {date} text/html {between}{len(body)}\n".encode() + body for url, date, body in records]
    return b"\n".join(parts)


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_archive_round_trip(spark, version, pack):
    same, short = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n" + b"x" * 1000, b"HTTP/1.0 200 OK\r\n\r\n" + b"y" * 999
    records = [("http://a/ 1", "19970101000000", same), ("http://a/2", "19980101000000", same), ("dns:a", "1999", b"raw\n\n"), ("http://a/3", "2000", short), ("http://a/4", "2000", short)]
    archives = spark.createDataFrame([("one", pack(arc(version, records))), ("none", None)], "archive string, content binary")
    rows = {r.url: r for r in read_archives(spark, convert_archives(archives)).collect()}
    assert [rows[u].record_type for u, _, _ in records] == ["revisit", "response", "resource", "response", "response"]
    assert rows["http://a/ 1"].refers_to == rows["http://a/2"].record_id
    assert rows["http://a/ 1"].date == "1997-01-01T00:00:00Z"
    for url, _, body in records:
        payload = re.sub(rb"^HTTP/.*?\r\n\r\n", b"", body, flags=re.S)
        assert (rows[url].payload_bytes, rows[url].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_any_address_and_number_survives(spark):
    """The largest number decides which of equal payloads is kept, whatever the dates say."""
    largest = 2**63 - 1
    captures = {n: f"filedesc://x {i}" for i, n in enumerate([largest, 5, -largest, 10**12, 0])}
    head = b"HTTP/1.0 200 OK\r\nX-Other: 9\r\nPage: %d\r\n\r\n"
    records = [(url, str(2000 + i), head % n + b"x" * 1000) for i, (n, url) in enumerate(captures.items())]
    archives = spark.createDataFrame([("a", arc(1, records[:2])), ("b", arc(2, records[2:] + [("http://none/", "2020", b"HTTP/1.0 200 OK\r\n\r\n" + b"x" * 1000)]))], "archive string, content binary")
    found = original_keys(read_archives(spark, convert_archives(archives, rank_header="Page")), "page").collect()
    assert {r.key: (r.url, r.record_type, r.original_key) for r in found} == {
        n: (url, "response" if n == largest else "revisit", None if n == largest else largest) for n, url in captures.items()
    } | {None: ("http://none/", "revisit", largest)}


def test_damaged_archives_are_refused():
    data = arc(1, [("http://a/", "1999", b"12345")])
    for broken in (data[:-2], data + b"\nnot a header\n"):
        with pytest.raises(ValueError):
            list(parse_arc(broken))
