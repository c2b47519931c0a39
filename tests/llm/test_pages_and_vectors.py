"""Web pages, archives and vectors built here."""

import gzip
import io
import time

import numpy as np

from tallyframe.llm import html_text, topk, warc


def test_article_is_told_from_the_rest():
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="cookie-notice">We use</div>'
        "<article><h1>A &amp; B</h1><p>First <b>bold</b>\n text, long enough.<br><p>Second&nbsp;one.<script>'</p>'</script>"
        '<aside>Side</aside><div id="comments"><p>Nice!</p></div></article><!-- <p>no</p> --><footer>&copy; me</footer>'
    )
    assert html_text.main_text(page) == "A & B\nFirst bold text, long enough.\nSecond one."
    plain = "<body><div>Menu</div><p>A long sentence, with commas, that goes on.</p><p>Another long one, of the same kind.</p>"
    assert html_text.main_text(plain).startswith("A long sentence")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<")] == ["", "", "", "<"]


def test_text_outside_an_article_teaser_stays():
    long = "A long sentence, with commas, that goes on and on, until it ends."
    body = "".join(f"<p>{long} Part {k}.</p>" for k in range(5))
    for start, end in (("<main>", "</main>"), ("<div>", "</div>")):
        page = f"<body>{start}<h1>Title</h1>{body}{end}<article><p>{long} Teaser.</p></article></body>"
        found = html_text.main_text(page).split("\n")
        assert found[:6] == ["Title", *(f"{long} Part {k}." for k in range(5))]


def test_class_words_do_not_hide_an_article():
    long = "A long sentence, with commas, that goes on and on, until it ends."
    article = f"<h1>Title</h1><p>{long}</p><p>{long}</p><p>Short.</p>"
    comments = '<div class="comments">' + "<p>Nice, thanks!</p>" * 40 + "</div>"
    for page in (
        f'<body class="has-sidebar"><article>{article}{comments}</article></body>',
        f'<body><article class="post comments-open">{article}{comments}</article></body>',
        f'<body><article>{article}<p><a class="share">Share</a></p></article></body>',
        f'<body><div>Login</div><div class="header-fixed"><article>{article}{comments}</article></div></body>',
        f'<html class="menu"><body><div class="header-fixed"><div>{article}</div>{comments}</div></body></html>',
    ):
        assert html_text.main_text(page) == f"Title\n{long}\n{long}\nShort."


def test_captures_survive_the_archive(spark, store):
    long = "<p>" + "é" * 600
    rows = [(1, "http://a/x y", long), (2, "http://b", long), (3, "http://c", "WARC/1.1\r\n\r\nshort"), (4, None, None), (None, "http://d", ""), (3, "http://c", "WARC/1.1\r\n\r\nshort")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages, store + "/archive")
    captures = warc.assemble(warc.read_records(spark, store + "/archive")).collect()
    by_page = {c.metadata.fields["page-id"]: c for c in captures}
    assert set(by_page) == {"1", "2", "3", "4", ""} and len(captures) == 5
    assert bytes(by_page["2"].response.payload).decode() == long and by_page["1"].response.payload is None
    assert by_page["1"].response.refers_to == by_page["2"].capture_id
    assert bytes(by_page["3"].response.payload) == b"WARC/1.1\r\n\r\nshort"
    assert by_page["4"].response.payload_bytes == 0 and by_page["4"].request is not None


def test_captures_are_tied_in_either_direction(spark, store):
    def record(kind, name, *concurrent):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *(f"WARC-Concurrent-To: {c}" for c in concurrent)]
        content = "application/warc-fields" if kind == "metadata" else f"application/http;msgtype={kind}"
        block = f"of: {name}\r\n\r\n"
        return "\r\n".join(["WARC/1.0", *lines, f"Content-Type: {content}", f"Content-Length: {len(block)}", "", block]) + "\r\n\r\n"

    records = [
        record("request", "q1", "a1"), record("response", "a1"), record("metadata", "m1", "a1"),
        record("response", "a2", "q2", "m2"), record("request", "q2"), record("metadata", "m2"),
        record("metadata", "m3", "q3"), record("request", "q3"), record("revisit", "a3", "q3"),
        record("metadata", "m4", "q4"), record("request", "q4", "a4"), record("response", "a4", "q4"),
        record("response", "a5"), record("response", "a5"), record("request", "q6", "gone"), record("metadata", "m7"),
    ]
    folder = f"{store}/others"
    lines = spark.createDataFrame([("".join(records),)], "value string").coalesce(1)
    lines.write.text(folder)
    for columns in ([], ["payload"]):
        rows = warc.assemble(warc.read_records(spark, folder).drop(*columns)).collect()
        found = {r.capture_id: (r.request and r.request.record_id, r.metadata and r.metadata.record_id) for r in rows}
        assert found == {"a5": (None, None), **{f"a{k}": (f"q{k}", f"m{k}") for k in (1, 2, 3, 4)}} and len(rows) == 5
    empty = warc.read_records(spark, folder).limit(0)
    assert warc.assemble(empty).count() == 0


def test_archives_gzipped_by_record_are_read():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <%d>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    packed = b"".join(gzip.compress(record % k) for k in range(3))
    found = list(warc.parse_archive(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(packed)))))
    assert [r[0] for r in found] == ["<0>", "<1>", "<2>"]


def test_top_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 5)
    vectors = np.random.default_rng(1).integers(-3, 4, (300, 20))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (500, None), (501, [None] * 20), (None, [1] * 20)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = topk.top_inner_products(table, table.where("vec_id % 20 = 0"), 6).collect()
    expected = set()
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:6]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert topk.top_inner_products(table.limit(0), table, 6).count() == 0


def test_broken_and_wrapped_pages_keep_their_article():
    long = "A long sentence, with commas, that goes on and on, until it ends."
    article = f"<h1>Title</h1><p>{long}</p><p>{long}</p>"
    wanted = f"Title\n{long}\n{long}"
    wide = f"<p>{long * 15}</p>" * 5
    for page in (
        f"<html><head><title>T</title><meta charset=utf-8><body>{article}",  # no end of the head
        f"<head><link rel=x>{article}",
        f"<body><form id=all><nav><a>Home</a></nav><div>{article}</div><input><button>Go</button></form>",
        f"<body><div><aside><p>Short.</p><article>{article}</article></div>",  # no end of the side element
        f"<body><nav><ul><li>Home<article>{article}</article>",
        f"<body><header>Site</header><article><header><h1>Title</h1></header><p>{long}</p><p>{long}</p></article>",
        f'<body><article>{article}<div class="comments">{wide}</div></article>',
        f"<body><article>{article}<form><label>Your name</label></form></article>",
    ):
        assert html_text.main_text(page) == wanted, page


def test_broken_markup_is_read_once():
    started = time.process_time()
    for piece in ("<a ", "<script ", "<! ", '<a "', "<a '\"", "<div class=x ", "<!--", "</"):
        html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 60
