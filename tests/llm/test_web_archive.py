"""Derived archive records: stored forms of bodies, what is no text, and hostile or odd pages."""

from __future__ import annotations

import gzip
import zlib

import pytest

from loglake.llm import web_archive as wa

PAGE = "<title>Café</title><p>One <b>two</b></p><a href='/next?a=1&amp;b=2'>three</a>".encode()
WANTED = ("Café", "One two\nthree", ["/next?a=1&b=2"])
PNG = b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR"


def chunked(body: bytes, size: int = 7) -> bytes:
    parts = [body[k:k + size] for k in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def response(headers: str, body: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    return wa.record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/"}, http)


def derived(headers: str, body: bytes) -> dict[str, str]:
    return {kind: text for kind, _, _, _, _, text, _ in wa.derive(response(headers, body))}


def raw_deflate(body: bytes) -> bytes:
    stream = zlib.compressobj(wbits=-15)
    return stream.compress(body) + stream.flush()


@pytest.mark.parametrize("headers, body", [
    ("Content-Type: text/html; charset=utf-8", PAGE),
    ("content-type: text/html\r\ncontent-encoding: gzip", gzip.compress(PAGE)),
    ("Content-Encoding: gzip", gzip.compress(PAGE[:20]) + gzip.compress(PAGE[20:])),
    ("Content-Encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: deflate", raw_deflate(PAGE)),
    ("Transfer-Encoding: chunked", chunked(PAGE)),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(PAGE))),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", PAGE),  # undone by the crawler, which kept the headers
    ("Content-Type: text/html; charset=latin-1", PAGE.decode().encode("latin-1")),
    ("Content-Type: text/html", b"<meta charset='latin-1'>" + PAGE.decode().encode("latin-1")),
    ("Content-Type: text/html; charset=utf-16", PAGE.decode().encode("utf-16")),
    ("Content-Type: text/html; charset=no-such", PAGE),
    ("Content-Type: text/html; charset=idna", PAGE),
])
def test_stored_forms_of_one_page(headers, body):
    found = derived(headers, body)
    assert found["conversion"] == WANTED[1]
    assert f"title: {WANTED[0]}\r\noutlink: {WANTED[2][0]}\r\n" in found["metadata"]


@pytest.mark.parametrize("headers, body", [
    ("Content-Type: image/png", PNG), ("Content-Type: text/html", PNG), ("", PNG), ("Content-Type: application/json", b"{}"),
    ("Content-Encoding: br", b"\x0b\x02\x80page\x03"), ("Content-Encoding: gzip", gzip.compress(PAGE)[:5] + b"\0broken"),
])
def test_what_is_no_text_has_metadata_only(headers, body):
    assert derived(headers, body).keys() == {"metadata"}


def test_plain_and_empty_texts():
    assert derived("Content-Type: text/plain", b"1 < 2  <b>\r\n\r\nnext")["conversion"] == "1 < 2 <b>\nnext"
    assert derived("Content-Type: text/html", b"")["conversion"] == ""


def test_bodies_that_grow_without_end_are_no_pages(monkeypatch):
    monkeypatch.setattr(wa, "MOST_BYTES", 1000)
    assert derived("Content-Encoding: gzip", gzip.compress(b"a" * 1000))["conversion"] == "a" * 1000
    assert derived("Content-Encoding: gzip", gzip.compress(b"a" * 1001)).keys() == {"metadata"}


@pytest.mark.parametrize("page, text", [
    ("a<!-- <p>x</p> -->b<!-->c<!doctype html>d", "abcd"),
    ("1 < 2 &lt; 3 &#65;&#0066; &unknown;", "1 < 2 < 3 AB &unknown;"),
    ("<p title='a > b'>one</p><p don't>two", "one\ntwo"),
    ("<script>if (a</b/.exec('<p>')) {}</script>one<STYLE>p {}</Style >two", "one\ntwo"),
    ("<noscript><p>off</p></noscript>on</noscript> still", "on\nstill"),
    ("<textarea><b>typed</b></textarea>", "<b>typed</b>"),
    ("end <a href='never closed", "end"),
])
def test_visible_text(page, text):
    assert wa.page_text(page)[1] == text


@pytest.mark.parametrize("part", ["<a ", "<a href=\"", "<a b=", "<", "</", "<!--", "<title>", "<script>", "&#1", "<a x" + " " * 60])
def test_long_malformed_pages_take_linear_time(part):
    # A parser that starts again at every "<" would need hours for these.
    wa.page_text(part * (1_000_000 // len(part)))
    wa.page_text("&#" + "1" * 1_000_000)


def test_odd_rows(spark):
    page = response("Content-Type: text/html", PAGE)
    rows = [(1, "x", bytearray(page)), (1, "x", bytearray(page)), (None, None, None), (2, "y", bytearray(b"")),
            (3, "z", bytearray(page.replace(b"Content-Length: ", b"Content-Length: " + b"9" * 5000)))]
    table = spark.createDataFrame(rows, "page_id long, text string, record binary")
    found = wa.derivatives(table)
    assert found.columns == ["page_id", "type", "record_id", "refers_to", "target_uri", "payload_digest", "text", "record"]
    assert sorted((r.page_id, r.type) for r in found.collect()) == [(1, "conversion")] * 2 + [(1, "metadata")] * 2
    assert wa.derivatives(table.limit(0)).count() == 0
