"""Derive metadata and plain-text records from the response records of a web archive (WARC 1.1).

Every response becomes two records that refer to it: ``metadata`` with the HTTP
status and headers, title and links, and ``conversion`` with the page's text.
Both keep the target address, date and payload digest of their source.

Chunked and compressed bodies (gzip, deflate) are undone first.  A body that is
no text, or is packed in another way, has a metadata record only.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
_KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID", "WARC-IP-Address")
_HIDDEN = {"script", "style", "template", "noscript"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "em", "font", "i", "img", "kbd", "mark", "q", "s", "samp",
           "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
# A compressed body that grows beyond this many bytes is no page, and would not fit into a task's memory.
MOST_BYTES = 1 << 28

_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*+(?:;[^\r\n]*+)?\r\n")
_CHARSET = re.compile(rb"charset\s{0,9}=[\s\"']{0,9}([\w.:-]{1,40})")
_NUMBER = re.compile("&#(?=[0-9])0*+([0-9]*+)")
# Every pattern takes what it has read, to the end of the page if it isn't closed, so each character is read once.
_VALUE = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_MARKUP = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|{_VALUE})*+)(?:>|\Z)"
                     r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(rf"([^\s/>=]++)(?:\s*+({_VALUE}))?")
_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in ("script", "style", "title", "textarea")}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One record with its block's length and digest."""
    headers = headers | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    return "\r\n".join([VERSION, *(f"{k}: {v}" for k, v in headers.items()), "", ""]).encode() + block + b"\r\n\r\n"


def fields(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """The first line, the named fields and the rest of a header block; of a repeated field the values are joined."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    named, spelled = {}, {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            key = spelled.setdefault(name.strip().lower(), name.strip())
            named[key] = f"{named[key]}, {value.strip()}" if key in named else value.strip()
    return first, named, rest


def _plain(text: str) -> str:
    """``text`` with its character references resolved; a number beyond all characters is cut to a length that still is."""
    return html.unescape(_NUMBER.sub(lambda m: f"&#{m[1][:8] or 0}", text))


def _link(attributes: str) -> str:
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "href":
            value = value[1:].strip()
            return " ".join(_plain(value.strip(value[0]) if value[:1] in ("'", '"') else value).split())
    return ""


def page_text(page: str) -> tuple[str, str, list[str]]:
    """Title, visible text (a line per block, single spaces) and link targets of a page, in time linear in its length."""
    parts, title, links, hidden, at = [], [], [], 0, 0
    while found := _MARKUP.search(page, at):
        if not hidden:
            parts.append(_plain(page[at:found.start()]))
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE or tag == "br":
            parts.append("\n")
        if found["end"]:
            hidden -= tag in _HIDDEN and hidden > 0
        elif tag in _CLOSING:
            # Markup means nothing in these, up to their own end.
            start, at = at, _CLOSING[tag].search(page, at).start()
            if tag == "title":
                title.append(_plain(page[start:at]))
            elif tag == "textarea" and not hidden:
                parts.append(_plain(page[start:at]))
        elif tag in _HIDDEN:
            hidden += 1
        elif tag == "a" and (link := _link(found["rest"])):
            links.append(link)
    if not hidden:
        parts.append(_plain(page[at:]))
    return " ".join(" ".join(title).split()), _lines("".join(parts)), links


def _lines(text: str) -> str:
    """``text`` with single spaces and without blank lines."""
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def _unchunked(body: bytes) -> bytes:
    """The chunks of ``body`` put together; a body that is not made of chunks, as some crawlers store it, stays."""
    parts, at = [], 0
    while at < len(body):
        size = _CHUNK.match(body, at)
        if not size:
            return body
        start, at = size.end(), size.end() + int(size[1], 16)
        if start == at:
            break
        parts.append(body[start:at])
        at += 2
    return b"".join(parts)


def _inflated(body: bytes) -> bytes | None:
    """``body`` decompressed as far as it goes; as it is if it is not compressed; None beyond ``MOST_BYTES``."""
    for bits in (47, -15):  # with a gzip or zlib header, and without any
        parts, rest, room = [], body, MOST_BYTES
        try:
            while rest:
                stream = zlib.decompressobj(bits)
                parts.append(stream.decompress(rest, room + 1))
                room -= len(parts[-1])
                if room < 0:
                    return None
                rest = stream.unused_data
        except zlib.error:
            pass
        if any(parts) and (bits > 0 or stream.eof):
            return b"".join(parts)
    return body


def readable(http: dict[str, str], body: bytes) -> tuple[str | None, bool]:
    """The text of a ``body`` without chunks (None if it is no text) and whether it is HTML; ``http`` has lower-case names."""
    for coding in reversed(http.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
        elif coding.strip() not in ("", "identity"):
            body = None
        if body is None:
            return None, False
    kind, _, options = http.get("content-type", "").lower().partition(";")
    page = kind.strip() in ("", "text/html", "application/xhtml+xml")
    charset = options.partition("charset=")[2].split(";")[0].strip(" \"'")
    if not charset and page and (named := _CHARSET.search(body[:1024].lower())):
        charset = named[1].decode("ascii", "replace")
    if not page and not kind.strip().startswith("text/") or b"\0" in body and not charset.startswith(("utf-16", "utf-32")):
        return None, False
    try:
        return body.decode(charset or "utf-8", "replace").removeprefix("\ufeff"), page
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace"), page


def derive(response: bytes | None) -> list[tuple]:
    """(type, record_id, refers_to, target_uri, payload_digest, text, record) for each record derived from a response.

    An empty page has an empty conversion record, a body that is no text has
    none.  Anything but a well-formed response record gives no record at all.
    """
    version, named, rest = fields(response or b"")
    source, size = named.get("WARC-Record-ID"), named.get("Content-Length", "")
    if not version.startswith("WARC/") or named.get("WARC-Type") != "response" or not source or not size.isdecimal() or len(size) > 18:
        return []
    status, http, payload = fields(rest[: int(size)])
    http = {k.lower(): v for k, v in http.items()}
    if "chunked" in http.get("transfer-encoding", "").lower():
        payload = _unchunked(payload)
    content, page = readable(http, payload)
    title, text, links = page_text(content) if page else ("", content and _lines(content), [])
    payload_digest = named.get("WARC-Payload-Digest") or digest(payload)
    about = [("http-status", status), *((f"http-header-{k}", v) for k, v in http.items()), ("title", title),
             *(("outlink", link) for link in links)]
    out = []
    for kind, content, block in (("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about)),
                                 ("conversion", "text/plain; charset=utf-8", text)):
        if block is None:
            continue
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source} | {k: named[k] for k in _KEPT if k in named}
        headers |= {"Content-Type": content, "WARC-Source-Payload-Digest": payload_digest}
        block = block.encode("utf-8", "replace")
        out.append((kind, own, source, named.get("WARC-Target-URI"), payload_digest, block.decode(), record(headers, block)))
    return out


def derivatives(responses: DataFrame, column: str = "record") -> DataFrame:
    """The derived records of every response in binary ``column``; other columns are kept, unless their names are needed.

    Repeated responses give repeated records.
    """
    fields_of = ["type", "record_id", "refers_to", "target_uri", "payload_digest", "text", "record"]
    kept = [c for c in responses.columns if c not in (*fields_of, column)]

    @F.pandas_udf("array<struct<type string, record_id string, refers_to string, target_uri string, payload_digest string, "
                  "text string, record binary>>")
    def derived(records: pd.Series) -> pd.Series:
        return records.map(lambda r: [dict(zip(fields_of, d)) for d in derive(r)], na_action=None)

    return responses.select(*kept, F.explode(derived(column)).alias("_derived")).select(*kept, "_derived.*")
