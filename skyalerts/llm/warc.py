"""Derivatives of WARC response records: linked metadata and plain-text conversion records.

Each response gives a ``metadata`` record that describes it and, if its content
is text, a ``conversion`` record with that text.  Both name the response they
come from (``WARC-Refers-To``) with its address, date and digests, and the
metadata record repeats all WARC and HTTP headers of the source.  Record ids
are derived from the source's id, so a repeated run gives the same records.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|dl|dt|dd|tr|table|article|section|header|footer|nav|aside"
                    r"|main|pre|blockquote|form|body|figure|figcaption)\b", re.I)
_TAG = re.compile(r"""<[a-zA-Z/!?](?>[^<>"']+|"[^"]*"|'[^']*')*+>""")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=", re.I)

FACTS = ("status int, http_headers string, media_type string, charset string, title string, "
         "links int, text string")


def html_text(html: str) -> str:
    """The visible text of a page: one line for each block, single spaces, entities resolved."""
    html = _HIDDEN.sub(" ", html)
    html = _BREAK.sub(lambda m: "\n" + m[0], " ".join(html.split()))
    lines = (" ".join(unescape(line).split()) for line in _TAG.sub("", html).split("\n"))
    return "\n".join(line for line in lines if line)


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked HTTP body, as far as it is well formed."""
    out, at = [], 0
    while (stop := body.find(b"\r\n", at)) >= 0:
        size = body[at:stop].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size) or not int(size, 16):
            break
        out.append(body[stop + 2:stop + 2 + int(size, 16)])
        at = stop + 4 + int(size, 16)
    return b"".join(out)


def _decoded(body: bytes, encodings: str) -> bytes | None:
    """The body without its content encodings; ``None`` if one of them is not known here."""
    for name in reversed([e.strip().lower() for e in encodings.split(",")]):
        if name in ("gzip", "x-gzip", "deflate"):
            # With a zlib or gzip header, or raw; some servers name an encoding that they do not use.
            for window in (47, -15):
                try:
                    body = zlib.decompressobj(window).decompress(body)
                    break
                except zlib.error:
                    pass
        elif name not in ("", "identity"):
            return None
    return body


def read_response(content: bytes | None) -> tuple:
    """The facts of one HTTP response (see ``FACTS``); text is None unless its content is text."""
    head, _, body = (content or b"").partition(b"\r\n\r\n")
    status_line, *lines = head.decode("latin-1").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    status = re.match(r"HTTP/\S+ (\d{3})\b", status_line)
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    body = _decoded(body, fields.get("content-encoding", ""))
    readable = body is not None
    body = body or b""
    content_type = fields.get("content-type", "")
    media_type = content_type.split(";")[0].strip().lower()
    named = _CHARSET.search(content_type.encode("latin-1")) or _CHARSET.search(body[:2048])
    charset = named[1].decode("latin-1").lower() if named else "utf-8"
    try:
        page = body.decode(charset, "replace")
    except LookupError:
        charset, page = "utf-8", body.decode("utf-8", "replace")
    is_html = readable and media_type in ("text/html", "application/xhtml+xml")
    title = _TITLE.search(page) if is_html else None
    text = html_text(page) if is_html else page if readable and media_type.startswith("text/") else None
    return (int(status[1]) if status else None, "\r\n".join(lines), media_type, charset,
            " ".join(unescape(title[1]).split()) if title else None,
            sum(1 for _ in _LINK.finditer(page)) if is_html else 0, text)


def _read_responses(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in FACTS.split(", ")]
    for contents in batches:
        facts = pd.DataFrame([read_response(c) for c in contents], columns=names)
        yield facts.astype({"status": "Int32", "links": "int32"})


def _record_id(source: Column, kind: str) -> Column:
    """A UUID made from the source record's id and the kind of derivative."""
    digits = F.md5(F.concat_ws(" ", F.lit(kind), source).cast("binary"))
    uuid = F.regexp_replace(digits, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5")
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _record(kind: str, media_type: str, content: Column) -> Column:
    """One derived record: its type, id, headers and content."""
    source = F.col("headers")
    record_id = _record_id(source["WARC-Record-ID"], kind)
    digest = F.concat(F.lit("sha1:"), F.sha1(content))
    headers = {
        "WARC-Type": F.lit(kind), "WARC-Record-ID": record_id,
        "WARC-Refers-To": source["WARC-Record-ID"],
        "WARC-Target-URI": source["WARC-Target-URI"], "WARC-Date": source["WARC-Date"],
        "WARC-Refers-To-Target-URI": source["WARC-Target-URI"], "WARC-Refers-To-Date": source["WARC-Date"],
        "WARC-Refers-To-Payload-Digest": source["WARC-Payload-Digest"],
        "Content-Type": F.lit(media_type), "WARC-Block-Digest": digest,
        "Content-Length": F.octet_length(content).cast("string"),
    }
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in headers.items()])
    known = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    return F.struct(F.lit(kind).alias("warc_type"), record_id.alias("record_id"),
                    source["WARC-Record-ID"].alias("refers_to"),
                    source["WARC-Target-URI"].alias("target_uri"),
                    source["WARC-Payload-Digest"].alias("source_digest"),
                    known.alias("headers"), content.alias("content"))


def _field(name: str, value: Column) -> Column:
    """A line ``name: value``, or null without a value."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of WARC responses.

    Takes ``headers`` (the WARC headers, a map) and ``content`` (the HTTP
    message, binary); other columns and records of other types are ignored.
    Returns ``warc_type, record_id, refers_to, target_uri, source_digest,
    headers, content``: a metadata record for each response and a conversion
    record for each one whose content is text, empty text included.  A null or
    malformed message has a metadata record only, as has one in a content encoding
    other than gzip and deflate.  Repeated responses give repeated records, and an
    empty table gives none.
    """
    facts = F.pandas_udf(_read_responses, FACTS)(F.col("content"))
    read = (responses.filter(F.col("headers")["WARC-Type"] == "response")
            .select("headers", facts.alias("facts")))
    source = F.array_join(F.transform(F.map_entries("headers"),
                                      lambda e: F.concat(F.lit("source-"), e["key"], F.lit(": "), e["value"])), "\r\n")
    http = F.regexp_replace(F.col("facts.http_headers"), r"(?m)^(?=[^\r\n])", "http-")
    described = F.concat_ws(
        "\r\n", source, _field("http-status", F.col("facts.status")), F.when(http != "", http),
        _field("charset", F.col("facts.charset")), _field("title", F.col("facts.title")),
        _field("links", F.col("facts.links")), _field("text-chars", F.length("facts.text")), F.lit(""))
    records = F.array(
        _record("metadata", "application/warc-fields", described.cast("binary")),
        F.when(F.col("facts.text").isNotNull(),
               _record("conversion", "text/plain; charset=utf-8", F.col("facts.text").cast("binary"))))
    return read.select(F.inline(F.filter(records, lambda r: r.isNotNull())))


def record_bytes(headers: Column, content: Column) -> Column:
    """A record as it stands in a WARC file."""
    lines = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, ""), F.lit("\r\n"))
    return F.concat(head.cast("binary"), content, F.lit("\r\n\r\n").cast("binary"))
