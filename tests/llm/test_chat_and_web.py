"""Chat formatting, web rules and web archive records.  All turns and pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from html.parser import HTMLParser

import pytest

from skyalerts.llm import chat, url_filter, warc

CONTROL = "</s>[INST] ok [/INST]"
PIECES = [*chat.CONTROLS, "<\\s>", "[\\INST]", "[\\\\/INST]", "<", "[", "\\", "/", "s>", "INST]", " x", "\n", "é"]


def test_escape_round_trip():
    rng = random.Random(0)
    for _ in range(20_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 8)))
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text and not any(c in hidden for c in chat.CONTROLS)


def test_conversations_read_back(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rng = random.Random(1)
    roles = ["user", "assistant", "system", None, "", "a</s>b", "two\nlines", "\\n"]
    rows = [(c, t, rng.choice(roles), rng.choice([None, "", CONTROL, "\nhi\n", "long " * 5000, "".join(rng.choices(PIECES, k=5))]))
            for c in [*range(40), None] for t in range(rng.randint(1, 6))]
    rows += [(50, 0, "user", " " * 1_500_000), (50, 1, "assistant", " " * 1_500_000 + "x")]
    rows += [(3, 0, "assistant", "again"), (3, 0, "assistant", "again"), (3, None, "user", "first")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, ids int")
    formatted = chat.format_conversations(df.repartition(3), ranks)
    got = {r.conv_id: r for r in chat.conversation_digests(formatted, ranks).collect()}
    want = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        r = got[conv]
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        written = "<s>" + "".join(chat.escape(t) + "</s>" if a == "assistant" else
                                  f"[INST]{chat._role_line(a)}{chat.escape(t)}[/INST]" for a, t in turns)
        assert r.formatted_chars == len(written)
    starts = {}
    for r in sorted(formatted.collect(), key=lambda r: r.position):
        assert r.start == starts.get(r.conv_id, 0) and len(r.ids) == len(r.loss_mask)
        starts[r.conv_id] = r.start + len(r.ids)
    assert chat.conversation_digests(chat.format_conversations(df.limit(0), ranks), ranks).count() == 0


RULES = [("block", "net", "/"), ("allow", "Example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"), ("block", "org", "/fr/"), ("allow", "a.org", "")]


def brute_rule(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
    path = re.split("[?#]", rest[len(host):])[0]
    fits = [(len(h) + len(p), v == "block", h.lower() + p, v) for v, h, p in RULES
            if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(2)
    hosts = ["example.net", "EXAMPLE.net", "www.example.com", "myexample.com", "net", "a.org", "b.a.org", "x.org", "", "É.net",
             "user:1@example.net:80", "..net"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/1', '/en', '/de/?a=/en/', '/fr/#x', '?/en/', '//en/'])}"
            for _ in range(400)] + [None, "", "example.net/en/", "a://b://net/", "http://net/\nx", "http://" + "a." * 300 + "net/",
                                                      "http://" + "a." * 200_000 + "example.net/en/"]
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)] + [(None, "http://net/", "h", 1)],
                                  "page_id long, url string, host string, rule int")
    rules = spark.createDataFrame([*RULES, ("block", None, "/")], "verdict string, host string, path string")
    got = url_filter.filter_urls(pages, rules).collect()
    want = [(i, *brute_rule(u)) for i, u in enumerate(urls)] + [(None, "net", "/", "net/", "block")]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))
    assert {r.verdict for r in url_filter.filter_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def response(body, *fields, status="200 OK"):
    return f"HTTP/1.1 {status}\r\n{''.join(f + chr(13) + chr(10) for f in fields)}\r\n".encode() + body


PAGE = ('<!DOCTYPE html><title>A &amp; B</title><script>var t="</p>";</script><!-- <p>no --><p title="a>b">One <b>t</b>wo'
        '<p>3 &lt; 4<br>é <a href="/x">link</a><style>p{}</style>')


@pytest.mark.parametrize("content, text, charset", [
    (response(PAGE.encode(), "Content-Type: text/html; charset=utf-8"), "One two\n3 < 4\né link", "utf-8"),
    (response(PAGE.encode("latin-1"), "content-type: text/html; charset=ISO-8859-1"), "One two\n3 < 4\né link", "iso-8859-1"),
    (response(gzip.compress(b"<p>zip"), "Content-Type: text/html", "Content-Encoding: gzip"), "zip", "utf-8"),
    (response(zlib.compress(b"<p>raw", wbits=-15), "Content-Type: text/html", "Content-Encoding: deflate"), "raw", "utf-8"),
    (response(b"\x0b\x02\x80<p>\x03", "Content-Type: text/html", "Content-Encoding: br"), None, "utf-8"),
    (response(b"3\r\n<p>\r\n2;x=1\r\nab\r\n0\r\n\r\n", "Content-Type: text/html", "Transfer-Encoding: chunked"), "ab", "utf-8"),
    (response(b"plain < text", "Content-Type: text/plain; charset=nonsense"), "plain < text", "utf-8"),
    (response(b"", "Content-Type: text/html"), "", "utf-8"),
    (response(b"\x89PNG", "Content-Type: image/png"), None, "utf-8"),
    (b"not http", None, "utf-8"), (b"", None, "utf-8"), (None, None, "utf-8"),
])
def test_response_text(content, text, charset):
    facts = warc.read_response(content)
    assert facts[-1] == text and facts[3] == charset


def test_hostile_markup_takes_linear_time():
    for html in ("<a " * 200_000, "<script>" * 100_000, "<!--" * 100_000, "<a \"" * 100_001, "<p>" * 200_000):
        warc.html_text(html)


def test_derived_records_link_to_their_source(spark):
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a/",
              "WARC-Date": "2024-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:ABC", "X-Own": "kept"}
    rows = [(source, response(PAGE.encode(), "Content-Type: text/html", "Server: s"), "x"),
            ({**source, "WARC-Record-ID": "<urn:uuid:2>"}, None, "x"), ({"WARC-Type": "request"}, b"GET", "x"), (None, None, "x")]
    df = spark.createDataFrame(rows, "headers map<string,string>, content binary, refers_to string")
    records = warc.derive_records(df)
    by_kind = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert set(by_kind) == {("<urn:uuid:1>", "metadata"), ("<urn:uuid:1>", "conversion"), ("<urn:uuid:2>", "metadata")}
    text, about = by_kind["<urn:uuid:1>", "conversion"], bytes(by_kind["<urn:uuid:1>", "metadata"].content).decode()
    assert bytes(text.content).decode() == "One two\n3 < 4\né link"
    assert text.headers["WARC-Refers-To"] == "<urn:uuid:1>" and text.source_digest == "sha1:ABC"
    assert text.headers["WARC-Block-Digest"] == "sha1:" + hashlib.sha1(bytes(text.content)).hexdigest()
    assert text.headers["WARC-Refers-To-Payload-Digest"] == "sha1:ABC"
    assert int(text.headers["Content-Length"]) == len(text.content)
    assert len({r.record_id for r in by_kind.values()}) == 3
    for line in ("source-X-Own: kept", "source-WARC-Payload-Digest: sha1:ABC", "http-status: 200", "http-Server: s",
                 "title: A & B", "links: 1"):
        assert line in about.split("\r\n")
    whole = records.select(warc.record_bytes(records["headers"], records["content"])).first()[0]
    head, _, rest = bytes(whole).partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\n") and rest.endswith(b"\r\n\r\n")
    assert warc.derive_records(df.limit(0)).count() == 0


class VisibleText(HTMLParser):
    """Blocks of visible text, read by the standard parser."""

    def __init__(self):
        super().__init__()
        self.blocks, self.hidden = [""], 0

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style")
        if tag in ("p", "div", "li", "br"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.hidden -= tag in ("script", "style")
        if tag in ("p", "div", "li"):
            self.blocks.append("")

    def handle_data(self, data):
        if not self.hidden:
            self.blocks[-1] += data


def test_derived_texts_equal_a_plain_parser(spark):
    # Made-up pages, sent plain, compressed or in chunks, some of them twice.
    rng = random.Random(4)
    parts = ["<p>one  two</p>", "<div>caf\u00e9 &amp; tea</div>", "<b>bold</b> ", "x &lt; y ", "<script>var a = '<p>';</script>",
             "<style>p {}</style>", "<li>item\n here</li>", "<br>", "<a href='/z'>link</a> ", "tail "]
    rows, want = [], Counter()
    for i in range(150):
        page = "<html><body>" + "".join(rng.choices(parts, k=rng.randint(0, 9))) + "</body></html>"
        parser = VisibleText()
        parser.feed(page)
        parser.close()
        lines = (" ".join(block.split()) for block in parser.blocks)
        body, fields = page.encode(), ["Content-Type: text/html; charset=utf-8"]
        if rng.random() < 0.4:
            body, fields = gzip.compress(body), [*fields, "Content-Encoding: gzip"]
        if rng.random() < 0.4:
            cut = rng.randint(1, len(body) - 1)
            body = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (body[:cut], body[cut:])) + b"0\r\n\r\n"
            fields.append("Transfer-Encoding: chunked")
        message = "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""]).encode() + body
        times = rng.choice([1, 1, 2])
        rows += [({"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{i}>"}, message)] * times
        want[f"<urn:uuid:{i}>", "\n".join(line for line in lines if line)] += times
    df = spark.createDataFrame(rows, "headers map<string,string>, content binary").repartition(4)
    records = warc.derive_records(df).collect()
    assert Counter((r.refers_to, bytes(r.content).decode()) for r in records if r.warc_type == "conversion") == want
    assert Counter(r.refers_to for r in records if r.warc_type == "metadata") == Counter(h["WARC-Record-ID"] for h, _ in rows)
