"""Records derived from response records that are made up for the test."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from terrafoot.llm.warc_derivatives import derivatives, page_links, page_text, page_title, serialized

PAGE = (
    '<html><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script></head><body><!-- ad -->'
    '<p>One <b>bold</b>&nbsp;word<br>next<p>é < 3 &lt;tag&gt;<a href="/x?a=1&amp;b=2">link</a> <a href=\'y\'>y</a></body>'
)


def response(body, number=1, kind="response", extra="", charset="utf-8"):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\nX-Long: a\r\n b\r\n\r\n".encode() + body
    head = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Target-URI: http://a.example/{number}\r\n"
        f"WARC-Date: 2026-01-0{number}T00:00:00Z\r\n{extra}Content-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("page", "text"),
    [(PAGE, "A & B\nOne bold word\nnext\né < 3 <tag>link y"), ("", ""), ("a <!-- open", "a"), ("<script>x", ""), ("no\n\n tags ", "no\ntags")],
)
def test_text(page, text):
    assert page_text(page) == text


def test_links_headers_and_digests(spark):
    records = [
        response(PAGE.encode(), 1, extra="WARC-Payload-Digest: sha1:GIVEN\r\n"), response(b"", 2), response("<p>é".encode("latin-1"), 3, charset="latin-1"),
        response(PAGE.encode(), 4, kind="request"), b"not a record", b"", None, response(b"<p>" + b"word " * 100_000, 5, charset="nonsense"),
    ]
    got = derivatives(spark.createDataFrame([(r, "x") for r in records], "record binary, block string"))
    rows = {(r.refers_to, r.warc_type): r for r in got.withColumn("file", serialized()).collect()}
    assert set(rows) == {(f"<urn:uuid:{n}>", t) for n in (1, 2, 3, 5) for t in ("metadata", "conversion")}

    about = json.loads(rows["<urn:uuid:1>", "metadata"].block)
    assert (about["title"], about["links"], about["payload-digest"]) == ("A & B", ["/x?a=1&b=2", "y"], "sha1:GIVEN")
    assert about["http-headers"]["X-Long"] == "a b" and about["warc-headers"]["WARC-Date"] == "2026-01-01T00:00:00Z"
    empty = json.loads(rows["<urn:uuid:2>", "metadata"].block)
    assert empty["payload-digest"] == "sha1:" + base64.b32encode(hashlib.sha1(b"").digest()).decode()
    assert rows["<urn:uuid:3>", "conversion"].block == "é"
    assert len(rows["<urn:uuid:5>", "conversion"].block) == 499_999

    for row in rows.values():
        head, _, rest = row.file.encode().partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[: int(fields["Content-Length"])]
        assert block.decode() == row.block and rest[len(block) :] == b"\r\n\r\n"
        assert fields["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert fields["WARC-Refers-To"] == row.refers_to and fields["WARC-Target-URI"] == row.target_uri
    assert len({r.record_id for r in rows.values()}) == len(rows)
    assert derivatives(spark.createDataFrame([], "record binary")).count() == 0


def test_encoded_bodies_repeated_headers_and_images(spark):
    def http(number, fields, body):
        return response(b"", number).partition(b"Content-Length")[0] + b"\r\nHTTP/1.1 200 OK\r\n" + fields + b"\r\n\r\n" + body

    packed, raw = gzip.compress(PAGE.encode()), zlib.compressobj(wbits=-15)
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(packed[i : i + 50]), packed[i : i + 50]) for i in range(0, len(packed), 50)) + b"0\r\n\r\n"
    bodies = {
        1: (b"Content-Encoding: gzip\r\nSet-Cookie: a\r\nSet-Cookie: b", packed),
        2: (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunks),
        3: (b"Content-Encoding: deflate", zlib.compress(PAGE.encode())),
        4: (b"Content-Encoding: deflate", raw.compress(PAGE.encode()) + raw.flush()),
        5: (b"Content-Encoding: gzip", PAGE.encode()),  # named, but not applied
        6: (b"Content-Type: image/png", b"\x89PNG<a href=x>"),
        7: (b"Content-Encoding: unheard-of", b"??"),
        8: (b"Content-Type: text/plain", b"1 <b> 2\n\n3"),
    }
    rows = derivatives(spark.createDataFrame([(http(n, *parts),) for n, parts in bodies.items()], "record binary")).collect()
    texts = {int(r.refers_to[10:-1]): r.block for r in rows if r.warc_type == "conversion"}
    assert texts == {n: page_text(PAGE) for n in range(1, 6)} | {8: "1 <b> 2\n\n3"}
    about = {int(r.refers_to[10:-1]): json.loads(r.block) for r in rows if r.warc_type == "metadata"}
    assert set(about) == set(bodies) and about[1]["http-headers"]["Set-Cookie"] == ["a", "b"]
    assert about[2]["payload-length"] == len(packed) and about[6]["links"] == []


@pytest.mark.parametrize("part", ["<a ", "<title>", "<title ", "<p ", "<a href=x ", "<a href='", "<!-", "</"])
@pytest.mark.parametrize("end", ["", ">"])
def test_markup_that_never_closes_takes_little_time(part, end):
    page = part * (1_000_000 // len(part)) + end
    start = time.process_time()
    page_text(page), page_title(page), page_links(page)
    assert time.process_time() - start < 5
