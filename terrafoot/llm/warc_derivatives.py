"""Metadata and plain-text records derived from WARC response records.

Every response gives two records that name it in ``WARC-Refers-To``: ``metadata``, a JSON
block with the response's own headers, its digest, title and links; and ``conversion``, the
text of the page. Both keep the target URI and date of their source.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre"
    r"|section|table|td|th|title|tr|ul)\b[^>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_ANCHOR = re.compile(r"<a\s", re.I)
_HREF = re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r""""([^"]*)"|'([^']*)'|([^\s>"']+)""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_TEXTUAL = re.compile(r"\Z|text/|application/(?:xhtml\+)?xml\Z")  # no type counts as a page
_BLANK = re.compile(r"[^\S\n]+")

SCHEMA = "record_id string, warc_type string, refers_to string, target_uri string, headers map<string,string>, block string"


def page_text(page: str) -> str:
    """Visible text of a page: one line per block, no blank lines."""
    page = _HIDDEN.sub(" ", page)
    end = page.rfind(">") + 1  # no tag closes after it, so none is looked for there
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", page[:end])) + page[end:])
    return "\n".join(line for part in _BLANK.sub(" ", text).split("\n") if (line := part.strip()))


def page_title(page: str) -> str | None:
    opened = _TITLE.search(page, 0, page.rfind(">") + 1)
    closed = opened and _TITLE_END.search(page, opened.end())
    return html.unescape(page[opened.end() : closed.start()]).strip() if closed else None


def page_links(page: str) -> list[str]:
    """Targets of a page's links in their order. Reads each part of the page once."""
    links, at, end = [], 0, -1
    while anchor := _ANCHOR.search(page, at):
        at = anchor.end()
        if end < at - 1:
            end = page.find(">", at - 1)
            end = len(page) if end < 0 else end
        name = _HREF.search(page, at, end)
        value = name and _VALUE.match(page, name.end())
        if value:
            links.append(html.unescape(next(filter(None, value.groups()), "")))
        at = value.end() if value else max(at, end)
    return links


def _unchunked(body: bytes) -> bytes:
    """The body without chunk sizes; what does not follow the chunked form stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at, at + 1024)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts) if parts else body


def _unpacked(body: bytes, encodings: str) -> bytes | None:
    """The body before its content encodings; as much as a damaged one gives, None for unknown encodings."""
    for encoding in reversed([e.strip().lower() for e in encodings.split(",") if e.strip()]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            raw = encoding == "deflate" and body[:1] and (body[0] & 15 != 8 or int.from_bytes(body[:2]) % 31)
            unpack, parts = zlib.decompressobj(-15 if raw else 47), []
            try:
                for at in range(0, len(body), 1 << 14):
                    parts.append(unpack.decompress(body[at : at + (1 << 14)]))
            except zlib.error:
                if not parts:  # named, but not applied: some servers do that
                    continue
            body = b"".join(parts)
        elif encoding != "identity":
            return None
    return body


def _headers(lines: bytes) -> tuple[str, dict[str, str | list[str]]]:
    """First line and named fields of a header; folded lines continue the field before them.
    A field that is repeated holds the list of its values."""
    first, *rest = re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace")).splitlines() or [""]
    fields: dict[str, list[str]] = {}
    for name, _, value in (line.partition(":") for line in rest):
        if name.strip():
            fields.setdefault(name.strip(), []).append(value.strip())
    return first, {name: values if len(values) > 1 else values[0] for name, values in fields.items()}


def _by_name(fields: dict[str, str | list[str]]) -> dict[str, str]:
    """Fields by lower-cased name; repeated values are joined by commas."""
    return {name.lower(): value if isinstance(value, str) else ", ".join(value) for name, value in fields.items()}


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _derive(record: bytes) -> list[tuple]:
    head, _, block = record.partition(b"\r\n\r\n")
    version, source = _headers(head)
    known = _by_name(source)
    if not version.startswith("WARC/") or known.get("warc-type") != "response" or "warc-record-id" not in known:
        return []
    if known.get("content-length", "").isdigit():
        block = block[: int(known["content-length"])]
    http_head, _, body = block.partition(b"\r\n\r\n")
    status, fields = _headers(http_head)
    http = _by_name(fields)
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    media = http.get("content-type", "text/html").partition(";")[0].strip().lower()
    content = _unpacked(body, http.get("content-encoding", "")) if _TEXTUAL.match(media) else None
    page = None
    if content is not None:
        charset = _CHARSET.search(http.get("content-type", "")) or _CHARSET.search(content[:2048].decode("latin-1"))
        try:
            page = content.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = content.decode("utf-8", "replace")
    marked = page if page is not None and media != "text/plain" else ""

    metadata = {
        "warc-headers": source,
        "http-status": status,
        "http-headers": fields,
        "payload-digest": known.get("warc-payload-digest") or _digest(body),
        "payload-length": len(body),
        "title": page_title(marked),
        "links": page_links(marked),
    }
    blocks = [("metadata", "application/json", json.dumps(metadata, ensure_ascii=False))]
    if page is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", page if media == "text/plain" else page_text(page)))
    made = []
    for kind, form, text in blocks:
        data = text.encode("utf-8", "replace")
        # named after the source, so that a repeated run gives the same ids
        own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, known['warc-record-id'] + kind).urn}>"
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": own,
            "WARC-Refers-To": known["warc-record-id"],
            "WARC-Target-URI": known.get("warc-target-uri"),
            "WARC-Date": known.get("warc-date"),
            "WARC-Block-Digest": _digest(data),
            "Content-Type": form,
            "Content-Length": str(len(data)),
        }
        headers = {k: v for k, v in headers.items() if v is not None}
        made.append((own, kind, known["warc-record-id"], known.get("warc-target-uri"), headers, data.decode()))
    return made


def derivatives(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """The two records derived from each response record (bytes) in ``record_col``.

    Chunked and compressed bodies (gzip, deflate) are decoded first. Images and other
    types without text, and bodies in an unknown encoding, give a metadata record only.

    Null rows, records of other types and records without an id have no derivatives. A
    response without a body gives a metadata record and an empty text. Repeated
    responses give repeated records with the same ids; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split(" ")[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            yield pd.DataFrame([row for r in batch["record"] if r is not None for row in _derive(bytes(r))], columns=names)

    return responses.select(F.col(record_col).cast("binary").alias("record")).mapInPandas(run, SCHEMA)


def serialized() -> Column:
    """A derived record as the text of a WARC file, from the columns of ``derivatives``."""
    fields = F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    return F.concat(F.lit("WARC/1.0\r\n"), F.array_join(fields, ""), F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n"))
