"""Derive metadata and plain-text records from archived HTTP responses.

Every response gets a ``metadata`` record with its HTTP headers, title and
digests, and a ``conversion`` record with its text. Both refer to the response
by id, address and date. Ids are built from the response's id, so deriving
again gives the same records. ``headers`` followed by ``block`` and two line
breaks is a complete WARC 1.1 record.

Chunked framing and the codings gzip, deflate, br and zstd are undone first. A
body in another coding has no text, and its metadata names the coding as
``not-decoded``.

Edge cases: a NULL block is an empty response; without a blank line the whole
block is the body; text that its charset cannot decode gets replacement signs;
a body that is stored decoded although its headers name a coding is read as it
is, a damaged one as far as it can be decoded; a missing address or date leaves that header out; repeated responses give
repeated records; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Parts of a page that are no text, then tags; tags that end a line are told apart by name.
MARKUP = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>|</?([a-z][a-z0-9]*)\b[^>]*>|<![^>]*>", re.I | re.S)
INLINE = {"a", "abbr", "b", "code", "em", "font", "i", "mark", "s", "small", "span", "strong", "sub", "sup", "u"}
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
#: Arrow's name for each content coding; its gzip reads zlib streams too.
CODECS = {"gzip": "gzip", "x-gzip": "gzip", "deflate": "gzip", "br": "brotli", "zstd": "zstd"}
CHUNK_SIZE = re.compile(rb"([0-9a-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
#: Bytes that packed data has and pages do not.
CONTROL = re.compile(rb"[\x01-\x08\x0e-\x1a\x1c-\x1f]")
RECORDS = "warc_type string, record_id string, refers_to string, target_uri string, block_digest string, headers string, block binary"


def plain_text(page: str) -> str:
    """The text of an HTML page, a line for each block, without blank lines."""
    body = TITLE.sub("\n", page)
    body = MARKUP.sub(lambda m: "" if (m[2] or "").lower() in INLINE else "\n", re.sub(r"\s+", " ", body))
    lines = (" ".join(line.split()) for line in html.unescape(body).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _without_chunks(body: bytes) -> bytes:
    """The body without chunk sizes and trailers; from where the framing is broken, it stays as it is."""
    found, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        start, end = size.end(), size.end() + int(size[1], 16)
        if start == end:
            return b"".join(found)
        if body[end : end + 2] not in (b"\r\n", b"\r", b""):
            break
        found.append(body[start:end])
        at = end + 2
    return b"".join([*found, body[at:]])


def _unpacked(coding: str, data: bytes) -> bytes | None:
    """The data without one coding, None if it cannot be read."""
    codec = CODECS.get(coding)
    if codec:
        try:
            return pa.CompressedInputStream(pa.BufferReader(data), codec).read()
        except OSError:
            pass
    if coding == "deflate":  # some servers leave out the zlib header
        try:
            return zlib.decompress(data, -zlib.MAX_WBITS)
        except zlib.error:
            pass
    if not CONTROL.search(data):
        return data
    found = []
    if codec:
        stream = pa.CompressedInputStream(pa.BufferReader(data), codec)
        try:
            while byte := stream.read(1):
                found.append(byte)
        except OSError:
            pass
    if coding == "deflate" and not found:
        try:
            found.append(zlib.decompressobj(-zlib.MAX_WBITS).decompress(data))
        except zlib.error:
            pass
    return b"".join(found) or None


def _without_codings(headers: list[tuple[str, str]], name: str, body: bytes) -> tuple[bytes, str]:
    """The body without the codings that a header lists, last one first, and the coding that could not be undone."""
    listed = [c.strip().lower() for key, value in headers if key == name for c in value.split(",")]
    for coding in reversed(listed):
        if coding in ("", "identity"):
            continue
        data = _without_chunks(body) if coding == "chunked" else _unpacked(coding, body)
        if data is None:
            return body, coding
        body = data
    return body, ""


def _text(headers: list[tuple[str, str]], body: bytes) -> str:
    charset = CHARSET.search(dict(headers).get("content-type", ""))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):  # unknown, or a name that Python keeps for codecs of other kinds
        return body.decode("utf-8", "replace")


def derived(record_id: str, target_uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    head, gap, body = (block or b"").partition(b"\r\n\r\n")
    head, body = (head, body) if gap else (b"", head)
    source = head.decode("latin-1").split("\r\n") if head else []
    known = [(name.strip().lower(), value.strip()) for name, _, value in (h.partition(":") for h in source[1:])]
    payload, unread = _without_codings(known, "transfer-encoding", body)
    content, unread = (b"", unread) if unread else _without_codings(known, "content-encoding", payload)
    page = "" if unread else _text(known, content)
    title = TITLE.search(page)
    ids = {kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}').urn}>" for kind in ("metadata", "conversion")}
    fields = [("status", source[0] if source else ""), ("title", " ".join(html.unescape(title[1]).split()) if title else "")]
    fields += [("source-header", h) for h in source[1:]]
    fields += [("source-block-digest", digest(block or b"")), ("source-payload-digest", digest(payload)), ("not-decoded", unread)]
    fields += [("converted-to", ids["conversion"])]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields if v)),
        "conversion": ("text/plain; charset=utf-8", plain_text(page)),
    }
    rows = []
    for kind, (content_type, text) in blocks.items():
        data = text.encode("utf-8", "replace")
        named = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", ids[kind]),
            ("WARC-Refers-To", record_id),
            ("WARC-Target-URI", target_uri),
            ("WARC-Date", date),
            ("WARC-Block-Digest", digest(data)),
            ("Content-Type", content_type),
            ("Content-Length", str(len(data))),
        ]
        headers = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named if v) + "\r\n"
        rows.append((kind, ids[kind], record_id, target_uri, digest(data), headers, data))
    return rows


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of (record_id, target_uri, date, block), block being the HTTP response as received."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string()] * 6 + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            rows = [r for response in zip(*(c.to_pylist() for c in batch.columns)) for r in derived(*response)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(run, RECORDS)
