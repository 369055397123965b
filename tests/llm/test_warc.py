"""Derived archive records point back to their response and carry its headers, digests and text."""

import gzip
import zlib

import pyarrow as pa
import pytest

from tidewatch.llm.warc import derive_records, derived, digest

PAGE = "<title>A &amp; B</title><style>p{}</style><!-- no --><p>One <b>two</b>\nthree<br>f&uuml;r<script>var t='</p>'</script></p>"
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Cache: hit"


def test_records_link_to_their_response(spark):
    packed = HEAD + b"\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(PAGE.encode())
    responses = [("<urn:a>", "http://a/", "2025-01-01T00:00:00Z", HEAD + b"\r\n\r\n" + PAGE.encode()), ("<urn:b>", None, None, packed)]
    responses += [("<urn:c>", "http://c/", None, None), ("<urn:d>", "http://d/", None, b"no headers")]
    df = spark.createDataFrame(responses, "record_id string, target_uri string, date string, block binary")
    found = {(r["refers_to"], r["warc_type"]): r for r in derive_records(df).collect()}
    assert len(found) == 8
    for (source, kind), r in found.items():
        assert f"WARC-Refers-To: {source}\r\n" in r["headers"] and f"Content-Length: {len(r['block'])}\r\n" in r["headers"]
        assert r["block_digest"] == digest(bytes(r["block"])) and f"WARC-Type: {kind}" in r["headers"]
    text = {source: bytes(r["block"]).decode() for (source, kind), r in found.items() if kind == "conversion"}
    assert text == {"<urn:a>": "One two three\nfür", "<urn:b>": "One two three\nfür", "<urn:c>": "", "<urn:d>": "no headers"}
    about = bytes(found["<urn:a>", "metadata"]["block"]).decode()
    assert "title: A & B\r\n" in about and "source-header: X-Cache: hit\r\n" in about and digest(PAGE.encode()) in about
    assert found["<urn:a>", "conversion"]["record_id"] in about


def _chunked(data):
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(data[i : i + 50]), data[i : i + 50]) for i in range(0, len(data), 50)) + b"0\r\nX-Sum: 1\r\n\r\n"


def _packed(codec, data=PAGE.encode()):
    with pa.CompressedOutputStream(sink := pa.BufferOutputStream(), codec) as stream:
        stream.write(data)
    return sink.getvalue().to_pybytes()


RAW = zlib.compress(PAGE.encode())[2:-4]
LONG = "".join(f"<p>{i * i}</p>" for i in range(5000)).encode()


# Made-up responses, some of them damaged or wrongly labelled on purpose.
@pytest.mark.parametrize(
    "headers, body, text",
    [
        ("Transfer-Encoding: chunked", _chunked(PAGE.encode()), "One two three\nfür"),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", _chunked(gzip.compress(PAGE.encode())), "One two three\nfür"),
        ("Transfer-Encoding: gzip, chunked", _chunked(gzip.compress(PAGE.encode())), "One two three\nfür"),
        ("Transfer-Encoding: chunked", PAGE.encode(), "One two three\nfür"),
        ("Content-Encoding: deflate", zlib.compress(PAGE.encode()), "One two three\nfür"),
        ("Content-Encoding: deflate", RAW, "One two three\nfür"),
        ("Content-Encoding: br", _packed("brotli"), "One two three\nfür"),
        ("Content-Encoding: zstd", _packed("zstd"), "One two three\nfür"),
        ("Content-Encoding: gzip", PAGE.encode(), "One two three\nfür"),
        ("Content-Encoding: compress", b"\x1f\x9d\x90\x01\x02", ""),
    ],
)
def test_codings_are_undone(headers, body, text):
    about, converted = derived("<urn:a>", None, None, f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body)
    assert converted[-1].decode() == text
    assert (b"not-decoded: compress\r\n" in about[-1]) == (text == "")


@pytest.mark.parametrize("charset", ["undefined", "idna", "no-such", "rot13"])
def test_unusable_charsets_count_as_utf8(charset):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\n\r\n{PAGE}é".encode()
    assert derived("<urn:a>", None, None, block)[1][-1].decode() == "One two three\nfür\né"


@pytest.mark.parametrize("coding, packed", [("gzip", gzip.compress(LONG)), ("br", _packed("brotli", LONG)), ("deflate", zlib.compress(LONG)), ("deflate", zlib.compress(LONG)[2:])])
def test_a_body_that_was_cut_off_is_read_up_to_there(coding, packed):
    block = f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}\r\n\r\n".encode() + packed[: len(packed) // 2]
    lines = derived("<urn:a>", None, None, block)[1][-1].decode().split("\n")
    assert len(lines) > 1000 and lines[:1000] == [str(i * i) for i in range(1000)]
