"""Archives are read back through the capture index and by a plain reader of gzip members."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from sentiloom.llm import capture_index, web_archive

SCHEMA = "page_id long, url string, html string, file string"
# Made-up pages: equal payloads, none at all, a header-like body, no URL, no id, and a URL with a line end.
PAGES = [
    (7, "http://www.shop.example.com/a?x=1#top", "<p>same</p>"), (3, "https://shop.example.com/a?x=1", "<p>same</p>"),
    (5, "http://other.example.org/é", "naïve\r\n\r\nContent-Length: 9"), (6, None, None), (4, "http://[bad", ""),
    (None, "http://shop.example.com:8080", "<p>same</p>"), (8, "http://x.example.com/\r\nWARC-Type: junk", "z" * 90_000),
    (9, "http://x.example.com/", "no id but mine"), (None, "http://y.example.com/", "twice without id"),
    (None, "http://y.example.com/", "twice without id"),
]


def expected(pages, min_bytes=0):
    rows = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        ids = [i for i, _, other in pages if (other or "").encode() == body and i is not None]
        first = min(ids, default=None) if len(body) >= min_bytes else None
        refers = first if first is not None and first != page_id else None
        rows.append((page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "response" if refers is None else "revisit", refers))
    return sorted(rows, key=str)


def found(records):
    return sorted((tuple(r) for r in records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


@pytest.mark.parametrize("min_bytes", [0, 1, 12])
def test_pages_survive_the_archive(spark, scratch, monkeypatch, min_bytes):
    monkeypatch.setattr(capture_index, "LINES_PER_BLOCK", 2)
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], SCHEMA).repartition(3)
    index = web_archive.write_archive(pages, f"{scratch}/archive", min_bytes)
    records = web_archive.fetch_pages(pages, index).cache()
    assert found(records) == expected(PAGES, min_bytes)
    payloads = {r["page_id"]: r["payload"] for r in records.collect() if r["page_id"] and r["record_type"] == "response"}
    assert all(bytes(body).decode() == (dict((i, h) for i, _, h in PAGES)[i] or "") for i, body in payloads.items())
    # Any reader of gzip members finds every record, one after another.
    text = b"".join(gzip.decompress(f.read_bytes()) for f in Path(f"{scratch}/archive").glob("*.warc.gz"))
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)


def test_one_address_is_looked_up(spark, scratch, monkeypatch):
    monkeypatch.setattr(capture_index, "LINES_PER_BLOCK", 10)
    often = [(i, "http://hot.example.com/", f"version {i}") for i in range(200)]
    pages = often + [(1000 + i, f"http://h{i % 7}.example.com/{i}", "x" * i) for i in range(300)]
    index = web_archive.write_archive(spark.createDataFrame([(*p, "x") for p in pages], SCHEMA), f"{scratch}/archive")
    wanted = spark.createDataFrame([("https://www.hot.example.com",), ("http://h3.example.com/10",), ("http://none.example/",)], "url string")
    ids = sorted(r["page_id"] for r in web_archive.fetch_pages(wanted, index).collect())
    assert ids == [*range(200), 1010]


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert web_archive.fetch_pages(none, web_archive.write_archive(none, f"{scratch}/archive")).count() == 0


def test_damage_is_noticed():
    record = web_archive._record(1, "http://a.example/", b"body", hashlib.sha1(b"body").hexdigest(), 4, None, "2024-01-01T00:00:00Z")
    assert web_archive.parse_record(record)[-1] == b"body"
    with pytest.raises(ValueError, match="damaged"):
        web_archive.parse_record(record.replace(b"body", b"bodY"))


def test_keys_put_domains_together():
    assert web_archive.url_key("HTTP://www.News.example.com/a b?q#f") == "com,example,news)/a%20b?q"
    assert web_archive.url_key(None) == ""
