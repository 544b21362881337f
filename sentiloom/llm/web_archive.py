"""Web pages as WARC records, each a gzip member of its own, so that one range read fetches one record.

Pages are written where they are read; only pages whose payload may repeat are
shuffled.  Of equal payloads one is stored as a response, and the others as
revisits that refer to it and hold its HTTP header only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.capture_index import CaptureIndex, build_index, find_captures
from sentiloom.llm.key_filter import key_filter
from sentiloom.llm.shared_files import shared_files
from sentiloom.operators.skew import join_groups
from sentiloom.session import materialize, new_output_dir, read_table

FILE_BYTES = 1 << 28
"""A task starts a new archive file when one has this size."""
BATCH_BYTES = 1 << 24
PAGE_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                       ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_SQL = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{field.name}` {_SQL[field.type]}" for field in schema)


def _header_safe(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def url_key(url: str | None) -> str:
    """Key by which captures are sorted: host labels from the top-level domain down, then path and query.

    Pages of one domain stand together.  Scheme, user, ``www`` and fragment don't
    count; a missing URL has the empty key.
    """
    try:
        parts = urlsplit(_header_safe(url or ""))
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return _header_safe(url)
    labels = host.removeprefix("www.").split(".")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(labels))}{port}){parts.path or '/'}{query}" if host else parts.path + query


def _record(page_id: int | None, url: str | None, payload: bytes | None, sha1: str, size: int,
            refers_to: int | None, written_at: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + (payload or b"") if refers_to is None else http
    record_id = f"{PAGE_URN}{page_id}" if page_id is not None else uuid.uuid4().urn
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {written_at}",
             f"WARC-Target-URI: {_header_safe(url or 'about:blank')}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str, written_at: str, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, path = shared_files(folder)
    files.create_dir(path, recursive=True)
    out, name, offset = None, "", 0
    try:
        for batch in rows:
            captures = []
            for page_id, url, payload, sha1, size, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    # A repeated task writes a file of its own; captures name only the files of finished tasks.
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                record = gzip.compress(_record(page_id, url, payload, sha1, size, refers_to, written_at), 6, mtime=0)
                out.write(record)
                captures.append((url_key(url), page_id, name, offset, len(record)))
                offset += len(record)
            if captures:
                columns = zip(zip(*captures, strict=True), _CAPTURES, strict=True)
                yield pa.record_batch([pa.array(values, field.type) for values, field in columns], schema=_CAPTURES)
    finally:
        if out is not None:
            out.close()


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, sha1, size, refers_to): what each page's record holds.

    Of pages whose payloads of ``min_bytes`` or more are equal, the others refer to
    the one with the smallest id and carry no payload.  A null payload is empty.
    Rows that share this smallest id are responses, as are rows of a payload
    for which no row has an id.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("payload"), F.sha1(html).alias("sha1"), F.octet_length(html).cast("long").alias("size"))
    digests = materialize(rows.select("page_id", "sha1", "size"), "payload_digests")
    repeated = materialize(digests.filter(F.col("size") >= min_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1"), "repeated_payloads")
    may_repeat = key_filter(repeated, "sha1")
    alone = rows.filter(~may_repeat).withColumn("refers_to", F.lit(None).cast("long"))
    placed = join_groups(rows.filter(may_repeat), repeated, "sha1", "copies", "page_id")
    revisit = ~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull()
    several = placed.withColumn("refers_to", F.when(revisit, F.col("first"))).withColumn(
        "payload", F.when(~revisit, F.col("payload")))
    return alone.unionByName(several.select(alone.columns))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, written_at: datetime | None = None) -> CaptureIndex:
    """Write each row of ``page_id, url, html`` as a WARC record below ``folder``; returns the index of captures.

    ``folder`` must be one that all executors share.  Every row has a record, also
    one without an id or a URL.
    """
    stamp = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = materialize(with_originals(pages, min_bytes).mapInArrow(partial(_write, folder, stamp), _ddl(_CAPTURES)), "captures")
    return build_index(captures, folder)


def parse_record(record: bytes) -> tuple:
    """The fields of one record; raises ``ValueError`` if its payload does not match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        urn = fields.get(name, "").strip("<>")
        return int(urn.removeprefix(PAGE_URN)) if urn.startswith(PAGE_URN) else None

    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], page("WARC-Refers-To"), digest, size,
            payload if fields["WARC-Type"] == "response" else None)


def _read(folder: str, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, path = shared_files(folder)
    name, source, found, held = None, None, [], 0

    def filled() -> pa.RecordBatch:
        columns = zip(zip(*found, strict=True), _RECORDS, strict=True)
        return pa.record_batch([pa.array(values, field.type) for values, field in columns], schema=_RECORDS)

    for batch in rows:
        for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
            if file != name:
                name, source = file, files.open_input_file(f"{path}/{file}")
            record = gzip.decompress(source.read_at(length, offset))
            found.append(parse_record(record))
            held += len(record)
            if held > BATCH_BYTES:
                yield filled()
                found, held = [], 0
    if found:
        yield filled()


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records that ``captures`` (file, offset, length) point to, by range reads in the order of each file.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` (of
    the full payload, also for revisits) and ``payload`` (null for revisits).
    """
    placed = captures.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(partial(_read, folder), _ddl(_RECORDS))


def _keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        yield pa.record_batch([pa.array(map(url_key, batch.column("url").to_pylist()), pa.string())], names=["key"])


def fetch_pages(urls: DataFrame, index: CaptureIndex) -> DataFrame:
    """All records whose URL has the key of some row of ``urls``, each once."""
    keys = urls.select(F.col("url").cast("string").alias("url")).mapInArrow(_keys, "key string").distinct()
    return read_records(find_captures(keys, index), index.folder)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then look all URLs up in the capture index and read their records back."""
    pages = read_table(spark, data_dir, "pages")
    index = write_archive(pages, new_output_dir(spark, "web_archive"))
    return fetch_pages(pages, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
