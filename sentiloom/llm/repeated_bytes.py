"""Removal of long byte strings that earlier documents hold already.

Every string of ``LENGTH`` bytes has an anchor, the smallest hash among the short
strings in it, so equal strings have equal anchors.  Anchors met in several
documents pick out the segments that may repeat, a small part of the corpus;
only those are shuffled, by anchor.

Segments of one anchor are searched with a suffix array and its common-prefix
lengths.  A scan with a stack visits the tree of prefix intervals: each is a
group of equal strings with all their occurrences.  Groups whose members all
follow the same byte are skipped beforehand, as the group one byte to the left
covers them.  An occurrence is removed if its group has one in a document with a
smaller id.

An anchor may be so frequent that its segments would fill a task, or lie in text
that repeats itself over and over.  Each string of such segments goes under its
own hash instead, without its bytes, and meets only its equals.

Texts that a document with a smaller id holds as a whole lose every byte.  Their
digests tell, so they are settled before any text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.key_filter import key_filter
from sentiloom.llm.text_blocks import NO_ID, document_blocks
from sentiloom.llm.wordhash import batches, span_hasher, span_hashes
from sentiloom.session import materialize, read_table

LENGTH = 50
ANCHOR = 20
KEY_BITS = 48
"""Bits kept of an anchor's hash, as every anchor of the corpus is shuffled; a clash only adds a candidate."""
SEARCH_BYTES = 1 << 20
FREQUENT = 1 << 13
"""An anchor is frequent if its blocks hold more than this many units of 128 bytes in different segments."""
LONG = 256
"""A longer segment makes its anchor frequent at once: only text that repeats itself has any, and all their suffixes are sorted."""

# ``row`` is a text's place in its block, ordered by id and text.  A row has the bytes of a segment, or the second
# hash of a single string (``check``), or neither if its range is known to repeat an earlier document.
_SEGMENT = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("block", pa.int32()), ("row", pa.int32()),
                      ("start", pa.int64()), ("end", pa.int64()), ("check", pa.int64()), ("segment", pa.binary())])
_RANGE = pa.schema([("block", pa.int32()), ("row", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_SHARED = pa.schema([("key", pa.int64()), ("block", pa.int32()), ("frequent", pa.bool_())])


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    first = np.ones(len(columns[0]), dtype=bool)
    if len(first):
        first[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(first)


def _earliest(owner: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """For each row, the smallest owner among the rows with equal values."""
    least = np.zeros(len(owner), dtype=np.int64)
    if len(owner):
        order = np.lexsort(columns)
        heads = _heads(*(c[order] for c in columns))
        least[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.append(heads, len(owner))))
    return least


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: anchor, text, first byte, end of the last string, and hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = span_hasher(data)
    least, width, want = hashes(slice(-ANCHOR), slice(ANCHOR, None)).view(np.int64), 1, LENGTH - ANCHOR + 1
    while 2 * width <= want:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < want:
        least = np.minimum(least[: width - want], least[want - width :])
    sizes = np.array([len(t) for t in texts])
    offsets = np.cumsum(sizes) - sizes
    # The last strings of a text would run into the next one; they also keep the runs of two texts apart.
    whole = np.arange(LENGTH, len(least) + LENGTH) <= np.repeat(offsets + sizes, sizes)[: len(least)]
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    last = whole.copy()
    last[:-1] &= ~whole[1:] | first[1:]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + LENGTH
    owner = np.searchsorted(offsets, begins, side="right") - 1
    return (least[begins] & ((1 << KEY_BITS) - 1), owner, begins - offsets[owner], ends - offsets[owner],
            hashes(begins, ends).view(np.int64))


def single_strings(segments: list[bytes], text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """The strings of some segments: two hashes, text, and the range that equal, overlapping strings cover together."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    count = sizes - LENGTH + 1
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(sizes) - sizes, count) + inside
    place, text = np.repeat(start, count) + inside, np.repeat(text, count)
    key = span_hashes(data, at, at + LENGTH).view(np.int64)
    order = np.lexsort((place, key, text))
    at, place, key, text = (c[order] for c in (at, place, key, text))
    heads = _heads(text, key, np.concatenate(([0], np.cumsum(np.diff(place) > LENGTH))))
    tails = np.append(heads[1:], len(at)) - 1
    check = span_hashes(~data, at[heads], at[heads] + LENGTH).view(np.int64)
    return key[heads], check, text[heads], place[heads], place[tails] + LENGTH


def _ordered(group: pa.Table) -> pa.Table:
    return group.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _runs(group: pa.Table) -> Iterator[tuple[slice, list[bytes], tuple]]:
    texts = group.column("text").to_pylist()
    for part in batches([len(t) for t in texts]):
        yield part, texts[part], anchored_runs(texts[part])


def _anchors(group: pa.Table) -> pa.Table:
    """Anchors of a block, and how much there is to search under each."""
    found = [(key, end - start, segment) for _, _, (key, _, start, end, segment) in _runs(group)]
    key, size, segment = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(key)
    key, size, segment = key[order], size[order], segment[order]
    again = np.flatnonzero(key[1:] == key[:-1])
    again = np.union1d(again, again + 1)
    again = again[np.lexsort((segment[again], key[again]))]
    size[np.delete(again, _heads(key[again], segment[again]))] = 0  # equal segments count once
    heads = _heads(key)
    work = 1 + np.add.reduceat(size, heads) // 128 if len(key) else size
    work[np.maximum.reduceat(size, heads) > LONG if len(key) else []] = FREQUENT + 1
    block = np.full(len(heads), group.column("block")[0].as_py(), np.int32)
    return pa.table({"key": key[heads], "block": block, "work": np.minimum(work, FREQUENT + 1).astype(np.int32)})


def _shared(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of several blocks, and frequent ones; rows come ordered by anchor."""
    key, block, work = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    known = None  # a frequent anchor whose first rows have been told
    for batch in chain(rows, [None]):
        if batch is not None:
            key, block, work = (np.concatenate((held, batch.column(name).to_numpy()))
                                for name, held in (("key", key), ("block", block), ("work", work)))
        if not len(key):
            continue
        heads = _heads(key)
        counts = np.diff(np.append(heads, len(key)))
        frequent = (np.add.reduceat(work.astype(np.int64), heads) > FREQUENT) | (key[heads] == known)
        cut = len(key) if batch is None or frequent[-1] else heads[-1]  # the last anchor may go on in the next batch
        known = key[-1] if frequent[-1] else None
        told = np.repeat((counts > 1) | frequent, counts)[:cut]
        yield pa.record_batch([key[:cut][told], block[:cut][told], np.repeat(frequent, counts)[:cut][told]], schema=_SHARED)
        key, block, work = key[cut:], block[cut:], work[cut:]


def _merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes in as few ranges as possible."""
    row = row.astype(np.int64) << 40
    order = np.argsort(row + start, kind="stable")
    start, reach = (row + start)[order], np.maximum.accumulate((row + end)[order])
    heads = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1]))) if len(start) else order
    ends = reach[np.append(heads[1:], len(start)) - 1] if len(start) else reach
    place = (1 << 40) - 1
    return start[heads] >> 40, start[heads] & place, ends & place


def _segments(shared: pa.Table, group: pa.Table) -> pa.Table:
    """Segments under shared anchors; ranges without one repeat an earlier document of the block."""
    if not len(group):
        return _SEGMENT.empty_table()
    group = _ordered(group)
    ids, texts = group.column("doc_id").to_numpy(), group.column("text")
    anchors, frequent = shared.column("key").to_numpy(), shared.column("frequent").to_numpy()
    frequent = anchors[frequent]
    found, single = [], []
    for part, own, (key, text, start, end, segment) in _runs(group):
        alone = np.isin(key, frequent)
        if alone.any():
            pieces = [own[t][a:b] for t, a, b in zip(*(c[alone].tolist() for c in (text, start, end)), strict=True)]
            single.append(single_strings(pieces, part.start + text[alone], start[alone]))
        found.append(tuple(c[~alone] for c in (key, part.start + text, start, end, segment)))
    key, row, start, end, segment = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort((row, key))
    several = np.flatnonzero((key[order][1:] == key[order][:-1]) & (row[order][1:] != row[order][:-1]))
    wanted = np.isin(key, np.union1d(anchors, key[order][several]))
    key, row, start, end, segment = (c[wanted] for c in (key, row, start, end, segment))
    settled = _earliest(ids[row], segment) < ids[row]
    ranges = [(row[settled], start[settled], end[settled])]
    key, row, start, end = (c[~settled] for c in (key, row, start, end))
    bodies, held, text = [], None, b""
    for r, a, b in zip(row.tolist(), start.tolist(), end.tolist(), strict=True):
        if r != held:
            held, text = r, texts[r].as_py()
        bodies.append(text[a:b])

    block = group.column("block")[0].as_py()

    def rows(key: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray,
             check: np.ndarray | None = None, segment: list[bytes] | None = None) -> pa.Table:
        return pa.table([key, ids[row], np.full(len(key), block, np.int32), row.astype(np.int32), start, end,
                         pa.nulls(len(key), pa.int64()) if check is None else check,
                         pa.nulls(len(key), pa.binary()) if segment is None else pa.array(segment, pa.binary())], schema=_SEGMENT)

    out = [rows(key, row, start, end, segment=bodies)]
    if single:
        key, check, row, start, end = (np.concatenate(column) for column in zip(*single, strict=True))
        settled = _earliest(ids[row], check, key) < ids[row]
        ranges.append((row[settled], start[settled], end[settled]))
        out.append(rows(*(c[~settled] for c in (key, row, start, end)), check=check[~settled]))
    row, start, end = _merged(*(np.concatenate(column) for column in zip(*ranges, strict=True)))
    # Nothing is left to search for these; any key will do that spreads them.
    out.append(rows((block << 24) + np.arange(len(row)), row, start, end))
    return pa.concat_tables(out)


def covered_lengths(segments: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats of earlier owners' strings: segment, first byte, and length of each."""
    if not segments:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    joined = b"".join(segments) + bytes(LENGTH)
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(s) for s in segments])
    offsets = np.cumsum(sizes) - sizes
    segment = np.repeat(np.arange(len(segments)), sizes)
    at = np.arange(len(segment))
    left = (offsets + sizes)[segment] - at
    at = at[left >= LENGTH]

    # Groups of strings with LENGTH bytes in common, and whether their members follow different bytes.
    prefix = span_hashes(data, at, at + LENGTH)
    order = np.argsort(prefix, kind="stable")
    at, prefix = at[order], prefix[order]
    heads = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
    before = np.where(at == offsets[segment[at]], -1, data[at - 1].astype(np.int64))
    low, high = np.minimum.reduceat(before, heads), np.maximum.reduceat(before, heads)
    owner = owners[segment[at]]
    mixed = np.minimum.reduceat(owner, heads) != np.maximum.reduceat(owner, heads)
    wanted = mixed & ((low != high) | (low == -1))
    # Where all suffixes of a group are equal to their ends, the group is one interval.
    stop = (offsets + sizes)[segment[at]]
    suffix = span_hashes(data, at, stop)
    equal = np.minimum.reduceat(suffix, heads) == np.maximum.reduceat(suffix, heads)
    counts = np.diff(np.append(heads, len(at)))
    later = np.repeat(wanted & equal, counts) & (owner > np.repeat(np.minimum.reduceat(owner, heads), counts))
    alike, reach = at[later], (stop - at)[later]
    at = at[np.repeat(wanted & ~equal, counts)]

    # Suffix array of the other groups, each suffix ending with its segment.
    suffixes = sorted(((joined[i : offsets[s] + sizes[s]], i) for i, s in zip(at.tolist(), segment[at].tolist(), strict=True)))
    places = np.fromiter((place for _, place in suffixes), np.int64, len(suffixes))
    owner = owners[segment[places]]
    lengths = np.zeros(len(suffixes), dtype=np.int64)
    stack: list[list[int]] = []  # open intervals: common length, first suffix

    def close(length: int, begin: int, end: int) -> None:
        """A group of equal strings; inner groups, which are longer, have been closed before."""
        members, found = owner[begin:end], lengths[begin:end]
        found[(found == 0) & (members > members.min())] = length

    for i in range(1, len(suffixes) + 1):
        common = common_prefix(suffixes[i - 1][0], suffixes[i][0]) if i < len(suffixes) else 0
        begin = i - 1
        while stack and stack[-1][0] > common:
            length, begin = stack.pop()
            close(length, begin, i)
        if common >= LENGTH and (not stack or stack[-1][0] < common):
            stack.append([common, begin])
    places = np.concatenate((alike, places[lengths > 0]))
    lengths = np.concatenate((reach, lengths[lengths > 0]))
    return segment[places], places - offsets[segment[places]], lengths


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n  # a[:low] agrees, a[:high] does not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats within the segments of each anchor; rows come ordered by anchor and document."""
    held: list[pa.RecordBatch] = []

    def solve(table: pa.Table) -> pa.RecordBatch:
        owners = table.column("doc_id").to_numpy()
        block, place, start, end = (table.column(name).to_numpy() for name in _RANGE.names)
        single = table.column("check").is_valid().to_numpy()
        bytes_known = table.column("segment").is_valid().to_numpy()
        settled = ~single & ~bytes_known
        strings = np.flatnonzero(single)
        least = _earliest(owners[strings], table.column("check").drop_null().to_numpy(), table.column("key").to_numpy()[strings])
        settled[strings[least < owners[strings]]] = True
        open_rows = np.flatnonzero(bytes_known)
        segment, begin, length = covered_lengths(table.column("segment").drop_null().to_pylist(), owners[open_rows])
        row = open_rows[segment]
        begin = start[row] + begin
        return pa.record_batch([np.concatenate(pair) for pair in (
            (block[settled], block[row]), (place[settled], place[row]),
            (start[settled], begin), (end[settled], begin + length))], schema=_RANGE)

    for batch in rows:
        held.append(batch)
        if sum(b.nbytes for b in held) > SEARCH_BYTES:
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield solve(table.slice(0, cut))
                held = table.slice(cut).to_batches()
            elif table.column("check").null_count == 0:  # one string in very many blocks: its first document decides
                yield solve(table)
                held = table.take(np.unique(table.column("check").to_numpy(), return_index=True)[1]).to_batches()
    if held and sum(b.num_rows for b in held):
        yield solve(pa.Table.from_batches(held))


def _remove(ranges: pa.Table, group: pa.Table) -> pa.Table:
    removed: dict[int, list[tuple[int, int]]] = {}
    for row, start, end in zip(*(ranges.column(c).to_pylist() for c in ("row", "start", "end")), strict=True):
        removed.setdefault(row, []).append((start, end))
    rows, group = [], _ordered(group)
    for row, (doc_id, text) in enumerate(zip(group.column("doc_id").to_pylist(), group.column("text").to_pylist(), strict=True)):
        kept, upto, spans = [], 0, 0
        begin = -1
        for start, end in sorted(removed.get(row, ())):
            if start > upto or begin < 0:
                kept.append(text[upto:start])
                spans, begin = spans + 1, start
            upto = max(upto, end)
        kept.append(text[upto:])
        left = b"".join(kept)
        rows.append((None if doc_id == NO_ID else doc_id, len(text), len(text) - len(left), spans, left))
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    types = [pa.int64()] * 4 + [pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _split_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows to search, and (doc_id, n_bytes) of those whose whole text a smaller id has."""
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumns({
        "order": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
        "digest": F.when(F.octet_length("text") >= LENGTH, digest)})
    digests = materialize(texts.filter(F.octet_length("text") >= LENGTH).select(
        "doc_id", "order", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text_digests")
    first = digests.groupBy("digest").agg(F.min("order").alias("first"), F.max("order").alias("last")).filter("first < last")
    copies = materialize(digests.join(first, "digest").filter("order > first"), "whole_copies")

    may_go = F.col("digest").isNotNull() & F.coalesce(key_filter(copies, "digest"), F.lit(False))
    checked = texts.filter(may_go).join(
        copies.select("digest", "order").distinct(), ["digest", "order"], "left_anti")
    return (texts.filter(~may_go).select("doc_id", "text").unionByName(checked.select("doc_id", "text")),
            copies.select("doc_id", "n_bytes"))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Removed is each byte within a string of 50 bytes that also starts in a
    document with a smaller id, judged on the input.  A null text is empty.
    Rows without an id count as one document after all others, and rows that
    repeat an id as one document: they lose nothing to each other.
    """
    searched, copies = _split_copies(docs)
    blocks = document_blocks(searched)
    grouped = blocks.groupBy("block")
    anchors = grouped.applyInArrow(_anchors, "key long, block int, work int")
    shared = anchors.repartition("key").sortWithinPartitions("key").mapInArrow(
        _shared, "key long, block int, frequent boolean").groupBy("block")
    segments = shared.cogroup(grouped).applyInArrow(
        _segments, "key long, doc_id long, block int, row int, start long, end long, check long, segment binary")
    ranges = segments.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(
        _search, "block int, row int, start long, end long")
    left = ranges.groupBy("block").cogroup(grouped).applyInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.unionByName(copies.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"),
                                          F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept")))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses, and a digest of what it keeps."""
    return without_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
