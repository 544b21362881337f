"""Substring deduplication by sliding spans of sentences.

Every run of two consecutive sentences is hashed by its words, or of more where two
are too short; a long sentence, or one that is a whole text, also by itself.
Long sentences are cut before words chosen by their hash, so that a passage is cut
alike wherever it starts, and text without punctuation has spans as well.  Of equal
spans anywhere in the corpus only the first stays, in order of document id and
place; a sentence that any later one covers is removed.

Each block of documents names a span once, at its first place there.  Joining
those across blocks shows whether a block's first is the first of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.llm.text_blocks import NO_ID, document_blocks
from sentiloom.llm.wordhash import Words, batches, mix, range_hashes, span_hashes, words
from sentiloom.session import read_table

MIN_WORDS = 10
"""Spans of fewer words say too little to be called repeated."""
LONG_WORDS = 20
"""Sentences of more words are cut; those of as many or more are spans by themselves."""
CUT_EVERY = 8
"""Mean number of words in a piece of a long sentence."""

_ENDS = np.isin(np.arange(256), list(b".!?"))
_WIDE_ENDS = [int.from_bytes(mark.encode(), "big") for mark in "\u3002\uff01\uff1f"]
# First bytes of characters of scripts without spaces (U+3000 to U+9FFF and full-width forms); Thai and Lao share 0xE0 with others.
_UNSPACED = np.isin(np.arange(256), [*range(0xE3, 0xEA), 0xEF])
_FIRST = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("block", pa.int32())])


def spaced_words(texts: list[bytes]) -> Words:
    """The words of a batch, where each character of a script without spaces is a word."""
    found = words(texts)
    data = found.data
    wide = np.flatnonzero(_UNSPACED[data] | ((data == 0xE0) & np.isin(np.roll(data, -1), range(0xB8, 0xBC))))
    if not len(wide):
        return found
    after = wide + 3
    after = after[after < found.end[np.searchsorted(found.start, wide, "right") - 1]]
    start = np.unique(np.concatenate((found.start, wide, after)))
    word = np.searchsorted(found.start, start, "right") - 1
    end = np.minimum(found.end[word], np.append(start[1:], len(data)))
    text = found.text[word]
    return Words(data, start, end, span_hashes(data, start, end), text, np.searchsorted(text, np.arange(len(texts) + 1)))


def sentences(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text and first byte of each sentence of a batch; then first sentence, number of sentences and key of each span.

    A sentence ends with a word in ``. ! ?`` or their full-width forms, or at the end of a line.
    """
    found = spaced_words(texts)
    n_words = len(found.hash)
    if not n_words:
        return (np.zeros(0, np.int64),) * 5
    data, end = found.data, found.end[:-1]
    lines = np.cumsum(data == 0x0A)[found.start]
    last_char = data[end - 3].astype(np.int64) << 16 | data[end - 2].astype(np.int64) << 8 | data[end - 1]
    opens = np.concatenate(([True], _ENDS[data[end - 1]] | np.isin(last_char, _WIDE_ENDS) | (lines[1:] != lines[:-1])))
    sizes = np.diff(np.append(np.flatnonzero(opens), n_words))
    opens |= np.repeat(sizes > LONG_WORDS, sizes) & (mix(found.hash) % np.uint64(CUT_EVERY) == 0)

    first = np.flatnonzero(opens)
    text, own, bounds = found.text[first], np.arange(len(first)), np.append(first, n_words)
    opening, closing = np.searchsorted(text, text), np.searchsorted(text, text, "right")
    # The shortest spans that start with each sentence, and those that end with it.
    stop = np.maximum(np.searchsorted(bounds, first + MIN_WORDS), own + 2)
    begin = np.minimum(np.searchsorted(bounds, bounds[1:] - MIN_WORDS, "right"), own) - 1
    size = bounds[1:] - first
    alone = (size >= LONG_WORDS) | ((closing - opening == 1) & (size >= MIN_WORDS))
    spans = [(own[ok], end[ok]) for ok, end in ((stop <= closing, stop), (alone, own + 1))]
    spans.append((begin[begin >= opening], own[begin >= opening] + 1))
    at, stop = np.unique(np.concatenate([np.stack(span) for span in spans], axis=1), axis=1)
    offsets = np.cumsum([1] + [len(t) + 1 for t in texts])
    return text, found.start[first] - offsets[text], at, stop - at, range_hashes(found.hash, first[at], bounds[stop]).view(np.int64)


def _spans(group: pa.Table) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences by batch; and of all spans the key, row, place (the index of its first sentence in its text) and length."""
    texts, parts, spans = group.column("text").to_pylist(), [], []
    for part in batches([len(t) for t in texts]):
        text, start, at, length, key = sentences(texts[part])
        place = np.arange(len(text)) - np.searchsorted(text, text)
        parts.append((part.start + text, start))
        spans.append((key, part.start + text[at], place[at], length))
    key, row, place, length = (np.concatenate(c) for c in zip(*spans, strict=True)) if spans else [np.zeros(0, np.int64)] * 4
    return parts, key, row, place, length


def _ordered(group: pa.Table) -> tuple[pa.Table, list[tuple], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group by document, its spans ordered by key and place, and which are the first of their key."""
    group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    parts, key, row, place, length = _spans(group)
    order = np.lexsort((place, row, key))
    key, row, place, length = key[order], row[order], place[order], length[order]
    return group, parts, key, row, place, length, np.concatenate((np.ones(min(1, len(key)), bool), key[1:] != key[:-1]))


def _first_places(group: pa.Table) -> pa.Table:
    group, _, key, row, place, _, first = _ordered(group)
    ids, block = group.column("doc_id").to_numpy(), group.column("block")[0].as_py()
    return pa.table([key[first], ids[row[first]], place[first], np.full(first.sum(), block, np.int32)], schema=_FIRST)


def _remove(later: pa.Table, group: pa.Table) -> pa.Table:
    types = [("doc_id", pa.int64()), ("n_sentences", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())]
    if not len(group):
        return pa.schema(types).empty_table()
    group, parts, key, row, place, length, first = _ordered(group)
    repeated = ~first | np.isin(key, later.column("key").to_numpy())
    covered: dict[int, set[int]] = {}
    for r, p, n in zip(row[repeated].tolist(), place[repeated].tolist(), length[repeated].tolist(), strict=True):
        covered.setdefault(r, set()).update(range(p, p + n))
    starts: list[list[int]] = [[] for _ in range(len(group))]
    for rows, begin in parts:
        for r, b in zip(rows.tolist(), begin.tolist(), strict=True):
            starts[r].append(b)
    kept = []
    for r, text in enumerate(group.column("text").to_pylist()):
        gone = covered.get(r)
        if gone:
            bounds = [*starts[r], len(text)]
            text = text[: bounds[0]] + b"".join(text[bounds[i] : bounds[i + 1]] for i in range(len(starts[r])) if i not in gone)
        kept.append(text)
    ids = [None if i == NO_ID else i for i in group.column("doc_id").to_pylist()]
    return pa.table([pa.array(ids, pa.int64()), pa.array([len(s) for s in starts], pa.int64()),
                     pa.array([len(covered.get(r, ())) for r in range(len(group))], pa.int64()), pa.array(kept, pa.binary())],
                    schema=pa.schema(types))


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_sentences``, ``n_removed`` and the ``text`` that is left.

    Pieces of a long sentence count as sentences.  Equal spans may differ in white space.  A null text is empty and stays so;
    rows without an id come last.  Rows that repeat an id are ordered by text.
    """
    grouped = document_blocks(docs).groupBy("block")
    places = grouped.applyInArrow(_first_places, "key long, doc_id long, place long, block int")
    turn = F.row_number().over(Window.partitionBy("key").orderBy("doc_id", "place", "block"))
    later = places.withColumn("turn", turn).filter("turn > 1").select("key", "block")
    left = later.groupBy("block").cogroup(grouped).applyInArrow(
        _remove, "doc_id long, n_sentences long, n_removed long, text binary")
    return left.withColumn("text", F.col("text").cast("string"))


def span_dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the sentences that repeat earlier spans."""
    return without_repeated_spans(read_table(spark, data_dir, "documents"))
