"""Quality rules: repetition counts, and bands of compressibility.

Text that repeats itself compresses too well, random text hardly at all.  Both
the whole document and each fixed chunk of it are compressed with Zstandard, and
the ratio of compressed to plain bytes must lie within a band.  Short inputs
compress less, so the bands depend on the number of bytes compressed.

What is usual for a length is measured on the documents themselves: a ratio far
outside the middle half of all ratios of its length class is rejected.  Fixed
bands hold besides, also where a class has too few texts to measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.wordhash import IS_SPACE, mix, text_parts, windows, words
from sentiloom.session import read_table

CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25
"""Share of a document's chunks that may lie outside their band."""

MIN_TEXTS = 100
"""Length classes with fewer distinct texts have no limits of their own."""
FENCE = 1.5
"""How many interquartile ranges a ratio may lie beyond the quartiles."""
MIN_RANGE = 0.01
"""Least interquartile range, so that texts much alike do not rule out all others."""

BANDS = (  # fewer bytes than, lowest ratio, highest ratio
    (256, 0.30, 1.10),
    (1024, 0.25, 0.85),
    (4096, 0.20, 0.75),
    (2**63 - 1, 0.15, 0.70),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

Limits = dict[tuple[bool, int], tuple[float, float]]
"""Lowest and highest ratio by (whether chunks, length class)."""
_RATIOS = pa.schema([("chunk", pa.bool_()), ("length_class", pa.int32()), ("digest", pa.int64()), ("ratio", pa.float64())])

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("base_failed", pa.bool_()),
                     ("ratio", pa.float64()), ("bad_chunks", pa.float64()), ("kept", pa.bool_())])
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, bad_chunks double, kept boolean")


def duplicate_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_counts(texts: list[bytes]) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for a batch of texts, one at least."""
    found = words(texts)
    starts = np.cumsum([1] + [len(t) + 1 for t in texts])[:-1]
    per_text = lambda flags: np.add.reduceat(flags, starts, dtype=np.int64)
    word_chars = per_text(~IS_SPACE[found.data] & (found.data & 0xC0 != 0x80))

    hashes, first = windows(found, 3)
    keys = mix(hashes + found.text[first].astype(np.uint64))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    inside = np.zeros(len(found.hash), dtype=bool)
    for place in range(3):
        inside[first[repeated] + place] = True
    n_repeat_words = np.bincount(found.text[inside], minlength=len(texts))
    return [np.diff(found.first), word_chars, per_text(_SYMBOL[found.data]),
            np.array([duplicate_lines(t) for t in texts]), n_repeat_words]


def length_class(n_bytes: int) -> int:
    """Two classes for each doubling of the length."""
    return (n_bytes * n_bytes).bit_length()


def in_band(n_bytes: int, ratio: float, limits: Limits, chunk: bool) -> bool:
    _, low, high = next(band for band in BANDS if n_bytes < band[0])
    least, most = limits.get((chunk, length_class(n_bytes)), (low, high))
    return max(low, least) <= ratio <= min(high, most)


def chunks_of(text: bytes) -> list[bytes]:
    """Fixed chunks; a last one of less than half the chunk size is left to the whole ratio."""
    return [text[i : i + CHUNK_BYTES] for i in range(0, len(text) - CHUNK_BYTES // 2, CHUNK_BYTES)]


def _ratios(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in rows:
        found = [(chunk, length_class(len(piece)), int.from_bytes(blake2b(piece, digest_size=8).digest(), "little", signed=True),
                  round(len(compressor.compress(piece)) / len(piece), 4))
                 for _, texts in text_parts(batch.column("text").fill_null(b"")) for text in texts if text
                 for chunk, pieces in ((False, [text]), (True, chunks_of(text))) for piece in pieces]
        columns = zip(*found, strict=True) if found else [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _RATIOS.types, strict=True)], schema=_RATIOS)


def ratio_limits(docs: DataFrame) -> Limits:
    """Lowest and highest usual ratio by length class, of whole texts and of chunks.

    Copies of a text count once, so a text that is repeated often does not set the limits.
    """
    ratios = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        _ratios, "chunk boolean, length_class int, digest long, ratio double").dropDuplicates()
    quartiles = ratios.groupBy("chunk", "length_class").agg(
        F.count("*").alias("n"), F.percentile("ratio", F.array(F.lit(0.25), F.lit(0.75))).alias("middle"))
    limits = {}
    for row in quartiles.filter(F.col("n") >= MIN_TEXTS).collect():
        low, high = row["middle"]
        margin = FENCE * max(high - low, MIN_RANGE)
        limits[row["chunk"], row["length_class"]] = (low - margin, high + margin)
    return limits


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor, limits: Limits) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, and whether both pass."""
    if not text:
        return 0.0, 0.0, False
    ratio = len(compressor.compress(text)) / len(text)
    chunks = chunks_of(text)
    bad = sum(not in_band(len(c), len(compressor.compress(c)) / len(c), limits, True) for c in chunks) / max(1, len(chunks))
    return ratio, bad, in_band(len(text), ratio, limits, False) and bad <= MAX_BAD_CHUNKS


def _judge(rows: Iterator[pa.RecordBatch], limits: Limits) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in rows:
        for part, texts in text_parts(batch.column("text")):
            counts = text_counts(texts)
            failed = (counts[0] < MIN_WORDS) | (100 * counts[-1] > MAX_REPEATED_PERCENT * counts[0])
            verdicts = [compression_verdict(t, compressor, limits) for t in texts]
            ratio, bad, fits = (np.array(column) for column in zip(*verdicts, strict=True))
            yield pa.record_batch([batch.column("doc_id")[part], *map(pa.array, counts), pa.array(failed),
                                   pa.array(ratio), pa.array(bad), pa.array(fits & ~failed)], schema=_SCHEMA)


def judge_texts(docs: DataFrame) -> DataFrame:
    """One row per input row: its id, counts, compression figures and ``kept``.

    A null text counts as empty: no words, and not kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    limits = ratio_limits(docs)
    return texts.mapInArrow(lambda rows: _judge(rows, limits), SCHEMA)


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, unchanged; no text is shuffled."""
    limits = ratio_limits(docs)

    def passing(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column("text").cast(pa.binary()).fill_null(b"")
            judged = pa.record_batch([pa.array(np.arange(len(texts))), texts], names=["doc_id", "text"])
            kept = [row for verdict in _judge(iter([judged]), limits) for row in verdict.column("kept").to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_texts(read_table(spark, data_dir, "documents"))
