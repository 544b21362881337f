"""Packing by power-of-two decomposition: sequences without padding or foreign documents.

Each document's token ids are cut into pieces of at most 1024 whose lengths are
powers of two: as many full pieces as fit, then the binary digits of the rest.
Every piece is a training sequence of its own.  Pieces of one length form a
bucket, and a batch is drawn from one bucket, so nothing is ever padded.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.session import read_table

MAX_LENGTH = 1024
END_ID = 0
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
"""Strings that the vocabulary holds as one token, also where they stand within a text."""
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64())])
# How the vocabulary splits text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(ranks_path: str):
    """The tokenizer, read once by each Python worker."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The same tokenizer from the library that defines it: slower, but with no limit on runs of white space."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, ranks_path: str) -> list[int]:
    """The text's ids; a run of white space that is too long for the faster encoder goes to the other one."""
    try:
        return load_encoding(ranks_path).encode(text, allowed_special="all")
    except ValueError:
        return load_tokenizer(str(Path(ranks_path).with_suffix(".json"))).encode(text, add_special_tokens=False).ids


def piece_lengths(n_tokens: int) -> list[int]:
    """Full pieces, then the binary digits of the rest, longest first."""
    rest = n_tokens % MAX_LENGTH
    digits = [1 << bit for bit in reversed(range(MAX_LENGTH.bit_length())) if rest >> bit & 1]
    return [MAX_LENGTH] * (n_tokens // MAX_LENGTH) + digits


def _cut(ranks_path: str):
    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            pieces = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                content, start = array("I", [*token_ids(text, ranks_path), END_ID]).tobytes(), 0
                n_tokens = len(content) // 4
                for length in piece_lengths(n_tokens):
                    pieces.append((doc_id, start, length, content[4 * start : 4 * (start + length)], n_tokens))
                    start += length
            if pieces:
                columns = zip(zip(*pieces, strict=True), _SCHEMA, strict=True)
                yield pa.record_batch([pa.array(values, field.type) for values, field in columns], schema=_SCHEMA)

    return cut


def pack_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per sequence: ``sequence_id``, its document, place and token ids.

    ``ranks_path`` is a file of token ranks that every executor can open; beside it lies the
    same vocabulary as a ``.json`` file.
    ``ids`` holds little-endian unsigned 32-bit ids; each document ends with id
    0, so an empty or null text is one sequence of that id.  ``length`` names the
    bucket; writing with ``partitionBy("length")`` lays the buckets out.  Rows that
    repeat an id or have none are packed like any other.  Nothing is shuffled.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    pieces = rows.mapInArrow(_cut(ranks_path), "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def packed_piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
