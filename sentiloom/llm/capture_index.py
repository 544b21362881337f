"""Two-level index of captures: compressed blocks of sorted keys, and a sparse directory of the blocks.

Captures are sorted by key across all tasks.  Each task writes its range as one
index file of compressed blocks and names, for each block, its first and last key
and its place in the file.  A look-up searches this directory by bisection, reads the
block by its range and bisects its lines.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.llm.shared_files import shared_files
from sentiloom.session import materialize

LINES_PER_BLOCK = 3000
_DIRECTORY = "part string, first_key string, last_key string, place long, size long"
_FOUND = "key string, file string, offset long, length long"


@dataclass(frozen=True)
class CaptureIndex:
    """``folder`` holds the index files; ``directory`` has one row for each of their blocks."""

    folder: str
    directory: DataFrame


def _write_blocks(folder: str, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, path = shared_files(folder)
    part, out, place, lines = f"{uuid.uuid4().hex}.idx", None, 0, []

    def block() -> pa.RecordBatch:
        nonlocal place, lines
        packed = zlib.compress("\n".join("\t".join(map(str, line)) for line in lines).encode())
        out.write(packed)
        entry = [[part], [lines[0][0]], [lines[-1][0]], [place], [len(packed)]]
        place, lines = place + len(packed), []
        return pa.record_batch(entry, names=["part", "first_key", "last_key", "place", "size"])

    try:
        for batch in rows:
            for line in zip(*(batch.column(c).to_pylist() for c in ("key", "file", "offset", "length")), strict=True):
                if out is None:
                    out = files.open_output_stream(f"{path}/{part}", compression=None)
                lines.append(line)
                if len(lines) == LINES_PER_BLOCK:
                    yield block()
        if lines:
            yield block()
    finally:
        if out is not None:
            out.close()


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Index rows of ``key, file, offset, length`` in ``folder``; keys hold no tabs or line ends.

    Ranges are cut by key and place, so that the captures of one key or host may
    fill many blocks and files.
    """
    order = ["key", "file", "offset"]
    ranged = captures.select(*order, "length").repartitionByRange(*order).sortWithinPartitions(*order)
    return CaptureIndex(folder, materialize(ranged.mapInArrow(partial(_write_blocks, folder), _DIRECTORY), "capture_directory"))


def _place_keys(parts: list, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each key with the index files whose range holds it: several only if its captures fill more than one."""
    firsts, lasts = [p["first"] for p in parts], [p["last"] for p in parts]
    for batch in rows:
        placed = [(key, parts[i]["part"]) for key in batch.column("key").to_pylist()
                  for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
        yield pa.record_batch([pa.array([p[i] for p in placed], pa.string()) for i in (0, 1)], names=["key", "part"])


def _search(folder: str, keys: pa.Table, directory: pa.Table) -> pa.Table:
    found = []
    if len(keys) and len(directory):
        files, path = shared_files(folder)
        blocks = directory.sort_by("place").to_pylist()
        lasts, firsts = [b["last_key"] for b in blocks], [b["first_key"] for b in blocks]
        held, lines, names = -1, [], []
        with files.open_input_file(f"{path}/{blocks[0]['part']}") as source:
            for key in sorted(keys.column("key").to_pylist()):
                for i in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                    if i != held:
                        text = zlib.decompress(source.read_at(blocks[i]["size"], blocks[i]["place"])).decode()
                        held, lines = i, [line.split("\t") for line in text.split("\n")]
                        names = [line[0] for line in lines]
                    found += lines[bisect_left(names, key) : bisect_right(names, key)]
    columns = list(zip(*found, strict=True)) or [[]] * 4
    return pa.table([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                     *(pa.array(map(int, c), pa.int64()) for c in columns[2:])], names=["key", "file", "offset", "length"])


def find_captures(keys: DataFrame, index: CaptureIndex) -> DataFrame:
    """(key, file, offset, length) of all captures of the distinct ``keys``.

    The driver holds one row for each index file, that is for each task that wrote
    the index; the directory of a file's blocks is read only where its keys are searched.
    """
    parts = index.directory.groupBy("part").agg(F.min("first_key").alias("first"), F.max("last_key").alias("last"))
    ranges = [r.asDict() for r in parts.orderBy("first", "last").collect()]
    placed = keys.select("key").mapInArrow(partial(_place_keys, ranges), "key string, part string")
    return placed.groupBy("part").cogroup(index.directory.groupBy("part")).applyInArrow(partial(_search, index.folder), _FOUND)
