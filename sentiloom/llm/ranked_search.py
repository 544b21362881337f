"""Ranked lexical search: the best documents for each of many query texts.

Documents are indexed in blocks where they are read, without a shuffle: a block's
grid has a row for each term, frequent ones first, a column for each document,
and in each point the document's impact for the term, kept as a K2-treap.  A query's terms
descend their rows together, best range of documents first, and every block gives
its best documents.  The best of these are the result.

Score of a document: the sum, over the query's terms with repeats, of
``w * ((10**9 * tf) // (1000 * tf + 12 * m))``, where ``w`` is the term's weight,
``tf`` its count in the document, and ``m`` is 75 plus 25 times the document's length over the mean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.llm.impact_treap import Treap, best_columns, build_treap
from sentiloom.llm.text_blocks import NO_ID
from sentiloom.llm.wordhash import IS_NO_TERM, batches, words
from sentiloom.session import materialize, read_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_BYTES = 1 << 22
PIECE_BYTES = 1 << 20
BLOCKS_AT_ONCE = 4
"""Index rows, each larger than its block's texts, that a task holds while it writes or reads them."""
TERMS_PER_PASS = 200_000
"""Query terms that every task holds at a time; with more, the index is read several times."""

_INDEX = pa.schema([("ids", pa.binary()), ("terms", pa.binary()), ("counts", pa.binary()), ("height", pa.int32()),
                    ("row", pa.binary()), ("column", pa.binary()), ("value", pa.binary()), ("quadrants", pa.binary())])


def _pieces(text: bytes) -> list[bytes]:
    """The text in pieces of about ``PIECE_BYTES``, cut between terms."""
    if len(text) <= PIECE_BYTES:
        return [text]
    gaps = np.flatnonzero(IS_NO_TERM[np.frombuffer(text, np.uint8)])
    cuts = np.unique(gaps[np.searchsorted(gaps, np.arange(PIECE_BYTES, gaps[-1], PIECE_BYTES))]) if len(gaps) else []
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


def _summed(owner: np.ndarray, term: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((term, owner))
    owner, term = owner[order], term[order]
    heads = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (term[1:] != term[:-1]))))[: len(owner)]
    return owner[heads], term[heads], np.add.reduceat(count[order], heads) if len(heads) else count


def term_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of each distinct term of each text, terms as 64-bit hashes of their lower-cased bytes."""
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in _pieces(text)]
    counted = []
    for part in batches([len(piece) for _, piece in pieces]):
        found = words([piece for _, piece in pieces[part]], lower=True, breaks=IS_NO_TERM)
        owner = np.array([i for i, _ in pieces[part]])[found.text]
        counted.append(_summed(owner, found.hash, np.ones(len(owner), np.int64)))
    if not counted:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    columns = [np.concatenate(c) for c in zip(*counted, strict=True)]
    return _summed(*columns) if len(pieces) > len(texts) else tuple(columns)


def index_block(ids: list[int], texts: list[bytes], n_docs: int, n_terms: int) -> dict:
    """One row of the index; the totals are those of the whole corpus."""
    owner, term, count = term_counts(texts)
    length = np.bincount(owner, weights=count, minlength=len(texts)).astype(np.int64)
    m = 75 + 25 * length * n_docs // max(1, n_terms)
    impact = 10**9 * count // (1000 * count + 12 * m[owner])
    known, row, held = np.unique(term, return_inverse=True, return_counts=True)
    frequent = np.argsort(-held, kind="stable")
    place = np.empty(len(known), np.int64)
    place[frequent] = np.arange(len(known))
    treap = build_treap(place[row], owner, impact)
    return {"ids": np.array(ids, np.int64), "terms": known[frequent], "counts": held[frequent].astype(np.int64), "height": treap.height,
            "row": treap.row, "column": treap.column, "value": treap.value, "quadrants": treap.quadrants}


def _index(n_docs: int, n_terms: int, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, held = [], [], 0

    def block() -> pa.RecordBatch:
        entry = index_block(ids, texts, n_docs, n_terms)
        return pa.record_batch([pa.array([v if isinstance(v, int) else v.tobytes()], _INDEX.field(name).type)
                                for name, v in entry.items()], schema=_INDEX)

    for batch in rows:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            held += len(text)
            if held >= BLOCK_BYTES:
                yield block()
                ids, texts, held = [], [], 0
    if ids:
        yield block()


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all rows of ``doc_id, text``, one row per block, stored in the shared folder.

    Null texts and texts without terms have no points.  Rows that repeat an id or
    have none are documents of their own.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = F.regexp_count("text", F.lit(TERM))
    totals = rows.agg(F.count_if(n > 0).alias("docs"), F.sum(n.cast("long")).alias("terms")).first()
    indexed = rows.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        partial(_index, totals["docs"], totals["terms"] or 0),
        ", ".join(f"`{f.name}` {'int' if f.name == 'height' else 'binary'}" for f in _INDEX))
    return materialize(indexed.withColumn("n_docs", F.lit(totals["docs"])), "impact_index", BLOCKS_AT_ONCE)


def _query_terms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        owner, term, count = term_counts(batch.column("text").to_pylist())
        yield pa.record_batch([batch.column("item_id").take(pa.array(owner)), term.view(np.int64), count], names=["item_id", "term", "n"])


def _holders(wanted: np.ndarray, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each block the wanted terms, which are sorted, occur."""
    for batch in rows:
        for terms, counts in zip(batch.column("terms"), batch.column("counts"), strict=True):
            terms, counts = np.frombuffer(terms.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int64)
            held = np.isin(terms, wanted)
            yield pa.record_batch([terms[held], counts[held]], names=["term", "df"])


def _search(queries: list[tuple], k: int, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for entry in range(len(batch)):
            cell = {name: batch.column(name)[entry] for name in _INDEX.names}
            ids, terms = (np.frombuffer(cell[name].as_buffer(), np.int64) for name in ("ids", "terms"))
            treap = Treap(cell["height"].as_py(), *(np.frombuffer(cell[name].as_buffer(), np.int32) for name in ("row", "column", "value")),
                          np.frombuffer(cell["quadrants"].as_buffer(), np.uint8))
            order = np.argsort(terms)
            ordered = terms[order]
            for item_id, wanted, weights in queries:
                at = np.searchsorted(ordered, wanted)
                held = np.flatnonzero(ordered[np.minimum(at, len(ordered) - 1)] == wanted) if len(ordered) else []
                found, scores = best_columns(treap, order[at[held]], weights[held], ids, k)
                yield pa.record_batch([pa.array([item_id] * len(found), pa.int64()), found, scores], names=["item_id", "doc_id", "score"])


def best_documents(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the ``k`` documents with the highest scores above 0.

    ``items`` has the columns ``item_id`` and ``text``; rows that repeat an id, or have none,
    are one item with all their terms.  Equal scores are ranked by id, documents without one last.
    Items are searched in passes of bounded size, each against the whole index.
    """
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    terms = materialize(texts.mapInArrow(_query_terms, "item_id long, term long, n long").groupBy("item_id", "term").agg(
        F.sum("n").alias("n")), "query_terms")
    passes = 1 + terms.count() // TERMS_PER_PASS
    n_docs = (index.select("n_docs").first() or [0])[0]
    found = None
    for turn in range(passes):
        wanted = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).toPandas()
        distinct = np.unique(wanted["term"].to_numpy(np.int64))
        held = index.select("terms", "counts").mapInArrow(partial(_holders, distinct), "term long, df long").groupBy("term").agg(F.sum("df")).collect()
        weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in held}
        wanted["w"] = wanted["term"].map(weight).fillna(0).astype("int64") * wanted["n"]
        wanted = wanted[wanted["w"] > 0]
        queries = [(None if np.isnan(item_id) else int(item_id), rows["term"].to_numpy(np.int64), rows["w"].to_numpy(np.int64))
                   for item_id, rows in wanted.groupby("item_id", dropna=False)]
        scored = index.mapInArrow(partial(_search, queries, k), "item_id long, doc_id long, score long")
        found = scored if found is None else found.unionByName(scored)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item."""
    return best_documents(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
