"""Near-duplicate documents: Jaccard similarity join on word shingles.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more, and every document gets the smallest id that its
links lead to.

1. Each text is reduced, in one scan, to the size of its shingle set, a 64-bit
   id of the set and 60 band keys of five minimum hashes each.  Documents with
   equal sets are one class from here on, so thousands of copies cost one row.
2. Classes that share a band key are chained into families.  A pair at exactly
   0.75 shares no key, nor a chain of them, with probability 8e-8 at most
   ((1 - 0.75**5)**60); at 0.8 it is 4e-11.  Keys only say who is compared.
3. Within a family a T-occurrence search over inverted lists finds every pair
   of the required overlap, exactly.  Families too large for one task are cut
   into pieces, and each pair of pieces is searched by a task of its own.
4. The links found make the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.key_filter import key_filter
from sentiloom.llm.overlap_search import linked_groups
from sentiloom.llm.wordhash import mix, shingle_sets, text_parts
from sentiloom.operators.graph import connected_components
from sentiloom.operators.skew import join_groups
from sentiloom.session import materialize, read_table

BANDS, ROWS = 60, 5
SHINGLES_PER_TASK = 500_000
"""Shingles that one search task holds as inverted lists (about 40 MB)."""

_SEEDS = np.random.default_rng(17).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each set; no set may be empty."""
    members = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    keys = np.zeros((BANDS, len(sets)), dtype=np.uint64)
    for i, seed in enumerate(_SEEDS):
        keys[i // ROWS] += mix(np.minimum.reduceat(members * seed, starts)) * _SEEDS[i % ROWS]
    return mix(keys + np.arange(BANDS, dtype=np.uint64)[:, None]).T


def _sketches(words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_id", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sketch(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part, texts in text_parts(batch.column("text")):
                sets = shingle_sets(texts, words)
                filled = np.array([len(s) > 0 for s in sets])
                ids, bands = np.zeros(len(sets), np.int64), [None] * len(sets)
                if filled.any():
                    own = [s for s in sets if len(s)]
                    ids[filled] = np.array([mix(s).sum(dtype=np.uint64) for s in own]).view(np.int64)
                    for i, keys in zip(np.flatnonzero(filled), band_keys(own).view(np.int64), strict=True):
                        bands[i] = keys
                yield pa.record_batch([
                    batch.column("doc_id")[part], batch.column("node")[part],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(ids, mask=~filled), pa.array(bands, pa.list_(pa.int64())),
                ], schema=schema)

    return sketch


def _search(words: int, percent: int):
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def search(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = [s for _, texts in text_parts(group.column("text")) for s in shingle_sets(texts, words)]
        first = linked_groups(sets, percent)
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.table([nodes[linked], nodes[first[linked]]], schema=schema)

    return search


def _families(classes: DataFrame) -> DataFrame:
    """(node, family): classes that a chain of shared band keys connects."""
    keys = classes.select("node", F.explode("bands").alias("key"))
    heads = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("_last")).filter("head < _last")
    # A class hangs on its smallest head, and so do its other heads: one edge for
    # each class and few between heads, however many keys a large group shares.
    hung = keys.join(heads, "key").groupBy("node").agg(F.collect_set("head").alias("heads")).select(
        "heads", F.explode(F.array_append("heads", F.col("node"))).alias("node"))
    edges = hung.select("node", F.array_min("heads").alias("head")).filter("node <> head").distinct()
    return connected_components(edges, "node", "head").withColumnRenamed("component", "family")


def _search_tasks(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """(node, task): each pair within a family meets in some task of bounded size."""
    members = materialize(families.join(sizes, "node"), "near_duplicate_families")
    totals = members.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    n_bins = 1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_PER_TASK
    pieces = F.ceil(F.col("total") / F.lit(SHINGLES_PER_TASK / 2)).cast("int")
    placed = members.join(totals, "family").select(
        "node", "family", pieces.alias("pieces"), F.pmod(F.xxhash64("node"), pieces).alias("piece"))
    whole = placed.filter("pieces <= 2").select("node", F.pmod(F.xxhash64("family"), F.lit(n_bins)).alias("task"))
    paired = placed.filter("pieces > 2").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    return whole.unionByName(paired.select(
        "node", F.xxhash64("family", F.least("piece", "other"), F.greatest("piece", "other")).alias("task")))


def _row_key(id_column: str, text_column: str) -> Column:
    """Names a row by its id and text; repeated rows have one name."""
    return F.xxhash64(F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit("")).cast("binary"))


def linked_rows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                words: int = 5, percent: int = 75) -> DataFrame:
    """One row per input row: ``doc_id``, ``node``, ``n_shingles``, ``component`` and ``component_id``.

    ``node`` is the row's name, ``component`` a name that linked rows share, null for texts
    without words, and ``component_id`` the smallest id in the component.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"), _row_key(id_column, text_column).alias("node"))
    sketches = materialize(rows.mapInArrow(
        _sketches(words), "doc_id long, node long, n_shingles long, set_id long, bands array<long>"), "shingle_sketches")

    best = F.min(F.struct("node", "bands", "n_shingles"))
    classes = sketches.filter("set_id is not null").groupBy("set_id").agg(best.alias("best")).select("best.*")
    tasks = materialize(_search_tasks(_families(classes), classes.select("node", "n_shingles")), "search_tasks")
    searched = rows.filter(key_filter(tasks, "node")).groupBy("node").agg(F.min("text").alias("text"))
    links = searched.join(tasks, "node").groupBy("task").applyInArrow(_search(words, percent), "src long, dst long")
    components = connected_components(links)

    sets = sketches.filter("set_id is not null").groupBy("set_id").agg(
        F.min("node").alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    rooted = materialize(sets.join(components, "node", "left").withColumn("root", F.coalesce("component", "node")), "linked_sets")
    named = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("sets")), "linked_groups")
    by_set = materialize(join_groups(rooted, named, "root", "sets", "node").select(
        "set_id", "rows", F.col("root").alias("component"), "component_id"), "sets_of_components")
    return join_groups(sketches.select("doc_id", "node", "n_shingles", "set_id"), by_set, "set_id", "rows", "node").select(
        "doc_id", "node", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       words: int = 5, percent: int = 75) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  A text of fewer than ``words`` words has one shingle; a null text
    or one without words has none and links with nothing.  Rows that repeat an
    id are compared by their own texts; null ids never name a component unless
    all its ids are null.  Other columns are ignored.
    """
    return linked_rows(docs, id_column, text_column, words, percent).select("doc_id", "n_shingles", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component one row stays, that with the smallest id.

    Rows without an id come last, and rows that share an id are told apart by their texts.
    Every text without words stays.
    """
    found = materialize(linked_rows(docs).filter("component is not null").select("component", "doc_id", "node"), "component_rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node"))["node"]
    several = materialize(found.groupBy("component").agg(first.alias("stays"), F.count("*").alias("rows")).filter("rows > 1"), "components")
    placed = materialize(join_groups(found, several, "component", "rows", "node").filter("stays is not null").select(
        F.col("node").alias("_row_key"), (F.col("node") == F.col("stays")).alias("_stays")).distinct(), "near_copies")

    keyed = docs.select(F.struct("*").alias("_doc"), _row_key("doc_id", "text").alias("_row_key"))
    may_go = key_filter(placed, "_row_key")
    left = keyed.filter(may_go).join(placed, "_row_key", "left").filter("_stays is null or _stays")
    # Of repeated rows in a component one stays; rows outside of components are kept apart.
    apart = F.when(F.col("_stays").isNull(), F.monotonically_increasing_id())
    single = left.withColumn("_apart", apart).dropDuplicates(["_row_key", "_apart"])
    return keyed.filter(~may_go).select("_doc.*").unionByName(single.select("_doc.*"))
