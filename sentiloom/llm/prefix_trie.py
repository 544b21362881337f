"""Trie of the prefixes that conversations share, peeled from its deepest level upwards.

Every conversation is reduced to its path: one digest for each prefix, with the
size of the turn that ends it.  Starting at the greatest depth, the conversations
that end there are merged with the nodes that survived from below, one row for
each distinct path.  Stripping the last turn of these nodes and grouping again
gives the next level.  Counts, leaves and savings are summed on the way, so each
node is final when its level is written, and a level is all that a lost job costs.

There is one grouping for each depth, and sums are combined before each shuffle:
a first turn that most conversations share costs a row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.operators.skew import join_groups
from sentiloom.session import materialize, new_output_dir

DIGEST_BYTES = 16
ROOT = b""
IDS_PER_PIECE = 100_000

_PATHS = "conv_id long, depth int, path array<struct<node: binary, size: long>>"
_STEP = pa.struct([("node", pa.binary()), ("size", pa.int64())])


def conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of ``conv_id, turn, role, text``, in the order of ``turn``, nulls first.

    A null role or text becomes empty.  Rows with equal ``turn`` follow each other
    by role and text, repeated rows are turns of their own, and rows without a
    ``conv_id`` belong to no conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(said))
    return turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _paths(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        paths = []
        for turns in batch.column("turns").to_pylist():
            node, path = ROOT, []
            for turn in turns or ():
                role, text = turn["role"].encode(), turn["text"].encode()
                # The length of the role keeps (role, text) pairs apart.
                said = hashlib.blake2b(node + len(role).to_bytes(8, "big") + role, digest_size=DIGEST_BYTES)
                said.update(text)
                node = said.digest()
                path.append({"node": node, "size": len(text)})
            paths.append(path)
        yield pa.record_batch([batch.column("conv_id"), pa.array(map(len, paths), pa.int32()),
                               pa.array(paths, pa.list_(_STEP))], names=["conv_id", "depth", "path"])


def prefix_trie(talks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for each conversation the node at which it ends.

    ``talks`` holds one row per conversation: ``conv_id`` and ``turns``, an array of
    (role, text) without nulls.  Conversations without turns end at the root; no
    conversations make no trie.

    Nodes: ``node`` (digest of the prefix, empty for the root), ``depth``, ``conv_id``
    (the smallest that starts with the prefix), ``parent_conv_id`` (that of the parent, null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below, or the
    node itself) and ``saved_tokens`` (bytes that storing each shared turn once
    saves at the node and below).  Ends: ``node``, ``conv_id``.
    """
    spark = talks.sparkSession
    base = new_output_dir(spark, "prefix_trie")
    talks.select("conv_id", "turns").mapInArrow(_paths, _PATHS).write.partitionBy("depth").parquet(f"{base}/paths")
    paths = spark.read.schema(_PATHS).parquet(f"{base}/paths")
    deepest = paths.agg(F.max("depth")).first()[0]

    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    below = None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        rows = paths.filter(F.col("depth") == depth).select(
            "path", "conv_id", one.alias("n_convs"), none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"))
        if below is not None:
            rows = rows.unionByName(below.withColumns({"path": F.slice("path", 1, depth), "n_children": one}))
        merged = rows.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *[
            F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        size = F.coalesce(F.try_element_at("path", F.lit(-1))["size"], F.lit(0))
        merged.withColumns({
            "n_leaves": F.greatest("n_leaves", one),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * size,
        }).write.parquet(f"{base}/nodes/depth={depth}")
        below = spark.read.schema(merged.schema).parquet(f"{base}/nodes/depth={depth}")

    def node_at(place: int):
        return F.coalesce(F.try_element_at("path", F.lit(place))["node"], F.lit(ROOT))

    if below is None:
        levels = rows_without_nodes(paths)
    else:
        levels = spark.read.parquet(f"{base}/nodes")
    nodes = levels.select(
        node_at(-1).alias("node"), F.when(F.col("depth") > 0, node_at(-2)).alias("parent"), F.col("depth").cast("long").alias("depth"),
        "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    parents = nodes.filter("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_size"))
    return join_groups(nodes, parents, "parent", "_size", "node").drop("parent", "_size"), paths.select(
        node_at(-1).alias("node"), "conv_id")


def rows_without_nodes(paths: DataFrame) -> DataFrame:
    """The columns of a trie's levels for a table without conversations."""
    counts = [F.lit(0).cast("long").alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return paths.select("path", "conv_id", "depth", *counts)


def _listed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids of one node as text; rows come ordered by node and id."""
    for batch in rows:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        pieces, start = [], 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or nodes[i] != nodes[start] or i - start == IDS_PER_PIECE:
                pieces.append((nodes[start], ids[start], ",".join(map(str, ids[start:i]))))
                start = i
        columns = list(zip(*pieces, strict=True)) or [[], [], []]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()), strict=True)],
                              names=["node", "first_id", "ids"])


def _digested(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its pieces, which come in order; only one piece is held."""
    open_node, running = None, None

    def closed() -> pa.RecordBatch:
        return pa.record_batch([[open_node], [running.hexdigest()]], names=["node", "ids_sha256"])

    for batch in rows:
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node != open_node or running is None:
                if running is not None:
                    yield closed()
                open_node, running = node, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
    if running is not None:
        yield closed()


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ids_sha256): SHA-256 of each node's ids in decimal, ascending, joined by commas.

    A digest of a list is computed in one sequence.  The ids are therefore sorted
    and joined to long pieces in parallel, also those of one large group, and
    only the pieces are brought together.
    """
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _listed, "node binary, first_id long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first_id").mapInArrow(
        _digested, "node binary, ids_sha256 string")


def trie_report(talks: DataFrame) -> DataFrame:
    """Every node of the trie with its figures and a digest of the conversations that end at it."""
    nodes, ends = prefix_trie(talks)
    return materialize(nodes, "trie_nodes").join(id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ids_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
