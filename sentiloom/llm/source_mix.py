"""Mixing overlapping sources to target weights by minimum-cost flow.

Documents are pooled by the set of sources that they belong to.  Each pool can
give its tokens once for free, a second time at a cost and a third time at a
higher one, to any of its sources; each source takes its target.  The cheapest
flow repeats as little as possible.  A pool that gives ``k`` and a half times
its size repeats every document ``k`` times and half of them, picked by a seeded
hash, once more.  Only the pools and sources pass through the driver.
"""

from __future__ import annotations

import json
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.session import materialize, read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
REPEAT_COSTS = (0, 1, 3)
BINS = 4096
"""Hash ranges of a pool; single documents are only compared within one of them."""


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], total: int | None = None) -> dict[str | None, float]:
    """Tokens to take from each source.

    Sources in order of code points, null last, get ``WEIGHTS`` in turn and share
    the total, by default that of their sizes.  No target exceeds ``MAX_REPEATS`` times its source; what
    is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: WEIGHTS[i % len(WEIGHTS)] for i, source in enumerate(order)}
    left, open_sources, targets = float(sum(sizes.values()) if total is None else total), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if weight[s] * unit > MAX_REPEATS * sizes[s]}
        for source in over or open_sources:
            targets[source] = float(MAX_REPEATS * sizes[source]) if over else weight[source] * unit
            left -= targets[source]
        open_sources -= over or set(open_sources)
    return targets


def cheapest_flow(pools: dict[tuple, int], targets: dict[str | None, float]) -> dict[tuple, int]:
    """Tokens that each pool gives, by successive cheapest paths from pools to sources.

    ``pools`` maps each set of sources to the size of its documents.
    """
    start, end = ("start",), ("end",)
    room: dict[tuple, dict[tuple, list]] = {}

    def arc(a: tuple, b: tuple, capacity: int, cost: int) -> None:
        room.setdefault(a, {})[b] = [capacity, cost]
        room.setdefault(b, {})[a] = [0, -cost]

    for pool, size in pools.items():
        for turn, cost in enumerate(REPEAT_COSTS):
            arc(start, ("turn", pool, turn), size, cost)
            arc(("turn", pool, turn), ("pool", pool), size, 0)
        for source in pool:
            arc(("pool", pool), ("source", source), MAX_REPEATS * size, 0)
    for source, target in targets.items():
        arc(("source", source), end, round(target), 0)

    while True:
        cost, before, queue = {start: 0}, {}, [start]
        for node in queue:  # Bellman-Ford with a queue: arcs back have negative costs
            for other, (capacity, price) in room.get(node, {}).items():
                if capacity > 0 and cost[node] + price < cost.get(other, float("inf")):
                    cost[other], before[other] = cost[node] + price, node
                    queue.append(other)
        if end not in cost:
            break
        path = [end]
        while path[-1] != start:
            path.append(before[path[-1]])
        steps = list(pairwise(reversed(path)))
        amount = min(room[a][b][0] for a, b in steps)
        for a, b in steps:
            room[a][b][0] -= amount
            room[b][a][0] += amount
    return {pool: sum(room[("turn", pool, turn)][start][0] for turn in range(MAX_REPEATS)) for pool in pools}


def with_copies(docs: DataFrame, sources: Column, size: Column, seed: int = 23) -> DataFrame:
    """The input rows with ``copies``: how often the mix takes each, from 0 to 3.

    ``sources`` is an array of the sources of a row, null being one like any
    other; ``size`` is its tokens.  A column named ``copies`` is replaced.  Rows are
    hashed whole, so reruns pick alike and rows that repeat an id are picked one
    by one.  Each pool gives its part of the mix to within one document.
    """
    docs = docs.drop("copies")
    spark = docs.sparkSession
    pool = F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("sources")))
    order = F.xxhash64(F.lit(seed), *(F.col(f"`{name}`") for name in docs.columns))
    keyed = docs.withColumns({"_pool": pool, "_order": order}).withColumn("_bin", F.pmod("_order", F.lit(BINS)))
    bins = materialize(keyed.groupBy("_pool", "_bin").agg(F.sum(size).alias("_held")), "pool_sizes")

    pools = {r["_pool"]: r["held"] for r in bins.groupBy("_pool").agg(F.sum("_held").alias("held")).collect()}
    members = {name: tuple(json.loads(name)["sources"]) for name in pools}
    by_source: dict[str | None, int] = {}
    for name, held in pools.items():
        for source in members[name]:
            by_source[source] = by_source.get(source, 0) + held
    flow = cheapest_flow({members[name]: held for name, held in pools.items()},
                         source_targets(by_source, total=sum(pools.values())))
    shares = [{"_pool": name, "_turns": flow[members[name]] // max(1, held), "_rest": flow[members[name]] % max(1, held)}
              for name, held in pools.items()]
    shares = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(shares)), "array<struct<_pool string, _turns int, _rest long>>")))

    # The bin in which a pool's last, partial turn ends, and what it still gives there.
    upto = F.sum("_held").over(Window.partitionBy("_pool").orderBy("_bin"))
    edges = bins.withColumn("_upto", upto).join(F.broadcast(shares), "_pool").filter("_upto > _rest").groupBy(
        "_pool", "_turns").agg(F.min("_bin").alias("_edge"), F.min_by(F.expr("_rest - _upto + _held"), "_bin").alias("_left"))
    placed = keyed.join(F.broadcast(edges), "_pool", "left")
    inside = placed.filter("_bin = _edge")
    running = F.sum("_size").over(Window.partitionBy("_pool").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
    picked = inside.withColumn("_size", size).withColumn("_more", running - F.col("_size") / 2 < F.col("_left"))
    rest = placed.filter("_edge is null or _bin <> _edge").withColumn("_more", F.expr("_bin < _edge"))
    copies = (F.coalesce("_turns", F.lit(0)) + F.coalesce(F.col("_more").cast("int"), F.lit(0))).alias("copies")
    return rest.select(*docs.columns, copies).unionByName(picked.select(*docs.columns, copies))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    whole = docs.select(F.struct("*").alias("_doc"))
    taken = with_copies(whole, F.array("_doc.source"), n_words("_doc.text"))
    return taken.select("_doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("_doc.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its size, what the mix takes of it, and its source's size and target."""
    docs = materialize(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", n_words("text").alias("size")), "document_sizes")
    held = {r["source"]: r["held"] for r in docs.groupBy("source").agg(F.sum("size").alias("held")).collect()}
    targets = source_targets(held)
    listed = [{"name": source, "source_size": size, "target": targets[source]} for source, size in held.items()]
    listed = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(listed)), "array<struct<name string, source_size long, target double>>")))
    taken = with_copies(docs, F.array("source"), F.col("size"))
    return taken.join(F.broadcast(listed), taken["source"].eqNullSafe(listed["name"]), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
