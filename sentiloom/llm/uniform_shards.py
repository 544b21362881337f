"""Uniform shuffle into shards whose row counts differ by one at most.

Rows are dealt to senders by hash.  How many rows each sender gives to each
shard is drawn exactly: one multivariate hypergeometric draw after another
yields the communication matrix that a uniform permutation of all rows would
have.  Each sender then orders its rows at random and cuts them by its line of
the matrix, the rows move to their shards, and each shard orders them at random
again.  Only the counts (senders x shards numbers) pass through the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiloom.session import materialize, read_table

SHARDS = 24
SLOT_BINS = 64
"""Parts of a shard that are ordered by separate tasks."""


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` draws without replacement are good, for counts of any size.

    Inverts the distribution over twelve standard deviations around its mode;
    what lies outside is beyond the precision of a double.
    """
    total = good + bad
    if not n or not good:
        return 0
    mode = (n + 1) * (good + 1) // (total + 2)
    reach = 20 + int(12 * (n / total * good * (bad / total) * ((total - n) / total)) ** 0.5)
    low, high = max(0, n - bad, mode - reach), min(n, good, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (n - k)) - np.log((k + 1) * (bad - n + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(sent: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each sender gives to each shard; shard sizes differ by one at most."""
    total = sum(sent)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(sent), shards), dtype=np.int64)
    for sender, left in enumerate(sent):
        others = sum(room)
        for shard in range(shards):
            others -= room[shard]
            drawn = hypergeometric(rng, room[shard], others, left)
            matrix[sender, shard] = drawn
            room[shard] -= drawn
            left -= drawn
    return matrix


def _random_order(rows: DataFrame, seed: int):
    """A hash of all columns: rows that tie are equal, so a rerun task deals them alike."""
    return F.xxhash64(F.lit(seed), *(F.col(f"`{name}`") for name in rows.columns))


def uniform_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 11, senders: int | None = None) -> DataFrame:
    """The input rows with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``senders`` is the number of local permutations, the session's shuffle
    partitions by default.  Nulls, repeated rows and an empty input need no care;
    input columns named ``shard`` or ``slot`` are replaced.  Columns must be
    hashable (no maps).
    """
    rows = rows.drop("shard", "slot")
    spark = rows.sparkSession
    senders = senders or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _random_order(rows, seed)
    # Equal rows share a hash and so a sender; the row number spreads large groups of them again.
    dealt = materialize(rows.withColumns({
        "_order": order, "_sender": F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(senders))}),
        "dealt_rows")
    counts = {r["_sender"]: r["count"] for r in dealt.groupBy("_sender").count().collect()}
    matrix = communication_matrix([counts.get(s, 0) for s in range(senders)], shards, seed)
    ends = spark.range(1).select(F.posexplode(F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>")).alias("_sender", "_ends"))

    local = Window.partitionBy("_sender").orderBy("_order")
    cut = dealt.withColumn("_place", F.row_number().over(local)).join(
        F.broadcast(ends.withColumn("_sender", F.col("_sender").cast("long"))), "_sender")
    sent = cut.withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
    sent = materialize(sent.withColumns({
        "_again": F.xxhash64("_order", "_sender", "_place"),
    }).withColumn("_bin", F.pmod(F.xxhash64("_again"), F.lit(SLOT_BINS))).drop("_ends", "_order"), "sent_rows")

    before = Window.partitionBy("shard").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "_bin").count().select(
        "shard", "_bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_bin").orderBy("_again", "_sender", "_place")
    return sent.withColumn("_slot", F.row_number().over(within)).join(F.broadcast(starts), ["shard", "_bin"]).select(
        *rows.columns, "shard", (F.col("_start") + F.col("_slot") - 1).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return uniform_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
