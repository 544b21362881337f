"""Joining rows to their group when one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LARGE_GROUPS = 1000
SALTS = 1 << 20


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str, total: int | None = None) -> DataFrame:
    """The columns of ``rows``, and those of the group that has the same ``key`` (null if none has).

    ``groups`` has one row per key and, in ``size``, the number of its rows.  Fewer
    than ``MOST_LARGE_GROUPS`` groups can hold more than that fraction of all rows;
    only those are broadcast, and their rows are spread over all tasks by
    ``spread``, a column that differs within a group.  ``total`` is the sum of the
    sizes, if known.  ``groups`` is read up to three times, so it should be a stored table.
    """
    if total is None:
        total = groups.agg(F.sum(size)).first()[0] or 0
    limit = total // MOST_LARGE_GROUPS
    found = F.struct(*[c for c in groups.columns if c != key])
    large = groups.filter(F.col(size) > limit).select(F.col(key).alias("_large_key"), found.alias("_large"))
    small = groups.filter(F.col(size) <= limit).select(
        F.col(key).alias("_small_key"), F.lit(0).alias("_small_salt"), found.alias("_small"))
    marked = rows.join(F.broadcast(large), F.col(key) == F.col("_large_key"), "left")
    alone = F.col(key).isNull() | F.col("_large_key").isNotNull()
    salted = marked.withColumn("_salt", F.when(alone, 1 + F.pmod(F.xxhash64(spread), F.lit(SALTS))).otherwise(0).cast("int"))
    joined = salted.join(small, (F.col(key) == F.col("_small_key")) & (F.col("_salt") == F.col("_small_salt")), "left")
    return joined.withColumn("_group", F.coalesce("_large", "_small")).select(
        *[F.col(f"`{c}`") for c in rows.columns], "_group.*")
