"""Dense global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted on the ordering keys, the sorted
result is written out once (so recomputation after a lost executor cannot
reorder it), each partition is counted, and each row gets its partition's offset plus
its place inside the partition.  The offsets are a table of one row per
partition, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiloom.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id << 33 | row in partition


def dense_index(
    df: DataFrame, order: Sequence[Column], out: str = "position", start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``start``, ``start + 1``, ... in ``order`` order, with no gaps.

    ``order`` must be a total order (end it with a unique key).
    """
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the data (coalescing neighbours keeps them in order).
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()), "dense_index")
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(pid, _LOCAL_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    placed = tagged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return placed.withColumn(out, (F.col("_base") + local + F.lit(start)).cast("bigint")).drop("_mid", "_pid", "_base")
