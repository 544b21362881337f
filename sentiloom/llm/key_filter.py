"""Bloom filters of bounded size, as expressions that keep rows from being shuffled in vain.

A filter takes 16 bits for each key up to ``MAX_BITS`` (32 MB), which bounds what
every executor receives.  With more keys it gets fuller and lets more rows
through; it never holds back a row whose key is in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 3
BITS_PER_KEY = 16
MAX_BITS = 1 << 28


def key_filter(keys: DataFrame, column: str, hits: int = 1) -> Column:
    """Whether the column of that name may hold one of the keys; with ``hits=2``, one that occurs twice.

    ``keys`` is read twice, so it should be a stored table.
    """
    wanted = min(MAX_BITS, max(64, BITS_PER_KEY * keys.count()))
    n_bits = 1 << (wanted - 1).bit_length()
    positions = [F.pmod(F.xxhash64(F.col(column).cast("string"), F.lit(probe)), F.lit(n_bits)) for probe in range(PROBES)]
    hit = keys.select(F.explode(F.array(*positions)).alias("position")).groupBy("position").count()
    words = hit.filter(F.col("count") >= hits).groupBy(F.expr("position div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(position % 64 as int))")).alias("bits"))
    every = keys.sparkSession.range(n_bits // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    stored = every.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
    bits = stored.select(F.col("all.bits")).scalar()
    found = F.lit(True)
    for position in positions:
        found &= F.getbit(F.get(bits, F.floor(position / 64).cast("int")), F.pmod(position, F.lit(64)).cast("int")) == 1
    return found
