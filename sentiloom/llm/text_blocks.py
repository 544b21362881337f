"""Blocks of documents: bounded groups in which repeats are counted before anything is shuffled.

A document's block depends on its id alone.  Passages that many documents share
are named once by each block, not by each document, and answers go back to the
blocks.  The texts are shuffled to their blocks once; steps that read the same
blocks reuse that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6_000_000
NO_ID = 2**63 - 1
"""Stands for a missing id: such rows come after all others."""


def document_blocks(docs: DataFrame) -> DataFrame:
    """(doc_id, text as bytes, block); a null text is empty, a null id is ``NO_ID``."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Rows without an id are told apart by their text, so that they do not share one block.
    spread = F.xxhash64("doc_id", F.when(F.col("doc_id") == NO_ID, F.col("text")))
    return rows.withColumn("block", F.pmod(spread, F.lit(1 + total // BLOCK_BYTES)).cast("int"))
