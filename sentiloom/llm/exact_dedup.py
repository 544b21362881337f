"""Exact deduplication that only moves rows which may repeat.

The first pass sets, for every text hash, a few positions of a counting Bloom
filter and keeps the positions hit more than once.  In the second pass a row
whose positions are all among them possibly repeats: only such rows are
shuffled and grouped by digest.  The rest are unique for certain and pass
straight through, text and all.

The filter is of bounded size; with very many rows it lets more unique ones be
shuffled, and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm.key_filter import key_filter
from sentiloom.operators.skew import join_groups
from sentiloom.session import materialize, read_table


def normalised_digest(text: str) -> Column:
    """SHA-256 of the text with each run of white space turned into one space; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(spaced.cast("binary"), 256)


def exact_groups(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The input rows with ``keep_id``, ``group_size`` and ``kept``, grouped by ``text_sha256``.

    Of equal digests the row with the smallest id stays (a row without an id
    only if none has one); of rows that repeat that id, one stays.  The rows are
    written once to the shared folder, so both passes see the same ones.
    """
    rows = materialize(rows.drop("keep_id", "group_size", "kept"), "digested_texts")
    may_repeat = key_filter(rows, "text_sha256", hits=2)

    alone = rows.filter(~may_repeat).withColumns(
        {"keep_id": F.col(id_column), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    several = rows.withColumn("_row", F.monotonically_increasing_id()).filter(may_repeat)
    groups = materialize(several.groupBy("text_sha256").agg(
        F.min(F.struct(F.col(id_column).isNull(), F.col(id_column).alias("id"), "_row")).alias("_first"),
        F.count("*").alias("group_size")), "digest_groups")
    grouped = join_groups(several, groups, "text_sha256", "group_size", "_row").withColumns(
        {"keep_id": F.col("_first.id"), "kept": F.col("_row") == F.col("_first._row")})
    return alone.unionByName(grouped.select(alone.columns))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each text, in their own columns."""
    whole = docs.select(F.struct("*").alias("_doc"), "doc_id", normalised_digest("text").alias("text_sha256"))
    return exact_groups(whole).filter("kept").select("_doc.*")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays for its text and how many share it."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select("doc_id", normalised_digest("text").alias("text_sha256"))
    return exact_groups(digests).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
