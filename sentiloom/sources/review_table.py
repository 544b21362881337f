"""An incrementally merged table of cleaned reviews.

Batches of newly exported review rows are cleaned and upserted by review
content (the five review columns, compared through a SHA-256 digest); for a
review seen before, the smaller ``review_id`` wins.  Only buckets of the table
that a batch changes are written again.

The names of loaded files are recorded after their reviews.  A batch whose files
were all loaded before changes nothing; one that failed half-way is merged
again, which adds no review twice.  The result always equals cleaning all
loaded rows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions.dates import REFERENCE_DATE, resolve_date
from sentiloom.session import path_exists
from sentiloom.sources.keyed_store import KeyedStore
from sentiloom.streaming.reviews import review_digest


def review_store(spark: SparkSession, root: str) -> KeyedStore:
    """The merged reviews below ``root``, with their date text as exported."""
    return KeyedStore(spark, f"{root}/reviews", "digest", (
        "digest STRING, review_id BIGINT, Name STRING, Review STRING, SkuInfo STRING, DateText STRING, StarCount INT"))


def merge_batch(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Merge raw review rows (with ``source_file``) into the table."""
    files = f"{root}/loaded_files"
    fresh = batch
    if path_exists(spark, files):
        fresh = batch.join(spark.read.schema("source_file STRING").parquet(files), "source_file", "left_anti")
    review_store(spark, root).merge(fresh.filter("Review is not null").select(
        review_digest().alias("digest"), "review_id", "Name", "Review", "SkuInfo", F.col("Date").alias("DateText"), "StarCount"),
        replace_when="new.review_id < old.review_id")
    fresh.select("source_file").distinct().write.mode("append").parquet(files)


def current_reviews(spark: SparkSession, root: str, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """The table as of its last merge, with dates resolved as in cleaning."""
    return review_store(spark, root).rows().select(
        "review_id", "Name", "Review", "SkuInfo", resolve_date("DateText", reference_date).alias("Date"), "StarCount")
