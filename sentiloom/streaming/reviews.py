"""Streaming review cleaning and scoring over arriving export files.

Repeated reviews are recognised across micro-batches by a SHA-256 digest of
the five review columns, so the deduplication state holds 32-byte keys
rather than review text.  Every micro-batch is written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions.dates import REFERENCE_DATE, resolve_date
from sentiloom.operators.cleaning import REVIEW_COLUMNS
from sentiloom.functions import text as T
from sentiloom.session import materialize
from sentiloom.streaming.runner import run_available

RAW_SCHEMA = ("review_id BIGINT, source_file STRING, Name STRING, Review STRING, SkuInfo STRING, "
              "Date STRING, StarCount INT")


def review_file_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw review rows from Parquet export files, oldest files first."""
    return (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(source_dir))


def review_digest(columns=REVIEW_COLUMNS) -> Column:
    """SHA-256 of the five review columns."""
    return T.row_digest(columns)


def clean_review_stream(raw: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Rows with text, first arrival of each distinct review, dates resolved."""
    unique = raw.filter(F.col("Review").isNotNull()).withColumn("_k", review_digest()).dropDuplicates(["_k"])
    return unique.select("review_id", "Name", "Review", "SkuInfo",
                         resolve_date("Date", reference_date).alias("Date"), "StarCount")


def run_clean_reviews(spark: SparkSession, source_dir: str, sink: str, checkpoint: str) -> DataFrame:
    run_available(clean_review_stream(review_file_stream(spark, source_dir)).writeStream
                  .outputMode("append").format("parquet")
                  .option("path", sink).option("checkpointLocation", checkpoint), spark=spark)
    return spark.read.parquet(sink)


def run_score_reviews(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                      score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append ``score`` of each new review, once, as its export file arrives.

    Every micro-batch is cleaned by the stream and then scored as a table, so
    ``score`` may join, aggregate and read lookups of any size.  A batch that is
    repeated after a failure replaces its own output.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        score(materialize(batch, "arrived_reviews")).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run_available(clean_review_stream(review_file_stream(spark, source_dir)).writeStream.foreachBatch(append)
                  .option("checkpointLocation", checkpoint), spark=spark)
    return spark.read.parquet(sink).drop("batch")
