"""Structured Streaming over batch predictions replayed as JSON files.

The source reads prediction files with a declared schema, as many per
micro-batch as fit a size.  Stateless filters (positive / negative reviews, topic routing)
serve the stream and a batch table alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions.jsontext import json_object_text, json_string
from sentiloom.streaming.runner import latest_version, previous_version, run_available, versioned_path

PREDICTION_SCHEMA = ("pred_id BIGINT, review_id BIGINT, model STRING, Review STRING, "
                     "prediction DOUBLE, scored_at TIMESTAMP")

BATCH_BYTES = 1 << 28

POSITIVE_TOPIC, NEGATIVE_TOPIC = "positiveReviews", "negativeReviews"


def prediction_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Prediction files as a stream, oldest first.

    A micro-batch has ``files_per_trigger`` files, or by default ``BATCH_BYTES`` of
    them: each costs seconds however little it holds, so many small files share one.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(PREDICTION_SCHEMA)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .json(source_dir)
    )


def prediction_counts(predictions: DataFrame) -> DataFrame:
    """Running count per predicted class (null is its own class)."""
    return predictions.groupBy(F.col("prediction").alias("Prediction")).agg(F.count("*").alias("count"))


def reviews_with_prediction(predictions: DataFrame, value: float, label: str) -> DataFrame:
    """``Review, Sentiment`` of rows predicted ``value``; other rows and nulls go."""
    return predictions.filter(F.col("prediction") == F.lit(value)).select(
        "Review", F.lit(label).alias("Sentiment"))


def topic_messages(predictions: DataFrame) -> DataFrame:
    """(topic, value): positive rows to one topic, negative to another.

    The value is the UTF-8 JSON ``{"Positive Review": text}`` (or
    ``Negative Review``) with ASCII-safe escapes; messages carry no key.
    """
    routed = predictions.filter(F.col("prediction").isin(2.0, 0.0))
    positive = F.col("prediction") == 2.0
    topic = F.when(positive, F.lit(POSITIVE_TOPIC)).otherwise(F.lit(NEGATIVE_TOPIC))
    text = json_string("Review")
    value = F.when(positive, json_object_text([("Positive Review", text)])).otherwise(
        json_object_text([("Negative Review", text)]))
    return routed.select(topic.alias("topic"), F.encode(value, "UTF-8").alias("value"))


def publish_to_bus(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send (topic, value) messages to a Kafka bus in one distributed write.

    Needs the Kafka connector on the classpath; without a bus, write the same
    frame partitioned by topic (see :func:`run_topic_publish`).
    """
    (messages.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def run_prediction_counts(spark: SparkSession, source_dir: str, checkpoint: str, name: str,
                          state_partitions: int = 4):
    """Complete-mode counts into an in-memory live table called ``name``.

    The state is checkpointed, so a restarted query rebuilds the full table
    without reading any file twice.  The state holds one row per class, so
    it gets ``state_partitions`` partitions; the number is fixed by the first
    run of a checkpoint and later runs keep it.
    """
    writer = (prediction_counts(prediction_stream(spark, source_dir)).writeStream
              .outputMode("complete").format("memory").queryName(name)
              .option("checkpointLocation", checkpoint))
    return run_available(writer, state_partitions=state_partitions, spark=spark)


def run_filtered_reviews(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                         value: float, label: str, view: str | None = None) -> DataFrame:
    """Append matching reviews to a checkpointed Parquet sink; return it as a table.

    The file sink commits each micro-batch exactly once, so a restart neither
    loses nor repeats rows.  ``view`` registers the sink as a live table.
    """
    stream = reviews_with_prediction(prediction_stream(spark, source_dir), value, label)
    run_available(stream.writeStream.outputMode("append").format("parquet")
                  .option("path", sink).option("checkpointLocation", checkpoint))
    table = spark.read.parquet(sink)
    if view:
        table.createOrReplaceTempView(view)
    return table


def run_topic_publish(spark: SparkSession, source_dir: str, sink: str, checkpoint: str) -> DataFrame:
    """Route streamed predictions to files partitioned by topic.

    With a message bus available, the same frame is written with
    ``format("kafka")`` (columns ``topic`` and ``value``).
    """
    messages = topic_messages(prediction_stream(spark, source_dir))
    run_available(messages.writeStream.outputMode("append").format("parquet").partitionBy("topic")
                  .option("path", sink).option("checkpointLocation", checkpoint))
    return spark.read.parquet(sink).select("topic", "value")


HOURLY_SCHEMA = "window_start TIMESTAMP, model STRING, prediction DOUBLE, count BIGINT"


def hourly_counts(predictions: DataFrame, lateness: str | None = None) -> DataFrame:
    """Distinct predictions per hour of scoring time, model and class.

    Copies of a prediction share every column, so they are recognised by
    ``(pred_id, scored_at)``.  By default nothing is dropped however late it
    arrives, and the deduplication state keeps every prediction seen.  With
    ``lateness`` (for example ``"7 days"``) a watermark on the scoring time
    bounds that state, and rows later than the bound are dropped.
    """
    if lateness:
        predictions = predictions.withWatermark("scored_at", lateness)
    unique = predictions.dropDuplicates(["pred_id", "scored_at"])
    return unique.groupBy(F.window("scored_at", "1 hour").start.alias("window_start"), "model", "prediction").agg(
        F.count("*").alias("count"))


def _run_updates(spark: SparkSession, stream: DataFrame, keys: list[str], schema: str, table: str, checkpoint: str) -> DataFrame:
    """Keep the newest row for each combination of ``keys`` in a versioned table; returns the last version."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = previous_version(batch.sparkSession, table, batch_id, schema)
        updated = batch.select(*previous.columns)
        kept = previous.join(updated.select(*keys), [previous[k].eqNullSafe(updated[k]) for k in keys], "left_anti")
        kept.unionByName(updated).write.mode("overwrite").parquet(versioned_path(table, batch_id))

    run_available(stream.writeStream.outputMode("update").foreachBatch(merge)
                  .option("checkpointLocation", checkpoint), spark=spark)
    return latest_version(spark, table)


def run_hourly_counts(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                      lateness: str | None = None) -> DataFrame:
    """Update-mode hourly counts merged into a versioned table; returns the latest."""
    stream = hourly_counts(prediction_stream(spark, source_dir), lateness)
    return _run_updates(spark, stream, ["window_start", "model", "prediction"], HOURLY_SCHEMA, table, checkpoint)


ACCURACY_SCHEMA = "window_start TIMESTAMP, model STRING, scored BIGINT, correct BIGINT"


def hourly_accuracy(predictions: DataFrame, labels: DataFrame, lateness: str | None = None) -> DataFrame:
    """Per hour of scoring time and model, how many reviews were scored and how many rightly.

    ``labels`` has the true ``label`` for each ``review_id`` once; predictions without one don't
    count.  Copies of a prediction and ``lateness`` are treated as in :func:`hourly_counts`.
    """
    if lateness:
        predictions = predictions.withWatermark("scored_at", lateness)
    unique = predictions.filter("prediction is not null and review_id is not null").dropDuplicates(["pred_id", "scored_at"])
    return unique.join(labels, "review_id").groupBy(F.window("scored_at", "1 hour").start.alias("window_start"), "model").agg(
        F.count("*").alias("scored"), F.count_if(F.col("prediction").cast("int") == F.col("label")).alias("correct"))


def run_hourly_accuracy(spark: SparkSession, source_dir: str, labels: DataFrame, table: str, checkpoint: str,
                        lateness: str | None = None) -> DataFrame:
    """Hourly accuracy, updated in a versioned table as predictions arrive; returns the latest.

    A restarted stream goes on from its checkpoint and counts nothing twice.
    """
    stream = hourly_accuracy(prediction_stream(spark, source_dir), labels, lateness)
    counts = _run_updates(spark, stream, ["window_start", "model"], ACCURACY_SCHEMA, table, checkpoint)
    return counts.withColumn("accuracy", F.col("correct") / F.col("scored"))
