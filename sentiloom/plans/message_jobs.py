"""Routing predictions and stray messages to their topics, as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.session import materialize, new_output_dir, read_table
from sentiloom.sources.keyed_store import KeyedStore
from sentiloom.streaming.predictions import NEGATIVE_TOPIC, POSITIVE_TOPIC, topic_messages
from sentiloom.streaming.topics import POSITION, decoded

DEAD_LETTER_TOPIC = "reviewsDeadLetter"


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one message per positive or negative prediction, partitioned by topic.

    Without a message bus the messages land in files partitioned by topic;
    the same frame goes to ``write.format("kafka")`` when one is configured.
    """
    preds = read_table(spark, data_dir, "review_predictions").select("Review", "prediction")
    path = new_output_dir(spark, "topic_messages")
    topic_messages(preds).write.partitionBy("topic").parquet(path)
    return spark.read.parquet(path).select("topic", "value")


def reroute_messages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Messages that stand on the wrong topic, with the topic where they belong.

    They are published below ``store`` (a new folder by default) as one keyed table per
    topic.  The commit that publishes a message also records it, so a repeated or
    resumed run publishes none twice.
    """
    label = F.col("label")
    target = F.when(label == "Positive", POSITIVE_TOPIC).when(label == "Negative", NEGATIVE_TOPIC).otherwise(DEAD_LETTER_TOPIC)
    messages = read_table(spark, data_dir, "topic_messages").dropDuplicates(POSITION)
    moved = decoded(messages).withColumn("target_topic", target).filter("topic <> target_topic")
    moved = materialize(moved.select(*POSITION, "target_topic", "msg_value"), "moved_messages")
    root = store or new_output_dir(spark, "rerouted_messages")
    for topic in (POSITIVE_TOPIC, NEGATIVE_TOPIC, DEAD_LETTER_TOPIC):
        published = KeyedStore(spark, f"{root}/{topic}", "message", "message STRING, msg_value BINARY")
        published.merge(moved.filter(F.col("target_topic") == topic).select(F.to_json(F.struct(*POSITION)).alias("message"), "msg_value"))
    return moved
