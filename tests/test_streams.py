"""Streams drained to the end equal the batch answer, also across a restart."""

import json
import os
import time
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from sentiloom.functions.labels import sentiment
from sentiloom.operators.cleaning import clean_reviews
from sentiloom.session import read_table
from sentiloom.sources import review_table
from sentiloom.streaming import predictions, reviews


def land(df, order_col, root, fmt, chunks, start=0):
    """Write ``df`` as ``chunks`` files in ``order_col`` order under ``root``, oldest first."""
    rank = F.dense_rank().over(Window.orderBy(order_col)) - 1
    total = F.max("_r").over(Window.partitionBy())
    staged = df.withColumn("_r", rank).withColumn("_c", F.floor(F.col("_r") * chunks / (total + 1)).cast("int"))
    base = time.time() - 1000
    for c in range(chunks):
        part = staged.filter(F.col("_c") == c).drop("_r", "_c")
        path = f"{root}/part{start + c:03d}"
        part.coalesce(1).write.format(fmt).save(path)
        for dirpath, _, names in os.walk(path):
            for n in names:
                os.utime(os.path.join(dirpath, n), (base + 10 * (start + c), base + 10 * (start + c)))
    return [staged.filter(F.col("_c") == c).drop("_r", "_c") for c in range(chunks)]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_prediction_counts_equal_batch_after_restart(spark, small_dir, scratch):
    preds = read_table(spark, small_dir, "review_predictions")
    src, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    parts = preds.select("file_name").distinct().orderBy("file_name").collect()
    half = [r["file_name"] for r in parts[: len(parts) // 2]]
    first = preds.filter(F.col("file_name").isin(half))
    rest = preds.filter(~F.col("file_name").isin(half))
    land(first.drop("file_name").withColumn("o", F.lit(0)), "o", src, "json", 1)
    predictions.run_prediction_counts(spark, src, ckpt, "counts_a")
    land(rest.drop("file_name").withColumn("o", F.lit(0)), "o", src, "json", 1, start=1)
    predictions.run_prediction_counts(spark, src, ckpt, "counts_b")
    expect = preds.groupBy(F.col("prediction").alias("Prediction")).count()
    assert rows(spark.table("counts_b")) == rows(expect)


def test_positive_reviews_equal_batch_after_restart(spark, small_dir, scratch):
    preds = read_table(spark, small_dir, "review_predictions")
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    names = [r[0] for r in preds.select("file_name").distinct().orderBy("file_name").collect()]
    first = preds.filter(F.col("file_name").isin(names[:2]))
    land(first, "file_name", src, "json", 2)
    predictions.run_filtered_reviews(spark, src, sink, ckpt, 2.0, "Positive")
    land(preds.filter(~F.col("file_name").isin(names[:2])), "file_name", src, "json", 2, start=2)
    got = predictions.run_filtered_reviews(spark, src, sink, ckpt, 2.0, "Positive", view="positive_live")
    expect = preds.filter(F.col("prediction") == 2.0).select("Review", F.lit("Positive").alias("Sentiment"))
    assert rows(got) == rows(expect)
    assert spark.table("positive_live").count() == expect.count()


def test_topic_messages_layout(spark):
    df = spark.createDataFrame([("é \"q\"", 2.0), ("bad", 0.0), ("mid", 1.0), ("none", None), (None, 2.0)],
                               "Review string, prediction double")
    got = [(r["topic"], bytes(r["value"]).decode()) for r in predictions.topic_messages(df).collect()]
    assert got == [("positiveReviews", json.dumps({"Positive Review": "é \"q\""})),
                   ("negativeReviews", json.dumps({"Negative Review": "bad"})),
                   ("positiveReviews", json.dumps({"Positive Review": None}))]


def _python_decode(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    for field, label in (("Positive Review", "Positive"), ("Negative Review", "Negative")):
        if field in obj:
            v = obj[field]
            return label, (None if v is None else v if isinstance(v, str) else json.dumps(v))
    return None


def test_hourly_counts_equal_batch(spark, small_dir, scratch):
    preds = read_table(spark, small_dir, "review_predictions")
    land(preds, "file_name", f"{scratch}/src", "json", 3)
    got = predictions.run_hourly_counts(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt")
    expect = preds.groupBy(F.date_trunc("hour", "scored_at").alias("window_start"), "model", "prediction").agg(
        F.count_distinct("pred_id").alias("count"))
    assert rows(got) == rows(expect)


def test_small_prediction_files_share_a_batch(spark, small_dir, scratch):
    preds = read_table(spark, small_dir, "review_predictions")
    land(preds.drop("file_name"), "pred_id", f"{scratch}/src", "json", 5)
    got = predictions.run_hourly_counts(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt")
    assert rows(got) == rows(predictions.hourly_counts(preds).select(*got.columns))
    assert [name for name in os.listdir(f"{scratch}/table") if name.startswith("v=")] == ["v=0"]


def test_stream_clean_equals_batch(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "review_rows")
    land(raw, "source_file", f"{scratch}/src", "parquet", 3)
    got = reviews.run_clean_reviews(spark, f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt")
    cols = ["Name", "Review", "SkuInfo", "Date", "StarCount"]
    assert rows(got.select(cols)) == rows(clean_reviews(raw).select(cols))


def test_merge_equals_full_clean_and_is_idempotent(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "review_rows")
    names = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    cut = [names[: len(names) // 3], names[len(names) // 3: 2 * len(names) // 3], names[2 * len(names) // 3:]]
    root = f"{scratch}/table"
    os.makedirs(f"{root}/loaded_files")  # left by a first commit that failed before it wrote a file
    for part in cut:
        review_table.merge_batch(spark, root, raw.filter(F.col("source_file").isin(part)))
    before = rows(review_table.current_reviews(spark, root))
    review_table.merge_batch(spark, root, raw.filter(F.col("source_file").isin(cut[1])))
    after = review_table.current_reviews(spark, root)
    assert rows(after) == before == rows(clean_reviews(raw))


def test_labels_used_by_streams(spark):
    df = spark.createDataFrame([(5,), (3,), (None,)], "s int")
    assert [r[0] for r in df.select(sentiment("s")).collect()] == [2, 1, 0]
