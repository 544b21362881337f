"""Saved models are found again, and the compared models see what they should."""

from threading import Barrier

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sentiloom.functions.labels import sentiment
from sentiloom.operators import features, modelling
from sentiloom.plans import model_jobs
from sentiloom.session import read_table
from sentiloom.sources.model_registry import current_model
from sentiloom.streaming import predictions, reviews
from test_streams import land, rows


def test_variants_as_numbers_and_as_vectors(spark, small_dir):
    found = {r["encoding"]: r for r in model_jobs.variant_encoding_comparison(spark, small_dir).collect()}
    k = model_jobs.training_set(spark, small_dir)[1].count()
    assert {name: r["features"] for name, r in found.items()} == {"index": 10_002, "one_hot": 10_000 + k}
    assert all(0 <= r["Accuracy"] == r["Recall"] <= 1 for r in found.values())
    index = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "index double")
    vectors = modelling.variant_vectors(index).transform(index.withColumnRenamed("index", "SkuInfo_index"))
    assert [r["variant"] for r in vectors.orderBy("SkuInfo_index").collect()] == [
        Vectors.sparse(2, {0: 1.0}), Vectors.sparse(2, {1: 1.0}), Vectors.sparse(2, {})]


@pytest.mark.parametrize("labels", [[2.0, 2.0], [0.0, 2.0]])
def test_classifier_fits_one_class_and_default_thresholds(spark, labels):
    train = spark.createDataFrame([(Vectors.dense([float(i)]), label) for i, label in enumerate(labels)], ["x", "Sentiment"])
    model = modelling.train_classifier(train, ["x"], thresholds=modelling.class_thresholds(train) if len(set(labels)) == 1 else None)
    assert [r["prediction"] for r in model.transform(train).collect()] == labels


def test_hourly_accuracy_after_restart(spark, small_dir, scratch):
    found = read_table(spark, small_dir, "review_predictions")
    labels = model_jobs.review_labels(spark, small_dir)
    names = [r[0] for r in found.select("file_name").distinct().orderBy("file_name").collect()]
    source, table, checkpoint = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    first = F.col("file_name").isin(names[: len(names) // 2])
    land(found.filter(first), "file_name", source, "json", 1)
    predictions.run_hourly_accuracy(spark, source, labels, table, checkpoint)
    land(found.filter(~first), "file_name", source, "json", 1, start=1)
    got = predictions.run_hourly_accuracy(spark, source, labels, table, checkpoint)
    stars = read_table(spark, small_dir, "review_rows").select("review_id", sentiment("StarCount").alias("label")).distinct()
    counted = found.drop("file_name").distinct().filter("prediction is not null").join(stars, "review_id")
    assert rows(got.select("window_start", "model", "scored", "correct")) == rows(counted.groupBy(
        F.date_trunc("hour", "scored_at"), "model").agg(F.count("*"), F.count_if(F.col("prediction") == F.col("label"))))
    total = {r["model"]: round(r[1] / r[2], 4) for r in got.groupBy("model").agg(F.sum("correct"), F.sum("scored")).collect()}
    assert total == {r["Model"]: r["Accuracy"] for r in model_jobs.metrics_report(spark, small_dir).collect()}


def test_tuned_model_is_chosen_and_saved_apart(spark, small_dir):
    found = {r["regularisation"]: r for r in model_jobs.tune_classifier(spark, small_dir).collect()}
    assert sorted(found) == [0.0, 0.01, 0.1] and all(0 <= r["F1Score"] <= 1 for r in found.values())
    best = max(found, key=lambda s: (found[s]["F1Score"], s))
    assert [s for s, r in found.items() if r["chosen"]] == [best]
    assert current_model(spark, f"tuned:{small_dir}") not in (None, current_model(spark, f"sentiment:{small_dir}"))


def test_labels_are_judged_by_models_that_never_saw_the_text(spark, small_dir, monkeypatch):
    seen = []
    fit = model_jobs._full_models
    monkeypatch.setattr(model_jobs, "_full_models", lambda train, strengths: seen.append(
        {r[0] for r in train.select("Review").collect()}) or fit(train, strengths))
    judged = model_jobs.suspect_star_labels(spark, small_dir).collect()
    assert {r["review_id"] for r in judged} == {r[0] for r in model_jobs.training_tokens(spark, small_dir).select("review_id").collect()}
    assert len(seen) == 5
    for r in judged:
        assert r["suspect"] == (r["prediction"] != r["Sentiment"]) and 0 <= r["label_probability"] <= 1
        assert sum(r["Review"] not in texts for texts in seen) == 1


def test_models_of_all_parts_are_fitted_at_the_same_time(spark, small_dir, monkeypatch):
    started, fit = Barrier(model_jobs.FOLDS), model_jobs._full_models

    def fit_together(train, strengths):
        started.wait(timeout=60)  # raises an error if the other fits wait for this one
        return fit(train, strengths)

    monkeypatch.setattr(model_jobs, "_full_models", fit_together)
    rows, _ = model_jobs.training_set(spark, small_dir)
    assert model_jobs._scored_by_others(rows, [0.0]).count() == rows.count()


def test_themes_group_by_wording(spark):
    """Made-up complaints about two things, one of them more often."""
    texts = ["late parcel", "late late parcel", "parcel late today", "torn box", "box torn badly", "", "late parcel"]
    rows = spark.createDataFrame([(i, t, t.split(" ")) for i, t in enumerate(texts)], "review_id long, Review string, tokens array<string>")
    grouped, themes = modelling.wording_themes(rows, themes=2, words=2)
    found = {r["review_id"]: r["theme"] for r in grouped.collect()}
    assert found == {0: 1, 1: 1, 2: 1, 3: 2, 4: 2, 6: 1}
    assert {r["theme"]: (r["reviews"], set(r["words"])) for r in themes.collect()} == {1: (4, {"late", "parcel"}), 2: (2, {"torn", "box"})}
    assert modelling.wording_themes(rows.filter("Review = ''"))[0].count() == 0


def test_fits_weight_the_rarer_label_instead_of_repeating_it(spark):
    train = spark.createDataFrame([(Vectors.dense([float(i % 7)]), 0 if i % 5 == 0 else 2, "text") for i in range(40)], ["features", "Sentiment", "Review"])
    balanced = model_jobs._balanced(train, [["features"]])
    assert balanced.columns == ["Sentiment", "features", "copies"]
    assert {tuple(r) for r in balanced.groupBy("Sentiment", "copies").count().collect()} == {(0, 4.0, 8), (2, 1.0, 32)}
    weighted = modelling.train_classifier(balanced, ["features"], weight="copies")
    repeated = modelling.train_classifier(features.oversample(train), ["features"])
    found, expected = ([r["probability"][0] for r in m.transform(train).collect()] for m in (weighted, repeated))
    assert found == pytest.approx(expected, abs=1e-3)


def test_fits_have_a_task_for_each_core_within_limits():
    assert [modelling.fit_partitions(rows, 12) for rows in (0, 90_000, 450_000, 15_000_000, 60_000_000)] == [1, 1, 5, 12, 30]
