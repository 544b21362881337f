"""Sentiment classifiers with Spark ML, and metrics from confusion counts.

Metrics never pull scored rows to the driver: predictions are reduced to a
confusion table (at most classes x classes rows per model) by one
aggregation, and per-class and weighted metrics are derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, Normalizer, OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.operators.features import NUM_FEATURES
from sentiloom.session import materialize

# Rows per task for iterative fitting, at least and at most.  Every optimiser iteration is
# one job, and sends gradients as wide as the model to the driver, so more tasks than
# cores are used only where their rows would be too many to keep in memory.
ROWS_PER_FIT_TASK = 100_000, 2_000_000

# The three compared feature sets, in model order.
FEATURE_SETS = {
    "Model1": ["features"],
    "Model2": ["features", "number_of_tokens"],
    "Model3": ["features", "SkuInfo_index", "number_of_tokens"],
}

# The variant as a plain number, and as a vector with a slot for each variant but the last.
VARIANT_ENCODINGS = {
    "index": ["features", "SkuInfo_index", "number_of_tokens"],
    "one_hot": ["features", "variant", "number_of_tokens"],
}


def fit_term_weights(train: DataFrame, tokens: str = "tokens", num_features: int = NUM_FEATURES) -> PipelineModel:
    """Hashed term counts and IDF weights fitted on the given (training) rows."""
    return Pipeline(stages=[
        HashingTF(inputCol=tokens, outputCol="rawFeatures", numFeatures=num_features),
        IDF(inputCol="rawFeatures", outputCol="features"),
    ]).fit(train)


def class_thresholds(train: DataFrame, label: str = "Sentiment") -> list[float] | None:
    """Thresholds that undo the oversampling of negative rows when a class is chosen.

    A model fitted on balanced rows overrates the class that was repeated;
    dividing its probability by the number of repeats restores the true odds.
    Null if only one class is present.
    """
    counts = {int(r[label]): r["count"] for r in train.groupBy(label).count().collect()}
    if not counts.get(0) or not counts.get(2):
        return None
    return [float(max(1, counts[2] // counts[0])), 1.0, 1.0]


def train_classifier(train: DataFrame, feature_cols: Sequence[str], label: str = "Sentiment",
                     thresholds: list[float] | None = None, regularisation: float = 0.0, weight: str | None = None) -> PipelineModel:
    """Assemble features unscaled and fit a multinomial logistic regression, by default without regularisation.

    A row counts as often as its ``weight`` says, or once.
    """
    classifier = LogisticRegression(featuresCol="combinedFeatures", labelCol=label, maxIter=100,
                                    regParam=regularisation, tol=1e-6, family="multinomial")
    if thresholds is not None:
        classifier.setThresholds(thresholds)
    if weight is not None:
        classifier.setWeightCol(weight)
    return Pipeline(stages=[VectorAssembler(inputCols=list(feature_cols), outputCol="combinedFeatures"), classifier]).fit(train)


def train_classifiers(train: DataFrame, settings: dict[Any, dict[str, Any]]) -> dict[Any, PipelineModel]:
    """:func:`train_classifier` for each of the named settings, concurrently.

    Each optimiser iteration is a small job; submitting the fits from
    separate driver threads lets their jobs share the cluster instead of
    running one after another (as ``CrossValidator(parallelism=...)`` does).
    """
    with ThreadPoolExecutor(max_workers=max(1, len(settings))) as pool:
        futures = {name: pool.submit(train_classifier, train, **chosen) for name, chosen in settings.items()}
        return {name: f.result() for name, f in futures.items()}


def variant_vectors(index: DataFrame) -> OneHotEncoderModel:
    """Turns ``SkuInfo_index`` into the sparse one-hot column ``variant``; the last variant is all zeros."""
    return OneHotEncoder(inputCols=["SkuInfo_index"], outputCols=["variant"]).fit(index.select(F.col("index").alias("SkuInfo_index")))


def fit_partitions(rows: int, cores: int) -> int:
    """How many tasks share the rows of a fit: one per core, unless these would have too few or too many rows."""
    least, most = ROWS_PER_FIT_TASK
    return max(1, min(cores, -(-rows // least)), -(-rows // most))


def confusion_counts(scored: DataFrame, label: str, prediction: str, group: Sequence[str] = ()) -> DataFrame:
    """(group..., label, predicted, count) with the predicted class as an integer."""
    return scored.groupBy(*group, F.col(label).cast("int").alias("label"),
                          F.col(prediction).cast("int").alias("predicted")).agg(
        F.count("*").alias("count"))


def class_metrics(confusion: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per group and class: support, precision, recall, f1 (0 where undefined)."""
    parts = F.explode(F.array(
        F.struct(F.col("label").alias("class"), F.col("count").alias("support"),
                 F.lit(0).cast("bigint").alias("predicted_n"),
                 F.when(F.col("label") == F.col("predicted"), F.col("count")).otherwise(0).alias("correct")),
        F.struct(F.col("predicted").alias("class"), F.lit(0).cast("bigint").alias("support"),
                 F.col("count").alias("predicted_n"), F.lit(0).cast("bigint").alias("correct")),
    )).alias("p")
    per = confusion.select(*group, parts).select(*group, "p.*").groupBy(*group, "class").agg(
        F.sum("support").alias("support"), F.sum("predicted_n").alias("predicted_n"),
        F.sum("correct").alias("correct"),
    )
    precision = F.when(F.col("predicted_n") > 0, F.col("correct") / F.col("predicted_n")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(0.0)
    out = per.select(*group, F.col("class").cast("int").alias("class"), F.col("support").cast("bigint").alias("support"),
                     precision.alias("precision"), recall.alias("recall"), "correct")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def weighted_metrics(confusion: DataFrame, group: Sequence[str], digits: int | None = 4) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group."""
    per = class_metrics(confusion, group)
    agg = per.groupBy(*group).agg(
        F.sum("support").alias("n"), F.sum("correct").alias("correct"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
    )

    def r(c):
        return F.round(c, digits) if digits is not None else c

    return agg.select(
        *group,
        r(F.col("correct") / F.col("n")).alias("Accuracy"),
        r(F.col("wp") / F.col("n")).alias("Precision"),
        r(F.col("wr") / F.col("n")).alias("Recall"),
        r(F.col("wf") / F.col("n")).alias("F1Score"),
    )


def wording_themes(reviews: DataFrame, themes: int = 10, words: int = 10) -> tuple[DataFrame, DataFrame]:
    """Reviews grouped by their wording: (``review_id, Review, theme``, and ``theme, reviews, words``).

    Weighted term counts of length 1 are clustered; a theme's ``words`` have the
    greatest mean weight.  Themes are numbered by size, largest first.  Reviews without a
    token that tells them apart have no theme.
    """
    spark = reviews.sparkSession
    named = reviews.select("review_id", "Review", F.array_remove("tokens", "").alias("_tokens")).filter(F.size("_tokens") > 0)
    none = spark.createDataFrame([], "review_id BIGINT, Review STRING, theme INT"), spark.createDataFrame([], "theme INT, reviews BIGINT, words ARRAY<STRING>")
    if named.isEmpty():
        return none
    weights = Pipeline(stages=[
        CountVectorizer(inputCol="_tokens", outputCol="_counts"), IDF(inputCol="_counts", outputCol="_weights"),
        Normalizer(inputCol="_weights", outputCol="features"),
    ]).fit(named)
    terms = F.from_json(F.to_json(F.struct("_weights")), "_weights struct<values: array<double>>")["_weights"]["values"]
    vectors = weights.transform(named).filter(F.exists(terms, lambda v: v > 0)).select("review_id", "Review", "features").persist()
    try:
        if vectors.isEmpty():
            return none
        model = KMeans(k=themes, seed=1, maxIter=50).fit(vectors)
        grouped = materialize(model.transform(vectors).drop("features"), "review_themes")
    finally:
        vectors.unpersist()
    sizes = {r["prediction"]: r["count"] for r in grouped.groupBy("prediction").count().collect()}
    number = {cluster: i for i, cluster in enumerate(sorted(sizes, key=lambda c: (-sizes[c], c)), 1)}
    vocabulary, centres = weights.stages[0].vocabulary, model.clusterCenters()
    described = [(i, sizes[c], [vocabulary[t] for t in centres[c].argsort()[::-1][:words] if centres[c][t] > 0]) for c, i in number.items()]
    theme = F.element_at(F.create_map(*[F.lit(v) for pair in number.items() for v in pair]), F.col("prediction"))
    return grouped.select("review_id", "Review", theme.alias("theme")), spark.createDataFrame(described, none[1].schema)
