"""Feature, training, scoring and evaluation jobs.

The training set is derived from normalised reviews (see
:mod:`sentiloom.plans.review_jobs`).  Fitted artefacts -- the variant index,
term weights and the third classifier -- are written below the session's
shared folder so later scoring jobs and streams can load them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions import text as T
from sentiloom.functions.labels import sentiment
from sentiloom.operators import features, modelling, profiling
from sentiloom.plans import inputs, page_jobs
from sentiloom.session import materialize, new_output_dir, read_table
from sentiloom.sources.model_registry import current_model, publish_model


# --- training set -------------------------------------------------------------

def training_set(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(rows, variant index) of the training set, both lazy."""
    normalised = inputs.normalized_reviews(spark, data_dir)
    return features.build_training_rows(normalised, inputs.lemma_lookup(spark, data_dir))


def training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows without the variant index: labels, tokens, counts and split."""
    normalised = inputs.normalized_reviews(spark, data_dir, materialize=False)
    return features.labelled_tokens(normalised, inputs.lemma_lookup(spark, data_dir))


def _materialised_training_set(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Write the training set once (train and test apart) and read it back."""
    rows, index = training_set(spark, data_dir)
    base = new_output_dir(spark, "training_set")
    index.write.parquet(f"{base}/category_index")
    rows.write.partitionBy("split").parquet(f"{base}/rows")
    return spark.read.parquet(f"{base}/rows"), spark.read.parquet(f"{base}/category_index"), base


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training and test rows (as split partitions) and the variant index."""
    rows, _, _ = _materialised_training_set(spark, data_dir)
    return rows.select("review_id", "Review", "Sentiment", "SkuInfo_index", "tokens",
                       "number_of_tokens", "split")


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant index over normalised variant text of cleaned reviews, persisted."""
    cleaned = inputs.cleaned_reviews(spark, data_dir).select(T.normalize_sku("SkuInfo").alias("SkuInfo"))
    path = new_output_dir(spark, "category_index")
    features.fit_category_index(cleaned, "SkuInfo").write.parquet(path)
    return spark.read.parquet(path)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot layout of the variant index: vector size k - 1 and each category's slot."""
    return features.one_hot_slots(index_category(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 split of non-neutral normalised reviews by a hash of review_id."""
    normalised = inputs.normalized_reviews(spark, data_dir)
    kept = normalised.filter(~F.col("StarCount").eqNullSafe(3))
    return kept.select("review_id", features.split_of("review_id").alias("split"))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative reviews repeated floor(positive / negative) times next to the positives."""
    cleaned = inputs.cleaned_reviews(spark, data_dir)
    labelled = cleaned.select("review_id", F.col("StarCount"), sentiment("StarCount").alias("Sentiment"))
    return features.oversample(labelled, "Sentiment", 2, 0, copy_col="copy").select(
        "review_id", "Sentiment", F.col("copy").cast("int").alias("copy"))


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training row and hashed bucket (10,000 buckets), how many tokens fall in it."""
    rows = training_tokens(spark, data_dir)
    return features.hashed_term_frequency(rows)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF over all training-set rows; the fitted weights are persisted.

    Tokens and term counts are written once and read back, so neither the text
    rules nor hashing run again for the fit, its application and the row count.
    """
    rows = materialize(training_tokens(spark, data_dir).select("review_id", "tokens"), "training_tokens")
    tf = materialize(features.hashed_term_frequency(rows), "term_counts")
    documents = rows.count()
    weights_path = new_output_dir(spark, "term_weights")
    features.fit_idf(tf, documents).write.parquet(weights_path)
    return features.apply_idf(tf, spark.read.parquet(weights_path), documents)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero slots of each training row's vector [tfidf, token count, variant index]."""
    rows, _, base = _materialised_training_set(spark, data_dir)
    documents = rows.count()
    tf = materialize(features.hashed_term_frequency(rows), "term_counts")
    weights = features.fit_idf(tf, documents)
    return features.assemble_slots(rows, features.apply_idf(tf, weights, documents))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of tokens per training review, empty bins kept."""
    rows = training_tokens(spark, data_dir)
    return profiling.length_histogram(rows, "number_of_tokens", 30)


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent lemmatised tokens in negative and in positive reviews."""
    rows = training_tokens(spark, data_dir)
    return profiling.top_terms(rows.filter(F.col("Sentiment").isin(0, 2)), "Sentiment", "tokens", 20)


def review_length_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and min / max / mean tokens per sentiment class."""
    rows = training_tokens(spark, data_dir)
    return profiling.length_stats(rows, "Sentiment")


def approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of tokens per sentiment class."""
    rows = training_tokens(spark, data_dir)
    return profiling.approx_quantiles(rows, "Sentiment", "number_of_tokens")


# --- training and scoring -----------------------------------------------------

@dataclass
class FittedModels:
    """Models fitted on the same training rows, and the vectorised test rows they are measured on."""

    weights: PipelineModel
    models: dict[str, PipelineModel]
    test: DataFrame
    index: DataFrame
    folder: str

    def metrics(self, name: str = "Model") -> DataFrame:
        """One row per model: accuracy and weighted precision, recall and F1, written once."""
        self.test.persist()
        confusion = reduce(DataFrame.unionByName, [
            modelling.confusion_counts(model.transform(self.test), "Sentiment", "prediction").withColumn(name, F.lit(label))
            for label, model in self.models.items()])
        modelling.weighted_metrics(confusion, [name]).write.parquet(f"{self.folder}/metrics")
        self.test.unpersist()
        return self.test.sparkSession.read.parquet(f"{self.folder}/metrics")


def _balanced(train: DataFrame, feature_sets: Iterable[list[str]]) -> DataFrame:
    """Label and features of vectorised rows, the rarer label oversampled by way of the weight ``copies``.

    Texts and tokens stay behind: fits keep these rows in memory, next to their own copy.
    """
    rows = train.select("Sentiment", *sorted({column for columns in feature_sets for column in columns}))
    balanced, size = features.oversample_weights(rows, "copies", "Sentiment", 2, 0)
    return balanced.repartition(modelling.fit_partitions(size, train.sparkSession.sparkContext.defaultParallelism))


def _fit_models(spark: SparkSession, data_dir: str, feature_sets: dict[str, list[str]] = modelling.FEATURE_SETS) -> FittedModels:
    """Fit term weights on training rows, repeat the rarer label, and fit a model for each feature set."""
    rows, index, base = _materialised_training_set(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    weights = modelling.fit_term_weights(train)
    if any("variant" in columns for columns in feature_sets.values()):
        weights = PipelineModel(stages=[*weights.stages, modelling.variant_vectors(index)])
    balanced = _balanced(weights.transform(train), feature_sets.values()).persist()
    try:
        thresholds = modelling.class_thresholds(train)
        models = modelling.train_classifiers(balanced, {
            name: {"feature_cols": columns, "thresholds": thresholds, "weight": "copies"} for name, columns in feature_sets.items()})
    finally:
        balanced.unpersist()
    return FittedModels(weights, models, weights.transform(rows.filter(F.col("split") == "test")), index, base)


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, report metrics, save the third model and its test predictions."""
    fitted = _fit_models(spark, data_dir)
    fitted.metrics()
    third = PipelineModel(stages=[*fitted.weights.stages, *fitted.models["Model3"].stages])
    model_dir = f"{fitted.folder}/model3"
    fitted.index.write.parquet(f"{model_dir}/category_index")
    third.write().save(f"{model_dir}/pipeline")
    publish_model(spark, _model_name(data_dir), model_dir)
    fitted.models["Model3"].transform(fitted.test).select("review_id", "Review", "prediction").write.json(f"{fitted.folder}/predictions")
    return spark.read.schema("review_id BIGINT, Review STRING, prediction DOUBLE").json(f"{fitted.folder}/predictions")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three feature sets compared on the test split (metrics rounded to 4 places)."""
    return _fit_models(spark, data_dir).metrics()


def variant_encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-feature model with the variant as a number and as a one-hot vector, on the same rows."""
    fitted = _fit_models(spark, data_dir, modelling.VARIANT_ENCODINGS)
    widths = spark.createDataFrame([(name, m.stages[-1].numFeatures) for name, m in fitted.models.items()], "encoding STRING, features BIGINT")
    return widths.join(fitted.metrics("encoding"), "encoding")


# L2 regularisation strengths that are compared; 0 is the default.
STRENGTHS = (0.0, 0.01, 0.1)
FOLDS = 5
# Fits that share the cluster.  Each runs hundreds of short jobs one after another, which leave
# most cores idle, but also keeps its rows in memory.
FITS_AT_ONCE = 5


def _full_models(train: DataFrame, strengths: Sequence[float]) -> dict[float, PipelineModel]:
    """Per strength a pipeline like the saved third model; it learns everything from ``train`` alone."""
    weights = modelling.fit_term_weights(train)
    thresholds = modelling.class_thresholds(train)
    balanced = _balanced(weights.transform(train), [modelling.FEATURE_SETS["Model3"]]).persist()
    try:
        models = modelling.train_classifiers(balanced, {strength: {
            "feature_cols": modelling.FEATURE_SETS["Model3"], "thresholds": thresholds, "regularisation": strength, "weight": "copies"} for strength in strengths})
    finally:
        balanced.unpersist()
    return {strength: PipelineModel(stages=[*weights.stages, *model.stages]) for strength, model in models.items()}


def _scored_by_others(rows: DataFrame, strengths: Sequence[float]) -> DataFrame:
    """Every row with the prediction of models, one per strength, that saw neither it nor a row of equal text."""
    fold = F.pmod(F.xxhash64("Review"), F.lit(FOLDS)).cast("int")
    with ThreadPoolExecutor(max_workers=max(1, FITS_AT_ONCE // len(strengths))) as pool:
        fitted = list(pool.map(lambda part: _full_models(rows.filter(fold != part), strengths), range(FOLDS)))
    scored = [model.transform(rows.filter(fold == part)).select(
        "review_id", "Review", "Sentiment", "prediction", "probability", F.lit(part).alias("fold"), F.lit(strength).alias("regularisation"))
        for part, models in enumerate(fitted) for strength, model in models.items()]
    return materialize(reduce(DataFrame.unionByName, scored), "cross_scored_reviews")


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean F1 of each regularisation strength over five parts of the training rows, and the one chosen.

    The chosen model is fitted on all training rows, measured on the test rows and
    published as ``tuned:<tables>``, apart from the third model.
    """
    rows, index, base = _materialised_training_set(spark, data_dir)
    train = rows.filter("split = 'train'")
    confusion = modelling.confusion_counts(_scored_by_others(train, STRENGTHS), "Sentiment", "prediction", ["regularisation", "fold"])
    means = {r["regularisation"]: r["f1"] for r in modelling.weighted_metrics(confusion, ["regularisation", "fold"], digits=None).groupBy(
        "regularisation").agg(F.avg("F1Score").alias("f1")).collect()}
    best = max(means, key=lambda strength: (means[strength], strength))
    tuned = _full_models(train, [best])[best]
    tested = modelling.confusion_counts(tuned.transform(rows.filter("split = 'test'")), "Sentiment", "prediction")
    modelling.weighted_metrics(tested, []).write.parquet(f"{base}/tuned_metrics")
    index.write.parquet(f"{base}/tuned/category_index")
    tuned.write().save(f"{base}/tuned/pipeline")
    publish_model(spark, f"tuned:{data_dir.rstrip('/')}", f"{base}/tuned")
    return spark.createDataFrame([(s, f1, s == best) for s, f1 in means.items()], "regularisation DOUBLE, F1Score DOUBLE, chosen BOOLEAN")


def suspect_star_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled review judged by a model that never saw its text; suspect if the stars say otherwise.

    The suspect ones are written, least probable label first.
    """
    rows, _, base = _materialised_training_set(spark, data_dir)
    judged = _scored_by_others(rows, STRENGTHS[:1]).select(
        "review_id", "Review", "Sentiment", "prediction", (F.col("prediction") != F.col("Sentiment")).alias("suspect"),
        F.get(vector_to_array("probability"), F.col("Sentiment")).alias("label_probability"))
    judged.filter("suspect").orderBy("label_probability", "review_id").write.json(f"{base}/suspect_labels")
    return judged


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative reviews grouped by their wording; each theme's size and main words are written."""
    negative = materialize(training_tokens(spark, data_dir).filter("Sentiment = 0"), "negative_reviews")
    grouped, themes = modelling.wording_themes(negative)
    themes.coalesce(1).write.json(new_output_dir(spark, "complaint_themes"))
    return grouped


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full-feature model on training rows; one row per class of its fit."""
    rows, _, _ = _materialised_training_set(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    columns = modelling.FEATURE_SETS["Model3"]
    model = modelling.train_classifier(_balanced(modelling.fit_term_weights(train).transform(train), [columns]), columns, weight="copies")
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = list(lr.interceptVector.toArray())
    iterations = lr.summary.totalIterations if lr.hasSummary else None
    data = [
        (int(c), float(intercepts[c]), int((matrix[c] != 0).sum()), iterations)
        for c in range(len(intercepts))
    ]
    return spark.createDataFrame(data, "class INT, intercept DOUBLE, nonzero_coefficients INT, iterations INT")


def _model_name(data_dir: str) -> str:
    return f"sentiment:{data_dir.rstrip('/')}"


def review_scorer(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``prediction`` to normalised reviews.

    It uses the model saved at ``model_dir``, or the newest that :func:`train_and_score` saved
    for these tables, in whatever session; only if there is none is one trained.
    """
    model_dir = model_dir or current_model(spark, _model_name(data_dir))
    if model_dir is None:
        train_and_score(spark, data_dir)
        model_dir = current_model(spark, _model_name(data_dir))
    pipeline, index = PipelineModel.load(f"{model_dir}/pipeline"), spark.read.parquet(f"{model_dir}/category_index")
    lemmas = inputs.lemma_lookup(spark, data_dir)

    def score(normalised: DataFrame) -> DataFrame:
        rows = features.apply_category_index(normalised, "SkuInfo", index, "SkuInfo_index")
        rows = features.lemmatize(rows.withColumn("tokens", T.tokenize("Review")), "tokens", lemmas)
        return pipeline.transform(rows.withColumn("number_of_tokens", F.size("tokens").cast("int"))).select(*normalised.columns, "prediction")

    return score


def predict_sentiment(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every normalised review with the persisted model; write JSON Lines."""
    scored = review_scorer(spark, data_dir, model_dir)(inputs.normalized_reviews(spark, data_dir))
    path = new_output_dir(spark, "predictions")
    scored.select("review_id", "Review", "prediction").write.json(path)
    return spark.read.schema("review_id BIGINT, Review STRING, prediction DOUBLE").json(path)


def score_page_reviews(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Extract, clean, normalise and score the reviews of the newest page fetches; write JSON Lines.

    The reviews are prepared while the model is loaded, or trained if there is none: fits leave cores idle.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        prepared = pool.submit(page_jobs.normalized_page_reviews, spark, data_dir)
        score = review_scorer(spark, data_dir, model_dir)
    scored = score(prepared.result())
    path = new_output_dir(spark, "page_predictions")
    scored.select("review_id.*", "Review", "StarCount", "prediction").write.json(path)
    return spark.read.schema("page_id BIGINT, position INT, Review STRING, StarCount INT, prediction DOUBLE").json(path)


# --- stored predictions ---------------------------------------------------------

def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true ``label`` of every exported review, once."""
    return inputs.raw_reviews(spark, data_dir).groupBy("review_id").agg(sentiment(F.max("StarCount")).alias("label"))


def evaluated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions (one per pred_id) with the true label of their review."""
    preds = read_table(spark, data_dir, "review_predictions").select(
        "pred_id", "review_id", "model", "prediction")
    preds = preds.filter(F.col("review_id").isNotNull() & F.col("prediction").isNotNull())
    preds = preds.distinct()  # rows sharing a pred_id are whole copies
    return preds.join(review_labels(spark, data_dir), "review_id", "inner")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions per model, true label and predicted class."""
    return modelling.confusion_counts(evaluated_predictions(spark, data_dir), "label", "prediction", ["model"])


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class: support, precision, recall and F1 of stored predictions."""
    conf = confusion_matrix(spark, data_dir)
    return modelling.class_metrics(conf, ["model"]).drop("correct")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: accuracy and support-weighted precision, recall and F1, four decimals."""
    conf = confusion_matrix(spark, data_dir)
    return modelling.weighted_metrics(conf, ["model"]).withColumnRenamed("model", "Model")


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews scored by several models, with how many distinct predictions they got."""
    preds = read_table(spark, data_dir, "review_predictions").select(
        "pred_id", "review_id", "model", "prediction")
    preds = preds.filter(F.col("review_id").isNotNull() & F.col("prediction").isNotNull())
    per = preds.groupBy("review_id").agg(
        F.count_distinct("model").alias("models"), F.count_distinct("prediction").alias("values"))
    return per.filter(F.col("models") >= 2).withColumn("agree", F.col("values") == 1)


def variant_negative_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per normalised variant, the ``k`` most frequent lemmatised tokens of its negative reviews.

    Token counts are combined per (variant, token) before the shuffle, and the
    top-k limit is applied per partition before the final ranking.
    """
    normalised = inputs.normalized_reviews(spark, data_dir)
    negative = normalised.filter(sentiment("StarCount") == 0)
    rows = features.lemmatize(negative.withColumn("tokens", T.tokenize("Review")), "tokens",
                              inputs.lemma_lookup(spark, data_dir))
    return profiling.top_terms(rows, "SkuInfo", "tokens", k)
