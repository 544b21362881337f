"""Training-row features: labels, variant index, tokens, split, TF-IDF, balance.

Everything is expressed as DataFrame operations.  The fitted pieces (variant
index, term weights) are small DataFrames that are persisted by the jobs and
joined back in; they are broadcast only after their size has been checked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sentiloom.functions import text as T
from sentiloom.functions.labels import NEGATIVE, POSITIVE, sentiment
from sentiloom.operators.normalize import replace_tokens_by_join
from sentiloom.operators.ordering import dense_index

NUM_FEATURES = 10_000
MISSING_CATEGORY = "(missing)"
SPLIT_SEED = 30
TRAIN_WEIGHT = 0.7


def category_of(c: Column | str) -> Column:
    """Null and empty text become one named category."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.lit(MISSING_CATEGORY)).otherwise(col)


def fit_category_index(df: DataFrame, column: str) -> DataFrame:
    """(category, frequency, index): most frequent first, ties by text.

    Raises ``ValueError`` below two categories, where an encoding is useless.
    """
    freq = df.groupBy(category_of(column).alias("category")).agg(F.count("*").alias("frequency"))
    order = [F.col("frequency").desc(), F.col("category").asc()]
    indexed = dense_index(freq, order, "index", start=0)
    if indexed.limit(2).count() < 2:
        raise ValueError(f"column {column!r} has fewer than two categories")
    return indexed.select("category", "frequency", F.col("index").cast("double").alias("index"))


def apply_category_index(df: DataFrame, column: str, index: DataFrame, out: str) -> DataFrame:
    """Join the fitted index onto ``df``; unknown categories get the missing one's.

    When the missing category was never fitted, unknown values get one index
    past the largest fitted one.
    """
    lookup = index.select(F.col("category").alias("_cat"), F.col("index").alias("_idx"))
    joined = df.withColumn("_cat", category_of(column)).join(lookup, "_cat", "left")
    known = index.agg(
        F.max(F.when(F.col("category") == MISSING_CATEGORY, F.col("index"))).alias("miss"),
        F.max("index").alias("top"),
    ).first()
    if known["miss"] is not None:
        fallback_value = known["miss"]
    else:
        fallback_value = (known["top"] + 1.0) if known["top"] is not None else 0.0
    fallback = F.lit(fallback_value).cast("double")
    return joined.withColumn(out, F.coalesce(F.col("_idx"), fallback)).drop("_cat", "_idx")


def one_hot_slots(index: DataFrame) -> DataFrame:
    """(category, size, slot): size k - 1; the last category has no slot."""
    k = index.count()
    return index.select(
        "category",
        F.lit(k - 1).cast("int").alias("size"),
        F.when(F.col("index") < k - 1, F.col("index").cast("int")).alias("slot"),
    )


def split_of(key: Column | str, seed: int = SPLIT_SEED, train_weight: float = TRAIN_WEIGHT) -> Column:
    """'train' or 'test' from a hash of ``seed:key``, independent of partitioning."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    unit = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(1 << 32)
    return F.when(unit < train_weight, F.lit("train")).otherwise(F.lit("test"))


def build_training_rows(normalised: DataFrame, lemmas: Mapping[str, str] | DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled, non-neutral rows with tokens and split; and the fitted variant index.

    Returns ``(rows, category_index)`` where rows carry review_id, Review,
    Sentiment, SkuInfo_index, tokens, number_of_tokens and split.
    """
    labelled = labelled_tokens(normalised, lemmas)
    index = fit_category_index(labelled, "SkuInfo")
    rows = apply_category_index(labelled, "SkuInfo", index, "SkuInfo_index")
    rows = rows.select("review_id", "Review", "Sentiment", "SkuInfo_index", "tokens", "number_of_tokens", "split")
    return rows, index


def labelled_tokens(normalised: DataFrame, lemmas: Mapping[str, str] | DataFrame) -> DataFrame:
    """Non-neutral normalised reviews with label, lemmatised tokens, count and split.

    This is the training set without the variant index, for reports that
    only need tokens and labels.
    """
    labelled = normalised.withColumn("Sentiment", sentiment("StarCount")).filter(F.col("Sentiment") != 1)
    rows = lemmatize(labelled.withColumn("tokens", T.tokenize("Review")), "tokens", lemmas)
    return rows.select(
        "review_id", "Review", "SkuInfo", "Sentiment", "tokens",
        F.size("tokens").cast("int").alias("number_of_tokens"),
        split_of("review_id").alias("split"),
    )


def lemmatize(rows: DataFrame, tokens: str, lemmas: Mapping[str, str] | DataFrame,
              key: str = "review_id") -> DataFrame:
    """Replace tokens by their lemmas: an inlined map for a small lexicon,
    a join on the tokens (by unique ``key``) for a large one."""
    if isinstance(lemmas, DataFrame):
        return replace_tokens_by_join(rows, key, tokens, lemmas, "form", "lemma", tokens)
    return rows.withColumn(tokens, T.replace_tokens(F.col(tokens), T.map_literal(dict(lemmas))))


def hashed_term_frequency(rows: DataFrame, tokens: str = "tokens", key: str = "review_id",
                          num_features: int = NUM_FEATURES) -> DataFrame:
    """(key, bucket, tf): tokens of each row counted per hashed bucket.

    The vector's buckets and counts become columns by way of its JSON form,
    which stays in the JVM.  Rows that share a key are counted together.
    """
    ready = rows.select(key, F.coalesce(tokens, F.array().cast("array<string>")).alias("_tokens"))
    hashed = HashingTF(inputCol="_tokens", outputCol="_terms", numFeatures=num_features).transform(ready)
    terms = F.from_json(F.to_json(F.struct("_terms")), "_terms struct<indices: array<int>, values: array<double>>")
    # The outer form keeps the optimiser from hashing once more to drop empty rows first.
    counts = hashed.select(key, terms["_terms"].alias("_terms")).select(
        key, F.inline_outer(F.arrays_zip("_terms.indices", "_terms.values")).alias("bucket", "tf"))
    return counts.filter("bucket is not null").groupBy(key, "bucket").agg(F.sum("tf").alias("tf"))


def fit_idf(tf: DataFrame, documents: int) -> DataFrame:
    """(bucket, idf) with idf = ln((N + 1) / (df + 1)); at most num_features rows."""
    return tf.groupBy("bucket").agg(F.count("*").alias("df")).select(
        "bucket", F.log((F.lit(documents) + 1.0) / (F.col("df") + 1.0)).alias("idf")
    )


def apply_idf(tf: DataFrame, idf: DataFrame, documents: int, key: str = "review_id") -> DataFrame:
    """(key, bucket, tfidf); a bucket unseen while fitting weighs ln(N + 1).

    The weight table has at most one row per bucket (``num_features`` rows),
    a bound fixed by the feature width, so it is broadcast.
    """
    weights = F.broadcast(idf)
    unseen = F.log(F.lit(documents + 1.0))
    return tf.join(weights, "bucket", "left").select(
        key, "bucket", (F.col("tf") * F.coalesce(F.col("idf"), unseen)).alias("tfidf")
    )


def assemble_slots(rows: DataFrame, tfidf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(review_id, slot, value) of the non-zero entries of [tfidf, tokens, index]."""
    extra = rows.select(
        "review_id",
        F.explode(F.array(
            F.struct(F.lit(num_features).alias("slot"), F.col("number_of_tokens").cast("double").alias("value")),
            F.struct(F.lit(num_features + 1).alias("slot"), F.col("SkuInfo_index").alias("value")),
        )).alias("e"),
    ).select("review_id", "e.slot", "e.value")
    terms = tfidf.select("review_id", F.col("bucket").alias("slot"), F.col("tfidf").alias("value"))
    both = terms.unionByName(extra)
    return both.filter(F.col("value").isNotNull() & (F.col("value") != 0.0))


def oversample(df: DataFrame, label: str = "Sentiment", majority=POSITIVE, minority=NEGATIVE,
               copy_col: str | None = None) -> DataFrame:
    """Repeat minority rows floor(majority / minority) times; other labels go.

    With no minority rows or a ratio of at most one, the input is returned
    whole.  The class counts come from one aggregate; copies are generated
    in place with ``explode(sequence(...))``, so no row crosses the network.
    """
    out, _ = oversample_with_size(df, label, majority, minority, copy_col)
    return out


def oversample_weights(df: DataFrame, weight_col: str, label: str = "Sentiment", majority=POSITIVE,
                       minority=NEGATIVE) -> tuple[DataFrame, int]:
    """:func:`oversample` with each row once and the number of its copies in ``weight_col``; and the number of rows.

    A fit that weights its rows learns the same from these as from repeated ones, and holds fewer.
    """
    counts = _label_counts(df, label, majority, minority)
    ratio = counts["maj"] // counts["min"] if counts["min"] else 0
    if ratio <= 1:
        return df.withColumn(weight_col, F.lit(1.0)), counts["all"]
    weight = F.when(F.col(label) == minority, F.lit(float(ratio))).otherwise(F.lit(1.0))
    return df.filter(F.col(label).isin(majority, minority)).withColumn(weight_col, weight), counts["maj"] + counts["min"]


def _label_counts(df: DataFrame, label: str, majority, minority) -> Row:
    return df.agg(
        F.count_if(F.col(label) == majority).alias("maj"),
        F.count_if(F.col(label) == minority).alias("min"),
        F.count("*").alias("all"),
    ).first()


def oversample_with_size(df: DataFrame, label: str = "Sentiment", majority=POSITIVE, minority=NEGATIVE,
                         copy_col: str | None = None) -> tuple[DataFrame, int]:
    """:func:`oversample` and the number of rows it yields (from the same aggregate)."""
    counts = _label_counts(df, label, majority, minority)
    maj, mino = counts["maj"], counts["min"]
    ratio = maj // mino if mino else 0
    if mino == 0 or ratio <= 1:
        return (df.withColumn(copy_col, F.lit(1)) if copy_col else df), counts["all"]
    copies = F.when(F.col(label) == minority, F.sequence(F.lit(1), F.lit(ratio))).otherwise(F.array(F.lit(1)))
    kept = df.filter(F.col(label).isin(majority, minority))
    out = kept.withColumn("_copy", F.explode(copies))
    out = out.withColumnRenamed("_copy", copy_col) if copy_col else out.drop("_copy")
    return out, maj + ratio * mino
