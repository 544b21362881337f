"""Batch jobs over merged review exports: cleaning, text rules and profiles.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs whose purpose includes
persisting a stage write it below the session's shared folder and return the
rows read back from there, which also cuts the lineage for later stages.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions import text as T
from sentiloom.functions.dates import format_date, resolve_date
from sentiloom.functions.labels import sentiment
from sentiloom.operators import cleaning, normalize, profiling
from sentiloom.operators.ordering import dense_index
from sentiloom.operators.skew import join_groups
from sentiloom.plans import inputs
from sentiloom.session import materialize, new_output_dir, read_table

log = logging.getLogger("sentiloom")

DEFAULT_REVIEWER = "Ahmad Ismail"


# --- cleaning --------------------------------------------------------------

def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned review table and log row counts before and after."""
    before = Observation("raw_review_rows")
    after = Observation("cleaned_review_rows")
    raw = inputs.raw_reviews(spark, data_dir).observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = cleaning.clean_reviews(raw).observe(after, F.count(F.lit(1)).alias("rows"))
    path = new_output_dir(spark, "cleaned_reviews")
    cleaned.write.parquet(path)
    log.info("clean_reviews: %s raw rows, %s cleaned rows",
             before.get.get("rows"), after.get.get("rows"))
    return spark.read.parquet(path)


def drop_missing(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Raw rows without a null in the listed columns (all columns by default)."""
    return cleaning.drop_missing(inputs.raw_reviews(spark, data_dir), columns)


def drop_duplicates(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """One raw row per group of equal rows (or equal listed columns), smallest id kept."""
    return cleaning.drop_duplicates(inputs.raw_reviews(spark, data_dir), columns)


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose review text is present and non-empty (blank text is kept)."""
    return cleaning.drop_empty(inputs.raw_reviews(spark, data_dir), "Review")


def filter_by_reviewer(spark: SparkSession, data_dir: str, name: str = DEFAULT_REVIEWER) -> DataFrame:
    """One reviewer's cleaned reviews, by exact display name."""
    return cleaning.filter_equal(inputs.cleaned_reviews(spark, data_dir), "Name", name)


def drop_sentinel_skus(spark: SparkSession, data_dir: str,
                       value: str = cleaning.TRANSLATION_ERROR) -> DataFrame:
    """Cleaned reviews without a variant or with the translator error message as variant removed."""
    return cleaning.drop_sentinel(inputs.cleaned_reviews(spark, data_dir), "SkuInfo", value)


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label of every raw row from its star count."""
    raw = inputs.raw_reviews(spark, data_dir)
    return raw.select("review_id", "StarCount", sentiment("StarCount").alias("Sentiment"))


def drop_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews labelled negative or positive; neutral ones dropped."""
    labelled = cleaning.label_sentiment(inputs.cleaned_reviews(spark, data_dir))
    return cleaning.drop_neutral(labelled).select("review_id", "StarCount", "Sentiment")


def resolve_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with the date it resolves to."""
    values = inputs.distinct_column(spark, data_dir, "Date")
    return values.select("input", resolve_date("input").alias("output"))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews' dates as ISO text."""
    return inputs.cleaned_reviews(spark, data_dir).select("review_id", format_date("Date").alias("Date"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` reviews with the smallest ids (a top-k, not a full sort)."""
    return inputs.cleaned_reviews(spark, data_dir).orderBy("review_id").limit(n)


def sort_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews in star order (nulls first, then id) with their 1-based position."""
    cleaned = inputs.cleaned_reviews(spark, data_dir).select("review_id", "StarCount")
    order = [F.col("StarCount").asc_nulls_first(), F.col("review_id").asc()]
    return dense_index(cleaned, order, "position").orderBy("position")


# --- text rules over distinct raw values -----------------------------------

def _text_rule(spark, data_dir, column, rule) -> DataFrame:
    values = inputs.distinct_column(spark, data_dir, column)
    return values.select("input", rule(F.col("input")).alias("output"))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review text, lower-cased."""
    return _text_rule(spark, data_dir, "Review", T.lowercase)


def strip_numeric_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review text without the words that hold a digit."""
    return _text_rule(spark, data_dir, "Review", T.strip_numeric_words)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review text with punctuation, symbols and non-ASCII letters as spaces."""
    return _text_rule(spark, data_dir, "Review", T.strip_punctuation)


def strip_sku_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct variant text without 'color' / 'family', spaces tidied."""
    return _text_rule(spark, data_dir, "SkuInfo", T.strip_sku_boilerplate)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review text without edge spaces (tabs and newlines kept)."""
    return _text_rule(spark, data_dir, "Review", T.trim_spaces)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review text without common English stop words."""
    return _text_rule(spark, data_dir, "Review", T.remove_stop_words)


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review text with whole shorthand tokens expanded."""
    lookup = inputs.abbreviation_lookup(spark, data_dir)
    if isinstance(lookup, DataFrame):
        tokens = _text_rule(spark, data_dir, "Review", T.split_tokens)
        expanded = normalize.replace_tokens_by_join(tokens, "input", "output", lookup, "original", "translation", "output")
        return expanded.withColumn("output", F.array_join("output", " "))
    return _text_rule(spark, data_dir, "Review", lambda c: T.expand_abbreviations(c, T.map_literal(lookup)))


def map_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct review text with emoji mapped to words and other non-ASCII removed."""
    pairs = inputs.emoji_lookup(spark, data_dir)
    if isinstance(pairs, list):
        return _text_rule(spark, data_dir, "Review", lambda c: T.map_emoji(c, pairs))
    values = inputs.distinct_column(spark, data_dir, "Review").withColumn("emoji", pairs)
    return values.select("input", T.map_emoji("input", F.col("emoji")).alias("output"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cleaned review text as lower-case whitespace-split tokens."""
    values = inputs.cleaned_reviews(spark, data_dir).select(F.col("Review").alias("input")).distinct()
    return values.select("input", T.tokenize("input").alias("tokens"))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cleaned review's tokens mapped to noun lemmas."""
    lookup = inputs.lemma_lookup(spark, data_dir)
    values = inputs.cleaned_reviews(spark, data_dir).select(F.col("Review").alias("input")).distinct()
    tokens = values.select("input", T.tokenize("input").alias("lemmas"))
    if isinstance(lookup, DataFrame):
        return normalize.replace_tokens_by_join(tokens, "input", "lemmas", lookup, "form", "lemma", "lemmas")
    return tokens.withColumn("lemmas", T.replace_tokens(F.col("lemmas"), T.map_literal(lookup)))


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each cleaned review."""
    cleaned = inputs.cleaned_reviews(spark, data_dir)
    return cleaned.select("review_id", F.size(T.tokenize("Review")).alias("number_of_tokens")).withColumn(
        "number_of_tokens", F.when(F.col("number_of_tokens") >= 0, F.col("number_of_tokens")).cast("int")
    )


def normalize_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews' variant text normalised to lower-case single-spaced words."""
    return inputs.cleaned_reviews(spark, data_dir).select("review_id", T.normalize_sku("SkuInfo").alias("SkuInfo"))


def translate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct variant text with its English translation and whether one was found.

    Misses are written to a backlog table for a later translation batch.
    """
    values = inputs.cleaned_reviews(spark, data_dir).select(F.col("SkuInfo").alias("input")).distinct()
    translated = normalize.translate_column(
        values.withColumn("output", F.col("input")), inputs.translations(spark, data_dir),
        "output", flag="translated",
    ).select("input", "output", "translated")
    path = new_output_dir(spark, "translated_values")
    translated.write.parquet(path)
    result = spark.read.parquet(path)
    # Distinct misses, kept for a later translation batch.
    result.filter(~F.col("translated") & F.col("input").isNotNull()).select(
        F.col("input").alias("source_text")).write.parquet(new_output_dir(spark, "translation_backlog"))
    return result


def translation_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant texts the translation table lacks, with how many reviews use each."""
    return normalize.translation_misses(inputs.cleaned_reviews(spark, data_dir),
                                        inputs.translations(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate (checkpointed, misses flagged), normalise, write the result."""
    cleaned = inputs.cleaned_reviews(spark, data_dir)
    translated_path = new_output_dir(spark, "translated_reviews")
    normalize.translate_column(cleaned, inputs.translations(spark, data_dir), "SkuInfo",
                               flag="translated").write.parquet(translated_path)
    translated = spark.read.parquet(translated_path)
    normalised = normalize.normalize_text(
        translated, None,
        inputs.abbreviation_lookup(spark, data_dir), inputs.emoji_lookup(spark, data_dir),
    )
    path = new_output_dir(spark, "normalized_reviews")
    normalised.write.parquet(path)
    return spark.read.parquet(path)


# --- profiles ---------------------------------------------------------------

def _labelled(spark, data_dir) -> DataFrame:
    return cleaning.label_sentiment(inputs.cleaned_reviews(spark, data_dir))


def sentiment_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned, non-neutral reviews that are positive and that are negative."""
    return profiling.sentiment_share(_labelled(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per sentiment class, with the class name."""
    return profiling.sentiment_counts(_labelled(spark, data_dir))


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per star value with its share, in star order."""
    return profiling.star_distribution(inputs.cleaned_reviews(spark, data_dir))


def distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct variant texts of cleaned reviews (null included)."""
    return profiling.distinct_values(inputs.cleaned_reviews(spark, data_dir), "SkuInfo")


def count_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-null variant texts of cleaned reviews."""
    return profiling.count_distinct(inputs.cleaned_reviews(spark, data_dir), "SkuInfo")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each preparation stage, from one aggregate per stage."""
    raw = inputs.raw_reviews(spark, data_dir)
    cleaned = cleaning.clean_reviews(raw)
    normalised = inputs.normalized_reviews(spark, data_dir, cleaned, materialize=False)
    stages = [
        raw.agg(F.lit("raw").alias("stage"), F.count("*").alias("rows")),
        cleaned.agg(F.lit("cleaned").alias("stage"), F.count("*").alias("rows")),
        normalised.agg(
            F.lit("normalised").alias("stage"), F.count("*").alias("rows"),
            F.count_if(~F.col("StarCount").eqNullSafe(3)).alias("non_neutral"),
        ),
    ]
    tail = stages[2].select(
        F.explode(F.array(
            F.struct(F.col("stage"), F.col("rows")),
            F.struct(F.lit("non_neutral").alias("stage"), F.col("non_neutral").alias("rows")),
        )).alias("s")
    ).select("s.stage", "s.rows")
    return stages[0].unionByName(stages[1]).unionByName(tail)


def sku_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised variant: reviews, mean stars and positive share."""
    cleaned = inputs.cleaned_reviews(spark, data_dir)
    return profiling.sku_sentiment_summary(cleaned.withColumn("SkuInfo", T.normalize_sku("SkuInfo")))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct variants, first and last date, mean stars."""
    return profiling.reviewer_activity(inputs.cleaned_reviews(spark, data_dir))


def daily_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per resolved date, split by sentiment class."""
    return profiling.daily_review_volume(inputs.cleaned_reviews(spark, data_dir))


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews found more than once in the exports, with copies, ids and files."""
    return profiling.duplicate_review_groups(inputs.raw_reviews(spark, data_dir), cleaning.REVIEW_COLUMNS)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names (relative standard deviation ``rsd``)."""
    raw = inputs.raw_reviews(spark, data_dir)
    return raw.agg(F.approx_count_distinct("Name", rsd).cast("bigint").alias("reviewers"))


def emoji_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emoji-table entry: reviews containing it and its occurrences."""
    cleaned = inputs.cleaned_reviews(spark, data_dir)
    return profiling.emoji_usage(cleaned, read_table(spark, data_dir, "emoji_map"))


def abbreviation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shorthand: how many review tokens match it where expansion runs."""
    cleaned = inputs.cleaned_reviews(spark, data_dir)
    tokens = cleaned.select(T.split_tokens(T.strip_numeric_words(T.lowercase("Review"))).alias("tokens"))
    keys = read_table(spark, data_dir, "abbreviations")
    return profiling.token_hits(tokens, "tokens", keys, "original")


def sql_over_views(spark: SparkSession, data_dir: str, query: str | None = None,
                   args: dict | None = None) -> DataFrame:
    """Register preparation stages as temporary views and run SQL over them.

    Views: ``review_rows`` (raw), ``cleaned_reviews`` and ``normalized_reviews``.
    Values are passed as named parameters (``:name`` in the text, ``args``),
    never pasted into the SQL.  The default query counts reviews per star
    value among cleaned reviews.
    """
    raw = inputs.raw_reviews(spark, data_dir)
    cleaned = cleaning.clean_reviews(raw)
    raw.createOrReplaceTempView("review_rows")
    cleaned.createOrReplaceTempView("cleaned_reviews")
    inputs.normalized_reviews(spark, data_dir, cleaned, materialize=False).createOrReplaceTempView(
        "normalized_reviews")
    text = query or (
        "SELECT StarCount, count(*) AS reviews FROM cleaned_reviews GROUP BY StarCount"
    )
    return spark.sql(text, args=args) if args else spark.sql(text)


# --- further review reports ----------------------------------------------------

def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of the resolved review date: reviews per class and the positive share."""
    dated = inputs.cleaned_reviews(spark, data_dir).filter(F.col("Date").isNotNull())
    s = sentiment("StarCount")
    return dated.groupBy(F.trunc("Date", "month").alias("month")).agg(
        F.count_if(s == 0).alias("negative"),
        F.count_if(s == 1).alias("neutral"),
        F.count_if(s == 2).alias("positive"),
        F.count("*").alias("total"),
    ).withColumn("positive_share", F.col("positive") / F.col("total"))


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, rows without text, repeated rows, and re-scraped rows.

    ``repeated`` counts rows beyond the first with the same ``review_id`` in the
    file (a file loaded twice); ``rescraped`` counts rows with text whose five
    review columns also occur under a smaller id, so cleaning drops them.
    """
    raw = inputs.raw_reviews(spark, data_dir).withColumn("_k", T.row_digest(cleaning.REVIEW_COLUMNS))
    survivors = raw.filter(F.col("Review").isNotNull()).groupBy("_k").agg(F.min("review_id").alias("_first"))
    tagged = raw.join(survivors, "_k", "left")
    return tagged.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("Review").isNull()).alias("missing_text"),
        (F.count("*") - F.count_distinct("review_id")).alias("repeated"),
        F.count_if(F.col("Review").isNotNull() & (F.col("review_id") > F.col("_first"))).alias("rescraped"),
    )


def reviewer_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account with several dated reviews, how far its stars move between the first and the last."""
    accounts = read_table(spark, data_dir, "review_accounts").filter("account_id is not null")
    rated = inputs.cleaned_reviews(spark, data_dir).filter("Date is not null and StarCount is not null")
    return profiling.rating_drift(rated.join(accounts, "review_id"))


def variant_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a product variant draws far more negative reviews than in the four weeks before."""
    reviews = inputs.cleaned_reviews(spark, data_dir).filter("Date is not null").select(
        T.normalize_sku("SkuInfo").alias("SkuInfo"), "Date", (sentiment("StarCount") == 0).alias("negative"))
    return profiling.quality_alerts(reviews.filter("SkuInfo != ''"))


def emoji_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose normalised text changes if emoji are mapped before punctuation is stripped.

    Both normalised tables are written; a text is null where its order drops the review.
    """
    cleaned = materialize(inputs.cleaned_reviews(spark, data_dir), "cleaned_reviews")
    texts = [inputs.normalized_reviews(spark, data_dir, cleaned, emoji_first=first).select("review_id", F.col("Review").alias(name))
             for name, first in (("default_text", False), ("emoji_first_text", True))]
    return texts[0].join(texts[1], "review_id", "full").filter(~F.col("default_text").eqNullSafe(F.col("emoji_first_text")))


def copied_reviews(spark: SparkSession, data_dir: str, least_words: int = 5) -> DataFrame:
    """Accounts that posted texts after other accounts had, with how many and from how many accounts.

    Texts are compared as normalised.  Each copied review is written with the id of its original.
    """
    shown = inputs.cleaned_reviews(spark, data_dir).filter(F.lower("Review") != cleaning.TRANSLATION_ERROR.lower())
    accounts = read_table(spark, data_dir, "review_accounts").filter("account_id is not null")
    texts = inputs.normalized_reviews(spark, data_dir, shown).filter(F.size(T.split_tokens("Review")) >= least_words)
    posted = materialize(texts.join(accounts, "review_id").select(
        "review_id", "account_id", "Date", F.sha2("Review", 256).alias("text")), "posted_texts")
    originals = materialize(profiling.shared_originals(posted), "original_texts")
    traced = materialize(join_groups(posted, originals, "text", "posts", "review_id").withColumn(
        "source", F.when(F.col("account_id") != F.col("original.account_id"), F.col("original.account_id"))), "traced_texts")
    traced.filter("source is not null").select("review_id", F.col("original.review_id").alias("original_id")).write.parquet(
        new_output_dir(spark, "copied_reviews"))
    return traced.groupBy("account_id").agg(
        F.count("*").alias("reviews"), F.count("source").alias("copied"), F.count_distinct("source").alias("sources")).filter("copied > 0")
