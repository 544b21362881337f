"""Counts, shares and distributions over review tables.

All aggregates are plain ``groupBy`` aggregations, so Spark combines partial
results map-side before the shuffle; shares divide by a total computed over
the already-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sentiloom.functions.labels import NEUTRAL, POSITIVE, label_name, sentiment
from sentiloom.session import materialize


def sentiment_counts(df: DataFrame, label: str = "Sentiment") -> DataFrame:
    """Rows per sentiment class, with the class name."""
    return (
        df.groupBy(label).agg(F.count("*").alias("count"))
        .select(label, label_name(label).alias("label"), "count")
    )


def sentiment_share(df: DataFrame, label: str = "Sentiment") -> DataFrame:
    """Per non-neutral class: count and percentage of the non-neutral rows."""
    counts = sentiment_counts(df.filter(F.col(label) != NEUTRAL), label)
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("Percentage", F.col("count") * 100.0 / total)


def star_distribution(df: DataFrame, stars: str = "StarCount") -> DataFrame:
    """Rows per star value (null its own group), share rounded half up to 0.1.

    The share is rounded exactly on integers: floor((2000c + t) / 2t) / 10.
    """
    counts = df.groupBy(stars).agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    c = F.col("count")
    share = F.floor((c * 2000 + total) / (total * 2)) / 10.0
    return counts.select(stars, "count", share.cast("double").alias("share")).orderBy(
        F.col(stars).asc_nulls_first()
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def count_distinct(df: DataFrame, column: str, alias: str = "distinct_count") -> DataFrame:
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def length_histogram(df: DataFrame, column: str = "number_of_tokens", bins: int = 30) -> DataFrame:
    """Equal-width histogram from min to max; empty bins are kept.

    A value x falls in bin ``(x - lo) * bins div (hi - lo)``, computed on
    integers and capped at the last bin; constant input spans lo +/- 0.5 and
    lands in the middle bin.  Rows are counted per length once; only the two bounds
    reach the driver.
    """
    lengths = df.groupBy(F.col(column).cast("bigint").alias("x")).agg(F.count("*").alias("n"))
    values = materialize(lengths.filter(F.col("x").isNotNull()), "length_counts")
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds is None or bounds["lo"] is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    if lo == hi:
        b = F.lit(bins // 2)
        low, width = lo - 0.5, 1.0 / bins
    else:
        b = F.least(F.floor((F.col("x") - lo) * bins / F.lit(hi - lo)), F.lit(bins - 1))
        low, width = float(lo), (hi - lo) / bins
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.sum("n").alias("count"))
    out = F.broadcast(all_bins).join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(low) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(low) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def sku_sentiment_summary(df: DataFrame) -> DataFrame:
    """Per variant: reviews, mean stars, share of positive reviews."""
    return df.groupBy("SkuInfo").agg(
        F.count("*").alias("reviews"),
        F.avg("StarCount").alias("avg_stars"),
        F.avg((sentiment("StarCount") == POSITIVE).cast("double")).alias("positive_share"),
    )


def reviewer_activity(df: DataFrame) -> DataFrame:
    """Per reviewer name: reviews, distinct variants, date span, mean stars."""
    return df.filter(F.col("Name").isNotNull()).groupBy("Name").agg(
        F.count("*").alias("reviews"),
        F.count_distinct("SkuInfo").alias("variants"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.avg("StarCount").alias("avg_stars"),
    )


def daily_review_volume(df: DataFrame) -> DataFrame:
    """Reviews per resolved date, split by sentiment class."""
    s = sentiment("StarCount")
    return df.filter(F.col("Date").isNotNull()).groupBy("Date").agg(
        F.count_if(s == 0).alias("negative"),
        F.count_if(s == 1).alias("neutral"),
        F.count_if(s == 2).alias("positive"),
        F.count("*").alias("total"),
    )


def duplicate_review_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Groups of two or more rows equal in ``columns``: first id, copies, ids, files."""
    return (
        df.groupBy(*columns)
        .agg(
            F.min("review_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.count_distinct("review_id").alias("ids"),
            F.count_distinct("source_file").alias("files"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_id", "copies", "ids", "files")
    )


def emoji_usage(reviews: DataFrame, emoji: DataFrame, column: str = "Review") -> DataFrame:
    """Per emoji entry: reviews containing it and non-overlapping occurrences.

    Every review names the entries that it contains; these are counted by
    position before they are shuffled.
    """
    entries = emoji.filter("emoji <> ''").agg(F.collect_list(F.struct("position", "emoji"))).scalar()
    # The outer form keeps the optimiser from searching the text once more to drop reviews without emoji.
    held = reviews.select(F.col(column).alias("text"), entries.alias("entries")).select(
        "text", F.explode_outer(F.filter("entries", lambda e: F.contains(F.col("text"), e["emoji"]))).alias("e"))
    taken_out = F.length("text") - F.length(F.replace("text", F.col("e.emoji")))
    counts = held.filter("e is not null").groupBy(F.col("e.position").alias("position")).agg(
        F.count("*").alias("reviews"), F.sum((taken_out / F.length("e.emoji")).cast("bigint")).alias("occurrences"))
    return emoji.select(F.col("position").cast("int").alias("position"), "emoji").join(counts, "position", "left").select(
        "position", "emoji", F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("occurrences", F.lit(0)).alias("occurrences"))


def token_hits(tokens_df: DataFrame, tokens: str, keys: DataFrame, key: str, alias: str = "hits") -> DataFrame:
    """Per lookup key: how many tokens equal it exactly (0 when none).

    Token occurrences are counted per distinct token first (map-side
    combined), so a very common token never meets the lookup as raw rows.
    """
    counts = (
        tokens_df.select(F.explode(tokens).alias("_tok"))
        .groupBy("_tok").agg(F.count("*").alias("_n"))
    )
    k = keys.select(F.col(key)).distinct()
    return (
        k.join(counts, F.col(key) == F.col("_tok"), "left")
        .select(F.col(key), F.coalesce("_n", F.lit(0)).cast("bigint").alias(alias))
    )


def top_terms(tokens_df: DataFrame, group: str, tokens: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens per group; ties by token."""
    counts = (
        tokens_df.select(group, F.explode(tokens).alias("token"))
        .filter(F.col("token") != "")
        .groupBy(group, "token").agg(F.count("*").alias("count"))
    )
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(group, "rank", "token", "count")
    )


def length_stats(df: DataFrame, group: str, column: str = "number_of_tokens") -> DataFrame:
    return df.groupBy(group).agg(
        F.count("*").alias("rows"),
        F.min(column).cast("int").alias("min_tokens"),
        F.max(column).cast("int").alias("max_tokens"),
        F.avg(column).alias("avg_tokens"),
    )


def approx_quantiles(df: DataFrame, group: str, column: str, accuracy: int = 10_000) -> DataFrame:
    """p50 and p90 per group with ``percentile_approx`` (relative error 1/accuracy)."""
    return df.groupBy(group).agg(
        F.percentile_approx(column, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(column, 0.9, accuracy).cast("int").alias("p90"),
    )


def rating_drift(reviews: DataFrame) -> DataFrame:
    """Per ``account_id`` with several reviews: how its stars move from the first to the last, and the largest step.

    Reviews follow each other by ``Date`` and ``review_id``.  Steps are taken within each day first
    and then between the days, so an account with any number of reviews is spread over its days.
    """
    def steps(before: str, after: str, window: WindowSpec) -> Column:
        return F.abs(F.col(after).cast("long") - F.lag(before).over(window))

    within = Window.partitionBy("account_id", "Date").orderBy("review_id")
    star = F.struct("review_id", "StarCount")
    days = reviews.withColumn("_step", steps("StarCount", "StarCount", within)).groupBy("account_id", "Date").agg(
        F.count("*").alias("n"), F.min(star)["StarCount"].alias("first"), F.max(star)["StarCount"].alias("last"), F.max("_step").alias("step"))
    between = Window.partitionBy("account_id").orderBy("Date")
    accounts = days.withColumn("_step", steps("last", "first", between)).groupBy("account_id").agg(
        F.sum("n").alias("reviews"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.min_by("first", "Date").alias("first_stars"), F.max_by("last", "Date").alias("last_stars"),
        F.greatest(F.max("step"), F.max("_step")).alias("largest_step"))
    return accounts.filter("reviews > 1").select(
        "account_id", "reviews", "first_date", "last_date", "first_stars", "last_stars",
        (F.col("last_stars").cast("long") - F.col("first_stars")).alias("drift"), "largest_step")


def quality_alerts(reviews: DataFrame, days: int = 28, least_negative: int = 3) -> DataFrame:
    """Per variant and day: reviews and negative ones, the same over the ``days`` before, and whether to look into it.

    A day is an alert if it has ``least_negative`` negative reviews or more and their share is
    over twice that of the days before.  Counts are combined per day before they are compared,
    so a variant costs one row for each of its days.
    """
    daily = reviews.groupBy("SkuInfo", "Date").agg(F.count("*").alias("reviews"), F.count_if("negative").alias("negative"))
    before = Window.partitionBy("SkuInfo").orderBy(F.unix_date("Date")).rangeBetween(-days, -1)
    prior = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"prior_{c}") for c in ("reviews", "negative")]
    worse = F.col("negative") * F.col("prior_reviews") > 2 * F.col("prior_negative") * F.col("reviews")
    return daily.select("*", *prior).withColumn("alert", (F.col("negative") >= least_negative) & (F.col("prior_reviews") > 0) & worse)


def shared_originals(posted: DataFrame) -> DataFrame:
    """Per ``text`` that several accounts posted: the number of ``posts``, and the ``original``, which has the earliest date.

    Posts without a date come last, and equal dates go by ``review_id``.
    """
    first = F.min(F.struct(F.col("Date").isNull(), "Date", "review_id", "account_id"))
    return posted.groupBy("text").agg(
        F.count("*").alias("posts"), first.alias("first"), (F.min("account_id") != F.max("account_id")).alias("shared")).filter(
        "shared").select("text", "posts", F.struct("first.review_id", "first.account_id").alias("original"))
