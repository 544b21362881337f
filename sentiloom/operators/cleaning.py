"""Row filters, deduplication and the review-cleaning step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions.dates import REFERENCE_DATE, resolve_date
from sentiloom.functions.labels import NEUTRAL, sentiment

REVIEW_COLUMNS = ("Name", "Review", "SkuInfo", "Date", "StarCount")
CLEAN_COLUMNS = ("review_id",) + REVIEW_COLUMNS
TRANSLATION_ERROR = "Translation error: daily quota exceeded, try again later"


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any listed column; none listed means all columns."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def drop_duplicates(
    df: DataFrame, columns: Sequence[str] | None = None, id_col: str = "review_id"
) -> DataFrame:
    """One row per group of rows equal in ``columns`` (null equals null).

    With no columns the whole row is the key.  Otherwise the survivor is the
    row with the smallest ``id_col``: a ``min`` over a struct led by the id,
    which aggregates map-side before the shuffle, so a hot group never lands
    whole in one task.
    """
    if not columns:
        return df.distinct()
    keys = list(columns)
    rest = [c for c in df.columns if c not in keys and c != id_col]
    survivor = F.min(F.struct(F.col(id_col), *[F.col(c) for c in rest])).alias("_s")
    out = df.groupBy(*keys).agg(survivor)
    return out.select(
        *[F.col(f"_s.{c}").alias(c) if c in rest or c == id_col else F.col(c) for c in df.columns]
    )


def drop_empty(df: DataFrame, column: str = "Review") -> DataFrame:
    """Keep rows whose text is non-null with at least one character (no trim)."""
    return df.filter(F.length(F.col(column)) > 0)


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly; null never matches."""
    return df.filter(F.col(column) == F.lit(value))


def drop_sentinel(df: DataFrame, column: str = "SkuInfo", value: str = TRANSLATION_ERROR) -> DataFrame:
    """Drop rows whose column equals the sentinel; null rows go too."""
    return df.filter(F.col(column) != F.lit(value))


def label_sentiment(df: DataFrame, stars: str = "StarCount", out: str = "Sentiment") -> DataFrame:
    return df.withColumn(out, sentiment(stars))


def drop_neutral(df: DataFrame, label: str = "Sentiment") -> DataFrame:
    """Keep labels other than neutral; labels are not renumbered."""
    return df.filter(F.col(label) != NEUTRAL)


def clean_reviews(raw: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """Reviews with text, one row per distinct review, dates resolved.

    Rows equal in the five review columns are one review; the row with the
    smallest ``review_id`` survives.  Dates are resolved after deduplication,
    on the surviving rows only.
    """
    with_text = raw.filter(F.col("Review").isNotNull())
    distinct = (
        with_text.groupBy(*REVIEW_COLUMNS)
        .agg(F.min("review_id").alias("review_id"))
    )
    return distinct.select(
        "review_id", "Name", "Review", "SkuInfo",
        resolve_date("Date", reference_date).alias("Date"), "StarCount",
    )
