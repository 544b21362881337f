"""Sentiment labels derived from star counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE, NEUTRAL, POSITIVE = 0, 1, 2
LABEL_NAMES = {NEGATIVE: "Negative", NEUTRAL: "Neutral", POSITIVE: "Positive"}


def sentiment(stars: Column | str = "StarCount") -> Column:
    """4 or 5 stars give 2, 3 gives 1, anything else (null included) gives 0."""
    s = F.col(stars) if isinstance(stars, str) else stars
    return (
        F.when(s.isin(4, 5), F.lit(POSITIVE))
        .when(s == 3, F.lit(NEUTRAL))
        .otherwise(F.lit(NEGATIVE))
        .cast("int")
    )


def label_name(label: Column | str = "Sentiment") -> Column:
    c = F.col(label) if isinstance(label, str) else label
    expr = F.when(c == NEGATIVE, "Negative").when(c == NEUTRAL, "Neutral")
    return expr.when(c == POSITIVE, "Positive")
