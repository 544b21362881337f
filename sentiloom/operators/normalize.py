"""Translation, text normalisation and token lookups for cleaned reviews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import text as T
from sentiloom.operators.cleaning import TRANSLATION_ERROR


def translate_column(
    df: DataFrame, translations: DataFrame, column: str = "SkuInfo",
    source: str = "source_text", english: str = "english", flag: str | None = "translated",
) -> DataFrame:
    """Left-join English text onto ``column``; misses keep their text.

    ``flag`` (when given) records whether a translation was found, so misses
    can be sent to a later translation batch instead of overwriting text.
    No broadcast is forced: Spark broadcasts the translation table from its
    measured size when it is small and shuffles both sides otherwise.
    """
    lookup = translations.select(F.col(source).alias("_src"), F.col(english).alias("_en"))
    joined = df.join(lookup, F.col(column) == F.col("_src"), "left")
    out = joined.withColumn(column, F.coalesce(F.col("_en"), F.col(column)))
    if flag:
        out = out.withColumn(flag, F.col("_src").isNotNull())
    return out.drop("_src", "_en")


def translation_misses(df: DataFrame, translations: DataFrame, column: str = "SkuInfo",
                       source: str = "source_text") -> DataFrame:
    """Distinct non-null values of ``column`` with no translation, and their counts."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("reviews"))
    keys = translations.select(F.col(source).alias(column))
    return counts.join(keys, column, "left_anti")


def translate_misses(misses: DataFrame, translate_batch, source: str = "source_text") -> DataFrame:
    """(source_text, english) for distinct untranslated texts, via a batch translator.

    ``translate_batch`` receives a list of texts and returns their English
    texts in the same order (for example one call to a translation service
    per batch).  It runs on the executors through ``mapInPandas``, one call
    per Arrow batch, so no text list is gathered on the driver.  The result
    can be appended to the translation table for the next run.
    """
    def run(batches):
        import pandas as pd

        for pdf in batches:
            texts = pdf[source].tolist()
            yield pd.DataFrame({"source_text": texts, "english": list(translate_batch(texts))})

    distinct = misses.select(F.col(source)).filter(F.col(source).isNotNull()).distinct()
    return distinct.mapInPandas(run, "source_text STRING, english STRING")


def replace_tokens_by_join(
    df: DataFrame, key: str, tokens: str, lookup: DataFrame, lookup_key: str, lookup_value: str,
    out: str,
) -> DataFrame:
    """Token-wise replacement through a join, for lookups too large to inline.

    Tokens are exploded with their positions, joined to the lookup on the
    token, and reassembled in position order per ``key`` (which must be
    unique); each group holds one row's tokens only.  Order and length are
    kept; unmatched tokens stay; a null array stays null.
    """
    exploded = df.select(F.col(key).alias("_key"), F.posexplode_outer(tokens).alias("_pos", "_tok"))
    lk = lookup.select(F.col(lookup_key).alias("_tok"), F.col(lookup_value).alias("_rep"))
    rebuilt = (
        exploded.join(lk, "_tok", "left")
        .groupBy("_key")
        .agg(F.array_sort(F.collect_list(
            F.when(F.col("_pos").isNotNull(), F.struct("_pos", F.coalesce("_rep", "_tok").alias("_v")))
        )).alias("_arr"))
        .select("_key", F.transform("_arr", lambda s: s["_v"]).alias("_new"))
    )
    joined = df.join(rebuilt, df[key] == rebuilt["_key"], "left")
    return joined.withColumn(out, F.when(F.col(tokens).isNotNull(), F.col("_new"))).drop("_key", "_new")


def normalize_text(
    cleaned: DataFrame,
    translations: DataFrame | None,
    abbreviations: Mapping[str, str] | DataFrame,
    emoji_pairs: Sequence[tuple[str, str]] | Column,
    sentinel: str = TRANSLATION_ERROR,
    keep_translation_flag: bool = False,
    emoji_first: bool = False,
) -> DataFrame:
    """The review-text normalisation chain, in its fixed order.

    Variant text is translated; review and variant text lower-cased; review
    text loses digit words, has shorthand expanded, punctuation turned to
    spaces and emoji mapped; all three text columns lose edge spaces; reviews
    left empty are dropped; stop words go; finally rows whose variant is
    missing or the (lower-cased) translator error message are dropped.
    ``translations=None`` means the variant text is already translated.
    ``abbreviations`` is a dict for a small table, or a DataFrame of
    ``(original, translation)`` with one row per original for a large one;
    ``emoji_pairs`` is a list of pairs, or an array column for a long one.
    With ``emoji_first``, emoji are mapped before punctuation is stripped, which erases
    every emoji otherwise.
    """
    if translations is not None:
        translated = translate_column(cleaned, translations, "SkuInfo", flag="translated")
    else:
        translated = cleaned
    if isinstance(abbreviations, DataFrame):
        # Too large to inline: expand shorthand through a join on the tokens.
        tokens = translated.withColumn("_tokens", T.split_tokens(T.strip_numeric_words(T.lowercase("Review"))))
        translated = replace_tokens_by_join(tokens, "review_id", "_tokens", abbreviations, "original",
                                            "translation", "_tokens")
        expanded = F.array_join("_tokens", " ")
    else:
        expanded = T.expand_abbreviations(T.strip_numeric_words(T.lowercase("Review")),
                                          T.map_literal(dict(abbreviations)))
    if isinstance(emoji_pairs, Column):  # a subquery may only stand in a column of its own
        translated, emoji_pairs = translated.withColumn("_emoji", emoji_pairs), F.col("_emoji")
    review = (T.strip_punctuation(T.map_emoji(expanded, emoji_pairs)) if emoji_first
              else T.map_emoji(T.strip_punctuation(expanded), emoji_pairs))
    extra = ["translated"] if keep_translation_flag else []
    # Empty texts are dropped after a generator, which filters cannot be
    # pushed through: a plain filter would be pushed below the projection and
    # the deduplication, evaluating the whole text pipeline again for every
    # raw row.  The outer form also keeps the optimiser from inferring a
    # "not empty" filter on the generator input.
    kept = translated.select(
        "review_id", T.trim_spaces("Name").alias("Name"),
        F.explode_outer(F.array(T.trim_spaces(review))).alias("_text"),
        T.trim_spaces(T.lowercase("SkuInfo")).alias("SkuInfo"), "Date", "StarCount", *extra,
    )
    out = kept.filter((F.length("_text") > 0) & F.col("SkuInfo").isNotNull()
                      & (F.col("SkuInfo") != F.lit(sentinel.lower())))
    return out.select("review_id", "Name", T.remove_stop_words("_text").alias("Review"), "SkuInfo", "Date",
                      "StarCount", *extra)
