"""Shared inputs of the review jobs: raw tables, lookups and common stages.

Every stage here is a lazy DataFrame; nothing is computed until a job acts.
Lookup tables are small, fixed dictionaries; they are inlined into plans only
after a bounded row count (see :mod:`sentiloom.operators.lookups`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.operators import cleaning, lookups, normalize
from sentiloom.session import materialize as materialize_table
from sentiloom.session import read_table

RAW_REVIEW_COLUMNS = ("review_id", "source_file", "Name", "Review", "SkuInfo", "Date", "StarCount")


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged review export rows, duplicates kept."""
    return read_table(spark, data_dir, "review_rows").select(*RAW_REVIEW_COLUMNS)


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with text, one per distinct review, dates resolved."""
    return cleaning.clean_reviews(raw_reviews(spark, data_dir))


def translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant-text translations: source_text -> english."""
    return read_table(spark, data_dir, "sku_translations").select("source_text", "english")


def abbreviation_map(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Shorthand -> expansion; on a repeated shorthand the largest line wins."""
    table = read_table(spark, data_dir, "abbreviations")
    return lookups.collect_map(table, "original", "translation", order_by="line_no")


def abbreviation_lookup(spark: SparkSession, data_dir: str) -> dict[str, str] | DataFrame:
    """The shorthand table inlined when small, else as a table with one row per shorthand.

    A single bounded collect both proves the size and fetches the entries.
    """
    try:
        return abbreviation_map(spark, data_dir)
    except lookups.LookupTooLarge:
        table = read_table(spark, data_dir, "abbreviations")
        return lookups.latest_per_key(table, "original", "translation", "line_no")


def lemma_lookup(spark: SparkSession, data_dir: str) -> dict[str, str] | DataFrame:
    """The noun-lemma lexicon inlined when small, else as a table to join."""
    try:
        return lemma_map(spark, data_dir)
    except lookups.LookupTooLarge:
        return read_table(spark, data_dir, "lemma_lexicon").select("form", "lemma")


def emoji_pairs(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """(emoji, replacement) in ascending position order."""
    table = read_table(spark, data_dir, "emoji_map")
    return lookups.collect_pairs(table, "emoji", "replacement", order_by="position")


def emoji_lookup(spark: SparkSession, data_dir: str) -> list[tuple[str, str]] | Column:
    """The ordered emoji replacements inlined when few, else as an array that Spark sends to its tasks."""
    try:
        return emoji_pairs(spark, data_dir)
    except lookups.LookupTooLarge:
        entry = F.struct(F.col("position").isNull(), "position", "emoji", "replacement")
        return read_table(spark, data_dir, "emoji_map").agg(F.sort_array(F.collect_list(entry))).scalar()


def lemma_map(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Word form -> noun lemma, from the lexicon table."""
    return lookups.collect_map(read_table(spark, data_dir, "lemma_lexicon"), "form", "lemma")


def normalized_reviews(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None,
                       keep_translation_flag: bool = False, materialize: bool = True, emoji_first: bool = False) -> DataFrame:
    """Normalised reviews; by default written out once and read back, since
    most jobs read them more than once (fitting and applying an index,
    writing several tables)."""
    out = normalize.normalize_text(
        cleaned if cleaned is not None else cleaned_reviews(spark, data_dir),
        translations(spark, data_dir),
        abbreviation_lookup(spark, data_dir),
        emoji_lookup(spark, data_dir),
        keep_translation_flag=keep_translation_flag,
        emoji_first=emoji_first,
    )
    if materialize:
        out = materialize_table(out, "normalized_reviews")
    return out


def distinct_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Distinct values of one raw review column, null included, as ``input``."""
    return raw_reviews(spark, data_dir).select(F.col(column).alias("input")).distinct()
