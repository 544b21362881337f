"""Edge cases of the column rules, each on a few rows built here."""

import datetime as dt
import json

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentiloom.functions import text as T
from sentiloom.functions.dates import resolve_date
from sentiloom.functions.labels import sentiment
from sentiloom.operators import features


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_resolve_dates_rules(spark):
    values = ["4 weeks ago", "1 day ago", "05 Jul 2024", "2024-07-05", " 2 weeks ago ",
              "5 Jul 2024", "3 hours ago", "31 Feb 2024", "a week ago", "1 month ago",
              "2024-13-01", "05 jul 2024", "x 2024-07-05", None, "10 days ago 3 weeks ago"]
    got = one_col(spark, values, resolve_date)
    assert got == [
        dt.date(2024, 7, 6), dt.date(2024, 8, 2), dt.date(2024, 7, 5), dt.date(2024, 7, 5),
        dt.date(2024, 7, 20), dt.date(2024, 7, 5), None, None, None, None, None, None, None, None,
        dt.date(2024, 5, 25),  # first digit run (10) with the weeks rule, which wins: 70 days
    ]


def test_strip_numeric_words(spark):
    assert one_col(spark, ["n95 mask 2pcs", "5⭐", "a²b x1_y", None], T.strip_numeric_words) == [
        " mask ", "⭐", "a²b ", None]


def test_strip_punctuation(spark):
    assert one_col(spark, ["a_b _x café!", "a__b", "😀x", None], T.strip_punctuation) == [
        "a b _x caf  ", "a  b", " x", None]


def test_strip_sku_boilerplate(spark):
    assert one_col(spark, ["color family  multicolored", "Color Family:Black", "\tfamcolorily x "],
                   T.strip_sku_boilerplate) == ["multied", "Color Family:Black", "family x"]


def test_normalize_sku_example(spark):
    assert one_col(spark, ["Color Family:Light Blue,Size:XL"], T.normalize_sku) == ["light blue size xl"]


def test_expand_abbreviations_is_single_pass(spark):
    lookup = T.map_literal({"g": "gd", "gd": "good"})
    assert one_col(spark, ["g gd gd,", "  ", None], lambda c: T.expand_abbreviations(c, lookup)) == [
        "gd good gd,", "", None]


def test_map_emoji(spark):
    pairs = [("👍🏽", "thumbsup_tone"), ("👍", "thumbsup"), ("🎉", "")]
    got = one_col(spark, ["ok👍é🎉", "a👍🏽b", "", None, "plain"], lambda c: T.map_emoji(c, pairs))
    assert got == ["okthumbsup", "athumbsup_toneb", "", None, "plain"]


def test_remove_stop_words(spark):
    got = one_col(spark, ["The mask is NOT bad bad", "it is the", None, "a the x"], T.remove_stop_words)
    assert got == ["mask NOT bad bad", "", None, "x"]


def test_trim_keeps_tabs(spark):
    assert one_col(spark, ["  a b \t", "\n x ", None], T.trim_spaces) == ["a b \t", "\n x", None]


def test_tokenize_like_java_split(spark):
    got = one_col(spark, ["A  b ", "", " ", "x\ty", None, "\tq"], T.tokenize)
    assert got == [["a", "", "b"], [""], [], ["x", "y"], None, ["", "q"]]


def test_sentiment_labels(spark):
    got = one_col(spark, [5, 4, 3, 2, 6, 0, None], sentiment, "int")
    assert got == [2, 2, 1, 0, 0, 0, 0]


def test_term_counts_and_weights_equal_spark_ml(spark):
    from pyspark.ml.feature import IDF, HashingTF

    texts = [["good", "mask", "good"], ["naïve", "😀", "", "mask"], [], ["x" * 37, "good"]]
    df = spark.createDataFrame(list(enumerate(texts)), "review_id int, tokens array<string>")
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=10000).transform(df)
    weighed = IDF(inputCol="tf", outputCol="tfidf").fit(hashed).transform(hashed).collect()
    entries = lambda name: {(r["review_id"], int(i)): v for r in weighed for i, v in zip(r[name].indices, r[name].values, strict=True)}
    tf = features.hashed_term_frequency(df)
    assert {(r["review_id"], r["bucket"]): r["tf"] for r in tf.collect()} == entries("tf")
    tfidf = features.apply_idf(tf, features.fit_idf(tf, len(texts)), len(texts)).collect()
    assert {(r["review_id"], r["bucket"]): r["tfidf"] for r in tfidf} == pytest.approx(entries("tfidf"))


text_strategy = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x1F9FF, exclude_categories=("Cs",)),
                        max_size=12)


def test_long_words_take_time_in_proportion_to_their_length(spark):
    """A made-up word of a million letters: searched again from each of them, it would take hours."""
    long = "a" * 1_000_000
    texts = spark.createDataFrame([(f"{long} b2c_ d_",)], "text string")
    assert texts.select(T.strip_numeric_words("text")).first()[0] == f"{long}  d_"
