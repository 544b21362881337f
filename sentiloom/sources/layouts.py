"""Serving layouts: key-value records, JSON documents and wide-column cells.

Each layout is a pair of distributed jobs: an export that reshapes a review
table into the store's layout (written through any DataFrameWriter format,
files by default) and an import that rebuilds typed rows from a dump of the
store.  Nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiloom.functions.dates import format_date
from sentiloom.functions.jsontext import (
    field_kind, int_field, is_one_value, json_number, json_object_text, json_string, set_json_fields, string_field,
)
from sentiloom.functions.jsontext import json_object as parse_json_object
from sentiloom.functions.labels import sentiment
from sentiloom.operators.ordering import dense_index

DATE_PREFIX = "^(\\d{4}-\\d{2}-\\d{2})( \\d{1,2}:\\d{2}.*)?\\z"

# --- key-value records ------------------------------------------------------------


def kv_records(reviews: DataFrame, prefix: str = "row", order: str = "review_id") -> DataFrame:
    """(key, value): ``prefix:i`` with i dense from 0 in ``order``; JSON object values."""
    indexed = dense_index(reviews, [F.col(order).asc()], "_i", start=0)
    value = json_object_text([
        ("Name", json_string("Name")),
        ("Review", json_string("Review")),
        ("SkuInfo", json_string("SkuInfo")),
        ("Date", json_string(format_date("Date"))),
        ("StarCount", json_number("StarCount")),
    ])
    return indexed.select(F.concat(F.lit(f"{prefix}:"), F.col("_i").cast("string")).alias("key"), value.alias("value"))


def upsert_records(existing: DataFrame | None, incoming: DataFrame, key: str = "key") -> DataFrame:
    """Incoming records overwrite stored records with the same key; others stay."""
    if existing is None:
        return incoming
    return existing.join(incoming.select(key), key, "left_anti").unionByName(incoming)


def kv_import(records: DataFrame, num_rows: int, prefix: str = "row", key: str = "record_key",
              value: str = "record_value") -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from ``prefix:0`` .. ``prefix:num_rows-1`` records.

    Keys must be the prefix plus a plain decimal index; values must be JSON
    objects, or the record goes to quarantine.  Dates keep their leading
    ``yyyy-MM-dd`` (a time part may follow); StarCount must be a JSON integer.
    """
    pattern = f"^{_regex_quote(prefix)}:(0|[1-9][0-9]*)\\z"
    idx = F.regexp_extract(F.col(key), pattern, 1).try_cast("bigint")
    selected = records.filter(F.col(key).rlike(pattern)).withColumn("idx", idx).filter(
        F.col("idx").isNotNull() & (F.col("idx") < F.lit(num_rows)))
    is_object = F.json_object_keys(F.col(value)).isNotNull() & is_one_value(F.col(value))
    parsed = selected.withColumn("_ok", is_object).withColumn(
        "_j", F.from_json(F.col(value), "Name STRING, Review STRING, SkuInfo STRING, Date STRING, StarCount INT"))
    good = parsed.filter("_ok")
    date_text = F.regexp_extract(F.col("_j.Date"), DATE_PREFIX, 1)
    rows = good.select(
        "idx", F.col("_j.Name").alias("Name"), F.col("_j.Review").alias("Review"),
        F.col("_j.SkuInfo").alias("SkuInfo"),
        F.when(F.col("_j.Date").rlike(DATE_PREFIX), F.try_to_date(date_text, "yyyy-MM-dd")).alias("Date"),
        F.col("_j.StarCount").alias("StarCount"),
    )
    quarantine = parsed.filter(~F.col("_ok")).select(F.col(key), F.col(value), "idx")
    return rows, quarantine


def _regex_quote(s: str) -> str:
    return "\\Q" + s + "\\E"


# --- documents ------------------------------------------------------------------------

DOCUMENT_SCHEMA = ("_id STRING, Name STRING, Review STRING, SkuInfo STRING, Date STRING, "
                   "StarCount INT, Sentiment INT")


def documents(labelled: DataFrame) -> DataFrame:
    """One document per review: _id from review_id, ISO date text."""
    return labelled.select(
        F.col("review_id").cast("string").alias("_id"), "Name", "Review", "SkuInfo",
        format_date("Date").alias("Date"), F.col("StarCount").cast("int").alias("StarCount"),
        F.col("Sentiment").cast("int").alias("Sentiment"),
    )


def document_import(dump: DataFrame, id_col: str = "doc_id", body: str = "body") -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): documents parsed by a declared schema, store ids dropped.

    Each column takes its field only when the field has the declared JSON
    type (text from strings, integers from integer numbers); a field of the
    wrong type becomes null for that column only.
    """
    parsed = dump.withColumn("_obj", parse_json_object(body))
    obj = F.col("_obj")
    rows = parsed.filter(obj.isNotNull()).select(
        F.col(id_col),
        *[string_field(obj, c).alias(c) for c in ("Name", "Review", "SkuInfo", "Date")],
        *[int_field(obj, c).alias(c) for c in ("StarCount", "Sentiment")],
    )
    quarantine = parsed.filter(obj.isNull()).select(id_col, body)
    return rows, quarantine


def relabelled_documents(stored: DataFrame, id_col: str = "doc_id", body: str = "body") -> tuple[DataFrame, DataFrame]:
    """(documents, quarantine): each document's labels derived anew from its stars.

    Documents have ``StarCount`` (an integer, or digits stored as text, else null),
    ``old_sentiment``, ``Sentiment``, and ``changed``: whether a stored value differs in value
    or JSON type.  ``body`` has the new values then, and every other field as it was stored.
    """
    parsed = stored.withColumn("_obj", parse_json_object(body))
    obj = F.col("_obj")
    digits = F.regexp_extract(string_field(obj, "StarCount"), "^([0-9]+)\\z", 1).try_cast("int")
    rows = parsed.filter(obj.isNotNull()).select(
        id_col, body, F.coalesce(field_kind(obj, "StarCount"), F.lit("VOID")).alias("_kind"), int_field(obj, "StarCount").alias("_stars"),
        F.coalesce(int_field(obj, "StarCount"), digits).alias("StarCount"), int_field(obj, "Sentiment").alias("old_sentiment"))
    rows = rows.withColumn("Sentiment", sentiment("StarCount").cast("int"))
    same = F.coalesce(F.col("_stars") == F.col("StarCount"), (F.col("_kind") == "VOID") & F.col("StarCount").isNull())
    rows = rows.withColumn("changed", ~(same & F.col("old_sentiment").eqNullSafe(F.col("Sentiment"))))
    labels = F.to_json(F.struct("StarCount", "Sentiment"), {"ignoreNullFields": "false"})
    return rows.drop("_kind", "_stars").withColumn("_labels", labels), parsed.filter(obj.isNull()).select(id_col, body)


def rewritten(documents: DataFrame, body: str = "body") -> DataFrame:
    """The changed ones among :func:`relabelled_documents`, with their labels written into the text."""
    return documents.filter("changed").withColumn(body, set_json_fields(body, "_labels"))


# --- wide-column cells ----------------------------------------------------------------

# (family, qualifier) of each stored training column, in family order.
WIDE_COLUMNS = (
    ("cf1", "Review"),
    ("cf2", "Sentiment"),
    ("cf3", "SkuInfo_index"),
    ("cf4", "tokens"),
    ("cf5", "number_of_tokens"),
)


def row_key(key: Column | str) -> Column:
    """A stable 32-hex-digit row key per training row."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(k.cast("string"))


def wide_cells(rows: DataFrame, key: str = "review_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """(row_key, family, qualifier, value): one text cell per non-null value.

    ``keep`` columns of the row are carried onto each of its cells.
    """
    values = {
        "Review": F.col("Review"),
        "Sentiment": F.col("Sentiment").cast("string"),
        "SkuInfo_index": F.col("SkuInfo_index").cast("decimal(38,1)").cast("string"),  # never in scientific notation
        "tokens": F.array_join("tokens", ","),
        "number_of_tokens": F.col("number_of_tokens").cast("string"),
    }
    cells = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), values[q].alias("value"))
        for fam, q in WIDE_COLUMNS
    ])
    out = rows.select(row_key(key).alias("row_key"), *keep, F.inline(cells))
    return out.filter(F.col("value").isNotNull()).select("row_key", "family", "qualifier", "value", *keep)


_INT_TEXT = "^\\s*[+-]?[0-9]+\\s*$"
_NUM_TEXT = "^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def wide_import(cells: DataFrame) -> DataFrame:
    """Typed training rows from cell versions; each cell's newest version counts.

    One aggregation per row key picks every column's newest version at once
    (``max_by`` over the cell timestamp), so there is a single shuffle.
    Every row key present in the dump gives a row.
    """
    text = F.col("cell_value").cast("string")
    aggs = []
    for fam, q in WIDE_COLUMNS:
        hit = (F.col("family") == fam) & (F.col("qualifier") == q)
        aggs.append(F.max_by(F.when(hit, text), F.when(hit, F.col("cell_ts"))).alias(q))
    latest = cells.groupBy("row_key").agg(*aggs)

    def empty_to_null(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    def integer(c: str) -> Column:
        return F.when(F.col(c).rlike(_INT_TEXT), F.trim(F.col(c)).try_cast("int"))

    number = F.when(F.col("SkuInfo_index").rlike(_NUM_TEXT), F.trim(F.col("SkuInfo_index")).try_cast("double"))
    finite = F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)
    tokens = (
        F.when(F.col("tokens") == "", F.array().cast("array<string>"))
        .when(F.col("tokens").isNotNull(), F.split(F.col("tokens"), ",", -1))
    )
    return latest.select(
        "row_key",
        empty_to_null("Review").alias("Review"),
        integer("Sentiment").alias("Sentiment"),
        finite.alias("SkuInfo_index"),
        tokens.alias("tokens"),
        integer("number_of_tokens").alias("number_of_tokens"),
    )
