"""File sources and sinks: CSV with quoted multi-line cells, JSON Lines, Parquet.

CSV is written and read with doubled quotes as the escape, no whitespace
trimming, nulls as empty unquoted fields and empty text as ``""``, so a round
trip returns the same values byte for byte.  Readers always take a declared
schema: inference costs an extra pass over the data and drifts types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

REVIEW_CSV_SCHEMA = "Name STRING, Review STRING, SkuInfo STRING, Date STRING, StarCount INT"
RAW_CSV_SCHEMA = ("review_id BIGINT, source_file STRING, Name STRING, Review STRING, SkuInfo STRING, "
                  "Date STRING, StarCount INT")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header; by default fails if ``path`` exists."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


# On read, Spark turns any field equal to ``nullValue`` into null.  An unquoted
# empty field is reported as ``nullValue`` and a quoted one as ``emptyValue``;
# a marker that cannot occur in text keeps the two apart.
_READ_NULL_MARKER = "\u0000\u0001null\u0001\u0000"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files (a folder, a file or a glob) with a declared schema.

    Unquoted empty fields read as null and quoted empty fields as empty text.
    """
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["nullValue"] = _READ_NULL_MARKER
    return spark.read.options(**opts).option("mode", "FAILFAST").schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Stage checkpoint: overwrites ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def positional_json_lines(df: DataFrame, columns=("Name", "Review", "SkuInfo", "Date", "StarCount")) -> DataFrame:
    """``line``: a JSON array of the columns in order, non-ASCII left unescaped.

    Values are cast to ``variant`` so strings stay strings and integers stay
    integers inside one array.
    """
    arr = F.array(*[F.col(c).cast("variant") for c in columns])
    return df.select(F.to_json(arr).alias("line"))


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).text(path)
