"""Which saved model is current, recorded where every session with the same shared folder finds it."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sentiloom.session import path_exists, shared_dir

_ENTRIES = "name STRING, model_dir STRING, published_at TIMESTAMP"


def _root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/sentiloom/models"


def publish_model(spark: SparkSession, name: str, model_dir: str) -> None:
    """Make the model saved at ``model_dir`` the current one of ``name``."""
    spark.range(1).select(F.lit(name).alias("name"), F.lit(model_dir).alias("model_dir"), F.current_timestamp().alias(
        "published_at")).write.mode("append").parquet(_root(spark))


def current_model(spark: SparkSession, name: str) -> str | None:
    """Where the newest model of ``name`` that still exists is saved, if there is one."""
    if not path_exists(spark, _root(spark)):
        return None
    entries = spark.read.schema(_ENTRIES).parquet(_root(spark)).filter(F.col("name") == name).orderBy(F.desc("published_at"))
    return next((r["model_dir"] for r in entries.toLocalIterator() if path_exists(spark, r["model_dir"])), None)
