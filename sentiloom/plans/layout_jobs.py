"""Jobs that lay review tables out for serving stores and read dumps back.

Exports write their layout below the session's shared folder (as Parquet or
JSON Lines) and return what was written, read back; imports read a dump
table and return typed rows, writing rejected records to a quarantine table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.functions import text as T
from sentiloom.functions.labels import sentiment
from sentiloom.operators import graph
from sentiloom.plans import inputs, model_jobs, page_jobs
from sentiloom.session import materialize, new_output_dir, read_table
from sentiloom.sources import layouts
from sentiloom.sources.keyed_store import DIFFERENT, KeyedStore
from sentiloom.sources.review_graph import ReviewGraph

log = logging.getLogger("sentiloom")

KV_NUM_ROWS = 10_000_000_000


def kv_export(spark: SparkSession, data_dir: str, prefix: str = "row",
              store: str | None = None) -> DataFrame:
    """Write ``row:i`` records of cleaned reviews; log how many were written.

    With ``store`` (a folder holding an earlier record table), the new
    records overwrite existing keys and all other keys are kept; the result
    goes to a new folder, so the earlier table stays intact.
    """
    records = layouts.kv_records(inputs.cleaned_reviews(spark, data_dir), prefix)
    path = new_output_dir(spark, "kv_records")
    records.write.parquet(path)
    written = spark.read.parquet(path)
    log.info("kv_export: %d records under prefix %r", written.count(), prefix)
    if store is not None:
        merged_path = new_output_dir(spark, "kv_store")
        layouts.upsert_records(spark.read.parquet(store), written).write.parquet(merged_path)
        log.info("kv_export: store updated at %s", merged_path)
    return written


def kv_import(spark: SparkSession, data_dir: str, num_rows: int = KV_NUM_ROWS) -> DataFrame:
    """Typed review rows from key-value records row:0 .. row:num_rows-1; non-object values are quarantined."""
    rows, quarantine = layouts.kv_import(read_table(spark, data_dir, "kv_records"), num_rows)
    quarantine.write.parquet(new_output_dir(spark, "kv_quarantine"))
    return rows


def document_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One JSON document per normalised review, in a document store at ``store`` (a new one by default).

    Inserting a review again replaces its document if anything in it changed;
    documents of other reviews stay.
    """
    normalised = inputs.normalized_reviews(spark, data_dir)
    documents = KeyedStore(spark, store or new_output_dir(spark, "review_documents"), "_id", layouts.DOCUMENT_SCHEMA, fmt="json")
    documents.merge(layouts.documents(normalised.withColumn("Sentiment", sentiment("StarCount"))), DIFFERENT)
    return documents.rows()


def repair_document_labels(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stored documents with their labels derived anew from the stars; the wrong ones are replaced in the store.

    The dump is loaded into the store at ``store`` (a new one by default) first;
    documents that it holds already stay as they are there.  Texts that aren't
    one JSON object are quarantined and stay as well.
    """
    documents = KeyedStore(spark, store or new_output_dir(spark, "document_store"), "doc_id", "doc_id STRING, body STRING")
    documents.merge(read_table(spark, data_dir, "review_documents"))
    relabelled, quarantine = layouts.relabelled_documents(documents.rows())
    quarantine.write.parquet(new_output_dir(spark, "document_quarantine"))
    relabelled = materialize(relabelled, "relabelled_documents")
    documents.merge(layouts.rewritten(relabelled), DIFFERENT)
    return relabelled.select("doc_id", "StarCount", "old_sentiment", "Sentiment", "changed")


def document_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed labelled reviews from a document dump; unparseable documents are quarantined."""
    rows, quarantine = layouts.document_import(read_table(spark, data_dir, "review_documents"))
    quarantine.write.parquet(new_output_dir(spark, "document_quarantine"))
    return rows


def wide_column_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of training rows, written in one pass as two tables (``split=train``, ``split=test``)."""
    rows, _ = model_jobs.training_set(spark, data_dir)
    base = new_output_dir(spark, "wide_cells")
    layouts.wide_cells(rows, keep=("split",)).write.partitionBy("split").parquet(base)
    return spark.read.parquet(base).drop("split")


def wide_column_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed training rows from wide-column cell versions, newest version per cell."""
    return layouts.wide_import(read_table(spark, data_dir, "wide_cells"))


def graph_build(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the normalised reviews into the graph at ``store`` (a new one by default).

    Returns each review vertex with the product it points to.
    """
    stored = ReviewGraph(spark, store or new_output_dir(spark, "review_graph"))
    stored.merge(inputs.normalized_reviews(spark, data_dir))
    return stored.linked_reviews()


def graph_merge_pages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the reviews of the newest page fetches into the graph of all exported reviews.

    Per product: its reviews from exports and those that pages added.  With ``store``,
    a graph that exists there is merged into, and nothing is added twice.
    """
    stored = ReviewGraph(spark, store or new_output_dir(spark, "review_graph"))
    stored.merge(inputs.normalized_reviews(spark, data_dir))
    stored.merge(page_jobs.normalized_page_reviews(spark, data_dir))
    return stored.product_reviews()


def graph_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the review graph per label (Product, Review), counted without storing the graph."""
    products, vertices, _ = graph.build_graph(inputs.normalized_reviews(spark, data_dir))
    return graph.node_counts(products, vertices)


def graph_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows recovered from the graph by a one-hop review -> product match."""
    return graph.flatten(*graph.build_graph(inputs.normalized_reviews(spark, data_dir)))


def reviewer_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the reviewer-variant graph of cleaned reviews."""
    cleaned = inputs.cleaned_reviews(spark, data_dir)
    sku = T.normalize_sku("SkuInfo")
    links = cleaned.filter(F.col("Name").isNotNull()).select(
        F.concat(F.lit("r:"), F.col("Name")).alias("src"), sku.alias("sku"))
    links = links.filter(F.col("sku").isNotNull() & (F.col("sku") != "")).select(
        "src", F.concat(F.lit("p:"), F.col("sku")).alias("dst")).distinct()
    return graph.connected_components(links, "src", "dst")
