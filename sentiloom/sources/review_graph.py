"""The review graph as stored tables of products, reviews and edges, merged into in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sentiloom.sources.keyed_store import KeyedStore


class ReviewGraph:
    """Below ``root``: products by variant text; reviews and their edges by a vertex name.

    A review from an export is named by its id, one from a page by page and position, so
    merging either again adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.products = KeyedStore(spark, f"{root}/products", "skuInfo", "skuInfo STRING")
        self.reviews = KeyedStore(spark, f"{root}/reviews", "vertex", (
            "vertex STRING, review_id BIGINT, page_id BIGINT, position INT, name STRING, review STRING, starcount INT, date DATE"))
        self.edges = KeyedStore(spark, f"{root}/edges", "vertex", "vertex STRING, from_page BOOLEAN, skuInfo STRING")

    def merge(self, reviews: DataFrame) -> None:
        """Merge normalised reviews, whose ``review_id`` is a number, or a struct of ``page_id`` and ``position``.

        A product exists for every variant; a review and its edge for every row with
        both text and variant.
        """
        from_page = isinstance(reviews.schema["review_id"].dataType, StructType)
        self.products.merge(reviews.filter("SkuInfo is not null").select(F.col("SkuInfo").alias("skuInfo")))
        if from_page:
            vertex = F.concat_ws(":", F.lit("page"), "review_id.page_id", "review_id.position")
            ids = {"review_id": F.lit(None).cast("long"), "page_id": F.col("review_id.page_id"), "position": F.col("review_id.position")}
        else:
            vertex = F.concat_ws(":", F.lit("review"), "review_id")
            ids = {"review_id": F.col("review_id"), "page_id": F.lit(None).cast("long"), "position": F.lit(None).cast("int")}
        linked = reviews.filter("Review is not null and SkuInfo is not null")
        self.reviews.merge(linked.select(
            vertex.alias("vertex"), *[value.alias(name) for name, value in ids.items()], F.col("Name").alias("name"),
            F.col("Review").alias("review"), F.col("StarCount").cast("int").alias("starcount"), F.col("Date").alias("date")))
        self.edges.merge(linked.select(vertex.alias("vertex"), F.lit(from_page).alias("from_page"), F.col("SkuInfo").alias("skuInfo")))

    def linked_reviews(self) -> DataFrame:
        """Each review from an export, with the product that it points to."""
        return self.reviews.rows().filter("review_id is not null").join(self.edges.rows().select("vertex", "skuInfo"), "vertex").select(
            "review_id", "name", "review", "starcount", "date", "skuInfo")

    def product_reviews(self) -> DataFrame:
        """For each product, how many reviews point to it from exports and from pages."""
        counts = self.edges.rows().groupBy("skuInfo").agg(
            F.count_if(~F.col("from_page")).alias("existing_reviews"), F.count_if("from_page").alias("added_reviews"))
        return self.products.rows().join(counts, "skuInfo", "left").na.fill(0, ["existing_reviews", "added_reviews"])
