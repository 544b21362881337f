"""The review graph as vertex and edge tables, and connected components.

Products are keyed by their variant text (so merging by text is a key
equality), reviews by ``review_id``; edges run from a review to the product
of its variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions.dates import format_date
from sentiloom.operators.skew import join_groups
from sentiloom.session import materialize


def build_graph(reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(products, review vertices, edges) from normalised reviews.

    A product exists for every distinct non-null variant; a review vertex
    (and its edge) for every row with both text and variant -- equal texts
    still make separate vertices.
    """
    products = reviews.filter(F.col("SkuInfo").isNotNull()).select(F.col("SkuInfo").alias("skuInfo")).distinct()
    linked = reviews.filter(F.col("Review").isNotNull() & F.col("SkuInfo").isNotNull())
    vertices = linked.select(
        "review_id", F.col("Name").alias("name"), F.col("Review").alias("review"),
        F.col("StarCount").alias("starcount"), F.col("Date").alias("date"),
    )
    edges = linked.select("review_id", F.col("SkuInfo").alias("skuInfo"))
    return products, vertices, edges


def node_counts(products: DataFrame, vertices: DataFrame) -> DataFrame:
    return products.agg(F.lit("Product").alias("label"), F.count("*").alias("count")).unionByName(
        vertices.agg(F.lit("Review").alias("label"), F.count("*").alias("count")))


def flatten(products: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One-hop match review -> product, as review rows with ISO date text."""
    matched = vertices.join(edges, "review_id", "inner").join(products, "skuInfo", "inner")
    return matched.select(
        "review_id", F.col("name").alias("Name"), F.col("review").alias("Review"),
        F.col("skuInfo").alias("SkuInfo"), format_date("date").alias("Date"),
        F.col("starcount").alias("StarCount"),
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): each node with the smallest node of its component.

    The graph is contracted: in every round each node joins the one of lowest random
    rank among itself and its neighbours, and only edges between joined nodes go on.
    A star is one node after two rounds, and a path shrinks by a constant factor, so
    there are few rounds and each is smaller than the last.  Then the joined nodes
    are followed back from the last round to the first.  Hubs and giant
    components are spread over all tasks.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a is not null and b is not null")
    left = materialize(_undirected(pairs), "component_edges")
    rounds = []
    while count := left.count():
        ends = left.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = F.min(F.struct(F.xxhash64("b"), "b"))
        own = F.struct(F.xxhash64("a"), F.col("a").alias("b"))
        joined = materialize(ends.groupBy("a").agg(lowest.alias("_near"), F.count("*").alias("degree")).select(
            F.col("a").alias("node"), F.least("_near", own)["b"].alias("joins"), "degree"), "joined_nodes")
        rounds.append(joined)
        for end, other in (("a", "b"), ("b", "a")):
            left = join_groups(left, joined.select(F.col("node").alias(end), F.col("joins").alias(f"_{end}"), "degree"),
                               end, "degree", other, total=2 * count).drop("degree")
        left = materialize(_undirected(left.select(F.col("_a").alias("a"), F.col("_b").alias("b")).filter("a <> b")), "component_edges")

    found = pairs.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    for joined in reversed(rounds):
        members = joined.groupBy("joins").agg(F.count("*").alias("members"))
        roots = materialize(members.join(found.withColumnRenamed("node", "joins"), "joins", "left").select(
            "joins", "members", F.coalesce("root", "joins").alias("root")), "component_roots")
        found = join_groups(joined.select("node", "joins"), roots, "joins", "members", "node", total=joined.count()).select("node", "root")
    found = materialize(found, "component_roots")
    components = materialize(found.groupBy("root").agg(F.min("node").alias("component"), F.count("*").alias("members")), "components")
    return join_groups(found, components, "root", "members", "node", total=found.count()).select("node", "component")


def _undirected(pairs: DataFrame) -> DataFrame:
    """Each edge once, whichever way and however often it is given."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
