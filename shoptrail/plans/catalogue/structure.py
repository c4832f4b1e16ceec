"""Product communities and embeddings learned from the graph of consecutive product views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr

from shoptrail.functions.events import is_product_view
from shoptrail.operators.browsing import build_co_view_graph
from shoptrail.operators.propagation import (
    Graph,
    communities,
    compute_node_embeddings,
    random_vector,
)
from shoptrail.operators.skew import skew_join
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize


def detect_product_communities(events: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each viewed product's community id (the member with the highest weighted degree) and community size.

    A higher ``resolution`` gives smaller communities. A product with no co-views forms a singleton community.
    """
    labelled_nodes = communities(Graph(build_co_view_graph(events)), resolution)
    community_summary = labelled_nodes.groupBy("community").agg(
        expr(
            "min_by(node, (-CAST(in_weight AS decimal(30, 6)), node)) AS community_id"
        ),
        count("*").alias("community_size"),
    )
    members = skew_join(
        labelled_nodes,
        materialize(community_summary, "community-names"),
        ["community"],
        "community_size",
    )
    return (
        _get_viewed_products(events)
        .join(members.withColumnRenamed("node", "product_id"), "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(community_id, product_id) AS community_id",
            "coalesce(community_size, 1) AS community_size",
        )
    )


def build_product_embeddings(events: DataFrame, dimensions: int = 32) -> DataFrame:
    """Build a unit-norm ``embedding`` for each viewed product, so that dot products give cosine similarity.

    A product with no co-views falls back to a random vector, which is dissimilar to all others.
    """
    learned_embeddings = compute_node_embeddings(
        Graph(build_co_view_graph(events)), dimensions
    ).toDF("product_id", "learned")
    embedding = coalesce("learned", random_vector("product_id", dimensions)).alias(
        "embedding"
    )
    return (
        _get_viewed_products(events)
        .join(learned_embeddings, "product_id", "left")
        .select("product_id", embedding)
    )


def _get_viewed_products(events: DataFrame) -> DataFrame:
    return events.where(is_product_view()).select("product_id").distinct()


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into communities that the same visitors browse."""
    return detect_product_communities(read_events(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn product embeddings from view sequences within sessions, for similarity search and as model features."""
    return build_product_embeddings(read_events(spark, data_dir))
