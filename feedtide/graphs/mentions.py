"""PageRank and connected components of the user mention graph. Usernames are matched exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
)

from feedtide.functions.text import mentioned_names
from feedtide.graphs.components import connected_components
from feedtide.graphs.pagerank import pagerank
from feedtide.operators.joins import salted_join_group_stats
from feedtide.operators.posts import filter_authored_posts
from feedtide.storage.scratch import materialize


def influence(posts: DataFrame) -> DataFrame:
    """Return each user's PageRank, weighted by post count, and the number of authors who mention them."""
    edges = (
        _mention_edges(posts)
        .groupBy("source", "target")
        .agg(count_distinct("post_id").alias("weight"))
    )
    return pagerank(edges).withColumnsRenamed(
        {"node": "username", "in_degree": "mentioned_by"}
    )


def mutual_mention_components(posts: DataFrame) -> DataFrame:
    """Return the groups of users connected by mutual mentions, each labelled with its minimum username."""
    mutual_edges = materialize(
        _mention_edges(posts)
        .groupBy(
            least("source", "target").alias("a"),
            greatest("source", "target").alias("b"),
        )
        .agg(
            bool_or(col("source") < col("target")).alias("forth"),
            bool_or(col("source") > col("target")).alias("back"),
        )
        .filter(col("forth") & col("back"))
        .select("a", "b"),
        "mutual-mentions",
    )
    partner_counts = (
        mutual_edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("partners"))
    )
    components = connected_components(mutual_edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    enriched = salted_join_group_stats(
        components.join(partner_counts, "node"),
        component_stats,
        "component",
        size="group_size",
        spread_by="node",
    )
    return enriched.select(
        col("node").alias("username"), "partners", "group_name", "group_size"
    )


def _mention_edges(posts: DataFrame) -> DataFrame:
    return (
        filter_authored_posts(posts)
        .select(
            "post_id",
            col("username").alias("source"),
            explode(mentioned_names("content")).alias("target"),
        )
        .filter(col("source") != col("target"))
    )
