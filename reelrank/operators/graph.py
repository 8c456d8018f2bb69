"""Algorithms on the bipartite user-movie graph, in which valid ratings form the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid
from reelrank.model import union_sides
from reelrank.operators.components import remap_nodes, find_component_roots
from reelrank.operators.history import to_bidirectional_edges
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize, release


def compute_k_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Compute the largest subgraph in which every node has at least ``min_degree`` edges.

    Returns ``side, id, n_links, n_core_links``. Nodes below the minimum degree are pruned
    iteratively. Each iteration only reads the edges and rewrites the much smaller degree table.
    """
    edges = materialize(ratings.filter(is_valid()).select(*USER_MOVIE_KEY).distinct())
    degrees = (
        to_bidirectional_edges(edges)
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_links"))
    )
    nodes = materialize(degrees.withColumn("n_core_links", F.col("n_links")))
    below_min_degree = F.col("n_core_links") < min_degree

    def count_removed_edges(side: str, pruned: DataFrame, other_side: str) -> DataFrame:
        join_key = f"{other_side}_id"
        pruned_ids = pruned.filter(F.col("side") == other_side).select(
            F.col("id").alias(join_key)
        )
        removed_edges = skew_join(edges, pruned_ids, join_key, "left_semi")
        return removed_edges.groupBy(F.col(f"{side}_id").alias("id")).agg(
            F.count("*").alias("n_lost")
        )

    while not nodes.filter(below_min_degree).isEmpty():
        pruned = materialize(nodes.filter(below_min_degree).select("side", "id"))
        decrements = union_sides(
            count_removed_edges("user", pruned, "movie"),
            count_removed_edges("movie", pruned, "user"),
        )
        new_degree = F.col("n_core_links") - F.coalesce("n_lost", F.lit(0))
        retained = nodes.filter(~below_min_degree).join(
            decrements, ["side", "id"], "left"
        )
        next_nodes = materialize(
            retained.withColumn("n_core_links", new_degree).drop("n_lost")
        )
        release(nodes, pruned)
        nodes = next_nodes
    return nodes


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return the connected components as ``side, id, component, n_users, n_movies``.

    ``component`` is the lowest movie id in the component. Each user is first contracted into their
    rated movie with the lowest id, which leaves a much smaller movie-only graph.
    """
    edges = ratings.filter(is_valid()).select(*USER_MOVIE_KEY)
    user_nodes = materialize(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    movie_edges = skew_join(edges, user_nodes, "user_id").selectExpr(
        "node AS a", "movie_id AS b"
    )
    movie_nodes = edges.selectExpr("movie_id AS id", "movie_id AS node").distinct()
    nodes = union_sides(user_nodes.withColumnRenamed("user_id", "id"), movie_nodes)
    nodes = materialize(remap_nodes(nodes, "node", find_component_roots(movie_edges)))

    is_movie = F.col("side") == "movie"
    component_stats = nodes.groupBy("node").agg(
        F.min(F.when(is_movie, F.col("id"))).alias("component"),
        F.count_if(~is_movie).alias("n_users"),
        F.count_if(is_movie).alias("n_movies"),
    )
    return skew_join(nodes, materialize(component_stats), "node").drop("node")
