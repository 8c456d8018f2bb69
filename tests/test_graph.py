"""Test the rating graph's k-cores and connected components against reference implementations."""

import random
from collections import defaultdict

from reelrank.operators import graph
from reelrank.plans.profiles import dense_rating_core, rating_graph_components
from reelrank.sources import schemas
from tests.support import collect_sorted_rows, valid_ratings


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for user, movie in edges:
        adjacency["user", user].add(("movie", movie))
        adjacency["movie", movie].add(("user", user))
    return adjacency


def reference_k_core(edges, min_degree):
    adjacency = build_adjacency_list(edges)
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node] & core) < min_degree
    }:
        core -= low_degree_nodes
    return sorted(
        (*node, len(adjacency[node]), len(adjacency[node] & core)) for node in core
    )


def reference_connected_components(edges):
    adjacency, rows = build_adjacency_list(edges), []
    while adjacency:
        component, frontier = set(), {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - component
        movie_ids = [node_id for side, node_id in component if side == "movie"]
        rows += [
            (*node, min(movie_ids), len(component) - len(movie_ids), len(movie_ids))
            for node in component
        ]
    return sorted(rows)


def load_edges(data_dir):
    ratings = valid_ratings(data_dir)
    return list(zip(ratings.user_id, ratings.movie_id))


def create_ratings_df(spark, edges):
    return spark.createDataFrame([(*edge, 3.0, 0) for edge in edges], schemas.RATINGS)


def test_k_core_matches_reference_on_edge_case_data(spark, odd_dir, both_plans):
    expected = reference_k_core(load_edges(odd_dir), 10)
    assert (
        expected and collect_sorted_rows(dense_rating_core(spark, odd_dir)) == expected
    )


def test_k_core_matches_reference_on_sample_data(spark, small_dir):
    assert collect_sorted_rows(dense_rating_core(spark, small_dir)) == reference_k_core(
        load_edges(small_dir), 10
    )


def test_k_core_iteratively_prunes_path_attached_to_cycle(spark):
    cycle_edges = [(0, 0), (0, -1), (-1, 0), (-1, -1)]
    path_edges = [(user, movie) for user in range(1, 7) for movie in (user - 1, user)]
    core_df = graph.compute_k_core(
        create_ratings_df(spark, cycle_edges + path_edges), 2
    )
    assert collect_sorted_rows(core_df) == reference_k_core(cycle_edges + path_edges, 2)
    assert graph.compute_k_core(create_ratings_df(spark, cycle_edges), 3).count() == 0


def test_components_match_reference_on_edge_case_data(spark, odd_dir, both_plans):
    assert collect_sorted_rows(
        rating_graph_components(spark, odd_dir)
    ) == reference_connected_components(load_edges(odd_dir))


def test_components_match_reference_on_sample_data(spark, small_dir):
    expected = reference_connected_components(load_edges(small_dir))
    assert collect_sorted_rows(rating_graph_components(spark, small_dir)) == expected


def test_components_match_reference_on_long_paths(spark, both_plans):
    movie_ids = random.Random(4).sample(range(5_000), 1_001)
    edges = [
        (user, movie_ids[user + offset])
        for user in range(1_000)
        for offset in (0, 1)
        if user != 300
    ]
    assert collect_sorted_rows(
        graph.find_connected_components(create_ratings_df(spark, edges))
    ) == reference_connected_components(edges)
