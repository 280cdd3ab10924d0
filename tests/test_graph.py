"""Test the iterative graph algorithms against in-memory reference solutions."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from reelkin.operators import consensus, structure
from reelkin.operators.buckets import BucketedTable
from reelkin.sources.workspace import new_work_folder, scratch_scope
from tests.helpers import TRIPLES_SCHEMA, make_df, random_triples, collect_sorted

ISOLATED_RATINGS = [("17", 900, 4.0), ("island", 900, 2.0), ("alone", 901, 3.7)]


def build_matrices(triples):
    users, movies = (sorted({triple[side] for triple in triples}) for side in (0, 1))
    edges, ratings = np.zeros((2, len(users), len(movies)))
    for user, movie, rating in triples:
        cell = users.index(user), movies.index(movie)
        edges[cell], ratings[cell] = 1, rating
    adjacency = np.block(
        [[np.zeros((len(users),) * 2), edges], [edges.T, np.zeros((len(movies),) * 2)]]
    )
    return users, movies, edges, ratings, adjacency


@pytest.fixture
def triples():
    return [
        t for t in random_triples(4, users=40, movies=30, count=130) if t[0] != "17"
    ] + ISOLATED_RATINGS


def test_connected_components_with_long_path(spark, triples, any_limits):
    path = [
        (f"step {i}", 1000 + i + offset, 1.0) for i in range(150) for offset in (0, 1)
    ]
    components = []
    for user, movie, _ in triples + path:
        to_merge = [
            component
            for component in components
            if user in component or movie in component
        ]
        components = [
            component for component in components if component not in to_merge
        ]
        components.append({user, movie}.union(*to_merge))
    expected = []
    for component in components:
        users = {node for node in component if isinstance(node, str)}
        expected += [
            (user, min(component - users), len(users), len(component - users))
            for user in users
        ]
    edges = make_df(spark, triples + path, TRIPLES_SCHEMA).drop("rating")
    assert collect_sorted(structure.connected_components(edges)) == sorted(expected)


def test_k_core_matches_iterative_pruning(spark, any_limits):
    triples = random_triples(6, users=40, movies=36, count=210)
    core, n_iterations = triples, 0
    while True:
        degrees = Counter(node for triple in core for node in triple[:2])
        remaining = [
            triple for triple in core if min(map(degrees.get, triple[:2])) >= 5
        ]
        if remaining == core:
            break
        core, n_iterations = remaining, n_iterations + 1
    assert core and n_iterations > 3
    assert collect_sorted(
        structure.bipartite_k_core(make_df(spark, triples, TRIPLES_SCHEMA))
    ) == sorted(core)


def test_k_core_looks_up_only_edges_of_removed_nodes(spark, monkeypatch):
    rows_for, edge_counts = BucketedTable.rows_for, []

    def spy_rows_for(table, keys):
        edge_counts.append(rows_for(table, keys).count())
        return rows_for(table, keys)

    monkeypatch.setattr(BucketedTable, "rows_for", spy_rows_for)
    core = [(f"core{user}", movie, 4.0) for user in range(20) for movie in range(20)]
    chain = [(f"chain{n}", 19 + n + step, 3.0) for n in range(4) for step in (0, 1)]
    assert collect_sorted(
        structure.bipartite_k_core(make_df(spark, core + chain, TRIPLES_SCHEMA), 2, 2)
    ) == sorted(core)
    assert len(edge_counts) >= len(chain) - 1 and sum(edge_counts) <= 2 * len(chain)


def test_pagerank_matches_stationary_distribution(spark, triples, any_limits):
    users, movies, edges, _, adjacency = build_matrices(triples)
    coefficients = np.eye(len(adjacency)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(coefficients), 0.15))[
        len(users) :
    ]
    actual = collect_sorted(
        structure.movie_pagerank(make_df(spark, triples, TRIPLES_SCHEMA).drop("rating"))
    )
    assert [row[:2] for row in actual] == list(zip(movies, edges.sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("shift", [0.0, -3.0])
def test_baselines_match_ridge_solution_even_near_zero(spark, triples, shift):
    triples = [(user, movie, rating + shift) for user, movie, rating in triples]
    users, movies, edges, ratings, adjacency = build_matrices(triples)
    mean = ratings.sum() / edges.sum()
    degrees = adjacency.sum(axis=0)
    residuals = ratings - mean * edges
    rhs = np.concatenate([residuals.sum(axis=1), residuals.sum(axis=0)])
    baselines = mean + np.linalg.solve(adjacency + np.diag(degrees + 5), rhs)
    nodes = [("user", user) for user in users] + [
        ("movie", str(movie)) for movie in movies
    ]
    expected = [
        (*node, degree, pytest.approx(baseline, rel=1e-3))
        for node, degree, baseline in sorted(zip(nodes, degrees, baselines))
    ]
    assert (
        collect_sorted(
            consensus.fit_rating_baselines(make_df(spark, triples, TRIPLES_SCHEMA))
        )
        == expected
    )


def test_reputation_weighted_averages(spark, triples, any_limits):
    users, movies, edges, ratings, _ = build_matrices(triples)
    weights = np.ones(len(users))
    for _ in range(10):
        weighted_means = (weights @ ratings) / (weights @ edges)
        weights = 1 / (
            0.5
            + (edges * (ratings - weighted_means) ** 2).sum(axis=1) / edges.sum(axis=1)
        )
    actual = collect_sorted(
        consensus.compute_reputation_weighted_averages(
            make_df(spark, triples, TRIPLES_SCHEMA)
        )
    )
    assert [row[:2] for row in actual] == list(zip(movies, edges.sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(
        ratings.sum(axis=0) / edges.sum(axis=0)
    )
    assert [row[3] for row in actual] == pytest.approx(weighted_means, rel=1e-10)
    assert (901, 1, 3.7, 3.7) in actual


def test_pagerank_releases_intermediate_tables(spark, triples):
    with scratch_scope(spark):
        scope_dir = Path(urlparse(new_work_folder(spark, "probe")).path).parent
        structure.movie_pagerank(
            make_df(spark, triples, TRIPLES_SCHEMA).drop("rating"), tolerance=1e-7
        )
        assert len(list(scope_dir.iterdir())) == 2
