"""Tests for graph algorithms, using small blocks to exercise cross-block processing."""

import numpy as np
import pytest

from tests.builders import make_df, tuples
from tests.compare import assert_same_rows, run_sql
from tripgap.operators import graphs, network
from tripgap.plans import sql
from tripgap.plans.inputs import Inputs


@pytest.mark.parametrize("block_edges", [150, graphs.MAX_EDGES_PER_BLOCK])
def test_connected_components_of_chain_star_and_disjoint_pairs(spark, block_edges):
    ids = (np.random.default_rng(0).permutation(1_000) * 2**52 - 2**61 + 1).tolist()
    chain = ids[:500]
    star = ids[500:900]
    pairs = list(zip(ids[900::2], ids[901::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *pairs,
        *pairs,
    ]
    expected = sorted(
        (vertex, min(component))
        for component in (chain, star, *pairs)
        for vertex in component
    )
    assert (
        tuples(
            graphs.connected_components(
                make_df(spark, "src bigint, dst bigint", edges), block_edges
            )
        )
        == expected
    )


@pytest.mark.parametrize("blocks", [1, 5])
def test_bounded_distances_match_floyd_warshall(spark, blocks):
    rng = np.random.default_rng(2)
    num_nodes = 60
    max_distance = 14.0
    edges = [
        (*rng.integers(0, num_nodes - 1, 2).tolist(), float(rng.integers(0, 6)))
        for _ in range(90)
    ]
    distances = np.where(np.eye(num_nodes), 0, np.inf)
    for a, b, length in edges:
        distances[a, b] = distances[b, a] = min(distances[a, b], length)
    for via in range(num_nodes):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via]])
    seeds = [(1, 0, 3.0), (1, 1, 0.5), (2, 2, 1.0), (2, num_nodes - 1, 2.0)]
    expected = {
        source: np.min(
            [
                distances[node] + seed_distance
                for seed_source, node, seed_distance in seeds
                if seed_source == source
            ],
            axis=0,
        )
        for source in (1, 2)
    }

    schema = (
        "source bigint, node bigint, next_node bigint, length double, locality bigint"
    )
    result_df = graphs.compute_bounded_distances(
        make_df(
            spark,
            schema,
            [(source, *edge, edge[0]) for source in (1, 2) for edge in edges],
        ),
        make_df(spark, "source bigint, node bigint, distance double", seeds),
        max_distance,
        blocks,
    )
    assert tuples(result_df) == [
        (source, node, distance)
        for source in expected
        for node, distance in enumerate(expected[source])
        if distance <= max_distance
    ]


def test_stationary_distribution_matches_linear_system_solution(spark):
    rng, num_vertices = np.random.default_rng(3), 12
    transition_probs = (
        rng.random((num_vertices, num_vertices))
        * (rng.random((num_vertices, num_vertices)) < 0.4)
        / num_vertices
    )
    transition_probs[0], restart_probs = (
        0,
        np.r_[rng.dirichlet(np.ones(num_vertices - 1)), 0],
    )
    expected_visits = np.linalg.solve(
        np.eye(num_vertices) - transition_probs.T, restart_probs
    )
    transitions = [
        (f"v{a:02}", f"v{b:02}", transition_probs[a, b])
        for a, b in zip(*transition_probs.nonzero())
    ]
    result_df = graphs.compute_stationary_distribution(
        make_df(spark, "src string, dst string, chance double", transitions),
        make_df(
            spark,
            "vertex string, chance double",
            [(f"v{vertex:02}", prob) for vertex, prob in enumerate(restart_probs)],
        ),
        tolerance=1e-13,
    )
    assert [prob for _, prob in tuples(result_df)] == pytest.approx(
        expected_visits / expected_visits.sum(), abs=1e-12
    )


def test_walkable_nodes_do_not_depend_on_block_size(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    walkable_df = network.find_walkable_nodes(
        inputs.street_steps, inputs.table("transit_hubs"), block_edges=400
    )
    assert_same_rows(
        walkable_df, run_sql(data_dir, sql.build_statement("hub_road_reach"))
    )
