"""Tests on a small synthetic network: a main road, a side street, a loop, a footpath and a disconnected street."""

import pytest

from tests.builders import (
    CELL_A,
    CELL_B,
    CELL_C,
    make_df,
    great_circle_m,
    make_point,
    tuples,
)
from tripgap.operators import grid, network, streets

NODE_COORDINATES = {
    node: make_point(x / 100, y / 100)
    for node, (x, y) in enumerate([(0, 0), (1, 0), (2, 0), (3, 0), (1, 1), (4, 1)])
}
NODE_COORDINATES |= {
    6: make_point(0.04, -0.01),
    7: NODE_COORDINATES[2],
    8: make_point(0.02, -0.02),
    9: [-80.0, 40.7],
    10: [-80.1, 40.7],
}
WAYS = {
    1: ({"highway": "primary", "maxspeed": "30 mph"}, [0, 1, 2, 2, 3]),
    2: ({"highway": "residential", "oneway": "yes", "maxspeed": "36"}, [1, 4]),
    3: ({"highway": "residential", "oneway": "-1", "maxspeed": "walk"}, [3, 5, 6, 3]),
    4: ({"highway": "residential"}, [7, 8]),
    5: ({"highway": "footway"}, [2, 8]),
    6: ({"highway": "primary"}, [2, 99, 8]),
    7: ({"highway": "primary"}, [2, 7]),
    8: ({"highway": "primary"}, [9, 10]),
    9: ({"highway": "primary"}, []),
    10: (None, [0, 1]),
}


@pytest.fixture(scope="module")
def extract(spark):
    """Return the ways, way nodes and nodes. Node sequence numbers have gaps, which must not split a street."""
    way_nodes = [
        (way, 10 * position, node)
        for way, (_, path) in WAYS.items()
        for position, node in enumerate(path)
    ]
    return (
        make_df(spark, "map_ways", [(way, tags) for way, (tags, _) in WAYS.items()]),
        make_df(spark, "way_nodes", way_nodes),
        make_df(
            spark,
            "map_nodes",
            [(node, *coords) for node, coords in NODE_COORDINATES.items()],
        ),
    )


@pytest.fixture(scope="module", params=[4, 25, network.STRETCH_NODES])
def steps(extract, request):
    """Return the street edges. The smallest `stretch_nodes` puts each node in its own chunk and leaves some empty."""
    return network.street_steps(
        streets.extract_streets(*extract), *extract[1:], stretch_nodes=request.param
    )


def path_length_m(*nodes: int) -> float:
    return sum(
        great_circle_m(NODE_COORDINATES[start], NODE_COORDINATES[end])
        for start, end in zip(nodes, nodes[1:])
    )


def test_every_way_has_exactly_one_outcome(extract):
    assert tuples(streets.street_funnel(*extract)) == [
        ("footway", "not_drivable", 1),
        *[
            ("primary", outcome, 1)
            for outcome in (
                "extracted",
                "missing_node",
                "no_nodes",
                "outside_box",
                "single_point",
            )
        ],
        ("residential", "extracted", 3),
        (None, "not_drivable", 1),
    ]


def test_components_connect_only_through_nodes_shared_by_extracted_streets(extract):
    components_df = network.road_components(
        streets.extract_streets(*extract), extract[1]
    )
    assert tuples(components_df) == [
        (1, 1, 3, True),
        (2, 1, 3, True),
        (3, 1, 3, True),
        (4, 4, 1, False),
    ]


def test_walking_search_starts_near_hub_and_ignores_one_way_rules(spark, steps):
    hubs_df = make_df(
        spark,
        "transit_hubs",
        [
            (1, "Pier", *NODE_COORDINATES[4]),
            (2, "Far", *make_point(5, 5)),
            (3, "Nowhere", None, None),
        ],
    )
    reachable_df = network.find_walkable_nodes(
        steps, hubs_df, radius_m=path_length_m(4, 1, 2) + 1, entry_m=1
    )
    paths = [(4, 1, 0), (4, 1), (4, 1, 2), (4,)]
    assert tuples(reachable_df) == [
        (1, path[-1], pytest.approx(path_length_m(*path))) for path in paths
    ]


def test_streets_are_split_into_blocks_at_junctions(extract, steps):
    blocks_df = network.split_street_blocks(steps, extract[0], default_limit_kmh=18.0)
    assert tuples(
        blocks_df, "osm_id", "block_no", "from_node", "to_node", "direction", "drive_s"
    ) == [
        (1, 0, 0, 1, "both", pytest.approx(path_length_m(0, 1) / 13.4112)),
        (1, 1, 1, 3, "both", pytest.approx(path_length_m(1, 2, 3) / 13.4112)),
        (2, 0, 1, 4, "forward", pytest.approx(path_length_m(1, 4) / 10)),
        (3, 0, 3, 3, "backward", pytest.approx(path_length_m(3, 5, 6, 3) / 5)),
        (4, 0, 7, 8, "both", pytest.approx(path_length_m(7, 8) / 5)),
    ]


def test_blocks_split_at_self_intersections_and_respect_implied_one_way(spark):
    directions = [
        ({"highway": "primary"}, "both"),
        ({"highway": "primary", "junction": "roundabout"}, "forward"),
        ({"highway": "motorway"}, "forward"),
        ({"highway": "motorway", "oneway": "no"}, "both"),
        ({"highway": "motorway", "oneway": "-1"}, "backward"),
    ]
    ways_df = make_df(
        spark, "map_ways", [(way, tags) for way, (tags, _) in enumerate(directions)]
    )
    way_nodes = [
        (way, i * 1_500, 10 * way + node)
        for way in range(5)
        for i, node in enumerate([0, 1, 2, 4, 1])
    ]
    nodes_df = make_df(
        spark,
        "map_nodes",
        [
            (10 * way + node, *NODE_COORDINATES[node])
            for way in range(5)
            for node in range(5)
        ],
    )
    blocks_df = network.split_street_blocks(
        network.street_steps(ways_df, make_df(spark, "way_nodes", way_nodes), nodes_df),
        ways_df,
    )
    assert tuples(
        blocks_df, "osm_id", "block_no", "from_node", "to_node", "direction", "length_m"
    ) == [
        (
            way,
            block_no,
            10 * way + path[0],
            10 * way + 1,
            direction,
            pytest.approx(path_length_m(*path)),
        )
        for way, (_, direction) in enumerate(directions)
        for block_no, path in enumerate([(0, 1), (1, 2, 4, 1)])
    ]


def test_junctions_and_dead_ends_are_classified_by_distinct_neighbour_count(steps):
    density_df = network.compute_junction_density(steps)
    assert tuples(density_df, "junctions", "dead_ends", "mean_junction_arms") == [
        (2, 4, 3.0)
    ]


@pytest.mark.parametrize(
    "one_way, reaches", [("yes", True), ("-1", False), ("no", True)]
)
def test_drivable_surplus_respects_one_way_rules(spark, one_way, reaches):
    schema = "h3_cell string, total_demand_trips bigint, total_supply_trips bigint"
    totals_df = make_df(
        spark, schema, [(CELL_A, 500, 100), (CELL_B, 0, 300), (CELL_C, 0, 100)]
    )
    centres = {
        row.h3_cell: (row.lng, row.lat) for row in grid.add_centres(totals_df).collect()
    }
    nodes_df = make_df(
        spark,
        "map_nodes",
        [(0, *centres[CELL_C]), (1, *centres[CELL_B]), (2, *centres[CELL_A])],
    )
    ways_df = make_df(spark, "map_ways", [(1, {"highway": "trunk", "oneway": one_way})])
    edges_df = network.street_steps(
        ways_df,
        make_df(spark, "way_nodes", [(1, node, node) for node in range(3)]),
        nodes_df,
    )
    drive_m = great_circle_m(centres[CELL_B], centres[CELL_A])
    surplus_df = network.find_drivable_surplus(
        totals_df, edges_df, ways_df, limit_m=drive_m + 1
    )
    assert (
        tuples(surplus_df) == [(CELL_B, CELL_A, 300, pytest.approx(drive_m))] * reaches
    )
