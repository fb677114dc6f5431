"""Tests for spatial joins of streets with cells, zones and points."""

import math

import numpy as np
import pytest

from tests.builders import (
    CELL_A,
    CELL_B,
    box,
    make_zone_features,
    make_df,
    great_circle_m,
    make_multi_polygon,
    make_point,
    streets,
    tuples,
)
from tests.compare import assert_same_rows, run_sql
from tripgap import runtime
from tripgap.jobs.serving import update_road_counts
from tripgap.operators import grid, nearby, nearest, roads, zones
from tripgap.plans import sql
from tripgap.plans.registry import get_all_queries
from tripgap.sources.stored import StoredTable


@pytest.fixture(scope="module")
def cell(spark):
    return make_df(spark, "h3_cell string", [(CELL_A,)])


@pytest.fixture(scope="module")
def hexagon(cell):
    return grid.add_lattice_ring(grid.add_centres(cell)).first()


def test_street_intersects_cell_if_they_share_any_point(spark, cell, hexagon):
    x, y = hexagon.lng, hexagon.lat
    top = max(hexagon.ring, key=lambda vertex: vertex.lat)
    max_lng = max(vertex.lng for vertex in hexagon.ring)
    intersecting = [
        [(x, y), (x + 1e-4, y)],
        [(x, y), (x, y)],
        [(x - 0.1, y), (x + 0.1, y), (x - 0.1, y + 1e-3)],
        [(x, y - 0.1), (x, y + 0.1)],
        [top, (top.lng, top.lat + 0.01)],
        [(x - 30, y - 20), (x + 30, y + 20)],
    ]
    disjoint = [
        [(max_lng, top.lat), (max_lng - 1e-4, top.lat - 1e-4)],
        [(top.lng - 0.01, top.lat + 1e-9), (top.lng + 0.01, top.lat + 1e-9)],
        [(1e300, 5.0), (-1e300, 5.0)],
        [(1.7e308, 1.7e308), (-1.7e308, 1.7e308)],
    ]
    joined_df = roads.join_segments_to_cells(
        cell, streets(spark, intersecting + disjoint)
    )
    assert {row.osm_id for row in joined_df.collect()} == set(range(len(intersecting)))
    assert tuples(roads.road_counts(cell, streets(spark, intersecting + disjoint))) == [
        (CELL_A, len(intersecting))
    ]


def test_retraced_segment_is_clipped_to_cell_and_counted_twice(spark, cell, hexagon):
    centre = np.array([hexagon.lng, hexagon.lat])
    vertex = np.array(hexagon.ring[0])
    retraced_line = [centre, centre + 3 * (vertex - centre), centre]
    density = roads.compute_road_density(cell, streets(spark, [retraced_line])).first()
    assert density.road_km == pytest.approx(
        2 * great_circle_m(centre, vertex) / 1_000, rel=1e-9
    )


def test_update_road_counts_adds_column_and_overwrites_stale_counts(
    spark, hexagon, tmp_path
):
    revenue_table = StoredTable(spark, str(tmp_path))
    revenue_table.replace(make_df(spark, "h3_cell string", [(CELL_A,), (CELL_B,)]))
    assert tuples(
        update_road_counts(revenue_table, streets(spark, [hexagon.ring]))
    ) == [(CELL_A, 1), (CELL_B, 0)]
    assert tuples(update_road_counts(revenue_table, streets(spark, []))) == [
        (CELL_A, 0),
        (CELL_B, 0),
    ]


def test_streets_are_clipped_at_zone_boundaries_and_holes(spark):
    geometries = [
        make_multi_polygon([box(0, 0, 4, 4), box(1, 1, 3, 3)], [box(9, 0, 10, 4)]),
        make_multi_polygon([box(4, 0, 8, 4)[::-1]]),
    ]
    lines = [
        [(-1, 2), (11, 2)],
        [(4, -1), (4, 5)],
        [(8, 4), (8.5, 5)],
        [(5, 1), (6, 1), (6, 1), (5, 1)],
        [(-1, -1), (2, 2)],
    ]
    clipped_df = roads.clip_to_zones(
        streets(spark, [[make_point(*point) for point in line] for line in lines]),
        zones.distinct_zones(make_zone_features(spark, geometries)),
    )

    def approx_length_m(*segments):
        return pytest.approx(
            sum(
                great_circle_m(make_point(*start), make_point(*end))
                for start, end in segments
            ),
            rel=1e-10,
        )

    assert tuples(clipped_df, "osm_id", "location_id", "inside_m") == [
        (0, 1, approx_length_m(((0, 2), (1, 2)), ((3, 2), (4, 2)), ((9, 2), (10, 2)))),
        (0, 2, approx_length_m(((4, 2), (8, 2)))),
        (1, 1, approx_length_m(((4, 0), (4, 4)))),
        (1, 2, approx_length_m(((4, 0), (4, 4)))),
        (3, 2, approx_length_m(((5, 1), (6, 1)), ((5, 1), (6, 1)))),
        (4, 1, approx_length_m(((0, 0), (1, 1)))),
    ]


def planar_distance_m(point, line) -> float:
    vertices = (
        (np.array(line) - point)
        * [math.cos(math.radians(point[1])), 1]
        * math.radians(6_371_008.8)
    )
    starts = vertices[:-1]
    deltas = np.diff(vertices, axis=0)
    fractions = np.clip(
        -(starts * deltas).sum(axis=1) / np.maximum((deltas**2).sum(axis=1), 1e-300),
        0,
        1,
    )
    return np.hypot(*(starts + deltas * fractions[:, None]).T).min()


def test_finds_nearest_street_at_any_distance(spark):
    rng = np.random.default_rng(1)
    dense_lines = (
        rng.normal(make_point(0, 0), 0.003, (60, 1, 2))
        + rng.normal(0, 5e-4, (60, 3, 2))
    ).tolist()
    lines = [
        *dense_lines,
        [make_point(-40, 9), make_point(40, 12)],
        [make_point(30, -30)] * 2,
        [(20.0, -30.0), (21.0, -30.0)],
        dense_lines[0],
    ]
    points = [
        *rng.normal(make_point(0, 0), [[0.004]] * 30 + [[0.3]] * 30).tolist(),
        dense_lines[0][1],
        [170.0, -70.0],
    ]
    points_df = make_df(
        spark,
        "spot int, lng double, lat double",
        [(i, *point) for i, point in enumerate(points)],
    )
    actual = tuples(
        nearest.find_nearest_streets(points_df, "spot", streets(spark, lines)),
        "spot",
        "osm_id",
        "distance_m",
    )
    distances = np.array(
        [[planar_distance_m(point, line) for line in lines] for point in points]
    )
    is_nearest = distances <= distances.min(axis=1, keepdims=True) + 0.001
    assert [row[1] for row in actual] == is_nearest.argmax(axis=1).tolist()
    assert [row[2] for row in actual] == pytest.approx(distances.min(axis=1), abs=1e-6)


def test_hub_catchments_match_on_cell_centre_and_report_distance_to_boundary(
    spark, hexagon
):
    def north_of_centre(metres):
        return hexagon.lng, hexagon.lat + math.degrees(metres / 6_371_008.8)

    points = [
        north_of_centre(50),
        north_of_centre(799.9),
        north_of_centre(800.1),
        (None, 40.7),
        (math.nan, 40.7),
    ]
    points.append((hexagon.lng + 360, hexagon.lat))
    hubs_df = make_df(
        spark,
        "transit_hubs",
        [(hub_id, "Pier", *point) for hub_id, point in enumerate(points)],
    )
    schema = "h3_cell string, zone_name string, borough string, zone_status string, estimated_revenue_loss_usd double"
    catchments_df = nearby.hub_catchment(
        make_df(spark, schema, [(CELL_A, None, None, "UNDERSUPPLIED", 2.5)]), hubs_df
    )
    to_boundary_m = round(planar_distance_m(points[1], hexagon.ring))
    assert tuples(catchments_df, "hub_id", "revenue_loss", "distance_meters") == [
        (0, 3, 0),
        (1, 3, to_boundary_m),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "road_length_density",
        "streets_clipped_to_zones",
        "hub_catchment",
        "road_components",
    ],
)
def test_results_match_reference_sql_when_inputs_exceed_broadcast_limits(
    spark, small_data_dir, monkeypatch, name
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_FILE_BYTES", 0)
    assert_same_rows(
        get_all_queries()[name](spark, small_data_dir),
        run_sql(small_data_dir, sql.build_statement(name)),
    )
