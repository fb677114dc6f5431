"""Tests for dissolving zone polygons into their union."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from tests.builders import (
    box,
    make_zone_features,
    make_multi_polygon,
    make_point,
    polygon_contains,
    ring,
    ring_area,
)
from tests.compare import run_sql
from tripgap.jobs.zones import SERVICE_AREA_FILE, store_service_area
from tripgap.operators import dissolve, zones
from tripgap.plans import sql
from tripgap.sources.stored import StoredTable
from tripgap.sources.tables import read_table

# Each case is (input polygons, expected ring count per output polygon, expected total area).
DISSOLVE_CASES = {
    "neighbours": ([[box(0, 0, 1, 1)], [box(1, 0, 2, 1)[::-1]]], [1], 2),
    "copies": ([[box(0, 0, 1, 1)]] * 3, [1], 1),
    "overlap": ([[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]], [1], 7),
    "overlap along a side": ([[box(0, 0, 2, 1)], [box(1, 0, 3, 1)]], [1], 3),
    "part of a side shared": ([[box(0, 0, 1, 3)], [box(1, 1, 2, 2)]], [1], 4),
    "slanted side shared": (
        [[ring((0, 0), (3, 0), (3, 3))], [ring((1, 1), (2, 2), (1, 2))]],
        [1],
        5,
    ),
    "one within another": ([[box(0, 0, 3, 3)], [box(1, 1, 2, 2)]], [1], 9),
    "corners touch": ([[box(0, 0, 1, 1)], [box(1, 1, 2, 2)]], [1, 1], 2),
    "filled hole": ([[box(0, 0, 3, 3), box(1, 1, 2, 2)], [box(1, 1, 2, 2)]], [1], 9),
    "bridged hole": ([[box(0, 0, 5, 3), box(1, 1, 4, 2)], [box(2, 0, 3, 3)]], [3], 13),
    "holed island in a hole": (
        [[box(0, 0, 7, 7), box(1, 1, 6, 6)], [box(2, 2, 5, 5), box(3, 3, 4, 4)]],
        [2, 2],
        32,
    ),
    "hole touching the shell": (
        [[box(0, 0, 3, 1)], [box(0, 1, 1, 3)], [box(1, 2, 2, 3)], [box(2, 1, 3, 2)]],
        [2],
        7,
    ),
    "four around a gap": (
        [[box(1, 0, 2, 1)], [box(0, 1, 1, 2)], [box(1, 2, 2, 3)], [box(2, 1, 3, 2)]],
        [1] * 4,
        4,
    ),
}


def dissolve_polygons(spark, polygons: list) -> list:
    features_df = zones.filter_nonempty_features(
        make_zone_features(spark, [make_multi_polygon(polygon) for polygon in polygons])
    )
    return [row.polygon for row in dissolve.dissolve(features_df).collect()]


@pytest.fixture(scope="module")
def dissolved_scenes(spark):
    """Dissolve all cases in one run, spaced 0.1 degrees apart, and return the polygons by case name."""
    polygons = [
        [
            [[round(lng + case_index / 10, 9), lat] for lng, lat in points]
            for points in polygon
        ]
        for case_index, (case_polygons, _, _) in enumerate(DISSOLVE_CASES.values())
        for polygon in case_polygons
    ]
    polygons_by_case = {name: [] for name in DISSOLVE_CASES}
    for polygon in dissolve_polygons(spark, polygons):
        polygons_by_case[
            list(DISSOLVE_CASES)[int((polygon[0][0].lng + 74.01) * 10)]
        ].append(polygon)
    return polygons_by_case


@pytest.mark.parametrize("name", DISSOLVE_CASES)
def test_dissolve_returns_expected_rings_and_area(dissolved_scenes, name):
    _, ring_counts, area = DISSOLVE_CASES[name]
    polygons = dissolved_scenes[name]
    assert [len(polygon) for polygon in polygons] == ring_counts
    assert sum(
        ring_area(points) for polygon in polygons for points in polygon
    ) == pytest.approx(area * 1e-4)
    assert all(
        len(set(points)) == len(points) - 1 and points[0] == points[-1]
        for polygon in polygons
        for points in polygon
    )


@pytest.mark.parametrize("digits", [0, 5])
def test_union_of_random_triangles_preserves_coverage_without_overlaps(spark, digits):
    rng = np.random.default_rng(digits)
    vertices = (
        rng.uniform(0, 30, (150, 1, 2)) + rng.uniform(-3, 3, (150, 3, 2))
    ).round(digits)
    triangles = [[ring(*triangle)] for triangle in vertices.tolist()]
    union = dissolve_polygons(spark, triangles)
    for point in rng.uniform(-3, 33, (1_500, 2)):
        covered = any(
            polygon_contains(triangle, *make_point(*point)) for triangle in triangles
        )
        assert (
            sum(polygon_contains(polygon, *make_point(*point)) for polygon in union)
            == covered
        )


@pytest.mark.parametrize("noise", [1e-9, 1e-8])
def test_dissolve_tolerates_coordinate_noise_on_shared_edges(spark, noise):
    rng = np.random.default_rng(7)
    # Simulate imprecise coordinates by jittering each square of a sheared 10x10 grid independently.
    squares = [
        ring(
            (x + y / 3, y),
            (x + 1 + y / 3, y),
            (x + (y + 4) / 3, y + 1),
            (x + (y + 1) / 3, y + 1),
        )
        for x, y in np.ndindex(10, 10)
    ]
    jittered_squares = (
        np.array(squares)[:, :4] + rng.normal(0, noise, (100, 4, 2))
    ).tolist()
    union = dissolve_polygons(
        spark, [[vertices + vertices[:1]] for vertices in jittered_squares]
    )
    # A tiny but real gap can separate a square from all its neighbours, so the union may have several polygons.
    areas = [sum(map(ring_area, polygon)) for polygon in union]
    assert sum(areas) == pytest.approx(100e-4, rel=1e-5) and max(areas) > 95e-4
    for centroid in np.mean(jittered_squares, axis=1):
        assert sum(polygon_contains(polygon, *centroid) for polygon in union) == 1


def test_stored_service_area_matches_total_zone_area(spark, small_data_dir, tmp_path):
    output = StoredTable(spark, str(tmp_path))
    service_area = store_service_area(
        output, read_table(spark, small_data_dir, "zone_features")
    ).first()
    zone_areas = run_sql(small_data_dir, sql.build_statement("zone_centroids"))[
        "area_deg2"
    ].to_pylist()
    geojson = json.loads((Path(output.folder) / SERVICE_AREA_FILE).read_text())
    assert geojson == json.loads(
        service_area.geom_json
    ) and service_area.feature_count == len(zone_areas)
    assert len(geojson["coordinates"]) < len(zone_areas) / 10
    rings = [points for polygon in geojson["coordinates"] for points in polygon]
    assert sum(map(ring_area, rings)) == pytest.approx(service_area.area_deg2)
    assert service_area.area_deg2 == pytest.approx(math.fsum(zone_areas), rel=1e-9)
