"""Tests for zone files, centroids, the zone-to-cell lookup and zone/cell intersections."""

import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    CELL_A,
    box,
    make_zone_features,
    make_df,
    make_multi_polygon,
    make_point,
    ring,
    ring_area,
    tuples,
)
from tests.compare import run_sql
from tripgap.jobs import zones as jobs
from tripgap.operators import grid, spatial, zone_files, zones
from tripgap.plans import sql
from tripgap.plans import zones as queries
from tripgap.sources.geojson_files import read_documents
from tripgap.sources.lookup_csv import read_lookup_csv
from tripgap.sources.stored import StoredTable

SQUARE = make_multi_polygon([box(0, 0, 2, 2)])


def make_zone_geojson(outlines: list[str], crs: str | None = None) -> str:
    features = [
        {
            "properties": {"zone": "Bräuhaus", "locationid": 7},
            "geometry": json.loads(text),
        }
        for text in outlines
    ]
    crs_member = {"crs": {"properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"type": "FeatureCollection", **crs_member, "features": features},
        ensure_ascii=False,
    )


def make_zone_downloads(spark, payloads: list):
    return make_df(
        spark,
        "zone_files",
        [(index, datetime(2023, 1, 1), text) for index, text in enumerate(payloads)],
    )


def test_zone_file_validation_returns_first_matching_verdict(spark):
    valid_json = make_zone_geojson([SQUARE])
    marker = '"FeatureCollection"'
    # Synthetic payloads covering the different failure modes.
    expected_verdicts = {
        valid_json: "ACCEPTED",
        None: "TOO_SMALL",
        marker: "TOO_SMALL",
        "<html>" * 50: "NO_MARKER",
        '{"a":"' + "é" * 83 + '","type":' + marker + ',"features":[]}': "ACCEPTED",
        '{"ab":"' + "é" * 83 + '","type":' + marker + ',"features":[]}': "NO_MARKER",
        valid_json[:-3]: "UNREADABLE",
        valid_json + " and more": "UNREADABLE",
        valid_json + "," + valid_json: "UNREADABLE",
        f"[{valid_json}]": "UNREADABLE",
        '{"type":' + marker + ',"features":{}}': "UNREADABLE",
    }
    report_df = zone_files.build_landing_report(
        zone_files.validate_zone_files(
            make_zone_downloads(spark, list(expected_verdicts)), min_bytes=30
        )
    )
    rows = tuples(report_df, "download_id", "verdict", "feature_count", "property_keys")
    assert [row[1] for row in rows] == list(expected_verdicts.values())
    assert [row[2:] for row in rows if row[2:] != (None, None)] == [
        (1, "locationid,zone"),
        (0, ""),
    ]


def test_zone_file_is_stored_verbatim_and_not_overwritten_by_invalid_download(
    spark, tmp_path
):
    output = StoredTable(spark, str(tmp_path))
    latest_payload = make_zone_geojson([SQUARE] * 2) + "\r\n"
    report_df = jobs.land_zone_file(
        output,
        make_zone_downloads(
            spark, [make_zone_geojson([SQUARE]), latest_payload, "busy"]
        ),
        min_bytes=30,
    )
    assert tuples(report_df, "download_id", "is_current") == [
        (0, False),
        (1, True),
        (2, False),
    ]
    jobs.land_zone_file(output, make_zone_downloads(spark, ["busy"]), min_bytes=30)
    assert (
        Path(output.folder) / jobs.ZONE_FILE
    ).read_bytes() == latest_payload.encode()
    assert tuples(read_documents(spark, output.folder), "payload") == [
        (latest_payload,)
    ]


def test_reprojects_mercator_and_rejects_unknown_crs(spark):
    def to_mercator(lng, lat):
        return [
            6_378_137 * math.radians(lng),
            6_378_137 * math.asinh(math.tan(math.radians(lat))),
        ]

    projected = json.dumps(
        {
            "type": "Polygon",
            "coordinates": [[to_mercator(*corner) for corner in box(0, 0, 2, 2)]],
        }
    )
    non_polygons = ['{"type": "Point", "coordinates": [1, 2]}', "null"]
    payloads = [
        make_zone_geojson([projected, *non_polygons], "EPSG:3857"),
        make_zone_geojson([SQUARE], "EPSG:2263"),
    ]
    features_df = zone_files.extract_features(
        zone_files.validate_zone_files(
            make_zone_downloads(spark, payloads), min_bytes=0
        )
    )
    polygon_row, *empty_rows = tuples(zone_files.summarize_geometries(features_df))
    assert polygon_row[:7] == (0, 0, "7", "Bräuhaus", None, 1, 5)
    assert polygon_row[7:] == pytest.approx(
        make_point(0, 0) + make_point(2, 2), abs=1e-12
    )
    assert [row[5:] for row in empty_rows] == [(0, 0, None, None, None, None)] * 2


def test_grid_failing_size_check_is_returned_but_not_stored(spark, tmp_path):
    output = StoredTable(spark, str(tmp_path))
    full_grid_df = jobs.build_grid(
        output,
        make_zone_downloads(
            spark, [make_zone_geojson([make_multi_polygon([box(0, 0, 6, 6)])] * 2)]
        ),
        (40, 50),
        0,
    )
    undersized_grid_df = jobs.build_grid(
        output,
        make_zone_downloads(
            spark,
            [
                make_zone_geojson(
                    [make_multi_polygon([box(0, 0, 6, 6), box(1, 1, 5, 5)])]
                )
            ],
        ),
        (40, 50),
        0,
    )
    assert full_grid_df.first().size_ok and not undersized_grid_df.first().size_ok
    assert set(tuples(undersized_grid_df, "h3_index")) < set(
        tuples(full_grid_df, "h3_index")
    )
    assert tuples(output.read()) == tuples(full_grid_df.drop("size_ok"))


def test_centroids_subtract_holes_regardless_of_winding_order(spark):
    shell = box(0, 0, 4, 4)
    hole = box(0.5, 1, 1.5, 3)
    island = box(9, 1, 10, 3)
    outlines = [
        make_multi_polygon([shell, hole], [island]),
        make_multi_polygon([island[::-1]], [shell[:0:-1], hole[::-1]]),
    ]
    nonempty_df = zones.filter_nonempty_features(make_zone_features(spark, outlines))
    expected = (16e-4, *make_point((16 * 2 - 2 * 1 + 2 * 9.5) / 16, 2))
    actual = tuples(zones.centroids(nonempty_df, ["feature_pos", "area_deg2"]))
    assert [row[1:] for row in actual] == [pytest.approx(expected, abs=1e-12)] * 2


def test_deduplication_keeps_first_valid_feature_per_zone_id(spark):
    degenerate_polygon = make_multi_polygon([ring((0, 0), (1, 0), (2, 0))])
    rows = [
        ("7", None),
        ("7", degenerate_polygon),
        ("7", SQUARE[:-2]),
        (" 07 ", SQUARE),
        ("7", SQUARE),
        ("8", SQUARE),
    ]
    rows += [
        (raw_id, SQUARE) for raw_id in ("n/a", "", "9\n", "-9", "٩", "1" * 19, None)
    ]
    features_df = make_zone_features(
        spark, [outline for _, outline in rows], [raw_id for raw_id, _ in rows]
    )
    assert tuples(zones.zone_cell_lookup(features_df), "location_id", "zone_name") == [
        (7, "Zone 3"),
        (8, "Zone 5"),
    ]
    assert tuples(zones.lookup_cardinality(features_df)) == [(13, 3, 2, 1, 1)]
    assert tuples(zones.find_duplicate_zone_ids(features_df), "copies", "is_first") == [
        (5, False)
    ] * 4 + [(5, True)]


def test_lookup_csv_round_trip_preserves_edge_case_names(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"quoted"',
        '""',
        'back\\"slash\\',
        "two\r\nlines",
        "Café 北",
        "null",
        "#1",
    ]
    rows = [(location_id, CELL_A, name, name) for location_id, name in enumerate(names)]
    assert (
        tuples(
            jobs.store_lookup(
                StoredTable(spark, str(tmp_path)), make_df(spark, "zone_lookup", rows)
            )
        )
        == rows
    )


def test_lookup_csv_requires_only_id_and_cell_columns(spark, tmp_path):
    (tmp_path / "lookup.csv").write_bytes(
        f"LocationID,h3_res8\r\n1,{CELL_A}\r\n".encode()
    )
    assert tuples(
        read_lookup_csv(spark, str(tmp_path / "lookup.csv")), "location_id", "h3_res8"
    ) == [(1, CELL_A)]


@pytest.mark.parametrize("borders_inside", [True, False])
def test_spatial_join_includes_boundary_points_only_when_enabled(spark, borders_inside):
    outline = make_multi_polygon(
        [ring((0, 0), (8, 0), (8, 4), (4, 8), (0, 4)), box(1, 1, 2, 2)],
        [box(20, 0, 21, 1)],
    )
    inside = [(4, 4), (0.5, 1), (0.5, 2), (20.5, 0.5)]
    outside = [
        (-1, 0),
        (-1, 4),
        (1.5, 1.5),
        (3, 8),
        (10, 0.5),
        (10, 0),
    ]
    boundary = [(0, 0), (3, 0), (8, 2), (6, 6), (4, 8), (1.5, 2), (0, 3)]
    points_df = make_df(
        spark,
        "lng double, lat double",
        [make_point(*coords) for coords in inside + outside + boundary],
    )
    edges_df = spatial.explode_outline_edges(
        zones.parse_geometries(make_zone_features(spark, [outline])), ["feature_pos"]
    )
    actual = tuples(
        spatial.join_points_to_polygons(
            points_df, edges_df, ["feature_pos"], borders_inside
        ),
        "lng",
        "lat",
    )
    assert actual == sorted(
        tuple(make_point(*coords)) for coords in inside + boundary * borders_inside
    )


def test_overlapping_boroughs_resolve_to_lowest_id(spark):
    enclosing_polygon = make_multi_polygon([box(-5, 0, 5, 10)])
    boroughs_df = make_df(
        spark,
        "borough_shapes",
        [
            (3, "Later", enclosing_polygon),
            (2, "Earlier", enclosing_polygon),
            (1, "Unreadable", "{"),
        ],
    )
    assert tuples(
        zones.assign_spatial_boroughs(
            make_df(spark, "h3_cell string", [(CELL_A,)]), boroughs_df
        )
    ) == [(CELL_A, "Earlier")]


def clipped_area(points: list, clip_vertices: list) -> float:
    """Return the area of a ring clipped to a convex polygon, using the Sutherland-Hodgman algorithm."""
    for (x0, y0), (x1, y1) in zip(clip_vertices, clip_vertices[1:] + clip_vertices[:1]):
        cross_products = [
            (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0) for x, y in points
        ]
        clipped_points = []
        for k, (point, cross_product) in enumerate(zip(points, cross_products)):
            if (cross_products[k - 1] > 0) != (cross_product > 0):
                fraction = cross_product / (cross_product - cross_products[k - 1])
                clipped_points.append(
                    [
                        curr + (prev - curr) * fraction
                        for curr, prev in zip(point, points[k - 1])
                    ]
                )
            if cross_product > 0:
                clipped_points.append(point)
        points = clipped_points
    return abs(ring_area(points))


def test_area_weights_match_polygon_clipping(spark, small_data_dir):
    def fetch_rows(statement: str) -> list[dict]:
        return run_sql(small_data_dir, statement).to_pylist()

    zone_rows = fetch_rows(
        f"FROM ({sql.build_statement('distinct_zones')}) JOIN zone_features USING (feature_pos)"
    )
    geometries = {row["location_id"]: json.loads(row["geom_json"]) for row in zone_rows}
    routes = [
        (row["pulocationid"], row["dolocationid"])
        for row in fetch_rows(sql.build_statement("clean_trips"))
    ]
    pickups, dropoffs = map(
        Counter, zip(*[route for route in routes if set(route) <= set(geometries)])
    )
    cells = fetch_rows(sql.build_statement("city_cells"))
    demand = Counter()
    supply = Counter()
    for zone_id in pickups + dropoffs:
        geometry = geometries[zone_id]
        polygons = (
            geometry["coordinates"]
            if geometry["type"] == "MultiPolygon"
            else [geometry["coordinates"]]
        )
        rings = [
            (-1 if ring_index else 1, points)
            for polygon in polygons
            for ring_index, points in enumerate(polygon)
        ]
        lngs, lats = zip(*[point for _, points in rings for point in points])
        west, east, south, north = (
            min(lngs) - 0.01,
            max(lngs) + 0.01,
            min(lats) - 0.01,
            max(lats) + 0.01,
        )
        area = sum(sign * abs(ring_area(points)) for sign, points in rings)
        for cell in (
            cell
            for cell in cells
            if west < cell["lng"] < east and south < cell["lat"] < north
        ):
            weight = (
                sum(
                    sign * clipped_area(points, cell["corners"])
                    for sign, points in rings
                )
                / area
            )
            if weight > 1e-12:
                demand[cell["h3_cell"]] += pickups[zone_id] * weight
                supply[cell["h3_cell"]] += dropoffs[zone_id] * weight

    gap_rows = queries.area_weighted_gap(spark, small_data_dir).collect()
    assert {row.h3_cell: row.demand_trips for row in gap_rows} == pytest.approx(
        demand, abs=1e-7
    )
    assert {row.h3_cell: row.supply_trips for row in gap_rows} == pytest.approx(
        supply, abs=1e-7
    )
    assert sum(row.demand_trips for row in gap_rows) == pytest.approx(
        pickups.total(), rel=1e-12
    )


def test_weights_sum_to_one_for_single_cell_and_axis_aligned_zones(spark):
    outlines = [
        make_multi_polygon([box(0.99, 4.97, 1.01, 4.99)]),
        make_multi_polygon([box(0, 0, 9, 9), box(2, 2, 7, 7)]),
    ]
    weights_df = grid.add_cell_id(
        zones.compute_zone_cell_weights(
            zones.distinct_zones(make_zone_features(spark, outlines))
        )
    )
    (_, cell, weight), *other_rows = tuples(
        weights_df, "location_id", "h3_cell", "weight"
    )
    assert (cell, weight) == (CELL_A, pytest.approx(1))
    assert {row[0] for row in other_rows} == {2} and sum(
        row[2] for row in other_rows
    ) == pytest.approx(1)
