"""End-to-end tests on a synthetic five-cell city, with all expected results calculated by hand.

cell  pickups  dropoffs  status
P         500       300  undersupplied, exactly at the minimum demand for reporting; contains zones 1 and 6
Q       1,000       800  undersupplied with the same revenue loss as P; adjacent to P
R         500       850  oversupplied and unnamed; adjacent to P and at grid distance 2 from Q
S         500       450  balanced, exactly at the threshold; far from P, Q and R
T           0       100  dropoffs only, so not reported
"""

from datetime import timedelta

import pytest

from tests.builders import (
    MONDAY,
    NARROW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    great_circle_m,
    make_multi_polygon,
    make_street_row,
    make_trip,
    tuples,
    write_parquet,
)
from tripgap.jobs import serving
from tripgap.operators import grid
from tripgap.plans import dashboard, zones
from tripgap.settings import BALANCED
from tripgap.settings import OVERSUPPLIED as OVER
from tripgap.settings import UNDERSUPPLIED as UNDER
from tripgap.sources.tables import read_table

P = "882a100d21fffff"
Q = "882a100d23fffff"
R = "882a100d2dfffff"
T = "882a107715fffff"
S = "882a107735fffff"
LOOKUP = [(1, P, "Pine", "North"), (2, Q, "Quince", "North"), (3, R, None, None)]
LOOKUP += [(4, S, "Sage", "South"), (5, T, "Teak", "South"), (6, P, "Plum", "South")]


def make_trips(
    count: int, origin: int, destination: int, hour: int, minute: int = 0, **overrides
) -> list[dict]:
    """Return `count` identical ten-minute trips starting at the given time on a Monday."""
    return [
        make_trip(
            origin,
            destination,
            MONDAY + timedelta(hours=hour, minutes=minute),
            **overrides,
        )
    ] * count


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    cells_df = grid.add_centres(
        spark.createDataFrame([(cell,) for cell in (P, Q, R, S, T)], "h3_cell string")
    )
    centres = {row.h3_cell: (row.lng, row.lat) for row in cells_df.collect()}

    def make_points(cell: str, *offsets: tuple[int, int]) -> list:
        return [
            [centres[cell][0] + east / 1e4, centres[cell][1] + north / 1e4]
            for east, north in offsets
        ]

    zone_cells = enumerate([(1, P), (2, R), (3, R), (4, S), (5, T), (7, P)])
    triangle = ((0, 0), (1, 0), (0, 1), (0, 0))
    road_classes = ["residential", "primary", "residential", "footway"]
    rows_by_table = {
        "zone_lookup": LOOKUP,
        "street_lines": [
            make_street_row(n, n, make_points(cell, (0, 0), (1, 1)))
            for n, cell in enumerate([P, P, P, S])
        ],
        "zone_features": [
            (
                n,
                str(zone),
                None,
                None,
                make_multi_polygon([make_points(cell, *triangle)]),
            )
            for n, (zone, cell) in zone_cells
        ],
        "transit_hubs": [(1, "Central", *centres[P])],
        "map_ways": [
            (way, {"highway": road_class, "name": "Main"})
            for way, road_class in enumerate(road_classes)
        ],
        "way_nodes": [(way, node, node) for way in range(4) for node in range(2)],
        "map_nodes": [(0, *centres[P]), (1, *centres[Q])],
    }
    tables_dir = tmp_path_factory.mktemp("city")
    for name, rows in rows_by_table.items():
        write_parquet(tables_dir / f"{name}.parquet", name, rows)
    legacy_trips = (
        make_trips(200, 1, 3, 8)
        + make_trips(300, 6, 1, 8, fare_amount=20.0)
        + [make_trip(at=None), make_trip(264, file_month="2023-04")]
    )
    current_trips = (
        make_trips(150, 2, 3, 8, 55)
        + make_trips(50, 2, 5, 8)
        + make_trips(800, 2, 2, 9, 55)
        + make_trips(500, 3, 3, 9)
    )
    current_trips += make_trips(450, 4, 4, 8) + make_trips(
        50, 4, 5, 8, file_month="2023-06"
    )
    write_parquet(tables_dir / "trips_legacy.parquet", TRIP_SCHEMA, legacy_trips)
    write_parquet(tables_dir / "trips.parquet", NARROW_TRIP_SCHEMA, current_trips)
    return str(tables_dir)


# Expected visits between random-walk restarts: the cell's demand share plus 85% of its inflow from trips.
VISITS = {
    P: 0.2 / (1 - 0.85 * 0.6),
    Q: 0.4 / (1 - 0.85 * 0.8),
    S: 0.2 / (1 - 0.85 * 0.9),
}
VISITS[R] = (0.2 + 0.85 * (0.4 * VISITS[P] + 0.15 * VISITS[Q])) / (1 - 0.85)
VISITS[T] = 0.85 * (0.05 * VISITS[Q] + 0.1 * VISITS[S])

EXPECTED = {
    "temporal_patterns": [
        (0, 8, 1200, 750, 0.5, 0.6, 3, 3, 1.0),
        (0, 9, 1300, 1300, 1.0, 1.0, 0, 2, 0.0),
    ],
    "headline_kpis": [(7400.0, 4, 2, 1, 50.0, 25.0)],
    "status_breakdown": [
        (BALANCED, "Balanced", 1, 25.0),
        (OVER, "Oversupplied", 1, 25.0),
        (UNDER, "Undersupplied", 2, 50.0),
    ],
    "worst_zone": [(P, "Pine", 3700.0, 0.4, 50.0)],
    "loss_intensity": [
        (P, "Pine", "North", 4500.0, "$3,700", "40.0%", 3),
        (Q, "Quince", "North", 4500.0, "$3,700", "20.0%", 0),
    ],
    "road_distribution": [
        (BALANCED, 1, 1, 1, 1, 1, 1, 0),
        (OVER, 1, 0, 0, 0, 0, 0, 0),
        (UNDER, 2, 0.75, 1.5, 2.25, 0, 3, 0),
    ],
    "road_stats_by_status": [
        (BALANCED, 1, 1.0, 1, 1),
        (OVER, 1, 0.0, 0, 0),
        (UNDER, 2, 1.5, 0, 3),
    ],
    "undersupplied_road_report": [
        (P, 1, "Pine", 3, 40.0, 0.0),
        (Q, 2, "Quince", 0, 20.0, 0.0),
    ],
    "streets_by_class": [("primary", 1), ("residential", 2)],
    "top_pickup_cells": [(P, 500, 2), (Q, 1000, 1), (R, 500, 3), (S, 500, 4)],
    "top_cell_drilldown": [
        (P, 0, 8, 2, 500, 300, 0.6, 1),
        (Q, 0, 8, 1, 200, 0, 0.0, 2),
        (Q, 0, 9, 1, 800, 800, 1.0, 3),
        (R, 0, 8, 3, 0, 350, None, 4),
        (R, 0, 9, 3, 500, 500, 1.0, 5),
        (S, 0, 8, 4, 500, 450, 0.9, 6),
    ],
    "origin_bucket_preview": [
        (P, 0, 8, 2, 500, 300, 200),
        (Q, 0, 8, 1, 200, 0, 200),
        (Q, 0, 9, 1, 800, 800, 0),
        (R, 0, 9, 3, 500, 500, 0),
        (S, 0, 8, 4, 500, 450, 50),
    ],
    "trip_time_histograms": [
        ("day_of_week", 0, 2500),
        ("hour_of_day", 8, 1200),
        ("hour_of_day", 9, 1300),
    ],
    "parent_cell_gap": [
        ("872a100d2ffffff", 3, 2000, 1950, 0.975, BALANCED),
        ("872a10771ffffff", 1, 0, 100, None, None),
        ("872a10773ffffff", 1, 500, 450, 0.9, BALANCED),
    ],
    "neighbour_surplus": [(P, 200, 350, 350, 1.0), (Q, 200, 0, 350, 1.0)],
    "status_regions": [
        (P, UNDER, P, 2, 7400.0),
        (Q, UNDER, P, 2, 7400.0),
        (R, OVER, R, 1, 0.0),
        (S, BALANCED, S, 1, 0.0),
    ],
    "gap_by_dropoff_time": [
        (P, 0, 8, 500, 300, 300, False),
        (Q, 0, 8, 200, 0, 0, False),
        (Q, 0, 9, 800, 800, 0, True),
        (Q, 0, 10, 0, 0, 800, False),
        (R, 0, 8, 0, 350, 200, False),
        (R, 0, 9, 500, 500, 650, False),
        (T, 0, 8, 0, 100, 100, False),
        (S, 0, 8, 500, 450, 450, False),
    ],
    "threshold_sensitivity": [
        *[(100, 5, 3, 0, 1, 8325), (100, 10, 2, 1, 1, 7400), (100, 20, 1, 2, 1, 3700)],
        *[(500, 5, 3, 0, 1, 8325), (500, 10, 2, 1, 1, 7400), (500, 20, 1, 2, 1, 3700)],
        *[(1000, 5, 1, 0, 0, 3700), (1000, 10, 1, 0, 0, 3700), (1000, 20, 0, 1, 0, 0)],
    ],
    "revenue_loss_at_local_fares": [
        (P, "Pine", 3700.0, 16.0, 3200.0),
        (Q, "Quince", 3700.0, 10.0, 2000.0),
    ],
    "zone_borough_rollup": [
        ("borough", "North", 1200, 1100, 0.9167),
        ("borough", "South", 800, 550, 0.6875),
        ("borough", "Unknown", 500, 850, 1.7),
        ("city", "All", 2500, 2500, 1.0),
        ("zone", "1", 200, 300, 1.5),
        ("zone", "2", 1000, 800, 0.8),
        ("zone", "3", 500, 850, 1.7),
        ("zone", "4", 500, 450, 0.9),
        ("zone", "5", 0, 100, None),
        ("zone", "6", 300, 0, 0.0),
    ],
    "cell_flow_matrix": [
        (P, P, 300, 300, 0, 0.6, 600.0),
        (P, R, 200, 0, 200, 0.4, 600.0),
        (Q, Q, 800, 800, 0, 0.8, 600.0),
        (Q, R, 150, 0, 150, 0.15, 600.0),
        (Q, T, 50, 0, 50, 0.05, 600.0),
        (R, R, 500, 500, 0, 1.0, 600.0),
        (S, T, 50, 0, 50, 0.1, 600.0),
        (S, S, 450, 450, 0, 0.9, 600.0),
    ],
    "file_month_audit": [
        ("2023-04", "2023-05", "FUTURE", 1, 0),
        ("2023-05", "2023-05", "ON_TIME", 2450, 2450),
        ("2023-05", "unknown", "UNKNOWN", 1, 0),
        ("2023-06", "2023-05", "LATE", 50, 50),
    ],
    "lookup_disagreements": [
        (2, Q, R, "OTHER_CELL", 2, 1000, 800),
        (6, P, None, "NO_OUTLINE", None, 300, 0),
        (7, None, P, "NOT_LISTED", None, 0, 0),
    ],
    "fleet_steady_state": [
        (cell, share, VISITS[cell] / sum(VISITS.values()))
        for cell, share in [(P, 0.2), (Q, 0.4), (R, 0.2), (T, 0), (S, 0.2)]
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(result_of, name):
    rows = sorted(tuple(row.values()) for row in result_of(name).to_pylist())
    assert rows == [pytest.approx(row) for row in EXPECTED[name]]


def test_outlines_start_northmost_run_anticlockwise_and_share_edges_with_neighbours(
    spark, tables
):
    rings = {}
    for cell, _, *vertex, _, _ in tuples(zones.cell_outlines(spark, tables)):
        rings.setdefault(cell, []).append(
            tuple(round(degrees, 9) for degrees in vertex)
        )
    assert [
        len(set(rings[a]) & set(rings[b])) for a, b in [(P, P), (P, Q), (P, R), (Q, R)]
    ] == [6, 2, 2, 0]
    for ring in rings.values():
        assert (
            ring[0] == max(ring, key=lambda vertex: vertex[1])
            and ring[1][0] < ring[0][0]
        )
        assert all(450 < great_circle_m(ring[i - 1], ring[i]) < 600 for i in range(6))


def test_dashboard_is_built_from_serving_table_and_matches_individual_queries(
    spark, tables
):
    serving_table = dashboard.publish_serving_table(spark, tables)
    hubs_df = read_table(spark, tables, "transit_hubs")
    panels = serving.dashboard_page(serving_table, hubs_df)
    for name, panel in panels.items():
        assert tuples(panel.rows) == (
            EXPECTED.get(name) or tuples(getattr(dashboard, name)(spark, tables))
        )
    summary_df = serving.summarize_dashboard(panels)
    assert not any(
        "trips" in path or "lookup" in path or "street" in path
        for path in summary_df.inputFiles()
    )

    all_rows = set(tuples(summary_df))
    assert {
        ("headline_kpis", "all", 7400),
        ("hub_catchment", f"1|{P}", 0),
        ("worst_zone", P, 50),
    } < all_rows
    filtered_rows = set(
        tuples(
            serving.summarize_dashboard(
                serving.dashboard_page(serving_table, hubs_df, [UNDER, OVER], "North")
            )
        )
    )
    excluded_keys = {
        (panel, cell)
        for panel in ("map_features", "zone_detail_table")
        for cell in (R, S)
    }
    assert {row[:2] for row in all_rows ^ filtered_rows} == excluded_keys
