"""Tests for dashboard metrics, display text and map layers."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df, ring_area, tuples
from tests.compare import assert_same_rows, run_sql
from tripgap.operators import dashboard, roads
from tripgap.plans import dashboard as queries
from tripgap.plans import sql


@pytest.fixture(scope="module")
def cells(spark):
    schema = (
        "h3_cell string, zone_name string, borough string, zone_status string, supply_demand_ratio double, "
        "unmet_demand_rate double, estimated_revenue_loss_usd double, road_segment_count int, geom_json string"
    )
    rows = [
        ("a", "", "All", "UNDERSUPPLIED", 0.125, 0.8745, 10_000_000.5, 4, "{}"),
        ("b", " ", "east", "UNDERSUPPLIED", 0.5, 0.5, 1_000_000.0, 4, "{}"),
        ("c", None, None, "UNDERSUPPLIED", 0.8, 0.2, 2.5, 4, None),
        ("d", "Dill", "West", "OVERSUPPLIED", 1234.565, 0.0, 0.0, 5, "{}"),
    ]
    return make_df(spark, schema, rows).withColumns(
        {"total_demand_trips": lit(1), "total_supply_trips": lit(1)}
    )


def test_display_text_rounds_half_up(cells):
    assert tuples(
        dashboard.detail_table(cells), "row_no", "ratio_text", "unmet_text", "loss_text"
    ) == [
        (1, "0.13", "87.5%", "$10,000,001"),
        (2, "0.50", "50.0%", "$1,000,000"),
        (3, "0.80", "20.0%", "$3"),
        (4, "1234.57", "0.0%", "$0"),
    ]


def test_detail_table_applies_filters(cells):
    assert tuples(
        dashboard.detail_table(cells, ["UNDERSUPPLIED"], "east"), "h3_cell", "row_no"
    ) == [("b", 1)]
    assert dashboard.detail_table(cells, []).isEmpty()


def test_map_labels_missing_names_and_skips_missing_geometry(cells):
    assert tuples(
        dashboard.map_features(cells), "h3_cell", "zone_label", "fill_color"
    ) == [
        ("a", "Unknown", [220, 30, 30, 200]),
        ("b", " ", [220, 30, 30, 200]),
        ("d", "Dill", [30, 120, 220, 100]),
    ]


def test_loss_tier_lower_bounds_are_exclusive(cells):
    assert [
        (row.borough, row.loss_tier)
        for row in dashboard.borough_loss_tiers(cells).collect()
    ] == [
        ("All", "HIGH"),
        ("east", "LOW"),
    ]


def test_borough_named_all_is_distinct_from_unfiltered_option(cells):
    filter_options = (
        dashboard.borough_filter_counts(cells)
        .filter("zone_status = 'UNDERSUPPLIED'")
        .drop("zone_status")
    )
    assert tuples(filter_options) == [
        (0, "All", 3, 4),
        (1, "All", 1, 4),
        (2, "West", 0, 4),
        (3, "east", 1, 4),
    ]


def test_comparable_road_access_threshold_is_inclusive(cells):
    assert tuples(roads.compare_road_access(cells, cells)) == [(4.0, 5.0, True, 4, 4)]
    assert (
        not roads.compare_road_access(cells, cells, comparable_share=0.81)
        .first()
        .access_comparable
    )


def test_serving_table_matches_mart_and_has_correct_cell_geometry(spark, data_dir):
    serving_table = queries.publish_serving_table(spark, data_dir).toArrow()
    for query_name in ("revenue_loss", "road_density_update"):
        expected = run_sql(data_dir, sql.build_statement(query_name))
        shared_columns = [
            name for name in expected.column_names if name in serving_table.column_names
        ]
        assert_same_rows(
            serving_table.select(shared_columns), expected.select(shared_columns)
        )

    rows = serving_table.to_pylist()
    assert rows == sorted(
        rows, key=lambda row: (-row["estimated_revenue_loss_usd"], row["h3_cell"])
    )
    vertices_by_cell = {
        row["h3_cell"]: row["corners"]
        for row in run_sql(data_dir, sql.build_statement("city_cells")).to_pylist()
    }
    for row in rows:
        geometry = json.loads(row["geom_json"])
        (ring,) = geometry["coordinates"]
        assert (
            geometry["type"] == "Polygon"
            and ring[0] == ring[-1]
            and ring_area(ring) > 0
        )
        np.testing.assert_allclose(
            ring[:-1], vertices_by_cell[row["h3_cell"]], rtol=0, atol=1e-10
        )


def test_map_features_match_detail_table(spark, data_dir):
    shared_columns = [
        "h3_cell",
        "zone_status",
        "loss_text",
        "unmet_text",
        "ratio_text",
        "road_segment_count",
    ]
    expected = run_sql(data_dir, sql.build_statement("zone_detail_table")).select(
        shared_columns
    )
    assert_same_rows(
        queries.map_features(spark, data_dir).select(shared_columns), expected
    )
