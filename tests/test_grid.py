"""Tests for H3 grid indexing."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, transform

from tests.builders import CELL_A, make_df, tuples
from tripgap.functions.geometry import Segment, point_pairs, spherical_area_km2
from tripgap.operators import grid

LNG, LAT = "lng", "lat"


def index(points_df, resolution=8):
    return grid.index_points(points_df, col(LNG), col(LAT), resolution=resolution)


def test_known_point_has_expected_cell_centre_and_parent(spark):
    cell_df = grid.add_centres(
        index(make_df(spark, "lng double, lat double", [(-73.9934, 40.7506)])).drop(
            LNG, LAT
        )
    )
    area = spherical_area_km2(col("ring"))
    row = (
        grid.add_lattice_ring(cell_df)
        .select("*", grid.parent_cell("h3_cell"), area)
        .first()
    )
    assert (row.h3_cell, row[-2]) == (CELL_A, "872a100d2ffffff")
    assert (row.lng, row.lat) == pytest.approx((-73.99000, 40.74981), abs=1e-5)
    assert row[-1] == pytest.approx(0.741, abs=1e-3)


@pytest.mark.parametrize("resolution", [0, 3, 7, 8, 9, 12])
def test_point_lies_within_its_cell_boundary(spark, resolution):
    points = (
        np.random.default_rng(resolution)
        .uniform([-75, 40], [-73, 42], (300, 2))
        .tolist()
    )
    rings_df = grid.add_rings(
        index(make_df(spark, "lng double, lat double", points), resolution), resolution
    )

    def compute_relative_signed_distance(pair):
        edge = Segment.between(pair["start"], pair["end"])
        return edge.side(col(LNG), col(LAT)) / edge.length_squared

    signed_distances = transform(
        point_pairs(col("ring")), compute_relative_signed_distance
    )
    # Cell edges are arcs. Shorter arcs deviate less from a straight lng/lat line, so the tolerance shrinks with them.
    assert rings_df.agg(F.min(array_min(signed_distances))).first()[0] > -0.1 / 7 ** (
        resolution / 2
    )


def test_cell_centres_round_trip_and_parents_have_seven_children(spark):
    lattice_df = spark.range(90 * 90).selectExpr(
        "id div 90 - 2450 AS i", "id % 90 - 2100 AS j"
    )
    cells_df = grid.add_centres(grid.add_cell_id(lattice_df).select("h3_cell"))
    reindexed_df = index(cells_df.selectExpr("h3_cell AS own", LNG, LAT))
    result = reindexed_df.select("own", "h3_cell", grid.parent_cell("own")).toPandas()
    assert result["own"].is_unique and result["own"].equals(result["h3_cell"])
    child_counts = result.iloc[:, 2].value_counts()
    assert child_counts.max() == child_counts.median() == 7


def test_nodes_outside_bounding_box_have_null_cells(spark):
    nodes_df = make_df(
        spark,
        "map_nodes",
        [(1, -74.26, 40.92), (2, -74.2600001, 40.7), (3, 106.0, -40.7), (4, 0.0, 90.0)],
    )
    assert [
        (node, cell is None, parent is None)
        for node, cell, parent in tuples(grid.index_nodes(nodes_df))
    ] == [
        (1, False, False),
        (2, True, True),
        (3, True, True),
        (4, True, True),
    ]


@pytest.mark.parametrize("far_place", [(2.35, 48.85), (106.0, -40.7)])
def test_point_outside_supported_base_cell_raises(spark, far_place):
    with pytest.raises(SparkRuntimeException, match="outside H3 base cell"):
        index(make_df(spark, "lng double, lat double", [far_place])).collect()


@pytest.mark.parametrize("cell", ["8828308281fffff", "872a100d2ffffff"])
def test_cell_id_with_wrong_base_cell_or_resolution_raises(spark, cell):
    with pytest.raises(SparkRuntimeException, match="not a resolution-8 cell"):
        grid.add_centres(make_df(spark, "h3_cell string", [(cell,)])).collect()
