"""Edge-based polygon union (dissolve).

Every edge has its polygon's interior on the left, so a boundary shared by two neighbours appears once in each
direction and cancels out during aggregation. The remaining edges are split where outlines overlap, and only segments
with no polygon on their right are kept. These are then assembled into rings, one connected component at a time.

Floating-point tolerances are unreliable for nearly coincident boundaries, so edges are split by snap rounding
(Hobby, 1999): all vertices lie on a fine grid, and every edge is routed through each vertex whose grid square
(hot pixel) it intersects. This introduces no new intersections and requires only exact predicates.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from tripgap.functions import geojson
from tripgap.functions.geometry import Segment, point, signed_area
from tripgap.operators import graphs, spatial
from tripgap.operators.keys import first_per_key
from tripgap.operators.spatial import SEGMENT_COLUMNS, TILE_KEYS
from tripgap.runtime import materialize_with_metrics, materialize

# The grid has a billion steps per degree, about 0.1 mm each. During edge processing, the step is rescaled to
# the nearest power of two so that differences and products of coordinates lose no precision.
_STEPS_PER_DEGREE = 1e9
_GRID_STEP = 2.0**-30

_Vertex = tuple[float, float]


def _to_grid(degrees: Column) -> Column:
    return floor(degrees * _STEPS_PER_DEGREE + 0.5) * _GRID_STEP


def _to_degrees(grid_coord: Column) -> Column:
    return grid_coord / _GRID_STEP / _STEPS_PER_DEGREE


def _merge_coincident_edges(edges: DataFrame) -> DataFrame:
    """Merge coincident edges. ``weight`` is the net count: edges in the same direction minus opposing edges."""
    endpoints = edges.selectExpr(
        "struct(x0 AS x, y0 AS y) AS a", "struct(x1 AS x, y1 AS y) AS b", "weight"
    )
    undirected = endpoints.filter("a != b").groupBy(
        least("a", "b").alias("low"), greatest("a", "b").alias("high")
    )
    net_weights = undirected.agg(expr("sum(if(a < b, weight, -weight)) AS net")).filter(
        "net != 0"
    )
    directed = net_weights.selectExpr(
        "if(net > 0, low, high) AS a",
        "if(net > 0, high, low) AS b",
        "abs(net) AS weight",
    )
    return directed.selectExpr(
        "a.x AS x0", "a.y AS y0", "b.x AS x1", "b.y AS y1", "weight"
    )


def _find_intersections(tiled_edges: DataFrame) -> DataFrame:
    """Return the nearest grid point (``lng``, ``lat``) to each crossing of edges from ``explode_segment_tiles``."""
    other_edges = tiled_edges.selectExpr(
        *TILE_KEYS, *[f"{name} AS other_{name}" for name in SEGMENT_COLUMNS]
    )
    edge = Segment.named()
    other = Segment.named("other_")
    start_side = other.side(edge.x0, edge.y0)
    end_side = other.side(edge.x1, edge.y1)
    crosses = (start_side * end_side < 0) & (
        edge.side(other.x0, other.y0) * edge.side(other.x1, other.y1) < 0
    )
    x_offset, y_offset = (
        floor(try_divide(delta * start_side, start_side - end_side) / _GRID_STEP + 0.5)
        * _GRID_STEP
        for delta in (edge.dx, edge.dy)
    )
    return (
        tiled_edges.join(other_edges, TILE_KEYS)
        .filter(crosses)
        .select((edge.x0 + x_offset).alias("lng"), (edge.y0 + y_offset).alias("lat"))
    )


def _snap_round(edges: DataFrame) -> DataFrame:
    """Split edges into segments that either coincide or intersect only at their endpoints."""
    tiled_edges = spatial.explode_segment_tiles(edges)
    vertices = (
        edges.selectExpr("x0 AS lng", "y0 AS lat")
        .unionByName(_find_intersections(tiled_edges))
        .distinct()
    )
    edge = Segment.named()
    lng = col("lng")
    lat = col("lat")
    in_bbox = ((lng - edge.x0) * (lng - edge.x1) <= 0) & (
        (lat - edge.y0) * (lat - edge.y1) <= 0
    )
    crosses_pixel = F.abs(edge.side(lng, lat)) < (F.abs(edge.dx) + F.abs(edge.dy)) * (
        _GRID_STEP / 2
    )
    # A hot pixel includes only the south-west of its four corners, consistent with rounding half up.
    touches_sw_corner = edge.side(lng - _GRID_STEP / 2, lat - _GRID_STEP / 2) == 0
    snap_points = tiled_edges.join(spatial.add_point_tiles(vertices), TILE_KEYS).filter(
        in_bbox & (crosses_pixel | touches_sw_corner)
    )
    path_vertex = struct(
        (F.abs(lng - edge.x0) + F.abs(lat - edge.y0)).alias("progress"),
        point(lng, lat).alias("place"),
    )
    paths = snap_points.groupBy(*SEGMENT_COLUMNS, "weight").agg(
        sort_array(collect_list(path_vertex))["place"].alias("points")
    )
    return spatial.explode_line_segments(paths.select("weight", "points"))


def _find_boundary_edges(edges: DataFrame) -> DataFrame:
    """Snap edges from ``explode_outline_edges`` to the grid and return the segments on the union's boundary."""
    grid_edges = edges.select(
        *[_to_grid(col(name)).alias(name) for name in SEGMENT_COLUMNS],
        lit(1).alias("weight"),
    )
    segments, min_x = materialize_with_metrics(
        _merge_coincident_edges(
            _snap_round(materialize(_merge_coincident_edges(grid_edges)))
        ),
        F.min("x0"),
    )
    midpoints = segments.selectExpr("*", "(x0 + x1) / 2 AS lng", "(y0 + y1) / 2 AS lat")
    winding_numbers = spatial.compute_winding_numbers(
        midpoints, segments.withColumn("west", lit(float(min_x))), [], weight="weight"
    )
    # A ray cast from an edge gives the winding number just east of it, or just north of a horizontal edge. The
    # edge's weight is the winding number on its left minus the winding number on its right.
    right_winding = expr(
        "if(y1 > y0 OR (y1 = y0 AND x1 < x0), winding, winding - weight)"
    )
    return winding_numbers.filter(
        (right_winding <= 0) & (right_winding + col("weight") > 0)
    ).select(*SEGMENT_COLUMNS)


def _turn_angle(prev_vertex: _Vertex, vertex: _Vertex, next_vertex: _Vertex) -> float:
    incoming = complex(*vertex) - complex(*prev_vertex)
    outgoing = complex(*next_vertex) - complex(*vertex)
    rotation = outgoing * incoming.conjugate()
    return math.atan2(rotation.imag, rotation.real)


def _trace_simple_rings(
    adjacency: dict[_Vertex, list[_Vertex]],
) -> Iterator[list[_Vertex]]:
    """Traverse edges, always taking the sharpest left turn, and yield a ring whenever the path revisits a vertex."""
    unvisited = {
        (start, end) for start, successors in adjacency.items() for end in successors
    }
    for edge in sorted(unvisited):
        path = {edge[0]: None}
        while edge in unvisited:
            unvisited.remove(edge)
            prev_vertex, vertex = edge
            if vertex in path:
                ring = [vertex]
                while ring[-1] != vertex or len(ring) == 1:
                    ring.append(path.popitem()[0])
                yield ring[::-1]
            path[vertex] = None
            if not adjacency[vertex]:
                raise ValueError(f"The dissolved border does not close at {vertex}.")
            edge = vertex, max(
                adjacency[vertex],
                key=lambda next_vertex: _turn_angle(prev_vertex, vertex, next_vertex),
            )


def _trace_boundary(edges: pd.DataFrame) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for x0, y0, x1, y1 in edges[SEGMENT_COLUMNS].itertuples(index=False):
        adjacency[x0, y0].append((x1, y1))
    return pd.DataFrame(
        {
            "ring": [
                [{"lng": x, "lat": y} for x, y in ring]
                for ring in _trace_simple_rings(adjacency)
            ]
        }
    )


def dissolve(shapes: DataFrame) -> DataFrame:
    """Return the union of all ``outline`` values as one row per ``polygon``, with its ``area_deg2``.

    Polygons neither overlap nor share an edge. Exterior rings are oriented anticlockwise and holes clockwise.
    """
    boundary_edges = _find_boundary_edges(spatial.explode_outline_edges(shapes, []))
    edges = materialize(
        boundary_edges.selectExpr(
            "*", "xxhash64(x0, y0) AS src", "xxhash64(x1, y1) AS dst"
        )
    )
    component_edges = edges.join(
        graphs.connected_components(edges).withColumnRenamed("vertex", "src"), "src"
    )
    traced_rings = component_edges.groupBy("component").applyInPandas(
        _trace_boundary, "ring array<struct<lng: double, lat: double>>"
    )
    # No two rings share an edge, so a ring's first edge is a unique key.
    rings = materialize(
        traced_rings.withColumns(
            {
                "area": signed_area(col("ring")),
                "name": expr("struct(ring[0] AS a, ring[1] AS b)"),
            }
        )
    )

    shells = rings.filter("area > 0").selectExpr("name AS shell", "area", "ring")
    shell_edges = spatial.explode_outline_edges(
        shells.selectExpr(
            "shell", "area AS shell_area", "array(array(ring)) AS outline"
        ),
        ["shell", "shell_area"],
    )
    hole_points = rings.filter("area < 0").selectExpr(
        "name",
        "(name.a.lng + name.b.lng) / 2 AS lng",
        "(name.a.lat + name.b.lat) / 2 AS lat",
    )
    enclosing_shells = spatial.compute_winding_numbers(
        hole_points, shell_edges, ["shell", "shell_area"]
    ).filter("winding > 0")
    holes = (
        first_per_key(enclosing_shells, ["name"], "shell_area")
        .join(rings, "name")
        .select(*shells.columns)
    )
    ring_degrees = transform(
        "ring",
        lambda vertex: point(_to_degrees(vertex["lng"]), _to_degrees(vertex["lat"])),
    )
    rings_shell_first = sort_array(
        collect_list(struct("area", ring_degrees.alias("ring"))), asc=False
    )
    polygons = shells.unionByName(holes).groupBy("shell")
    area = _to_degrees(_to_degrees(F.sum("area")))
    return polygons.agg(
        rings_shell_first["ring"].alias("polygon"), area.alias("area_deg2")
    ).drop("shell")


def service_area(shapes: DataFrame) -> DataFrame:
    """Return one row with the outline count and the area and GeoJSON of their union. GeoJSON is null for empty input.

    Only the dissolved boundary is collected into this row. Use ``dissolve`` if that is too large for a single row.
    """
    shapes = materialize(shapes.select("outline"))
    dissolved = dissolve(shapes).agg(
        coalesce(F.sum("area_deg2"), lit(0.0)).alias("area_deg2"),
        sort_array(collect_list("polygon")).alias("outline"),
    )
    outline = col("outline")
    return dissolved.select(
        shapes.agg(count("*")).scalar().alias("feature_count"),
        "area_deg2",
        when(size(outline) > 0, to_json(geojson.multi_polygon(outline))).alias(
            "geom_json"
        ),
    )
