"""Spatial joins implemented as equi-joins.

Spark has no spatial index, so joining on a geometric predicate alone compares every pair of rows. Instead, lines
and outlines are exploded into straight segments (``x0``, ``y0``, ``x1``, ``y1``), both sides are keyed by the small
map tiles they intersect, and the exact predicate is evaluated only within a tile. The reference geometry is
broadcast when small enough, so the join does not shuffle the large side, however skewed the tiles are.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    expr,
    floor,
    least,
    posexplode,
    reverse,
    sort_array,
    struct,
    try_divide,
    when,
)

from tripgap.functions import geometry
from tripgap.functions.geometry import EARTH_RADIUS_M, Segment
from tripgap.runtime import broadcast_if_small, add_columns_without_pushdown

SEGMENT_COLUMNS = list(Segment._fields)
TILE_KEYS = ["tile_x", "tile_y"]

# About 200 m, so most street segments and boundary edges intersect only one or two tiles.
TILE_DEGREES = 0.002

# Distances below this tolerance (about 0.0001 mm) are treated as floating-point error.
TOUCH_TOLERANCE_DEGREES = 1e-12

# Pad tiles by this margin to avoid missing matches on tile boundaries.
_MARGIN_DEGREES = 1e-8

# Rays are cast east, so ray-casting tiles are wide and short.
_RAY_TILE_WIDTH = 0.02
_RAY_TILE_HEIGHT = 0.001


def tile_index_sql(coord: str, limit: int, tile_size: float = TILE_DEGREES) -> str:
    """Return SQL for the zero-based tile index of a coordinate, clamping it between ``-limit`` and ``limit``."""
    return f"floor((least(greatest({coord}, -{limit}D), {limit}D) + {limit}D) / {tile_size}D)"


def _explode_tiles_sql(
    start: str, end: str, limit: int, tile_size: float, output_col: str
) -> str:
    min_tile = tile_index_sql(
        f"least({start}, {end}) - {_MARGIN_DEGREES}D", limit, tile_size
    )
    max_tile = tile_index_sql(
        f"greatest({start}, {end}) + {_MARGIN_DEGREES}D", limit, tile_size
    )
    return f"explode(sequence({min_tile}, {max_tile})) AS {output_col}"


def explode_line_segments(lines: DataFrame, points_col: str = "points") -> DataFrame:
    """Explode each line into one row per straight segment, adding ``segment_no`` and keeping the other columns."""
    other_cols = [name for name in lines.columns if name != points_col]
    pairs = lines.select(
        *other_cols,
        posexplode(geometry.point_pairs(col(points_col))).alias("segment_no", "pair"),
    )
    endpoint_exprs = [
        "pair.start.lng AS x0",
        "pair.start.lat AS y0",
        "pair.end.lng AS x1",
        "pair.end.lat AS y1",
    ]
    return pairs.selectExpr(*other_cols, "segment_no", *endpoint_exprs)


def explode_outline_edges(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each ``outline`` into edges with the interior on their left, regardless of input ring orientation.

    Each row includes the ``keys``, the ``polygon_no`` within the outline and that polygon's ``west`` bound.
    """
    polygons = shapes.select(
        *keys, posexplode("outline").alias("polygon_no", "polygon")
    )
    rings = polygons.selectExpr(
        *keys,
        "polygon_no",
        "array_min(flatten(polygon).lng) AS west",
        "posexplode(polygon) AS (ring_no, ring)",
    )
    ring = col("ring")
    is_oriented = (geometry.signed_area(ring) > 0) == (col("ring_no") == 0)
    oriented_rings = add_columns_without_pushdown(
        rings, points=when(is_oriented, ring).otherwise(reverse(ring))
    )
    lines = oriented_rings.select(
        *keys, "polygon_no", "west", geometry.close_ring(col("points")).alias("points")
    )
    return (
        explode_line_segments(lines).filter("x0 != x1 OR y0 != y1").drop("segment_no")
    )


def add_point_tiles(
    points: DataFrame, width: float = TILE_DEGREES, height: float = TILE_DEGREES
) -> DataFrame:
    """Add the indices of the tile containing each point (``lng``, ``lat``)."""
    tile_x_sql = tile_index_sql("lng", 180, width)
    tile_y_sql = tile_index_sql("lat", 90, height)
    return points.selectExpr("*", f"{tile_x_sql} AS tile_x", f"{tile_y_sql} AS tile_y")


def explode_segment_tiles(
    segments: DataFrame, tile_size: float = TILE_DEGREES
) -> DataFrame:
    """Return one row per segment and intersected tile. Output scales with segment length, not bounding box area."""
    bands = segments.selectExpr(
        "*", _explode_tiles_sql("y0", "y1", 90, tile_size, "tile_y")
    )

    def interpolate_x_sql(latitude: str, fraction_if_horizontal: int) -> str:
        fraction = (
            f"coalesce(try_divide({latitude} - y0, y1 - y0), {fraction_if_horizontal}D)"
        )
        return f"x0 + (x1 - x0) * least(greatest({fraction}, 0D), 1D)"

    spans = bands.selectExpr(
        "*",
        interpolate_x_sql(f"tile_y * {tile_size}D - {90 + _MARGIN_DEGREES}D", 0)
        + " AS x_below",
        interpolate_x_sql(f"(tile_y + 1) * {tile_size}D - {90 - _MARGIN_DEGREES}D", 1)
        + " AS x_above",
    )
    return spans.selectExpr(
        *bands.columns,
        _explode_tiles_sql("x_below", "x_above", 180, tile_size, "tile_x"),
    )


def explode_ring_tiles(shapes: DataFrame, tile_size: float) -> DataFrame:
    """Return one row per shape and tile overlapping the bounding box of its ``ring``. Intended for small shapes."""
    bands = shapes.selectExpr(
        "*",
        _explode_tiles_sql(
            "array_min(ring.lat)", "array_max(ring.lat)", 90, tile_size, "tile_y"
        ),
    )
    return bands.selectExpr(
        "*",
        _explode_tiles_sql(
            "array_min(ring.lng)", "array_max(ring.lng)", 180, tile_size, "tile_x"
        ),
    )


def compute_winding_numbers(
    points: DataFrame, edges: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute the winding number and ``on_border`` flag per point and shape, using ``explode_outline_edges`` output.

    A ray is cast east from the point (``lng``, ``lat``): edges that cross it going north add their ``weight``, and
    those going south subtract it. Points must be distinct rows. Pairs whose ray hits no edge are omitted.
    """
    edge_bands = edges.selectExpr(
        *keys, *SEGMENT_COLUMNS, "west", f"{weight} AS edge_weight"
    ).selectExpr("*", _explode_tiles_sql("y0", "y1", 90, _RAY_TILE_HEIGHT, "tile_y"))
    edge_index = edge_bands.selectExpr(
        "*",
        _explode_tiles_sql("west", "greatest(x0, x1)", 180, _RAY_TILE_WIDTH, "tile_x"),
    )
    edge_index = edge_index.withColumnsRenamed(
        {name: f"edge_{name}" for name in [*SEGMENT_COLUMNS, "west"]}
    )
    tiled_points = add_point_tiles(points, _RAY_TILE_WIDTH, _RAY_TILE_HEIGHT)
    candidates = tiled_points.join(broadcast_if_small(edge_index), TILE_KEYS).filter(
        f"lng BETWEEN edge_west - {TOUCH_TOLERANCE_DEGREES}D AND greatest(edge_x0, edge_x1) + {TOUCH_TOLERANCE_DEGREES}D AND "
        f"lat BETWEEN least(edge_y0, edge_y1) - {TOUCH_TOLERANCE_DEGREES}D AND greatest(edge_y0, edge_y1) + {TOUCH_TOLERANCE_DEGREES}D"
    )
    edge = Segment.named("edge_")
    lng = col("lng")
    lat = col("lat")
    side = col("side")
    winding_delta = expr(
        "CASE WHEN side > 0 AND edge_y0 <= lat AND lat < edge_y1 THEN edge_weight "
        "WHEN side < 0 AND edge_y1 <= lat AND lat < edge_y0 THEN -edge_weight ELSE 0 END"
    )
    is_collinear = side * side <= edge.length_squared * TOUCH_TOLERANCE_DEGREES**2
    is_on_edge = is_collinear & (
        lng >= least(edge.x0, edge.x1) - TOUCH_TOLERANCE_DEGREES
    )
    pairs = candidates.withColumn("side", edge.side(lng, lat)).groupBy(
        *points.columns, *keys
    )
    return pairs.agg(
        F.sum(winding_delta).alias("winding"), bool_or(is_on_edge).alias("on_border")
    )


def join_points_to_polygons(
    points: DataFrame, edges: DataFrame, keys: Sequence[str], borders_inside: bool
) -> DataFrame:
    """Return one row per point and containing shape, with the point's columns and the shape's ``keys``."""
    is_inside = (
        "winding > 0 OR on_border"
        if borders_inside
        else "winding > 0 AND NOT on_border"
    )
    return (
        compute_winding_numbers(points, edges, keys)
        .filter(is_inside)
        .drop("winding", "on_border")
    )


def split_segments(segments: DataFrame, edges: DataFrame) -> DataFrame:
    """Split segments wherever an edge of a closed border crosses them or one of its corners touches them.

    Each piece is then wholly inside, outside or along every border. Segments must be distinct rows; pieces keep
    their other columns and their direction.
    """
    edge_index = explode_segment_tiles(
        edges.select(*SEGMENT_COLUMNS)
    ).withColumnsRenamed({name: f"edge_{name}" for name in SEGMENT_COLUMNS})
    segment = Segment.named()
    edge = Segment.named("edge_")

    def check_straddle(line: Segment, other: Segment) -> tuple[Column, Column]:
        """Return whether ``other`` straddles ``line`` beyond the tolerance, and the crossing fraction along ``other``."""
        start_side = line.side(other.x0, other.y0)
        end_side = line.side(other.x1, other.y1)
        exceeds_tolerance = (
            least(start_side * start_side, end_side * end_side)
            > line.length_squared * TOUCH_TOLERANCE_DEGREES**2
        )
        return (start_side * end_side < 0) & exceeds_tolerance, try_divide(
            start_side, start_side - end_side
        )

    (edge_straddles, _), (segment_straddles, crossing_fraction) = check_straddle(
        segment, edge
    ), check_straddle(edge, segment)
    vertex_side = segment.side(edge.x0, edge.y0)
    vertex_fraction = segment.share_at(edge.x0, edge.y0)
    is_collinear = (
        vertex_side * vertex_side <= segment.length_squared * TOUCH_TOLERANCE_DEGREES**2
    )
    touches_vertex = is_collinear & (vertex_fraction > 0) & (vertex_fraction < 1)
    vertex_split = struct(
        vertex_fraction.alias("share"), geometry.point(edge.x0, edge.y0).alias("place")
    )
    crossing_split = struct(
        crossing_fraction.alias("share"),
        geometry.point(*segment.at(crossing_fraction)).alias("place"),
    )
    split_point = when(touches_vertex, vertex_split).when(
        edge.x0.isNotNull(), crossing_split
    )

    tiled_segments = explode_segment_tiles(segments)
    edge_index = broadcast_if_small(edge_index)
    same_tile = (tiled_segments["tile_x"] == edge_index["tile_x"]) & (
        tiled_segments["tile_y"] == edge_index["tile_y"]
    )
    joined = tiled_segments.join(
        edge_index,
        same_tile & (touches_vertex | (edge_straddles & segment_straddles)),
        "left",
    )
    grouped_splits = joined.select(*segments.columns, split_point.alias("cut")).groupBy(
        *segments.columns
    )
    sorted_splits = grouped_splits.agg(
        sort_array(collect_set("cut"))["place"].alias("places")
    )
    path = concat(
        array(geometry.point(segment.x0, segment.y0)),
        "places",
        array(geometry.point(segment.x1, segment.y1)),
    )
    other_cols = [name for name in segments.columns if name not in SEGMENT_COLUMNS]
    subsegments = explode_line_segments(
        sorted_splits.select(struct(*other_cols).alias("whole"), path.alias("points"))
    )
    return subsegments.select("whole.*", *SEGMENT_COLUMNS)


def join_within_radius(
    points: DataFrame, centres: DataFrame, radius_m: float
) -> DataFrame:
    """Join points (``lng``, ``lat``) to the centres (``centre_lng``, ``centre_lat``) at most ``radius_m`` away.

    Adds the great-circle distance ``straight_m``. The join key is a cube in a 3D grid rather than a map tile, so it
    covers the same distance at every latitude.
    """
    cube_keys = ["cube_x", "cube_y", "cube_z"]
    cubes_per_earth_radius = math.floor(EARTH_RADIUS_M / (radius_m + 1))

    def add_cube_keys(df: DataFrame, lng_col: str, lat_col: str) -> DataFrame:
        vector = geometry.unit_vector(col(lng_col), col(lat_col))
        return df.withColumns(
            {
                name: floor(coord * cubes_per_earth_radius)
                for name, coord in zip(cube_keys, vector)
            }
        )

    centre_index = add_cube_keys(centres, "centre_lng", "centre_lat")
    for name in cube_keys:
        centre_index = centre_index.withColumn(
            name, expr(f"explode(sequence({name} - 1, {name} + 1))")
        )
    candidates = (
        add_cube_keys(points, "lng", "lat")
        .join(broadcast_if_small(centre_index), cube_keys)
        .drop(*cube_keys)
    )
    distance = geometry.great_circle_m(
        *map(col, ("centre_lng", "centre_lat", "lng", "lat"))
    )
    return candidates.withColumn("straight_m", distance).filter(
        col("straight_m") <= radius_m
    )
