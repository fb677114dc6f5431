"""Exact nearest-street search for a set of points, with no distance limit and no cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tripgap.functions.geometry import METRES_PER_DEGREE, Segment, local_distance_m
from tripgap.operators import spatial
from tripgap.operators.spatial import TILE_KEYS, TILE_DEGREES
from tripgap.runtime import broadcast_if_small, materialize

# Streets whose distances differ by less than this are tied; ties are broken by the smallest id.
TIE_TOLERANCE_METRES = 0.001

# Each level of the tile pyramid merges 2**3 by 2**3 tiles; at level six, a single tile covers the world.
_BITS_PER_LEVEL = 3
_LEVELS = 6

# Allows for ties and the padding around tiles.
_PRUNING_TOLERANCE_METRES = 0.01


def _tile_distance_bounds(level: int) -> tuple[Column, Column]:
    """Return the minimum and maximum distance in metres from the point (``lng``, ``lat``) to a tile at ``level``."""
    tile_size = TILE_DEGREES * 2 ** (_BITS_PER_LEVEL * level)

    def compute_bound(sign: str) -> Column:
        delta_lng = f"greatest(abs((tile_x + 0.5D) * {tile_size}D - 180D - lng) {sign} {tile_size / 2}D, 0D)"
        delta_lat = f"greatest(abs((tile_y + 0.5D) * {tile_size}D - 90D - lat) {sign} {tile_size / 2}D, 0D)"
        return expr(
            f"hypot({delta_lng} * cos(radians(lat)), {delta_lat}) * {METRES_PER_DEGREE}D"
        )

    return compute_bound("-"), compute_bound("+")


def _find_candidate_tiles(
    points: DataFrame, key: str, street_tiles: DataFrame
) -> DataFrame:
    """For each point, find the finest-level tiles that could contain its nearest street.

    The search descends a pyramid of non-empty tiles, whose size depends on the area covered and not on the number of
    streets. A tile is pruned when its minimum distance exceeds the maximum distance of another non-empty tile.
    """
    shifts_sql = f"explode(sequence(0, {(_LEVELS - 1) * _BITS_PER_LEVEL}, {_BITS_PER_LEVEL})) AS shift"
    levels = street_tiles.select(*TILE_KEYS).distinct().selectExpr("*", shifts_sql)
    pyramid = broadcast_if_small(
        levels.selectExpr(
            "shift", "tile_x >> shift AS x", "tile_y >> shift AS y"
        ).distinct()
    )
    root_shift = _LEVELS * _BITS_PER_LEVEL
    candidates = points.selectExpr(
        key,
        "lng",
        "lat",
        f"{spatial.tile_index_sql('lng', 180)} >> {root_shift} AS tile_x",
        f"{spatial.tile_index_sql('lat', 90)} >> {root_shift} AS tile_y",
    )
    is_child = expr(
        f"x >> {_BITS_PER_LEVEL} = tile_x AND y >> {_BITS_PER_LEVEL} = tile_y"
    )
    for level in reversed(range(_LEVELS)):
        children = candidates.join(
            pyramid.filter(col("shift") == level * _BITS_PER_LEVEL), is_child
        )
        lower_bound, upper_bound = _tile_distance_bounds(level)
        candidates = (
            children.selectExpr(key, "lng", "lat", "x AS tile_x", "y AS tile_y")
            .withColumn("at_most", F.min(upper_bound).over(Window.partitionBy(key)))
            .filter(lower_bound <= col("at_most") + _PRUNING_TOLERANCE_METRES)
            .drop("at_most")
        )
    return candidates


def find_nearest_streets(points: DataFrame, key: str, streets: DataFrame) -> DataFrame:
    """Return the id, class and ``distance_m`` of the nearest street to each point (``key``, ``lng``, ``lat``).

    All three are null if there are no streets.
    """
    lines = materialize(streets.select("osm_id", "highway", "points"))
    street_tiles = spatial.explode_segment_tiles(spatial.explode_line_segments(lines))
    pairs = street_tiles.join(
        broadcast_if_small(_find_candidate_tiles(points, key, street_tiles)), TILE_KEYS
    )
    distance = local_distance_m(col("lng"), col("lat"), Segment.named())
    street_distances = materialize(
        pairs.groupBy(key, "osm_id", "highway").agg(F.min(distance).alias("street_m"))
    )
    min_distances = street_distances.groupBy(key).agg(
        F.min("street_m").alias("distance_m")
    )
    tied = street_distances.join(broadcast_if_small(min_distances), key).filter(
        f"street_m <= distance_m + {TIE_TOLERANCE_METRES}D"
    )
    nearest = tied.groupBy(key, "distance_m").agg(
        F.min(struct("osm_id", "highway")).alias("street")
    )
    return (
        points.select(key)
        .join(nearest, key, "left")
        .select(key, "street.*", "distance_m")
    )
