"""Planar and spherical geometry as column expressions.

A point is ``struct<lng, lat>`` in degrees, a line or ring is an array of points, and an outline is an array of
polygons, each an array of rings (the exterior ring, then its holes). Edges are straight in longitude/latitude space.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    asin,
    atan,
    col,
    concat,
    cos,
    degrees,
    flatten,
    forall,
    get,
    greatest,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sinh,
    size,
    sqrt,
    struct,
    tan,
    transform,
    try_divide,
    when,
)

from tripgap.functions.numbers import array_sum, clamp
from tripgap.settings import BoundingBox

EARTH_RADIUS_M = 6_371_008.8
MERCATOR_RADIUS_M = 6_378_137.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
WORLD = BoundingBox(west=-180.0, south=-90.0, east=180.0, north=90.0)


class Segment(NamedTuple):
    """A line segment from (x0, y0) to (x1, y1), where x is longitude and y is latitude."""

    x0: Column
    y0: Column
    x1: Column
    y1: Column

    @classmethod
    def named(cls, prefix: str = "") -> "Segment":
        """Build a segment from the columns ``x0``, ``y0``, ``x1`` and ``y1``, with an optional name prefix."""
        return cls(*[col(prefix + name) for name in cls._fields])

    @classmethod
    def between(cls, start: Column, end: Column) -> "Segment":
        """Build a segment from its two endpoints."""
        return cls(start["lng"], start["lat"], end["lng"], end["lat"])

    @property
    def dx(self) -> Column:
        return self.x1 - self.x0

    @property
    def dy(self) -> Column:
        return self.y1 - self.y0

    @property
    def length_squared(self) -> Column:
        dx, dy = self.dx, self.dy
        return dx * dx + dy * dy

    def at(self, fraction: Column | float) -> tuple[Column, Column]:
        """Interpolate the point at ``fraction`` of the segment's length."""
        return self.x0 + self.dx * fraction, self.y0 + self.dy * fraction

    def side(self, x: Column, y: Column) -> Column:
        """Return the cross product: the signed distance of (x, y) left of the line, times the segment's length."""
        return self.dx * (y - self.y0) - self.dy * (x - self.x0)

    def share_at(self, x: Column, y: Column) -> Column:
        """Project (x, y) onto the line and return its fraction along the segment; null for a zero-length segment."""
        return try_divide(
            self.dx * (x - self.x0) + self.dy * (y - self.y0), self.length_squared
        )


def point(lng: Column, lat: Column) -> Column:
    """Build a point struct from longitude and latitude."""
    return struct(lng.alias("lng"), lat.alias("lat"))


def in_box(lng: Column, lat: Column, bbox: BoundingBox) -> Column:
    """Return whether a point is inside ``bbox`` or on its boundary. Never true for null or NaN."""
    return lng.between(bbox.west, bbox.east) & lat.between(bbox.south, bbox.north)


def bounds(points: Column) -> dict[str, Column]:
    """Return the bounding box of an array of points, keyed by column name."""
    return {
        "min_lng": array_min(points["lng"]),
        "min_lat": array_min(points["lat"]),
        "max_lng": array_max(points["lng"]),
        "max_lat": array_max(points["lat"]),
    }


def vertices(outline: Column) -> Column:
    """Flatten all rings of an outline into one array of vertices."""
    return flatten(flatten(outline))


def close_ring(ring: Column) -> Column:
    """Close ``ring`` by appending its first point."""
    return concat(ring, F.slice(ring, 1, 1))


def point_pairs(line: Column) -> Column:
    """Return the consecutive point pairs of a line as ``array<struct<start, end>>``."""
    num_pairs = greatest(size(line) - 1, lit(0))
    zipped = arrays_zip(F.slice(line, 1, num_pairs), F.slice(line, 2, num_pairs))
    return zipped.cast(
        "array<struct<start:struct<lng:double,lat:double>,end:struct<lng:double,lat:double>>>"
    )


def signed_area(ring: Column) -> Column:
    """Return a ring's planar area in square degrees, positive if anticlockwise. The ring need not be closed."""
    origin = get(ring, 0)
    cross_products = transform(
        point_pairs(ring),
        lambda pair: Segment.between(pair["start"], pair["end"]).side(
            origin["lng"], origin["lat"]
        ),
    )
    return array_sum(cross_products) / 2


def outline_area(outline: Column) -> Column:
    """Return the planar area in square degrees: exterior rings minus holes, regardless of winding order."""

    def ring_contribution(ring: Column, ring_index: Column) -> Column:
        return F.abs(signed_area(ring)) * when(ring_index == 0, 1.0).otherwise(-1.0)

    return array_sum(
        flatten(
            transform(outline, lambda polygon: transform(polygon, ring_contribution))
        )
    )


def unit_vector(lng: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Convert longitude and latitude to Cartesian coordinates on the unit sphere."""
    lng, lat = radians(lng), radians(lat)
    return cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)


def great_circle_m(lng0: Column, lat0: Column, lng1: Column, lat1: Column) -> Column:
    """Return the haversine distance between two points, in metres."""
    lng_term = (
        cos(radians(lat0))
        * cos(radians(lat1))
        * F.pow(sin(radians(lng1 - lng0) / 2), 2)
    )
    haversine = F.pow(sin(radians(lat1 - lat0) / 2), 2) + lng_term
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def local_distance_m(lng: Column, lat: Column, segment: Segment) -> Column:
    """Return the point-to-segment distance in metres, using an equirectangular projection centred on the point."""
    lng_scale = cos(radians(lat))
    projected = Segment(
        (segment.x0 - lng) * lng_scale,
        segment.y0 - lat,
        (segment.x1 - lng) * lng_scale,
        segment.y1 - lat,
    )
    origin = lit(0.0)
    return (
        hypot(*projected.at(clamp(projected.share_at(origin, origin), 0.0, 1.0)))
        * METRES_PER_DEGREE
    )


def convex_distance_m(lng: Column, lat: Column, ring: Column) -> Column:
    """Return ``local_distance_m`` to a closed, convex, anticlockwise ring, or 0 if the point is inside it."""
    edges = point_pairs(ring)
    is_inside = forall(
        edges,
        lambda pair: Segment.between(pair["start"], pair["end"]).side(lng, lat) >= 0,
    )
    distances = transform(
        edges,
        lambda pair: local_distance_m(
            lng, lat, Segment.between(pair["start"], pair["end"])
        ),
    )
    return when(is_inside, 0.0).otherwise(array_min(distances))


def spherical_area_km2(ring: Column) -> Column:
    """Return the spherical area enclosed by a closed ring of great-circle arcs, in square kilometres."""

    def spherical_excess(pair: Column) -> Column:
        edge = Segment.between(pair["start"], pair["end"])
        tan_half_dx, tan_half_y0, tan_half_y1 = (
            tan(radians(angle) / 2) for angle in (edge.dx, edge.y0, edge.y1)
        )
        return (
            atan(
                tan_half_dx
                * (tan_half_y0 + tan_half_y1)
                / (tan_half_y0 * tan_half_y1 + 1)
            )
            * 2
        )

    return (
        F.abs(array_sum(transform(point_pairs(ring), spherical_excess)))
        * (EARTH_RADIUS_M / 1_000) ** 2
    )


def from_mercator(vertex: Column) -> Column:
    """Reproject a point from spherical Mercator metres (EPSG:3857) to degrees."""
    return point(
        degrees(vertex["lng"] / MERCATOR_RADIUS_M),
        degrees(atan(sinh(vertex["lat"] / MERCATOR_RADIUS_M))),
    )


def map_vertices(outline: Column, func) -> Column:
    """Apply ``func`` to every vertex of an outline."""
    return transform(
        outline, lambda polygon: transform(polygon, lambda ring: transform(ring, func))
    )
