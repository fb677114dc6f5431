"""Conversions between GeoJSON and the geometry columns of ``tripgap.functions.geometry``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    get_json_object,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from tripgap.functions.geometry import map_vertices, point, vertices

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_POSITIONS_SCHEMA = "array<array<double>>"


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``fields`` from ``text``, returning null unless it is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    ahead of a sentinel object, and is valid only if the sentinel is parsed as the second element.
    """
    sentinel = octet_length(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"text_bytes":'), sentinel.cast("string"), lit("}]")
    )
    items = from_json(
        wrapped_json, f"array<struct<{fields}, text_bytes: int>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        array(items), lambda parsed: get(parsed, 1)["text_bytes"] == sentinel
    )
    return get(get(validated, 0), 0)


def _to_point(position: Column) -> Column:
    return point(get(position, 0), get(position, 1))


def _to_position(vertex: Column) -> Column:
    return array(vertex["lng"], vertex["lat"])


def _all_finite(outline: Column) -> Column:
    return forall(
        vertices(outline),
        lambda vertex: F.abs(vertex["lng"]) + F.abs(vertex["lat"]) < float("inf"),
    )


def parse_outline(text: Column) -> Column:
    """Parse a Polygon or MultiPolygon into an outline; return null for other geometry types or malformed input."""
    geometry_type = get_json_object(text, "$.type")
    polygon_coords = parse_object(text, f"coordinates: array<{_POSITIONS_SCHEMA}>")[
        "coordinates"
    ]
    multi_polygon_coords = parse_object(
        text, f"coordinates: array<array<{_POSITIONS_SCHEMA}>>"
    )["coordinates"]
    positions = when(geometry_type == "MultiPolygon", multi_polygon_coords).when(
        geometry_type == "Polygon", array(polygon_coords)
    )
    return get(F.filter(array(map_vertices(positions, _to_point)), _all_finite), 0)


def line_points(geometry: Column) -> Column:
    """Return the points of a parsed LineString."""
    return transform(geometry["coordinates"], _to_point)


def _make_geometry(geometry_type: str, coordinates: Column) -> Column:
    return struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))


def line_string(line: Column) -> Column:
    """Build a LineString struct for ``to_json``."""
    return _make_geometry("LineString", transform(line, _to_position))


def polygon(ring: Column) -> Column:
    """Build a Polygon struct for ``to_json`` from a single closed ring."""
    return _make_geometry("Polygon", array(transform(ring, _to_position)))


def multi_polygon(outline: Column) -> Column:
    """Build a MultiPolygon struct for ``to_json``."""
    return _make_geometry("MultiPolygon", map_vertices(outline, _to_position))
