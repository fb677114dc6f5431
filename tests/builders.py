"""Builders for small, synthetic test inputs."""

import json
import math
import struct
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripgap.operators.trips import enrich_trips
from tripgap.sources.tables import SCHEMAS
from tripgap.sources.trip_files import TRIP_COLUMNS

# H3 cells for zones 1, 2 and 3. Zone 4 shares a cell with zone 3.
CELL_A = "882a100d2dfffff"
CELL_B = "882a107735fffff"
CELL_C = "882a107715fffff"
LOOKUP = [
    (1, CELL_A, "Alder", "North"),
    (2, CELL_B, "Birch", "South"),
    (3, CELL_C, None, None),
    (4, CELL_C, "Dill", "East"),
]
MONDAY = datetime(2023, 5, 1)

TRIP_SCHEMA = (
    ", ".join(f"{name} {dtype}" for name, dtype in TRIP_COLUMNS.items())
    + ", file_month string"
)
NARROW_TRIP_SCHEMA = (
    TRIP_SCHEMA.replace("vendorid bigint", "VendorID int")
    .replace("passenger_count double", "passenger_count bigint")
    .replace("airport_fee", "Airport_fee")
)
COUNTS_SCHEMA = "h3_cell string, day_of_week int, hour_of_day int, demand_trips bigint, supply_trips bigint"


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples in column order or dicts keyed by lowercase column name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    values = [
        (
            [row.get(name.lower()) for name in arrow_schema.names]
            if isinstance(row, dict)
            else row
        )
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in values],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: str, rows: list) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS.get(schema, schema), rows), path)
    return str(path)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def make_trip(
    origin=1,
    destination=2,
    at: datetime | None = MONDAY,
    seconds: float = 600,
    **overrides,
) -> dict:
    """Build a trip record with valid defaults, then apply ``overrides``."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": at,
        "tpep_dropoff_datetime": (at or MONDAY) + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": origin,
        "dolocationid": destination,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        "file_month": f"{at or MONDAY:%Y-%m}",
    } | overrides


def lookup(spark: SparkSession) -> DataFrame:
    return make_df(spark, "zone_lookup", LOOKUP)


def enriched(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return enrich_trips(make_df(spark, TRIP_SCHEMA, trips), lookup(spark))


def make_wkb(points: list, order: str = "<", kind: int = 2) -> bytes:
    coords = [coord for point in points for coord in point]
    return struct.pack(
        f"{order}BII{len(coords)}d", order == "<", kind, len(points), *coords
    )


def make_street_row(
    position: int,
    osm_id: int,
    geometry,
    name: str | None = "Main",
    month: int = 1,
    highway="primary",
):
    """Build a ``street_lines`` row. ``geometry`` is a list of points or raw bytes."""
    wkb = make_wkb(geometry) if isinstance(geometry, list) else geometry
    return position, date(2023, month, 15), osm_id, highway, name, wkb


def streets(spark: SparkSession, lines: list[list]) -> DataFrame:
    """Build a DataFrame of parsed streets with IDs starting at 0."""
    rows = [
        (osm_id, "primary", [tuple(point) for point in line])
        for osm_id, line in enumerate(lines)
    ]
    return make_df(
        spark,
        "osm_id bigint, highway string, points array<struct<lng: double, lat: double>>",
        rows,
    )


def make_point(x: float, y: float) -> list[float]:
    """Return ``[lng, lat]`` for an offset in hundredths of a degree east and north of a fixed origin in the city."""
    return [round(-74.0 + x / 100, 9), round(40.7 + y / 100, 9)]


def ring(*vertices: tuple[float, float]) -> list:
    return [make_point(*vertex) for vertex in (*vertices, vertices[0])]


def box(west: float, south: float, east: float, north: float) -> list:
    """Build a counterclockwise rectangular ring from bounds in ``make_point`` units."""
    return ring((west, south), (east, south), (east, north), (west, north))


def make_multi_polygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def make_zone_features(
    spark: SparkSession, geometries: list[str | None], ids: list | None = None
) -> DataFrame:
    """Build a ``zone_features`` DataFrame. IDs default to a sequence starting at 1."""
    ids = ids or [str(i + 1) for i in range(len(geometries))]
    rows = [
        (i, ids[i], f"Zone {i}", "North", geometry)
        for i, geometry in enumerate(geometries)
    ]
    return make_df(spark, "zone_features", rows)


def great_circle_m(start, end) -> float:
    (lng0, lat0), (lng1, lat1) = map(math.radians, start), map(math.radians, end)
    haversine = (
        math.sin((lat1 - lat0) / 2) ** 2
        + math.cos(lat0) * math.cos(lat1) * math.sin((lng1 - lng0) / 2) ** 2
    )
    return 2 * 6_371_008.8 * math.asin(math.sqrt(haversine))


def ring_area(points: list) -> float:
    """Return the signed planar area of a ring."""
    shifted = [(x - points[0][0], y - points[0][1]) for x, y in points]
    return sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(shifted, shifted[1:])) / 2


def polygon_contains(polygon: list, x: float, y: float) -> bool:
    edges = [edge for points in polygon for edge in zip(points, points[1:])]
    crossing_edges = [(a, b) for a, b in edges if (a[1] > y) != (b[1] > y)]
    return (
        sum(
            x < a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1])
            for a, b in crossing_edges
        )
        % 2
        == 1
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


def stop(*_, **__):
    raise SimulatedJobFailure


def make_download_row(
    download_id: int,
    month: str,
    columns: list | None,
    size: int | None = 10_000_000,
    day: int = 1,
) -> tuple:
    return download_id, month, f"{month}.parquet", datetime(2024, 1, day), size, columns
