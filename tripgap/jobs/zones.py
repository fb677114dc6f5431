"""Jobs that write the zone file and its derived datasets: the lookup table, city grid and service area."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tripgap.operators import dissolve, zone_files, zones
from tripgap.runtime import materialize
from tripgap.settings import GRID_CELL_RANGE, MIN_ZONE_FILE_BYTES
from tripgap.sources.geojson_files import write_document
from tripgap.sources.lookup_csv import read_lookup_csv, write_lookup_csv
from tripgap.sources.stored import StoredTable

log = logging.getLogger(__name__)

ZONE_FILE = "zones.geojson"
SERVICE_AREA_FILE = "service_area.geojson"


def land_zone_file(
    output: StoredTable, downloads: DataFrame, min_bytes: int = MIN_ZONE_FILE_BYTES
) -> DataFrame:
    """Write the latest valid download unchanged to ``ZONE_FILE`` and return a validation report for all downloads.

    If no download is valid, the existing file is left in place.
    """
    report = materialize(
        zone_files.build_landing_report(
            zone_files.validate_zone_files(downloads, min_bytes)
        )
    )
    latest = zone_files.get_latest_file(report).first()
    is_current = (
        lit(False) if latest is None else col("download_id") == latest["download_id"]
    )
    if latest is None:
        log.warning("No download is a sound zone file")
    else:
        with output.replacing(note={"download_id": latest["download_id"]}) as folder:
            write_document(
                downloads.filter(is_current).select("payload"), folder, ZONE_FILE
            )
    return report.withColumn("is_current", is_current).drop("fetched_at")


def build_grid(
    output: StoredTable,
    downloads: DataFrame,
    size_range: tuple[int, int] = GRID_CELL_RANGE,
    min_bytes: int = MIN_ZONE_FILE_BYTES,
) -> DataFrame:
    """Return the grid for the latest valid zone file, writing it only if its cell count is within ``size_range``."""
    cells = zones.build_city_grid(
        zone_files.get_latest_features(downloads, min_bytes), size_range
    )
    if cells.filter("size_ok").isEmpty():
        log.warning(
            "The grid does not have %d to %d cells and is not published", *size_range
        )
    else:
        output.replace(cells.drop("size_ok"))
    return cells


def store_lookup(
    output: StoredTable, lookup: DataFrame, note: dict | None = None
) -> DataFrame:
    """Write a lookup table as CSV and read it back."""
    with output.replacing(note) as folder:
        write_lookup_csv(lookup, folder)
    return read_lookup_csv(output.spark, output.folder)


def store_service_area(output: StoredTable, features: DataFrame) -> DataFrame:
    """Dissolve all zone geometries, write the result to ``SERVICE_AREA_FILE`` and return it as a single row."""
    area = materialize(dissolve.service_area(zones.filter_nonempty_features(features)))
    empty_geometry = lit('{"type":"MultiPolygon","coordinates":[]}')
    with output.replacing() as folder:
        write_document(
            area.select(coalesce("geom_json", empty_geometry)),
            folder,
            SERVICE_AREA_FILE,
        )
    return area
