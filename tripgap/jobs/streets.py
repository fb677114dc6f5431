"""Jobs that write street data: the GeoParquet extract, the keyed street table and its GeoJSON export."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from tripgap.operators import streets as street_ops
from tripgap.operators.cropping import MapExtract, crop_extract
from tripgap.runtime import run_concurrently
from tripgap.settings import CITY_BBOX, BoundingBox
from tripgap.sources.geojson_files import read_street_features, write_street_features
from tripgap.sources.geoparquet import read_geoparquet, write_geoparquet
from tripgap.sources.stored import StoredTable
from tripgap.sources.tables import table_path

log = logging.getLogger(__name__)


def store_extract(
    output: StoredTable, extracted: DataFrame, metadata: dict | None = None
) -> DataFrame:
    """Overwrite ``output`` with extracted streets as GeoParquet, log counts by class and return the stored rows."""
    with output.replacing(metadata) as folder:
        write_geoparquet(
            extracted.select("osm_id", "highway", "street_name", "points"), folder
        )
    streets = read_geoparquet(output.spark, output.folder)
    log.info(
        "Streets per class: %s", dict(street_ops.count_by_class(streets).collect())
    )
    return streets


def store_crop(
    output: StoredTable, extract: MapExtract, bbox: BoundingBox = CITY_BBOX
) -> MapExtract:
    """Overwrite ``output`` with the part of a map extract that intersects ``bbox`` and return the stored extract.

    The three tables are committed atomically, and the current folder can be used as the data directory for map queries.
    """
    with output.replacing() as folder:
        tables = crop_extract(extract, bbox)._asdict().items()
        run_concurrently(
            output.spark,
            *[
                partial(df.write.parquet, table_path(folder, name))
                for name, df in tables
            ]
        )
    return MapExtract(
        *[
            output.spark.read.parquet(table_path(output.folder, name))
            for name in MapExtract._fields
        ]
    )


def load_streets(
    table: StoredTable, lines: DataFrame, recreate: bool = True
) -> DataFrame:
    """Load ``lines``, deduplicated to the first valid row per ID, then log the row count and return the stored rows.

    With ``recreate=False``, existing streets are left unchanged and only new IDs are inserted.
    """
    streets = street_ops.loaded_streets(lines)
    if recreate or not table.exists:
        table.replace(streets)
    else:
        table.append(streets.join(table.read(), "osm_id", "left_anti"))
    loaded = table.read()
    log.info("%d streets are loaded", loaded.count())
    return loaded


def quarantine_lines(table: StoredTable, lines: DataFrame) -> DataFrame:
    """Write the full record and rejection reason of every row ``load_streets`` drops, and return the stored rows."""
    table.replace(street_ops.find_rejected_lines(lines))
    return table.read()


def merge_extract(table: StoredTable, lines: DataFrame) -> None:
    """Atomically upsert ``lines`` into the street table, keeping the latest version of each street."""
    table.replace(
        street_ops.merge_versions(table.read() if table.exists else None, lines)
    )


def merge_extracts(table: StoredTable, lines: DataFrame) -> DataFrame:
    """Merge the extracts in ``lines`` in date order, committing after each, and return the stored rows.

    Every commit rewrites the table. ``merge_extract`` applies an entire backlog in one commit, with the same result.
    """
    # Use epoch days, because Python dates before the Gregorian cutover do not round-trip as Spark literals.
    for day in sorted(
        day for (day,) in lines.select(unix_date("extract_date")).distinct().collect()
    ):
        merge_extract(
            table, lines.filter(col("extract_date") == date_from_unix_date(lit(day)))
        )
    if not table.exists:
        merge_extract(table, lines)
    return table.read()


def export_geojson(output: StoredTable, streets: DataFrame) -> DataFrame:
    """Overwrite ``output`` with newline-delimited GeoJSON Features and return the stored rows."""
    with output.replacing() as folder:
        write_street_features(streets, folder)
    return read_street_features(output.spark, output.folder)
