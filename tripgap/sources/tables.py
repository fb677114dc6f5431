"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

# The two trip tables have different column types, so their schemas are inferred from the files.
TRIP_TABLES = ("trips_legacy", "trips")

SCHEMAS = {
    "trip_files": "download_id bigint, file_month string, file_name string, fetched_at timestamp_ntz, "
    "size_bytes bigint, footer_columns array<struct<col_name: string, col_type: string>>",
    "zone_lookup": "location_id bigint, h3_res8 string, zone_name string, borough string",
    "zone_features": "feature_pos bigint, locationid string, zone_name string, borough string, geom_json string",
    "zone_files": "download_id bigint, fetched_at timestamp_ntz, payload string",
    "borough_shapes": "borough_id bigint, borough string, geom_json string",
    "transit_hubs": "hub_id bigint, hub_name string, lng double, lat double",
    "map_ways": "osm_id bigint, tags map<string, string>",
    "way_nodes": "osm_id bigint, node_pos bigint, node_id bigint",
    "map_nodes": "node_id bigint, lng double, lat double",
    "street_lines": "row_pos bigint, extract_date date, osm_id bigint, highway string, street_name string, "
    "geom_wkb binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trip_paths(data_dir: str) -> list[str]:
    """Return the paths of the raw trip tables, one per schema."""
    return [table_path(data_dir, name) for name in TRIP_TABLES]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
