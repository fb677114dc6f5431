"""Validate downloaded zone GeoJSON files and extract their features in WGS84 coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    concat_ws,
    contains,
    desc,
    from_json,
    get,
    get_json_object,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    posexplode,
    substring,
    when,
)

from tripgap.functions import geojson, geometry
from tripgap.operators.zones import parse_geometries
from tripgap.runtime import add_columns_without_pushdown, repartition_across_cores
from tripgap.settings import MIN_ZONE_FILE_BYTES

ACCEPTED = "ACCEPTED"

# A valid export declares its GeoJSON type near the start of the file; an error page does not.
TYPE_MARKER = b'"FeatureCollection"'
MARKER_SEARCH_BYTES = 200


def validate_zone_files(
    downloads: DataFrame, min_bytes: int = MIN_ZONE_FILE_BYTES
) -> DataFrame:
    """Return each download's ``size_bytes`` and ``verdict``, plus ``crs`` and ``features`` as JSON text if accepted.

    Only files that pass the inexpensive size and type marker checks are parsed.
    """
    size = octet_length("payload").cast("long")
    has_marker = contains(
        substring(col("payload").cast("binary"), 1, MARKER_SEARCH_BYTES),
        lit(TYPE_MARKER),
    )
    reject_reason = when(~(size >= min_bytes).eqNullSafe(True), "TOO_SMALL").when(
        ~has_marker, "NO_MARKER"
    )
    parsed = geojson.parse_object(
        col("payload"), "crs: string, features: array<string>"
    )
    verdict = coalesce(
        reject_reason, when(isnull("file.features"), "UNREADABLE").otherwise(ACCEPTED)
    )
    return add_columns_without_pushdown(
        downloads, file=when(reject_reason.isNull(), parsed)
    ).select(
        "download_id",
        "fetched_at",
        size.alias("size_bytes"),
        verdict.alias("verdict"),
        "file.crs",
        "file.features",
    )


def _filter_accepted(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter(col("verdict") == ACCEPTED)


def get_latest_file(validated_files: DataFrame) -> DataFrame:
    """Return the most recently fetched accepted download, or an empty DataFrame if there is none."""
    return (
        _filter_accepted(validated_files)
        .orderBy(desc("fetched_at"), desc("download_id"))
        .limit(1)
    )


def build_landing_report(validated_files: DataFrame) -> DataFrame:
    """Report each download's verdict and, if accepted, its feature count and its first feature's property keys."""
    keys = json_object_keys(
        from_json(get("features", 0), "properties string")["properties"]
    )
    keys_csv = concat_ws(",", array_sort(array_distinct(keys)))
    return validated_files.select(
        "download_id",
        "fetched_at",
        "size_bytes",
        "verdict",
        array_size("features").alias("feature_count"),
        when(col("verdict") == ACCEPTED, keys_csv).alias("property_keys"),
    )


def _crs_ends_with(*codes: str) -> Column:
    return get_json_object("crs", "$.properties.name").rlike(f"({'|'.join(codes)})\\z")


def extract_features(validated_files: DataFrame) -> DataFrame:
    """Explode each accepted file into one row per feature, with its full ``outline`` in WGS84 degrees.

    Web Mercator coordinates are reprojected. Files in any other CRS are rejected and produce no rows.
    """
    is_wgs84 = col("crs").isNull() | _crs_ends_with("CRS84", "4326")
    is_mercator = _crs_ends_with("3857")
    supported_files = _filter_accepted(validated_files).filter(is_wgs84 | is_mercator)
    exploded = supported_files.select(
        "download_id",
        is_mercator.alias("in_metres"),
        posexplode("features").alias("position", "text"),
    )
    schema = "properties struct<locationid: string, zone: string, borough: string>, geometry string"
    # Each file is a single row, so repartition its features to parse their geometries in parallel.
    repartitioned = repartition_across_cores(exploded, "download_id", "position")
    features = repartitioned.withColumn(
        "feature", from_json("text", schema)
    ).selectExpr(
        "download_id",
        "bigint(position) AS feature_pos",
        "feature.properties.locationid AS locationid",
        "feature.properties.zone AS zone_name",
        "feature.properties.borough AS borough",
        "feature.geometry AS geom_json",
        "in_metres",
    )
    outline = col("outline")
    reprojected = when(
        col("in_metres"), geometry.map_vertices(outline, geometry.from_mercator)
    ).otherwise(outline)
    return (
        parse_geometries(features).withColumn("outline", reprojected).drop("in_metres")
    )


def get_latest_features(
    downloads: DataFrame, min_bytes: int = MIN_ZONE_FILE_BYTES
) -> DataFrame:
    """Run ``extract_features`` on the latest valid download. The result is empty if there is none."""
    return extract_features(get_latest_file(validate_zone_files(downloads, min_bytes)))


def summarize_geometries(features: DataFrame) -> DataFrame:
    """Replace each ``outline`` with its polygon count, point count and bounding box."""
    flattened = add_columns_without_pushdown(
        features,
        polygon_count=array_size("outline"),
        points=geometry.vertices(col("outline")),
    )
    summary = flattened.withColumns(
        {"point_count": array_size("points"), **geometry.bounds(col("points"))}
    )
    return summary.fillna(0, ["polygon_count", "point_count"]).drop("outline", "points")
