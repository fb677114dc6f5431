"""Queries for zone geometries, the zone-to-cell lookup and the H3 grid."""

from pyspark.sql import DataFrame, SparkSession

from tripgap.jobs import zones as jobs
from tripgap.operators import grid, zone_files, zones
from tripgap.plans.inputs import Inputs, create_scratch_table


def zone_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the downloaded zone files, store the latest valid one and return a validation report.

    A valid file meets the minimum size, declares the FeatureCollection type and parses completely. One row per
    download, with its validation result. A rejected download never overwrites the stored file.
    """
    return jobs.land_zone_file(
        create_scratch_table(spark, "zone_file"),
        Inputs(spark, data_dir).table("zone_files"),
    )


def zones_to_wgs84(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of every valid zone file, with their geometry size and bounds in WGS84 degrees.

    One row per file and feature. Spherical Mercator is reprojected; files in other coordinate systems are skipped.
    """
    validated_files = zone_files.validate_zone_files(
        Inputs(spark, data_dir).table("zone_files")
    )
    return zone_files.summarize_geometries(zone_files.extract_features(validated_files))


def zone_grid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the H3 grid covering the current zone file, and store it if the cell count is in the expected range.

    One row per cell whose centre is in a zone. ``size_ok`` is true for 900 to 1,200 cells; any other count suggests a
    corrupt zone file.
    """
    return jobs.build_grid(
        create_scratch_table(spark, "grid"), Inputs(spark, data_dir).table("zone_files")
    )


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and area-weighted centroid of each zone geometry.

    One row per feature with nonzero area. Degrees are treated as planar coordinates and holes are subtracted.
    """
    nonempty_features = zones.filter_nonempty_features(
        Inputs(spark, data_dir).table("zone_features")
    )
    centroids = zones.centroids(
        nonempty_features, ["feature_pos", "locationid", "area_deg2"]
    )
    return centroids.select(
        "feature_pos", "locationid", "centroid_lng", "centroid_lat", "area_deg2"
    )


def zone_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each zone to the cell containing its centroid, write the lookup as CSV and read it back.

    One row per zone ID, from the first feature with that ID and a usable geometry. Trips only have zone IDs, so this
    lookup is needed to map them to grid cells.
    """
    return jobs.store_lookup(
        create_scratch_table(spark, "zone_lookup"),
        Inputs(spark, data_dir).derived_lookup,
    )


def lookup_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the features, zones and cells remaining at each step of building the lookup.

    Returns a single row. ``shared_cells`` counts the cells that two or more zones map to.
    """
    return zones.lookup_cardinality(Inputs(spark, data_dir).table("zone_features"))


def duplicate_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone features with duplicate IDs, which would fan out the trip join unless deduplicated.

    IDs are compared numerically. One row per affected feature, with the first occurrence in the file flagged.
    """
    return zones.find_duplicate_zone_ids(Inputs(spark, data_dir).table("zone_features"))


def lookup_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the manually maintained lookup and the one derived from zone geometries.

    One row per zone that is missing from either lookup or mapped to different cells, with its clean pickup and
    dropoff counts. Shows the impact of switching from one lookup to the other.
    """
    inputs = Inputs(spark, data_dir)
    return zones.lookup_disagreements(
        inputs.lookup, inputs.derived_lookup, inputs.clean_trips
    )


def service_area_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve all zones into a single service area geometry and store it as GeoJSON.

    Returns a single row with the geometry and its area. Shared boundaries are removed; islands and holes are preserved.
    """
    features = Inputs(spark, data_dir).table("zone_features")
    return jobs.store_service_area(
        create_scratch_table(spark, "service_area"), features
    )


def cell_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre and six vertices of every cell in the lookup.

    Six rows per cell, ordered anticlockwise from the northernmost vertex.
    """
    return grid.cell_corners(Inputs(spark, data_dir).lookup_cells)


def node_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an H3 cell and its parent cell to every map node in the city bounding box.

    One row per node; nodes outside the box get no cell. Use ``grid.index_points`` to index any other table of points.
    """
    return grid.index_nodes(Inputs(spark, data_dir).table("map_nodes"))


def borough_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reported cell's borough label against the borough polygon containing its centre.

    One row per reported cell: MATCH, MISMATCH, or UNMATCHED if no polygon contains the centre.
    """
    inputs = Inputs(spark, data_dir)
    spatial_boroughs = zones.assign_spatial_boroughs(
        inputs.lookup_cells, inputs.table("borough_shapes")
    )
    return zones.check_borough_labels(inputs.revenue_loss, spatial_boroughs)


def area_weighted_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each zone's pickups and dropoffs across all the cells it overlaps, rather than to a single cell.

    Trips are weighted by the cell's share of the zone's area, so counts are fractional but their totals are
    preserved.
    """
    inputs = Inputs(spark, data_dir)
    return zones.compute_area_weighted_gap(inputs.clean_trips, inputs.zones)
