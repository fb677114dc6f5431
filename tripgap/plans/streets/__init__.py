"""Street extraction, loading, export and network analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripgap.functions.geometry import bounds
from tripgap.jobs import streets as jobs
from tripgap.operators import cropping, network, streets
from tripgap.plans.inputs import Inputs, create_scratch_table

_POINT_COUNT = "size(points) AS point_count"


def map_extract_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop the regional map extract to the city and store it, so downstream jobs avoid scanning the full extract.

    Ways are not clipped. One row per stored way and node, with its reference count and whether it lies entirely
    within the city bounding box.
    """
    return cropping.list_extract_elements(
        jobs.store_crop(
            create_scratch_table(spark, "city_map"), Inputs(spark, data_dir).map_extract
        )
    )


def drivable_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivable ways in the full regional extract, with their road class and name.

    The road class must exactly match one of the 13 values in ``DRIVABLE_CLASSES``.
    """
    return streets.filter_drivable_ways(Inputs(spark, data_dir).table("map_ways"))


def street_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city's drivable street lines from the map extract, write them as GeoParquet and read them back.

    One row per drivable way whose bounding box intersects the city's, with its unclipped geometry as WKB. Ways with a
    missing node or only one distinct point are skipped.
    """
    streets_df = jobs.store_extract(
        create_scratch_table(spark, "streets"),
        Inputs(spark, data_dir).extracted_streets,
    )
    return streets_df.selectExpr(
        "osm_id", "highway", "street_name", _POINT_COUNT, "hex(geometry) AS wkb_hex"
    )


def streets_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the city's drivable streets by road class.

    Each way counts once regardless of length. Rows are ordered by count descending.
    """
    return streets.count_by_class(Inputs(spark, data_dir).extracted_streets)


def street_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ways in the map extract by outcome: kept as a street, or skipped with a reason.

    One row per raw road class tag and outcome. Reveals misspelled classes and extracts whose streets were truncated
    by cropping.
    """
    return streets.street_funnel(*Inputs(spark, data_dir).map_extract)


def street_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load source street lines into a table, keeping the first row per ID, and summarize each street.

    Rows with unparseable geometry are dropped before deduplication. One row per street, with its point count and
    bounding box.
    """
    loaded_df = jobs.load_streets(
        create_scratch_table(spark, "street_table"),
        Inputs(spark, data_dir).table("street_lines"),
    )
    summary_df = loaded_df.selectExpr(
        "osm_id", "row_pos", "highway", "street_name", _POINT_COUNT, "points"
    )
    return summary_df.withColumns(bounds(col("points"))).drop("points")


def street_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the source street rows rejected by the load, each with its rejection reason.

    The reason is the geometry error, or ``superseded`` if the street was already loaded from an earlier row.
    """
    lines = Inputs(spark, data_dir).table("street_lines")
    quarantined_df = jobs.quarantine_lines(
        create_scratch_table(spark, "street_quarantine"), lines
    )
    return quarantined_df.selectExpr(
        "row_pos", "extract_date", "osm_id", "length(geom_wkb) AS wkb_bytes", "reason"
    )


def street_extract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the map extracts into the street table in date order, keeping the latest version of each street.

    One row per street seen in any extract, with its first and last extract dates and the number of actual changes.
    Streets missing from a later extract are not deleted.
    """
    merged_df = jobs.merge_extracts(
        create_scratch_table(spark, "street_table"),
        Inputs(spark, data_dir).table("street_lines"),
    )
    history_columns = ["first_extract", "last_extract", "change_count"]
    return merged_df.selectExpr(
        "osm_id", "row_pos", "highway", "street_name", _POINT_COUNT, *history_columns
    )


def street_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded streets as GeoJSON for web maps, then read the files back and summarize each street.

    The files contain one Feature per line. One row per street, with its geometry and endpoint coordinates.
    """
    exported_df = jobs.export_geojson(
        create_scratch_table(spark, "street_geojson"),
        Inputs(spark, data_dir).loaded_streets,
    )
    endpoint_exprs = [
        f"element_at(points, {position}).{axis} AS {endpoint}_{axis}"
        for endpoint, position in (("start", 1), ("end", -1))
        for axis in ("lng", "lat")
    ]
    return exported_df.selectExpr(
        "osm_id", "highway", "street_name", "geom_json", _POINT_COUNT, *endpoint_exprs
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the street network to identify disconnected streets.

    One row per street. Each component is labelled with its smallest street ID, and the largest is the main component.
    """
    inputs = Inputs(spark, data_dir)
    return network.road_components(inputs.extracted_streets, inputs.table("way_nodes"))


def hub_road_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the street nodes within an 800-metre walk of each transit hub, by network distance.

    A path may begin with a straight line to any node within 200 metres. One row per hub and node, with the shortest
    walking distance.
    """
    inputs = Inputs(spark, data_dir)
    return network.find_walkable_nodes(
        inputs.street_steps, inputs.table("transit_hubs")
    )


def street_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the city's streets into blocks at every junction, with length, direction and driving time.

    One row per street and block, numbered along the street. Driving time assumes travel at the speed limit.
    """
    inputs = Inputs(spark, data_dir)
    return network.split_street_blocks(inputs.street_steps, inputs.table("map_ways"))
