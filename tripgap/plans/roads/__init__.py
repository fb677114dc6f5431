"""Road access metrics by cell and zone, used to test whether poor access explains supply shortages."""

from pyspark.sql import DataFrame, SparkSession

from tripgap.jobs.serving import update_road_counts
from tripgap.operators import nearest, network, roads, zone_files, zones
from tripgap.operators.gap import LOSS_COLUMN
from tripgap.plans.inputs import Inputs, create_scratch_table
from tripgap.runtime import materialize


def road_density_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streets that intersect each reported cell and write the counts to the revenue table.

    A street counts once per cell it intersects, even with no vertex inside the cell. Cells without streets get 0.
    """
    inputs = Inputs(spark, data_dir)
    revenue_table = create_scratch_table(spark, "revenue_loss")
    revenue_table.replace(inputs.revenue_loss)
    updated_df = update_road_counts(revenue_table, inputs.loaded_streets)
    return updated_df.select(
        "h3_cell", "zone_name", "zone_status", LOSS_COLUMN, "road_segment_count"
    )


def road_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare road counts across undersupplied, balanced and oversupplied cells.

    One row per observed status, ordered by mean descending. Includes cells without roads.
    """
    return roads.stats_by_status(Inputs(spark, data_dir).cells_with_roads)


def road_access_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare road access in undersupplied and oversupplied cells, and count the cells that have roads.

    Returns a single row. If the undersupplied mean road count is at least 80% of the oversupplied mean, road access
    does not explain the shortages.
    """
    inputs = Inputs(spark, data_dir)
    return roads.compare_road_access(inputs.cells_with_roads, inputs.loaded_streets)


def road_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of road counts by status.

    One row per status with exact quartiles, whiskers and the number of outlier cells.
    """
    return roads.summarize_road_counts(Inputs(spark, data_dir).cells_with_roads)


def undersupplied_road_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undersupplied cells with their road count, unmet demand share and revenue loss.

    Rows are ranked by loss descending. Loss is in millions of dollars.
    """
    return roads.undersupplied_report(Inputs(spark, data_dir).cells_with_roads)


def road_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road density, in kilometres per square kilometre, for every cell in the lookup.

    Streets are clipped to the cell boundary. Unlike a street count, this metric is not biased towards cells with many
    short streets.
    """
    inputs = Inputs(spark, data_dir)
    return roads.compute_road_density(inputs.lookup_cells, inputs.loaded_streets)


def junction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count junctions and dead ends per cell, a road access metric independent of how streets were digitized.

    One row per cell in the city bounding box with at least one junction or dead end.
    """
    return network.compute_junction_density(Inputs(spark, data_dir).street_steps)


def nearest_road_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest street to the centre of each city grid cell, with no distance limit.

    One row per cell. Distance is measured to the closest point on the line, and ties go to the smallest street ID.
    """
    inputs = Inputs(spark, data_dir)
    cells = materialize(
        zones.polyfill_cells(
            zone_files.get_latest_features(inputs.table("zone_files")), "feature_pos"
        )
    )
    return nearest.find_nearest_streets(
        cells, "h3_cell", inputs.loaded_streets
    ).withColumnRenamed("h3_cell", "h3_index")


def streets_clipped_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip streets to zone boundaries and compute their length within each zone.

    One row per street and zone that overlap by more than a centimetre, with the overlap's share of the street length.
    """
    inputs = Inputs(spark, data_dir)
    return roads.clip_to_zones(inputs.loaded_streets, inputs.zones)
