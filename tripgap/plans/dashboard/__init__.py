"""Queries that back the dashboard panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripgap.jobs import serving
from tripgap.operators import dashboard, nearby
from tripgap.plans.inputs import Inputs
from tripgap.settings import STATUSES
from tripgap.sources.catalog import Warehouse


def publish_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cell losses, road counts and geometries as a catalog table, and read it back as the dashboard does.

    One row per reported cell with its hexagon as GeoJSON, ordered by loss descending.
    """
    target = Warehouse.scratch(spark, "serving")
    serving.publish_serving_table(target, Inputs(spark, data_dir).cells_with_roads)
    return serving.read_serving_table(target)


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving table and build all eleven dashboard panels using only that table and the transit hubs.

    Returns the key and primary metric of every panel row. Trips are scanned once, when the table is published.
    """
    serving_df = publish_serving_table(spark, data_dir)
    hubs = Inputs(spark, data_dir).table("transit_hubs")
    return serving.summarize_dashboard(serving.dashboard_page(serving_df, hubs))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total estimated loss and the counts of undersupplied and oversupplied cells.

    A single row aggregated over all reported cells; dashboard filters do not apply.
    """
    return dashboard.headline_kpis(Inputs(spark, data_dir).revenue_loss)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reported cells by status.

    Always returns three rows; a status with no cells has a count of 0.
    """
    return dashboard.status_breakdown(Inputs(spark, data_dir).revenue_loss)


def borough_loss_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate estimated loss by borough, assign tiers and compare each borough with the highest-loss one.

    One row per borough with an undersupplied cell. The tier is HIGH above $10 million and MEDIUM above $1 million.
    """
    return dashboard.borough_loss_tiers(Inputs(spark, data_dir).revenue_loss)


def borough_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough filter options with their cell counts by status.

    One row per option and status. ``All`` sorts first and is the only option that includes cells with no borough.
    """
    return dashboard.borough_filter_counts(Inputs(spark, data_dir).revenue_loss)


def worst_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell with the highest estimated loss and its share of the total.

    The result has one row, or is empty if no cell is undersupplied.
    """
    return dashboard.worst_zone(Inputs(spark, data_dir).revenue_loss)


def zone_detail_table(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = STATUSES,
    borough: str | None = None,
) -> DataFrame:
    """Build the detail table for the selected statuses and borough, with rates and amounts formatted for display.

    Rows are numbered by loss descending. The result is empty if no status is selected.
    """
    return dashboard.detail_table(
        Inputs(spark, data_dir).cells_with_roads, statuses, borough
    )


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2D map layer, with one labelled, coloured hexagon per reported cell.

    Red is undersupplied, yellow balanced and blue oversupplied. Missing names default to ``Unknown``.
    """
    return dashboard.map_features(Inputs(spark, data_dir).serving_cells)


def loss_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 3D map layer, with each undersupplied cell extruded in proportion to its loss.

    Heights are normalized so that the highest-loss cell has the maximum height.
    """
    return dashboard.loss_intensity(Inputs(spark, data_dir).cells_with_roads)


def hub_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undersupplied cells within 800 metres of a transit hub, to prioritize them for dispatch.

    One row per hub and cell whose centre is within that radius. The reported distance is to the cell's nearest edge,
    or 0 if the hub is inside the cell. Hubs without valid coordinates are skipped.
    """
    inputs = Inputs(spark, data_dir)
    return nearby.hub_catchment(inputs.revenue_loss, inputs.table("transit_hubs"))
