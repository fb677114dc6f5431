"""Serving tables for the dashboard."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tripgap.operators import dashboard, nearby, roads
from tripgap.runtime import run_concurrently
from tripgap.settings import STATUSES
from tripgap.sources.catalog import Warehouse
from tripgap.sources.stored import StoredTable

log = logging.getLogger(__name__)

SERVING_TABLE = "serving_cells"


def update_road_counts(revenue: StoredTable, streets: DataFrame) -> DataFrame:
    """Update the stored revenue table with the street count for each cell and return the updated rows.

    The column is added if it is missing. All counts are recomputed, so a cell with no remaining streets resets to 0.
    """
    cells = revenue.read()
    revenue.replace(roads.add_road_counts(cells, roads.road_counts(cells, streets)))
    updated = revenue.read()
    log.info("%d cells have a road", updated.filter("road_segment_count > 0").count())
    return updated


def publish_serving_table(
    warehouse: Warehouse, cells: DataFrame, metadata: dict | None = None
) -> None:
    """Overwrite the serving table with ``cells`` that have revenue loss and road counts, adding hexagon boundaries."""
    warehouse.publish(SERVING_TABLE, dashboard.serving_cells(cells), note=metadata)


def read_serving_table(warehouse: Warehouse) -> DataFrame:
    """Read the published cells in the form used by the dashboard."""
    return dashboard.get_cells_with_geometry(warehouse.table(SERVING_TABLE))


class Panel(NamedTuple):
    """A dashboard panel's data, its key columns and its primary metric column (``figure``)."""

    rows: DataFrame
    key: list[str]
    figure: str


def dashboard_page(
    serving: DataFrame,
    hubs: DataFrame,
    statuses: Sequence[str] = STATUSES,
    borough: str | None = None,
) -> dict[str, Panel]:
    """Build all dashboard panels, keyed by name, using only the published serving table and the transit hubs.

    The ``statuses`` and ``borough`` filters apply only to the 2D map and the detail table.
    """
    cells = serving.filter("geom_json IS NOT NULL")
    cell_key = ["h3_cell"]
    status_key = ["zone_status"]
    filtered_cells = dashboard.filter_cells(cells, statuses, borough)
    return {
        "headline_kpis": Panel(dashboard.headline_kpis(cells), [], "total_loss_usd"),
        "status_breakdown": Panel(
            dashboard.status_breakdown(cells), status_key, "cell_count"
        ),
        "borough_loss_tiers": Panel(
            dashboard.borough_loss_tiers(cells), ["borough"], "loss_usd"
        ),
        "borough_filter_counts": Panel(
            dashboard.borough_filter_counts(cells),
            ["option_pos", *status_key],
            "shown_cells",
        ),
        "worst_zone": Panel(dashboard.worst_zone(cells), cell_key, "loss_share_pct"),
        "zone_detail_table": Panel(
            dashboard.detail_table(cells, statuses, borough), cell_key, "row_no"
        ),
        "map_features": Panel(
            dashboard.map_features(filtered_cells), cell_key, "road_segment_count"
        ),
        "loss_intensity": Panel(dashboard.loss_intensity(cells), cell_key, "elevation"),
        "hub_catchment": Panel(
            nearby.hub_catchment(cells, hubs), ["hub_id", *cell_key], "distance_meters"
        ),
        "road_stats_by_status": Panel(
            roads.stats_by_status(cells), status_key, "avg_road_segments"
        ),
        "road_distribution": Panel(
            roads.summarize_road_counts(cells), status_key, "median_roads"
        ),
    }


def summarize_dashboard(panels: dict[str, Panel]) -> DataFrame:
    """Union all panels, reducing each row to its ``panel`` name, key (``item``) and primary metric (``figure``)."""

    def summarize_panel(name: str, panel: Panel) -> DataFrame:
        item = concat_ws("|", *panel.key) if panel.key else lit("all")
        return panel.rows.select(
            lit(name), item, col(panel.figure).cast("double")
        ).toDF("panel", "item", "figure")

    return reduce(
        DataFrame.union, [summarize_panel(*entry) for entry in panels.items()]
    )


def store_dashboard(output: StoredTable, panels: dict[str, Panel]) -> None:
    """Overwrite ``output`` with one Parquet folder per panel, in a single atomic commit."""
    with output.replacing() as folder:
        writes = [
            partial(panel.rows.write.parquet, f"{folder}/{name}")
            for name, panel in panels.items()
        ]
        run_concurrently(output.spark, *writes)
