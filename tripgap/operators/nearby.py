"""Neighbourhood analysis of cells: parent hexagons, neighbours, contiguous regions and transit hubs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, inline, when

from tripgap.functions import hexgrid
from tripgap.functions.geometry import WORLD, convex_distance_m, in_box
from tripgap.functions.numbers import exact, rounded_fraction
from tripgap.operators import graphs, grid, spatial
from tripgap.operators.gap import (
    LOSS_COLUMN,
    NAME_COLUMNS,
    classify_cells,
    is_undersupplied,
    classify_ratio,
)
from tripgap.runtime import materialize
from tripgap.settings import WALK_RADIUS_M, GapRules


def aggregate_gap_by_parent(
    totals: DataFrame, rules: GapRules = GapRules()
) -> DataFrame:
    """Sum cell totals per parent hexagon. Undersupply that persists at this resolution is not just local."""
    demand = F.sum("total_demand_trips")
    supply = F.sum("total_supply_trips")
    parents = totals.groupBy(grid.parent_cell("h3_cell").alias("h3_parent_res7")).agg(
        count("*").alias("child_cells"),
        demand.alias("total_demand_trips"),
        supply.alias("total_supply_trips"),
        rounded_fraction(supply, demand).alias("supply_demand_ratio"),
    )
    status = classify_ratio(
        col("supply_demand_ratio"), rules.balanced_from, rules.balanced_to
    )
    return parents.withColumn(
        "zone_status", when(col("total_demand_trips") >= rules.min_demand, status)
    )


def neighbour_surplus(totals: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Sum the surplus within one and two steps of each undersupplied cell, with the share of its shortfall covered.

    Each cell's counts are exploded to the 19 positions in its radius-2 grid disk, so one groupBy replaces a self-join.
    """
    exploded = grid.add_lattice_coords(totals).select(
        "*", inline(hexgrid.step_array(hexgrid.grid_disk_offsets(2)))
    )
    by_target_cell = exploded.withColumns(
        {
            "steps": hexgrid.grid_distance(col("di"), col("dj")),
            "surplus": expr("greatest(total_supply_trips - total_demand_trips, 0)"),
        }
    ).groupBy(col("i") + col("di"), col("j") + col("dj"))
    cells = by_target_cell.agg(
        *[
            expr(f"max({name}) FILTER (WHERE steps = 0) AS {name}")
            for name in totals.columns
        ],
        expr("sum(if(steps = 1, surplus, 0)) AS adjacent_surplus"),
        expr("sum(if(steps > 0, surplus, 0)) AS nearby_surplus"),
    )
    return (
        classify_cells(cells, rules)
        .filter(is_undersupplied())
        .selectExpr(
            "h3_cell",
            "total_demand_trips - total_supply_trips AS shortfall",
            "adjacent_surplus",
            "nearby_surplus",
        )
        .selectExpr("*", "least(nearby_surplus / shortfall, 1D) AS coverable_share")
    )


def status_regions(cell_losses: DataFrame) -> DataFrame:
    """Assign each cell to a region: a connected component of adjacent cells with the same status."""
    with_coords = grid.add_lattice_coords(
        cell_losses.select("h3_cell", "zone_status", LOSS_COLUMN)
    )
    cells = materialize(
        with_coords.withColumn("vertex", hexgrid.hex_to_cell_id(col("h3_cell")))
    )
    neighbours = cells.select(
        "*", inline(hexgrid.step_array(hexgrid.grid_disk_offsets(1)))
    )
    edges = neighbours.selectExpr(
        "vertex AS src", "zone_status", "i + di AS i", "j + dj AS j"
    ).join(
        cells.selectExpr("vertex AS dst", "zone_status", "i", "j"),
        ["zone_status", "i", "j"],
    )
    with_components = cells.join(graphs.connected_components(edges), "vertex", "left")
    region_window = Window.partitionBy("region_id")
    return with_components.withColumn(
        "region_id", hexgrid.cell_id_to_hex(coalesce("component", "vertex"))
    ).select(
        "h3_cell",
        "zone_status",
        "region_id",
        count("*").over(region_window).alias("region_cells"),
        F.sum(exact(col(LOSS_COLUMN), 2))
        .over(region_window)
        .cast("double")
        .alias("region_loss_usd"),
    )


def get_hub_centres(hubs: DataFrame) -> DataFrame:
    """Return the hubs with valid coordinates, as centres for ``spatial.join_within_radius``."""
    valid_hubs = hubs.filter(in_box(col("lng"), col("lat"), WORLD))
    return valid_hubs.selectExpr(
        "hub_id", "hub_name", "lng AS centre_lng", "lat AS centre_lat"
    )


def hub_catchment(
    cell_losses: DataFrame, hubs: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Pair each hub with the undersupplied cells whose centre is within walking distance, largest loss first.

    ``distance_meters`` is measured to the nearest point of the hexagon, so it is 0 for a hub inside the cell.
    """
    undersupplied = grid.add_centres(
        cell_losses.filter(is_undersupplied()).select(
            "h3_cell", *NAME_COLUMNS, LOSS_COLUMN
        )
    )
    pairs = grid.add_lattice_ring(
        spatial.join_within_radius(undersupplied, get_hub_centres(hubs), radius_m)
    )
    distance = convex_distance_m(col("centre_lng"), col("centre_lat"), col("ring"))
    return pairs.orderBy(desc(LOSS_COLUMN), "h3_cell", "hub_id").select(
        "hub_id",
        "hub_name",
        "h3_cell",
        *NAME_COLUMNS,
        F.round(exact(col(LOSS_COLUMN), 2)).cast("long").alias("revenue_loss"),
        F.round(distance).cast("long").alias("distance_meters"),
    )
