"""Build the dashboard's KPIs, tables and map layers. Every input has one row per reported cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    first,
    initcap,
    lit,
    row_number,
    to_json,
    try_element_at,
    when,
)

from tripgap.functions import geojson
from tripgap.functions.numbers import (
    dollar_sum,
    format_dollars,
    exact,
    percent,
    format_percent,
    ratio_text,
)
from tripgap.operators.gap import (
    LOSS_COLUMN,
    NAME_COLUMNS,
    RATE_COLUMNS,
    TOTAL_COLUMNS,
    unpartitioned_window,
    loss_sort_order,
    is_undersupplied,
)
from tripgap.operators.grid import add_rings
from tripgap.settings import BALANCED, OVERSUPPLIED, STATUSES, UNDERSUPPLIED

# Map colours as RGBA.
STATUS_COLOURS = {
    UNDERSUPPLIED: (220, 30, 30, 200),
    BALANCED: (234, 179, 8, 160),
    OVERSUPPLIED: (30, 120, 220, 100),
}
DEFAULT_COLOUR = (128, 128, 128, 100)

# Elevation of the highest-loss cell on the 3D map, and the USD thresholds for borough loss tiers.
MAX_ELEVATION = 4_500
HIGH_LOSS_USD = 10_000_000
MEDIUM_LOSS_USD = 1_000_000


def serving_cells(cells: DataFrame) -> DataFrame:
    """Build the dashboard serving table from cells with loss estimates and road counts, adding GeoJSON hexagons."""
    geom_json = to_json(geojson.polygon(col("ring"))).alias("geom_json")
    metric_columns = [
        *TOTAL_COLUMNS,
        *RATE_COLUMNS,
        LOSS_COLUMN,
        "estimated_unmet_trips",
        "road_segment_count",
    ]
    return add_rings(cells).select(
        *NAME_COLUMNS, "h3_cell", "zone_status", *metric_columns, geom_json
    )


def get_cells_with_geometry(serving_df: DataFrame) -> DataFrame:
    """Return the serving table rows that have geometry, sorted by descending loss."""
    return serving_df.filter("geom_json IS NOT NULL").orderBy(*loss_sort_order())


def filter_cells(
    cells: DataFrame, statuses: Sequence[str] = STATUSES, borough: str | None = None
) -> DataFrame:
    """Apply the sidebar's status and borough filters. Return no rows if ``statuses`` is empty."""
    filtered_cells = cells.filter(
        col("zone_status").isin(*statuses) if statuses else lit(False)
    )
    return (
        filtered_cells
        if borough is None
        else filtered_cells.filter(col("borough") == borough)
    )


def _count_status(status: str) -> Column:
    return count_if(col("zone_status") == status)


def _counts_by_status() -> Column:
    """Return an aggregate expression that maps each of the three statuses to its count, including zero counts."""
    return create_map(
        *[item for status in STATUSES for item in (lit(status), _count_status(status))]
    )


def headline_kpis(cells: DataFrame) -> DataFrame:
    """Return one row with the total loss and the counts and percentages of under- and oversupplied cells."""
    undersupplied_count = _count_status(UNDERSUPPLIED)
    oversupplied_count = _count_status(OVERSUPPLIED)
    total_count = count("*")
    return cells.agg(
        dollar_sum(when(is_undersupplied(), col(LOSS_COLUMN))).alias("total_loss_usd"),
        total_count.alias("cell_count"),
        undersupplied_count.alias("undersupplied_cells"),
        oversupplied_count.alias("oversupplied_cells"),
        percent(undersupplied_count, total_count).alias("undersupplied_pct"),
        percent(oversupplied_count, total_count).alias("oversupplied_pct"),
    )


def status_breakdown(cells: DataFrame) -> DataFrame:
    """Return one row for each of the three statuses with its cell count and percentage."""
    status_counts = cells.agg(
        _counts_by_status().alias("counts"), count("*").alias("total")
    )
    return status_counts.select(
        "total", explode("counts").alias("zone_status", "cell_count")
    ).select(
        "zone_status",
        initcap("zone_status").alias("status_label"),
        "cell_count",
        percent(col("cell_count"), col("total")).alias("cell_pct"),
    )


def borough_loss(cells: DataFrame) -> DataFrame:
    """Sum the loss of undersupplied cells by borough, excluding cells with a null borough."""
    undersupplied_cells = cells.filter(is_undersupplied() & col("borough").isNotNull())
    return undersupplied_cells.groupBy("borough").agg(
        dollar_sum(col(LOSS_COLUMN)).alias("loss_usd")
    )


def borough_loss_tiers(cells: DataFrame) -> DataFrame:
    """Return ``borough_loss`` in descending order, with each borough's tier and percentage of the largest loss."""
    loss = col("loss_usd")
    tier = (
        when(loss > HIGH_LOSS_USD, "HIGH")
        .when(loss > MEDIUM_LOSS_USD, "MEDIUM")
        .otherwise("LOW")
    )
    tiered_boroughs = borough_loss(cells).withColumns(
        {
            "pct_of_largest": percent(loss, F.max(loss).over(unpartitioned_window())),
            "loss_tier": tier,
        }
    )
    return tiered_boroughs.orderBy(loss.desc(), "borough")


def borough_filter_counts(cells: DataFrame) -> DataFrame:
    """Count cells by status for each borough filter option, with ``All`` as the first option."""
    # A null choice represents "All". The placeholder row keeps that option available when the input is empty.
    cell_options = cells.selectExpr(
        "zone_status", "explode(array_distinct(array(NULL, borough))) AS choice"
    )
    placeholder_row = cells.sparkSession.sql(
        "SELECT string(NULL) AS zone_status, string(NULL) AS choice"
    )
    cells_by_option = cell_options.unionByName(placeholder_row).groupBy("choice")
    option_counts = cells_by_option.agg(
        _counts_by_status().alias("counts"), count("zone_status").alias("cells")
    )
    option_window = unpartitioned_window().orderBy(asc_nulls_first("choice"))
    numbered_options = option_counts.withColumns(
        {
            "option_pos": row_number().over(option_window) - 1,
            "total_cells": first("cells").over(option_window),
        }
    )
    return numbered_options.select(
        "option_pos",
        coalesce("choice", lit("All")).alias("borough_option"),
        explode("counts").alias("zone_status", "shown_cells"),
        "total_cells",
    )


def worst_zone(cells: DataFrame) -> DataFrame:
    """Return the undersupplied cell with the largest loss and its share of the total, or no rows if there is none."""
    total_loss = (
        F.sum(exact(col(LOSS_COLUMN), 2)).over(unpartitioned_window()).cast("double")
    )
    undersupplied_cells = cells.filter(is_undersupplied()).withColumn(
        "loss_share_pct", percent(col(LOSS_COLUMN), total_loss)
    )
    highest_loss_cell = undersupplied_cells.orderBy(*loss_sort_order()).limit(1)
    return highest_loss_cell.select(
        "h3_cell", "zone_name", LOSS_COLUMN, "unmet_demand_rate", "loss_share_pct"
    )


def add_loss_row_number(cells: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` ordered by descending loss."""
    return cells.withColumn(
        "row_no", row_number().over(unpartitioned_window().orderBy(*loss_sort_order()))
    )


def _with_display_text(cells: DataFrame) -> DataFrame:
    filled_cells = cells.fillna(
        0,
        [LOSS_COLUMN, "unmet_demand_rate", "supply_demand_ratio", "road_segment_count"],
    )
    return filled_cells.withColumns(
        {
            "loss_text": format_dollars(col(LOSS_COLUMN)),
            "unmet_text": format_percent(col("unmet_demand_rate")),
            "ratio_text": ratio_text(col("supply_demand_ratio")),
        }
    )


def detail_table(
    serving_df: DataFrame,
    statuses: Sequence[str] = STATUSES,
    borough: str | None = None,
) -> DataFrame:
    """Return the filtered cells with row numbers, formatting rates and dollar amounts for display."""
    formatted_cells = _with_display_text(
        add_loss_row_number(filter_cells(serving_df, statuses, borough))
    )
    display_columns = ["ratio_text", "unmet_text", "road_segment_count", "loss_text"]
    return formatted_cells.select(
        "h3_cell",
        "row_no",
        *NAME_COLUMNS,
        "zone_status",
        *TOTAL_COLUMNS,
        *display_columns,
    ).orderBy("row_no")


def map_features(serving_df: DataFrame) -> DataFrame:
    """Build the 2D map layer, with a labelled, coloured hexagon for each cell that has geometry."""
    palette = create_map(
        *[
            lit(item)
            for status, rgba in STATUS_COLOURS.items()
            for item in (status, list(rgba))
        ]
    )
    return _with_display_text(serving_df.filter("geom_json IS NOT NULL")).select(
        "h3_cell",
        expr("coalesce(nullif(zone_name, ''), 'Unknown') AS zone_label"),
        expr("coalesce(nullif(borough, ''), 'Unknown') AS borough_label"),
        "zone_status",
        "loss_text",
        "unmet_text",
        "ratio_text",
        "road_segment_count",
        coalesce(
            try_element_at(palette, "zone_status"), lit(list(DEFAULT_COLOUR))
        ).alias("fill_color"),
        "geom_json",
    )


def loss_intensity(
    serving_df: DataFrame, max_elevation: float = MAX_ELEVATION
) -> DataFrame:
    """Build the 3D map layer, giving each undersupplied cell an elevation proportional to its loss."""
    max_loss = F.max(LOSS_COLUMN).over(unpartitioned_window())
    elevation = (
        when(max_loss > 0, col(LOSS_COLUMN) / max_loss * max_elevation)
        .otherwise(0.0)
        .alias("elevation")
    )
    undersupplied_cells = _with_display_text(serving_df.filter(is_undersupplied()))
    return undersupplied_cells.select(
        "h3_cell",
        *NAME_COLUMNS,
        elevation,
        "loss_text",
        "unmet_text",
        "road_segment_count",
    )
