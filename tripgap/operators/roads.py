"""Spatial joins of streets to cells and zones, and analysis of how road access relates to undersupply."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from tripgap.functions.geometry import Segment, great_circle_m, spherical_area_km2
from tripgap.functions.numbers import exact, rounded_fraction
from tripgap.operators import grid, spatial
from tripgap.operators.dashboard import add_loss_row_number
from tripgap.operators.gap import LOSS_COLUMN, is_undersupplied
from tripgap.runtime import (
    broadcast_if_small,
    add_columns_without_pushdown,
    materialize,
)
from tripgap.settings import OVERSUPPLIED, UNDERSUPPLIED

# About half a cell's width, so that a cell covers a dozen tiles and a tile overlaps a few cells.
_CELL_TILE_DEGREES = 0.004


def join_segments_to_cells(cells: DataFrame, streets: DataFrame) -> DataFrame:
    """Join each ``h3_cell`` to the street segments that intersect it, boundary included, once per shared tile.

    ``enter`` and ``leave`` are the fractions along the segment between which it is inside the cell. A hexagon is
    convex, so these are the segment's last inward crossing and first outward crossing of the six edges.
    """
    vertex_exprs = [
        f"ring[{k}].{axis} AS {axis}{k}" for k in range(6) for axis in ("lng", "lat")
    ]
    cell_tiles = spatial.explode_ring_tiles(
        grid.add_rings(cells.select("h3_cell")), _CELL_TILE_DEGREES
    )
    tile_index = broadcast_if_small(
        cell_tiles.selectExpr("h3_cell", *spatial.TILE_KEYS, *vertex_exprs)
    )
    segments = spatial.explode_line_segments(streets.select("osm_id", "points"))
    candidates = spatial.explode_segment_tiles(segments, _CELL_TILE_DEGREES).join(
        tile_index, spatial.TILE_KEYS
    )

    cross_products = []
    entry_exprs = []
    exit_exprs = []
    for k in range(6):
        next_k = (k + 1) % 6
        for end, name in enumerate((f"from{k}", f"to{k}")):
            cross_products.append(
                f"(lng{next_k} - lng{k}) * (y{end} - lat{k}) - (lat{next_k} - lat{k}) * (x{end} - lng{k}) AS {name}"
            )
        crossing = f"from{k} / (from{k} - to{k})"
        entry_exprs.append(
            f"CASE WHEN from{k} >= 0 THEN 0D WHEN to{k} >= 0 THEN {crossing} ELSE double('inf') END"
        )
        exit_exprs.append(f"if(from{k} >= 0 AND to{k} < 0, {crossing}, 1D)")
    output_cols = ["h3_cell", *segments.columns]
    enter = greatest(*map(expr, entry_exprs))
    leave = least(*map(expr, exit_exprs))
    clipped = add_columns_without_pushdown(
        candidates.selectExpr(*output_cols, *cross_products), enter=enter, leave=leave
    )
    return clipped.filter("enter <= leave").select(*output_cols, "enter", "leave")


def road_counts(cells: DataFrame, streets: DataFrame) -> DataFrame:
    """Count the distinct streets intersecting each cell as ``road_segment_count``. Cells with none are omitted."""
    street_cells = (
        join_segments_to_cells(cells, streets).select("osm_id", "h3_cell").distinct()
    )
    return street_cells.groupBy("h3_cell").agg(
        count("*").cast("int").alias("road_segment_count")
    )


def add_road_counts(cells: DataFrame, counts: DataFrame) -> DataFrame:
    """Add or overwrite each cell's ``road_segment_count`` from the ``road_counts`` output, defaulting to 0."""
    return (
        cells.drop("road_segment_count")
        .join(counts, "h3_cell", "left")
        .fillna(0, ["road_segment_count"])
    )


def compute_road_density(cells: DataFrame, streets: DataFrame) -> DataFrame:
    """Compute the kilometres of street per square kilometre in each cell."""
    clipped_segments = join_segments_to_cells(cells, streets).distinct()
    segment = Segment.named()
    length_m = great_circle_m(*segment.at(col("enter")), *segment.at(col("leave")))
    lengths = clipped_segments.groupBy("h3_cell").agg(
        (F.sum(length_m) / 1_000).alias("road_km")
    )
    areas = grid.add_rings(cells).select(
        "h3_cell", spherical_area_km2(col("ring")).alias("area_km2")
    )
    cell_metrics = areas.join(lengths, "h3_cell", "left").fillna(0.0, ["road_km"])
    return cell_metrics.selectExpr(
        "h3_cell", "road_km", "area_km2", "road_km / area_km2 AS km_per_km2"
    )


def clip_to_zones(
    streets: DataFrame, zones: DataFrame, min_length_m: float = 0.01
) -> DataFrame:
    """Compute the length and share of each street inside each zone. A section along a boundary counts in both zones."""
    zone_edges = materialize(spatial.explode_outline_edges(zones, ["location_id"]))
    segment = Segment.named()
    length_m = great_circle_m(*segment)
    segments = spatial.explode_line_segments(
        streets.select("osm_id", "highway", "points")
    )
    with_street_length = segments.withColumn(
        "street_m", F.sum(length_m).over(Window.partitionBy("osm_id"))
    )
    midpoint = dict(zip(("lng", "lat"), segment.at(0.5)))
    subsegments = (
        spatial.split_segments(with_street_length, zone_edges)
        .withColumns({"piece_m": length_m, **midpoint})
        .drop(*spatial.SEGMENT_COLUMNS)
    )
    with_zone = spatial.join_points_to_polygons(
        subsegments, zone_edges, ["location_id"], borders_inside=True
    )
    zone_lengths = with_zone.groupBy("osm_id", "location_id", "highway").agg(
        expr("sum(piece_m) AS inside_m"),
        expr("least(try_divide(sum(piece_m), max(street_m)), 1D) AS inside_share"),
    )
    return zone_lengths.filter(col("inside_m") > min_length_m)


def stats_by_status(cells: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum road count per status, sorted by descending mean."""
    road_count = col("road_segment_count")
    stats = cells.groupBy("zone_status").agg(
        count("*").alias("zone_count"),
        rounded_fraction(F.sum(road_count), count("*"), places=1).alias(
            "avg_road_segments"
        ),
        F.min(road_count).alias("min_segments"),
        F.max(road_count).alias("max_segments"),
    )
    return stats.orderBy(desc("avg_road_segments"), "zone_status")


def compare_road_access(
    cells: DataFrame, streets: DataFrame, comparable_share: float = 0.8
) -> DataFrame:
    """Return one row comparing mean road counts in undersupplied and oversupplied cells, plus street coverage.

    ``access_comparable`` is true if the undersupplied mean is at least ``comparable_share`` of the oversupplied mean.
    In that case the shortage is due to vehicle distribution rather than road access.
    """
    road_count = col("road_segment_count")

    def count_roads_and_cells(status: str) -> tuple[Column, Column]:
        has_status = col("zone_status") == status
        return coalesce(F.sum(when(has_status, road_count)), lit(0)), greatest(
            count_if(has_status), lit(1)
        )

    (under_roads, under_cells), (over_roads, over_cells) = map(
        count_roads_and_cells, (UNDERSUPPLIED, OVERSUPPLIED)
    )
    threshold = Fraction(str(comparable_share))
    is_comparable = (
        under_roads * over_cells * threshold.denominator
        >= over_roads * under_cells * threshold.numerator
    )
    summary = cells.agg(
        (under_roads / under_cells).alias("avg_under"),
        (over_roads / over_cells).alias("avg_over"),
        is_comparable.alias("access_comparable"),
        count_if(road_count > 0).alias("cells_with_roads"),
    )
    street_count = streets.agg(count("*")).scalar().alias("streets_loaded")
    return summary.select(
        "avg_under", "avg_over", "access_comparable", street_count, "cells_with_roads"
    )


def summarize_road_counts(cells: DataFrame) -> DataFrame:
    """Compute box plot statistics of road counts per status: quartiles, 1.5 * IQR whiskers and outlier count."""
    road_count = col("road_segment_count")
    quartiles = percentile(road_count, [0.25, 0.5, 0.75]).over(
        Window.partitionBy("zone_status")
    )
    q1, median, q3 = (col("quartiles")[k] for k in range(3))
    is_inlier = road_count.between(q1 - (q3 - q1) * 1.5, q3 + (q3 - q1) * 1.5)
    by_status = cells.withColumn("quartiles", quartiles).groupBy("zone_status")
    return by_status.agg(
        count("*").alias("cell_count"),
        F.max(q1).alias("q1_roads"),
        F.max(median).alias("median_roads"),
        F.max(q3).alias("q3_roads"),
        F.min(when(is_inlier, road_count)).alias("whisker_low"),
        F.max(when(is_inlier, road_count)).alias("whisker_high"),
        count_if(~is_inlier).alias("outlier_cells"),
    )


def undersupplied_report(cells: DataFrame) -> DataFrame:
    """List the undersupplied cells by descending loss, with road count, unmet demand percent and loss in millions."""
    report = add_loss_row_number(cells.filter(is_undersupplied())).select(
        "h3_cell",
        "row_no",
        "zone_name",
        "road_segment_count",
        F.round(exact(col("unmet_demand_rate"), 4) * 100, 1)
        .cast("double")
        .alias("unmet_pct"),
        F.round(exact(col(LOSS_COLUMN), 2) / 1_000_000, 2)
        .cast("double")
        .alias("loss_m"),
    )
    return report.orderBy("row_no")
