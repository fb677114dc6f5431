"""Build the zone-to-cell lookup, the city grid and zone-cell overlap weights from zone geometries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    regexp_extract,
    when,
)

from tripgap.functions import geojson, hexgrid
from tripgap.functions.geometry import Segment, outline_area
from tripgap.operators import grid, spatial
from tripgap.operators.gap import LOSS_COLUMN, count_by_zone
from tripgap.operators.keys import first_per_key
from tripgap.operators.trips import ROUTE_KEYS, aggregate_by_route
from tripgap.runtime import (
    add_columns_without_pushdown,
    materialize_with_metrics,
    materialize,
)
from tripgap.settings import GRID_CELL_RANGE, RESOLUTION


def parse_zone_id() -> Column:
    """Parse ``locationid`` as a long. Surrounding spaces and leading zeros are allowed; other text yields null."""
    return regexp_extract("locationid", r"\A *([0-9]{1,18}) *\z", 1).try_cast("long")


def parse_geometries(features: DataFrame) -> DataFrame:
    """Replace ``geom_json`` with the parsed ``outline``, or null if it cannot be parsed as a polygon."""
    return add_columns_without_pushdown(
        features, outline=geojson.parse_outline(col("geom_json"))
    ).drop("geom_json")


def filter_nonempty_features(features: DataFrame) -> DataFrame:
    """Add ``area_deg2`` and keep features with a positive area. Accepts a ``geom_json`` or ``outline`` column."""
    parsed = features if "outline" in features.columns else parse_geometries(features)
    return add_columns_without_pushdown(
        parsed, area_deg2=outline_area(col("outline"))
    ).filter("area_deg2 > 0")


def filter_valid_features(features: DataFrame) -> DataFrame:
    """Keep features that have a valid ``location_id`` and pass ``filter_nonempty_features``."""
    return filter_nonempty_features(
        features.withColumn("location_id", parse_zone_id()).filter(
            "location_id IS NOT NULL"
        )
    )


def distinct_zones(features: DataFrame) -> DataFrame:
    """Keep the first valid feature per id, in file order. Duplicate ids would fan out trips in downstream joins."""
    return first_per_key(
        filter_valid_features(features), ["location_id"], "feature_pos"
    )


def centroids(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the centroid of each ``outline``, treating degrees as planar coordinates. It may lie outside the shape.

    Each edge forms a signed triangle with a reference vertex of its shape. Using that vertex as the origin avoids
    the precision loss of multiplying absolute coordinates.
    """
    apex = "get(flatten(flatten(outline)), 0)"
    with_apex = shapes.selectExpr(
        *keys, "outline", f"{apex}.lng AS apex_x", f"{apex}.lat AS apex_y"
    )
    edges = spatial.explode_outline_edges(with_apex, [*keys, "apex_x", "apex_y"])
    triangles = edges.withColumn(
        "weight", Segment.named().side(col("apex_x"), col("apex_y"))
    )
    shape_centroids = triangles.groupBy(*keys, "apex_x", "apex_y").agg(
        expr(
            "apex_x + try_divide(sum(weight * (x0 - apex_x + (x1 - apex_x))), 3 * sum(weight)) AS centroid_lng"
        ),
        expr(
            "apex_y + try_divide(sum(weight * (y0 - apex_y + (y1 - apex_y))), 3 * sum(weight)) AS centroid_lat"
        ),
    )
    return shape_centroids.drop("apex_x", "apex_y")


def _add_centroid_cells(features: DataFrame) -> DataFrame:
    zone_centroids = centroids(
        filter_valid_features(features),
        ["location_id", "feature_pos", "zone_name", "borough"],
    )
    return grid.index_points(
        zone_centroids, col("centroid_lng"), col("centroid_lat"), "h3_res8"
    )


def zone_cell_lookup(features: DataFrame) -> DataFrame:
    """Map each zone to the H3 cell of its centroid, so geometry is computed once per zone rather than per trip."""
    zones = first_per_key(_add_centroid_cells(features), ["location_id"], "feature_pos")
    return zones.select("location_id", "h3_res8", "zone_name", "borough")


def lookup_cardinality(features: DataFrame) -> DataFrame:
    """Return one row with the feature, zone and cell counts after each step of ``zone_cell_lookup``."""
    by_zone = _add_centroid_cells(features).groupBy("location_id")
    zone_stats = by_zone.agg(
        count("*").alias("usable"), min_by("h3_res8", "feature_pos").alias("h3_res8")
    )
    cell_stats = zone_stats.groupBy("h3_res8").agg(
        F.sum("usable").alias("usable"), count("*").alias("zones")
    )
    counts = cell_stats.selectExpr(
        "coalesce(sum(usable), 0) AS usable_rows",
        "coalesce(sum(zones), 0) AS zone_count",
        "count(*) AS cell_count",
        "count_if(zones > 1) AS shared_cells",
    )
    return counts.select(features.agg(count("*")).scalar().alias("feature_rows"), "*")


def find_duplicate_zone_ids(features: DataFrame) -> DataFrame:
    """Return all features with a duplicated id, with the occurrence count (``copies``) and an ``is_first`` flag."""
    zones = features.select(
        "feature_pos", parse_zone_id().alias("location_id"), "zone_name", "borough"
    )
    id_counts = zones.groupBy("location_id").agg(
        count("*").alias("copies"), F.min("feature_pos").alias("first_pos")
    )
    duplicates = zones.join(id_counts.filter("copies > 1"), "location_id")
    return duplicates.selectExpr(
        *zones.columns, "copies", "feature_pos = first_pos AS is_first"
    )


def lookup_disagreements(
    manual_lookup: DataFrame, derived_lookup: DataFrame, clean_trips: DataFrame
) -> DataFrame:
    """Return zones where the manual lookup differs from ``zone_cell_lookup``, with their clean trip counts."""
    cells = manual_lookup.selectExpr("location_id", "h3_res8 AS listed_cell").join(
        derived_lookup.selectExpr("location_id", "h3_res8 AS centroid_cell"),
        "location_id",
        "full",
    )
    mismatch_type = when(isnull("listed_cell"), "NOT_LISTED").when(
        isnull("centroid_cell"), "NO_OUTLINE"
    )
    mismatches = cells.filter("listed_cell IS DISTINCT FROM centroid_cell")
    classified = mismatches.withColumn("finding", mismatch_type.otherwise("OTHER_CELL"))
    with_distance = grid.add_grid_distance(classified, "listed_cell", "centroid_cell")
    with_trip_counts = with_distance.join(
        count_by_zone(aggregate_by_route(clean_trips)), "location_id", "left"
    )
    return with_trip_counts.fillna(0, ["demand_trips", "supply_trips"])


def _get_candidate_cells(edges: DataFrame, key: str, resolution: int) -> DataFrame:
    """Enumerate each polygon's lattice bounding box (``i``, ``j``), covering every cell it may intersect."""
    i, j = hexgrid.lattice_position(col("x0"), col("y0"), resolution)
    vertices = edges.select(key, "polygon_no", i.alias("i"), j.alias("j"))
    # A cell extends 2/3 of a step from its centre; the extra padding covers the slight curvature of projected edges.
    ranges = [
        expr(f"sequence(ceil(min({axis}) - 0.9), floor(max({axis}) + 0.9)) AS {axis}")
        for axis in "ij"
    ]
    bounding_boxes = vertices.groupBy(key, "polygon_no").agg(*ranges)
    return bounding_boxes.withColumn("i", explode("i")).select(
        key, "i", explode("j").alias("j")
    )


def polyfill_cells(
    shapes: DataFrame, key: str, resolution: int = RESOLUTION
) -> DataFrame:
    """Return the cells whose centre (``lng``, ``lat``) lies in any ``outline``, without a polygon union."""
    edges = materialize(spatial.explode_outline_edges(shapes, [key]))
    candidates = (
        _get_candidate_cells(edges, key, resolution).select("i", "j").distinct()
    )
    centres = add_columns_without_pushdown(
        candidates, **grid.lattice_centre(resolution)
    )
    # Include boundary points so that a centre on the border between two zones is not dropped.
    matched = (
        spatial.join_points_to_polygons(centres, edges, [key], borders_inside=True)
        .drop(key)
        .distinct()
    )
    return grid.add_cell_id(matched, resolution=resolution).drop("i", "j")


def build_city_grid(
    features: DataFrame, size_range: tuple[int, int] = GRID_CELL_RANGE
) -> DataFrame:
    """Build one zone file's H3 grid with centres and parents. ``size_ok`` is true if the cell count is in range."""
    cells, cell_count = materialize_with_metrics(
        polyfill_cells(features, "feature_pos")
    )
    return cells.select(
        col("h3_cell").alias("h3_index"),
        col("lat").alias("h3_centroid_lat"),
        col("lng").alias("h3_centroid_lng"),
        lit(RESOLUTION).cast("long").alias("h3_resolution"),
        grid.parent_cell("h3_cell").alias("h3_parent_res7"),
        lit(size_range[0] <= cell_count <= size_range[1]).alias("size_ok"),
    )


def compute_zone_cell_weights(zones: DataFrame) -> DataFrame:
    """Compute each zone's area fraction (``weight``) per cell (``i``, ``j``). Expects ``distinct_zones`` output.

    The intersection area of two anticlockwise polygons is a sum over edge pairs, one edge from each: half the area
    between the edges over their shared longitude range, added if they run in opposite directions and subtracted
    otherwise. This avoids polygon clipping; zone edges are joined to cell edges on narrow longitude strips.
    """

    def explode_to_strips(
        segments: DataFrame, alias: str, *keep_cols: str
    ) -> DataFrame:
        non_vertical = segments.filter("x0 != x1").selectExpr(
            *keep_cols,
            "struct(least(x0, x1) AS west, greatest(x0, x1) AS east, x0, y0, (y1 - y0) / (x1 - x0) AS slope, "
            f"signum(x1 - x0) AS heading) AS {alias}",
        )
        first_strip, last_strip = (
            spatial.tile_index_sql(f"{alias}.{bound}", 180)
            for bound in ("west", "east")
        )
        return non_vertical.selectExpr(
            "*", f"explode(sequence({first_strip}, {last_strip})) AS strip"
        )

    edges = materialize(
        spatial.explode_outline_edges(zones, ["location_id", "area_deg2"])
    )
    cells = grid.add_lattice_ring(
        _get_candidate_cells(edges, "location_id", RESOLUTION).distinct()
    )
    cell_edges = explode_to_strips(
        spatial.explode_line_segments(cells, "ring"), "side", "location_id", "i", "j"
    )
    edge_pairs = (
        cell_edges.join(
            explode_to_strips(edges, "edge", "location_id", "area_deg2"),
            ["location_id", "strip"],
        )
        .selectExpr(
            "*",
            "greatest(edge.west, side.west) AS west",
            "least(edge.east, side.east) AS east",
        )
        .filter(f"west < east AND strip = {spatial.tile_index_sql('west', 180)}")
    )
    dy_west, dy_east = (
        expr(
            f"edge.y0 - side.y0 + edge.slope * ({x} - edge.x0) - side.slope * ({x} - side.x0)"
        )
        for x in ("west", "east")
    )
    height_sum = F.abs(dy_west) + F.abs(dy_east)
    # Intersecting edges enclose two triangles instead of a trapezium.
    twice_mean_height = when(
        dy_west * dy_east < 0, (dy_west**2 + dy_east**2) / height_sum
    ).otherwise(height_sum)
    terms = edge_pairs.withColumn(
        "term",
        twice_mean_height * expr("(west - east) * edge.heading * side.heading / 4"),
    )
    overlaps = terms.groupBy("location_id", "i", "j").agg(
        expr("sum(term) / max(area_deg2) AS weight"),
        expr("sum(term) > 1e-13 * sum(abs(term)) AS above_noise"),
    )
    return overlaps.filter("above_noise").drop("above_noise")


def compute_area_weighted_gap(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Allocate each zone's pickups and dropoffs to cells in proportion to overlap area, and sum them per cell."""
    zones = materialize(zones)
    routes = aggregate_by_route(clean_trips)
    for join_key in ROUTE_KEYS:
        routes = routes.join(
            zones.selectExpr(f"location_id AS {join_key}"), join_key, "left_semi"
        )
    with_weights = count_by_zone(routes).join(
        compute_zone_cell_weights(zones), "location_id"
    )
    cells = with_weights.groupBy("i", "j").agg(
        expr("sum(demand_trips * weight) AS demand_trips"),
        expr("sum(supply_trips * weight) AS supply_trips"),
    )
    return grid.add_cell_id(cells).select("h3_cell", "demand_trips", "supply_trips")


def assign_spatial_boroughs(cells: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Assign each cell the ``spatial_borough`` that strictly contains its centre, breaking ties by smallest id."""
    keys = ["borough_id", "borough"]
    edges = spatial.explode_outline_edges(parse_geometries(boroughs), keys)
    centres = grid.add_centres(cells).select("h3_cell", "lng", "lat")
    matched = spatial.join_points_to_polygons(
        centres, edges, keys, borders_inside=False
    )
    return matched.groupBy("h3_cell").agg(
        min_by("borough", "borough_id").alias("spatial_borough")
    )


def check_borough_labels(cells: DataFrame, spatial_boroughs: DataFrame) -> DataFrame:
    """Compare the borough label of each revenue loss row with the result of ``assign_spatial_boroughs``."""
    derived = col("spatial_borough")
    result = (
        when(derived.isNull(), "UNMATCHED")
        .when(derived == col("borough"), "MATCH")
        .otherwise("MISMATCH")
    )
    return cells.join(spatial_boroughs, "h3_cell", "left").select(
        "h3_cell",
        "zone_name",
        col("borough").alias("labelled_borough"),
        derived,
        result.alias("outcome"),
        LOSS_COLUMN,
    )
