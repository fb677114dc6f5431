"""Graph operations on the street network, where extracted streets connect only at shared nodes.

The ``steps`` argument is always the output of ``street_steps``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    regexp_extract,
    when,
)

from tripgap.functions.geometry import great_circle_m, in_box
from tripgap.operators import graphs, grid, spatial
from tripgap.operators.gap import classify_cells, is_undersupplied
from tripgap.operators.nearby import get_hub_centres
from tripgap.operators.skew import with_group_totals, with_running_total
from tripgap.runtime import broadcast_if_small, materialize_with_metrics, materialize
from tripgap.settings import CITY_BBOX, WALK_RADIUS_M, BoundingBox, GapRules

# Maximum distance from a hub's entrance to the node where a walk joins the street network.
ENTRY_RADIUS_M = 200.0

# Maximum distance a vehicle may drive empty.
DRIVE_LIMIT_M = 2_000.0

# Upper bound on the distance from a resolution-8 cell's centre to any of its vertices.
_CELL_RADIUS_M = 600.0

# Use the bearing from the source as a locality key, since shortest paths mostly radiate in one direction.
_BEARING_EXPR = "atan2(lat - centre_lat, lng - centre_lng) AS locality"

# Maximum number of a street's nodes that are sorted in one chunk.
STRETCH_NODES = 2_048

KM_PER_MILE = 1.609344

# The citywide speed limit, used for streets without a tagged limit.
DEFAULT_LIMIT_KMH = 25 * KM_PER_MILE


def _get_street_node_refs(streets: DataFrame, way_nodes: DataFrame) -> DataFrame:
    node_refs = way_nodes.join(
        broadcast_if_small(streets.select("osm_id")), "osm_id", "left_semi"
    )
    return node_refs.withColumnRenamed("node_id", "node")


def street_steps(
    streets: DataFrame,
    way_nodes: DataFrame,
    nodes: DataFrame,
    stretch_nodes: int = STRETCH_NODES,
) -> DataFrame:
    """Return each street ``node`` with its coordinates and the ``next_node`` and ``length`` of its outgoing edge.

    A street's last node has no outgoing edge. Streets are sorted in chunks so that no task has to hold all of a very
    long street. Each chunk overlaps the next by one node to preserve the edge between them.
    """
    chunk_expr = f"node_pos div {stretch_nodes}"
    node_refs = _get_street_node_refs(streets, way_nodes).selectExpr(
        "*", f"{chunk_expr} AS stretch"
    )
    chunk_starts = node_refs.groupBy("osm_id", "stretch").agg(
        F.min("node_pos").alias("node_pos"), min_by("node", "node_pos").alias("node")
    )
    overlap = chunk_starts.withColumn(
        "stretch", lag("stretch").over(Window.partitionBy("osm_id").orderBy("node_pos"))
    )
    node_coords = nodes.withColumnRenamed("node_id", "node")
    with_coords = node_refs.unionByName(overlap.filter("stretch IS NOT NULL")).join(
        node_coords, "node"
    )
    chunk_window = Window.partitionBy("osm_id", "stretch").orderBy("node_pos")
    with_next = with_coords.withColumns(
        {
            f"next_{name}": lead(name).over(chunk_window)
            for name in ("node", "lng", "lat")
        }
    )
    steps = with_next.filter(f"stretch = {chunk_expr}").drop("stretch")
    return steps.withColumn(
        "length", great_circle_m(*map(col, ("lng", "lat", "next_lng", "next_lat")))
    )


def _find_shared_nodes(node_refs: DataFrame) -> DataFrame:
    """Return each ``node`` shared by multiple streets, with their minimum ``osm_id`` as ``first_street``."""
    nodes = node_refs.groupBy("node").agg(
        F.min("osm_id").alias("first_street"), F.max("osm_id").alias("last_street")
    )
    return broadcast_if_small(
        nodes.filter("first_street < last_street").drop("last_street")
    )


def road_components(
    streets: DataFrame,
    way_nodes: DataFrame,
    block_edges: int = graphs.MAX_EDGES_PER_BLOCK,
) -> DataFrame:
    """Label each street with its connected component and flag the largest. One-way restrictions are ignored."""
    node_refs = _get_street_node_refs(streets, way_nodes)
    # Linking every street at a junction to one representative gives the same components as linking all pairs.
    edges = node_refs.join(_find_shared_nodes(node_refs), "node").selectExpr(
        "osm_id AS src", "first_street AS dst"
    )
    components = graphs.connected_components(edges, block_edges).withColumnRenamed(
        "vertex", "osm_id"
    )
    labelled = node_refs.select("osm_id").distinct().join(components, "osm_id", "left")
    members = materialize(
        labelled.selectExpr("osm_id", "coalesce(component, osm_id) AS component_id")
    )
    component_sizes = members.groupBy("component_id").count()
    largest_id = component_sizes.agg(
        expr("min_by(component_id, struct(-count, component_id))")
    ).scalar()
    with_sizes = with_group_totals(
        members, "component_id", col("osm_id"), component_streets=(F.sum, lit(1))
    )
    return with_sizes.select(
        "osm_id",
        "component_id",
        "component_streets",
        (col("component_id") == largest_id).alias("is_main"),
    )


def find_walkable_nodes(
    steps: DataFrame,
    hubs: DataFrame,
    radius_m: float = WALK_RADIUS_M,
    entry_m: float = ENTRY_RADIUS_M,
    block_edges: int = graphs.MAX_EDGES_PER_BLOCK,
) -> DataFrame:
    """Find the street nodes within walking distance of each hub.

    A walk goes straight to any node within ``entry_m``, then follows the streets. Straight-line distance is a lower
    bound on walking distance, so each hub's search only needs the edges that start within its radius.
    """
    nearby_steps = spatial.join_within_radius(
        steps, get_hub_centres(hubs).drop("hub_name"), radius_m + 0.001
    )
    subgraphs, row_count = materialize_with_metrics(
        nearby_steps.selectExpr(
            "hub_id AS source",
            "node",
            "straight_m",
            "next_node",
            "length",
            _BEARING_EXPR,
        ).distinct()
    )
    entry_nodes = subgraphs.filter(col("straight_m") <= min(entry_m, radius_m)).groupBy(
        "source", "node"
    )
    seeds = entry_nodes.agg(F.min("straight_m").alias("distance"))
    num_blocks = graphs.compute_block_count(subgraphs, row_count, block_edges)
    distances = graphs.compute_bounded_distances(
        subgraphs.filter("next_node IS NOT NULL"), seeds, radius_m, num_blocks
    )
    return distances.selectExpr(
        "source AS hub_id", "node AS node_id", "distance AS walk_m"
    )


def _travel_direction() -> Column:
    """Return the legal driving direction relative to node order. Motorways and roundabouts default to one-way."""
    tags = col("tags")
    is_implied_oneway = (tags["highway"] == "motorway") | (
        tags["junction"] == "roundabout"
    )
    return (
        when(tags["oneway"].isin("no", "false", "0"), "both")
        .when(tags["oneway"].isin("-1", "reverse"), "backward")
        .when(tags["oneway"].isin("yes", "true", "1") | is_implied_oneway, "forward")
        .otherwise("both")
    )


def find_drivable_surplus(
    totals: DataFrame,
    steps: DataFrame,
    ways: DataFrame,
    rules: GapRules = GapRules(),
    limit_m: float = DRIVE_LIMIT_M,
    block_edges: int = graphs.MAX_EDGES_PER_BLOCK,
) -> DataFrame:
    """Pair each undersupplied cell with the cells that have ``spare_vehicles`` within a legal drive of ``limit_m``.

    ``drive_m`` is the shortest distance from any street node of the surplus cell to any of the undersupplied cell.
    It is found by searching the reversed graph from the undersupplied cell, pruning edges by straight-line distance.
    """
    totals = materialize(totals)
    undersupplied = grid.add_centres(
        classify_cells(totals, rules).filter(is_undersupplied())
    )
    centres = undersupplied.selectExpr(
        "h3_cell AS source", "lng AS centre_lng", "lat AS centre_lat"
    )
    nearby_steps = spatial.join_within_radius(steps, centres, limit_m + _CELL_RADIUS_M)
    directed_steps = nearby_steps.join(
        ways.select("osm_id", _travel_direction().alias("direction")), "osm_id"
    )
    subgraphs, row_count = materialize_with_metrics(
        grid.index_points(directed_steps, col("lng"), col("lat")).selectExpr(
            "source",
            "node",
            "h3_cell",
            "next_node",
            "if(direction = 'forward', double('inf'), length) AS length",
            "if(direction = 'backward', double('inf'), length) AS back_length",
            _BEARING_EXPR,
        )
    )
    nodes = subgraphs.select("source", "node", "h3_cell").distinct()
    seeds = nodes.filter("h3_cell = source").withColumn("distance", lit(0.0))
    num_blocks = graphs.compute_block_count(subgraphs, row_count, block_edges)
    distances = graphs.compute_bounded_distances(
        subgraphs.filter("next_node IS NOT NULL"), seeds, limit_m, num_blocks
    )
    pairs = (
        distances.join(nodes, ["source", "node"])
        .groupBy("source", "h3_cell")
        .agg(F.min("distance").alias("drive_m"))
    )
    surplus = totals.selectExpr(
        "h3_cell", "total_supply_trips - total_demand_trips AS spare_vehicles"
    )
    return pairs.join(surplus.filter("spare_vehicles > 0"), "h3_cell").selectExpr(
        "h3_cell AS from_cell", "source AS to_cell", "spare_vehicles", "drive_m"
    )


def _parse_speed_limit_kmh(maxspeed: Column) -> Column:
    """Parse a ``maxspeed`` tag into km/h. Accepts a bare km/h number or an ``mph`` suffix; otherwise returns null."""
    speed = regexp_extract(maxspeed, r"\A([1-9][0-9]{0,2})(?: ?mph)?\z", 1).try_cast(
        "double"
    )
    return speed * when(maxspeed.endswith("mph"), KM_PER_MILE).otherwise(1.0)


def _compute_node_degrees(steps: DataFrame) -> DataFrame:
    """Return each ``node`` with its coordinates and its degree (number of distinct neighbours) as ``arms``."""
    adjacency = steps.filter("node != next_node").selectExpr(
        "stack(2, node, lng, lat, next_node, next_node, next_lng, next_lat, node) AS (node, lng, lat, arm)"
    )
    return adjacency.groupBy("node", "lng", "lat").agg(
        count_distinct("arm").alias("arms")
    )


def split_street_blocks(
    steps: DataFrame, ways: DataFrame, default_limit_kmh: float = DEFAULT_LIMIT_KMH
) -> DataFrame:
    """Split streets at intersections and self-intersections into blocks with end nodes, length and driving time.

    An avenue may be mapped as one OSM way or as many. Blocks are independent of that, and are the unit routing needs.
    """
    steps = materialize(steps)
    split_nodes = (
        _find_shared_nodes(steps)
        .select("node")
        .union(_compute_node_degrees(steps).filter("arms > 2").select("node"))
        .distinct()
    )
    edges = steps.filter("next_node IS NOT NULL").join(
        split_nodes.withColumn("cut", lit(True)), "node", "left"
    )
    edges = edges.join(
        steps.groupBy("osm_id").agg(F.min("node_pos").alias("first_pos")), "osm_id"
    )
    chunked_edges = materialize(
        edges.withColumn("range_no", expr(f"node_pos div {STRETCH_NODES}"))
    )
    block_start_flag = expr("if(cut AND node_pos > first_pos, 1, 0)")
    numbered_edges = with_running_total(
        chunked_edges, "osm_id", ["node_pos"], "cuts_passed", block_start_flag
    )
    blocks = numbered_edges.groupBy("osm_id", expr("int(cuts_passed) AS block_no")).agg(
        min_by("node", "node_pos").alias("from_node"),
        max_by("next_node", "node_pos").alias("to_node"),
        F.sum("length").alias("length_m"),
    )
    tags = col("tags")
    way_attributes = ways.select(
        "osm_id",
        tags["highway"].alias("highway"),
        _travel_direction().alias("direction"),
        coalesce(
            _parse_speed_limit_kmh(tags["maxspeed"]), lit(default_limit_kmh)
        ).alias("limit_kmh"),
    )
    return blocks.join(way_attributes, "osm_id").selectExpr(
        "*", "length_m / (limit_kmh / 3.6D) AS drive_s"
    )


def compute_junction_density(
    steps: DataFrame, bbox: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Count junctions and dead ends per cell in ``bbox``, as a measure of street connectivity.

    A junction has three or more distinct neighbours (``arms``) and a dead end has one. Cells with neither are omitted.
    """
    lng, lat = col("lng"), col("lat")
    nodes = (
        _compute_node_degrees(steps).filter(in_box(lng, lat, bbox)).filter("arms != 2")
    )
    by_cell = grid.index_points(nodes, lng, lat).groupBy("h3_cell")
    return by_cell.agg(
        expr("count_if(arms > 2) AS junctions"),
        expr("count_if(arms = 1) AS dead_ends"),
        expr("avg(arms) FILTER (WHERE arms > 2) AS mean_junction_arms"),
    )
