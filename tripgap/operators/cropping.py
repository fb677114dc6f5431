"""Crop a regional map extract to a bounding box while keeping ways complete."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tripgap.functions.geometry import in_box
from tripgap.runtime import broadcast_if_small, materialize
from tripgap.settings import CITY_BBOX, BoundingBox


class MapExtract(NamedTuple):
    map_ways: DataFrame
    way_nodes: DataFrame
    map_nodes: DataFrame


def crop_extract(extract: MapExtract, bbox: BoundingBox = CITY_BBOX) -> MapExtract:
    """Keep the ways with a node in ``bbox``, all their node references, and the nodes in the box or on those ways.

    Ways that cross the box without a node inside it are dropped, and retained outside nodes add no further ways.
    Cropping is idempotent. Joins use only IDs, so no way has to be assembled in a single task.
    """
    ways, node_refs, nodes = extract
    is_inside = in_box(col("lng"), col("lat"), bbox)
    matched_way_ids = (
        node_refs.join(nodes.filter(is_inside), "node_id", "left_semi")
        .select("osm_id")
        .distinct()
    )
    ways = materialize(
        ways.join(matched_way_ids, "osm_id", "left_semi").select(*ways.columns)
    )
    matched_refs = node_refs.join(
        broadcast_if_small(ways.select("osm_id")), "osm_id", "left_semi"
    )
    node_refs = materialize(matched_refs.select(*node_refs.columns))
    outside_nodes = nodes.filter(~is_inside).join(
        node_refs.select("node_id").distinct(), "node_id", "left_semi"
    )
    return MapExtract(
        ways, node_refs, nodes.filter(is_inside).unionByName(outside_nodes)
    )


def list_extract_elements(
    extract: MapExtract, bbox: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Return one row per way or node with its ``element`` type, ID, ``ref_count`` and ``all_inside`` flag for ``bbox``.

    ``all_inside`` is false for a way that references a missing node.
    """
    node_flags = extract.map_nodes.select(
        "node_id", in_box(col("lng"), col("lat"), bbox).alias("inside")
    )
    ways = extract.way_nodes.join(node_flags, "node_id", "left").groupBy(
        col("osm_id").alias("element_id")
    )
    ways = ways.agg(
        count("*").alias("ref_count"), expr("bool_and(inside <=> true) AS all_inside")
    )
    nodes = node_flags.join(
        extract.way_nodes.groupBy("node_id").count(), "node_id", "left"
    )
    return ways.selectExpr("'way' AS element", "*").union(
        nodes.selectExpr("'node'", "node_id", "coalesce(count, 0)", "inside")
    )
