"""Street lines: built from a map extract, or read from delivered WKB and kept current."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from tripgap.functions.wkb import decode_line, line_validation_error
from tripgap.operators.keys import first_per_key, last_per_key
from tripgap.settings import CITY_BBOX, DRIVABLE_CLASSES, BoundingBox

EXTRACTED = "extracted"


def _extract_way_tags(ways: DataFrame) -> DataFrame:
    return ways.selectExpr(
        "osm_id", "tags['highway'] AS highway", "tags['name'] AS street_name"
    )


def filter_drivable_ways(
    ways: DataFrame, classes: Sequence[str] = DRIVABLE_CLASSES
) -> DataFrame:
    """The ways that a cab may use, with class and name taken from their tags."""
    return _extract_way_tags(ways).filter(col("highway").isin(*classes))


def assemble_ways(
    ways: DataFrame,
    way_nodes: DataFrame,
    nodes: DataFrame,
    box: BoundingBox = CITY_BBOX,
) -> DataFrame:
    """For each of ``ways`` that has any: its placed ``nodes`` in order, and the ``outcome`` of building its line.

    The outcome comes from a way's bounding box alone, so where the nodes are not asked for no list is formed.
    Otherwise each list is one way's own line, which the map format limits to 2,000 nodes.
    """
    placed = way_nodes.join(ways, "osm_id", "left_semi").join(nodes, "node_id", "left")
    west = F.min("lng")
    south = F.min("lat")
    east = F.max("lng")
    north = F.max("lat")
    outcome = (
        when(expr("bool_or(lng IS NULL OR lat IS NULL)"), "missing_node")
        .when((west == east) & (south == north), "single_point")
        .when(
            (west > box.east)
            | (east < box.west)
            | (south > box.north)
            | (north < box.south),
            "outside_box",
        )
        .otherwise(EXTRACTED)
    )
    in_order = sort_array(collect_list(struct("node_pos", "node_id", "lng", "lat")))
    return placed.groupBy("osm_id").agg(
        in_order.alias("nodes"), outcome.alias("outcome")
    )


def extract_streets(
    ways: DataFrame,
    way_nodes: DataFrame,
    nodes: DataFrame,
    box: BoundingBox = CITY_BBOX,
    classes: Sequence[str] = DRIVABLE_CLASSES,
) -> DataFrame:
    """The drivable ways whose bounding box meets ``box``, with their ``nodes`` and their whole line, ``points``.

    No place follows itself in a line. Ways that have a node without a place, or fewer than two points, are skipped.
    """
    drivable = filter_drivable_ways(ways, classes)
    built = (
        assemble_ways(drivable, way_nodes, nodes, box)
        .filter(col("outcome") == EXTRACTED)
        .drop("outcome")
    )
    moves_on = "(node, k) -> k = 0 OR node.lng != nodes[k - 1].lng OR node.lat != nodes[k - 1].lat"
    points = expr(
        f"transform(filter(nodes, {moves_on}), node -> struct(node.lng AS lng, node.lat AS lat))"
    )
    return drivable.join(built, "osm_id").withColumn("points", points)


def street_funnel(
    ways: DataFrame,
    way_nodes: DataFrame,
    nodes: DataFrame,
    box: BoundingBox = CITY_BBOX,
    classes: Sequence[str] = DRIVABLE_CLASSES,
) -> DataFrame:
    """Account for every way of a map extract: how many of each class ``extract_streets`` keeps, or skips and why."""
    outcomes = assemble_ways(filter_drivable_ways(ways, classes), way_nodes, nodes, box)
    unassembled = when(col("highway").isin(*classes), "no_nodes").otherwise(
        "not_drivable"
    )
    accounted = (
        _extract_way_tags(ways)
        .join(outcomes, "osm_id", "left")
        .withColumn("outcome", coalesce("outcome", unassembled))
    )
    return accounted.groupBy("highway", "outcome").agg(count("*").alias("way_count"))


def count_by_class(streets: DataFrame) -> DataFrame:
    """The number of streets in each road class, most common first."""
    counts = streets.groupBy("highway").agg(count("*").alias("street_count"))
    return counts.orderBy(desc("street_count"), "highway")


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """The delivered rows whose ``geom_wkb`` is a sound LineString."""
    return lines.filter(line_validation_error(col("geom_wkb")).isNull())


def decode_lines(lines: DataFrame) -> DataFrame:
    """Replace ``geom_wkb`` by ``points``. These take more room, so it is best done after a shuffle."""
    return lines.withColumn("points", decode_line(col("geom_wkb"))).drop("geom_wkb")


def loaded_streets(lines: DataFrame) -> DataFrame:
    """One street per ``osm_id``: its first readable row in load order."""
    return decode_lines(
        first_per_key(
            filter_valid_lines(lines).drop("extract_date"), ["osm_id"], "row_pos"
        )
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """The rows that ``loaded_streets`` leaves out, whole, with the ``reason``: a defect, or else ``superseded``.

    They are found by ``row_pos``, which is unique, so a street that is delivered very often makes no hot join key.
    """
    winners = (
        filter_valid_lines(lines)
        .groupBy("osm_id")
        .agg(F.min("row_pos").alias("row_pos"))
    )
    reason = coalesce(line_validation_error(col("geom_wkb")), lit("superseded"))
    return lines.join(winners, "row_pos", "left_anti").withColumn("reason", reason)


def merge_versions(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """The street table after applying the extracts in ``lines`` in date order, with a short history per street.

    A street's version in an extract is its last readable row there. Versions that are not newer than the stored
    one are ignored, so applying an extract again changes nothing.
    """
    versions = decode_lines(
        last_per_key(filter_valid_lines(lines), ["osm_id", "extract_date"], "row_pos")
    ).selectExpr(
        "osm_id",
        "row_pos",
        "highway",
        "street_name",
        "points",
        "extract_date AS first_extract",
        "extract_date AS last_extract",
        "int(NULL) AS change_count",
    )
    columns = versions.columns
    # A street's window has one row per extract date, plus the stored row, which alone has a change count.
    street = Window.partitionBy("osm_id")
    if stored is not None:
        known_until = F.max(expr("nvl2(change_count, last_extract, NULL)")).over(street)
        both = stored.unionByName(versions).withColumn("known_until", known_until)
        versions = both.filter(
            "change_count IS NOT NULL OR known_until IS NULL OR last_extract > known_until"
        )
    history = street.orderBy("last_extract")
    content = struct("highway", "street_name", "points")
    changes = coalesce(
        "change_count", (content != lag(content).over(history)).cast("int"), lit(0)
    )
    summed = versions.withColumn("changes", changes).withColumns(
        {
            "first_extract": F.min("first_extract").over(history),
            "change_count": F.sum("changes").over(history).cast("int"),
            "is_latest": lead("last_extract").over(history).isNull(),
        }
    )
    return summed.filter("is_latest").select(*columns)
