"""Parse OpenStreetMap XML into the three map extract tables.

Each file is parsed by a single task, so a large region should be split into many files, such as the tiles produced
by mapping tools. Elements on tile borders are duplicated, so only the latest version of each node and way is kept.
"""

from pyspark.sql import DataFrame, SparkSession

from tripgap.operators.keys import last_per_key
from tripgap.runtime import materialize


def _read_elements(
    spark: SparkSession, path: str, row_tag: str, fields_ddl: str
) -> DataFrame:
    schema = f"_id bigint, _version int, {fields_ddl}"
    elements_df = spark.read.xml(
        path,
        rowTag=row_tag,
        schema=schema,
        mode="FAILFAST",
        ignoreSurroundingSpaces=False,
    )
    return last_per_key(elements_df.fillna(0, ["_version"]), ["_id"], "_version")


def read_map_extract(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read an ``.osm`` file or directory into ``map_ways``, ``way_nodes`` and ``map_nodes``, keyed by table name."""
    way_fields_ddl = (
        "nd array<struct<_ref: bigint>>, tag array<struct<_k: string, _v: string>>"
    )
    ways_df = materialize(_read_elements(spark, path, "way", way_fields_ddl))
    way_nodes_df = ways_df.selectExpr(
        "_id", "posexplode(nd._ref) AS (position, node_id)"
    )
    nodes_df = _read_elements(spark, path, "node", "_lon double, _lat double")
    return {
        "map_ways": ways_df.selectExpr(
            "_id AS osm_id", "map_from_entries(tag) AS tags"
        ),
        "way_nodes": way_nodes_df.selectExpr(
            "_id AS osm_id", "bigint(position) AS node_pos", "node_id"
        ),
        "map_nodes": nodes_df.selectExpr(
            "_id AS node_id", "_lon AS lng", "_lat AS lat"
        ).dropna(),
    }
