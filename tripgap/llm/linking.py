"""Link similar members within candidate groups of any size, without enumerating all pairs.

Each task processes a *tile* of bounded size, compares only members that are not yet connected, and returns one edge
per member. Oversized groups are hash-partitioned into blocks, with a few *anchors* replicated to every block. In a
group of duplicates, nearly every member connects to an anchor within its block and needs no further work. The remaining
*non-core* members are then compared against every block, so no connection is missed. The cost is proportional to the
group size times the number of non-core members.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count_if, desc, expr, lit, max_by, struct

from tripgap.llm.batches import rebatch_by_key
from tripgap.operators.skew import get_shuffle_partition_count
from tripgap.runtime import materialize_and_compact

ANCHORS = 16

_BLOCK_ID_EXPR = "pmod(xxhash64(doc_id), blocks)"

# Takes a batch and returns a function mapping (row index, candidate indices) to the candidates similar to that row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def _find_component_roots(
    find_matches: Callable[[int, np.ndarray], np.ndarray],
    tile: slice,
    n_probe_rows: int,
) -> np.ndarray:
    """Return the lowest row index in each row's component, using edges from the tile's first ``n_probe_rows`` rows."""
    roots = np.arange(tile.start, tile.stop)
    for probe_idx in range(n_probe_rows):
        candidates = (
            probe_idx + 1 + np.flatnonzero(roots[probe_idx + 1 :] != roots[probe_idx])
        )
        if len(candidates) and len(
            matches := find_matches(tile.start + probe_idx, tile.start + candidates)
        ):
            roots_to_merge = np.append(roots[matches - tile.start], roots[probe_idx])
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots_to_merge - tile.start] = True
            roots[merge_mask[roots - tile.start]] = roots_to_merge.min()
    return roots


def _link_tiles(
    tiles_df: DataFrame,
    payload_columns: list[str],
    matcher: Matcher,
    only_leads_seek: bool,
) -> DataFrame:
    """Add each row's component ``root``, and null out its payload unless it is ``open`` for further comparisons."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_key(batches, "tile"):
            find_matches = matcher(batch)
            is_probe = batch["leads"].to_numpy(zero_copy_only=False) | (
                not only_leads_seek
            )
            roots = np.concatenate(
                [
                    _find_component_roots(find_matches, tile, int(is_probe[tile].sum()))
                    for tile in tiles
                ]
            )
            columns = dict(zip(batch.column_names, batch.columns))
            columns |= {
                name: pc.if_else(batch["open"], batch[name], None)
                for name in payload_columns
            }
            yield pa.record_batch(columns | {"root": batch["doc_id"].take(roots)})

    projected_df = tiles_df.select(
        "tile",
        "leads",
        "open",
        "group_id",
        "doc_id",
        "load",
        "blocks",
        *payload_columns,
    )
    partitioned_df = projected_df.repartition(
        get_shuffle_partition_count(projected_df.sparkSession), "tile"
    )
    sorted_df = partitioned_df.sortWithinPartitions("tile", desc("leads"), "doc_id")
    return sorted_df.mapInArrow(
        link_partition, projected_df.schema.toNullable().add("root", "long")
    )


def _plan_non_core_comparisons(split_members_df: DataFrame) -> DataFrame:
    """Return a comparison plan for each group that has non-core members.

    ``core`` is the root with the largest total load, and ``strips`` is the number of block-sized partitions needed to
    hold the members not connected to it.
    """
    root_loads_df = split_members_df.groupBy("group_id", "root").agg(
        F.sum("load").alias("load")
    )
    plans_df = root_loads_df.groupBy("group_id").agg(
        max_by("root", struct("load", "root")).alias("core"),
        ceil(F.sum("load") - F.max("load")).alias("strips"),
    )
    return plans_df.filter("strips > 0")


def _build_non_core_tiles(
    split_members_df: DataFrame, plans_df: DataFrame
) -> DataFrame:
    """Build tiles that pair every block of a group with every partition (strip) of its non-core members."""
    tile_template = (
        "named_struct('tile', xxhash64(group_id, {strip}, {block}), 'leads', {leads})"
    )
    member_tile_expr = tile_template.format(
        strip="strip", block=_BLOCK_ID_EXPR, leads="false"
    )
    non_core_tile_expr = tile_template.format(
        strip="pmod(xxhash64(doc_id, 2), strips)", block="block", leads="true"
    )
    assignments_expr = f"""inline(concat(
        transform(sequence(0, strips - 1), strip -> {member_tile_expr}),
        transform(if(root = core, array(), sequence(0, blocks - 1)), block -> {non_core_tile_expr})
    ))"""
    unresolved_df = split_members_df.drop("tile", "leads").join(plans_df, "group_id")
    return unresolved_df.selectExpr("*", assignments_expr).withColumn(
        "open", lit(False)
    )


def find_spanning_edges(
    members_df: DataFrame,
    payload_columns: list[str],
    matcher: Matcher,
    rows_per_task: int,
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as all similar pairs within groups.

    ``members_df`` must have ``group_id``, ``doc_id``, the ``payload_columns`` read by the matcher, and ``load``, the
    fraction of a block that the row occupies. Each row must also carry its group's ``size``, ``group_load`` and minimum
    ID (``oldest``), which avoids shuffling payloads just to count them. Each task reads about ``rows_per_task``
    materialized rows.
    """
    sized_df = members_df.withColumn("blocks", ceil("group_load"))
    is_anchor_expr = f"doc_id = oldest OR pmod(xxhash64(doc_id, 1), greatest(size DIV {ANCHORS}, 4 * blocks)) = 0"
    flagged_df = sized_df.withColumn(
        "leads", expr(f"blocks > 1 AND ({is_anchor_expr})")
    )
    blocks_df = flagged_df.selectExpr(
        "*",
        f"explode(if(leads, sequence(0, blocks - 1), array({_BLOCK_ID_EXPR}))) AS block",
    )
    tiles_df = blocks_df.selectExpr(
        "*",
        "xxhash64(group_id, block) AS tile",
        f"blocks > 1 AND block = {_BLOCK_ID_EXPR} AS open",
    )
    roots_df = _link_tiles(
        tiles_df, payload_columns, matcher, only_leads_seek=False
    ).filter("open OR root != doc_id")
    roots_df, _, n_split_rows = materialize_and_compact(
        roots_df, rows_per_task, count_if("open")
    )
    if n_split_rows:
        split_members_df = roots_df.filter("open")
        plans_df, n_unresolved_groups = materialize_and_compact(
            _plan_non_core_comparisons(split_members_df), rows_per_task
        )
        if n_unresolved_groups:
            roots_df = roots_df.union(
                _link_tiles(
                    _build_non_core_tiles(split_members_df, plans_df),
                    payload_columns,
                    matcher,
                    only_leads_seek=True,
                )
            )
    return roots_df.filter("root != doc_id").selectExpr("root AS src", "doc_id AS dst")
