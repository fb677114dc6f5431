"""Connected components, shortest paths and random walks on edge tables.

Advancing one hop per shuffle would take as many shuffles as the street network's diameter. Instead, edges are
partitioned into blocks of bounded size, each task iterates to local convergence, and Spark joins only across block
boundaries. Every pass ends in a reliable checkpoint, so a lost executor costs at most part of one pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    spark_partition_id,
)

from tripgap.operators.skew import with_group_totals
from tripgap.runtime import (
    materialize_with_metrics,
    materialize,
    repartition_across_cores,
)

# Maximum edges a task holds in memory: about 10 MB as arrays, and about one second of processing.
MAX_EDGES_PER_BLOCK = 250_000


def compute_block_count(
    df: DataFrame, row_count: int, max_block_rows: int = MAX_EDGES_PER_BLOCK
) -> int:
    """Return the number of blocks needed to keep each within ``max_block_rows``, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / max_block_rows),
    )


def _find_block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each vertex with the vertex of lowest ``rank`` in its connected component within the block."""
    batch_list = list(batches)
    if not batch_list:
        return
    block = pa.Table.from_batches(batch_list)
    vertices, first_indices, endpoints = np.unique(
        np.concatenate([block["src"], block["dst"]]),
        return_index=True,
        return_inverse=True,
    )
    ranks = np.concatenate([block["src_rank"], block["dst_rank"]])[first_indices]
    rank_order = np.argsort(ranks, kind="stable")
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
    root = np.arange(len(vertices))
    while (roots_differ := root[endpoints[0]] != root[endpoints[1]]).any():
        endpoints = root[endpoints[:, roots_differ]]
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    yield pa.record_batch(
        {
            "vertex": vertices[rank_order],
            "label": vertices[rank_order][root],
            "rank": ranks[rank_order][root],
        }
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _propose_labels(partitioned_edges: DataFrame, seed: int) -> DataFrame:
    """Return a candidate ``label`` and that label's ``rank`` for each vertex in each edge partition."""
    ranked = partitioned_edges.selectExpr(
        "*", f"xxhash64(src, {seed}) AS src_rank", f"xxhash64(dst, {seed}) AS dst_rank"
    )
    return ranked.mapInArrow(
        _find_block_roots, "vertex bigint, label bigint, rank bigint"
    )


def connected_components(
    edges: DataFrame, max_block_edges: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Label each non-isolated ``vertex`` with its ``component``, identified by the component's smallest vertex id.

    ``edges`` is undirected, with long ``src`` and ``dst`` columns. Each pass contracts the vertices connected within
    a block and continues with the edges remaining between the contracted groups. Labels are chosen with a new hash
    seed in each pass, so that even a long chain shrinks by a constant factor.
    The first pass uses every core. Later passes reuse its block size until the remaining edges fit in one block.
    """
    remaining_edges, edge_count = materialize_with_metrics(_deduplicate_edges(edges))
    block_size = math.ceil(
        2
        * edge_count
        / compute_block_count(remaining_edges, 2 * edge_count, max_block_edges)
    )
    passes = []
    while edge_count > (block_size if passes else 0):
        num_blocks = math.ceil(2 * edge_count / block_size)
        edges = remaining_edges.coalesce(num_blocks)
        # Range partitioning on both columns co-locates a vertex's edges but still splits those of a hot vertex.
        partitioned_edges = edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        ).repartitionByRange(num_blocks, "src", "dst")
        best_labels = (
            _propose_labels(partitioned_edges, len(passes))
            .groupBy("vertex")
            .agg(min_by("label", "rank").alias("label"))
        )
        labels = materialize(best_labels.coalesce(num_blocks))
        passes.append((labels, num_blocks))
        for endpoint in ("src", "dst"):
            endpoint_labels = labels.withColumnRenamed("vertex", endpoint).hint("merge")
            edges = (
                edges.join(endpoint_labels, endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
                .coalesce(num_blocks)
            )
        remaining_edges, edge_count = materialize_with_metrics(
            _deduplicate_edges(edges).coalesce(num_blocks)
        )
    if edge_count:
        passes.append(
            (
                materialize(
                    _propose_labels(remaining_edges.coalesce(1), len(passes)).drop(
                        "rank"
                    )
                ),
                1,
            )
        )

    labels = (
        passes.pop()[0]
        if passes
        else remaining_edges.selectExpr("src AS vertex", "dst AS label")
    )
    for earlier_labels, num_blocks in reversed(passes):
        later_labels = labels.selectExpr(
            "vertex AS label", "label AS later_label"
        ).hint("merge")
        merged = earlier_labels.join(later_labels, "label", "left")
        labels = materialize(
            merged.selectExpr(
                "vertex", "coalesce(later_label, label) AS label"
            ).coalesce(num_blocks)
        )
    components = with_group_totals(
        labels, "label", col("vertex"), component=(F.min, col("vertex"))
    )
    return components.select("vertex", "component")


def _relax_block(
    edges: pd.DataFrame, entries: pd.DataFrame, max_distance: float
) -> pd.DataFrame:
    """Compute shortest distances within a block from the given entry points, up to ``max_distance``."""
    sources = np.concatenate(
        [edges["source"], edges["source"], entries["entry_source"]]
    )
    nodes = np.concatenate([edges["node"], edges["next_node"], entries["entry_node"]])
    codes, vertices = pd.MultiIndex.from_arrays([sources, nodes]).factorize()
    tails, entry_indices = np.split(codes, [2 * len(edges)])
    heads = np.roll(tails, len(edges))
    lengths = np.concatenate([edges["length"], edges["back_length"]])
    distance = np.full(len(vertices), np.inf)
    distance[entry_indices] = entries["distance"]
    improved = np.isfinite(distance)
    while (active_edges := np.flatnonzero(improved[tails])).size:
        prev_distance = distance.copy()
        np.minimum.at(
            distance,
            heads[active_edges],
            prev_distance[tails[active_edges]] + lengths[active_edges],
        )
        improved = (distance < prev_distance) & (distance <= max_distance)
    result = vertices.to_frame(index=False, name=["source", "node"]).assign(
        distance=distance
    )
    return result[distance <= max_distance]


def compute_bounded_distances(
    edges: DataFrame, seeds: DataFrame, max_distance: float, num_blocks: int
) -> DataFrame:
    """Compute the shortest ``distance`` from each ``source`` to every ``node`` reachable within ``max_distance``.

    ``seeds`` gives the initial distances, one row per source and node. ``edges`` lists the traversable edges per
    source: ``node``, ``next_node``, ``length`` and, if the reverse length differs, ``back_length``, which is infinite
    for one-way edges.

    Edges are range-partitioned into ``num_blocks`` blocks by source and then by ``locality``, a value that is similar
    for edges that tend to share a path, so that few paths cross block boundaries and few passes are needed.
    """
    vertex_keys = ["source", "node"]
    edge_columns = [*vertex_keys, "next_node", "length", "back_length"]
    if "back_length" not in edges.columns:
        edges = edges.withColumn("back_length", col("length"))
    entry_renames = {name: f"entry_{name}" for name in vertex_keys}
    seeds = seeds.select(*vertex_keys, "distance")

    def relax(block_edges: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        return _relax_block(block_edges, entries, max_distance)

    partitioned_edges = edges.repartitionByRange(
        num_blocks, "source", "locality", "node", "next_node"
    )
    edges = materialize(
        partitioned_edges.select(spark_partition_id().alias("block"), *edge_columns)
    )
    endpoints = edges.selectExpr(
        "block AS entered", "source", "explode(array(node, next_node)) AS node"
    )
    block_vertices = materialize(
        endpoints.distinct().withColumn(
            "blocks", count("*").over(Window.partitionBy(*vertex_keys))
        )
    )
    # The first pass starts from the seeds; later passes start only from vertices shared between blocks.
    boundary_vertices = block_vertices.filter("blocks > 1")
    distances = seeds
    frontier = seeds.join(block_vertices, vertex_keys)
    while True:
        entries = frontier.withColumnsRenamed(entry_renames)
        active_edges = edges.join(
            entries.select("entered").distinct(), expr("block = entered"), "left_semi"
        )
        by_block = active_edges.repartition(num_blocks, "block").groupBy("block")
        reached = by_block.cogroup(
            entries.repartition(num_blocks, "entered").groupBy("entered")
        )
        reached = reached.applyInPandas(relax, distances.schema)
        candidates = distances.withColumn("before", col("distance")).unionByName(
            reached, allowMissingColumns=True
        )
        merged = candidates.groupBy(*vertex_keys).agg(
            F.min("distance").alias("distance"),
            expr("min(distance) IS DISTINCT FROM min(before) AS improved"),
        )
        merged, improved_count = materialize_with_metrics(merged, count_if("improved"))
        distances = merged.drop("improved")
        frontier = merged.filter("improved").join(boundary_vertices, vertex_keys)
        if not improved_count:
            return distances


def compute_stationary_distribution(
    transitions: DataFrame, restart_distribution: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the stationary probability (``share``) of each ``vertex`` for a random walk with restart.

    ``transitions`` has the probability (``chance``) of each step from ``src`` to ``dst``; a vertex's outgoing
    probabilities sum to less than 1. With the remaining probability the walk restarts from ``restart_distribution``,
    which lists every ``vertex`` with its ``chance``. Power iteration runs until no share has a relative change
    greater than ``tolerance``.
    """
    edges = materialize(repartition_across_cores(transitions, "src", "dst"))
    with_outflow = restart_distribution.join(
        edges.groupBy("src").agg(F.sum("chance").alias("moving")),
        expr("vertex = src"),
        "left",
    )
    initial_shares = with_outflow.selectExpr(
        "vertex",
        "chance AS start",
        "1 - coalesce(moving, 0) AS restart",
        "chance AS share",
    )
    restart_metric = expr("sum(share * restart)")
    unconverged_metric = expr(f"count_if(abs(share - last) > {tolerance} * share)")
    shares, restart_mass = materialize_with_metrics(initial_shares, restart_metric)
    while True:
        inflows = edges.join(shares, expr("src = vertex")).selectExpr(
            "dst AS vertex", "share * chance AS inflow"
        )
        next_shares = (
            inflows.unionByName(shares, allowMissingColumns=True)
            .groupBy("vertex")
            .agg(
                F.max("start").alias("start"),
                F.max("restart").alias("restart"),
                F.max("share").alias("last"),
                (
                    coalesce(F.sum("inflow"), lit(0.0)) + restart_mass * F.max("start")
                ).alias("share"),
            )
        )
        shares, restart_mass, unconverged_count = materialize_with_metrics(
            next_shares, restart_metric, unconverged_metric
        )
        if not unconverged_count:
            return shares.select("vertex", "share")
