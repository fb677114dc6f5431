"""Similarity analysis: cluster cells by weekly demand profile and match zones by street and traffic features."""

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    expr,
    from_json,
    lit,
    log1p,
    regexp_replace,
    row_number,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tripgap.functions.clock import HOURS_PER_WEEK
from tripgap.functions.numbers import array_sum
from tripgap.operators.gap import unpartitioned_window
from tripgap.operators.graphs import compute_block_count
from tripgap.operators.trips import PICKUP_TIME
from tripgap.runtime import materialize_with_metrics, materialize
from tripgap.settings import GapRules

# Road class groups for the street density features. Links use their parent class; all other classes count as local.
ROAD_GROUPS = {
    "highways": ("motorway", "trunk"),
    "arterials": ("primary", "secondary"),
    "collectors": ("tertiary",),
}

# Comparing two blocks of this size in one task produces a 32 MB similarity matrix.
VECTORS_PER_BLOCK = 2_000

_KMEANS_SEEDS = range(20)


def build_weekly_profiles(
    buckets: DataFrame, rules: GapRules = GapRules()
) -> DataFrame:
    """Build each reported cell's ``profile``: the share of its demand in each of the 168 hours of the week."""
    cells = buckets.groupBy("h3_cell").agg(
        F.sum("demand_trips").alias("total_demand_trips"),
        expr(
            "map_from_entries(collect_list(struct(day_of_week * 24 + hour_of_day, demand_trips))) AS by_hour"
        ),
    )
    shares_sql = f"transform(sequence(0, {HOURS_PER_WEEK - 1}), hour -> coalesce(by_hour[hour], 0) / total_demand_trips)"
    reported_cells = cells.filter(col("total_demand_trips") >= max(rules.min_demand, 1))
    return reported_cells.selectExpr(
        "h3_cell", "total_demand_trips", f"{shares_sql} AS profile"
    )


def _fit_cluster_centres(vectors: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means to convergence and return the centres, retrying with a new seed if any cluster is empty."""
    for seed in _KMEANS_SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=10_000, tol=1e-12, featuresCol="vector"
        ).fit(vectors)
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            return [centre.tolist() for centre in model.clusterCenters()]
    raise RuntimeError(f"No start of k-means gave {num_clusters} non-empty clusters.")


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the output of ``build_weekly_profiles``, returning each cell's cluster and distance to its centre.

    Clusters are numbered in order of their smallest ``h3_cell``.
    """
    profiles = materialize(profiles)
    # With at most num_clusters distinct profiles, use them as the centres and skip fitting.
    centres = [
        row["profile"]
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(centres) > num_clusters:
        centres = _fit_cluster_centres(
            profiles.select(array_to_vector("profile").alias("vector")), num_clusters
        )
    distances = transform(
        from_json(lit(str(centres)), "array<array<double>>"),
        lambda centre: sqrt(
            array_sum(
                zip_with("profile", centre, lambda value, mean: (value - mean) ** 2)
            )
        ),
    )
    assigned = profiles.withColumn("distances", distances).withColumn(
        "centre_distance", array_min("distances")
    )
    first_cell = F.min("h3_cell").over(
        Window.partitionBy(array_position("distances", col("centre_distance")))
    )
    cluster_id = dense_rank().over(unpartitioned_window().orderBy("first_cell")) - 1
    return assigned.withColumn("first_cell", first_cell).select(
        "h3_cell",
        "total_demand_trips",
        cluster_id.alias("cluster_id"),
        "centre_distance",
    )


def build_zone_features(
    zones: DataFrame, cleaned_trips: DataFrame, clipped_streets: DataFrame
) -> DataFrame:
    """Build each zone's ``features``: trip volume, timing and distance, plus street density per road group.

    ``clipped_streets`` holds streets clipped to zone boundaries. Zones without trips or streets get neutral values
    for the corresponding features.
    """
    trip_ends = cleaned_trips.selectExpr(
        "stack(2, pulocationid, 0, dolocationid, 1) AS (location_id, side)",
        f"hour({PICKUP_TIME}) div 4 AS day_part",
        f"weekday({PICKUP_TIME}) >= 5 AS weekend",
        "trip_distance",
    )
    bucket_totals = trip_ends.groupBy("location_id", "side", "day_part", "weekend").agg(
        count("*").alias("trips"), F.sum("trip_distance").alias("miles")
    )

    def build_feature_exprs(side: int) -> list[str]:
        def sum_sql(column: str, condition: str = "true") -> str:
            return f"sum(if(side = {side} AND {condition}, {column}, 0))"

        # Additive smoothing keeps low-volume zones from getting extreme shares.
        shares = [
            f"({sum_sql('trips', f'day_part = {part}')} + 5) / ({sum_sql('trips')} + 30)"
            for part in range(6)
        ]
        weekend_share = (
            f"({sum_sql('trips', 'weekend')} + 10) / ({sum_sql('trips')} + 35)"
        )
        return [
            f"log1p({sum_sql('trips')})",
            f"log1p({sum_sql('miles')} / ({sum_sql('trips')} + 1))",
            weekend_share,
            *shares,
        ]

    zone_attributes = zones.select("location_id", "zone_name", "borough", "area_deg2")
    traffic = zone_attributes.join(bucket_totals, "location_id", "left").groupBy(
        *zone_attributes.columns
    )
    traffic = traffic.agg(
        expr(
            f"array({', '.join(build_feature_exprs(0) + build_feature_exprs(1))}) AS traffic"
        )
    )

    road_class = regexp_replace("highway", "_link$", "")
    group_conditions = [road_class.isin(*classes) for classes in ROAD_GROUPS.values()]
    group_conditions.append(~reduce(or_, group_conditions))
    lengths_m = array(
        *[
            F.sum(when(condition, col("inside_m")).otherwise(0.0))
            for condition in group_conditions
        ]
    )
    street_lengths = clipped_streets.groupBy("location_id").agg(
        lengths_m.alias("metres")
    )
    densities = transform(
        coalesce("metres", array_repeat(lit(0.0), len(group_conditions))),
        lambda length: log1p(length / (col("area_deg2") * 1e6)),
    )
    return traffic.join(street_lengths, "location_id", "left").select(
        "location_id",
        "zone_name",
        "borough",
        concat("traffic", densities).alias("features"),
    )


def embed_features(features_df: DataFrame, dimensions: int = 8) -> DataFrame:
    """Replace ``features`` with a unit-length ``embedding`` using standardisation, PCA and L2 normalisation."""
    vectors, row_count = materialize_with_metrics(
        features_df.withColumn("features", array_to_vector("features"))
    )
    other_cols = [name for name in features_df.columns if name != "features"]
    if row_count < 2:
        return vectors.select(
            *other_cols, array_repeat(lit(0.0), dimensions).alias("embedding")
        )
    stages = [
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True),
        PCA(inputCol="scaled", outputCol="components", k=dimensions),
        Normalizer(inputCol="components", outputCol="unit"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(vectors)
        .transform(vectors)
        .select(*other_cols, vector_to_array("unit").alias("embedding"))
    )


def _top_k_in_blocks(
    queries: DataFrame, candidates: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Return each query zone's top ``k`` candidates by cosine similarity, searching only its assigned blocks."""

    def search_block(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        candidate_pdf = candidate_pdf.sort_values("other")
        similarities = np.round(
            np.stack(query_pdf["embedding"])
            @ np.stack(candidate_pdf["other_embedding"]).T,
            12,
        )
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, : k + 1]
        return pd.DataFrame(
            {
                "location_id": np.repeat(
                    query_pdf["location_id"].to_numpy(), top_indices.shape[1]
                ),
                "other": candidate_pdf["other"].to_numpy()[top_indices].ravel(),
                "cosine": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
            }
        )

    # Also group queries by their source block, so group size stays bounded when many queries target the same block.
    block_pairs = queries.selectExpr("home AS visitors", "block").distinct()
    replicated = candidates.join(block_pairs, "block").selectExpr(
        "visitors",
        "block AS visited",
        "location_id AS other",
        "embedding AS other_embedding",
    )
    query_groups = queries.repartition(num_partitions, "home", "block").groupBy(
        "home", "block"
    )
    cogrouped = query_groups.cogroup(
        replicated.repartition(num_partitions, "visitors", "visited").groupBy(
            "visitors", "visited"
        )
    )
    matches = cogrouped.applyInPandas(
        search_block, "location_id bigint, other bigint, cosine double"
    )
    rank = row_number().over(
        Window.partitionBy("location_id").orderBy(desc("cosine"), "other")
    )
    return (
        matches.filter("other != location_id")
        .withColumn("place", rank)
        .filter(col("place") <= k)
    )


def _find_candidate_blocks(zones: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Pair each zone with every block that could contain a closer neighbour than its current ``matches``.

    The difference between two vectors' first components is a lower bound on their distance. Each block covers a
    range of first components, so blocks outside the search radius can be pruned.
    """
    kth_similarity = when(count("*") == k, F.min("cosine")).alias("worst")
    with_threshold = zones.join(
        matches.groupBy("location_id").agg(kth_similarity), "location_id", "left"
    )
    radius = expr("sqrt(2.000000001D - 2 * coalesce(worst, -1))")
    ranges = zones.groupBy("block").agg(
        expr("min(embedding[0]) AS low"), expr("max(embedding[0]) AS high")
    )
    with_bounds = with_threshold.withColumns(
        {"reach": radius, "ranges": ranges.agg(collect_list(struct("*"))).scalar()}
    )
    nearby_ranges_sql = "filter(ranges, each -> embedding[0] BETWEEN each.low - reach AND each.high + reach)"
    return with_bounds.selectExpr(
        "location_id",
        "embedding",
        "home",
        f"explode({nearby_ranges_sql}.block) AS block",
    )


def find_similar_zones(
    embeddings: DataFrame, k: int = 5, vectors_per_block: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Add each zone's top ``k`` ``similar_zones`` and their cosine ``similarities``, most similar first.

    This is an exact k-nearest-neighbour search. Zones are range-partitioned into blocks by their first component.
    A first pass within each zone's own block gives a distance bound, which prunes blocks for the second pass.
    """
    embeddings, row_count = materialize_with_metrics(embeddings)
    num_blocks = compute_block_count(embeddings, row_count, vectors_per_block)
    partitioned = embeddings.repartitionByRange(
        num_blocks, col("embedding")[0], "location_id"
    )
    zones = materialize(
        partitioned.select(
            "location_id", "embedding", spark_partition_id().alias("home")
        )
    )
    zones = zones.withColumn("block", col("home"))
    candidate_blocks = _find_candidate_blocks(
        zones, _top_k_in_blocks(zones, zones, k, num_blocks), k
    )
    matches = _top_k_in_blocks(materialize(candidate_blocks), zones, k, num_blocks)
    neighbours = matches.groupBy("location_id").agg(
        expr("sort_array(collect_list(struct(place, other, cosine))) AS best")
    )
    return embeddings.join(neighbours, "location_id", "left").selectExpr(
        *embeddings.columns,
        "coalesce(best.other, array()) AS similar_zones",
        "coalesce(best.cosine, array()) AS similarities",
    )
