"""Spatial and temporal trip profiles: busiest cells, histograms, flows, roll-ups and sketches.

``trips`` are enriched trips, and ``routes`` is the ``aggregate_by_route`` output for clean trips, with cells added.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)

from tripgap.functions.clock import hour_number
from tripgap.functions.numbers import rounded_fraction
from tripgap.operators.gap import BUCKET_KEYS, WEEK_HOUR_KEYS, count_by_zone
from tripgap.operators.trips import DROPOFF_CELL, PICKUP_CELL, PICKUP_TIME, duration_s

# The quantile sketch has a relative rank error of at most 1/2,000. A HyperLogLog sketch with 2**14 registers takes
# 16 KB and has a standard error of 0.8%.
QUANTILE_ACCURACY = 2_000
SKETCH_BITS = 14


def get_top_rows(
    df: DataFrame, order: list[Column], top_n: int, rank_col: str
) -> DataFrame:
    """Return the first ``top_n`` rows sorted by ``order``, numbered from 1 in ``rank_col``."""
    return (
        df.orderBy(*order)
        .limit(top_n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def _rank_busiest_cells(cells: DataFrame, top_n: int) -> DataFrame:
    return get_top_rows(cells, [desc("pickups"), asc("h3_cell")], top_n, "cell_rank")


def top_pickup_cells(routes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the cells with the most pickups."""
    cells = routes.groupBy(col(PICKUP_CELL).alias("h3_cell")).agg(
        F.sum("trip_count").alias("pickups")
    )
    return _rank_busiest_cells(cells, top_n)


def _get_top_cell_buckets(
    buckets: DataFrame, measures: list[str], top_n: int
) -> DataFrame:
    """Return the buckets of the cells with the most ``demand_trips``, with each cell's ``cell_rank``.

    Each cell's buckets (at most 168) are collected into an array before ranking, so the trips are scanned only once.
    """
    cell_buckets = buckets.groupBy("h3_cell").agg(
        F.sum("demand_trips").alias("pickups"),
        collect_list(struct(*WEEK_HOUR_KEYS, *measures)).alias("week"),
    )
    top_buckets = _rank_busiest_cells(cell_buckets.filter("pickups > 0"), top_n).select(
        "h3_cell", "cell_rank", inline("week")
    )
    return top_buckets.select(*BUCKET_KEYS, "cell_rank", *measures)


def top_cell_drilldown(buckets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the gap buckets of the busiest pickup cells, numbered in bucket key order."""
    top_buckets = _get_top_cell_buckets(
        buckets, ["demand_trips", "supply_trips", "bucket_supply_demand_ratio"], top_n
    )
    return top_buckets.withColumn(
        "row_no", row_number().over(Window.orderBy(*BUCKET_KEYS))
    )


def origin_buckets(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Count the busiest cells' pickups per hour of the week, split by whether the trip ends in the same cell."""
    buckets = trips.groupBy(col(PICKUP_CELL).alias("h3_cell"), *WEEK_HOUR_KEYS).agg(
        count("*").alias("demand_trips"),
        count_if(col(PICKUP_CELL) == col(DROPOFF_CELL)).alias("staying_trips"),
    )
    top_buckets = _get_top_cell_buckets(
        buckets, ["demand_trips", "staying_trips"], top_n
    )
    return top_buckets.selectExpr("*", "demand_trips - staying_trips AS leaving_trips")


def time_histograms(trips: DataFrame) -> DataFrame:
    """Count trips per weekday and per hour of the day, in long format keyed by ``dimension`` and ``slot``."""
    unpivoted = (
        trips.groupBy(*WEEK_HOUR_KEYS)
        .count()
        .unpivot("count", WEEK_HOUR_KEYS, "dimension", "slot")
    )
    return unpivoted.groupBy("dimension", "slot").agg(
        F.sum("count").alias("trip_count")
    )


def rollup_by_area(routes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll up supply and demand by zone, borough and city. Zones that share a cell are counted separately."""
    areas = expr(
        "stack(3, 'zone', string(location_id), 'borough', coalesce(borough, 'Unknown'), 'city', 'All')"
    ).alias("area_level", "area_key")
    zones = (
        count_by_zone(routes)
        .join(lookup, "location_id")
        .select(areas, "demand_trips", "supply_trips")
    )
    demand = F.sum("demand_trips")
    supply = F.sum("supply_trips")
    return zones.groupBy("area_level", "area_key").agg(
        demand.alias("demand_trips"),
        supply.alias("supply_trips"),
        rounded_fraction(supply, demand).alias("supply_demand_ratio"),
    )


def cell_flows(routes: DataFrame) -> DataFrame:
    """Compute the trip count and mean duration for each origin-destination cell pair that has trips."""
    trip_count = F.sum("trip_count")
    by_cell_pair = routes.groupBy(
        col(PICKUP_CELL).alias("from_cell"), col(DROPOFF_CELL).alias("to_cell")
    )
    return by_cell_pair.agg(
        trip_count.alias("trip_count"),
        (F.sum("total_duration_s") / trip_count).alias("mean_duration_s"),
    )


def flow_matrix(flows: DataFrame) -> DataFrame:
    """Add return trips, net trips and the share of the origin's departures to each ``cell_flows`` row."""
    trip_count = col("trip_count")
    pair_window = Window.partitionBy(
        least("from_cell", "to_cell"), greatest("from_cell", "to_cell")
    )
    return_trips = when(col("from_cell") == col("to_cell"), trip_count).otherwise(
        F.sum(trip_count).over(pair_window) - trip_count
    )
    return flows.withColumn("return_trips", return_trips).select(
        "from_cell",
        "to_cell",
        "trip_count",
        "return_trips",
        (trip_count - col("return_trips")).alias("net_trips"),
        (trip_count / F.sum(trip_count).over(Window.partitionBy("from_cell"))).alias(
            "origin_share"
        ),
        "mean_duration_s",
    )


def trip_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median and 95th percentile of fare and duration per pickup cell using mergeable sketches."""
    trip_measures = trips.select(
        col(PICKUP_CELL).alias("h3_cell"),
        "fare_amount",
        duration_s().alias("duration_s"),
    )
    quantiles = trip_measures.groupBy("h3_cell").agg(
        count("*").alias("trip_count"),
        percentile_approx("fare_amount", [0.5, 0.95], QUANTILE_ACCURACY).alias("fares"),
        percentile_approx("duration_s", [0.5, 0.95], QUANTILE_ACCURACY).alias(
            "durations"
        ),
    )
    return quantiles.selectExpr(
        "h3_cell",
        "trip_count",
        "fares[0] AS fare_p50",
        "fares[1] AS fare_p95",
        "durations[0] AS duration_p50_s",
        "durations[1] AS duration_p95_s",
    )


def route_summaries(trips: DataFrame) -> DataFrame:
    """Build one compact row per ``file_month`` with its trip count and HLL sketches of routes and route-hours."""
    route_hash = xxhash64("pulocationid", "dolocationid")
    hashed_trips = trips.select(
        "file_month",
        route_hash.alias("route"),
        xxhash64(route_hash, hour_number(col(PICKUP_TIME))).alias("route_hour"),
    )
    return hashed_trips.groupBy("file_month").agg(
        count("*").alias("trip_count"),
        hll_sketch_agg("route", SKETCH_BITS).alias("route_sketch"),
        hll_sketch_agg("route_hour", SKETCH_BITS).alias("route_hour_sketch"),
    )


def estimate_distinct_routes(summaries: DataFrame) -> DataFrame:
    """Merge ``route_summaries`` sketches to estimate distinct routes and route-hours per month and ``all``."""
    periods = summaries.selectExpr("*", "explode(array(file_month, 'all')) AS period")
    return periods.groupBy("period").agg(
        F.sum("trip_count").alias("trip_count"),
        hll_sketch_estimate(hll_union_agg("route_sketch")).alias("routes"),
        hll_sketch_estimate(hll_union_agg("route_hour_sketch")).alias("route_hours"),
    )
