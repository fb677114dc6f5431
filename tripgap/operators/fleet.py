"""Fleet utilization metrics: steady-state distribution, vehicles in service and sources of lost capacity.

Trips are aggregated before any sort, and each window over those counts is partitioned by hour, day or route.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from tripgap.functions import clock
from tripgap.functions.clock import MINUTES_PER_DAY, SECONDS_PER_HOUR
from tripgap.operators import graphs
from tripgap.operators.gap import unpartitioned_window, count_by_cell
from tripgap.operators.timing import event_time_key
from tripgap.operators.trips import (
    DROPOFF_CELL,
    PICKUP_CELL,
    PICKUP_TIME,
    ROUTE_KEYS,
    duration_s,
)
from tripgap.runtime import add_columns_without_pushdown, materialize

# Probability that a vehicle takes a trip from its current cell instead of repositioning in proportion to demand.
DAMPING_FACTOR = 0.85


def compute_steady_state(
    flows: DataFrame, damping_factor: float = DAMPING_FACTOR
) -> DataFrame:
    """Return each cell's demand share and steady-state fleet share under a damped random walk over ``cell_flows``."""
    flows = materialize(flows.select("from_cell", "to_cell", "trip_count"))
    departures = F.sum("trip_count").over(Window.partitionBy("from_cell"))
    transitions = flows.withColumn(
        "chance", col("trip_count") / departures * damping_factor
    )
    endpoints = flows.selectExpr(
        "stack(2, from_cell, trip_count, to_cell, 0L) AS (vertex, pickups)"
    )
    pickups = endpoints.groupBy("vertex").agg(F.sum("pickups").alias("pickups"))
    restart_probs = pickups.select(
        "vertex",
        (col("pickups") / F.sum("pickups").over(unpartitioned_window())).alias(
            "chance"
        ),
    )
    fleet_shares = graphs.compute_stationary_distribution(
        transitions.selectExpr("from_cell AS src", "to_cell AS dst", "chance"),
        restart_probs,
    )
    return restart_probs.join(fleet_shares, "vertex").selectExpr(
        "vertex AS h3_cell", "chance AS demand_share", "share AS fleet_share"
    )


def count_vehicles_in_service(clean_trips: DataFrame) -> DataFrame:
    """Return the number of active trips and the peak and mean concurrency for each clock hour.

    A trip occupies its vehicle over the half-open interval [start, stop), in whole seconds. Trips are split at hour
    boundaries, so each hour's running count starts from zero and has at most 3,601 steps.
    """
    hour_s = SECONDS_PER_HOUR
    intervals = add_columns_without_pushdown(
        clean_trips, **dict(zip(("start", "stop"), event_time_key(clock.second_number)))
    ).filter("start < stop")
    trip_hours = intervals.selectExpr(
        "start",
        "stop",
        f"explode(sequence(start div {hour_s}, (stop - 1) div {hour_s})) AS hour",
    )
    start_offset = f"greatest(start - hour * {hour_s}, 0)"
    stop_offset = f"least(stop - hour * {hour_s}, {hour_s})"
    events = trip_hours.selectExpr(
        "hour", f"stack(2, {start_offset}, 1, {stop_offset}, -1) AS (second, step)"
    )
    deltas = events.groupBy("hour", "second").agg(
        expr("sum(step) AS change"), expr("count_if(step > 0) AS begun")
    )
    running_counts = deltas.withColumn(
        "occupied", F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    )
    hourly_stats = running_counts.groupBy("hour").agg(
        clock.hour_start(col("hour")).alias("hour_start"),
        F.sum("begun").alias("trips_under_way"),
        F.max("occupied").alias("peak_vehicles"),
        expr(f"-sum(change * second) / {hour_s} AS mean_vehicles"),
    )
    return hourly_stats.drop("hour")


def compute_local_pickup_coverage(trips: DataFrame) -> DataFrame:
    """Compute how many pickups per cell could be served by vehicles that dropped off there earlier in the day.

    Each day starts with no vehicles, and after a dropoff a vehicle stays available until midnight. Events in the same
    minute are treated as simultaneous. Other pickups require ``empty_arrivals``, the day's maximum running deficit.
    Vehicles left at midnight are ``empty_departures``. A cell with balanced daily totals can still cause deadheading.
    """
    minute_counts = count_by_cell(trips, minute=event_time_key(clock.minute_number))
    counts_with_day = minute_counts.selectExpr(
        "*", f"minute div {MINUTES_PER_DAY} AS day"
    )
    running_deficit = expr("sum(demand_trips - supply_trips)").over(
        Window.partitionBy("day", "h3_cell").orderBy("minute")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("demand_trips", "supply_trips")]
    daily_totals = (
        counts_with_day.withColumn("deficit", running_deficit)
        .groupBy("day", "h3_cell")
        .agg(*sum_exprs, F.max("deficit").alias("deepest"))
    )
    cell_totals = daily_totals.groupBy("h3_cell").agg(
        *sum_exprs, expr("sum(greatest(deepest, 0)) AS empty_arrivals")
    )
    return cell_totals.selectExpr(
        "*",
        "supply_trips + empty_arrivals - demand_trips AS empty_departures",
        "try_divide(demand_trips - empty_arrivals, demand_trips) AS local_share",
    )


def compute_congestion_delay(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Compute the mean speed and vehicle hours lost to congestion per pickup cell and hour of day.

    Each route's free-flow baseline is its own fastest hour with at least ``min_trips`` trips, which makes long and
    short routes comparable. ``compared_trips`` counts the trips on routes that have a baseline.
    """
    route_hours = trips.groupBy(
        *ROUTE_KEYS, col(PICKUP_CELL).alias("h3_cell"), "hour_of_day"
    ).agg(
        count("*").alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.sum(duration_s()).alias("seconds"),
    )
    pace = try_divide("seconds", "miles")
    free_flow_pace = F.min(when(col("trips") >= min_trips, pace)).over(
        Window.partitionBy(*ROUTE_KEYS)
    )
    delay_s = greatest(pace - col("free_pace"), lit(0.0)) * col("miles")
    cell_hours = route_hours.withColumn("free_pace", free_flow_pace).groupBy(
        "h3_cell", "hour_of_day"
    )
    return cell_hours.agg(
        F.sum("trips").alias("trip_count"),
        try_divide(F.sum("miles") * SECONDS_PER_HOUR, F.sum("seconds")).alias(
            "mean_mph"
        ),
        expr("sum(nvl2(free_pace, trips, 0)) AS compared_trips"),
        (F.sum(delay_s) / SECONDS_PER_HOUR).alias("delay_hours"),
    )


def estimate_pooling_savings(trips: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Estimate four-seat vehicles saved per pickup cell by pooling trips with the same dropoff cell and time slot.

    Parties are never split. Counts by party size suffice for optimal bin packing, so no trips are paired: each party
    of three or more gets a vehicle, solo riders join parties of three, and the rest are packed four to a vehicle.
    """
    time_slot = call_function(
        "div", clock.minute_number(col(PICKUP_TIME)), lit(slot_minutes)
    )
    party_size = floor("passenger_count")
    party_counts = trips.groupBy(
        col(PICKUP_CELL).alias("h3_cell"), DROPOFF_CELL, time_slot
    ).agg(
        count("*").alias("parties"),
        *[
            count_if(party_size == size).alias(name)
            for size, name in enumerate(("singles", "pairs", "threes"), start=1)
        ],
    )
    vehicles_needed = "parties - singles - pairs + (2 * pairs + greatest(singles - threes, 0) + 3) div 4"
    cell_totals = party_counts.groupBy("h3_cell").agg(
        expr("sum(parties) AS demand_trips"),
        expr(f"sum(parties - ({vehicles_needed})) AS vehicles_saved"),
    )
    return cell_totals.selectExpr("*", "vehicles_saved / demand_trips AS saved_share")
