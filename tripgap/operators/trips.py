"""Clean trips and map their pickups and dropoffs to H3 cells. Supports both batch and streaming DataFrames."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, hour, weekday, when

from tripgap.functions.clock import seconds_between
from tripgap.runtime import broadcast_if_small_on_disk
from tripgap.settings import CleaningRules

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_CELL = "h3_pickup_res8"
DROPOFF_CELL = "h3_dropoff_res8"
ROUTE_KEYS = ["pulocationid", "dolocationid"]

# Column projection (with warehouse aliases) and row filter used to stage trips for the warehouse models.
STAGED_COLUMNS = (
    PICKUP_CELL,
    DROPOFF_CELL,
    "day_of_week",
    "hour_of_day",
    "pulocationid AS pu_location_id",
    "dolocationid AS do_location_id",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    f"{PICKUP_TIME} AS pickup_datetime",
    f"{DROPOFF_TIME} AS dropoff_datetime",
)
HAS_BOTH_CELLS = f"{PICKUP_CELL} IS NOT NULL AND {DROPOFF_CELL} IS NOT NULL"


def duration_s() -> Column:
    """Return the trip duration in whole seconds."""
    return seconds_between(col(PICKUP_TIME), col(DROPOFF_TIME))


def cleaning_conditions(rules: CleaningRules = CleaningRules()) -> dict[str, Column]:
    """Return the conditions a clean trip must meet, keyed by name. Null and NaN values never pass."""
    pickup = col(PICKUP_TIME)
    dropoff = col(DROPOFF_TIME)
    passengers = col("passenger_count")
    min_passengers, max_passengers = rules.whole_passengers
    # The first comparison is cheap and short-circuits for nearly every trip; the second handles fractional seconds.
    latest_dropoff = pickup + expr(f"INTERVAL {rules.max_duration_s} SECONDS")
    within_max_duration = (dropoff <= latest_dropoff) | (
        duration_s() <= rules.max_duration_s
    )
    is_unknown = [
        col(location_col).isin(*rules.unknown_locations) for location_col in ROUTE_KEYS
    ]
    return {
        "time": (dropoff > pickup) & within_max_duration,
        "location": ~is_unknown[0] & ~is_unknown[1],
        "passengers": (passengers >= min_passengers)
        & (passengers < max_passengers + 1),
        "distance": col("trip_distance").between(*rules.distance_miles),
        "fare": col("fare_amount").between(*rules.fare_usd),
        "total": col("total_amount").between(*rules.total_usd),
    }


def is_clean(rules: CleaningRules = CleaningRules()) -> Column:
    """Return a predicate that is true if a trip meets every cleaning condition, and false or null otherwise."""
    return reduce(and_, cleaning_conditions(rules).values())


def clean_trips(trips: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Drop meter errors, refunds and trips to or from an unknown location."""
    return trips.filter(is_clean(rules))


def aggregate_by_route(trips: DataFrame) -> DataFrame:
    """Compute ``trip_count``, ``total_fare_usd`` and ``total_duration_s`` per route (pickup and dropoff zone pair).

    Use this to pre-aggregate when time of day is not needed: the lookup is then joined to a few thousand routes
    instead of every trip. Spark prunes any unused aggregates.
    """
    return trips.groupBy(*ROUTE_KEYS).agg(
        count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_fare_usd"),
        F.sum(duration_s()).alias("total_duration_s"),
    )


def join_cell_lookup(
    trips: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add pickup and dropoff cells to trips or routes, using a lookup with one row per ``location_id``.

    Rows with an unmatched location are dropped, or get a null cell with ``how="left"``.
    """
    valid_lookup = broadcast_if_small_on_disk(lookup).filter("h3_res8 IS NOT NULL")
    for location_col, cell_col in zip(ROUTE_KEYS, (PICKUP_CELL, DROPOFF_CELL)):
        cells = valid_lookup.selectExpr(
            "location_id AS listed_id", f"h3_res8 AS {cell_col}"
        )
        trips = trips.join(cells, expr(f"{location_col} = listed_id"), how).drop(
            "listed_id"
        )
    return trips


def add_weekday_and_hour(trips: DataFrame) -> DataFrame:
    """Add the weekday (Monday is 0) and the hour of the pickup."""
    return trips.withColumns(
        {"day_of_week": weekday(PICKUP_TIME), "hour_of_day": hour(PICKUP_TIME)}
    )


def enrich_trips(
    trips: DataFrame, lookup: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Clean trips and add both cells and the pickup weekday and hour, dropping trips with an unmatched location."""
    return add_weekday_and_hour(join_cell_lookup(clean_trips(trips, rules), lookup))


def flag_trips(
    trips: DataFrame, lookup: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Flag every trip with ``is_clean`` and ``is_enriched`` to show which stages of ``enrich_trips`` it passes."""
    flagged = join_cell_lookup(trips, lookup, "left").withColumn(
        "is_clean", is_clean(rules).eqNullSafe(True)
    )
    return flagged.withColumn("is_enriched", expr(f"is_clean AND {HAS_BOTH_CELLS}"))


def get_rejected_trips(
    trips: DataFrame, lookup: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the full rows that ``enrich_trips`` drops, with ``reasons``: all failed checks, or else ``unmapped``."""
    failed_checks = [
        when(~check.eqNullSafe(True), name)
        for name, check in cleaning_conditions(rules).items()
    ]
    reasons = when(col("is_clean"), "unmapped").otherwise(
        concat_ws(",", *failed_checks)
    )
    rejected = flag_trips(trips, lookup, rules).filter("NOT is_enriched")
    return rejected.select(*trips.columns, reasons.alias("reasons"))


def stage_trips(enriched_trips: DataFrame) -> DataFrame:
    """Select the twelve columns used by the warehouse models, keeping only trips that have both cells."""
    return enriched_trips.filter(HAS_BOTH_CELLS).selectExpr(*STAGED_COLUMNS)


def add_pickup_day(enriched_trips: DataFrame) -> DataFrame:
    """Add ``pickup_day``, the partition column for stored trips."""
    return enriched_trips.withColumn("pickup_day", col(PICKUP_TIME).cast("date"))
