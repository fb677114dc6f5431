"""Fare anomalies in cleaned trips: later refunds and high-fare outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit

from tripgap.functions.numbers import exact
from tripgap.operators.keys import apply_bloom_filter
from tripgap.operators.quantiles import compute_exact_quantiles
from tripgap.operators.trips import DROPOFF_TIME, PICKUP_CELL, PICKUP_TIME, ROUTE_KEYS
from tripgap.runtime import broadcast_if_small

# A refund duplicates the original trip record with the amounts negated.
_REFUND_JOIN_KEYS = [PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEYS, "trip_distance"]
_NEGATED_COLUMNS = ["fare_amount", "total_amount"]


def refunded_trips(raw_trips: DataFrame, enriched_trips: DataFrame) -> DataFrame:
    """Count enriched trips with a matching refund in the raw trips and sum the refunded dollars per pickup cell.

    Cleaning drops the refund but keeps the original trip. Each refund cancels one trip. Duplicates on either side
    are counted rather than paired, so heavily duplicated records do not cause join fan-out. Few trips are refunded,
    so a Bloom filter prunes the rest before the join.
    """
    refund_keys = raw_trips.filter("total_amount < 0").selectExpr(
        *_REFUND_JOIN_KEYS, *[f"-{name} AS {name}" for name in _NEGATED_COLUMNS]
    )
    refund_counts = broadcast_if_small(
        refund_keys.groupBy(*refund_keys.columns).agg(count("*").alias("refunds"))
    )
    matched_trips = apply_bloom_filter(
        enriched_trips, refund_counts, refund_keys.columns
    ).join(refund_counts, refund_keys.columns)
    charge_counts = matched_trips.groupBy(
        col(PICKUP_CELL).alias("h3_cell"), *refund_counts.columns
    ).agg(count("*").alias("charges"))
    refunded_trip_count = least("charges", "refunds")
    return charge_counts.groupBy("h3_cell").agg(
        F.sum(refunded_trip_count).alias("refunded_trips"),
        F.sum(exact(col("total_amount"), 2) * refunded_trip_count)
        .cast("double")
        .alias("refunded_usd"),
    )


def find_fare_outliers(
    clean_trips: DataFrame,
    min_trips: int = 30,
    iqr_multiplier: float = 3.0,
    min_iqr_usd: float = 1.0,
) -> DataFrame:
    """Return trips whose fare exceeds their route's upper quartile by more than ``iqr_multiplier`` times the IQR.

    Routes need at least ``min_trips`` trips. ``min_iqr_usd`` avoids flagging every toll on flat-fare routes.
    """
    trips_with_cents = clean_trips.withColumn(
        "cents", floor(col("fare_amount") * 100 + 0.5)
    )
    quartiles = compute_exact_quantiles(
        trips_with_cents,
        ROUTE_KEYS,
        "cents",
        lit(1),
        lower=0.25,
        middle=0.5,
        upper=0.75,
    )
    iqr = greatest(col("upper") - col("lower"), lit(min_iqr_usd * 100))
    upper_fences = quartiles.filter(col("total_weight") >= min_trips).withColumn(
        "fence", col("upper") + iqr * iqr_multiplier
    )
    return (
        trips_with_cents.join(broadcast_if_small(upper_fences), ROUTE_KEYS)
        .filter("cents > fence")
        .selectExpr(
            PICKUP_TIME,
            *ROUTE_KEYS,
            "trip_distance",
            "fare_amount",
            "total_weight AS route_trips",
            "middle / 100 AS median_fare",
            "fence / 100 AS fare_limit",
        )
    )
