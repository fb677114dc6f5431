"""Tests for refund matching, fare outliers and distribution drift."""

import math
from datetime import timedelta

from tests.builders import (
    CELL_A,
    CELL_B,
    MONDAY,
    TRIP_SCHEMA,
    enriched,
    make_df,
    make_trip,
    tuples,
)
from tripgap.operators import fares, quality


def make_refund_trip(**overrides) -> dict:
    return make_trip(
        **{"fare_amount": -10.0, "total_amount": -12.0, "file_month": "2023-09"}
        | overrides
    )


def test_refunds_match_trips_one_to_one(spark):
    rows = (
        [make_trip()] * 3
        + [make_refund_trip()] * 2
        + [make_trip(2, 1)]
        + [make_refund_trip(origin=2, destination=1)] * 4
    )
    rows += [
        make_trip(3, 1),
        make_refund_trip(origin=3, destination=1, total_amount=-11.0),
        make_refund_trip(at=None),
    ]
    rows += [
        make_refund_trip(origin=3, destination=1, at=MONDAY + timedelta(seconds=1))
    ]
    refunds_df = fares.refunded_trips(
        make_df(spark, TRIP_SCHEMA, rows), enriched(spark, rows)
    )
    assert tuples(refunds_df) == [(CELL_A, 2, 24.0), (CELL_B, 1, 12.0)]


def test_fare_outliers_are_detected_per_route(spark):
    metered_trips = [
        make_trip(1, 2, fare_amount=fare)
        for fare in (9.0, 10.0, 11.0, 12.0, 13.0, 14.0, 26.0, 26.01)
    ]
    flat_fare_trips = [
        make_trip(2, 1, fare_amount=fare) for fare in [70.0] * 7 + [73.0, 73.5]
    ]
    low_volume_trips = [
        make_trip(1, 3, fare_amount=fare) for fare in [5.0] * 6 + [400.0]
    ]
    outliers_df = fares.find_fare_outliers(
        enriched(spark, metered_trips + flat_fare_trips + low_volume_trips), min_trips=8
    )
    assert tuples(
        outliers_df, "fare_amount", "route_trips", "median_fare", "fare_limit"
    ) == [
        (26.01, 8, 12.0, 26.0),
        (73.5, 9, 70.0, 73.0),
    ]


def test_distribution_drift_detects_unit_change_and_all_null_column(spark):
    def make_month_trips(
        month: str, unit_factor: float, tip: float | None
    ) -> list[dict]:
        return [
            make_trip(
                file_month=month,
                trip_distance=tenths / 10 * unit_factor,
                tip_amount=tip,
            )
            for tenths in range(100)
        ]

    rows = make_month_trips("2023-01", 1, 2.0) + make_month_trips("2023-02", 1.609, 2.0)
    rows += make_month_trips("2023-04", 1.609, None) + make_month_trips(
        "2023-05", 1.609, math.nan
    )
    drift_df = quality.measure_distribution_drift(make_df(spark, TRIP_SCHEMA, rows))
    assert drift_df.count() == 3 * len(quality.DRIFT_RANGES)
    assert tuples(
        drift_df.filter("stability_index > 0"),
        "file_month",
        "previous_month",
        "measure",
        "verdict",
    ) == [
        ("2023-02", "2023-01", "trip_distance", "CHANGED"),
        ("2023-04", "2023-02", "tip_amount", "CHANGED"),
    ]
