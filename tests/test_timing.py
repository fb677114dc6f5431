"""Tests for shortage windows and alerts, dropoff wait times, monthly status and demand spikes."""

from datetime import datetime, timedelta

import pytest

from tests.builders import (
    CELL_A,
    CELL_B,
    COUNTS_SCHEMA,
    MONDAY,
    enriched,
    make_df,
    make_trip,
    tuples,
)
from tripgap.operators import gap, timing
from tripgap.settings import GapRules

NO_MIN_DEMAND_RULES = GapRules(min_demand=1)


@pytest.mark.parametrize(
    "short_hours, runs",
    [
        ([0, 1, 5, 166, 167], [(0, 5, 1), (6, 22, 4)]),
        ([0, 1, 166], [(0, 0, 2), (6, 22, 1)]),
        ([1, 167], [(0, 1, 1), (6, 23, 1)]),
        (range(168), [(0, 0, 168)]),
        ([hour for hour in range(168) if hour != 30], [(1, 7, 167)]),
    ],
)
def test_shortage_windows_wrap_around_the_week(spark, short_hours, runs):
    buckets_df = gap.add_bucket_rates(
        make_df(
            spark,
            COUNTS_SCHEMA,
            [("a", *divmod(hour, 24), 3, 1) for hour in short_hours],
        )
    )
    actual = tuples(
        timing.find_shortage_windows(buckets_df, NO_MIN_DEMAND_RULES),
        "start_day",
        "start_hour",
        "window_hours",
        "window_loss_usd",
    )
    assert actual == [(*run, run[2] * 37.0) for run in runs]


def test_wait_ends_at_next_pickup_with_no_time_limit(spark):
    arrivals = [
        make_trip(1, 2, MONDAY, 600),
        make_trip(1, 2, MONDAY, 600.9),
        make_trip(1, 2, MONDAY, 601),
    ]
    departures = [
        make_trip(2, 3, MONDAY + timedelta(seconds=600.2)),
        make_trip(2, 2, MONDAY + timedelta(days=400)),
    ]
    waits_df = timing.compute_dropoff_waits(
        enriched(spark, arrivals + departures)
    ).filter(f"h3_cell = '{CELL_B}'")
    assert tuples(waits_df, "wait_s", "dropoffs") == [
        (0, 2),
        (400 * 86_400 - 601, 1),
        (None, 1),
    ]


def test_median_wait_uses_lower_median(spark):
    arrivals = [
        make_trip(1, 2, MONDAY, seconds) for seconds in (100, 200, 300, 400, 2_000)
    ]
    trips_df = enriched(
        spark, [*arrivals, make_trip(2, 1, MONDAY + timedelta(seconds=500))]
    )
    assert tuples(timing.dropoff_wait_times(trips_df)) == [
        (CELL_A, 0, 1, 0, None),
        (CELL_B, 0, 5, 4, 200),
    ]


def test_previous_status_uses_preceding_calendar_month(spark):
    pickup_times = [datetime(2022, 12, 31), datetime(2023, 1, 1), datetime(2023, 3, 1)]
    trips_df = enriched(
        spark,
        [make_trip(1, 2, ts) for ts in pickup_times]
        + [make_trip(2, 1, datetime(2023, 4, 1))],
    )
    history_df = timing.compute_monthly_status(trips_df, GapRules(min_demand=2))
    assert tuples(history_df, "pickup_month", "month_status", "previous_status") == [
        ("2022-12", "UNDERSUPPLIED", None),
        ("2023-01", "UNDERSUPPLIED", "UNDERSUPPLIED"),
        ("2023-03", "UNDERSUPPLIED", None),
        ("2023-04", None, "UNDERSUPPLIED"),
    ]


def test_day_without_trips_can_be_flagged_as_spike(spark):
    mondays = [datetime(2023, 1, 2) + timedelta(weeks=week) for week in range(52)]
    trips = [make_trip(at=day) for day in mondays if day != MONDAY for _ in range(5)]
    spikes_df = timing.detect_demand_spikes(
        enriched(spark, trips), rules=NO_MIN_DEMAND_RULES
    )
    assert tuples(spikes_df) == [(CELL_A, MONDAY.date(), 0, 5.0, 0.0, -5.0)]


def test_alerts_span_dst_gap(spark):
    dst_start_day = datetime(2023, 3, 12)
    trips_df = enriched(
        spark,
        [
            make_trip(at=dst_start_day + timedelta(hours=hour))
            for hour in (1, 2, 3, 5, 6)
        ],
    )
    alerts_df = timing.build_shortage_alerts(
        timing.add_hourly_gap(timing.count_by_hour(trips_df))
    )
    assert tuples(alerts_df) == [
        (
            CELL_A,
            dst_start_day + timedelta(hours=1),
            dst_start_day + timedelta(hours=4),
            3,
            3,
        )
    ]
