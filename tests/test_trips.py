"""Tests for reading, cleaning and auditing trips."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from tests.builders import (
    CELL_A,
    CELL_B,
    MONDAY,
    NARROW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    enriched,
    make_df,
    lookup,
    make_trip,
    tuples,
    write_parquet,
)
from tests.costs import collect_task_metrics, generate_trips
from tripgap.operators import quality, trips
from tripgap.settings import CleaningRules
from tripgap.sources.trip_files import (
    TRIP_COLUMNS,
    normalize_trips,
    read_trip_files,
    read_trip_months,
)

NAN = math.nan

# Overrides applied to a valid trip, paired with the expected rejection reasons.
CASES = [
    ({}, None),
    ({"seconds": 0}, "time"),
    ({"seconds": -5}, "time"),
    ({"seconds": 0.2}, None),
    ({"seconds": 10_800}, None),
    ({"seconds": 10_800.9}, None),
    ({"seconds": 10_800.2, "at": MONDAY + timedelta(seconds=0.9)}, "time"),
    ({"seconds": 10_801}, "time"),
    ({"seconds": 10_800, "at": datetime(2023, 11, 5, 0, 30)}, None),
    ({"seconds": 10_801, "at": datetime(2023, 3, 12, 2, 30)}, "time"),
    ({"at": None}, "time"),
    ({"origin": 264}, "location"),
    ({"destination": 265}, "location"),
    ({"origin": None}, "location"),
    ({"origin": 99}, "unmapped"),
    ({"origin": 98, "destination": 99}, "unmapped"),
    ({"origin": 99, "fare_amount": 1.0}, "fare"),
    *[
        ({"passenger_count": count}, "passengers")
        for count in (None, NAN, 0.9, 9.0, math.inf)
    ],
    ({"passenger_count": 8.9}, None),
    *[({"trip_distance": miles}, "distance") for miles in (None, NAN, 0.09, 100.01)],
    *[({"trip_distance": miles}, None) for miles in (0.1, 100.0)],
    *[
        ({"fare_amount": usd, "total_amount": usd}, "fare,total")
        for usd in (None, NAN, 2.49, 500.01)
    ],
    *[({"fare_amount": usd, "total_amount": usd}, None) for usd in (2.5, 500.0)],
    ({"tip_amount": NAN, "store_and_fwd_flag": None}, None),
    (
        dict.fromkeys(list(TRIP_COLUMNS)[1:]),
        "time,location,passengers,distance,fare,total",
    ),
]


@pytest.fixture(scope="module")
def cases(spark):
    return make_df(
        spark,
        TRIP_SCHEMA,
        [
            make_trip(vendorid=case_id, **overrides)
            for case_id, (overrides, _) in enumerate(CASES)
        ],
    )


def test_enrichment_keeps_exactly_the_valid_trips(spark, cases):
    valid_ids = tuples(trips.enrich_trips(cases, lookup(spark)), "vendorid")
    assert valid_ids == [
        (case_id,) for case_id, (_, reasons) in enumerate(CASES) if not reasons
    ]


def test_invalid_trips_are_rejected_with_all_reasons(spark, cases):
    rejected_rows = tuples(
        trips.get_rejected_trips(cases, lookup(spark)), "vendorid", "reasons"
    )
    assert rejected_rows == [
        (case_id, reasons) for case_id, (_, reasons) in enumerate(CASES) if reasons
    ]


def test_funnel_accounts_for_every_trip(spark, cases):
    funnel = quality.row_funnel(cases, lookup(spark)).first()
    assert (funnel.raw_rows, funnel.unmapped_rows) == (len(CASES), 2)
    assert funnel.enriched_rows == sum(not reasons for _, reasons in CASES)
    assert (
        funnel.dropped_rows + funnel.unmapped_rows + funnel.enriched_rows
        == funnel.raw_rows
    )


def test_cleaning_rules_are_configurable(spark):
    trips_df = make_df(
        spark,
        TRIP_SCHEMA,
        [make_trip(seconds=60), make_trip(seconds=61), make_trip(264, seconds=5)],
    )
    valid_df = trips.clean_trips(
        trips_df, CleaningRules(max_duration_s=60, unknown_locations=(7,))
    )
    assert tuples(valid_df, "pulocationid") == [(1,), (264,)]


def test_pickup_and_dropoff_are_bucketed_by_pickup_hour(spark):
    trips_df = enriched(
        spark,
        [
            make_trip(at=MONDAY - timedelta(minutes=10), seconds=1_200),
            make_trip(at=datetime(2023, 3, 12, 2, 30)),
        ],
    )
    buckets = tuples(
        trips_df, "h3_pickup_res8", "h3_dropoff_res8", "day_of_week", "hour_of_day"
    )
    assert buckets == [(CELL_A, CELL_B, 6, 2), (CELL_A, CELL_B, 6, 23)]


def test_reads_months_with_different_schemas_as_one_table(spark, tmp_path):
    write_parquet(
        tmp_path / "year=2023/month=01/a.parquet",
        TRIP_SCHEMA,
        [make_trip(passenger_count=1.5, airport_fee=1.0)] * 2,
    )
    write_parquet(
        tmp_path / "year=2023/month=02/a.parquet",
        NARROW_TRIP_SCHEMA,
        [make_trip(passenger_count=3, airport_fee=2.0)],
    )
    write_parquet(
        tmp_path / "year=2023/month=03/a.parquet",
        TRIP_SCHEMA.replace(", airport_fee double", ""),
        [make_trip()],
    )
    trips_df = read_trip_months(spark, str(tmp_path))
    assert dict(trips_df.dtypes) == TRIP_COLUMNS | {"file_month": "string"}
    assert tuples(trips_df, "passenger_count", "airport_fee") == [
        (1.0, None),
        (1.5, 1.0),
        (1.5, 1.0),
        (3.0, 2.0),
    ]


def test_utc_timestamps_are_read_without_timezone_shift(spark, tmp_path):
    pickup_time = datetime(2023, 3, 12, 2, 30, 0, 17)
    schema = TRIP_SCHEMA.replace("timestamp_ntz", "timestamp")
    path = write_parquet(
        tmp_path / "a.parquet", schema, [make_trip(at=pickup_time.replace(tzinfo=UTC))]
    )
    assert read_trip_files(spark, [path]).first().tpep_pickup_datetime == pickup_time


def test_missing_required_column_raises(cases):
    with pytest.raises(ValueError, match="fare_amount"):
        normalize_trips(cases.drop("fare_amount"))


def test_unexpected_codes_are_counted_consistently_across_schemas(spark):
    wide_rows = [
        make_trip(ratecodeid=code)
        for code in (99.0, 1.5, NAN, math.inf, 1e18, -0.0, None, 6.0)
    ]
    narrow_rows = [
        make_trip(ratecodeid=99, store_and_fwd_flag="y "),
        make_trip(ratecodeid=10**18 - 1, vendorid=10**18),
    ]
    source_dfs = [
        make_df(spark, TRIP_SCHEMA, wide_rows),
        make_df(
            spark,
            TRIP_SCHEMA.replace("ratecodeid double", "RatecodeID bigint"),
            narrow_rows,
        ),
    ]
    assert tuples(quality.count_unexpected_codes(source_dfs)) == [
        ("ratecodeid", "0", 1),
        ("ratecodeid", "99", 2),
        ("ratecodeid", "9" * 18, 1),
        ("ratecodeid", "other", 4),
        ("store_and_fwd_flag", "y ", 1),
        ("vendorid", "other", 1),
    ]


def test_null_profile_distinguishes_nulls_from_nans_and_empty_strings(spark):
    df = make_df(
        spark,
        "month string, amount double, flag string",
        [("a", NAN, ""), ("a", None, "N"), ("b", 1.0, None)],
    )
    assert tuples(quality.profile_nulls(df, by="month")) == [
        ("a", "amount", 2, 1, 1, False),
        ("a", "flag", 2, 0, 0, True),
        ("b", "amount", 1, 0, 0, True),
        ("b", "flag", 1, 1, 0, False),
    ]


def test_duplicate_detection_matches_nulls_and_nans_but_not_refunds(spark):
    duplicates = [
        make_trip(tip_amount=NAN, file_month=month)
        for month in ("2023-07", "2022-12", "2023-07")
    ]
    trips_df = make_df(
        spark, TRIP_SCHEMA, [*duplicates, make_trip(tip_amount=NAN, fare_amount=-10.0)]
    )
    assert tuples(
        quality.find_duplicate_trips(trips_df),
        "copies",
        "first_file_month",
        "last_file_month",
    ) == [(3, "2022-12", "2023-07")]


def test_only_candidate_duplicates_are_compared_in_full(spark, tmp_path):
    trips_df = generate_trips(spark, 40_000)

    def check_duplicates() -> None:
        duplicates_df = quality.find_duplicate_trips(
            trips_df.union(trips_df.filter("vendorid % 100 = 0"))
        )
        assert tuples(duplicates_df, "vendorid", "copies") == [
            (vendor_id, 2) for vendor_id in range(0, 40_000, 100)
        ]

    assert (
        collect_task_metrics(spark, tmp_path, check_duplicates).shuffled_bytes
        < 18 * 40_000
    )


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # Hashing skips nulls, so these two records collide.
    trip_with_tip = make_trip(tip_amount=1.0)
    trip_with_toll = make_trip(tolls_amount=1.0)
    assert (
        quality.find_duplicate_trips(
            make_df(spark, TRIP_SCHEMA, [trip_with_tip, trip_with_toll])
        ).count()
        == 0
    )


def test_unmatched_locations_are_counted_by_endpoint_and_route(spark):
    trips_df = make_df(
        spark,
        TRIP_SCHEMA,
        [make_trip(8, 9), make_trip(8, 9), make_trip(1, 8), make_trip()],
    )
    unmatched_locations = tuples(
        quality.find_unmatched_location_ids(trips_df, lookup(spark))
    )
    assert unmatched_locations == [
        ("dropoff", 8, 1),
        ("dropoff", 9, 2),
        ("pickup", 8, 2),
    ]
    assert tuples(quality.get_top_unmatched_routes(trips_df, lookup(spark))) == [
        (1, 8, 1, 2),
        (8, 9, 2, 1),
    ]
