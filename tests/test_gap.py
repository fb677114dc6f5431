"""Boundary tests for supply-demand rates, statuses, ranks and revenue loss."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import (
    CELL_A,
    CELL_C,
    COUNTS_SCHEMA,
    enriched,
    make_df,
    lookup,
    make_trip,
    tuples,
)
from tests.compare import assert_same_rows
from tripgap.functions.numbers import mean_to_cents, rounded_fraction
from tripgap.operators import gap
from tripgap.operators.data_tests import MODEL_TESTS, InRange, failing_rows, run_tests
from tripgap.plans.inputs import Inputs
from tripgap.settings import GapRules

TOTALS_SCHEMA = "h3_cell string, total_demand_trips bigint, total_supply_trips bigint"


def round_half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**11), st.integers(1, 10**15)),
        min_size=50,
        max_size=200,
    )
)
def test_rounded_fraction_matches_decimal_arithmetic(spark, fractions):
    fractions = [*fractions, (57, 800), (1, 20_000), (4 * 10**18, 8 * 10**18)]
    rounded_df = make_df(spark, "n bigint, d bigint", fractions).select(
        "*", rounded_fraction(col("n"), col("d"))
    )
    assert all(
        value == round_half_up(Decimal(n) / d, 4)
        for n, d, value in rounded_df.collect()
    )


@pytest.mark.parametrize(
    "values, mean",
    [
        ([2.67, 2.68], 2.68),
        ([1.005], 1.01),
        ([1.0049995], 1.01),
        ([1.0049994], 1.0),
        ([None, 3.0], 3.0),
    ],
)
def test_mean_to_cents_uses_decimal_half_up_rounding(spark, values, mean):
    assert (
        make_df(spark, "x double", [(value,) for value in values])
        .agg(mean_to_cents(col("x")))
        .first()[0]
        == mean
    )


def test_bucket_rates_are_null_without_demand_and_never_negative(spark):
    counts_df = make_df(
        spark, COUNTS_SCHEMA, [("a", 0, 0, 0, 3), ("a", 0, 1, 4, 0), ("a", 0, 2, 1, 42)]
    )
    assert [row[5:] for row in tuples(gap.add_bucket_rates(counts_df))] == [
        (3, None, None),
        (-4, 0.0, 1.0),
        (41, 42.0, 0.0),
    ]


def test_cell_rates_use_totals_instead_of_bucket_rates(spark):
    buckets_df = gap.add_bucket_rates(
        make_df(spark, COUNTS_SCHEMA, [("a", 0, 0, 1, 42), ("a", 0, 1, 999, 458)])
    )
    cell = gap.gap_cells(buckets_df).first()
    assert (
        cell.supply_demand_ratio,
        cell.unmet_demand_rate,
        cell.undersupply_frequency,
    ) == (0.5, 0.5, 0.5)


def test_status_and_revenue_loss_use_rounded_rates(spark):
    expected = {
        (500, 0): ("UNDERSUPPLIED", 9_250.0, 500.0),
        (1_000, 899): ("UNDERSUPPLIED", 1_868.5, 101.0),
        (1_000, 900): ("BALANCED", 0.0, 0.0),
        (1_000, 1_100): ("BALANCED", 0.0, 0.0),
        (1_000, 1_101): ("OVERSUPPLIED", 0.0, 0.0),
        (100_000, 89_996): ("BALANCED", 0.0, 0.0),
        (300_000, 200_000): ("UNDERSUPPLIED", 1_849_815.0, 99_990.0),
        (3 * 10**12, 2 * 10**12): (
            "UNDERSUPPLIED",
            18_498_150_000_000.0,
            999_900_000_000.0,
        ),
    }
    totals_df = make_df(
        spark, TOTALS_SCHEMA, [("a", *counts) for counts in [*expected, (499, 0)]]
    )
    loss_rows = tuples(
        gap.add_revenue_loss(gap.classify_cells(totals_df)),
        *gap.TOTAL_COLUMNS,
        "zone_status",
        gap.LOSS_COLUMN,
        "estimated_unmet_trips",
    )
    assert {row[:2]: row[2:] for row in loss_rows} == expected


def test_tied_cells_share_rank_and_next_rank_is_skipped(spark):
    totals_df = make_df(
        spark,
        TOTALS_SCHEMA,
        [("a", 1_000, 500), ("b", 1_000, 500), ("c", 600, 300), ("d", 9_000, 9_000)],
    )
    assert tuples(
        gap.rank_cells(gap.classify_cells(totals_df)), "h3_cell", "gap_rank"
    ) == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 4),
    ]


def test_cell_uses_name_of_lowest_zone_id_even_if_null(spark):
    cells_df = make_df(spark, "h3_cell string", [(CELL_A,), (CELL_C,), ("unlisted",)])
    assert tuples(gap.add_zone_names(cells_df, lookup(spark))) == [
        (CELL_A, "Alder", "North"),
        (CELL_C, None, None),
        ("unlisted", None, None),
    ]


def test_gap_rules_are_configurable(spark):
    trips_df = enriched(spark, [make_trip(1, 2)] * 4 + [make_trip(2, 1)] * 3)
    loss_df = gap.estimate_revenue_loss_from_trips(
        trips_df, lookup(spark), GapRules(min_demand=1, balanced_to=1.5, fare_usd=7.25)
    )
    assert tuples(loss_df, "zone_name", "zone_status", gap.LOSS_COLUMN) == [
        ("Alder", "UNDERSUPPLIED", 7.25),
        ("Birch", "BALANCED", 0.0),
    ]


def test_gap_buckets_match_joined_demand_and_supply_buckets(spark, small_data_dir):
    trips_df = Inputs(spark, small_data_dir).enriched_trips
    joined_df = gap.join_buckets(
        gap.demand_buckets(trips_df), gap.supply_buckets(trips_df)
    )
    assert_same_rows(gap.gap_buckets(trips_df.repartition(7)), joined_df)
    assert (
        tuple(joined_df.agg(F.sum("demand_trips"), F.sum("supply_trips")).first())
        == (trips_df.count(),) * 2
    )


def test_cell_totals_from_routes_match_totals_from_trips(spark, small_data_dir):
    inputs = Inputs(spark, small_data_dir)
    assert_same_rows(
        gap.cell_totals(inputs.routes), gap.cell_totals(inputs.enriched_trips)
    )


def test_data_tests_detect_invalid_rows_and_nulls_fail_only_not_null(spark):
    rows = [
        (0.0, 0.0, "BALANCED"),
        (None, None, None),
        (-41.0, -0.1, "balanced"),
        (1.5, 7.0, "OVERSUPPLIED"),
    ]
    cells_df = make_df(
        spark,
        "unmet_demand_rate double, supply_demand_ratio double, zone_status string",
        rows,
    )
    results_df = run_tests("gap_cells", cells_df, MODEL_TESTS["gap_cells"])
    assert tuples(results_df, "column_name", "test_name", "failing_rows", "passed") == [
        ("supply_demand_ratio", "in_range", 1, False),
        ("supply_demand_ratio", "not_null", 1, False),
        ("unmet_demand_rate", "in_range", 2, False),
        ("unmet_demand_rate", "not_null", 1, False),
        ("zone_status", "accepted_values", 1, False),
    ]
    assert tuples(
        failing_rows(cells_df, InRange("unmet_demand_rate", 0, 1)), "unmet_demand_rate"
    ) == [(-41.0,), (1.5,)]
