"""Tests for approximate aggregates and ML models, covering invariants and holdout accuracy."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import CELL_A, CELL_B, MONDAY, enriched, make_df, make_trip, tuples
from tests.compare import assert_same_rows, run_sql
from tripgap.operators import confidence, forecast, similarity
from tripgap.plans import analysis, models, sql
from tripgap.plans.inputs import Inputs
from tripgap.settings import GapRules, Periods

DECEMBER = datetime(2023, 12, 1)
WEEK_HOUR_COLUMNS = ["day_of_week", "hour_of_day"]


@pytest.fixture(scope="module")
def ends(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, sql.build_statement("trip_ends")).to_pandas()


@pytest.fixture(scope="module")
def pickups(ends) -> pd.DataFrame:
    return ends[ends["demand"] == 1]


def split_train_test(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = pdf[pdf["tpep_pickup_datetime"].dt.year == 2023]
    return (
        pdf[pdf["tpep_pickup_datetime"] < DECEMBER],
        pdf[pdf["tpep_pickup_datetime"] >= DECEMBER],
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, pickups
):
    trips_by_cell = dict(list(pickups.groupby("h3_cell")))
    rows = analysis.cell_trip_quantiles(spark, data_dir).collect()
    assert {row.h3_cell: row.trip_count for row in rows} == {
        cell: len(trips) for cell, trips in trips_by_cell.items()
    }
    for row in rows:
        quantile_specs = [
            (column, quantile)
            for column in ("fare_amount", "duration_s")
            for quantile in (0.5, 0.95)
        ]
        for (column, quantile), estimate in zip(quantile_specs, row[2:]):
            values = trips_by_cell[row.h3_cell][column]
            tol = 1 + 0.005 * row.trip_count
            assert (values == estimate).any()
            assert (
                (values < estimate).sum() + 1 - tol
                <= quantile * row.trip_count
                <= (values <= estimate).sum() + tol
            )


def test_route_estimates_are_within_five_percent(spark, data_dir, pickups):
    trips = pickups.assign(hour=pickups["own_time"].dt.floor("h"))
    trips_by_period = dict(list(trips.groupby("file_month"))) | {"all": trips}
    route_keys = ["pulocationid", "dolocationid"]
    expected = [
        (
            period,
            len(pdf),
            *[
                pytest.approx(pdf.groupby(keys).ngroups, rel=0.05)
                for keys in (route_keys, [*route_keys, "hour"])
            ],
        )
        for period, pdf in trips_by_period.items()
    ]
    assert tuples(analysis.served_route_estimates(spark, data_dir)) == expected


def test_forecast_beats_weekly_mean_baseline_on_holdout_month(spark, data_dir, ends):
    train, test = split_train_test(ends)
    result = models.demand_forecast(spark, data_dir).toArrow().to_pandas()
    eligible_cells = (
        train.groupby("h3_cell")["demand"].sum().loc[lambda total: total >= 500]
    )
    assert result.groupby("h3_cell")["hour_start"].nunique().to_dict() == dict.fromkeys(
        eligible_cells.index, 744
    )

    hours = result["hour_start"].dt
    weekday_counts = pd.date_range("2023-01-01", "2023-11-30").dayofweek.value_counts()
    for side in ("demand", "supply"):
        hourly_counts = test.groupby(
            ["h3_cell", test["tpep_pickup_datetime"].dt.floor("h")]
        )[side].sum()
        actual = hourly_counts.reindex(
            zip(result["h3_cell"], result["hour_start"]), fill_value=0
        ).to_numpy()
        week_hour_counts = train.groupby(["h3_cell", *WEEK_HOUR_COLUMNS])[side].sum()
        totals = week_hour_counts.reindex(
            zip(result["h3_cell"], hours.dayofweek, hours.hour), fill_value=0
        )
        baseline = totals / weekday_counts[hours.dayofweek].to_numpy()
        assert (result[f"actual_{side}"] == actual).all() and (
            result[f"forecast_{side}"] >= 0
        ).all()
        assert ((result[f"forecast_{side}"] - actual) ** 2).mean() < (
            (baseline - actual) ** 2
        ).mean()


def test_fare_model_beats_cell_mean_baseline_on_holdout_month(spark, data_dir, pickups):
    train, test = split_train_test(pickups)
    result = models.expected_fare_model(spark, data_dir).toArrow().to_pandas()
    assert (
        result["h3_cell"].value_counts().eq(168).all()
        and result["expected_fare"].between(2.5, 500).all()
    )
    scored = test.merge(result, on=["h3_cell", *WEEK_HOUR_COLUMNS])
    fares_by_bucket = scored.groupby(["h3_cell", *WEEK_HOUR_COLUMNS])["fare_amount"]
    assert len(scored) == len(test) == result["test_trips"].sum()
    np.testing.assert_allclose(
        scored["test_mean_fare"], fares_by_bucket.transform("mean")
    )
    baseline = (
        scored["h3_cell"]
        .map(train.groupby("h3_cell")["fare_amount"].mean())
        .fillna(train["fare_amount"].mean())
    )
    actual = scored["fare_amount"]
    assert ((scored["expected_fare"] - actual) ** 2).mean() < (
        (baseline - actual) ** 2
    ).mean()


def test_holdout_month_does_not_leak_into_training(spark, small_data_dir):
    inputs = Inputs(spark, small_data_dir)
    trip_dfs = inputs.enriched_trips, inputs.enriched_trips.filter(
        "tpep_pickup_datetime < TIMESTAMP_NTZ'2023-12-01'"
    )
    assert_same_rows(
        *[
            forecast.forecast_demand(df).drop("actual_demand", "actual_supply")
            for df in trip_dfs
        ]
    )
    assert_same_rows(
        *[
            forecast.estimate_fares(df, inputs.lookup_cells).drop(
                "test_trips", "test_mean_fare"
            )
            for df in trip_dfs
        ]
    )


def test_each_cell_is_assigned_to_nearest_centroid(spark, data_dir, pickups):
    result = (
        models.cell_profile_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("h3_cell")
        .sort_index()
    )
    counts = pickups.pivot_table(
        "demand", "h3_cell", WEEK_HOUR_COLUMNS, "sum", fill_value=0
    ).loc[lambda pdf: pdf.sum(axis=1) >= 500]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result["cluster_id"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert result.index.equals(profiles.index) and result[
        "cluster_id"
    ].unique().tolist() == [0, 1, 2, 3]
    assert distances.argmin(axis=1).tolist() == result["cluster_id"].tolist()
    np.testing.assert_allclose(
        result["centre_distance"], distances.min(axis=1), atol=1e-12
    )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    rows = [("a", 500, [1.0, 0.0]), ("b", 500, [0.5, 0.5]), ("c", 700, [1.0, 0.0])]
    clustered_df = similarity.cluster_profiles(
        make_df(
            spark,
            "h3_cell string, total_demand_trips bigint, profile array<double>",
            rows,
        )
    )
    assert tuples(clustered_df) == [
        ("a", 500, 0, 0.0),
        ("b", 500, 1, 0.0),
        ("c", 700, 0, 0.0),
    ]


@pytest.mark.parametrize("block_vectors", [4, similarity.VECTORS_PER_BLOCK])
def test_similar_zones_match_brute_force_search(spark, block_vectors):
    vectors = np.random.default_rng(4).normal(size=(25, 3))
    vectors[20:] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = make_df(
        spark,
        "location_id bigint, embedding array<double>",
        list(enumerate(vectors.tolist())),
    )
    similarities = (vectors @ vectors.T).round(12) - 3 * np.eye(25)
    actual = tuples(
        similarity.find_similar_zones(embeddings_df, 3, block_vectors),
        "location_id",
        "similar_zones",
    )
    assert actual == list(
        enumerate(np.argsort(-similarities, kind="stable")[:, :3].tolist())
    )


def test_similar_zones_predict_metric_excluded_from_embedding(spark, data_dir, pickups):
    rows = models.neighbourhood_embeddings(spark, data_dir).collect()
    assert (
        len(rows) == run_sql(data_dir, sql.build_statement("distinct_zones")).num_rows
    )
    assert all(
        np.linalg.norm(row.embedding) == pytest.approx(1)
        and len(row.similar_zones) == 5
        for row in rows
    )
    log_destination_counts = np.log1p(
        pickups.groupby("location_id")["dolocationid"].nunique()
    )
    actual = [log_destination_counts.get(row.location_id, 0) for row in rows]
    predicted = [
        np.mean([log_destination_counts.get(zone, 0) for zone in row.similar_zones])
        for row in rows
    ]
    assert np.corrcoef(actual, predicted)[0, 1] > 0.7


def test_backtest_scores_match_single_month_forecast(spark, small_data_dir):
    trips_df = Inputs(spark, small_data_dir).enriched_trips
    rules = GapRules(min_demand=100)
    scores = {
        (row.test_from.month, row.side): row
        for row in forecast.backtest_forecast(trips_df, 3, rules=rules).collect()
    }
    assert sorted(scores) == [
        (month, side) for month in (10, 11, 12) for side in forecast.SIDES
    ]
    october = Periods(test_from=date(2023, 10, 1), test_until=date(2023, 11, 1))
    result = forecast.forecast_demand(trips_df, october, rules).toArrow().to_pandas()
    for side in forecast.SIDES:
        score = scores[10, side]
        errors = result[f"forecast_{side}"] - result[f"actual_{side}"]
        assert (score.cell_hours, score.actual_trips) == (
            len(result),
            result[f"actual_{side}"].sum(),
        )
        assert score.forecast_rmse == pytest.approx(np.sqrt((errors**2).mean()))


def test_backtest_skill_score_is_positive_for_every_month(spark, data_dir):
    skill_scores = [
        row.skill for row in models.forecast_backtest(spark, data_dir).collect()
    ]
    assert len(skill_scores) == 12 and min(skill_scores) > 0


def test_confidence_intervals_match_ratio_standard_error(spark, data_dir, ends):
    result = models.status_confidence(spark, data_dir).toArrow()
    columns = ["h3_cell", "zone_status", "supply_demand_ratio"]
    assert_same_rows(
        result.select(columns),
        run_sql(data_dir, sql.build_statement("gap_cells")).select(columns),
    )
    daily_counts = ends.groupby(["h3_cell", ends["tpep_pickup_datetime"].dt.date])[
        ["demand", "supply"]
    ].sum()
    for row in result.to_pylist():
        counts = daily_counts.loc[row["h3_cell"]]
        std_error = (
            np.linalg.norm(
                counts["supply"] - row["supply_demand_ratio"] * counts["demand"]
            )
            / counts["demand"].sum()
        )
        assert row["ratio_low"] < row["supply_demand_ratio"] < row["ratio_high"]
        assert row["ratio_high"] - row["ratio_low"] == pytest.approx(
            2 * 1.96 * std_error, rel=0.25
        )


def test_status_driven_by_one_outlier_day_has_low_confidence(spark):
    balanced_trips = [
        make_trip(zone, zone, MONDAY + timedelta(day))
        for day in range(20)
        for zone in (1, 2)
    ]
    trips_df = enriched(spark, balanced_trips + [make_trip(1, 3)] * 20)
    agreement = dict(
        tuples(
            confidence.bootstrap_status_confidence(trips_df, GapRules(min_demand=1)),
            "h3_cell",
            "status_agreement",
        )
    )
    # A bootstrap resample omits any given day with probability 1/e.
    assert agreement == {CELL_A: pytest.approx(1 - 1 / np.e, abs=0.1), CELL_B: 1.0}
