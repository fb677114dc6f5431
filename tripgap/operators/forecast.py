"""Forecasts per cell and hour, fitted from counts and sums so that training needs only one aggregation of the trips."""

from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
)

from tripgap.functions.numbers import clamp
from tripgap.operators.gap import BUCKET_KEYS, WEEK_HOUR_KEYS, count_by_cell
from tripgap.operators.trips import PICKUP_CELL, PICKUP_TIME
from tripgap.runtime import materialize, repartition_across_cores
from tripgap.settings import CleaningRules, GapRules, Periods

SIDES = ("demand", "supply")

# Fare adjustments as (group keys, prior weight), coarse to fine. A group with that many trips is shrunk by half.
FARE_EFFECTS = (
    (("hour_of_day",), 400),
    (("day_of_week", "hour_of_day"), 400),
    (("h3_cell", "hour_of_day"), 200),
    (("h3_cell", "day_of_week", "hour_of_day"), 200),
)


def _filter_by_pickup_date(
    trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return trips from ``start_date`` (inclusive) to ``end_date`` (exclusive), adding their pickup ``day``."""
    trips_with_day = trips.withColumn("day", col(PICKUP_TIME).cast("date"))
    day = col("day")
    return trips_with_day.filter((day >= start_date) & (day < end_date))


def _explode_week_hours(df: DataFrame) -> DataFrame:
    days = df.selectExpr("*", "explode(sequence(0, 6)) AS day_of_week")
    return days.selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")


def _add_weekly_forecast(weekly_profile: DataFrame, side: str) -> DataFrame:
    """Add ``usual_<side>``, the hour-of-week mean, and ``forecast_<side>``, its James-Stein shrinkage estimate.

    The mean is shrunk towards a smooth baseline: the day-of-week total times the cell's weekday or weekend hourly
    profile. Shrinkage is estimated per cell by comparing deviations from that baseline with the sampling variance.
    """
    total = col(f"{side}_sum")
    sum_squares = col(f"{side}_squares")
    num_days = col("days")
    mean, baseline = col("mean"), col("smooth")
    cell_window = Window.partitionBy("h3_cell", "fold")
    is_weekend = col("day_of_week") >= 5

    def sum_means_by(*keys: str | Column) -> Column:
        return F.sum(mean).over(Window.partitionBy("h3_cell", "fold", *keys))

    hourly_share = try_divide(
        sum_means_by(is_weekend, "hour_of_day"), sum_means_by(is_weekend)
    )
    sampling_variance = F.sum(
        least(mean, sum_squares / num_days - mean * mean) / num_days
    ).over(cell_window)
    signal_fraction = clamp(
        1
        - try_divide(
            sampling_variance, F.sum((mean - baseline) ** 2).over(cell_window)
        ),
        0.0,
        1.0,
    )
    return (
        weekly_profile.withColumn("mean", total / num_days)
        .withColumn(
            "smooth", coalesce(sum_means_by("day_of_week") * hourly_share, lit(0.0))
        )
        .withColumn(
            f"forecast_{side}",
            F.round(baseline + (mean - baseline) * signal_fraction, 9),
        )
        .withColumnRenamed("mean", f"usual_{side}")
        .drop("smooth")
    )


def _forecast_folds(
    trips: DataFrame, folds: Sequence[Periods], rules: GapRules
) -> DataFrame:
    """Return actual, mean and forecast counts per ``fold``, eligible cell and test hour. All folds share one scan."""
    start_date = min(fold.train_from for fold in folds)
    end_date = max(fold.test_until for fold in folds)
    hourly_counts = materialize(
        count_by_cell(
            _filter_by_pickup_date(trips, start_date, end_date), "day", *WEEK_HOUR_KEYS
        )
    )

    def lookup_by_fold(getter: Callable[[Periods], object]) -> Column:
        return get(lit([getter(fold) for fold in folds]), "fold")

    train_from, test_from, test_until = (
        lookup_by_fold(attrgetter(field.name)) for field in fields(Periods)
    )
    fold_counts = hourly_counts.selectExpr(
        "*", f"explode(sequence(0, {len(folds) - 1})) AS fold"
    )
    train_counts = fold_counts.filter(
        (col("day") >= train_from) & (col("day") < test_from)
    )
    train_stats = train_counts.groupBy("fold", *BUCKET_KEYS).agg(
        *[expr(f"sum({side}_trips) AS {side}_sum") for side in SIDES],
        *[expr(f"sum(pow({side}_trips, 2)) AS {side}_squares") for side in SIDES],
    )
    cell_totals = train_stats.groupBy("fold", "h3_cell").agg(
        F.sum("demand_sum").alias("pickups")
    )
    eligible_buckets = _explode_week_hours(
        cell_totals.filter(col("pickups") >= rules.min_demand)
    )
    weekly_profile = repartition_across_cores(
        eligible_buckets.join(train_stats, ["fold", *BUCKET_KEYS], "left").fillna(0),
        "h3_cell",
        "fold",
    )
    weekly_profile = weekly_profile.withColumn(
        "days",
        greatest(get(lookup_by_fold(Periods.training_days), "day_of_week"), lit(1)),
    )
    for side in SIDES:
        weekly_profile = _add_weekly_forecast(weekly_profile, side)

    forecasts = weekly_profile.withColumn(
        "day", explode(sequence(test_from, date_sub(test_until, 1)))
    )
    forecasts_with_actuals = forecasts.filter("weekday(day) = day_of_week").join(
        hourly_counts, [*BUCKET_KEYS, "day"], "left"
    )
    return forecasts_with_actuals.withColumn("test_from", test_from).selectExpr(
        "test_from",
        "h3_cell",
        "CAST(day AS timestamp_ntz) + INTERVAL '1' HOUR * hour_of_day AS hour_start",
        *[f"coalesce({side}_trips, 0) AS actual_{side}" for side in SIDES],
        *[f"{prefix}_{side}" for prefix in ("forecast", "usual") for side in SIDES],
    )


def forecast_demand(
    trips: DataFrame, periods: Periods = Periods(), rules: GapRules = GapRules()
) -> DataFrame:
    """Return forecast and actual pickups and dropoffs for each test hour, in cells that meet ``rules.min_demand``."""
    return _forecast_folds(trips, [periods], rules).drop(
        "test_from", *[f"usual_{side}" for side in SIDES]
    )


def backtest_forecast(
    trips: DataFrame,
    num_months: int = 6,
    periods: Periods = Periods(),
    rules: GapRules = GapRules(),
) -> DataFrame:
    """Backtest ``forecast_demand`` on each of the last ``num_months`` months, training only on earlier data.

    ``skill`` is the relative reduction in squared error compared with the plain hour-of-week mean.
    """
    folds = [periods]
    while len(folds) < num_months:
        folds.append(folds[-1].month_earlier())
    stack_args = ", ".join(
        f"'{side}', actual_{side}, forecast_{side}, usual_{side}" for side in SIDES
    )
    unpivoted = _forecast_folds(trips, folds, rules).selectExpr(
        "test_from",
        f"stack({len(SIDES)}, {stack_args}) AS (side, actual, forecast, usual)",
    )
    metrics = unpivoted.groupBy("test_from", "side").agg(
        expr("count(*) AS cell_hours"),
        expr("sum(actual) AS actual_trips"),
        expr("sum(forecast) AS forecast_trips"),
        expr("sqrt(avg(pow(forecast - actual, 2))) AS forecast_rmse"),
        expr("sqrt(avg(pow(usual - actual, 2))) AS weekly_mean_rmse"),
    )
    return metrics.selectExpr(
        "*", "1 - pow(try_divide(forecast_rmse, weekly_mean_rmse), 2) AS skill"
    )


def _estimate_fare_prior(bucket_stats: DataFrame) -> tuple[float | None, float]:
    """Return the global mean fare and its prior weight in trips, which falls as between-cell variance rises."""
    cell_groups = bucket_stats.filter("trips > 0").groupBy("h3_cell")
    cell_totals = cell_groups.agg(
        *[F.sum(name).alias(name) for name in ("trips", "fares", "squares")]
    )
    global_mean, within_variance, between_variance = cell_totals.selectExpr(
        "sum(fares) / sum(trips)",
        "try_divide(sum(squares - fares * fares / trips), sum(trips - 1))",
        "var_pop(fares / trips)",
    ).first()
    return global_mean, (
        max(within_variance, 0.0) / between_variance
        if within_variance and between_variance
        else 0.0
    )


def estimate_fares(
    trips: DataFrame,
    cells: DataFrame,
    periods: Periods = Periods(),
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Return ``expected_fare`` and the test period's actual mean fare for each cell and all 168 hours of the week.

    Each cell starts from its own mean, shrunk towards the global mean where it has few trips. The ``FARE_EFFECTS``
    are then fitted sequentially to the residuals, each with shrinkage based on its group's trip count.
    """
    bucket_stats = materialize(
        _filter_by_pickup_date(trips, periods.train_from, periods.test_until)
        .withColumn("in_training", col("day") < periods.test_from)
        .groupBy(col(PICKUP_CELL).alias("h3_cell"), *WEEK_HOUR_KEYS)
        .agg(
            expr("count_if(in_training) AS trips"),
            expr("sum(if(in_training, fare_amount, 0)) AS fares"),
            expr("sum(if(in_training, fare_amount * fare_amount, 0)) AS squares"),
            expr("count_if(NOT in_training) AS test_trips"),
            expr("avg(if(in_training, NULL, fare_amount)) AS test_mean_fare"),
        )
    )
    global_mean, cell_prior_weight = _estimate_fare_prior(bucket_stats)
    estimates = _explode_week_hours(cells.select("h3_cell")).join(
        bucket_stats, BUCKET_KEYS, "left"
    )
    estimates = estimates.fillna(0, ["trips", "fares", "test_trips"])
    estimates = estimates.withColumn("fit", lit(global_mean).cast("double")).filter(
        "fit IS NOT NULL"
    )
    for keys, prior_weight in ((("h3_cell",), cell_prior_weight), *FARE_EFFECTS):
        group_window = Window.partitionBy(*keys)
        residual_sum = F.sum(col("fares") - col("trips") * col("fit")).over(
            group_window
        )
        effect = try_divide(
            residual_sum, F.sum("trips").over(group_window) + prior_weight
        )
        estimates = estimates.withColumn("fit", col("fit") + coalesce(effect, lit(0.0)))
    expected_fare = clamp(F.round("fit", 6), *rules.fare_usd).alias("expected_fare")
    return estimates.select(*BUCKET_KEYS, expected_fare, "test_trips", "test_mean_fare")
