"""Demand and fare models, with backtests and confidence estimates."""

from pyspark.sql import DataFrame, SparkSession

from tripgap.operators import confidence, forecast, roads, similarity
from tripgap.plans.inputs import Inputs
from tripgap.runtime import materialize


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's hourly demand and supply per high-volume cell from prior months, alongside actuals.

    One row per hour and cell with at least 500 pickups from January to November. The forecast is the cell's smoothed
    weekly profile.
    """
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_demand(
        inputs.enriched_trips, periods=inputs.rules.periods, rules=inputs.rules.gap
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand forecast on each of the last six months.

    One row per month and side (demand or supply). Each month is forecast from earlier months only and scored against
    a simple weekly mean baseline.
    """
    inputs = Inputs(spark, data_dir)
    return forecast.backtest_forecast(
        inputs.enriched_trips, periods=inputs.rules.periods, rules=inputs.rules.gap
    )


def expected_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected fare of an unserved trip per cell and hour of the week, even where data is sparse.

    Returns 168 rows per lookup cell, trained on January to November, alongside December's actual mean fares.
    """
    inputs = Inputs(spark, data_dir)
    return forecast.estimate_fares(
        inputs.enriched_trips,
        inputs.lookup_cells,
        inputs.rules.periods,
        inputs.rules.cleaning,
    )


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reported cells by weekly demand profile, such as commuter, nightlife and airport patterns.

    K-means fits four clusters to each cell's demand shares across the 168 hours, so total volume has no effect.
    One row per cell.
    """
    inputs = Inputs(spark, data_dir)
    return similarity.cluster_profiles(
        similarity.build_weekly_profiles(inputs.gap_buckets, inputs.rules.gap)
    )


def neighbourhood_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each zone from street and trip features, and find its five most similar zones.

    One row per zone. An intervention that worked in one zone may also work in similar zones.
    """
    inputs = Inputs(spark, data_dir)
    zones = materialize(inputs.zones)
    zone_features = similarity.build_zone_features(
        zones, inputs.clean_trips, roads.clip_to_zones(inputs.loaded_streets, zones)
    )
    return similarity.find_similar_zones(similarity.embed_features(zone_features))


def status_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty in each reported cell's ratio and status due to day-to-day variation.

    One row per cell with a 95% confidence interval from bootstrapping over days. A cell whose status often varies
    across replicates is too close to a threshold to act on.
    """
    inputs = Inputs(spark, data_dir)
    return confidence.bootstrap_status_confidence(
        inputs.enriched_trips, inputs.rules.gap
    )
