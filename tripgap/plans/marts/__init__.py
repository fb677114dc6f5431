"""Supply-demand data marts, from hourly buckets to revenue loss per cell, and the jobs that persist them."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripgap.jobs import warehouse
from tripgap.jobs.refresh import FullRefresh
from tripgap.operators import gap
from tripgap.plans.inputs import Inputs
from tripgap.sources.catalog import Warehouse
from tripgap.sources.lookup_csv import write_lookup_csv


def demand_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup count, mean fare and mean distance per cell and hour of the week.

    Buckets are aggregated across all weeks. Means are exact and rounded half up to two decimal places.
    """
    return gap.demand_buckets(Inputs(spark, data_dir).enriched_trips)


def supply_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropoffs as vehicle supply, per dropoff cell and pickup hour of the week.

    Using the pickup hour keeps both ends of a trip in the same hour, so citywide supply equals citywide demand in
    every hour.
    """
    return gap.supply_buckets(Inputs(spark, data_dir).enriched_trips)


def gap_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supply-demand gap per cell and hour of the week.

    A negative gap means that more vehicles left than arrived. Both rates are null when demand is zero.
    """
    return Inputs(spark, data_dir).gap_buckets


def cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, supply and shortage hours per cell, including cells below the reporting threshold.

    One row per cell with a pickup or a dropoff, summed over the hours of the week.
    """
    return gap.sum_buckets(Inputs(spark, data_dir).gap_buckets)


def gap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and rank cells with at least 500 pickups by their imbalance over the whole period.

    Rates are computed from cell totals and rounded to four decimal places. A ratio from 0.9 to 1.1 is balanced.
    Rank 1 has the highest unmet demand rate, and tied cells share a rank.
    """
    return Inputs(spark, data_dir).gap_cells


def named_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each classified cell with the name and borough of its primary zone.

    When several zones share a cell, the one with the smallest id is primary, even if its name is missing.
    """
    inputs = Inputs(spark, data_dir)
    return gap.named_cells(inputs.gap_cells, inputs.lookup)


def revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify undersupplied cells and estimate their revenue loss. This is the pipeline's main output.

    One row per cell with at least 500 pickups, ordered by loss descending. Loss is pickups * unmet demand rate *
    $18.50 for undersupplied cells and zero otherwise. Every row also includes the citywide total.
    """
    return Inputs(spark, data_dir).revenue_loss


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the supply-demand gap across the 168 hours of the week.

    One row per day of the week and hour, over all cells with demand in that hour. Only the median is approximate.
    """
    return gap.temporal_patterns(Inputs(spark, data_dir).gap_buckets).orderBy(
        *gap.WEEK_HOUR_KEYS
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the eight warehouse models in the catalog, and report the size and test results of each.

    Staging is a view and the rest are tables. Models downstream of a failed test are not rebuilt.
    """
    inputs = Inputs(spark, data_dir)
    target = Warehouse.scratch(spark, "warehouse")
    write_lookup_csv(inputs.lookup, f"{target.root}/lookup")
    warehouse.load_lookup(target, f"{target.root}/lookup")
    # The models scan all dates, so write the trips unpartitioned to avoid a shuffle.
    target.publish(warehouse.ENRICHED_TRIPS, inputs.enriched_trips.drop("file_month"))
    return warehouse.build_report(
        target, warehouse.build_models(target, inputs.rules.gap)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from zone geometries, the map extract and raw trips, and return the published cells.

    The lookup is derived from the geometries and road counts from the map extract, so no manually maintained table
    is read. Nothing is published unless the data tests pass. See ``FullRefresh`` for resuming an interrupted run.
    """
    rules = Inputs(spark, data_dir).rules
    target = Warehouse.scratch(spark, "full_refresh")
    serving_df = FullRefresh(
        target, data_dir, uuid.uuid4().hex, rules.cleaning, rules.gap
    ).run()
    metric_cols = [
        *gap.TOTAL_COLUMNS,
        "supply_demand_ratio",
        "zone_status",
        gap.LOSS_COLUMN,
        "road_segment_count",
    ]
    return serving_df.select("h3_cell", *gap.NAME_COLUMNS, *metric_cols)
