"""Spatial, temporal and sensitivity analyses of the supply-demand gap."""

from pyspark.sql import DataFrame, SparkSession

from tripgap.jobs.monthly import store_route_summaries
from tripgap.operators import gap, nearby, profiles, timing
from tripgap.plans.inputs import Inputs, create_scratch_table


def top_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by pickup count.

    Ties are broken by cell id.
    """
    return profiles.top_pickup_cells(Inputs(spark, data_dir).routes)


def top_cell_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly supply and demand profile of the top five pickup cells.

    One row per cell and hour of the week. Supply includes vehicles arriving from anywhere in the city.
    """
    return profiles.top_cell_drilldown(Inputs(spark, data_dir).gap_buckets)


def origin_bucket_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and outbound trips across the week for the top five pickup cells.

    Trips are grouped by origin only, so supply is not measured; use ``top_cell_drilldown`` for that.
    """
    return profiles.origin_buckets(Inputs(spark, data_dir).enriched_trips)


def trip_time_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of the week and by hour of the day.

    One row per day (Monday is 0) and per hour with at least one enriched trip, based on pickup time.
    """
    return profiles.time_histograms(Inputs(spark, data_dir).enriched_trips)


def zone_borough_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up supply and demand to zone, borough and city level.

    One row per area at each level. Zones that share a cell are reported separately.
    """
    inputs = Inputs(spark, data_dir)
    return profiles.rollup_by_area(inputs.routes, inputs.lookup)


def cell_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cell origin-destination matrix with reverse flows, to identify routes with a net outflow.

    One row per ordered pair of cells with at least one trip, including same-cell trips.
    """
    return profiles.flow_matrix(profiles.cell_flows(Inputs(spark, data_dir).routes))


def cell_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 95th percentile of fare and duration per pickup cell.

    The quantile sketches have a relative rank error of at most 1/2,000.
    """
    return profiles.trip_quantiles(Inputs(spark, data_dir).enriched_trips)


def served_route_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes and route-hours, per month and overall, from stored monthly summaries.

    A route is an ordered pair of zones. The ``all`` row merges the monthly sketches without rescanning trips.
    Estimates are typically within 1% of the exact counts.
    """
    summary_table = create_scratch_table(spark, "route_summaries")
    store_route_summaries(summary_table, Inputs(spark, data_dir).enriched_trips)
    return profiles.estimate_distinct_routes(summary_table.read())


def parent_cell_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply and demand by H3 parent cell to distinguish local shortages from regional ones.

    One row per resolution-7 cell, summed over all children regardless of volume. A status needs at least 500 pickups.
    """
    inputs = Inputs(spark, data_dir)
    return nearby.aggregate_gap_by_parent(inputs.cell_totals, inputs.rules.gap)


def neighbour_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each undersupplied cell's shortfall its neighbours' surplus could cover.

    Considers the six adjacent cells and the 18 within grid distance 2. A neighbour's surplus counts towards every
    nearby cell, so the result is an upper bound.
    """
    inputs = Inputs(spark, data_dir)
    return nearby.neighbour_surplus(inputs.cell_totals, inputs.rules.gap)


def status_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells with the same status into connected regions of shortage, balance or surplus.

    One row per reported cell, with its region's size and loss. A region is identified by its smallest cell id.
    """
    return nearby.status_regions(Inputs(spark, data_dir).revenue_loss)


def peak_hour_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each reported cell is undersupplied during weekday peak hours.

    Peak hours are 07:00-10:00 and 16:00-20:00, Monday to Friday. A cell with a shortage on most days needs a
    permanent vehicle allocation rather than ad hoc dispatch.
    """
    inputs = Inputs(spark, data_dir)
    return timing.peak_hour_shortages(inputs.enriched_trips, inputs.rules.gap)


def lost_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each reported cell's recurring weekly shortage windows and estimate their revenue loss.

    One row per run of consecutive hours of the week with supply below demand. A window can wrap around from Sunday
    to Monday.
    """
    inputs = Inputs(spark, data_dir)
    return timing.find_shortage_windows(inputs.gap_buckets, inputs.rules.gap)


def monthly_cell_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reported cell's monthly supply-demand balance to show seasonality and status changes.

    One row per cell and pickup month with at least one trip, including the previous month's status.
    """
    inputs = Inputs(spark, data_dir)
    return timing.compute_monthly_status(inputs.enriched_trips, inputs.rules.gap)


def gap_by_dropoff_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the weekly gap changes when supply is bucketed by dropoff time instead of pickup time.

    One row per cell and hour of the week. ``shortage_differs`` flags hours where only one method shows a shortage.
    """
    return timing.gap_by_dropoff_time(Inputs(spark, data_dir).enriched_trips)


def dropoff_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle idle time as the interval between a dropoff and the next pickup in the same cell.

    One row per cell and hour of the day, with the exact median wait. Trips have no vehicle id, so this is a lower
    bound on idle time.
    """
    return timing.dropoff_wait_times(Inputs(spark, data_dir).enriched_trips)


def demand_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dates when a cell's demand is an outlier for that day of the week, such as holidays, storms and events.

    One row per reported cell and date in the study year at least five median deviations above or below the baseline.
    """
    inputs = Inputs(spark, data_dir)
    return timing.detect_demand_spikes(
        inputs.enriched_trips,
        inputs.rules.periods.train_from.year,
        rules=inputs.rules.gap,
    )


def revenue_loss_at_local_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue loss using each cell's mean fare instead of a single citywide fare.

    One row per undersupplied cell, with both estimates. They differ most at airports, where trips are long.
    """
    inputs = Inputs(spark, data_dir)
    return gap.estimate_local_fare_loss(inputs.routes, inputs.lookup, inputs.rules.gap)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of status counts and total loss to the minimum demand and the balance tolerance.

    Returns nine rows: minimums of 100, 500 and 1,000 pickups crossed with tolerances of 5, 10 and 20 percent.
    """
    inputs = Inputs(spark, data_dir)
    return gap.threshold_sensitivity(
        inputs.cell_totals, fare_usd=inputs.rules.gap.fare_usd
    )
