"""Queries on fleet distribution, utilization, rebalancing and pooling."""

from pyspark.sql import DataFrame, SparkSession

from tripgap.operators import fleet, gap, network, profiles, rebalancing
from tripgap.plans.inputs import Inputs


def fleet_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's steady-state distribution, assuming vehicles mostly follow passenger flows.

    A vehicle takes a trip from its cell with 85% probability and otherwise relocates according to demand. One row
    per cell; a fleet share below the demand share indicates that the cell loses vehicles.
    """
    return fleet.compute_steady_state(
        profiles.cell_flows(Inputs(spark, data_dir).routes)
    )


def fleet_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan moves of surplus vehicles to undersupplied cells with near-minimal deadhead distance.

    One row per source and destination cell with a planned move. No cell sends more than its surplus or receives more
    than its shortfall, and the total distance is guaranteed to be within 5% of the optimum.
    """
    inputs = Inputs(spark, data_dir)
    return rebalancing.plan_rebalancing_moves(
        gap.classify_cells(inputs.cell_totals, inputs.rules.gap)
    )


def nearby_surplus_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with surplus vehicles within a two-kilometre drive of each undersupplied cell.

    One row per pair, with the shortest driving distance respecting one-way streets. Nearby cells are omitted if
    water, railways or one-way restrictions put them out of range.
    """
    inputs = Inputs(spark, data_dir)
    return network.find_drivable_surplus(
        inputs.cell_totals,
        inputs.street_steps,
        inputs.table("map_ways"),
        inputs.rules.gap,
    )


def vehicles_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrently occupied vehicles by hour.

    One row per clock hour with a clean trip in progress. Peak concurrency is the minimum fleet size for that hour,
    so shortages with a much larger fleet indicate poor positioning rather than insufficient capacity.
    """
    return fleet.count_vehicles_in_service(Inputs(spark, data_dir).clean_trips)


def local_pickup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups in each cell that need an empty vehicle from elsewhere, based on each day's event order.

    One row per cell. Totals hide this: a cell with morning outflow and evening inflow appears balanced.
    """
    return fleet.compute_local_pickup_coverage(Inputs(spark, data_dir).enriched_trips)


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vehicle time lost to congestion.

    One row per pickup cell and hour of the day, with the mean speed and the hours lost relative to each route's
    fastest time of day.
    """
    return fleet.compute_congestion_delay(Inputs(spark, data_dir).enriched_trips)


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vehicles ride pooling would save in each cell.

    One row per pickup cell. Trips can be pooled if they share a destination cell and a ten-minute pickup window,
    and their passengers fit in four seats.
    """
    return fleet.estimate_pooling_savings(Inputs(spark, data_dir).enriched_trips)
