"""Streaming jobs that process the trip files currently available in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripgap.operators.gap import LOSS_COLUMN, TOTAL_COLUMNS
from tripgap.operators.trips import stage_trips
from tripgap.plans.inputs import Inputs
from tripgap.runtime import new_work_dir
from tripgap.sources.tables import trip_paths
from tripgap.streaming import monitors, trips
from tripgap.streaming.runner import StreamJob


def _create_job(spark: SparkSession, name: str) -> StreamJob:
    return StreamJob(spark, new_work_dir(spark, name))


def stream_trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich incoming trips, append each exactly once, and return the staged table.

    The output matches ``staged_trips`` regardless of micro-batch boundaries or job restarts.
    """
    job = _create_job(spark, "stream_enrichment")
    inputs = Inputs(spark, data_dir)
    return stage_trips(
        trips.enrich_new_trips(
            job, trip_paths(data_dir), inputs.lookup, inputs.rules.cleaning
        )
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store incoming trip records, even when a duplicate arrives much later.

    One row per distinct raw record. Duplicates must match on all trip columns, so a refund is a separate record.
    """
    return trips.append_distinct_trips(
        _create_job(spark, "stream_dedup"), trip_paths(data_dir)
    )


def stream_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each cell's status and estimated revenue loss as trips arrive.

    Running totals avoid rereading earlier trips. A cell is published once it reaches 500 pickups and is updated
    whenever its totals change.
    """
    job = _create_job(spark, "stream_revenue")
    inputs = Inputs(spark, data_dir)
    revenue_df = monitors.maintain_revenue_loss(
        job,
        trip_paths(data_dir),
        inputs.lookup,
        inputs.rules.cleaning,
        inputs.rules.gap,
    )
    return revenue_df.select(
        "h3_cell",
        "zone_name",
        *TOTAL_COLUMNS,
        "supply_demand_ratio",
        "zone_status",
        LOSS_COLUMN
    )


def stream_hourly_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly pickup and dropoff counts per cell, updating past hours when late data arrives.

    Pickups and dropoffs each use their own event time. There is no watermark, so late trips are never dropped.
    """
    job = _create_job(spark, "stream_hourly")
    inputs = Inputs(spark, data_dir)
    return monitors.follow_hourly_gap(
        job, trip_paths(data_dir), inputs.lookup, inputs.rules.cleaning
    )


def stream_shortage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for cells with a net vehicle outflow for three or more consecutive hours.

    One row per cell and streak, including ongoing streaks. Alerts invalidated by late-arriving trips are retracted.
    """
    job = _create_job(spark, "stream_alerts")
    inputs = Inputs(spark, data_dir)
    return monitors.maintain_shortage_alerts(
        job, trip_paths(data_dir), inputs.lookup, inputs.rules.cleaning
    )
