"""Streaming jobs that maintain the revenue loss, hourly gap and shortage alert tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripgap.functions.clock import format_month
from tripgap.operators import gap, timing
from tripgap.operators.keys import upsert
from tripgap.operators.trips import enrich_trips
from tripgap.runtime import materialize
from tripgap.settings import CleaningRules, GapRules
from tripgap.sources.stored import StoredTable
from tripgap.streaming.runner import RunningCounts, StreamJob

REVENUE_LOSS = "revenue_loss"
HOURLY_GAP = "hourly_gap"
SHORTAGE_ALERTS = "shortage_alerts"


def maintain_revenue_loss(
    job: StreamJob,
    locations: Sequence[str],
    lookup: DataFrame,
    cleaning_rules: CleaningRules = CleaningRules(),
    rules: GapRules = GapRules(),
) -> DataFrame:
    """Add new trips to each cell's totals, upsert the changed cells with status and loss, and return the table."""

    def publish(table: StoredTable, changed: DataFrame, note: dict) -> None:
        updates = gap.add_revenue_loss(
            gap.add_zone_names(gap.classify_cells(changed, rules), lookup), rules
        )
        table.replace(
            upsert(table.read(), updates, ["h3_cell"]) if table.exists else updates,
            note=note,
        )

    totals = gap.cell_totals(
        enrich_trips(job.read_trips(locations), lookup, cleaning_rules)
    )
    RunningCounts(job, totals).run({REVENUE_LOSS: publish})
    return job.table(REVENUE_LOSS).read()


def _build_hourly_counts(
    job: StreamJob, locations: Sequence[str], lookup: DataFrame, rules: CleaningRules
) -> RunningCounts:
    return RunningCounts(
        job,
        timing.count_by_hour(enrich_trips(job.read_trips(locations), lookup, rules)),
    )


def _upsert_hours(table: StoredTable, changed: DataFrame, note: dict) -> None:
    """Upsert changed hours. The table is partitioned by month, and only affected partitions are rewritten."""
    hourly_gap, month = timing.add_hourly_gap(changed), format_month(col("hour_start"))
    if table.parts:
        affected_months = [
            row[0] for row in hourly_gap.select(month).distinct().collect()
        ]
        hourly_gap = upsert(
            table.read(affected_months), hourly_gap, ["h3_cell", "hour_start"]
        )
    table.replace_parts(hourly_gap, month, note)


def follow_hourly_gap(
    job: StreamJob,
    locations: Sequence[str],
    lookup: DataFrame,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Count new trips per cell and clock hour, updating past hours for late arrivals, and return the table."""
    _build_hourly_counts(job, locations, lookup, rules).run({HOURLY_GAP: _upsert_hours})
    return job.table(HOURLY_GAP).read()


def _recompute_alerts(
    alerts: DataFrame, hourly_table: StoredTable, changed: DataFrame, min_hours: int
) -> DataFrame:
    """Return all alerts, recomputing those that the ``changed`` hours can affect.

    For each cell, this covers alerts that end at or after its earliest changed hour, and any run shorter than
    ``min_hours`` leading up to that hour. Earlier alerts are unchanged, and earlier monthly partitions are not read.
    """
    earliest_changes = (
        timing.add_hourly_gap(changed)
        .groupBy("h3_cell")
        .agg(F.min("hour_start").alias("changed_from"))
    )
    joined = alerts.join(earliest_changes, "h3_cell", "full")
    unaffected_alerts = joined.filter(
        "alert_end < changed_from OR changed_from IS NULL"
    ).drop("changed_from")
    lookback_start = f"changed_from - INTERVAL {min_hours - 1} HOURS"
    recompute_from = F.min(
        expr(
            f"least({lookback_start}, if(alert_end >= changed_from, alert_start, NULL))"
        )
    )
    cutoffs = materialize(
        joined.filter("changed_from IS NOT NULL")
        .groupBy("h3_cell")
        .agg(recompute_from.alias("since"))
    )
    first_month = cutoffs.agg(format_month(F.min("since"))).first()[0]
    recent_hours = hourly_table.read(
        [month for month in hourly_table.parts if first_month and month >= first_month]
    )
    affected_hours = recent_hours.join(cutoffs, "h3_cell").filter("hour_start >= since")
    return unaffected_alerts.unionByName(
        timing.build_shortage_alerts(affected_hours, min_hours)
    )


def maintain_shortage_alerts(
    job: StreamJob,
    locations: Sequence[str],
    lookup: DataFrame,
    rules: CleaningRules = CleaningRules(),
    min_hours: int = timing.MIN_ALERT_HOURS,
) -> DataFrame:
    """Incrementally update the hourly gap table and the alerts derived from it, and return the alerts.

    A late-arriving trip can create, extend, merge, split or retract an alert.
    """

    def publish(table: StoredTable, changed: DataFrame, note: dict) -> None:
        hourly_table = job.table(HOURLY_GAP)
        if table.exists:
            table.replace(
                _recompute_alerts(table.read(), hourly_table, changed, min_hours),
                note=note,
            )
        else:
            table.replace(
                timing.build_shortage_alerts(hourly_table.read(), min_hours), note=note
            )

    _build_hourly_counts(job, locations, lookup, rules).run(
        {HOURLY_GAP: _upsert_hours, SHORTAGE_ALERTS: publish}
    )
    return job.table(SHORTAGE_ALERTS).read()
