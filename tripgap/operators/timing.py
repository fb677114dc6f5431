"""Shortage analysis over time: peak hours, weekly shortage windows, monthly status, demand anomalies and idle time.

All window functions run on pre-aggregated counts, with at most one row per cell and time step. Partition size is
therefore bounded by the number of time steps, regardless of a cell's trip volume.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    median,
    pmod,
    row_number,
    weekday,
    when,
)

from tripgap.functions import clock
from tripgap.functions.clock import HOURS_PER_WEEK, SECONDS_PER_DAY
from tripgap.functions.numbers import rounded_fraction
from tripgap.operators.gap import count_by_cell, classify_ratio
from tripgap.operators.quantiles import compute_exact_quantiles
from tripgap.operators.trips import DROPOFF_CELL, DROPOFF_TIME, PICKUP_CELL, PICKUP_TIME
from tripgap.settings import GapRules

PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)
MIN_ALERT_HOURS = 3


def filter_reported_cells(counts: DataFrame, rules: GapRules) -> DataFrame:
    """Keep the rows of cells whose total ``demand_trips`` meets the reporting threshold, ``rules.min_demand``."""
    with_totals = counts.withColumn(
        "cell_demand", F.sum("demand_trips").over(Window.partitionBy("h3_cell"))
    )
    return with_totals.filter(col("cell_demand") >= rules.min_demand).drop(
        "cell_demand"
    )


def peak_hour_shortages(
    trips: DataFrame,
    rules: GapRules = GapRules(),
    peak_hours: tuple[int, ...] = PEAK_HOURS,
) -> DataFrame:
    """Compute each reported cell's supply, demand and number of shortage days during weekday peak hours."""
    is_peak = (col("day_of_week") < 5) & col("hour_of_day").isin(*peak_hours)
    # Off-peak trips are grouped under a null peak_day per cell; they only count towards the reporting threshold.
    daily_counts = count_by_cell(
        trips, when(is_peak, col(PICKUP_TIME).cast("date")).alias("peak_day")
    )
    cells = daily_counts.groupBy("h3_cell").agg(
        expr("sum(demand_trips) AS cell_demand"),
        expr("sum(nvl2(peak_day, demand_trips, 0)) AS peak_demand"),
        expr("sum(nvl2(peak_day, supply_trips, 0)) AS peak_supply"),
        expr("count(peak_day) AS active_days"),
        expr(
            "count(peak_day) FILTER (WHERE supply_trips < demand_trips) AS short_days"
        ),
    )
    reported_cells = cells.filter(col("cell_demand") >= rules.min_demand).drop(
        "cell_demand"
    )
    return reported_cells.selectExpr(
        "*",
        "try_divide(peak_supply, peak_demand) AS peak_ratio",
        "try_divide(short_days, active_days) AS short_day_share",
    )


def find_shortage_windows(
    buckets: DataFrame, rules: GapRules = GapRules()
) -> DataFrame:
    """Find runs of consecutive shortage hours in each reported cell's week, with their estimated revenue loss.

    Runs wrap around from Sunday night to Monday morning.
    """
    cell_window = Window.partitionBy("h3_cell")
    hour_of_week = col("day_of_week") * 24 + col("hour_of_day")
    shortages = filter_reported_cells(buckets, rules).filter("supply_demand_gap < 0")
    # Gaps and islands: hours in the same run have the same number of preceding non-shortage hours. A run that follows
    # all non-shortage hours ends the week, so shift it back a week to merge with any run that starts the week.
    with_counts = shortages.withColumns(
        {
            "sound_before": hour_of_week
            + 1
            - row_number().over(cell_window.orderBy("day_of_week", "hour_of_day")),
            "sound_in_week": HOURS_PER_WEEK - count("*").over(cell_window),
        }
    )
    ends_week = col("sound_before") == col("sound_in_week")
    runs = with_counts.groupBy(
        "h3_cell", when(ends_week, 0).otherwise(col("sound_before"))
    ).agg(
        pmod(
            F.min(
                when(ends_week, hour_of_week - HOURS_PER_WEEK).otherwise(hour_of_week)
            ),
            HOURS_PER_WEEK,
        ).alias("start"),
        count("*").cast("int").alias("window_hours"),
        F.sum("demand_trips").alias("demand_trips"),
        F.sum(-col("supply_demand_gap")).alias("unmet_trips"),
    )
    return runs.select(
        "h3_cell",
        expr("int(start div 24) AS start_day"),
        expr("start % 24 AS start_hour"),
        "window_hours",
        "demand_trips",
        "unmet_trips",
        (col("unmet_trips") * rules.fare_usd).alias("window_loss_usd"),
    )


def compute_monthly_status(trips: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Compute each reported cell's monthly status, along with its status in the previous calendar month."""
    monthly_counts = filter_reported_cells(
        count_by_cell(trips, clock.month_start(col(PICKUP_TIME)).alias("month")), rules
    )
    with_ratio = monthly_counts.withColumn(
        "supply_demand_ratio",
        rounded_fraction(col("supply_trips"), col("demand_trips")),
    )
    status = classify_ratio(
        col("supply_demand_ratio"), rules.balanced_from, rules.balanced_to
    )
    cell_window = Window.partitionBy("h3_cell").orderBy("month")
    is_consecutive = lag("month").over(cell_window) == add_months("month", -1)
    return with_ratio.withColumn("month_status", status).select(
        "h3_cell",
        clock.format_month(col("month")).alias("pickup_month"),
        "demand_trips",
        "supply_trips",
        "supply_demand_ratio",
        "month_status",
        when(is_consecutive, lag("month_status").over(cell_window)).alias(
            "previous_status"
        ),
    )


def gap_by_dropoff_time(trips: DataFrame) -> DataFrame:
    """Compare hour-of-week supply counted at pickup time and at dropoff time, when the vehicle becomes available."""
    count_cols = ("demand_trips", "supply_at_pickup_time", "supply_at_dropoff_time")
    exploded = trips.selectExpr("*", "explode(array(0, 1, 2)) AS role")
    buckets = exploded.groupBy(
        expr(f"if(role = 0, {PICKUP_CELL}, {DROPOFF_CELL})").alias("h3_cell"),
        expr(f"if(role = 2, weekday({DROPOFF_TIME}), day_of_week)").alias(
            "day_of_week"
        ),
        expr(f"if(role = 2, hour({DROPOFF_TIME}), hour_of_day)").alias("hour_of_day"),
    ).agg(
        *[
            count_if(col("role") == role).alias(name)
            for role, name in enumerate(count_cols)
        ]
    )
    return buckets.selectExpr(
        "*",
        "(supply_at_pickup_time < demand_trips) != (supply_at_dropoff_time < demand_trips) AS shortage_differs",
    )


def detect_demand_spikes(
    trips: DataFrame,
    year: int = 2023,
    min_score: float = 5.0,
    rules: GapRules = GapRules(),
) -> DataFrame:
    """Find the days in ``year`` when a reported cell's pickups are far above or below its median for that weekday.

    The score is measured in median absolute deviations (MAD), which is robust to the outliers being detected.
    """
    date = col(PICKUP_TIME).cast("date")
    daily_counts = trips.groupBy(
        col(PICKUP_CELL).alias("h3_cell"),
        when(F.year(date) == year, date).alias("date"),
    ).count()
    cells = daily_counts.groupBy("h3_cell").agg(
        expr("sum(count) AS cell_demand"),
        expr(
            "map_from_entries(collect_list(struct(date, count)) FILTER (WHERE date IS NOT NULL)) AS by_date"
        ),
    )
    date_spine = expr(f"sequence(make_date({year}, 1, 1), make_date({year}, 12, 31))")
    zero_filled = (
        cells.filter(col("cell_demand") >= rules.min_demand)
        .select("h3_cell", "by_date", explode(date_spine).alias("pickup_date"))
        .selectExpr(
            "h3_cell", "pickup_date", "coalesce(by_date[pickup_date], 0) AS pickups"
        )
    )
    weekday_window = Window.partitionBy("h3_cell", weekday("pickup_date"))
    deviation = col("pickups") - col("usual_pickups")
    return (
        zero_filled.withColumn("usual_pickups", median("pickups").over(weekday_window))
        .withColumn("usual_deviation", median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / greatest("usual_deviation", lit(1.0)))
        .filter(F.abs("score") >= min_score)
    )


def event_time_key(bucket_fn: Callable[[Column], Column]) -> tuple[Column, Column]:
    """Return a ``count_by_cell`` grouping key that buckets pickups and dropoffs by their own event times."""
    return bucket_fn(col(PICKUP_TIME)), bucket_fn(col(DROPOFF_TIME))


def compute_dropoff_waits(trips: DataFrame) -> DataFrame:
    """Count ``dropoffs`` per cell and ``second``, with ``wait_s`` until the cell's next pickup (null if none).

    This is an as-of join implemented as a window partitioned by cell and day, each covering at most 86,400 seconds.
    To handle waits that cross midnight, each day gets a sentinel row holding the earliest pickup on any later day.
    """
    events = count_by_cell(
        trips, second=event_time_key(clock.second_number)
    ).selectExpr(
        "h3_cell",
        f"second div {SECONDS_PER_DAY} AS day",
        "second",
        "supply_trips AS dropoffs",
        "if(demand_trips > 0, second, NULL) AS pickup",
    )
    later_days_window = (
        Window.partitionBy("h3_cell")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sentinel_rows = (
        events.groupBy("h3_cell", "day")
        .agg(F.min("pickup").alias("first_pickup"), F.sum("dropoffs").alias("dropoffs"))
        .withColumn("pickup", F.min("first_pickup").over(later_days_window))
        .filter("dropoffs > 0")
        .selectExpr(
            "h3_cell",
            "day",
            f"(day + 1) * {SECONDS_PER_DAY} AS second",
            "0L AS dropoffs",
            "pickup",
        )
    )
    descending_window = Window.partitionBy("day", "h3_cell").orderBy(desc("second"))
    next_pickup = F.min("pickup").over(
        descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    waits = events.unionByName(sentinel_rows).withColumn(
        "wait_s", next_pickup - col("second")
    )
    return waits.filter("dropoffs > 0").select(
        "h3_cell", "second", "dropoffs", "wait_s"
    )


def dropoff_wait_times(trips: DataFrame) -> DataFrame:
    """Compute vehicle idle time as the exact lower median of ``compute_dropoff_waits`` per cell and hour of day."""
    waits = compute_dropoff_waits(trips).selectExpr(
        "*", f"int(second % {SECONDS_PER_DAY} div 3600) AS dropoff_hour"
    )
    medians = compute_exact_quantiles(
        waits, ["h3_cell", "dropoff_hour"], "wait_s", col("dropoffs"), median_wait_s=0.5
    )
    return medians.withColumnsRenamed(
        {"total_weight": "dropoffs", "known_weight": "followed_dropoffs"}
    )


def count_by_hour(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per cell and event-time ``hour`` number. Also supports streaming DataFrames."""
    return count_by_cell(trips, hour=event_time_key(clock.hour_number))


def add_hourly_gap(counts: DataFrame) -> DataFrame:
    """Add the supply-demand gap to the output of ``count_by_hour``, replacing ``hour`` with its start time."""
    return counts.select(
        "h3_cell",
        clock.hour_start(col("hour")).alias("hour_start"),
        "demand_trips",
        "supply_trips",
        expr("supply_trips - demand_trips AS supply_demand_gap"),
    )


def build_shortage_alerts(
    hourly_gaps: DataFrame, min_hours: int = MIN_ALERT_HOURS
) -> DataFrame:
    """Build one alert per run of at least ``min_hours`` consecutive shortage hours in ``add_hourly_gap`` output."""
    cell_window = Window.partitionBy("h3_cell").orderBy("hour")
    shortages = hourly_gaps.filter("supply_demand_gap < 0").withColumn(
        "hour", clock.hour_number(col("hour_start"))
    )
    runs = shortages.withColumn(
        "run", col("hour") - row_number().over(cell_window)
    ).groupBy("h3_cell", "run")
    alerts = runs.agg(
        clock.hour_start(F.min("hour")).alias("alert_start"),
        clock.hour_start(F.max("hour") + 1).alias("alert_end"),
        count("*").cast("int").alias("alert_hours"),
        F.sum(-col("supply_demand_gap")).alias("unmet_trips"),
    )
    return alerts.filter(col("alert_hours") >= min_hours).drop("run")
