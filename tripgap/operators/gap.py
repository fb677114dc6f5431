"""Supply-demand gap metrics. A pickup counts as demand in its cell; a dropoff frees a vehicle and counts as supply.

Trips are counted in a single aggregation, whose partial stage reduces skew from hot cells before the shuffle. The
result has at most one row per lookup cell and hour of the week, regardless of trip volume. Rates are always computed
from summed counts; a mean of bucket rates would be dominated by near-empty buckets.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    percentile_approx,
    rank,
    when,
)

from tripgap.functions.numbers import dollar_sum, exact, mean_to_cents, rounded_fraction
from tripgap.operators.keys import first_per_key
from tripgap.operators.trips import DROPOFF_CELL, PICKUP_CELL
from tripgap.runtime import materialize
from tripgap.settings import BALANCED, OVERSUPPLIED, STATUSES, UNDERSUPPLIED, GapRules

WEEK_HOUR_KEYS = ["day_of_week", "hour_of_day"]
BUCKET_KEYS = ["h3_cell", *WEEK_HOUR_KEYS]
TOTAL_COLUMNS = ["total_demand_trips", "total_supply_trips"]
RATE_COLUMNS = ["supply_demand_ratio", "unmet_demand_rate", "oversupply_ratio"]
NAME_COLUMNS = ["zone_name", "borough"]
LOSS_COLUMN = "estimated_revenue_loss_usd"


def unpartitioned_window() -> WindowSpec:
    """Return a global window. Use only on tables with at most one row per lookup cell, regardless of trip volume."""
    return Window.partitionBy()


def loss_sort_order() -> list[Column]:
    """Return the sort order used by all reports: loss descending, then cell."""
    return [desc(LOSS_COLUMN), asc("h3_cell")]


def _explode_trip_ends(trips: DataFrame) -> DataFrame:
    return trips.selectExpr("*", "explode(array(true, false)) AS at_pickup")


def count_demand_and_supply(
    trips: DataFrame, *shared_keys: str | Column, **endpoint_keys: tuple[Column, Column]
) -> DataFrame:
    """Count each trip as ``demand_trips`` at its pickup and as ``supply_trips`` at its dropoff, in one scan.

    Groups by ``endpoint_keys``, each a (pickup, dropoff) column pair, and by ``shared_keys``.
    Rows are weighted by ``trip_count`` if that column is present, as it is for routes.
    """
    at_pickup = col("at_pickup")
    keys = [
        when(at_pickup, pickup).otherwise(dropoff).alias(name)
        for name, (pickup, dropoff) in endpoint_keys.items()
    ]
    weight = "trip_count" if "trip_count" in trips.columns else "1L"
    grouped = _explode_trip_ends(trips).groupBy(*keys, *shared_keys)
    return grouped.agg(
        expr(f"sum(if(at_pickup, {weight}, 0L)) AS demand_trips"),
        expr(f"sum(if(at_pickup, 0L, {weight})) AS supply_trips"),
    )


def count_by_cell(
    trips: DataFrame, *shared_keys: str | Column, **endpoint_keys: tuple[Column, Column]
) -> DataFrame:
    """Count demand and supply per ``h3_cell`` and any additional keys. See ``count_demand_and_supply``."""
    return count_demand_and_supply(
        trips,
        *shared_keys,
        h3_cell=(col(PICKUP_CELL), col(DROPOFF_CELL)),
        **endpoint_keys,
    )


def count_by_zone(trips: DataFrame) -> DataFrame:
    """Count demand and supply per ``location_id``."""
    return count_demand_and_supply(
        trips, location_id=(col("pulocationid"), col("dolocationid"))
    )


def demand_buckets(trips: DataFrame) -> DataFrame:
    """Compute the pickup count, mean fare and mean distance per cell and hour of the week."""
    return trips.groupBy(col(PICKUP_CELL).alias("h3_cell"), *WEEK_HOUR_KEYS).agg(
        count("*").alias("demand_trips"),
        mean_to_cents(col("fare_amount")).alias("avg_fare"),
        mean_to_cents(col("trip_distance")).alias("avg_distance"),
    )


def supply_buckets(trips: DataFrame) -> DataFrame:
    """Count dropoffs per cell and hour of the week, bucketed by pickup time."""
    return trips.groupBy(col(DROPOFF_CELL).alias("h3_cell"), *WEEK_HOUR_KEYS).agg(
        count("*").alias("supply_trips")
    )


class BucketCounts(NamedTuple):
    """Demand and supply buckets, plus a trip summary (``outline``) that is sufficient for the trip data tests."""

    demand: DataFrame
    supply: DataFrame
    outline: DataFrame


def bucket_counts(staged: DataFrame) -> BucketCounts:
    """Compute all aggregates the models need from the staged trips in a single materialized pass.

    ``outline`` has a ``trip_count`` per pickup cell and hour of the week. Its dropoff cell is a placeholder that
    only indicates whether the original value was non-null.
    """
    at_pickup = col("at_pickup")
    cell = (
        when(at_pickup, col(PICKUP_CELL)).otherwise(col(DROPOFF_CELL)).alias("h3_cell")
    )
    grouped = _explode_trip_ends(staged).groupBy(
        "at_pickup",
        cell,
        *WEEK_HOUR_KEYS,
        col(DROPOFF_CELL).isNotNull().alias("arrives"),
    )
    counts = materialize(
        grouped.agg(
            count("*").alias("trip_count"),
            mean_to_cents(when(at_pickup, col("fare_amount"))).alias("avg_fare"),
            mean_to_cents(when(at_pickup, col("trip_distance"))).alias("avg_distance"),
        )
    )
    pickups = counts.filter(at_pickup)
    return BucketCounts(
        pickups.selectExpr(
            *BUCKET_KEYS, "trip_count AS demand_trips", "avg_fare", "avg_distance"
        ),
        counts.filter(~at_pickup).selectExpr(
            *BUCKET_KEYS, "trip_count AS supply_trips"
        ),
        pickups.selectExpr(
            f"h3_cell AS {PICKUP_CELL}",
            f"if(arrives, 'known', NULL) AS {DROPOFF_CELL}",
            *WEEK_HOUR_KEYS,
            "trip_count",
        ),
    )


def add_gap(counts: DataFrame) -> DataFrame:
    """Add ``supply_demand_gap``, which is negative where demand exceeds supply."""
    return counts.selectExpr("*", "supply_trips - demand_trips AS supply_demand_gap")


def add_bucket_rates(counts: DataFrame) -> DataFrame:
    """Add the gap, supply-demand ratio and unmet demand rate. The last two are null when demand is zero."""
    return add_gap(counts).selectExpr(
        "*",
        "try_divide(supply_trips, demand_trips) AS bucket_supply_demand_ratio",
        "try_divide(greatest(-supply_demand_gap, 0), demand_trips) AS bucket_unmet_demand_rate",
    )


def gap_buckets(trips: DataFrame) -> DataFrame:
    """Compute gap metrics for every cell and hour of the week with any supply or demand."""
    return add_bucket_rates(count_by_cell(trips, *WEEK_HOUR_KEYS))


def join_buckets(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Join pre-aggregated demand and supply to produce the same rows as ``gap_buckets``."""
    joined = demand.select(*BUCKET_KEYS, "demand_trips").join(
        supply, BUCKET_KEYS, "full"
    )
    return add_bucket_rates(joined.fillna(0, ["demand_trips", "supply_trips"]))


def rename_to_totals(counts: DataFrame) -> DataFrame:
    """Rename whole-period counts to the ``total_*`` column names used by the cell tables."""
    return counts.withColumnsRenamed(
        {"demand_trips": "total_demand_trips", "supply_trips": "total_supply_trips"}
    )


def cell_totals(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per cell over the whole period, from enriched trips or routes with cells."""
    return rename_to_totals(count_by_cell(trips))


def sum_buckets(buckets: DataFrame) -> DataFrame:
    """Aggregate gap buckets into ``cell_totals``, plus each cell's active and undersupplied bucket counts."""
    return buckets.groupBy("h3_cell").agg(
        F.sum("demand_trips").alias("total_demand_trips"),
        F.sum("supply_trips").alias("total_supply_trips"),
        count("*").alias("active_time_buckets"),
        count_if(col("supply_demand_gap") < 0).alias("undersupplied_buckets"),
    )


def classify_ratio(
    ratio: Column, balanced_from: Column | float, balanced_to: Column | float
) -> Column:
    """Map a rounded supply-demand ratio to a status, or null for a null ratio. The balanced range is inclusive."""
    return (
        when(ratio < balanced_from, UNDERSUPPLIED)
        .when(ratio > balanced_to, OVERSUPPLIED)
        .when(ratio.isNotNull(), BALANCED)
    )


def classify_cells(totals: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Filter to cells that meet the minimum demand, and add their rates and ``zone_status``."""
    demand = col("total_demand_trips")
    supply = col("total_supply_trips")
    served = least(demand, supply)
    with_rates = totals.filter(demand >= rules.min_demand).withColumns(
        {
            "supply_demand_ratio": rounded_fraction(supply, demand),
            "unmet_demand_rate": rounded_fraction(demand - served, demand),
            "oversupply_ratio": rounded_fraction(supply - served, demand),
        }
    )
    status = classify_ratio(
        col("supply_demand_ratio"), rules.balanced_from, rules.balanced_to
    )
    return with_rates.withColumn("zone_status", status)


def rank_cells(cells: DataFrame) -> DataFrame:
    """Add ``gap_rank``, ordered by unmet demand rate and then demand, both descending. Ties share a rank."""
    rank_window = unpartitioned_window().orderBy(
        desc("unmet_demand_rate"), desc("total_demand_trips")
    )
    return cells.withColumn("gap_rank", rank().over(rank_window).cast("long"))


def gap_cells(buckets: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Classify and rank cells, and add the fraction of each cell's active buckets that are undersupplied."""
    frequency = rounded_fraction(
        col("undersupplied_buckets"), col("active_time_buckets")
    )
    return rank_cells(classify_cells(sum_buckets(buckets), rules)).select(
        "h3_cell",
        *TOTAL_COLUMNS,
        *RATE_COLUMNS,
        frequency.alias("undersupply_frequency"),
        "active_time_buckets",
        "undersupplied_buckets",
        "zone_status",
        "gap_rank",
    )


def get_primary_zones(lookup: DataFrame) -> DataFrame:
    """Return the primary zone of each ``h3_cell``. When zones share a cell, the one with the smallest id is used."""
    zones = lookup.selectExpr("h3_res8 AS h3_cell", "location_id", *NAME_COLUMNS)
    return first_per_key(zones, ["h3_cell"], "location_id")


def add_zone_names(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the name and borough of each cell's primary zone, preserving the row count."""
    return cells.join(get_primary_zones(lookup).drop("location_id"), "h3_cell", "left")


def named_cells(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add zone names to the output of ``gap_cells`` and select the reporting columns."""
    frequency_columns = ["undersupply_frequency", "active_time_buckets"]
    return add_zone_names(cells, lookup).select(
        "h3_cell",
        *NAME_COLUMNS,
        *TOTAL_COLUMNS,
        *RATE_COLUMNS,
        "zone_status",
        *frequency_columns,
        "gap_rank",
    )


def is_undersupplied() -> Column:
    return col("zone_status") == UNDERSUPPLIED


def add_revenue_loss(cells: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Add estimated unmet trips and revenue loss. A shortfall within the balanced band counts as zero."""
    unmet_rate = (
        when(is_undersupplied(), col("unmet_demand_rate"))
        .otherwise(0.0)
        .cast("decimal(5,4)")
    )
    unmet_trips = col("total_demand_trips") * unmet_rate
    return cells.withColumns(
        {
            LOSS_COLUMN: F.round(unmet_trips * Decimal(str(rules.fare_usd)), 2).cast(
                "double"
            ),
            "estimated_unmet_trips": F.round(unmet_trips).cast("double"),
        }
    )


def revenue_loss(named: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Estimate revenue loss for named and ranked cells, largest loss first, with the grand total on every row."""
    total_loss = (
        F.sum(exact(col(LOSS_COLUMN), 2))
        .over(unpartitioned_window())
        .cast("double")
        .alias("total_revenue_loss_usd")
    )
    columns = [
        "h3_cell",
        *NAME_COLUMNS,
        *TOTAL_COLUMNS,
        *RATE_COLUMNS,
        "zone_status",
        "gap_rank",
        LOSS_COLUMN,
        "estimated_unmet_trips",
        total_loss,
    ]
    return add_revenue_loss(named, rules).select(*columns).orderBy(*loss_sort_order())


def estimate_revenue_loss_from_trips(
    trips: DataFrame, lookup: DataFrame, rules: GapRules = GapRules()
) -> DataFrame:
    """Compute ``revenue_loss`` directly from enriched trips or routes with cells, skipping the bucket aggregation."""
    return revenue_loss(
        rank_cells(add_zone_names(classify_cells(cell_totals(trips), rules), lookup)),
        rules,
    )


def temporal_patterns(buckets: DataFrame) -> DataFrame:
    """Aggregate supply and demand per hour of the week, over the cells with demand in that hour.

    The mean ratio is not weighted by trip volume, so interpret it alongside the totals and the median.
    """
    ratio_column = "bucket_supply_demand_ratio"
    active_count = count("*")
    undersupplied_count = count_if(col("supply_demand_gap") < 0)
    by_hour = buckets.filter("demand_trips > 0").groupBy(*WEEK_HOUR_KEYS)
    return by_hour.agg(
        F.sum("demand_trips").alias("total_demand_trips"),
        F.sum("supply_trips").alias("total_supply_trips"),
        F.round(avg(ratio_column).cast("decimal(30,10)"), 4)
        .cast("double")
        .alias("avg_supply_demand_ratio"),
        percentile_approx(ratio_column, 0.5).alias("median_supply_demand_ratio"),
        undersupplied_count.alias("undersupplied_cell_count"),
        active_count.alias("active_cell_count"),
        rounded_fraction(undersupplied_count, active_count).alias(
            "undersupply_cell_rate"
        ),
    )


def threshold_sensitivity(
    totals: DataFrame,
    min_demands: tuple[int, ...] = (100, 500, 1_000),
    bands_pct: tuple[int, ...] = (5, 10, 20),
    fare_usd: float = GapRules.fare_usd,
) -> DataFrame:
    """Compute status counts and total loss for each combination of minimum demand and balanced band."""
    scenario_structs = ", ".join(
        f"struct({min_demand} AS min_demand, {band} AS band_pct)"
        for min_demand in min_demands
        for band in bands_pct
    )
    scenarios_sql = f"inline(array({scenario_structs}))"
    base_rules = GapRules(min_demand=min(min_demands), fare_usd=fare_usd)
    band = col("band_pct")
    reclassified = (
        classify_cells(totals, base_rules)
        .selectExpr("*", scenarios_sql)
        .filter("total_demand_trips >= min_demand")
        .withColumn(
            "zone_status",
            classify_ratio(
                col("supply_demand_ratio"), (100 - band) / 100, (100 + band) / 100
            ),
        )
    )
    placeholder_rows = totals.sparkSession.sql(f"SELECT {scenarios_sql}")
    outcomes = add_revenue_loss(reclassified, base_rules).unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    return outcomes.groupBy("min_demand", "band_pct").agg(
        *[
            count_if(col("zone_status") == status).alias(f"{status.lower()}_cells")
            for status in STATUSES
        ],
        dollar_sum(col(LOSS_COLUMN)).alias("total_loss_usd"),
    )


def estimate_local_fare_loss(
    routes: DataFrame, lookup: DataFrame, rules: GapRules = GapRules()
) -> DataFrame:
    """Estimate each undersupplied cell's loss at the citywide fare and at the mean fare of its own pickups."""
    by_cell = _explode_trip_ends(routes).groupBy(
        expr(f"if(at_pickup, {PICKUP_CELL}, {DROPOFF_CELL})").alias("h3_cell")
    )
    totals = by_cell.agg(
        expr("sum(if(at_pickup, trip_count, 0)) AS total_demand_trips"),
        expr("sum(if(at_pickup, 0, trip_count)) AS total_supply_trips"),
        expr(
            "try_divide(sum(if(at_pickup, total_fare_usd, 0)), sum(if(at_pickup, trip_count, 0))) AS mean_fare"
        ),
    )
    undersupplied = add_revenue_loss(
        classify_cells(totals, rules).filter(is_undersupplied()), rules
    )
    return add_zone_names(undersupplied, lookup).selectExpr(
        "h3_cell",
        "zone_name",
        f"{LOSS_COLUMN} AS flat_loss_usd",
        "mean_fare",
        "total_demand_trips * unmet_demand_rate * mean_fare AS local_loss_usd",
    )
