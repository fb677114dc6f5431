"""Data quality checks on the raw trips, covering anomalies and rows dropped before the enriched table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lag,
    lit,
    log,
    spark_partition_id,
    when,
    zip_with,
)

from tripgap.functions.clock import month_start, format_month
from tripgap.functions.numbers import array_sum, percent
from tripgap.operators.keys import split_duplicate_candidates
from tripgap.operators.profiles import get_top_rows
from tripgap.operators.trips import (
    DROPOFF_CELL,
    HAS_BOTH_CELLS,
    PICKUP_CELL,
    PICKUP_TIME,
    ROUTE_KEYS,
    join_cell_lookup,
    aggregate_by_route,
    duration_s,
    is_clean,
)
from tripgap.settings import CleaningRules
from tripgap.sources.trip_files import TRIP_COLUMNS

# The codes defined in the publisher's data dictionary.
ACCEPTED_CODES = {
    "vendorid": (1, 2),
    "ratecodeid": (1, 2, 3, 4, 5, 6),
    "payment_type": (1, 2, 3, 4, 5, 6),
    "store_and_fwd_flag": ("Y", "N"),
}

# Each measure monitored for drift is split into this many equal-width bins, from 0 to its upper bound.
DRIFT_BINS = 10
DRIFT_RANGES = {
    "fare_amount": 80,
    "tip_amount": 20,
    "trip_distance": 20,
    "duration_s": 3_600,
    "passenger_count": 10,
}

# Conventional thresholds for the population stability index (PSI).
MODERATE_DRIFT_THRESHOLD = 0.1
MAJOR_DRIFT_THRESHOLD = 0.25


def row_funnel(
    trips: DataFrame,
    lookup: DataFrame,
    rules: CleaningRules = CleaningRules(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row counting the trips dropped by cleaning and by the lookup join, or one per group with ``by``.

    By default, trips are aggregated by route before the join. With ``by``, the lookup is joined directly to the trips,
    since a task would otherwise hold every route once per group.
    """
    if by:
        counts = trips.select(
            *by,
            *ROUTE_KEYS,
            lit(1).alias("raw"),
            is_clean(rules).cast("int").alias("clean"),
        )
    else:
        counts = trips.groupBy(*ROUTE_KEYS).agg(
            count("*").alias("raw"), count_if(is_clean(rules)).alias("clean")
        )
    raw_count, clean_count, enriched_count = (
        expr(f"coalesce(sum({count_expr}), 0)")
        for count_expr in ("raw", "clean", f"if({HAS_BOTH_CELLS}, clean, 0)")
    )
    return (
        join_cell_lookup(counts, lookup, "left")
        .groupBy(*by)
        .agg(
            raw_count.alias("raw_rows"),
            clean_count.alias("clean_rows"),
            enriched_count.alias("enriched_rows"),
            (raw_count - clean_count).alias("dropped_rows"),
            percent(raw_count - clean_count, raw_count).alias("dropped_pct"),
            (clean_count - enriched_count).alias("unmapped_rows"),
        )
    )


def file_month_audit(flagged_trips: DataFrame) -> DataFrame:
    """Count ``flag_trips`` rows by file month and pickup month, labelling late and future-dated records."""
    counts = flagged_trips.groupBy(
        "file_month", month_start(col(PICKUP_TIME)).alias("month")
    ).agg(count("*").alias("raw_rows"), count_if("is_enriched").alias("enriched_rows"))
    pickup_month = format_month(col("month"))
    file_month = col("file_month")
    timing = (
        when(pickup_month == file_month, "ON_TIME")
        .when(pickup_month < file_month, "LATE")
        .when(pickup_month > file_month, "FUTURE")
    )
    return counts.select(
        "file_month",
        coalesce(pickup_month, lit("unknown")).alias("pickup_month"),
        timing.otherwise("UNKNOWN").alias("timing"),
        "raw_rows",
        "enriched_rows",
    )


def profile_nulls(df: DataFrame, by: str) -> DataFrame:
    """Group by the ``by`` column and count the nulls and NaNs in each remaining column."""
    profile_exprs = [
        f"struct('{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count, "
        + (f"count_if(isnan({name}))" if dtype in ("float", "double") else "0L")
        + " AS nan_count)"
        for name, dtype in df.dtypes
        if name != by
    ]
    profiles = df.groupBy(by).agg(
        expr(f"array({', '.join(profile_exprs)})").alias("profiles")
    )
    return profiles.select(by, inline("profiles")).withColumn(
        "passed", col("null_count") == 0
    )


def measure_distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute each measure's distribution drift between a ``file_month`` and the previous file.

    This catches semantic changes that leave the schema intact, such as a switch from miles to kilometres.
    ``stability_index`` is the PSI over the regular bins plus one each for underflow, overflow and missing values.
    Each bin gets a pseudocount of 0.5 so that an empty bin does not make the index infinite.
    """
    null_bin = DRIFT_BINS + 2
    stack_args = ", ".join(
        f"'{name}', coalesce(width_bucket(double({name}), 0, {upper_bound}, {DRIFT_BINS}), {null_bin})"
        for name, upper_bound in DRIFT_RANGES.items()
    )
    with_duration = trips.withColumn("duration_s", duration_s())
    binned = with_duration.selectExpr(
        "file_month", f"stack({len(DRIFT_RANGES)}, {stack_args}) AS (measure, bin)"
    )
    bin_counts = binned.groupBy("file_month", "measure", "bin").count()
    histograms = bin_counts.groupBy("file_month", "measure").agg(
        expr("map_from_entries(collect_list(struct(bin, count))) AS by_bin"),
        F.sum("count").alias("row_count"),
    )
    share_expr = (
        f"(coalesce(by_bin[bin], 0) + 0.5D) / (row_count + {(null_bin + 1) / 2}D)"
    )
    month_window = Window.partitionBy("measure").orderBy("file_month")
    with_previous = histograms.selectExpr(
        "*", f"transform(sequence(0, {null_bin}), bin -> {share_expr}) AS shares"
    ).withColumns(
        {
            "previous_month": lag("file_month").over(month_window),
            "earlier": lag("shares").over(month_window),
        }
    )
    psi_terms = zip_with(
        "shares", "earlier", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    psi = col("stability_index")
    drift_status = (
        when(psi >= MAJOR_DRIFT_THRESHOLD, "CHANGED")
        .when(psi >= MODERATE_DRIFT_THRESHOLD, "SHIFTED")
        .otherwise("STABLE")
    )
    return (
        with_previous.filter("previous_month IS NOT NULL")
        .select(
            "file_month",
            "previous_month",
            "measure",
            array_sum(psi_terms).alias("stability_index"),
        )
        .withColumn("verdict", drift_status)
    )


def _format_code(value: Column, dtype: str) -> Column:
    """Format a code as a string. Integral values look the same for any numeric type; other numbers become ``other``."""
    if dtype == "string":
        return value
    as_long = value.try_cast("long")
    return when(
        (as_long == value) & as_long.between(1 - 10**18, 10**18 - 1),
        as_long.cast("string"),
    ).otherwise("other")


def count_unexpected_codes(
    raw_dfs: Iterable[DataFrame], accepted_codes: dict[str, tuple] = ACCEPTED_CODES
) -> DataFrame:
    """Count the occurrences of each value outside its column's accepted codes. Nulls are ignored.

    Takes one DataFrame per source schema, with the original types, so that long codes are not rounded to doubles.
    """

    def find_violations(raw_df: DataFrame) -> DataFrame:
        columns = {name.lower(): (col(name), dtype) for name, dtype in raw_df.dtypes}
        violation_cols = [
            when(~columns[name][0].isin(*codes), _format_code(*columns[name])).alias(
                name
            )
            for name, codes in accepted_codes.items()
        ]
        return (
            raw_df.select(*violation_cols)
            .dropna(how="all")
            .unpivot([], list(accepted_codes), "column_name", "bad_value")
        )

    violations = reduce(DataFrame.unionByName, map(find_violations, raw_dfs)).filter(
        "bad_value IS NOT NULL"
    )
    return violations.groupBy("column_name", "bad_value").agg(
        count("*").alias("row_count")
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return each duplicated record with its number of ``copies`` and its first and last file month."""
    _, candidates, num_partitions = split_duplicate_candidates(
        trips, list(TRIP_COLUMNS)
    )
    # Entire files may be duplicates, so repartition first. The input partition id acts as a salt for hot keys.
    repartitioned = candidates.repartition(
        num_partitions, spark_partition_id(), *TRIP_COLUMNS
    )
    # Cast the month to a date to allow a hash aggregate; min over strings would force a sort.
    with_month = repartitioned.withColumn("month", col("file_month").cast("date"))
    record_counts = with_month.groupBy(*TRIP_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("month").alias("first_file_month"),
        F.max("month").alias("last_file_month"),
    )
    formatted_months = {
        name: format_month(col(name))
        for name in ("first_file_month", "last_file_month")
    }
    return record_counts.filter("copies > 1").withColumns(formatted_months)


def _find_unmatched_routes(clean_trips: DataFrame, lookup: DataFrame) -> DataFrame:
    return join_cell_lookup(aggregate_by_route(clean_trips), lookup, "left").filter(
        f"NOT ({HAS_BOTH_CELLS})"
    )


def find_unmatched_location_ids(clean_trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count trips per location id missing from the lookup, separately for pickups and dropoffs."""
    endpoints = _find_unmatched_routes(clean_trips, lookup).selectExpr(
        f"stack(2, 'pickup', pulocationid, {PICKUP_CELL}, 'dropoff', dolocationid, {DROPOFF_CELL})"
        " AS (trip_end, location_id, cell)",
        "trip_count",
    )
    return (
        endpoints.filter("cell IS NULL")
        .groupBy("trip_end", "location_id")
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def get_top_unmatched_routes(
    clean_trips: DataFrame, lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the busiest routes dropped because their pickup or dropoff location is missing from the lookup."""
    routes = _find_unmatched_routes(clean_trips, lookup).select(
        *ROUTE_KEYS, "trip_count"
    )
    return get_top_rows(
        routes,
        [desc("trip_count"), asc("pulocationid"), asc("dolocationid")],
        top_n,
        "pair_rank",
    )
