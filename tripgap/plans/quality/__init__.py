"""Data quality checks for downloads, raw trips and data models."""

from pyspark.sql import DataFrame, SparkSession

from tripgap.operators import downloads, fares, gap, quality, trips
from tripgap.operators.data_tests import MODEL_TESTS, run_tests
from tripgap.plans.inputs import Inputs


def undersized_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloads that failed or are too small to contain a month of trips.

    One row per matching attempt in the download log.
    """
    return downloads.find_undersized_downloads(
        Inputs(spark, data_dir).table("trip_files")
    ).drop("footer_columns")


def schema_drift_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, missing columns and type changes in each download, relative to the first month.

    One row per download and drifted column. Names are matched case-sensitively, so a case change appears as one
    missing and one added column. Such a change silently produces an all-null column in case-sensitive readers.
    """
    return downloads.drift_by_name(Inputs(spark, data_dir).table("trip_files"))


def schema_drift_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect type changes in downloaded files by column position, and report unreadable files.

    Positions are 1-based and the earliest readable file is the baseline. An unreadable file gets one row at position 0.
    """
    return downloads.drift_by_position(Inputs(spark, data_dir).table("trip_files"))


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten data tests on the staged trips and the cell mart.

    Always returns ten rows. The tests check for null cells and timestamps, unknown statuses and out-of-range rates.
    Use ``data_tests.failing_rows`` to inspect a failure.
    """
    inputs = Inputs(spark, data_dir)
    counts = gap.bucket_counts(trips.stage_trips(inputs.enriched_trips))
    cells = gap.gap_cells(
        gap.join_buckets(counts.demand, counts.supply), inputs.rules.gap
    )
    staging_results = run_tests(
        "staged_trips", counts.outline, MODEL_TESTS["staged_trips"]
    )
    return staging_results.unionByName(
        run_tests("gap_cells", cells, MODEL_TESTS["gap_cells"])
    )


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips dropped by cleaning and then by the lookup join.

    Returns a single row with the raw, clean and enriched counts and their differences.
    """
    inputs = Inputs(spark, data_dir)
    return quality.row_funnel(inputs.raw_trips, inputs.lookup, inputs.rules.cleaning)


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every trip column by month.

    One row per file month and column, computed on the raw trips. NaNs and nulls are counted separately.
    """
    return quality.profile_nulls(Inputs(spark, data_dir).raw_trips, by="file_month")


def trip_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each trip code that is not an accepted value for its column.

    Covers vendor, rate code, payment type and the store-and-forward flag. Nulls are not reported.
    """
    return quality.count_unexpected_codes(Inputs(spark, data_dir).trip_layouts)


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location IDs that appear in clean trips but are missing from the lookup.

    One row per ID and trip endpoint, with its trip count. These IDs should be added to the lookup.
    """
    inputs = Inputs(spark, data_dir)
    return quality.find_unmatched_location_ids(inputs.clean_trips, inputs.lookup)


def unmatched_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent routes dropped because of missing lookup entries.

    A route is an ordered pair of location IDs. Ties are broken by those IDs.
    """
    inputs = Inputs(spark, data_dir)
    return quality.get_top_unmatched_routes(inputs.clean_trips, inputs.lookup)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records, which inflate demand.

    One row per group of identical raw records across all files, with the record count and the first and last file.
    """
    return quality.find_duplicate_trips(Inputs(spark, data_dir).raw_trips)


def file_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips dated outside their file's month, and how many of them are included in the analysis.

    One row per file month and pickup month. Late-arriving and misdated trips are analysed like any others, so this
    audit reports their volume.
    """
    return quality.file_month_audit(Inputs(spark, data_dir).marked_trips)


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between consecutive monthly files.

    One row per file month (except the first) and metric: fare, tip, distance, duration and passengers. Detects
    changes in units or semantics that do not affect the schema.
    """
    return quality.measure_distribution_drift(Inputs(spark, data_dir).raw_trips)


def refunded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips that count as demand even though their fare was later refunded.

    One row per pickup cell with refunds, with the refunded trip count and amount in dollars.
    """
    inputs = Inputs(spark, data_dir)
    return fares.refunded_trips(inputs.raw_trips, inputs.enriched_trips)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips with an unusually high fare for their route.

    One row per outlier, with the route's median fare and outlier threshold. Cleaning accepts fares up to $500, so
    overcharges and meter faults can remain in the clean data.
    """
    return fares.find_fare_outliers(Inputs(spark, data_dir).clean_trips)
