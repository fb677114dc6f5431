"""File size and schema drift audits for the trip file download log.

The same log can be derived from a directory of files with ``tripgap.sources.footers.build_download_log``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    count,
    count_if,
    explode,
    get,
    min_by,
    struct,
    when,
)

from tripgap.settings import MIN_TRIP_FILE_BYTES


def _meets_min_size(min_bytes: int) -> Column:
    return (col("size_bytes") >= min_bytes).eqNullSafe(True)


def find_undersized_downloads(
    log: DataFrame, min_bytes: int = MIN_TRIP_FILE_BYTES
) -> DataFrame:
    """Return the downloads that failed or are too small to contain a month of trips."""
    return log.filter(~_meets_min_size(min_bytes))


def summarize_monthly_downloads(
    log: DataFrame, min_bytes: int = MIN_TRIP_FILE_BYTES
) -> DataFrame:
    """Return each month's total and undersized download counts, and its latest valid download ID (null if none)."""
    is_valid = _meets_min_size(min_bytes)
    return log.groupBy("file_month").agg(
        count("*").alias("downloads"),
        count_if(~is_valid).alias("rejected_downloads"),
        F.max(when(is_valid, struct("fetched_at", "download_id")))["download_id"].alias(
            "landed_download_id"
        ),
    )


def _add_baseline(log: DataFrame) -> DataFrame:
    """Add ``baseline``, the schema of the earliest readable download. A scalar subquery avoids shuffling the log."""
    earliest_schema = min_by(
        "footer_columns", struct("file_month", "fetched_at", "download_id")
    )
    return log.withColumn(
        "baseline",
        log.filter("footer_columns IS NOT NULL").agg(earliest_schema).scalar(),
    )


def drift_by_name(log: DataFrame) -> DataFrame:
    """Return each download's added, missing and type-changed columns, matched to the baseline by exact name."""
    drifted = _add_baseline(log).filter("footer_columns != baseline")
    # Reverse the arrays so that a lookup finds the last occurrence of a duplicate column name.
    schemas = drifted.selectExpr(
        "download_id",
        "file_month",
        "reverse(baseline.col_name) AS baseline_names",
        "reverse(baseline.col_type) AS baseline_types",
        "reverse(footer_columns.col_name) AS file_names",
        "reverse(footer_columns.col_type) AS file_types",
    )
    baseline_pos, file_pos = (
        array_position(f"{side}_names", col("col_name"))
        for side in ("baseline", "file")
    )
    baseline_type = get("baseline_types", baseline_pos.cast("int") - 1)
    file_type = get("file_types", file_pos.cast("int") - 1)
    drift = when(baseline_pos == 0, "ADDED").when(file_pos == 0, "MISSING")
    comparisons = schemas.withColumn(
        "col_name", explode(array_union("baseline_names", "file_names"))
    ).select(
        "download_id",
        "file_month",
        "col_name",
        drift.when(~baseline_type.eqNullSafe(file_type), "TYPE_CHANGED").alias("drift"),
        baseline_type.alias("baseline_type"),
        file_type.alias("file_type"),
    )
    return comparisons.filter("drift IS NOT NULL")


def drift_by_position(log: DataFrame) -> DataFrame:
    """Return type changes by column position, plus one row per unreadable download. Renames are not detected."""
    file_columns = _add_baseline(log).selectExpr(
        "download_id",
        "file_month",
        "baseline",
        "footer_columns IS NULL AS unreadable",
        "posexplode_outer(footer_columns.col_type) AS (position, file_type)",
    )
    type_changed = "position < size(baseline) AND get(baseline, position).col_type IS DISTINCT FROM file_type"
    return file_columns.filter(f"unreadable OR ({type_changed})").selectExpr(
        "download_id",
        "file_month",
        "if(unreadable, 'UNREADABLE', 'TYPE_CHANGED') AS finding",
        "coalesce(position + 1, 0) AS col_pos",
        "get(baseline, position).col_name AS col_name",
        "get(baseline, position).col_type AS baseline_type",
        "file_type",
    )
