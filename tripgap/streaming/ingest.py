"""Incrementally ingest newly published monthly trip files.

A streaming source needs a fixed schema, but the trip schema drifts between months. The stream therefore only appends
file paths to an arrivals log, and each month with a new arrival is then read in batch with its own schema.

Files in the inbox are grouped into deliveries, whose names contain the month as ``2023-01`` or
``year=2023/month=01``. A delivery is either a directory with all its files, regardless of their names, or a set of
files whose names differ only in a ``part`` number. Each month is overwritten from its latest delivery, so redelivery
creates no duplicates. An overwritten file counts as a redelivery. If a delivery has a truncated or unreadable file,
an error is logged and its month is left unchanged without blocking other months. Removing files from the inbox does
not affect ingested data.
"""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    current_timestamp,
    greatest,
    lit,
    min_by,
    substr,
    unix_micros,
    xxhash64,
)

from tripgap.jobs.landing import write_months
from tripgap.runtime import broadcast_if_small, repartition_across_cores
from tripgap.sources import files
from tripgap.sources.footers import add_footers
from tripgap.sources.stored import StoredTable
from tripgap.sources.trip_files import (
    TRIP_COLUMNS,
    extract_delivery_from_path,
    extract_month_from_path,
    create_empty_trips,
    read_trip_files,
)
from tripgap.streaming.runner import StreamJob

log = logging.getLogger(__name__)

RAW_TRIPS = "raw_trips"

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LINEAGE_COLUMNS = {
    "file_month": "string",
    "source_file": "string",
    "ingested_at": "timestamp",
}
_LOAD_HISTORY_SCHEMA = "file_month string, load_no int, delivery string, trip_rows bigint, filled_rows map<string, bigint>"


def _list_deliveries_by_month(
    arrivals_df: DataFrame, inbox_dir: str
) -> dict[str, list[Row]]:
    """Return each month's deliveries, latest last, with their current file ``paths`` and fingerprints (``stamps``)."""
    existing_files_df = arrivals_df.join(
        files.list_files(arrivals_df.sparkSession, inbox_dir, "*.parquet"), "path"
    )
    modified_micros = unix_micros("modified_at")
    seen_micros = unix_micros("seen_at")
    deliveries_df = existing_files_df.groupBy("file_month", "delivery").agg(
        collect_set("path").alias("paths"),
        collect_set(xxhash64("path", "size_bytes", modified_micros)).alias("stamps"),
        F.max(array(greatest(seen_micros, modified_micros), modified_micros)).alias(
            "recency"
        ),
    )
    deliveries_by_month = {}
    for delivery in sorted(
        deliveries_df.collect(), key=lambda row: (row["recency"], row["delivery"])
    ):
        deliveries_by_month.setdefault(delivery["file_month"], []).append(delivery)
    return deliveries_by_month


def _is_new_delivery(delivery: Row, month_state: dict | None) -> bool:
    if not month_state:
        return True
    is_same_or_newer = (
        delivery["delivery"] == month_state["loads"][-1]["delivery"]
        or delivery["recency"] >= month_state["recency"]
    )
    return is_same_or_newer and not set(delivery["stamps"]) <= set(
        month_state["stamps"]
    )


def _get_pending_deliveries(
    table: StoredTable, arrivals_df: DataFrame, inbox_dir: str
) -> dict[str, Row]:
    deliveries_by_month = _list_deliveries_by_month(arrivals_df, inbox_dir)
    pending = {}
    if deliveries_by_month.pop(None, None):
        log.warning(
            "The inbox holds files that name no month; they are listed in the arrivals and not stored"
        )
    for month, (*superseded, latest) in deliveries_by_month.items():
        if _is_new_delivery(latest, table.note.get(month)):
            pending[month] = latest
            for delivery in superseded:
                log.warning(
                    "%s is superseded by %s", delivery["delivery"], latest["delivery"]
                )
    if pending:
        pending_files = [
            (month, path)
            for month, delivery in pending.items()
            for path in delivery["paths"]
        ]
        footers_df = add_footers(
            repartition_across_cores(
                table.spark.createDataFrame(
                    pending_files, "file_month string, path string"
                ),
                "path",
            )
        )
        for month, path in (
            footers_df.filter("footer_columns IS NULL")
            .groupBy("file_month")
            .agg(F.min("path"))
            .collect()
        ):
            log.error(
                "%s is not readable; %s stays as it is until it is delivered again",
                path,
                month,
            )
            del pending[month]
    return pending


def _compute_load_stats(
    table: StoredTable, trips_df: DataFrame, month_dirs: list[str]
) -> dict[str, dict]:
    """Return the row count and per-column counts of non-null, non-NaN values for each month in ``month_dirs``."""
    value_exprs = [
        f"nanvl({name}, NULL)" if dtype == "double" else name
        for name, dtype in TRIP_COLUMNS.items()
    ]
    non_null_counts_sql = ", ".join(
        f"'{name}', count({expr})" for name, expr in zip(TRIP_COLUMNS, value_exprs)
    )
    written_df = table.spark.read.schema(trips_df.schema).parquet(
        *[f"{table.path}/{month_dir}" for month_dir in month_dirs]
    )
    counts_df = written_df.groupBy("file_month").agg(
        count("*"), F.expr(f"map({non_null_counts_sql})")
    )
    return {
        month: {"trip_rows": row_count, "filled_rows": non_null_counts}
        for month, row_count, non_null_counts in counts_df.collect()
    }


def _write_pending_months(
    table: StoredTable, arrivals_df: DataFrame, inbox_dir: str
) -> None:
    """Write the months with pending deliveries and commit them atomically with their load history."""
    if not (pending := _get_pending_deliveries(table, arrivals_df, inbox_dir)):
        if not table.exists:
            table.commit({}, create_empty_trips(table.spark, **_LINEAGE_COLUMNS).schema)
        return
    paths = [
        files.literal(path)
        for delivery in pending.values()
        for path in delivery["paths"]
    ]
    source_df = read_trip_files(
        table.spark, paths, keep=[col("_metadata.file_path").alias("source_file")]
    )
    file_months_df = broadcast_if_small(
        arrivals_df.filter(col("file_month").isin(*pending)).select(
            "source_file", "file_month"
        )
    )
    trips_df = source_df.join(file_months_df, "source_file").withColumn(
        "ingested_at", current_timestamp()
    )
    trips_df = trips_df.select(*TRIP_COLUMNS, *_LINEAGE_COLUMNS)
    written_dirs = write_months(table, trips_df)
    load_stats = _compute_load_stats(table, trips_df, list(written_dirs.values()))
    commit_metadata = dict(table.note)
    for month, delivery in pending.items():
        load = {
            "delivery": delivery["delivery"],
            "trip_rows": 0,
            "filled_rows": dict.fromkeys(TRIP_COLUMNS, 0),
        }
        load_history = [
            *commit_metadata.get(month, {}).get("loads", []),
            load | load_stats.get(month, {}),
        ]
        commit_metadata[month] = {
            "stamps": delivery["stamps"],
            "recency": delivery["recency"],
            "loads": load_history,
        }
    partitions = {
        month: [written_dirs[month]] if month in written_dirs else []
        for month in pending
    }
    table.commit(table.parts | partitions, trips_df.schema, commit_metadata)


def ingest_months(job: StreamJob, inbox_dir: str) -> DataFrame:
    """Ingest new or changed months from ``inbox_dir`` without cleaning them, and return all raw trips.

    Rows are stored in the canonical schema under ``year=YYYY/month=MM``, with their source file and ingestion time.
    """
    files_df = job.reader().load(
        inbox_dir,
        "binaryFile",
        _LISTING_SCHEMA,
        pathGlobFilter="*.parquet",
        recursiveFileLookup=True,
    )
    relative_path = substr(
        "path", lit(len(files.qualify_path(job.spark, inbox_dir)) + 2)
    )
    arrivals_df = files_df.select(
        "path",
        col("_metadata.file_path").alias("source_file"),
        extract_month_from_path(relative_path).alias("file_month"),
        extract_delivery_from_path(relative_path).alias("delivery"),
        current_timestamp().alias("seen_at"),
    )
    table = job.table(RAW_TRIPS)

    def process_arrivals() -> None:
        _write_pending_months(
            table, job.read_appended(arrivals_df, "arrivals"), inbox_dir
        )

    job.append(arrivals_df, "arrivals", catch_up=process_arrivals)
    return table.read()


def get_load_history(job: StreamJob) -> DataFrame:
    """Return one row per load of each month, with its delivery, row count and per-column non-null counts."""
    load_history = [
        load | {"file_month": month, "load_no": load_no}
        for month, month_state in job.table(RAW_TRIPS).note.items()
        for load_no, load in enumerate(month_state["loads"], 1)
    ]
    return job.spark.createDataFrame(load_history, _LOAD_HISTORY_SCHEMA)


def summarize_corrections(job: StreamJob) -> DataFrame:
    """Return each month's load count, with its first-load and current counts of rows and non-null tips."""
    first_load_df = (
        get_load_history(job)
        .groupBy("file_month")
        .agg(
            F.max("load_no").alias("loads"),
            min_by("trip_rows", "load_no").alias("first_rows"),
            min_by(col("filled_rows")["tip_amount"], "load_no").alias("first_tip_rows"),
        )
    )
    trips_by_month = job.table(RAW_TRIPS).read().groupBy("file_month")
    current_df = trips_by_month.agg(
        count("*").alias("trip_rows"),
        F.expr("count(nanvl(tip_amount, NULL)) AS tip_rows"),
    )
    joined_df = first_load_df.join(current_df, "file_month", "left").fillna(0)
    return joined_df.select(
        "file_month", "loads", "first_rows", "trip_rows", "first_tip_rows", "tip_rows"
    )


def summarize_months(trips_df: DataFrame) -> DataFrame:
    """Summarize raw trips by ``file_month``: total rows, rows with a passenger count, and the pickup time range."""
    return trips_df.groupBy("file_month").agg(
        count("*").alias("trip_rows"),
        F.expr(
            "count_if(passenger_count IS NOT NULL AND NOT isnan(passenger_count)) AS rows_with_passengers"
        ),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )
