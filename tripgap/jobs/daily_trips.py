"""Append, month overwrite and small-file compaction for the enriched trips table, partitioned by pickup day.

Each operation writes new folders for the affected days before committing, so an interruption leaves the table intact.
"""

import logging
import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tripgap.operators.trips import DROPOFF_CELL, PICKUP_CELL, add_pickup_day
from tripgap.runtime import add_columns_without_pushdown
from tripgap.sources.files import list_files
from tripgap.sources.stored import StoredTable
from tripgap.sources.trip_files import MonthRange

log = logging.getLogger(__name__)

DAY_COLUMN = "pickup_day"
MIN_FILE_BYTES = 128 << 20
MAX_FILE_BYTES = 1 << 30
# Approximate maximum number of trips sorted per task, which takes about 130 MB of task memory.
TASK_TRIPS = 500_000

_CLUSTERING_COLUMNS = (DAY_COLUMN, PICKUP_CELL, DROPOFF_CELL)
# Key in the commit metadata (``table.note``) that maps each load to the ``file_month`` range of its trips, if known.
_LOAD_MONTHS_KEY = "load_months"
_MAX_REWRITES = 5
# Day partitions below this size do not justify a separate Spark job.
_MIN_JOB_BYTES = 256 << 10
_DAY_TASKS_SCHEMA = pa.schema(
    {"day_number": pa.int32(), "first_task": pa.int32(), "day_tasks": pa.int32()}
)


def rebalance_by_day(enriched: DataFrame) -> DataFrame:
    """Add ``DAY_COLUMN`` and rebalance on it to write a few large files per day. Also supports streaming DataFrames.

    Unlike a repartition, a rebalance splits days that are too large for one task and coalesces small ones.
    """
    return add_pickup_day(enriched).hint("rebalance", DAY_COLUMN)


def collect_days(daily_df: DataFrame) -> list[Row]:
    """Collect a DataFrame of one row per day in task assignment order, replacing ``DAY_COLUMN`` with ``day_number``."""
    numbered = daily_df.withColumn("day_number", unix_date(DAY_COLUMN)).drop(DAY_COLUMN)
    # Sort by hash. In date order, a single task would write all the tiny partitions created by misdated trips.
    return sorted(
        numbered.withColumn("turn", F.hash("day_number")).collect(),
        key=lambda row: row.turn,
    )


def _assign_tasks_by_day(
    rows: DataFrame, trips_per_day: dict[int, int] | None
) -> tuple[DataFrame, int]:
    """Assign days to tasks by trip count. Return one assignment row per day and the total number of tasks.

    Small days share a task. Only days with more than ``TASK_TRIPS`` trips are split across multiple tasks.
    """
    spark = rows.sparkSession
    if trips_per_day is None:
        counts = rows.groupBy(DAY_COLUMN).agg(count("*").alias("trips"))
        trips_per_day = {row.day_number: row.trips for row in collect_days(counts)}
    task_capacity = min(
        TASK_TRIPS,
        math.ceil(sum(trips_per_day.values()) / spark.sparkContext.defaultParallelism),
    )
    assignments = []
    num_tasks = 0
    remaining_capacity = 0
    for day_number, trip_count in trips_per_day.items():
        day_tasks = math.ceil(trip_count / TASK_TRIPS)
        if trip_count > remaining_capacity:
            num_tasks = num_tasks + day_tasks
            remaining_capacity = task_capacity
        remaining_capacity -= trip_count
        assignments.append(
            {
                "day_number": day_number,
                "first_task": num_tasks - day_tasks,
                "day_tasks": day_tasks,
            }
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(assignments, _DAY_TASKS_SCHEMA)
    ), max(num_tasks, 1)


def partition_and_sort_trips(
    enriched: DataFrame, trips_per_day: dict[int, int] | None = None
) -> DataFrame:
    """Add ``DAY_COLUMN``, repartition by day and sort by pickup and dropoff cell to enable data skipping.

    Trips per day are counted eagerly in a column-pruned scan, so no task sorts much more than ``TASK_TRIPS`` rows. A
    rebalance cannot guarantee this: it uses compressed sizes, and rows are many times larger in memory. To skip the
    scan, pass precomputed counts as ``trips_per_day``, keyed by ``day_number`` and in ``collect_days`` order.
    """
    rows = add_pickup_day(enriched)
    assignments, num_tasks = _assign_tasks_by_day(rows, trips_per_day)
    # Prevent a constant day from being folded into the join condition, which would remove the join key.
    joined = add_columns_without_pushdown(rows, day_number=unix_date(DAY_COLUMN)).join(
        broadcast(assignments), "day_number", "left"
    )
    # Unlike a row number, this salt is deterministic across task retries. The partition ID spreads duplicate records.
    salt = pmod(F.hash(*rows.columns, spark_partition_id()), "day_tasks")
    task_id = col("first_task") + when(col("day_tasks") > 1, salt).otherwise(0)
    repartitioned = joined.withColumn(
        "task", coalesce(task_id, lit(0))
    ).repartitionById(num_tasks, "task")
    return repartitioned.select(*rows.columns).sortWithinPartitions(
        *_CLUSTERING_COLUMNS
    )


def _get_load_id(folder: str) -> str:
    return folder.partition("/")[0]


def _commit_load(
    table: StoredTable,
    retained: dict[str, list[str]],
    enriched: DataFrame,
    months: MonthRange | None = None,
) -> None:
    """Write ``enriched`` as a new load and commit it with the ``retained`` folders. Record its ``months`` if known."""
    rows = partition_and_sort_trips(enriched)
    written = table.write_partitions(rows, DAY_COLUMN)
    partitions = retained | {
        day: retained.get(day, []) + folders for day, folders in written.items()
    }
    retained_loads = {
        _get_load_id(folder) for folders in retained.values() for folder in folders
    }
    load_months = {
        load: bounds
        for load, bounds in table.note.get(_LOAD_MONTHS_KEY, {}).items()
        if load in retained_loads
    }
    if months:
        load_months |= {_get_load_id(folder): months for (folder,) in written.values()}
    table.commit(
        partitions,
        rows.schema,
        {_LOAD_MONTHS_KEY: load_months} if load_months else None,
        DAY_COLUMN,
    )


def append(table: StoredTable, enriched: DataFrame) -> None:
    """Append enriched trips without rewriting existing data."""
    _commit_load(table, table.parts, enriched)


def _find_folders_outside_months(
    table: StoredTable, months: MonthRange
) -> dict[str, list[str]] | None:
    """Return the folders outside ``months`` by day, or None if any load's range is unknown or only partly inside."""
    load_months = table.note.get(_LOAD_MONTHS_KEY, {})
    outside_folders = {}
    for day, folders in table.parts.items():
        for folder in folders:
            if _get_load_id(folder) not in load_months:
                return None
            first, last = load_months[_get_load_id(folder)]
            if last < months.first or first > months.last:
                outside_folders.setdefault(day, []).append(folder)
            elif first < months.first or last > months.last:
                return None
    return outside_folders


def replace_months(
    table: StoredTable, enriched: DataFrame, months: MonthRange, in_range: bool = False
) -> None:
    """Replace the stored trips whose ``file_month`` is in ``months`` with ``enriched``.

    With ``in_range``, the caller guarantees that ``enriched`` only has trips from ``months``, and the commit records
    that range. If every load's recorded range is fully inside or outside ``months``, loads are dropped or retained
    without a read. Otherwise the table is scanned and only day partitions with matching trips are rewritten. File
    statistics let the scan skip nearly all other partitions.
    """
    if (retained := _find_folders_outside_months(table, months)) is None:
        if "file_month" not in table.schema.names:
            raise ValueError(
                f"{table.path} does not record the month that each trip came in."
            )
        in_months = months.covers(col("file_month"))
        stale_days = {
            day
            for (day,) in table.read()
            .filter(in_months)
            .select(col(DAY_COLUMN).cast("string"))
            .distinct()
            .collect()
        }
        retained = {
            day: folders
            for day, folders in table.parts.items()
            if day not in stale_days
        }
        if stale_days:
            enriched = enriched.unionByName(
                table.read(stale_days).filter(~in_months).drop(DAY_COLUMN)
            )
            in_range = False
    _commit_load(table, retained, enriched, months if in_range else None)


def get_partition_sizes(
    table: StoredTable, min_bytes: int = MIN_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Return ``files`` and ``bytes`` per day. A day is ``compact`` with no oversized file and at most one undersized."""
    size = col("size_bytes")
    day = regexp_extract("path", f"/{DAY_COLUMN}=([^/]+)/[^/]+$", 1).cast("date")
    is_compact = (F.max(size) <= max_bytes) & (count_if(size < min_bytes) <= 1)
    files_by_day = list_files(table.spark, table.folders()).groupBy(
        day.alias(DAY_COLUMN)
    )
    return files_by_day.agg(
        count("*").alias("files"),
        F.sum(size).alias("bytes"),
        is_compact.alias("compact"),
    )


def _coalesce_day_files(table: StoredTable, days: list[str]) -> dict[str, list[str]]:
    """Coalesce each day's files into a single file, using one task per day and no shuffle."""
    file_schema = StructType(
        [field for field in table.schema if field.name != DAY_COLUMN]
    )

    def coalesce_day(day: str) -> DataFrame:
        rows = table.spark.read.schema(file_schema).parquet(*table.folders([day]))
        return rows.coalesce(1).sortWithinPartitions(PICKUP_CELL, DROPOFF_CELL)

    return table.write_each(coalesce_day, DAY_COLUMN, days)


def _repartition_day_files(
    table: StoredTable, bytes_per_day: dict[str, int], target_bytes: float
) -> dict[str, list[str]]:
    """Repartition each day's rows evenly, with one task per output file. Tasks are assigned to days round-robin."""
    file_counts = [
        max(1, round(size / target_bytes)) for size in bytes_per_day.values()
    ]
    parallelism = table.spark.sparkContext.defaultParallelism
    num_tasks = max(
        *file_counts, parallelism, math.ceil(sum(bytes_per_day.values()) / target_bytes)
    )
    assignments = table.spark.createDataFrame(
        zip(bytes_per_day, file_counts, accumulate(file_counts)),
        "day string, files long, last long",
    )
    # The assignments have one row per calendar day, so they are small enough to broadcast.
    rows = table.read(bytes_per_day).join(
        broadcast(assignments), col(DAY_COLUMN) == col("day").cast("date")
    )
    task_id = expr(f"int((last - monotonically_increasing_id() % files) % {num_tasks})")
    repartitioned = (
        rows.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .select(*table.schema.names)
    )
    return table.write_partitions(
        repartitioned.sortWithinPartitions(*_CLUSTERING_COLUMNS), DAY_COLUMN
    )


def _rewrite_partitions(
    table: StoredTable, bytes_per_day: dict[str, int], target_bytes: float
) -> None:
    """Rewrite days as files of about ``target_bytes``. Only tiny days and days that need splitting are shuffled."""
    days_to_coalesce = [
        day
        for day, size in bytes_per_day.items()
        if size >= _MIN_JOB_BYTES and round(size / target_bytes) <= 1
    ]
    written = _coalesce_day_files(table, days_to_coalesce)
    if remaining := {
        day: size for day, size in bytes_per_day.items() if day not in written
    }:
        written |= _repartition_day_files(table, remaining, target_bytes)
    table.commit(table.parts | written, table.schema, table.note, DAY_COLUMN)


def compact(
    table: StoredTable, min_bytes: int = MIN_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Compact partitions as needed and return ``files_before``, ``files_after`` and ``bytes_after`` for each day.

    The data is unchanged. A merged file is smaller than its inputs combined, so a day may need a second rewrite.
    """
    if not 0 < 4 * min_bytes <= max_bytes:
        raise ValueError(
            "The upper limit of a file's size must be at least four times the lower."
        )
    before = after = get_partition_sizes(table, min_bytes, max_bytes)
    for _ in range(_MAX_REWRITES):
        if not (
            pending := dict(
                after.filter("NOT compact")
                .select(col(DAY_COLUMN).cast("string"), "bytes")
                .collect()
            )
        ):
            final_sizes = after.selectExpr(
                DAY_COLUMN, "files AS files_after", "bytes AS bytes_after"
            )
            return before.selectExpr(DAY_COLUMN, "files AS files_before").join(
                final_sizes, DAY_COLUMN
            )
        log.info("Rewriting %d days of %d bytes", len(pending), sum(pending.values()))
        _rewrite_partitions(table, pending, math.sqrt(min_bytes * max_bytes))
        after = get_partition_sizes(table, min_bytes, max_bytes)
    raise RuntimeError(
        f"The files of {table.path} cannot be brought between {min_bytes} and {max_bytes} bytes."
    )
