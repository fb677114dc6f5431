"""Ingest raw trips into a landing table partitioned by month, so a rerun or backfill replaces only its own months."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tripgap.operators.downloads import summarize_monthly_downloads
from tripgap.runtime import run_concurrently, unsorted_writes
from tripgap.settings import MIN_TRIP_FILE_BYTES
from tripgap.sources import files
from tripgap.sources.stored import StoredTable
from tripgap.sources.trip_files import MonthRange, add_month_partition_columns


def _write_month_partitions(
    table: StoredTable, trips: DataFrame, months: list[str | None]
) -> dict[str, str]:
    """Write ``months`` in one scan. A single month is written directly to its folder, so no open-file limit applies."""
    file_month = col("file_month")
    month_trips = trips.filter(
        file_month.isin(months) | (file_month.isNull() & lit(None in months))
    )
    if len(months) == 1 and (year_month := months[0]):
        load = table.write_load(
            month_trips.drop("year", "month"),
            below=f"year={year_month[:4]}/month={year_month[5:7]}",
        )
    else:
        load = table.write_load(
            add_month_partition_columns(month_trips), ["year", "month"]
        )
    return {
        f"{year.removeprefix('year=')}-{month.removeprefix('month=')}": f"{load}/{year}/{month}"
        for year in files.list_names(table.spark, f"{table.path}/{load}")
        for month in files.list_names(table.spark, f"{table.path}/{load}/{year}")
    }


def write_months(
    table: StoredTable, trips: DataFrame, possible: Sequence[str] = ()
) -> dict[str, str]:
    """Write trips under ``year=YYYY/month=MM`` and return each month's folder for the caller to commit.

    There is no shuffle or sort: each task writes rows as it reads them, so a large month does not cause task skew.
    If there are more months than the session's limit on open files per task, they are written in multiple batches.
    Months are discovered with an initial scan, unless ``possible`` lists every candidate and they fit in one batch.
    """
    with unsorted_writes(table.spark) as max_open_files:
        # A single candidate month still needs the scan, or it would get a folder even if it had no trips.
        if 1 < len(possible) <= max_open_files:
            months = list(possible)
        else:
            months = sorted(
                (month for (month,) in trips.select("file_month").distinct().collect()),
                key=str,
            )
        batches = [
            months[start : start + max_open_files]
            for start in range(0, len(months), max_open_files)
        ]
        written = run_concurrently(
            table.spark,
            *[
                partial(_write_month_partitions, table, trips, batch)
                for batch in batches
            ],
        )
    return {month: folder for folders in written for month, folder in folders.items()}


def land_months(
    landing: StoredTable,
    trip_dfs: Sequence[DataFrame],
    download_log: DataFrame,
    first: str | None = None,
    last: str | None = None,
    min_bytes: int = MIN_TRIP_FILE_BYTES,
) -> DataFrame:
    """Ingest month ``first``, months ``first`` to ``last``, or all months by default, and return a per-month report.

    ``trip_dfs`` holds the raw trips, which are stored uncleaned with their source column types. A month is ingested
    only if ``download_log`` shows a download of plausible size; otherwise its existing data is left unchanged.
    """
    in_range = MonthRange.chosen(first, last).covers(col("file_month"))
    download_summary = summarize_monthly_downloads(
        download_log.filter(in_range), min_bytes
    )
    valid_months = [
        row["file_month"]
        for row in download_summary.filter("landed_download_id IS NOT NULL").collect()
    ]
    valid_dfs = [
        trips.filter(col("file_month").isin(valid_months))
        for trips in trip_dfs
        if valid_months
    ]
    written = run_concurrently(
        landing.spark,
        *[partial(write_months, landing, trips, valid_months) for trips in valid_dfs],
    )
    landing.commit(
        landing.parts
        | {
            month: [folders[month] for folders in written if month in folders]
            for month in valid_months
        }
    )

    landed_trips = landing.spark.read.schema("file_month string").parquet(
        *landing.folders()
    )
    months = landed_trips.withColumn("landed", lit(True))
    for trips in trip_dfs:
        skipped_trips = trips.filter(~col("file_month").isin(valid_months))
        months = months.unionByName(
            skipped_trips.select("file_month", lit(False).alias("landed"))
        )
    counts = (
        months.filter(in_range)
        .groupBy("file_month")
        .agg(count_if("landed").alias("landed_rows"))
    )
    return download_summary.join(counts, "file_month", "full").fillna(
        0, ["downloads", "rejected_downloads", "landed_rows"]
    )
