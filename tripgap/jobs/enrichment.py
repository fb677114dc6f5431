"""Trip enrichment job: builds the enriched table from monthly trip files and the zone lookup."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripgap.jobs import daily_trips
from tripgap.jobs.daily_trips import DAY_COLUMN
from tripgap.operators import trips as trip_ops
from tripgap.operators.quality import row_funnel
from tripgap.runtime import run_concurrently
from tripgap.settings import CleaningRules
from tripgap.sources.lookup_csv import read_lookup_csv
from tripgap.sources.stored import StoredTable
from tripgap.sources.trip_files import MonthRange, read_trip_files, read_trip_months

log = logging.getLogger(__name__)


def count_enrichment_rows(
    trips: DataFrame, lookup: DataFrame, rules: CleaningRules
) -> tuple[dict, dict[int, int]]:
    """Log the raw, clean, enriched and unmapped row counts, and return them with the enriched trip count per day.

    Both come from one column-pruned scan, because metrics observed during the write would double-count retried tasks.
    """
    daily_counts = daily_trips.collect_days(
        row_funnel(trip_ops.add_pickup_day(trips), lookup, rules, by=[DAY_COLUMN])
    )
    metrics = "raw_rows", "clean_rows", "enriched_rows", "dropped_rows", "unmapped_rows"
    counts = {metric: sum(row[metric] for row in daily_counts) for metric in metrics}
    counts["dropped_pct"] = (
        counts["dropped_rows"] * 100.0 / counts["raw_rows"] if daily_counts else None
    )
    log.info(
        "Trips: %(raw_rows)d raw, %(clean_rows)d clean, %(enriched_rows)d enriched, %(unmapped_rows)d unmapped",
        counts,
    )
    return counts, {
        row.day_number: row.enriched_rows for row in daily_counts if row.enriched_rows
    }


def enrich_trip_files(
    spark: SparkSession,
    inputs: Sequence[str],
    lookup_csv: str,
    output: str,
    rules: CleaningRules = CleaningRules(),
) -> StoredTable:
    """Clean and enrich the Parquet files or folders in ``inputs`` and overwrite the table at ``output``.

    The returned table's ``note`` holds the row counts of each step.
    """
    trips, lookup = run_concurrently(
        spark,
        lambda: read_trip_files(spark, inputs),
        lambda: read_lookup_csv(spark, lookup_csv),
    )
    table = StoredTable(spark, output)
    counts, trips_per_day = count_enrichment_rows(trips, lookup, rules)
    enriched = daily_trips.partition_and_sort_trips(
        trip_ops.enrich_trips(trips, lookup, rules), trips_per_day
    )
    table.commit(
        table.write_partitions(enriched, DAY_COLUMN),
        enriched.schema,
        counts,
        DAY_COLUMN,
    )
    return table


def enrich_months(
    table: StoredTable,
    root: str,
    lookup_csv: str,
    months: MonthRange = MonthRange(),
    rules: CleaningRules = CleaningRules(),
) -> None:
    """Enrich a range of months under ``root`` (plain files or a landing table) and replace those months in ``table``.

    Trips are selected by source folder, never by trip date, and are stored with their ``file_month``. Ranges can
    therefore run in any order, overlap, or be rerun.
    """
    trips = read_trip_months(table.spark, root, months)
    lookup = read_lookup_csv(table.spark, lookup_csv)
    daily_trips.replace_months(
        table, trip_ops.enrich_trips(trips, lookup, rules), months, in_range=True
    )


def quarantine_trips(
    table: StoredTable,
    trips: DataFrame,
    lookup: DataFrame,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Write the full record and rejection reasons of every trip that enrichment drops, and return the stored rows."""
    table.replace(trip_ops.get_rejected_trips(trips, lookup, rules))
    return table.read()
