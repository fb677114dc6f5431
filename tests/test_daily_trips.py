"""Tests for backfills, appends, compaction and catalog registration of the enriched trips table."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr

from tests.builders import (
    MONDAY,
    TRIP_SCHEMA,
    SimulatedJobFailure,
    enriched,
    lookup,
    stop,
    make_trip,
    tuples,
    write_parquet,
)
from tests.compare import assert_same_rows, run_sql
from tests.costs import collect_task_metrics, generate_trips
from tripgap.jobs import daily_trips
from tripgap.jobs.enrichment import enrich_months
from tripgap.operators.trips import DROPOFF_CELL, PICKUP_CELL, enrich_trips
from tripgap.plans import sql
from tripgap.plans.trips import enriched_table_compaction
from tripgap.sources.catalog import Warehouse
from tripgap.sources.lookup_csv import write_lookup_csv
from tripgap.sources.stored import StoredTable
from tripgap.sources.trip_files import MonthRange

TUESDAY = MONDAY + timedelta(days=1)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_backfill_replaces_only_requested_months_within_day_partition(
    spark, table, tmp_path
):
    write_lookup_csv(lookup(spark), str(tmp_path / "lookup"))

    def run_backfill(*months: str) -> list:
        enrich_months(
            table, str(tmp_path / "raw"), str(tmp_path / "lookup"), MonthRange(*months)
        )
        return tuples(
            table.read().selectExpr("file_month", "day(pickup_day)", "fare_amount")
        )

    write_parquet(
        tmp_path / "raw/year=2023/month=05/a.parquet",
        TRIP_SCHEMA,
        [make_trip(), make_trip(at=TUESDAY)],
    )
    write_parquet(
        tmp_path / "raw/year=2023/month=06/a.parquet",
        TRIP_SCHEMA,
        [make_trip(fare_amount=6.0)],
    )
    assert run_backfill("2023-06") == [("2023-06", 1, 6.0)]
    assert (
        run_backfill()
        == run_backfill("2023-07", "2023-09")
        == [("2023-05", 1, 10.0), ("2023-05", 2, 10.0), ("2023-06", 1, 6.0)]
    )
    write_parquet(
        tmp_path / "raw/year=2023/month=05/a.parquet",
        TRIP_SCHEMA,
        [make_trip(fare_amount=5.0)],
    )
    assert run_backfill("2023-05", "2023-05") == [
        ("2023-05", 1, 5.0),
        ("2023-06", 1, 6.0),
    ]
    assert list(table.parts) == ["2023-05-01"]


@pytest.fixture
def backfill(spark, table, tmp_path):
    """Seed May to July with 100 copies of a Monday trip each; return a backfill runner that counts rows by month and weekday."""
    write_lookup_csv(lookup(spark), str(tmp_path / "lookup"))
    for month in (5, 6, 7):
        write_parquet(
            tmp_path / f"raw/year=2023/month={month}/a.parquet",
            TRIP_SCHEMA,
            [make_trip()] * 100,
        )

    def run_backfill(start_month: int, end_month: int) -> list:
        reopened_table = StoredTable(spark, table.path)
        months = MonthRange(f"2023-0{start_month}", f"2023-0{end_month}")
        enrich_months(
            reopened_table, str(tmp_path / "raw"), str(tmp_path / "lookup"), months
        )
        rows = [
            row
            for folder in reopened_table.folders()
            for row in pq.read_table(folder).to_pylist()
        ]
        return sorted(
            Counter(
                (int(row["file_month"][5:]), row["day_of_week"]) for row in rows
            ).items()
        )

    return run_backfill


def test_backfill_skips_reading_existing_rows_when_no_prior_range_is_split(
    spark, tmp_path, backfill
):
    backfill(5, 6)
    backfill(7, 7)
    july_file = tmp_path / "raw/year=2023/month=7/a.parquet"
    write_parquet(
        july_file,
        TRIP_SCHEMA,
        [make_trip(at=TUESDAY), make_trip(at=None), make_trip(None)],
    )
    assert collect_task_metrics(spark, tmp_path, lambda: backfill(7, 7)).rows_read < 100
    assert backfill(7, 8) == [((5, 0), 100), ((6, 0), 100), ((7, 1), 1)]
    write_parquet(july_file, TRIP_SCHEMA, [])
    assert backfill(7, 9) == [((5, 0), 100), ((6, 0), 100)]


def test_months_are_replaced_independently_after_overlap_or_compaction(
    spark, table, backfill
):
    expected = [((month, 0), 100) for month in (5, 6, 7)]
    backfill(5, 6)
    assert backfill(6, 7) == backfill(6, 7) == backfill(5, 7) == expected
    daily_trips.append(
        StoredTable(spark, table.path),
        enriched(spark, [make_trip(file_month="2023-08")]),
    )
    daily_trips.compact(StoredTable(spark, table.path))
    assert backfill(5, 7) == [*expected, ((8, 0), 1)]
    assert backfill(8, 8) == expected


def test_replace_months_preserves_rows_with_file_month_outside_range(spark, table):
    may = MonthRange("2023-05", "2023-05")
    out_of_range_trips = [
        make_trip(file_month="2023-06"),
        make_trip(at=TUESDAY, file_month=None),
    ]
    daily_trips.replace_months(table, enriched(spark, out_of_range_trips), may)
    daily_trips.replace_months(table, enriched(spark, [make_trip()]), may)
    assert tuples(table.read(), "file_month") == [("2023-05",), ("2023-06",), (None,)]


def test_backfill_sorts_large_partition_across_tasks_regardless_of_compression(
    spark, table, tmp_path
):
    trips = enrich_trips(generate_trips(spark, 600_000), lookup(spark))
    metrics = collect_task_metrics(
        spark, tmp_path, lambda: daily_trips.replace_months(table, trips, MonthRange())
    )
    assert metrics.writer_rows < 310_000
    assert tuples(table.read().selectExpr("count(*)", "count(DISTINCT vendorid)")) == [
        (600_000, 600_000)
    ]
    files = [
        pq.read_table(file, columns=[PICKUP_CELL, DROPOFF_CELL])
        for file in Path(table.folder).glob("*.parquet")
    ]
    assert len(files) == 2
    assert all(
        file == file.sort_by([(PICKUP_CELL, "ascending"), (DROPOFF_CELL, "ascending")])
        for file in files
    )


def test_small_partitions_share_tasks_up_to_row_limit_and_write_one_file_each(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(daily_trips, "TASK_TRIPS", 10, raising=False)
    trips = enriched(
        spark,
        [
            make_trip(at=MONDAY + timedelta(days=day))
            for day in range(30)
            for _ in range(1 + day % 10)
        ],
    )
    assert (
        collect_task_metrics(
            spark, tmp_path, lambda: daily_trips.append(table, trips)
        ).writer_rows
        == 10
    )
    assert tuples(daily_trips.get_partition_sizes(table), "files") == [(1,)] * 30
    assert_same_rows(table.read().drop(daily_trips.DAY_COLUMN), trips)


def test_partitioning_handles_extreme_and_null_timestamps(spark):
    timestamps_sql = "array(TIMESTAMP_NTZ '0001-01-01 00:00:00', NULL, TIMESTAMP_NTZ '9999-12-31 23:00:00')"
    trips = enriched(spark, [make_trip()]).withColumn(
        "tpep_pickup_datetime", explode(expr(timestamps_sql))
    )
    assert tuples(
        daily_trips.partition_and_sort_trips(trips).selectExpr("year(pickup_day)")
    ) == [(1,), (9999,), (None,)]


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, table, monkeypatch
):
    daily_trips.append(table, enriched(spark, [make_trip(2, 1), make_trip(at=TUESDAY)]))
    daily_trips.append(table, enriched(spark, [make_trip(1, 2), make_trip(2, 1)]))
    rows_before = tuples(table.read())
    tuesday_folders = table.folders(["2023-05-02"])
    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(StoredTable, "commit", stop)
        daily_trips.compact(table)
    assert tuples(StoredTable(spark, table.path).read()) == rows_before

    report = daily_trips.compact(table).drop("bytes_after")
    assert tuples(report) == [(date(2023, 5, 1), 2, 1), (date(2023, 5, 2), 1, 1)]
    assert (
        tuples(table.read()) == rows_before
        and table.folders(["2023-05-02"]) == tuesday_folders
    )
    assert pq.read_table(*table.folders(["2023-05-01"]))[
        "pulocationid"
    ].to_pylist() == [1, 2, 2]
    assert not set(table.unused_folders()) & {*table.folders(), *table.loads()}
    partitions_before = table.parts
    daily_trips.compact(table)
    assert table.parts == partitions_before


def test_compaction_avoids_shuffle_when_partition_fits_one_file(spark, table, tmp_path):
    trips = enrich_trips(generate_trips(spark, 20_000), lookup(spark)).unionByName(
        enriched(spark, [make_trip(at=TUESDAY)])
    )
    daily_trips.append(table, trips)
    daily_trips.append(table, trips)
    trips_before = table.read()
    assert (
        collect_task_metrics(
            spark, tmp_path, lambda: daily_trips.compact(table)
        ).shuffled_bytes
        < 40_000
    )
    assert tuples(daily_trips.get_partition_sizes(table), "files") == [(1,), (1,)]
    assert_same_rows(table.read(), trips_before)
    monday_trips = pq.read_table(
        *table.folders(["2023-05-01"]), columns=[PICKUP_CELL, DROPOFF_CELL]
    )
    assert monday_trips == monday_trips.sort_by(
        [(PICKUP_CELL, "ascending"), (DROPOFF_CELL, "ascending")]
    )


def test_compaction_splits_oversized_partition_evenly_despite_duplicate_skew(
    spark, table
):
    tips = expr("if(copy % 3 = 0, 1.0, xxhash64(copy) / 1e18)")
    trips = enriched(spark, [make_trip()]).withColumn(
        "copy", explode(expr("sequence(1, 120000)"))
    )
    daily_trips.append(table, trips.withColumn("tip_amount", tips).drop("copy"))
    daily_trips.compact(table, 40_000, 200_000)
    sizes = [
        file.stat().st_size
        for folder in table.folders()
        for file in Path(folder).glob("*.parquet")
    ]
    assert (
        len(sizes) > 3
        and 40_000 <= min(sizes) <= max(sizes) <= 200_000
        and table.read().count() == 120_000
    )


def test_catalog_table_readers_see_old_partitions_until_new_ones_are_ready(
    spark, table, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), "switching")
    observed_counts = set()
    original_sql = type(spark).sql
    daily_trips.append(table, enriched(spark, [make_trip(), make_trip(at=TUESDAY)]))
    warehouse.register("trips", table)
    daily_trips.append(table, enriched(spark, [make_trip()]))
    daily_trips.compact(table)

    def execute_and_record_count(session, statement):
        original_sql(session, statement)
        observed_counts.add(warehouse.table("trips").count())

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", execute_and_record_count)
        warehouse.register("trips", table)
    assert observed_counts == {2, 3}
    assert_same_rows(warehouse.table("trips"), table.read())


def test_monthly_appends_compact_to_one_file_per_day_without_data_loss(
    spark, small_data_dir
):
    expected_sql = f"""
        SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
            count(DISTINCT h3_pickup_res8) AS pickup_cells, sum(fare_amount) AS fare_usd,
            count(DISTINCT file_month) AS files_before, 1::BIGINT AS files_after
        FROM ({sql.build_statement("enriched_trips")}) GROUP BY ALL"""
    report = (
        enriched_table_compaction(spark, small_data_dir)
        .filter("bytes_after > 0")
        .drop("bytes_after")
    )
    assert_same_rows(report, run_sql(small_data_dir, expected_sql))
