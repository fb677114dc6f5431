"""Tests for job outputs across reruns, backfills, data test failures and interrupted runs."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import (
    CELL_A,
    CELL_B,
    CELL_C,
    NARROW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    SimulatedJobFailure,
    make_download_row,
    enriched,
    make_df,
    lookup,
    stop,
    make_trip,
    tuples,
    write_parquet,
)
from tests.compare import assert_same_rows, run_sql
from tests.costs import MAX_WRITERS_CONF, collect_task_metrics, generate_trips
from tripgap.jobs import enrichment, landing, monthly, refresh, warehouse
from tripgap.operators import data_tests, gap, profiles, quality
from tripgap.plans import marts, sql, streets
from tripgap.runtime import session_settings
from tripgap.sources.catalog import Warehouse
from tripgap.sources.lookup_csv import write_lookup_csv
from tripgap.sources.stored import StoredTable
from tripgap.sources.trip_files import read_trip_months


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="half way"):
        table.replace(
            spark.range(0, 100, 1, 4).select(
                when(col("id") < 90, col("id"))
                .otherwise(raise_error("half way"))
                .alias("id")
            )
        )
    with pytest.raises(SimulatedJobFailure), table.replacing() as uncommitted_dir:
        spark.range(5).write.parquet(uncommitted_dir)
        stop()
    assert StoredTable(spark, str(tmp_path)).read().count() == 3
    assert (
        uncommitted_dir in table.unused_folders()
        and table.folder not in table.unused_folders()
    )


def test_stale_writer_cannot_commit(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    stale_writer = StoredTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))


def test_publish_replaces_catalog_table_even_if_schema_changes(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path / "it's here"), "replacing")
    for df in (
        spark.range(2),
        spark.range(5, 8),
        spark.range(1).selectExpr("'text' AS other"),
    ):
        target.publish("numbers", df)
        assert tuples(spark.sql("SELECT * FROM replacing.numbers")) == tuples(df)


def test_publish_never_drops_managed_table(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path), "guarded")
    spark.range(4).write.saveAsTable("guarded.numbers")
    with pytest.raises(ValueError, match="not published by this library"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "guarded").publish(
            "numbers", spark.range(1)
        )
    assert target.table("numbers").count() == 4


def test_landing_overwrites_only_requested_months_with_valid_downloads(spark, tmp_path):
    months = ["2023-01", "2023-02", "2023-03"]
    table = StoredTable(spark, str(tmp_path))

    def run_landing(copies: int, file_sizes: list, *month_range: str) -> list:
        source_dfs = [
            make_df(
                spark,
                TRIP_SCHEMA,
                [make_trip(file_month=month) for month in months[:2]] * copies,
            ),
            make_df(
                spark,
                NARROW_TRIP_SCHEMA,
                [make_trip(file_month=month) for month in (*months[1:], "2023-04")]
                * copies,
            ),
        ]
        log_df = make_df(
            spark,
            "trip_files",
            [
                make_download_row(i, month, None, size)
                for i, (month, size) in enumerate(zip(months, file_sizes))
            ],
        )
        return tuples(
            landing.land_months(table, source_dfs, log_df, *month_range, min_bytes=10)
        )

    assert run_landing(1, [10, 10, 9]) == [
        ("2023-01", 1, 0, 0, 1),
        ("2023-02", 1, 0, 1, 2),
        ("2023-03", 1, 1, None, 0),
        ("2023-04", 0, 0, None, 0),
    ]
    assert run_landing(2, [10, 10, 10], "2023-01") == [("2023-01", 1, 0, 0, 2)]
    assert run_landing(3, [10, None, 10], "2023-02", "2023-03") == [
        ("2023-02", 1, 1, None, 2),
        ("2023-03", 1, 0, 2, 3),
    ]
    assert tuples(
        read_trip_months(spark, table.path).groupBy("file_month").count()
    ) == list(zip(months, [2, 2, 3]))
    february_dirs = table.folders(["2023-02"])
    assert all(
        partition_dir.endswith("year=2023/month=02") for partition_dir in february_dirs
    )
    types = [
        str(pq.read_table(partition_dir).schema.field("passenger_count").type)
        for partition_dir in february_dirs
    ]
    assert types == ["double", "int64"]


def test_landing_avoids_sort_with_mixed_months_and_schemas(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "landed"))
    trips_df = generate_trips(spark, 1_200, 12)
    source_dfs = [
        trips_df,
        trips_df.withColumn("vendorid", col("vendorid").cast("int")),
    ]
    months = [f"2023-{month_number:02d}" for month_number in range(1, 13)]
    log_df = make_df(
        spark,
        "trip_files",
        [make_download_row(i, month, None) for i, month in enumerate(months)],
    )
    assert (
        collect_task_metrics(
            spark, tmp_path, lambda: landing.land_months(table, source_dfs, log_df)
        ).writer_memory_bytes
        == 0
    )
    for month in months:
        landed_months = [
            pq.read_table(partition_dir)["file_month"].to_pylist()
            for partition_dir in table.folders([month])
        ]
        assert landed_months == [[month] * 100] * 2


def test_landing_scans_input_once_and_skips_empty_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "landed"))
    months = ["2023-01", "2023-02", "2023-03"]
    input_rows = [
        make_trip(at=None, file_month=month)
        for month in ("2023-01", "2023-02", "2023-04", None)
    ] * 100
    trips_df = spark.read.parquet(
        write_parquet(tmp_path / "trips.parquet", TRIP_SCHEMA, input_rows)
    )
    log_df = make_df(
        spark,
        "trip_files",
        [make_download_row(i, month, None) for i, month in enumerate(months)],
    )
    assert collect_task_metrics(
        spark, tmp_path, lambda: landing.land_months(table, [trips_df], log_df)
    ).rows_read == len(input_rows)
    row_counts = [
        [
            pq.read_table(partition_dir).num_rows
            for partition_dir in table.folders([month])
        ]
        for month in months
    ]
    assert row_counts == [[100], [100], []]
    landing.land_months(table, [trips_df], log_df, "2023-03")
    assert table.folders(["2023-03"]) == []


@pytest.mark.parametrize(
    "open_files, passes",
    [("0", [1, 1, 1]), ("1", [1, 1, 1]), ("3", [2, 2, 1]), (None, [63, 3])],
)
def test_landing_avoids_sort_when_months_exceed_concurrent_writer_limit(
    spark, tmp_path, open_files, passes
):
    num_months = sum(passes)
    months = [f"{2018 + i // 12}-{1 + i % 12:02d}" for i in range(num_months)]
    table = StoredTable(spark, str(tmp_path / "landed"))
    trips_df = generate_trips(spark, 4 * num_months).withColumn(
        "file_month", lit(months)[col("vendorid") % num_months]
    )
    log_df = make_df(
        spark,
        "trip_files",
        [make_download_row(i, month, None) for i, month in enumerate(months)],
    )
    with session_settings(spark, {MAX_WRITERS_CONF: open_files} if open_files else {}):
        assert (
            collect_task_metrics(
                spark, tmp_path, lambda: landing.land_months(table, [trips_df], log_df)
            ).writer_memory_bytes
            == 0
        )
        assert spark.conf.get(MAX_WRITERS_CONF, None) == open_files
    # Spark's metrics omit the fallback sort triggered at the writer limit, so check that no write had that many months.
    assert (
        list(Counter(table.parts[month][0].split("/")[0] for month in months).values())
        == passes
    )
    for i, month in enumerate(months):
        (partition_dir,) = table.folders([month])
        partition_data = pq.read_table(partition_dir)
        assert partition_dir.endswith(f"/year={month[:4]}/month={month[5:]}")
        assert partition_data.column_names == trips_df.columns
        assert sorted(partition_data["vendorid"].to_pylist()) == list(
            range(i, 4 * num_months, num_months)
        )


def test_enrichment_partitions_by_day_sorts_by_cell_and_overwrites_table(
    spark, tmp_path
):
    write_lookup_csv(lookup(spark), str(tmp_path / "lookup"))
    may_path = write_parquet(
        tmp_path / "may.parquet",
        TRIP_SCHEMA,
        [
            make_trip(2, 1),
            make_trip(1, 2),
            make_trip(1, 3),
            make_trip(9),
            make_trip(264),
        ],
    )
    june_path = write_parquet(
        tmp_path / "june.parquet",
        NARROW_TRIP_SCHEMA,
        [make_trip(at=datetime(2023, 6, 1))],
    )
    table = enrichment.enrich_trip_files(
        spark, [may_path, june_path], str(tmp_path / "lookup"), str(tmp_path / "out")
    )
    assert [
        table.note[f"{step}_rows"] for step in ("raw", "clean", "enriched", "unmapped")
    ] == [6, 5, 4, 1]
    (partition_dir,) = table.folders(["2023-05-01"])
    assert partition_dir.endswith("/pickup_day=2023-05-01")
    partition_data = pq.read_table(partition_dir).to_pydict()
    assert list(
        zip(partition_data["h3_pickup_res8"], partition_data["h3_dropoff_res8"])
    ) == [
        (CELL_A, CELL_C),
        (CELL_A, CELL_B),
        (CELL_B, CELL_A),
    ]
    rerun_table = enrichment.enrich_trip_files(
        spark, [june_path], str(tmp_path / "lookup"), str(tmp_path / "out")
    )
    assert rerun_table.read().count() == 1


def test_enrichment_counts_daily_and_dropped_rows_in_one_pass(spark, tmp_path):
    raw_path, lookup_path, output_path = (
        str(tmp_path / name) for name in ("raw", "lookup", "out")
    )
    write_lookup_csv(lookup(spark), lookup_path)
    generate_trips(spark, 600_000).write.parquet(raw_path)
    metrics = collect_task_metrics(
        spark,
        tmp_path,
        lambda: enrichment.enrich_trip_files(
            spark, [raw_path], lookup_path, output_path
        ),
    )
    assert metrics.rows_read == pytest.approx(2 * 600_000, abs=100)
    assert metrics.writer_rows < 310_000
    assert StoredTable(spark, output_path).read().count() == 600_000


@pytest.mark.parametrize(
    "sent",
    [
        [],
        [{}, make_trip(at=None), make_trip(9)],
        [
            make_trip(),
            make_trip(),
            make_trip(None),
            make_trip(1, 9),
            make_trip(fare_amount=None),
            make_trip(264, at=datetime(1, 1, 1)),
            {},
        ],
    ],
)
def test_enrichment_reports_row_funnel_for_empty_null_and_duplicate_input(
    spark, tmp_path, sent
):
    write_lookup_csv(lookup(spark), str(tmp_path / "lookup"))
    raw_path = write_parquet(tmp_path / "raw.parquet", TRIP_SCHEMA, sent)
    table = enrichment.enrich_trip_files(
        spark, [raw_path], str(tmp_path / "lookup"), str(tmp_path / "out")
    )
    assert (
        table.note
        == quality.row_funnel(spark.read.parquet(raw_path), lookup(spark))
        .first()
        .asDict()
    )
    assert tuples(table.read().drop("pickup_day")) == tuples(
        enriched(spark, sent).drop("file_month")
    )


def test_redelivered_month_replaces_its_previous_contribution(
    spark, tmp_path, monkeypatch
):
    def merge_month(month: str, trips: list) -> None:
        monthly.merge_delivery(
            StoredTable(spark, str(tmp_path)),
            month,
            make_df(spark, TRIP_SCHEMA, trips),
            lookup(spark),
        )

    merge_month("2023-06", [make_trip(1, 3)])
    merge_month("2023-05", [make_trip(1, 2)] * 2)
    merge_month("2023-06", [make_trip(1, 1)])
    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(StoredTable, "commit", stop)
        merge_month("2023-07", [make_trip(2, 3)])
    merged_df = monthly.read_gap_table(StoredTable(spark, str(tmp_path)))
    assert tuples(merged_df) == [
        (CELL_A, 0, 0, 3, 1, -2, 2, "2023-06"),
        (CELL_B, 0, 0, 0, 2, 2, 1, "2023-05"),
    ]


def test_route_summaries_merge_across_separately_stored_months(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for month, routes in (
        ("2023-05", [(3, 3)]),
        ("2023-06", [(1, 2), (2, 1)]),
        ("2023-05", [(1, 2), (1, 2)]),
    ):
        monthly.store_route_summaries(
            table,
            enriched(spark, [make_trip(*route, file_month=month) for route in routes]),
        )
    assert tuples(profiles.estimate_distinct_routes(table.read())) == [
        ("2023-05", 2, 1, 1),
        ("2023-06", 2, 2, 2),
        ("all", 4, 2, 2),
    ]


def test_failed_data_test_skips_only_downstream_models(spark, tmp_path, monkeypatch):
    target = Warehouse(spark, str(tmp_path), "failing")
    target.publish(warehouse.ZONE_LOOKUP, lookup(spark))
    trips_df = enriched(spark, [make_trip()] * 500)

    target.publish(warehouse.ENRICHED_TRIPS, trips_df.withColumn("day_of_week", lit(7)))
    assert [
        (result.model, result.tests_failed)
        for result in warehouse.build_models(target)
        if result.built
    ] == [("staged_trips", 1)]

    target.publish(warehouse.ENRICHED_TRIPS, trips_df)
    monkeypatch.setitem(
        data_tests.MODEL_TESTS,
        "gap_cells",
        (data_tests.InRange("unmet_demand_rate", 0, 0.5),),
    )
    report_df = warehouse.build_report(target, warehouse.build_models(target))
    assert tuples(report_df.filter("row_count IS NULL"), "model") == [
        ("named_cells",),
        ("revenue_loss",),
    ]
    assert tuples(report_df.filter("tests_failed > 0"), "model") == [("gap_cells",)]
    assert tuples(target.table("gap_cells_failures"), "h3_cell", "failed_tests") == [
        (CELL_A, "unmet_demand_rate in_range")
    ]
    assert spark.catalog.getTable("failing.staged_trips").tableType == "VIEW"


def test_models_data_tests_and_report_scan_trips_once(spark, tmp_path, monkeypatch):
    target = Warehouse(spark, str(tmp_path), "one_pass")
    original_bucket_counts = gap.bucket_counts
    target.publish(warehouse.ZONE_LOOKUP, lookup(spark))
    target.publish(warehouse.ENRICHED_TRIPS, enriched(spark, [make_trip()] * 500))

    def count_then_corrupt_source(staged_df):
        """Compute the bucket counts, then corrupt the source files so that any later scan fails."""
        counts_df = original_bucket_counts(staged_df)
        for file in Path(target.stored(warehouse.ENRICHED_TRIPS).folder).glob(
            "*.parquet"
        ):
            file.write_text("no longer Parquet")
        return counts_df

    monkeypatch.setattr(gap, "bucket_counts", count_then_corrupt_source)
    row_counts = dict(
        tuples(
            warehouse.build_report(target, warehouse.build_models(target)),
            "model",
            "row_count",
        )
    )
    assert (
        row_counts["staged_trips"],
        row_counts["gap_buckets"],
        row_counts["revenue_loss"],
    ) == (500, 2, 1)


def test_full_refresh_matches_sql_marts_on_derived_lookup_and_streets(
    spark, data_dir, tmp_path
):
    pq.write_table(
        run_sql(data_dir, sql.build_statement("zone_cell_lookup")),
        tmp_path / "zone_lookup.parquet",
    )
    street_lines_df = streets.street_extraction(spark, data_dir).selectExpr(
        "osm_id AS row_pos", "osm_id", "highway", "unhex(wkb_hex) AS geom_wkb"
    )
    pq.write_table(street_lines_df.toArrow(), tmp_path / "street_lines.parquet")
    for name in ("trips.parquet", "trips_legacy.parquet"):
        (tmp_path / name).symlink_to(Path(data_dir) / name)
    road_counts_sql = f"SELECT h3_cell, road_segment_count FROM ({sql.build_statement('road_density_update')})"
    expected = run_sql(
        str(tmp_path),
        f"FROM ({sql.build_statement('revenue_loss')}) JOIN ({road_counts_sql}) USING (h3_cell)",
    )
    serving_df = marts.full_refresh(spark, data_dir)
    assert_same_rows(serving_df, expected.select(serving_df.columns))


def test_interrupted_refresh_resumes_without_rerunning_completed_stages(
    spark, small_data_dir, tmp_path, monkeypatch
):
    outputs = [
        "zone_lookup_csv",
        "streets",
        "enriched_trips",
        "tested_marts",
        "serving_cells",
    ]
    original_commit = StoredTable.commit

    def run_refresh(database: str, run_id: str = "first"):
        """Run a full refresh. A new database name simulates the empty catalog of a new session."""
        return refresh.FullRefresh(
            Warehouse(spark, str(tmp_path), database), small_data_dir, run_id
        ).run()

    def make_failing_commit(pending_outputs: tuple[str, ...]):
        """Return a commit stub that fails for every pending output, since a crash also aborts concurrent stages."""

        def commit_or_fail(table, *args, **kwargs):
            return (
                stop()
                if table.path.endswith(pending_outputs)
                else original_commit(table, *args, **kwargs)
            )

        return commit_or_fail

    for num_completed, output in enumerate(outputs):
        with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
            patched.setattr(
                StoredTable,
                "commit",
                make_failing_commit(tuple(outputs[num_completed:])),
            )
            run_refresh(f"before_{output}")
        assert [
            name for name in outputs if StoredTable(spark, str(tmp_path / name)).exists
        ] == outputs[:num_completed]
    resumed_rows = tuples(run_refresh("resumed"))
    assert [
        len(list((tmp_path / output / "_commits").glob("0*.json")))
        for output in outputs
    ] == [1] * len(outputs)
    assert resumed_rows and resumed_rows == tuples(run_refresh("finished")) == tuples(
        run_refresh("finished", "second")
    )

    monkeypatch.setitem(
        data_tests.MODEL_TESTS,
        "staged_trips",
        (data_tests.InRange("hour_of_day", 0, 1),),
    )
    with pytest.raises(warehouse.DataTestFailure):
        run_refresh("finished", "third")
    assert StoredTable(spark, str(tmp_path / "serving_cells")).note == {
        "run_id": "second"
    }
