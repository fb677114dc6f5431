"""Tests for streaming jobs restarted after each delivery, with late, duplicate and replayed input."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.builders import (
    CELL_A,
    MONDAY,
    NARROW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    SimulatedJobFailure,
    enriched,
    lookup,
    stop,
    make_trip,
    tuples,
    write_parquet,
)
from tests.compare import assert_same_rows
from tests.costs import MAX_WRITERS_CONF, collect_task_metrics, generate_trips
from tripgap.operators import timing
from tripgap.runtime import session_settings
from tripgap.settings import GapRules
from tripgap.sources.stored import StoredTable
from tripgap.streaming import ingest, monitors
from tripgap.streaming import trips as trip_streams
from tripgap.streaming.runner import StreamJob


class TripStreamSource:
    """File source that writes trips to one input directory, alternating between two schemas."""

    def __init__(self, spark, folder: Path):
        self.job = StreamJob(spark, str(folder / "job"), files_per_batch=1)
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.locations = [str(self.inbox)]
        self.sent, self.files = [], 0

    def send(self, trips: list[dict]) -> None:
        self.sent += trips
        self.files += 1
        for schema_index, schema in enumerate((TRIP_SCHEMA, NARROW_TRIP_SCHEMA)):
            staging_path = Path(
                write_parquet(self.inbox / ".draft", schema, trips[schema_index::2])
            )
            staging_path.rename(self.inbox / f"{self.files} [{schema_index}].parquet")

    def lose_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just before the batch completes."""
        last_batch_id = self.job.finished_batches()[-1]
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            Path(self.job.checkpoint, "commits", name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return TripStreamSource(spark, tmp_path)


def hour(offset: int) -> datetime:
    return MONDAY + timedelta(hours=offset)


def test_enriches_each_trip_exactly_once(spark, feed):
    assert (
        trip_streams.enrich_new_trips(feed.job, feed.locations, lookup(spark)).count()
        == 0
    )
    for trips in (
        [make_trip(), make_trip(), make_trip(264)],
        [make_trip(at=datetime(2009, 1, 1)), make_trip()],
    ):
        feed.send(trips)
        trip_streams.enrich_new_trips(feed.job, feed.locations, lookup(spark))
        feed.lose_last_commit()
    stored_df = trip_streams.enrich_new_trips(feed.job, feed.locations, lookup(spark))
    assert_same_rows(
        stored_df.drop("pickup_day"), enriched(spark, feed.sent).drop("file_month")
    )
    assert Path(feed.job.folder, "enriched_trips", "pickup_day=2009-01-01").is_dir()
    assert len(feed.job.finished_batches()) == 4


@pytest.mark.parametrize("committed", [False, True])
def test_ingestion_failure_does_not_lose_or_duplicate_rows(
    spark, feed, monkeypatch, committed
):
    original_commit = StoredTable.commit
    feed.send([make_trip()] * 5)
    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(
            StoredTable,
            "commit",
            lambda *args: stop(committed and original_commit(*args)),
        )
        feed.job.read_trips(feed.locations)
    assert (
        trip_streams.enrich_new_trips(feed.job, feed.locations, lookup(spark)).count()
        == 5
    )


def test_deduplicates_across_schemas_and_restarts(spark, feed):
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    records = [
        make_trip(tip_amount=math.nan, extra=0.0),
        make_trip(at=None),
        make_trip(at=dst_gap_time),
        make_trip(at=dst_gap_time + timedelta(hours=1)),
        make_trip(at=dst_gap_time + timedelta(microseconds=1)),
        *[make_trip(store_and_fwd_flag=flag) for flag in (None, "null", "", "N ")],
    ]
    feed.send(records * 2)
    assert trip_streams.append_distinct_trips(feed.job, feed.locations).count() == len(
        records
    )
    feed.lose_last_commit()
    feed.send(
        [
            *records[::-1],
            make_trip(tip_amount=-math.nan, extra=-0.0, file_month="2024-01"),
            make_trip(fare_amount=-10.0),
        ]
    )
    assert (
        trip_streams.append_distinct_trips(feed.job, feed.locations).count()
        == len(records) + 1
    )


def test_heavily_duplicated_record_reaches_stream_once(spark, feed):
    feed.send([make_trip(vendorid=i if i % 3 else -1) for i in range(6_000)])
    job = StreamJob(spark, feed.job.folder)
    assert trip_streams.append_distinct_trips(job, feed.locations).count() == 4_001
    assert (
        spark.read.parquet(f"{job.folder}/intake/ready").filter("vendorid < 0").count()
        == 1
    )


def test_deduplication_within_delivery_does_not_shuffle_unique_records(
    spark, feed, tmp_path
):
    trips_df = generate_trips(spark, 40_000).drop("file_month")
    trips_df.union(trips_df.filter("vendorid % 100 = 0")).write.mode("append").parquet(
        str(feed.inbox)
    )
    job = StreamJob(spark, feed.job.folder)
    metrics = collect_task_metrics(
        spark, tmp_path, lambda: job.read_trips(feed.locations, distinct=True)
    )
    assert metrics.shuffled_bytes < 18 * 40_000
    assert_same_rows(spark.read.parquet(f"{job.folder}/intake/ready"), trips_df)


@pytest.mark.parametrize("settings, scans", [({}, 2), ({MAX_WRITERS_CONF: "0"}, 3)])
def test_separates_duplicates_in_one_scan_unless_sort_is_required(
    spark, feed, tmp_path, settings, scans
):
    trips_df = generate_trips(spark, 10_000).drop("file_month")
    trips_df.union(trips_df.filter("vendorid % 100 = 0")).write.mode("append").parquet(
        str(feed.inbox)
    )
    job = StreamJob(spark, feed.job.folder)
    with session_settings(spark, settings):
        metrics = collect_task_metrics(
            spark, tmp_path, lambda: job.read_trips(feed.locations, distinct=True)
        )
    assert metrics.rows_read == pytest.approx(scans * 10_100, abs=300)
    assert_same_rows(spark.read.parquet(f"{job.folder}/intake/ready"), trips_df)


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_ingests_empty_unique_and_fully_duplicated_files(spark, feed, copies):
    records = [
        make_trip(),
        make_trip(at=None),
        make_trip(extra=1.0),
        make_trip(mta_tax=1.0),
        {},
    ]
    input_path = write_parquet(
        feed.inbox / "trips.parquet", TRIP_SCHEMA, records * copies
    )
    feed.job.read_trips(feed.locations, distinct=True)
    expected_df = spark.read.parquet(input_path).drop("file_month").distinct()
    assert tuples(
        spark.read.schema(expected_df.schema).parquet(f"{feed.job.folder}/intake/ready")
    ) == tuples(expected_df)


@pytest.mark.parametrize("committed", [False, True])
def test_deduplicated_rows_are_emitted_once_after_failure(
    spark, feed, monkeypatch, committed
):
    original_commit = StoredTable.commit
    write_parquet(
        feed.inbox / "trips.parquet",
        TRIP_SCHEMA,
        [make_trip(vendorid=vendor_id) for vendor_id in (1, 2, 2)],
    )
    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(
            StoredTable,
            "commit",
            lambda *args: stop(committed and original_commit(*args)),
        )
        feed.job.read_trips(feed.locations, distinct=True)
    feed.job.read_trips(feed.locations, distinct=True)
    assert tuples(
        spark.read.parquet(f"{feed.job.folder}/intake/ready"), "vendorid"
    ) == [(1,), (2,)]


def test_stream_shuffles_records_once_without_digests(spark, feed, tmp_path):
    trips_df = generate_trips(spark, 20_000).drop("file_month")
    trips_df.write.mode("append").parquet(str(feed.inbox))
    job = StreamJob(spark, feed.job.folder)
    job.read_trips(feed.locations, distinct=True)
    baseline_metrics = collect_task_metrics(
        spark,
        tmp_path,
        lambda: trips_df.repartition("vendorid").write.parquet(str(tmp_path / "plain")),
    )
    stream_metrics = collect_task_metrics(
        spark, tmp_path, lambda: trip_streams.append_distinct_trips(job, feed.locations)
    )
    assert stream_metrics.shuffled_bytes < baseline_metrics.shuffled_bytes + 4 * 20_000


def test_deduplicates_after_restart_with_different_shuffle_partitions(spark, feed):
    records = [
        make_trip(at=None),
        *[make_trip(vendorid=vendor_id) for vendor_id in (None, *range(30))],
    ]
    for num_partitions in (3, 5):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        feed.send(records)
        stored_df = trip_streams.append_distinct_trips(
            StreamJob(session, feed.job.folder), feed.locations
        )
        assert stored_df.count() == len(records)


@pytest.mark.parametrize("hourly", [False, True])
def test_uses_rocksdb_state_store_without_changing_session_config(spark, feed, hourly):
    feed.send([make_trip()])
    if hourly:
        monitors.follow_hourly_gap(feed.job, feed.locations, lookup(spark))
    else:
        trip_streams.append_distinct_trips(feed.job, feed.locations)
    assert "RocksDB" in Path(feed.job.checkpoint, "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_cell_is_published_at_min_demand_and_updated_as_supply_arrives(
    spark, feed, monkeypatch
):
    def run_monitor() -> list:
        published_df = monitors.maintain_revenue_loss(
            feed.job, feed.locations, lookup(spark), rules=GapRules(min_demand=4)
        )
        return tuples(
            published_df,
            "zone_name",
            "total_demand_trips",
            "zone_status",
            "estimated_revenue_loss_usd",
        )

    feed.send([make_trip(1, 2)] * 3)
    assert run_monitor() == []
    feed.send([make_trip(1, 2), *[make_trip(2, 2)] * 4])
    assert run_monitor() == [
        ("Alder", 4, "UNDERSUPPLIED", 74.0),
        ("Birch", 4, "OVERSUPPLIED", 0.0),
    ]
    feed.send([make_trip(3, 1)] * 3)
    feed.send([make_trip(1, 1)] * 6)
    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(StoredTable, "commit", stop)
        run_monitor()
    feed.lose_last_commit()
    assert (
        run_monitor()
        == run_monitor()
        == [("Alder", 10, "BALANCED", 0.0), ("Birch", 4, "OVERSUPPLIED", 0.0)]
    )


def test_late_trip_rewrites_only_its_month_partition(spark, feed):
    old_pickup_time = datetime(2009, 1, 31, 23, 55)
    feed.send(
        [make_trip(), make_trip(at=old_pickup_time), make_trip(at=datetime(2031, 1, 1))]
    )
    monitors.follow_hourly_gap(feed.job, feed.locations, lookup(spark))
    partitions_before = feed.job.table(monitors.HOURLY_GAP).parts
    feed.send([make_trip(1, 3, old_pickup_time, 60)])
    hourly_gap_df = monitors.follow_hourly_gap(feed.job, feed.locations, lookup(spark))
    assert_same_rows(
        hourly_gap_df,
        timing.add_hourly_gap(timing.count_by_hour(enriched(spark, feed.sent))),
    )
    partitions_after = feed.job.table(monitors.HOURLY_GAP).parts
    assert [
        month
        for month in partitions_after
        if partitions_after[month] != partitions_before[month]
    ] == ["2009-01"]


def test_late_trips_create_merge_split_and_retract_alerts(spark, feed):
    def send_and_get_alerts(
        departure_hours: list[int], arrival_hours: list[int]
    ) -> list:
        feed.send(
            [make_trip(1, 2, hour(n)) for n in departure_hours]
            + [make_trip(2, 1, hour(n)) for n in arrival_hours]
        )
        alerts_df = monitors.maintain_shortage_alerts(
            feed.job, feed.locations, lookup(spark)
        )
        return [
            (cell, (start - MONDAY) // timedelta(hours=1), hours)
            for cell, start, _, hours, _ in tuples(alerts_df)
        ]

    assert send_and_get_alerts([-30, -29, -28, -2, -1, 2, 3, 4], []) == [
        (CELL_A, -30, 3),
        (CELL_A, 2, 3),
    ]
    assert send_and_get_alerts([0], []) == [
        (CELL_A, -30, 3),
        (CELL_A, -2, 3),
        (CELL_A, 2, 3),
    ]
    assert send_and_get_alerts([1, 5], []) == [(CELL_A, -30, 3), (CELL_A, -2, 8)]
    assert send_and_get_alerts([], [2]) == [
        (CELL_A, -30, 3),
        (CELL_A, -2, 4),
        (CELL_A, 3, 3),
    ]
    assert send_and_get_alerts([], [-29, 0, 4]) == []


def test_alerts_are_independent_of_arrival_order(spark, feed):
    rng = np.random.default_rng(5)
    for first_hour in (0, 30, -20, 45):
        routes = (
            rng.choice([1, 1, 1, 2, 3], 150).tolist(),
            rng.choice([1, 2, 3], 150).tolist(),
        )
        feed.send(
            [
                make_trip(*route, hour(first_hour + int(rng.integers(40))))
                for route in zip(*routes)
            ]
        )
        alerts_df = monitors.maintain_shortage_alerts(
            feed.job, feed.locations, lookup(spark)
        )
    assert_same_rows(
        alerts_df,
        timing.build_shortage_alerts(
            timing.add_hourly_gap(timing.count_by_hour(enriched(spark, feed.sent)))
        ),
    )


def test_stream_publishes_results_while_running(spark, feed):
    job = StreamJob(spark, feed.job.folder, interval_s=1)
    feed.send([make_trip()] * 2)

    def wait_for_demand(expected_trips: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            (table := job.table(monitors.HOURLY_GAP)).exists
            and tuples(table.read(), "demand_trips")[-1:] == [(expected_trips,)]
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            monitors.follow_hourly_gap, job, feed.locations, lookup(spark)
        )
        try:
            wait_for_demand(2)
            feed.send([make_trip()] * 3)
            wait_for_demand(5)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().count() == 2


def test_months_are_ingested_once_regardless_of_order_and_layout(spark, tmp_path):
    inbox = tmp_path / "2020-01" / "in box"
    job = StreamJob(spark, str(tmp_path / "job"), files_per_batch=2)

    def ingest_and_count() -> list:
        return tuples(
            ingest.summarize_months(ingest.ingest_months(job, str(inbox))),
            "file_month",
            "trip_rows",
            "rows_with_passengers",
        )

    inbox.mkdir(parents=True)
    assert ingest_and_count() == []
    write_parquet(
        inbox / "trips_2023-03.parquet",
        NARROW_TRIP_SCHEMA,
        [make_trip(), make_trip(), make_trip(passenger_count=None)],
    )
    write_parquet(
        inbox / "year=2023/month=02/a.parquet", NARROW_TRIP_SCHEMA, [make_trip()]
    )
    write_parquet(inbox / "undated.parquet", TRIP_SCHEMA, [make_trip()])
    assert ingest_and_count() == [("2023-02", 1, 1), ("2023-03", 3, 2)]
    march_paths = job.table("raw_trips").folders(["2023-03"])

    write_parquet(
        inbox / "trips_2023-01.parquet",
        TRIP_SCHEMA,
        [make_trip(passenger_count=math.nan)],
    )
    write_parquet(
        inbox / "year=2023/month=02/b.parquet", NARROW_TRIP_SCHEMA, [make_trip()]
    )
    expected = [("2023-01", 1, 0), ("2023-02", 2, 2), ("2023-03", 3, 2)]
    assert ingest_and_count() == expected
    write_parquet(
        inbox / "again/trips_2023-01.parquet",
        TRIP_SCHEMA,
        [make_trip(passenger_count=math.nan)],
    )
    assert ingest_and_count() == ingest_and_count() == expected

    table = job.table("raw_trips")
    assert table.folders(["2023-03"]) == march_paths and march_paths[0].endswith(
        "year=2023/month=03"
    )
    january_row = table.read(["2023-01"]).first()
    assert (
        january_row.source_file.endswith("again/trips_2023-01.parquet")
        and january_row.ingested_at is not None
    )


def test_truncated_file_is_skipped_without_affecting_any_month(spark, tmp_path, caplog):
    inbox = tmp_path / "inbox"
    job = StreamJob(spark, str(tmp_path / "job"))

    def ingest_and_count() -> list:
        return tuples(
            ingest.summarize_months(ingest.ingest_months(job, str(inbox))),
            "file_month",
            "trip_rows",
        )

    file_bytes = Path(
        write_parquet(inbox / "trips_2023-01.parquet", TRIP_SCHEMA, [make_trip()])
    ).read_bytes()
    assert ingest_and_count() == [("2023-01", 1)]
    # Synthetic corruption: a truncated second download.
    (inbox / "second_2023-01.parquet").write_bytes(file_bytes[:-100])
    write_parquet(inbox / "trips_2023-02.parquet", TRIP_SCHEMA, [make_trip()] * 2)
    assert ingest_and_count() == [("2023-01", 1), ("2023-02", 2)]
    assert "second_2023-01.parquet is not readable" in caplog.text
    write_parquet(inbox / "third_2023-01.parquet", TRIP_SCHEMA, [make_trip()] * 3)
    assert ingest_and_count() == [("2023-01", 3), ("2023-02", 2)]


def test_monthly_part_files_form_one_delivery_regardless_of_naming(
    spark, tmp_path, caplog
):
    inbox = tmp_path / "inbox"
    job = StreamJob(spark, str(tmp_path / "job"))
    for part, schema in enumerate((TRIP_SCHEMA, NARROW_TRIP_SCHEMA, TRIP_SCHEMA)):
        write_parquet(
            inbox / f"year=2023/month=02/trips_2023-02_part{part}.parquet",
            schema,
            [make_trip()] * 100,
        )
        write_parquet(
            inbox / f"2023-03/exported_2023-04-0{part + 1}.parquet",
            schema,
            [make_trip()] * 10,
        )
        write_parquet(
            inbox / f"2023-06-30/trips_2023-05_part{part}.parquet",
            schema,
            [make_trip()],
        )
    summary_df = ingest.summarize_months(ingest.ingest_months(job, str(inbox)))
    assert tuples(summary_df, "file_month", "trip_rows") == [
        ("2023-02", 300),
        ("2023-03", 30),
        ("2023-05", 3),
    ]
    assert "superseded" not in caplog.text
    write_parquet(inbox / "again_2023-03.parquet", TRIP_SCHEMA, [make_trip()])
    assert ingest.ingest_months(job, str(inbox)).count() == 304
    assert "2023-03 is superseded by again_2023-03.parquet" in caplog.text


def test_file_corrected_in_place_overwrites_only_its_month(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    job = StreamJob(spark, str(tmp_path / "job"))
    january_file = inbox / "trips_2023-01.parquet"

    def ingest_and_get_tips() -> list:
        return tuples(ingest.ingest_months(job, str(inbox)), "file_month", "tip_amount")

    write_parquet(
        january_file,
        TRIP_SCHEMA,
        [make_trip(tip_amount=1.0), make_trip(tip_amount=math.nan)],
    )
    write_parquet(
        inbox / "trips_2023-02.parquet", TRIP_SCHEMA, [make_trip(tip_amount=9.0)]
    )
    assert len(ingest_and_get_tips()) == 3
    february_paths = job.table(ingest.RAW_TRIPS).folders(["2023-02"])
    write_parquet(january_file, TRIP_SCHEMA, [make_trip(tip_amount=2.0)])
    file_size = january_file.stat().st_size
    assert ingest_and_get_tips() == [("2023-01", 2.0), ("2023-02", 9.0)]

    write_parquet(january_file, TRIP_SCHEMA, [make_trip(tip_amount=3.0)])
    assert january_file.stat().st_size == file_size
    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(StoredTable, "commit", stop)
        ingest_and_get_tips()
    assert tuples(job.table(ingest.RAW_TRIPS).read(["2023-01"]), "tip_amount") == [
        (2.0,)
    ]
    assert (
        ingest_and_get_tips()
        == ingest_and_get_tips()
        == [("2023-01", 3.0), ("2023-02", 9.0)]
    )
    assert job.table(ingest.RAW_TRIPS).folders(["2023-02"]) == february_paths
    assert tuples(ingest.summarize_corrections(job)) == [
        ("2023-01", 3, 2, 1, 1, 1),
        ("2023-02", 1, 1, 1, 1, 1),
    ]
