"""Tests for size checks and schema drift detection on downloaded trip files."""

from tests.builders import (
    NARROW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    make_download_row,
    make_df,
    make_trip,
    tuples,
    write_parquet,
)
from tripgap.operators import downloads
from tripgap.sources.footers import build_download_log


def make_edge_case_log(spark):
    rows = [
        make_download_row(1, "2022-12", None),
        make_download_row(
            3, "2023-01", [("a", "text"), ("b", None), (None, "int"), ("a", "int")]
        ),
        make_download_row(
            2,
            "2023-01",
            [("b", None), ("a", "int"), (None, "text"), ("c", "int"), ("d", None)],
            day=2,
        ),
        make_download_row(4, "2023-02", [("A", "text"), ("b", "int")]),
        make_download_row(5, "2023-03", []),
    ]
    return make_df(spark, "trip_files", rows)


def test_drift_by_name_uses_last_duplicate_column_and_is_case_sensitive(spark):
    assert tuples(
        downloads.drift_by_name(make_edge_case_log(spark)).drop("file_month")
    ) == [
        (2, "c", "ADDED", None, "int"),
        (2, "d", "ADDED", None, None),
        (4, "A", "ADDED", None, "text"),
        (4, "a", "MISSING", "int", None),
        (4, "b", "TYPE_CHANGED", None, "int"),
        (5, "a", "MISSING", "int", None),
        (5, "b", "MISSING", None, None),
    ]


def test_drift_by_position_ignores_names_and_extra_columns(spark):
    assert tuples(
        downloads.drift_by_position(make_edge_case_log(spark)).drop("file_month")
    ) == [
        (1, "UNREADABLE", 0, None, None, None),
        (2, "TYPE_CHANGED", 1, "a", "text", None),
        (2, "TYPE_CHANGED", 2, "b", None, "int"),
        (2, "TYPE_CHANGED", 3, None, "int", "text"),
        (4, "TYPE_CHANGED", 2, "b", None, "int"),
    ]


def test_unreadable_files_are_reported_without_baseline_schema(spark):
    log_df = make_df(spark, "trip_files", [make_download_row(1, "2023-01", None)])
    assert tuples(downloads.drift_by_position(log_df), "finding") == [("UNREADABLE",)]
    assert downloads.drift_by_name(log_df).isEmpty()


def test_monthly_summary_selects_latest_valid_download(spark):
    rows = [
        make_download_row(1, "2023-01", None, day=2),
        make_download_row(2, "2023-01", None, day=2),
        make_download_row(3, "2023-01", None),
    ]
    rows += [
        make_download_row(4, "2023-01", None, 9_999_999, day=3),
        make_download_row(5, "2023-02", None, None),
    ]
    assert tuples(
        downloads.summarize_monthly_downloads(make_df(spark, "trip_files", rows))
    ) == [
        ("2023-01", 4, 1, 2),
        ("2023-02", 1, 1, None),
    ]


def test_audits_directory_from_parquet_footers(spark, tmp_path):
    download_dir = tmp_path / "with space"
    write_parquet(download_dir / "trips_2023-01.parquet", TRIP_SCHEMA, [make_trip()])
    write_parquet(
        download_dir / "year=2023/month=02/part.parquet",
        NARROW_TRIP_SCHEMA,
        [make_trip()],
    )
    # Simulate a truncated download.
    (download_dir / "trips_2023-03.parquet").write_bytes(b"PAR1 and no footer")
    log_df = build_download_log(spark, str(download_dir))
    assert tuples(
        downloads.drift_by_name(log_df), "file_month", "col_name", "drift"
    ) == [
        ("2023-02", "Airport_fee", "ADDED"),
        ("2023-02", "VendorID", "ADDED"),
        ("2023-02", "airport_fee", "MISSING"),
        ("2023-02", "passenger_count", "TYPE_CHANGED"),
        ("2023-02", "vendorid", "MISSING"),
    ]
    by_position = tuples(
        downloads.drift_by_position(log_df), "file_month", "col_pos", "file_type"
    )
    assert by_position == [
        ("2023-02", 1, "int32"),
        ("2023-02", 4, "int64"),
        ("2023-03", 0, None),
    ]
    assert tuples(
        downloads.find_undersized_downloads(log_df, min_bytes=100), "file_name"
    ) == [("trips_2023-03.parquet",)]
