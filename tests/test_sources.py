"""Tests that readers handle schema drift across files without dropping or misaligning values."""

import pytest

from tests.builders import (
    CELL_A,
    NARROW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    make_trip,
    tuples,
    write_parquet,
)
from tripgap.sources.lookup_csv import read_lookup_csv
from tripgap.sources.trip_files import (
    MonthRange,
    read_trip_files,
    read_trips_by_schema,
    read_trip_months,
)

SCHEMA_WITHOUT_FEE = TRIP_SCHEMA.replace(", airport_fee double", "")
REVERSED_SCHEMA = ", ".join(reversed(NARROW_TRIP_SCHEMA.upper().split(", ")))


def test_preserves_column_missing_from_first_file(spark, tmp_path):
    write_parquet(
        tmp_path / "year=2023/month=01/a.parquet", SCHEMA_WITHOUT_FEE, [make_trip()]
    )
    write_parquet(
        tmp_path / "year=2023/month=02/a.parquet",
        TRIP_SCHEMA,
        [make_trip(airport_fee=1.25)],
    )
    assert tuples(read_trip_files(spark, [str(tmp_path)]), "airport_fee") == [
        (1.25,),
        (None,),
    ]


def test_reads_mixed_schemas_within_partition_with_one_scan_per_schema(spark, tmp_path):
    schemas = [TRIP_SCHEMA, NARROW_TRIP_SCHEMA, TRIP_SCHEMA, REVERSED_SCHEMA]
    for i, schema in enumerate(schemas):
        row = make_trip(
            passenger_count=i + (0.5 if schema is TRIP_SCHEMA else 0),
            airport_fee=float(i),
        )
        write_parquet(
            tmp_path / f"year=2023/month=0{1 + i // 3}/part {{{i}}}.parquet",
            schema,
            [row],
        )
    trips_df = read_trip_files(spark, [str(tmp_path)])
    assert tuples(trips_df, "passenger_count", "airport_fee") == [
        (0.5, 0.0),
        (1.0, 1.0),
        (2.5, 2.0),
        (3.0, 3.0),
    ]
    assert len(read_trips_by_schema(spark, [str(tmp_path)])) == 3


def test_reads_only_partitions_in_month_range(spark, tmp_path):
    write_parquet(tmp_path / "year=2022/month=12/a.parquet", TRIP_SCHEMA, [make_trip()])
    write_parquet(
        tmp_path / "year=2023/month=1/a.parquet", NARROW_TRIP_SCHEMA, [make_trip()]
    )
    (tmp_path / "year=2023/month=02").mkdir()
    (tmp_path / "year=2023/month=02/a.parquet").write_text("Made-up damage.")
    trips_df = read_trip_months(spark, str(tmp_path), MonthRange("2022-11", "2023-01"))
    assert tuples(trips_df, "file_month") == [("2022-12",), ("2023-01",)]
    assert read_trip_months(spark, str(tmp_path), MonthRange("2024-01")).count() == 0
    with pytest.raises(FileNotFoundError):
        read_trip_months(spark, str(tmp_path / "mistyped"))


def read_lookup_from_texts(spark, directory, *texts: str):
    for i, text in enumerate(texts):
        (directory / f"{i}.csv").write_text(text)
    return read_lookup_csv(spark, str(directory))


def test_lookup_columns_are_resolved_by_name(spark, tmp_path):
    lookup_df = read_lookup_from_texts(
        spark, tmp_path, f"Borough,note.1, H3_RES8,Location_ID\nNorth,x,{CELL_A},7\n"
    )
    assert lookup_df.first().asDict() == {
        "location_id": 7,
        "h3_res8": CELL_A,
        "borough": "North",
    }


@pytest.mark.parametrize(
    "texts, message",
    [
        (["location_id,borough\n7,North\n"], "lacks the column h3_res8"),
        (
            [
                "location_id,h3_res8,borough\n7,a,North\n",
                "location_id,borough,h3_res8\n8,South,b\n",
            ],
            "header",
        ),
    ],
)
def test_rejects_lookup_with_missing_h3_column_or_mismatched_headers(
    spark, tmp_path, texts, message
):
    with pytest.raises(Exception, match=message):
        read_lookup_from_texts(spark, tmp_path, *texts).collect()
