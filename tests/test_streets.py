"""Tests for building, storing and merging street lines."""

import json
import math
from datetime import date
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import make_df, make_street_row, tuples, make_wkb
from tests.compare import assert_same_rows, run_sql
from tripgap.functions.wkb import decode_line, encode_line
from tripgap.jobs import streets as jobs
from tripgap.operators import cropping, streets
from tripgap.plans import sql
from tripgap.plans import streets as queries
from tripgap.sources.geoparquet import read_geoparquet
from tripgap.sources.stored import StoredTable

LINE = [(-74.0, 40.7), (-73.9, 40.8)]
OTHER_LINE = [(-74.0, 40.7), (-73.9, 40.8), (-73.9, 40.8)]
FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.tuples(FINITE_FLOATS, FINITE_FLOATS), min_size=2),
            st.sampled_from("<>"),
        ),
        min_size=20,
    )
)
def test_wkb_round_trip_in_both_byte_orders(spark, lines):
    encoded_df = make_df(
        spark,
        "number int, wkb binary",
        [(i, make_wkb(*line)) for i, line in enumerate(lines)],
    )
    decoded_df = encoded_df.withColumn("points", decode_line(col("wkb"))).withColumn(
        "wkb", encode_line(col("points"))
    )
    assert tuples(decoded_df) == [
        (i, make_wkb(points), points) for i, (points, _) in enumerate(lines)
    ]


def test_invalid_linestrings_decode_to_null_and_are_dropped(spark):
    # Synthetic corruption: truncation, trailing bytes, wrong geometry type or byte order mark, huge point count, non-finite coordinates.
    invalid_wkbs = [
        None,
        b"",
        b"\x01\x02",
        make_wkb(LINE)[:-1],
        make_wkb(LINE) + b"\0",
        make_wkb(LINE[:1]),
        make_wkb([]),
        make_wkb(LINE, kind=1),
    ]
    invalid_wkbs += [
        make_wkb(LINE, kind=1002),
        b"\x02" + make_wkb(LINE, ">")[1:],
        make_wkb(LINE)[:5] + b"\x02\0\0\xf0" + make_wkb(LINE)[9:],
    ]
    invalid_wkbs += [
        make_wkb([(0, 0), (math.nan, 1)]),
        make_wkb([(0, -math.inf), (1, 1)], ">"),
    ]
    rows = [
        make_street_row(i, i, wkb)
        for i, wkb in enumerate([*invalid_wkbs, make_wkb(LINE, ">")])
    ]
    lines_df = make_df(spark, "street_lines", rows).coalesce(1)
    assert tuples(streets.decode_lines(lines_df), "points") == [(LINE,)] + [
        (None,)
    ] * len(invalid_wkbs)
    assert tuples(streets.loaded_streets(lines_df), "points") == [(LINE,)]
    assert streets.filter_valid_lines(
        make_df(spark, "street_lines", rows[:-1])
    ).isEmpty()


def test_rejected_rows_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic bad records, one rejection reason per row.
    wkb_by_reason = {
        "superseded": make_wkb(OTHER_LINE),
        "missing": None,
        "cut_short": make_wkb(LINE, ">")[:-1],
        "surplus_bytes": make_wkb(LINE) + b"\0",
        "not_a_line": make_wkb(LINE, kind=1),
        "too_few_points": make_wkb(LINE[:1]),
        "not_finite": make_wkb([*LINE * 1_000, (0, math.inf)]),
    }
    lines_df = make_df(
        spark,
        "street_lines",
        [
            make_street_row(n, 1, line)
            for n, line in enumerate([LINE, *wkb_by_reason.values()])
        ],
    )
    quarantined_df = jobs.quarantine_lines(StoredTable(spark, str(tmp_path)), lines_df)
    assert dict(tuples(quarantined_df, "reason", "geom_wkb")) == wkb_by_reason


def test_loaded_and_quarantined_rows_account_for_all_input_rows(spark, data_dir):
    rejected_rows_sql = f"SELECT row_pos FROM street_lines EXCEPT SELECT row_pos FROM ({sql.build_statement('loaded_streets')})"
    assert_same_rows(
        queries.street_line_quarantine(spark, data_dir).select("row_pos"),
        run_sql(data_dir, rejected_rows_sql),
    )


def test_ways_are_extracted_as_complete_lines_or_skipped(spark):
    node_coords = {
        1: LINE[0],
        2: LINE[0],
        3: LINE[1],
        4: (-75.0, 40.0),
        5: (-74.26, 40.49),
        6: (-74.27, 41.0),
        7: (-73.0, 41.0),
    }
    nodes_by_way = {
        1: [1, 2, 3, 3, 1],
        2: [4, 5],
        3: [4, 7],
        4: [4, 6],
        5: [1, 2],
        6: [1, 99, 3],
        7: [],
    }
    ways = [(way, {"highway": "trunk_link"}) for way in nodes_by_way]
    for way, tags in enumerate(
        [None, {}, {"highway": "Trunk"}, {"highway": "trunk "}, {"highway": "footway"}],
        start=10,
    ):
        ways.append((way, tags))
        nodes_by_way[way] = [1, 3]
    way_nodes = [
        (way, position, node)
        for way, node_ids in nodes_by_way.items()
        for position, node in enumerate(node_ids)
    ][::-1]
    nodes = [(node, *coords) for node, coords in node_coords.items()]
    streets_df = streets.extract_streets(
        make_df(spark, "map_ways", ways),
        make_df(spark, "way_nodes", way_nodes),
        make_df(spark, "map_nodes", nodes),
    )
    assert tuples(streets_df, "osm_id", "points") == [
        (1, [*LINE, LINE[0]]),
        (2, [node_coords[4], node_coords[5]]),
        (3, [node_coords[4], node_coords[7]]),
    ]


def test_extracted_streets_match_reference_implementation(spark, data_dir):
    ordered_nodes_sql = (
        sql.build_statement("street_nodes")
        + " WHERE is_new_point ORDER BY osm_id, node_pos"
    )
    nodes = run_sql(data_dir, ordered_nodes_sql).to_pylist()
    expected = []
    for street, rows in groupby(
        nodes, lambda row: (row["osm_id"], row["highway"], row["street_name"])
    ):
        points = [(row["lng"], row["lat"]) for row in rows]
        expected.append((*street, len(points), make_wkb(points).hex().upper()))
    assert tuples(queries.street_extraction(spark, data_dir)) == expected


def test_extract_is_written_as_geoparquet_and_overwritten_on_rerun(spark, tmp_path):
    output = StoredTable(spark, str(tmp_path / "with space"))
    streets_df = streets.loaded_streets(
        make_df(
            spark,
            "street_lines",
            [make_street_row(1, 1, LINE), make_street_row(2, 2, LINE, None)],
        )
    )
    assert tuples(jobs.store_extract(output, streets_df), "street_name", "points") == [
        ("Main", LINE),
        (None, LINE),
    ]
    arrow_table = pq.read_table(output.folder)
    geo_metadata = json.loads(arrow_table.schema.metadata[b"geo"])
    assert geo_metadata["columns"][geo_metadata["primary_column"]] == {
        "encoding": "WKB",
        "geometry_types": ["LineString"],
    }
    assert jobs.store_extract(output, streets_df.filter("osm_id > 2")).isEmpty()

    geo_metadata["columns"]["geometry"]["crs"] = {
        "id": {"authority": "EPSG", "code": 3857}
    }
    pq.write_table(
        arrow_table.replace_schema_metadata({"geo": json.dumps(geo_metadata)}),
        tmp_path / "metres.parquet",
    )
    with pytest.raises(ValueError, match="WGS84"):
        read_geoparquet(spark, str(tmp_path / "metres.parquet"))


def test_load_keeps_first_valid_row_per_street_until_table_is_recreated(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    initial_df = make_df(
        spark,
        "street_lines",
        [
            make_street_row(5, 1, LINE),
            make_street_row(3, 1, LINE, month=9),
            make_street_row(2, 1, None),
        ],
    )
    incoming_df = make_df(
        spark,
        "street_lines",
        [make_street_row(0, 1, LINE), make_street_row(7, 2, LINE)],
    )
    assert tuples(jobs.load_streets(table, initial_df), "osm_id", "row_pos") == [(1, 3)]
    for _ in range(2):
        assert tuples(
            jobs.load_streets(table, incoming_df, recreate=False), "osm_id", "row_pos"
        ) == [(1, 3), (2, 7)]
    assert tuples(jobs.load_streets(table, incoming_df), "osm_id", "row_pos") == [
        (1, 0),
        (2, 7),
    ]


def test_merge_upserts_streets_and_counts_only_actual_changes(spark, tmp_path):
    rows = [
        make_street_row(9, 1, LINE, month=1),
        make_street_row(2, 1, OTHER_LINE, month=2),
        make_street_row(3, 1, make_wkb(LINE, ">"), month=2),
        make_street_row(4, 1, LINE, None, month=3),
        make_street_row(5, 1, OTHER_LINE, None, month=4),
        make_street_row(6, 2, LINE, None, month=2),
        make_street_row(7, 2, LINE, None, month=3),
        make_street_row(8, 2, None, month=4),
    ]
    lines_df = make_df(spark, "street_lines", rows)
    table = StoredTable(spark, str(tmp_path))
    expected = [
        (1, 5, "primary", None, OTHER_LINE, date(2023, 1, 15), date(2023, 4, 15), 2),
        (2, 7, "primary", None, LINE, date(2023, 2, 15), date(2023, 3, 15), 0),
    ]
    assert (
        tuples(jobs.merge_extracts(table, lines_df))
        == tuples(streets.merge_versions(None, lines_df))
        == expected
    )
    jobs.merge_extract(table, lines_df.filter("month(extract_date) >= 3"))
    assert tuples(table.read()) == expected


def test_each_extract_in_backlog_is_committed_separately(spark, tmp_path):
    lines_df = make_df(
        spark,
        "street_lines",
        [
            make_street_row(month, 1, LINE, f"Name {month}", month)
            for month in range(1, 13)
        ],
    )
    merged_df = jobs.merge_extracts(StoredTable(spark, str(tmp_path)), lines_df)
    assert tuples(merged_df) == tuples(streets.merge_versions(None, lines_df))
    assert len(list((tmp_path / "_commits").glob("0*.json"))) == 12


def test_crop_preserves_complete_ways_and_is_idempotent(spark, tmp_path):
    nodes = [
        (1, -74.26, 40.49),
        (2, -75.0, 40.7),
        (3, -73.0, 40.7),
        (4, -74.0, 40.7),
        (5, -74.0, 40.8),
    ]
    nodes_by_way = {10: [1, 2, 2], 11: [2, 3], 12: [4, 99], 13: [1, 4], 14: [4, 3]}
    extract = cropping.MapExtract(
        make_df(spark, "map_ways", [(osm_id, None) for osm_id in (10, 11, 12, 13, 15)]),
        make_df(
            spark,
            "way_nodes",
            [
                (way, *node_ref)
                for way, node_ids in nodes_by_way.items()
                for node_ref in enumerate(node_ids)
            ],
        ),
        make_df(spark, "map_nodes", nodes),
    )
    output = StoredTable(spark, str(tmp_path))
    cropped = jobs.store_crop(output, extract)
    assert tuples(cropping.list_extract_elements(cropped)) == [
        ("node", 1, 2, True),
        ("node", 2, 2, False),
        ("node", 4, 2, True),
        ("node", 5, 0, True),
        ("way", 10, 3, False),
        ("way", 12, 2, False),
        ("way", 13, 2, True),
    ]
    assert [df.dtypes for df in cropped] == [df.dtypes for df in extract]
    assert list(map(tuples, jobs.store_crop(output, cropped))) == list(
        map(tuples, cropped)
    )


def test_merge_handles_extreme_extract_dates(spark, tmp_path):
    extract_dates = [date.max, date(1582, 10, 10), date.min]
    lines_df = make_df(
        spark,
        "street_lines",
        [
            (n, day, 1, "primary", str(day), make_wkb(LINE))
            for n, day in enumerate(extract_dates)
        ],
    )
    merged_df = jobs.merge_extracts(StoredTable(spark, str(tmp_path)), lines_df)
    assert tuples(merged_df, "street_name", "change_count") == [("9999-12-31", 2)]


def test_geojson_export_writes_one_feature_per_line_and_preserves_names(
    spark, tmp_path
):
    names = [None, "", " ", 'The "Way"\\', "two\nlines", "大通り"]
    streets_df = streets.loaded_streets(
        make_df(
            spark,
            "street_lines",
            [make_street_row(n, n, LINE, name) for n, name in enumerate(names)],
        )
    )
    output = StoredTable(spark, str(tmp_path))
    assert tuples(
        jobs.export_geojson(output, streets_df), "osm_id", "street_name"
    ) == list(enumerate(names))
    features = [
        json.loads(line)
        for file in Path(output.folder).glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    geometry = {"type": "LineString", "coordinates": [list(point) for point in LINE]}
    assert [(feature["type"], feature["geometry"]) for feature in features] == [
        ("Feature", geometry)
    ] * len(names)


def test_geojson_export_preserves_all_points(spark, data_dir):
    points_by_id = {
        row["osm_id"]: row["points"]
        for row in run_sql(data_dir, sql.build_statement("loaded_streets")).to_pylist()
    }
    exported_rows = queries.street_geojson_export(spark, data_dir).collect()
    assert {
        row.osm_id: json.loads(row.geom_json)["coordinates"] for row in exported_rows
    } == points_by_id
    assert all(
        list(row[4:])
        == [
            len(points_by_id[row.osm_id]),
            *points_by_id[row.osm_id][0],
            *points_by_id[row.osm_id][-1],
        ]
        for row in exported_rows
    )
