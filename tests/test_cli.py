"""End-to-end CLI tests in which each job consumes the previous job's output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CELL_A,
    CELL_B,
    NARROW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    make_trip,
    tuples,
    make_wkb,
    write_parquet,
)
from tests.compare import assert_same_rows, run_sql
from tripgap.cli import main
from tripgap.operators import gap, roads, trips
from tripgap.plans import sql
from tripgap.plans.inputs import Inputs
from tripgap.plans.registry import get_all_queries
from tripgap.settings import CleaningRules, GapRules, Rules
from tripgap.sources.stored import StoredTable


@pytest.fixture
def run(spark, small_data_dir, tmp_path):
    """Return a CLI runner that expands ``DATA`` to the input directory and ``@name`` to a path under ``tmp_path``."""

    def expand_arg(arg: str) -> str:
        return small_data_dir if arg == "DATA" else arg.replace("@", f"{tmp_path}/")

    return lambda command: main([expand_arg(arg) for arg in command.split()])


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / name))


def test_lists_and_describes_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    main(["describe", "revenue_loss"])
    assert "$18.50" in capsys.readouterr().out


def test_rules_file_overrides_only_specified_keys(tmp_path):
    rules_file = tmp_path / "rules.toml"
    rules_file.write_text("[cleaning]\nfare_usd = [3.0, 90.0]\n[gap]\nmin_demand = 7\n")
    assert Rules.from_file(str(rules_file)) == Rules(
        CleaningRules(fare_usd=(3.0, 90.0)), GapRules(min_demand=7)
    )
    for misspelled in ("[gap]\nmin_demands = 7\n", "[gaps]\nmin_demand = 7\n"):
        rules_file.write_text(misspelled)
        with pytest.raises(ValueError, match="unknown rules"):
            Rules.from_file(str(rules_file))


def test_saves_query_result(run, small_data_dir, tmp_path):
    run("query row_funnel --data DATA --save @funnel")
    assert_same_rows(
        pq.read_table(tmp_path / "funnel"),
        run_sql(small_data_dir, sql.build_statement("row_funnel")),
    )


def test_batch_pipeline_builds_serving_table_from_raw_trips(
    spark, run, stored, small_data_dir, tmp_path
):
    (tmp_path / "rules.toml").write_text("[gap]\nmin_demand = 10\nfare_usd = 20.0\n")
    run("land --data DATA --output @landed --month 2023-01 --through 2023-02")
    run("lookup --data DATA --output @lookup")
    run("enrich --trips @landed --lookup @lookup --output @enriched")
    run("quarantine --trips @landed --lookup @lookup --output @rejected")
    run(
        "--rules @rules.toml build-models --enriched @enriched --lookup @lookup --output @marts --database chained"
    )
    run("load-streets --data DATA --output @streets")
    run("publish --streets @streets --output @marts --database chained")

    inputs = Inputs(spark, small_data_dir)
    raw_trips = inputs.raw_trips.filter("file_month <= '2023-02'")
    assert (
        stored("enriched").read().count() + stored("rejected").read().count()
        == raw_trips.count()
    )
    lookup = spark.table("chained.zone_lookup")
    revenue_loss = gap.estimate_revenue_loss_from_trips(
        trips.enrich_trips(raw_trips, lookup),
        lookup,
        GapRules(min_demand=10, fare_usd=20.0),
    )
    columns = ["h3_cell", "zone_name", gap.LOSS_COLUMN, "road_segment_count"]
    expected = tuples(
        roads.add_road_counts(
            revenue_loss, roads.road_counts(revenue_loss, inputs.loaded_streets)
        ),
        *columns,
    )
    assert (
        expected and tuples(spark.table("chained.serving_cells"), *columns) == expected
    )

    run("dashboard --marts @marts --data DATA --output @page --statuses BALANCED")
    detail_table = pq.read_table(f"{stored('page').folder}/zone_detail_table")
    assert (
        detail_table.num_rows == revenue_loss.filter("zone_status = 'BALANCED'").count()
    )

    for month_args in ("--month 2023-02", "--through 2023-01"):
        run(
            f"backfill --root @landed --lookup @lookup --output @backfilled {month_args}"
        )
    run("compact --enriched @backfilled")
    assert_same_rows(
        stored("backfilled").read().drop("file_month"), stored("enriched").read()
    )


def test_builds_grid_and_lookup_from_landed_zone_file(
    run, stored, small_data_dir, tmp_path, capsys
):
    payload_sql = f"SELECT payload FROM zone_files JOIN ({sql.build_statement('zone_file_landing')}) USING (download_id)"
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/zones.json").write_bytes(
        run_sql(small_data_dir, f"{payload_sql} WHERE is_current")[0][0].as_buffer()
    )
    run("land-zones @inbox --output @zones")
    run("grid --zones @zones --output @grid")
    capsys.readouterr()
    run("folders @grid")
    expected = run_sql(
        small_data_dir, sql.build_statement("zone_grid_build")
    ).drop_columns("size_ok")
    assert_same_rows(pq.read_table(capsys.readouterr().out.strip()), expected)

    run("lookup --zones @zones --output @lookup")
    lines = [
        line
        for file in Path(stored("lookup").folder).glob("*.csv")
        for line in file.read_text().splitlines()[1:]
    ]
    cells = {line.split(",")[1] for line in lines}
    assert len(cells & set(expected["h3_index"].to_pylist())) > 0.9 * len(cells) > 100


def test_lookup_fails_without_valid_zone_file(run, stored, tmp_path):
    (tmp_path / "zones.json").write_text("<html>A made-up error page.</html>")
    with pytest.raises(ValueError, match="No usable zone"):
        run("lookup --zones @zones.json --output @lookup")
    assert not stored("lookup").exists


def test_extracts_streets_from_overlapping_osm_tiles(spark, run, stored, tmp_path):
    tiles = {
        "west.osm": """
            <node id="1" version="1" lat="40.7" lon="-74.0"/>
            <node id="2" version="1" lat="40.0" lon="-73.0"><tag k="highway" v="stop"/></node>
            <way id="7" version="3"><nd ref="2"/><nd ref="1"/><tag k="highway" v="footway"/></way>
            <way id="8"/>""",
        "east.osm": """
            <node id="2" version="2" lat="40.8" lon="-73.9" user="someone"/>
            <way id="7" version="4">
                <nd ref="1"/><nd ref="2"/>
                <tag k="highway" v="primary"/><tag k="name" v=" Mill &amp; 大通り"/>
            </way>
            <relation id="7"><member type="way" ref="7" role=""/></relation>""",
    }
    (tmp_path / "tiles").mkdir()
    for name, elements in tiles.items():
        (tmp_path / "tiles" / name).write_text(
            f'<?xml version="1.0"?><osm>{elements}</osm>', encoding="utf-8"
        )
    run("import-map @tiles --data @tables")
    run("extract-streets --data @tables --output @extract")
    assert tuples(
        spark.read.parquet(str(tmp_path / "tables/map_ways.parquet")), "osm_id"
    ) == [(7,), (8,)]
    assert tuples(spark.read.parquet(stored("extract").folder)) == [
        (7, "primary", " Mill & 大通り", make_wkb([(-74.0, 40.7), (-73.9, 40.8)]))
    ]


def test_exports_merged_streets(run, stored):
    run("merge-streets --data DATA --output @streets")
    run("export-streets --streets @streets --output @export")
    line_count = sum(
        len(file.read_bytes().splitlines())
        for file in Path(stored("export").folder).glob("part-*")
    )
    assert line_count == stored("streets").read().count() > 0


def test_incremental_jobs_process_incoming_files(spark, run, stored, tmp_path, capsys):
    (tmp_path / "lookup.csv").write_text(
        f"location_id,h3_res8,zone_name,borough\n1,{CELL_A},Alder,\n2,{CELL_B},,\n"
    )
    write_parquet(
        tmp_path / "inbox/trips_2023-01.parquet", TRIP_SCHEMA, [make_trip()] * 2
    )
    write_parquet(
        tmp_path / "inbox/trips_2023-02.parquet", NARROW_TRIP_SCHEMA, [make_trip()]
    )
    files = "@inbox/trips_2023-01.parquet @inbox/trips_2023-02.parquet"
    run("audit-sizes @inbox")
    assert (
        str((tmp_path / "inbox/trips_2023-02.parquet").stat().st_size)
        in capsys.readouterr().out
    )
    run("audit-schemas @inbox")
    assert "Airport_fee" in capsys.readouterr().out
    run("ingest @inbox --output @ingested")
    run(
        "merge-month 2023-02 --trips @ingested/raw_trips --lookup @lookup.csv --output @gap"
    )
    run(f"follow hourly-gap --trips {files} --lookup @lookup.csv --output @hours")
    run(f"deduplicate --trips {files} --output @distinct")
    for table in ("gap", "hours/hourly_gap"):
        assert tuples(stored(table).read(), "h3_cell", "supply_demand_gap") == [
            (CELL_A, -3),
            (CELL_B, 3),
        ]
    assert spark.read.parquet(str(tmp_path / "distinct/distinct_trips")).count() == 1

    (tmp_path / "rules.toml").write_text("[gap]\nmin_demand = 3\n")
    run(
        "--rules @rules.toml build-models --gap @gap --lookup @lookup.csv --output @marts --database merged"
    )
    assert tuples(spark.table("merged.revenue_loss"), "zone_name", gap.LOSS_COLUMN) == [
        ("Alder", 55.5)
    ]


def test_rejects_lookup_with_duplicate_join_keys(run, tmp_path):
    (tmp_path / "lookup.csv").write_text(
        f"location_id,h3_res8\n1,{CELL_A}\n1,{CELL_B}\n"
    )
    write_parquet(tmp_path / "trips.parquet", TRIP_SCHEMA, [make_trip()])
    with pytest.raises(ValueError, match="location id 1 more than once"):
        run("enrich --trips @trips.parquet --lookup @lookup.csv --output @enriched")


@pytest.mark.parametrize(
    "name", ["gap_cells", "revenue_loss", "peak_hour_shortages", "stream_revenue_loss"]
)
def test_queries_apply_rules_file(run, small_data_dir, tmp_path, name):
    (tmp_path / "rules.toml").write_text(
        "[cleaning]\nfare_usd = [20.0, 500.0]\n[gap]\nmin_demand = 25\n"
    )
    run(f"--rules @rules.toml query {name} --data DATA --save @result")
    high_fare_sql = (
        f"FROM ({sql.build_statement('enriched_trips')}) WHERE fare_amount >= 20"
    )
    expected = run_sql(
        small_data_dir,
        f"SELECT h3_pickup_res8 AS h3_cell {high_fare_sql} GROUP BY ALL HAVING count(*) >= 25",
    )
    assert expected.num_rows > 2
    assert_same_rows(pq.read_table(tmp_path / "result").select(["h3_cell"]), expected)


def test_forecast_uses_periods_from_rules_file(run, tmp_path):
    (tmp_path / "rules.toml").write_text("[periods]\ntest_from = 2023-12-30\n")
    run("--rules @rules.toml query demand_forecast --data DATA --save @forecast")
    assert len(pq.read_table(tmp_path / "forecast")["hour_start"].unique()) == 48
