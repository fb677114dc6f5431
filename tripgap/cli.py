"""Command-line interface for running queries, or jobs that write to a given output location."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripgap.jobs import (
    daily_trips,
    enrichment,
    landing,
    monthly,
    serving,
    streets,
    warehouse,
    zones,
)
from tripgap.jobs.refresh import FullRefresh
from tripgap.operators import downloads
from tripgap.operators.zone_files import get_latest_features
from tripgap.operators.zones import zone_cell_lookup
from tripgap.plans.inputs import Inputs
from tripgap.plans.registry import get_all_queries
from tripgap.runtime import session_settings
from tripgap.session import RULES_SETTING, build_session, load_session_rules
from tripgap.settings import CITY_BBOX, STATUSES, BoundingBox, Rules
from tripgap.sources.catalog import Warehouse
from tripgap.sources.files import list_files
from tripgap.sources.footers import build_download_log
from tripgap.sources.geojson_files import read_documents
from tripgap.sources.lookup_csv import read_lookup_csv
from tripgap.sources.osm_xml import read_map_extract
from tripgap.sources.stored import StoredTable, resolve_current_dirs
from tripgap.sources.tables import table_path
from tripgap.sources.trip_files import MonthRange, read_trip_files
from tripgap.streaming import ingest, monitors
from tripgap.streaming import trips as trip_streams
from tripgap.streaming.runner import StreamJob

_ARGUMENTS = {
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "a query, as shown by the list command",
    },
    "folder": {"help": "folder to read"},
    "month": {"help": "the delivered month, YYYY-MM"},
    "table": {
        "choices": ["enriched-trips", "revenue-loss", "hourly-gap", "shortage-alerts"]
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--zones": {
        "required": True,
        "help": "folder of GeoJSON zone files, or the output of the land-zones command",
    },
    "--output": {"required": True, "help": "folder that the job keeps its result in"},
    "--trips": {
        "required": True,
        "nargs": "+",
        "help": "Parquet files or folders in any layout, or landed trips",
    },
    "--root": {
        "required": True,
        "help": "landed trips, or a plain tree of year=YYYY/month=MM folders",
    },
    "--lookup": {
        "required": True,
        "help": "the zone-to-cell lookup as CSV, or the output of the lookup command",
    },
    "--enriched": {
        "required": True,
        "help": "output of the enrich or backfill command",
    },
    "--gap": {"required": True, "help": "output of the merge-month command"},
    "--streets": {
        "required": True,
        "help": "output of the load-streets or merge-streets command",
    },
    "--run-id": {
        "required": True,
        "help": "give the id of a stopped run again to resume it",
    },
    "--database": {
        "default": Warehouse.database,
        "help": "catalog database that the tables are named in",
    },
    "--save": {"help": "new folder to write the result to as Parquet"},
    "--month": {"help": "the only or the first month, YYYY-MM"},
    "--through": {"help": "last month of a backfill, YYYY-MM"},
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running instead of ending when done",
    },
    "--batch-mb": {
        "type": int,
        "default": StreamJob.bytes_per_batch >> 20,
        "help": "input to take in at a time",
    },
    "--min-mb": {
        "type": int,
        "default": daily_trips.MIN_FILE_BYTES >> 20,
        "help": "one file a day may be smaller",
    },
    "--max-mb": {
        "type": int,
        "default": daily_trips.MAX_FILE_BYTES >> 20,
        "help": "no file may be larger",
    },
    "--box": {
        "type": float,
        "nargs": 4,
        "metavar": ("WEST", "SOUTH", "EAST", "NORTH"),
        "help": "by default the city",
    },
    "--marts": {"required": True, "help": "output of the publish or refresh command"},
    "--statuses": {
        "nargs": "*",
        "choices": STATUSES,
        "default": STATUSES,
        "help": "those to show on map and table",
    },
    "--borough": {"help": "the only one to show on map and table"},
    "--by-position": {
        "action": "store_true",
        "help": "pair columns by position instead of by name",
    },
    "--keep-existing": {
        "action": "store_true",
        "help": "add absent streets instead of recreating the table",
    },
    "--unused": {
        "action": "store_true",
        "help": "list the folders that may be expired instead",
    },
}


@dataclass(frozen=True)
class CommandContext:
    """Context for one command invocation, resolving CLI arguments into job inputs and outputs."""

    spark: SparkSession
    args: argparse.Namespace
    rules: Rules

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.args.data)

    @property
    def output(self) -> StoredTable:
        return StoredTable(self.spark, self.args.output)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.output, self.args.database)

    @property
    def stream(self) -> StreamJob:
        batch_bytes = self.args.batch_mb << 20
        return StreamJob(
            self.spark,
            self.args.output,
            interval_s=self.args.every,
            bytes_per_batch=batch_bytes,
        )

    @property
    def trip_locations(self) -> list[str]:
        return resolve_current_dirs(self.spark, self.args.trips)

    @property
    def trips(self) -> DataFrame:
        return read_trip_files(self.spark, self.trip_locations)

    @property
    def lookup_csv(self) -> str:
        return resolve_current_dirs(self.spark, [self.args.lookup])[0]

    @property
    def lookup(self) -> DataFrame:
        return read_lookup_csv(self.spark, self.lookup_csv)

    @property
    def zone_downloads(self) -> DataFrame:
        return read_documents(
            self.spark, resolve_current_dirs(self.spark, [self.args.zones])[0]
        )

    @property
    def zone_features(self) -> DataFrame:
        return (
            get_latest_features(self.zone_downloads)
            if self.args.zones
            else self.inputs.table("zone_features")
        )

    @property
    def streets(self) -> DataFrame:
        return StoredTable(self.spark, self.args.streets).read()


Command = Callable[[CommandContext], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a command with its ``_ARGUMENTS`` keys. Keys joined by ``|`` form a required mutually exclusive group."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("query", "name", "--data", "--save")
def _run_query(run: CommandContext) -> DataFrame | None:
    """Run a query and show its first rows, or save the full result."""
    result_df = get_all_queries()[run.args.name](run.spark, run.args.data)
    return result_df.write.parquet(run.args.save) if run.args.save else result_df


@_register_command("refresh", "--data", "--output", "--run-id", "--database")
def _refresh(run: CommandContext) -> DataFrame:
    """Run every stage from the raw inputs to the serving table."""
    return FullRefresh(
        run.warehouse, run.args.data, run.args.run_id, run.rules.cleaning, run.rules.gap
    ).run()


@_register_command("land", "--data", "--output", "--month", "--through")
def _land(run: CommandContext) -> DataFrame:
    """Land raw trips for one month, a range of months or all months."""
    layouts = run.inputs.trip_layouts
    download_log_df = run.inputs.table("trip_files")
    return landing.land_months(
        run.output, layouts, download_log_df, run.args.month, run.args.through
    ).orderBy("file_month")


@_register_command("audit-sizes", "folder")
def _audit_sizes(run: CommandContext) -> DataFrame:
    """List the Parquet files under a folder that are too small to hold a month of trips."""
    return downloads.find_undersized_downloads(
        list_files(run.spark, run.args.folder, "*.parquet")
    )


@_register_command("audit-schemas", "folder", "--by-position")
def _audit_schemas(run: CommandContext) -> DataFrame:
    """Detect schema drift in the Parquet files under a folder, using the first month as the baseline."""
    detect_drift = (
        downloads.drift_by_position if run.args.by_position else downloads.drift_by_name
    )
    return detect_drift(build_download_log(run.spark, run.args.folder))


@_register_command("enrich", "--trips", "--lookup", "--output")
def _enrich(run: CommandContext) -> None:
    """Clean and enrich trips into a table partitioned by pickup day."""
    enrichment.enrich_trip_files(
        run.spark,
        run.trip_locations,
        run.lookup_csv,
        run.args.output,
        run.rules.cleaning,
    )


@_register_command("backfill", "--root", "--lookup", "--output", "--month", "--through")
def _backfill(run: CommandContext) -> None:
    """Backfill the enriched table for one month, a range or all months, overwriting only those months' rows."""
    months = MonthRange.chosen(run.args.month, run.args.through)
    enrichment.enrich_months(
        run.output, run.args.root, run.lookup_csv, months, run.rules.cleaning
    )


@_register_command("compact", "--enriched", "--min-mb", "--max-mb")
def _compact(run: CommandContext) -> DataFrame:
    """Compact small files in the enriched table and show the daily partitions that changed."""
    table = StoredTable(run.spark, run.args.enriched)
    report_df = daily_trips.compact(table, run.args.min_mb << 20, run.args.max_mb << 20)
    return report_df.filter("files_before != files_after").orderBy(
        daily_trips.DAY_COLUMN
    )


@_register_command("quarantine", "--trips", "--lookup", "--output")
def _quarantine(run: CommandContext) -> DataFrame:
    """Quarantine the trips rejected by enrichment and count them by rejection reasons."""
    rejected_df = enrichment.quarantine_trips(
        run.output, run.trips, run.lookup, run.rules.cleaning
    )
    return rejected_df.groupBy("reasons").count().orderBy("count", ascending=False)


@_register_command(
    "build-models", "--enriched|--gap", "--lookup", "--output", "--database"
)
def _build_models(run: CommandContext) -> DataFrame:
    """Build and test the warehouse models from the enriched trips, or only the marts from the merged gap table."""
    target = run.warehouse
    warehouse.load_lookup(target, run.lookup_csv)
    if run.args.gap:
        results = warehouse.build_marts(
            target, StoredTable(run.spark, run.args.gap).read(), run.rules.gap
        )
    else:
        target.register(
            warehouse.ENRICHED_TRIPS, StoredTable(run.spark, run.args.enriched)
        )
        results = warehouse.build_models(target, run.rules.gap)
    warehouse.require_passed(results)
    return warehouse.build_report(target, results)


@_register_command("publish", "--streets", "--output", "--database")
def _publish(run: CommandContext) -> DataFrame:
    """Add road counts to the revenue table written by build-models and publish the serving table."""
    target = run.warehouse
    revenue_df = serving.update_road_counts(
        target.stored(warehouse.REVENUE_LOSS), run.streets
    )
    target.register(warehouse.REVENUE_LOSS)
    serving.publish_serving_table(target, revenue_df)
    return serving.read_serving_table(target)


@_register_command(
    "dashboard", "--marts", "--data", "--output", "--statuses", "--borough"
)
def _dashboard(run: CommandContext) -> DataFrame:
    """Build and store all dashboard panels from the serving table and transit hubs, and show the headline KPIs."""
    serving_df = StoredTable(
        run.spark, f"{run.args.marts}/{serving.SERVING_TABLE}"
    ).read()
    panels = serving.dashboard_page(
        serving_df,
        run.inputs.table("transit_hubs"),
        run.args.statuses,
        run.args.borough,
    )
    serving.store_dashboard(run.output, panels)
    return panels["headline_kpis"].rows


@_register_command("merge-month", "month", "--trips", "--lookup", "--output")
def _merge_month(run: CommandContext) -> None:
    """Merge one monthly delivery into the stored gap table."""
    monthly.merge_delivery(
        run.output, run.args.month, run.trips, run.lookup, run.rules.cleaning
    )


@_register_command("land-zones", "folder", "--output")
def _land_zones(run: CommandContext) -> DataFrame:
    """Validate the GeoJSON zone files in a folder and store the latest valid one."""
    return zones.land_zone_file(run.output, read_documents(run.spark, run.args.folder))


@_register_command("grid", "--zones", "--output")
def _build_grid(run: CommandContext) -> DataFrame:
    """Build the H3 grid from the latest valid zone file."""
    return zones.build_grid(run.output, run.zone_downloads)


@_register_command("lookup", "--zones|--data", "--output")
def _build_lookup(run: CommandContext) -> DataFrame:
    """Derive the zone-to-cell lookup from the zone geometries and store it as CSV."""
    lookup_df = zone_cell_lookup(run.zone_features)
    if lookup_df.isEmpty():
        raise ValueError(
            "No usable zone was found, so the stored lookup stays as it is."
        )
    return zones.store_lookup(run.output, lookup_df)


@_register_command("service-area", "--zones|--data", "--output")
def _build_service_area(run: CommandContext) -> DataFrame:
    """Dissolve the zone geometries and store the service area as GeoJSON."""
    return zones.store_service_area(run.output, run.zone_features)


@_register_command("import-map", "folder", "--data")
def _import_map(run: CommandContext) -> None:
    """Convert OpenStreetMap XML into the three map tables in a data folder. The tables must not already exist."""
    for name, df in read_map_extract(run.spark, run.args.folder).items():
        df.write.parquet(table_path(run.args.data, name))


@_register_command("crop-map", "--data", "--output", "--box")
def _crop_map(run: CommandContext) -> None:
    """Store the part of the map extract that intersects a bounding box, keeping complete ways."""
    bbox = (
        BoundingBox(**dict(zip(("west", "south", "east", "north"), run.args.box)))
        if run.args.box
        else CITY_BBOX
    )
    streets.store_crop(run.output, run.inputs.map_extract, bbox)


@_register_command("extract-streets", "--data", "--output")
def _extract_streets(run: CommandContext) -> None:
    """Store the drivable streets of the map extract as GeoParquet."""
    streets.store_extract(run.output, run.inputs.extracted_streets)


@_register_command("load-streets", "--data", "--output", "--keep-existing")
def _load_streets(run: CommandContext) -> None:
    """Load input street lines into a table keyed by street ID."""
    streets.load_streets(
        run.output,
        run.inputs.table("street_lines"),
        recreate=not run.args.keep_existing,
    )


@_register_command("merge-streets", "--data", "--output")
def _merge_streets(run: CommandContext) -> None:
    """Upsert dated street extracts into a table, keeping the latest version of each street."""
    streets.merge_extracts(run.output, run.inputs.table("street_lines"))


@_register_command("export-streets", "--streets", "--output")
def _export_streets(run: CommandContext) -> None:
    """Export a street table as GeoJSON, one Feature per line."""
    streets.export_geojson(run.output, run.streets)


@_register_command("ingest", "folder", "--output", "--every", "--batch-mb")
def _ingest(run: CommandContext) -> DataFrame:
    """Ingest new monthly trip files from a folder."""
    return ingest.summarize_months(
        ingest.ingest_months(run.stream, run.args.folder)
    ).orderBy("file_month")


@_register_command("deduplicate", "--trips", "--output", "--every", "--batch-mb")
def _deduplicate(run: CommandContext) -> None:
    """Deduplicate incoming trip records and append those not already stored."""
    trip_streams.append_distinct_trips(run.stream, run.trip_locations)


@_register_command(
    "follow", "table", "--trips", "--lookup", "--output", "--every", "--batch-mb"
)
def _update_incrementally(run: CommandContext) -> DataFrame:
    """Incrementally update a table with new trips from the given folders."""
    stream_args = run.stream, run.trip_locations, run.lookup, run.rules.cleaning
    match run.args.table:
        case "enriched-trips":
            return trip_streams.enrich_new_trips(*stream_args)
        case "revenue-loss":
            return monitors.maintain_revenue_loss(*stream_args, run.rules.gap)
        case "hourly-gap":
            return monitors.follow_hourly_gap(*stream_args)
        case _:
            return monitors.maintain_shortage_alerts(*stream_args)


@_register_command("folders", "folder", "--unused")
def _print_output_folders(run: CommandContext) -> None:
    """Print a job's current output folders for other tools to read."""
    table = StoredTable(run.spark, run.args.folder)
    print(*(table.unused_folders() if run.args.unused else table.folders()), sep="\n")


def _add_argument(parser: argparse.ArgumentParser, argument: str) -> None:
    if argument in _ARGUMENTS:
        parser.add_argument(argument, **_ARGUMENTS[argument])
        return
    exclusive_group = parser.add_mutually_exclusive_group(required=True)
    for name in argument.split("|"):
        exclusive_group.add_argument(name, help=_ARGUMENTS[name]["help"])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripgap", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores instead of on the configured master",
    )
    parser.add_argument(
        "--rules", help="TOML file with the rules that differ from the defaults"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    subparsers.add_parser(
        "describe", help="Explain what a query returns."
    ).add_argument("name", **_ARGUMENTS["name"])
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            _add_argument(subparser, argument)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(get_all_queries()[args.name]))
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("tripgap").setLevel(logging.INFO)
        handler, _ = _COMMANDS[args.command]
        spark = build_session(args.cores)
        with session_settings(spark, {RULES_SETTING: args.rules} if args.rules else {}):
            if args.rules not in (None, spark.conf.get(RULES_SETTING, None)):
                parser.error(f"--rules and {RULES_SETTING} name different files")
            result_df = handler(CommandContext(spark, args, load_session_rules(spark)))
        if result_df is not None:
            result_df.show(args.rows, truncate=60)
