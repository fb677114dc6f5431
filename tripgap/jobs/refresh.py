"""End-to-end pipeline from zone boundaries, the map extract and trips to the published serving table."""

import logging

from pyspark.sql import DataFrame

from tripgap.jobs import daily_trips, serving
from tripgap.jobs import warehouse as models
from tripgap.jobs.streets import store_extract
from tripgap.jobs.zones import store_lookup
from tripgap.operators.roads import add_road_counts, road_counts
from tripgap.operators.streets import extract_streets
from tripgap.operators.trips import enrich_trips
from tripgap.operators.zones import zone_cell_lookup
from tripgap.runtime import run_concurrently
from tripgap.settings import CleaningRules, GapRules
from tripgap.sources.catalog import Warehouse
from tripgap.sources.geoparquet import read_geoparquet
from tripgap.sources.tables import read_table, trip_paths
from tripgap.sources.trip_files import read_trip_files

log = logging.getLogger(__name__)


class FullRefresh:
    """A resumable run of all pipeline stages on the input tables in ``data_dir``.

    Each stage commits ``run_id`` atomically with its output. Rerunning with the same ID resumes at the first
    stage that has not committed it; a new ID rebuilds everything.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        run_id: str,
        cleaning: CleaningRules = CleaningRules(),
        rules: GapRules = GapRules(),
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.data_dir = data_dir
        self.cleaning, self.rules = cleaning, rules
        self.note = {"run_id": run_id}

    def run(self) -> DataFrame:
        """Run the pending stages in dependency order and return the published cells.

        The street and trip branches are independent until the last stage, so they run concurrently. If a data test
        fails, ``DataTestFailure`` is raised and the serving table is left unchanged.
        """

        def run_trip_stages() -> None:
            self.build_lookup()
            self.enrich_trips()
            self.build_marts()

        run_concurrently(self.spark, run_trip_stages, self.extract_streets)
        self.publish()
        return serving.read_serving_table(self.warehouse)

    def build_lookup(self) -> None:
        output = self.warehouse.stored("zone_lookup_csv")
        if self._is_pending("zone_lookup_csv"):
            store_lookup(
                output, zone_cell_lookup(self._input("zone_features")), self.note
            )
        models.load_lookup(self.warehouse, output.folder)

    def extract_streets(self) -> None:
        if self._is_pending("streets"):
            streets = extract_streets(
                *map(self._input, ("map_ways", "way_nodes", "map_nodes"))
            )
            store_extract(self.warehouse.stored("streets"), streets, self.note)

    def enrich_trips(self) -> None:
        if self._is_pending(models.ENRICHED_TRIPS):
            trips = read_trip_files(self.spark, trip_paths(self.data_dir))
            enriched = enrich_trips(
                trips, self.warehouse.table(models.ZONE_LOOKUP), self.cleaning
            )
            output = self.warehouse.stored(models.ENRICHED_TRIPS)
            output.replace(
                daily_trips.partition_and_sort_trips(enriched),
                daily_trips.DAY_COLUMN,
                self.note,
            )
        self.warehouse.register(models.ENRICHED_TRIPS)

    def build_marts(self) -> None:
        if self._is_pending("tested_marts"):
            models.require_passed(models.build_models(self.warehouse, self.rules))
            self.warehouse.stored("tested_marts").commit({}, note=self.note)

    def publish(self) -> None:
        if self._is_pending(serving.SERVING_TABLE):
            revenue = self.warehouse.stored(models.REVENUE_LOSS).read()
            streets = read_geoparquet(
                self.spark, self.warehouse.stored("streets").folder
            )
            cells = add_road_counts(revenue, road_counts(revenue, streets))
            serving.publish_serving_table(self.warehouse, cells, self.note)
        else:
            self.warehouse.register(serving.SERVING_TABLE)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _is_pending(self, table_name: str) -> bool:
        pending = self.warehouse.stored(table_name).note != self.note
        log.info(
            "%s: %s", table_name, "building" if pending else "already built in this run"
        )
        return pending
