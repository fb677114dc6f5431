"""Access to a data directory's input tables and the derived DataFrames shared across queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripgap.operators import (
    dashboard,
    gap,
    grid,
    network,
    roads,
    streets,
    trips,
    zones,
)
from tripgap.operators.cropping import MapExtract
from tripgap.runtime import new_work_dir
from tripgap.session import load_session_rules
from tripgap.settings import Rules
from tripgap.sources.stored import StoredTable
from tripgap.sources.tables import read_table, trip_paths
from tripgap.sources.trip_files import read_trips_by_schema, union_trips


def create_scratch_table(spark: SparkSession, name: str) -> StoredTable:
    """Create an empty table in the shared working directory."""
    return StoredTable(spark, new_work_dir(spark, name))


@dataclass(frozen=True)
class Inputs:
    """Lazily builds query plans using the session's rules. Each plan is built at most once per instance."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def rules(self) -> Rules:
        return load_session_rules(self.spark)

    @cached_property
    def lookup(self) -> DataFrame:
        return self.table("zone_lookup")

    @cached_property
    def lookup_cells(self) -> DataFrame:
        return grid.lookup_cells(self.lookup)

    @cached_property
    def trip_layouts(self) -> list[DataFrame]:
        return read_trips_by_schema(self.spark, trip_paths(self.data_dir))

    @cached_property
    def raw_trips(self) -> DataFrame:
        return union_trips(self.trip_layouts, keep=["file_month"])

    @cached_property
    def clean_trips(self) -> DataFrame:
        return trips.clean_trips(self.raw_trips, self.rules.cleaning)

    @cached_property
    def marked_trips(self) -> DataFrame:
        return trips.flag_trips(self.raw_trips, self.lookup, self.rules.cleaning)

    @cached_property
    def enriched_trips(self) -> DataFrame:
        return trips.enrich_trips(self.raw_trips, self.lookup, self.rules.cleaning)

    @cached_property
    def routes(self) -> DataFrame:
        """Enriched trips aggregated by pickup and dropoff zone."""
        return trips.join_cell_lookup(
            trips.aggregate_by_route(self.clean_trips), self.lookup
        )

    @cached_property
    def gap_buckets(self) -> DataFrame:
        return gap.gap_buckets(self.enriched_trips)

    @cached_property
    def gap_cells(self) -> DataFrame:
        return gap.gap_cells(self.gap_buckets, self.rules.gap)

    @cached_property
    def cell_totals(self) -> DataFrame:
        return gap.cell_totals(self.routes)

    @cached_property
    def revenue_loss(self) -> DataFrame:
        return gap.estimate_revenue_loss_from_trips(
            self.routes, self.lookup, self.rules.gap
        )

    @cached_property
    def zones(self) -> DataFrame:
        return zones.distinct_zones(self.table("zone_features"))

    @cached_property
    def derived_lookup(self) -> DataFrame:
        """Zone-to-cell lookup derived from zone geometries, as opposed to the manually maintained ``lookup``."""
        return zones.zone_cell_lookup(self.table("zone_features"))

    @cached_property
    def map_extract(self) -> MapExtract:
        return MapExtract(*map(self.table, MapExtract._fields))

    @cached_property
    def extracted_streets(self) -> DataFrame:
        return streets.extract_streets(*self.map_extract)

    @cached_property
    def street_steps(self) -> DataFrame:
        return network.street_steps(
            self.extracted_streets, self.table("way_nodes"), self.table("map_nodes")
        )

    @cached_property
    def loaded_streets(self) -> DataFrame:
        return streets.loaded_streets(self.table("street_lines"))

    @cached_property
    def road_counts(self) -> DataFrame:
        """Road counts for all lookup cells, so that street processing does not depend on a scan of the trips."""
        return roads.road_counts(self.lookup_cells, self.loaded_streets)

    @cached_property
    def cells_with_roads(self) -> DataFrame:
        return roads.add_road_counts(self.revenue_loss, self.road_counts)

    @cached_property
    def serving_cells(self) -> DataFrame:
        return dashboard.serving_cells(self.cells_with_roads)
