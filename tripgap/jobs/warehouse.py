"""Build and test the warehouse models from the catalog tables ``enriched_trips`` and ``zone_lookup``."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripgap.operators import gap
from tripgap.operators.data_tests import MODEL_TESTS, failing_rows, run_tests
from tripgap.operators.trips import HAS_BOTH_CELLS, STAGED_COLUMNS
from tripgap.runtime import run_concurrently
from tripgap.settings import GapRules
from tripgap.sources.catalog import Warehouse
from tripgap.sources.lookup_csv import read_lookup_csv

log = logging.getLogger(__name__)

ENRICHED_TRIPS = "enriched_trips"
ZONE_LOOKUP = "zone_lookup"
STAGED_TRIPS = "staged_trips"
GAP_BUCKETS = "gap_buckets"
REVENUE_LOSS = "revenue_loss"


class DataTestFailure(RuntimeError):
    """A model failed a data test, so its downstream models were not rebuilt."""


class Outcome(NamedTuple):
    """Build and test results for one model. A model that was not ``built`` keeps its existing rows."""

    model: str
    built: bool
    tests_run: int = 0
    tests_failed: int = 0
    tested_rows: int | None = None

    @property
    def sound(self) -> bool:
        return self.built and not self.tests_failed


class Model(NamedTuple):
    """A table name, the operator that builds the table, and the names of its input tables."""

    name: str
    operator: Callable[..., DataFrame]
    inputs: list[str]


# Models are grouped into layers in dependency order. Each layer depends only on earlier layers.
def _bucket_layers(counts: gap.BucketCounts) -> list[list[Model]]:
    return [
        [
            Model("demand_buckets", lambda _: counts.demand, [STAGED_TRIPS]),
            Model("supply_buckets", lambda _: counts.supply, [STAGED_TRIPS]),
        ],
        [Model(GAP_BUCKETS, gap.join_buckets, ["demand_buckets", "supply_buckets"])],
    ]


def _mart_layers(rules: GapRules) -> list[list[Model]]:
    return [
        [
            Model("gap_cells", partial(gap.gap_cells, rules=rules), [GAP_BUCKETS]),
            Model("temporal_patterns", gap.temporal_patterns, [GAP_BUCKETS]),
        ],
        [Model("named_cells", gap.named_cells, ["gap_cells", ZONE_LOOKUP])],
        [Model(REVENUE_LOSS, partial(gap.revenue_loss, rules=rules), ["named_cells"])],
    ]


def load_lookup(warehouse: Warehouse, lookup_csv: str) -> DataFrame:
    """Load the zone lookup CSV into its warehouse table."""
    return warehouse.publish(ZONE_LOOKUP, read_lookup_csv(warehouse.spark, lookup_csv))


def _tested(
    warehouse: Warehouse, model: str, summary: DataFrame | None = None
) -> Outcome:
    """Run a model's data tests against its rows, or against ``summary`` if provided.

    Failing rows are published as ``<model>_failures`` for debugging.
    """
    if not (tests := MODEL_TESTS.get(model)):
        return Outcome(model, True)
    results = run_tests(model, summary or warehouse.table(model), tests).collect()
    failures = [result for result in results if not result["passed"]]
    for failure in failures:
        log.error(
            "%(failing_rows)d rows of %(model)s break %(test_name)s on %(column_name)s",
            failure.asDict(),
        )
    if failures:
        warehouse.publish(
            f"{model}_failures", failing_rows(warehouse.table(model), *tests)
        )
    return Outcome(model, True, len(tests), len(failures), results[0]["checked_rows"])


def _build(warehouse: Warehouse, model: Model, earlier: list[Outcome]) -> Outcome:
    if not all(outcome.sound for outcome in earlier if outcome.model in model.inputs):
        log.warning("%s is skipped because of a failed test upstream", model.name)
        return Outcome(model.name, built=False)
    warehouse.publish(model.name, model.operator(*map(warehouse.table, model.inputs)))
    return _tested(warehouse, model.name)


def _build_layers(
    warehouse: Warehouse, layers: list[list[Model]], earlier: list[Outcome]
) -> list[Outcome]:
    outcomes = list(earlier)
    for layer in layers:
        outcomes += run_concurrently(
            warehouse.spark,
            *[partial(_build, warehouse, model, outcomes) for model in layer],
        )
    return outcomes


def build_models(warehouse: Warehouse, rules: GapRules = GapRules()) -> list[Outcome]:
    """Register the staging view and rebuild the seven tables, with a single pass over the trips.

    If a model fails a test, all of its downstream models are skipped.
    """
    source = warehouse.full_name(ENRICHED_TRIPS)
    warehouse.register_view(
        STAGED_TRIPS,
        f"SELECT {', '.join(STAGED_COLUMNS)} FROM {source} WHERE {HAS_BOTH_CELLS}",
    )
    counts = gap.bucket_counts(warehouse.table(STAGED_TRIPS))
    staging_outcome = _tested(warehouse, STAGED_TRIPS, counts.outline)
    return _build_layers(
        warehouse, _bucket_layers(counts) + _mart_layers(rules), [staging_outcome]
    )


def build_marts(
    warehouse: Warehouse, counts: DataFrame, rules: GapRules = GapRules()
) -> list[Outcome]:
    """Rebuild the gap buckets and the four marts from demand and supply counts pre-aggregated by bucket.

    Pass the incrementally merged monthly gap table to refresh the marts without reading any trips.
    """
    warehouse.publish(
        GAP_BUCKETS,
        gap.add_bucket_rates(
            counts.select(*gap.BUCKET_KEYS, "demand_trips", "supply_trips")
        ),
    )
    return _build_layers(
        warehouse, _mart_layers(rules), [_tested(warehouse, GAP_BUCKETS)]
    )


def require_passed(outcomes: list[Outcome]) -> None:
    """Raise ``DataTestFailure`` if any model failed a test."""
    if failed := [outcome.model for outcome in outcomes if outcome.tests_failed]:
        raise DataTestFailure(
            f"Data tests failed on {', '.join(failed)}; the rows are in <model>_failures."
        )


def build_report(warehouse: Warehouse, outcomes: list[Outcome]) -> DataFrame:
    """Return one row per model with its stored ``row_count`` (null if skipped) and its test results."""

    def build_row_query(outcome: Outcome) -> str:
        materialization = "view" if outcome.model == STAGED_TRIPS else "table"
        count_expr, from_clause = (
            ("count(*)", f"FROM {warehouse.full_name(outcome.model)}")
            if outcome.built
            else ("NULL", "")
        )
        if outcome.tested_rows is not None:
            count_expr, from_clause = outcome.tested_rows, ""
        return (
            f"SELECT '{outcome.model}' AS model, '{materialization}' AS stored_as, bigint({count_expr}) AS row_count, "
            f"{outcome.tests_run} AS tests_run, {outcome.tests_failed} AS tests_failed {from_clause}"
        )

    return warehouse.spark.sql(" UNION ALL ".join(map(build_row_query, outcomes)))
