"""Tests that every query runs on empty tables and that fixed-size results keep their row counts."""

import pyarrow.parquet as pq
import pytest

from tripgap.plans.registry import get_all_queries
from tripgap.sources.tables import SCHEMAS, TRIP_TABLES, table_path

EMPTY_INPUT_ROW_COUNTS = {
    "borough_filter_counts": 3,
    "dashboard_page": 7,
    "headline_kpis": 1,
    "lookup_cardinality": 1,
    "model_data_tests": 10,
    "road_access_verdict": 1,
    "row_funnel": 1,
    "service_area_outline": 1,
    "status_breakdown": 3,
    "threshold_sensitivity": 9,
    "warehouse_build": 8,
}


@pytest.fixture(scope="module")
def tables(small_data_dir, tmp_path_factory) -> str:
    empty_data_dir = tmp_path_factory.mktemp("empty")
    for name in (*TRIP_TABLES, *SCHEMAS):
        pq.write_table(
            pq.read_schema(table_path(small_data_dir, name)).empty_table(),
            table_path(str(empty_data_dir), name),
        )
    return str(empty_data_dir)


@pytest.mark.parametrize("name", get_all_queries())
def test_query_on_empty_tables(result_of, name):
    assert result_of(name).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
