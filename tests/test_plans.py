"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.costs import MAX_WRITERS_CONF, collect_task_metrics, write_trip_tables
from tripgap import runtime
from tripgap.operators import graphs
from tripgap.plans.registry import get_all_queries

SINGLE_SCAN_QUERIES = [
    "revenue_loss",
    "gap_cells",
    "row_funnel",
    "top_cell_drilldown",
    "neighbour_surplus",
    "cell_flow_matrix",
    "monthly_cell_status",
    "dropoff_wait_times",
]


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, small_data_dir):
    """Yield a function returning a query's executed plan, with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with runtime.session_settings(spark, settings):
        yield lambda name: get_executed_plan(
            get_all_queries()[name](spark, small_data_dir)
        )


def find_trip_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/trips.parquet" in line
    ]


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_trips_are_scanned_once_in_jvm_and_partially_aggregated_before_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    (scan,) = find_trip_scans(plan)
    above_scan = plan[: plan.index(scan)]
    assert "partial_" in above_scan[above_scan.rindex(" Exchange ") :].splitlines()[1]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_revenue_loss_uses_column_pruning_and_predicate_pushdown(plan_of):
    (scan,) = find_trip_scans(plan_of("revenue_loss"))
    assert len(re.search(r"ReadSchema: struct<(.*)>", scan)[1].split(",")) == 8
    assert (
        "GreaterThanOrEqual(fare_amount,2.5)" in scan
        and "LessThanOrEqual(trip_distance,100.0)" in scan
    )


def test_lookup_is_broadcast_only_within_size_limit(plan_of, monkeypatch):
    assert "hashpartitioning" not in plan_of("staged_trips")
    monkeypatch.setattr(runtime, "MAX_BROADCAST_FILE_BYTES", 100)
    assert "Broadcast" not in plan_of("staged_trips")


@pytest.mark.parametrize("name", ["streets_by_class", "street_funnel"])
def test_streets_are_counted_without_building_geometries(plan_of, name):
    assert "collect_list" not in plan_of(name)


def test_only_refund_candidates_are_shuffled(plan_of, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    plan = plan_of("refunded_trips")
    above_scan = plan[: plan.index(find_trip_scans(plan)[0])]
    assert (
        "SortMergeJoin" in above_scan
        and "LeftSemi" in above_scan[above_scan.rindex(" Exchange hash") :]
    )


def test_backfill_writer_memory_does_not_grow_with_trip_count(spark, tmp_path):
    def measure_writer_memory(num_trips: int) -> int:
        input_dir = write_trip_tables(spark, tmp_path / str(num_trips), num_trips)

        def run_backfill() -> None:
            assert (
                sum(
                    row.trip_count
                    for row in get_all_queries()["enrichment_backfill"](
                        spark, input_dir
                    ).collect()
                )
                == num_trips
            )

        return collect_task_metrics(spark, tmp_path, run_backfill).writer_memory_bytes

    assert measure_writer_memory(100) == measure_writer_memory(40_000)


def test_backfill_writer_memory_is_constant_with_concurrent_writers_disabled(
    spark, tmp_path
):
    def measure_writer_memory(num_trips: int) -> int:
        input_dir = write_trip_tables(spark, tmp_path / str(num_trips), num_trips)

        def run_backfill() -> None:
            monthly_df = (
                get_all_queries()["enrichment_backfill"](spark, input_dir)
                .groupBy("file_month")
                .sum("trip_count")
            )
            assert dict(monthly_df.collect()) == {
                "2023-01": num_trips // 2,
                "2023-02": num_trips // 2,
            }

        return collect_task_metrics(spark, tmp_path, run_backfill).writer_memory_bytes

    with runtime.session_settings(spark, {MAX_WRITERS_CONF: "0"}):
        assert measure_writer_memory(100) == measure_writer_memory(40_000)


def test_model_data_tests_do_not_rescan_trips(plan_of):
    assert not find_trip_scans(plan_of("model_data_tests"))


@pytest.mark.parametrize(
    "name", ["fleet_rebalancing_moves", "neighbourhood_embeddings", "hub_road_reach"]
)
def test_blocks_use_multiple_partitions_even_on_small_tables(
    spark, data_dir, monkeypatch, name
):
    df_class = type(spark.range(0))
    partition_counts = []

    def make_repartition_spy(original):
        return lambda df, count, *keys: partition_counts.append(count) or original(
            df, count, *keys
        )

    for method in ("repartition", "repartitionByRange"):
        monkeypatch.setattr(
            df_class, method, make_repartition_spy(getattr(df_class, method))
        )
    get_all_queries()[name](spark, data_dir)
    assert partition_counts and min(partition_counts) > 1


def test_components_and_stationary_distribution_avoid_single_partition_udfs(
    spark, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    cycle_df = spark.range(6).selectExpr(
        "id AS src", "(id + 1) % 6 AS dst", "0.1D AS chance"
    )
    graphs.compute_stationary_distribution(
        cycle_df, spark.range(6).selectExpr("id AS vertex", "id / 15 AS chance")
    )
    assert not re.search("Pandas|Arrow", "".join(plans))
    graphs.connected_components(cycle_df)
    partition_counts = re.findall(
        r"rangepartitioning\(.*, (\d+)\)",
        "".join(plan for plan in plans if "MapInArrow" in plan),
    )
    assert (
        partition_counts
        and min(map(int, partition_counts)) > 1
        and "SinglePartition" not in "".join(plans)
    )
