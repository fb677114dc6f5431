"""Tests for shared directories, broadcast limits, concurrent actions and task retries."""

from contextlib import ExitStack
from pathlib import Path
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct

from tripgap import runtime
from tripgap.jobs.streets import store_extract
from tripgap.sources.stored import StoredTable


def test_work_dirs_are_unique_and_under_session_checkpoint_dir(spark):
    root = runtime.get_shared_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or root).rstrip("/")
    assert runtime.new_work_dir(spark, "job") != runtime.new_work_dir(spark, "job")
    assert root.removeprefix("file:") in runtime.new_work_dir(spark, "job")
    assert root.removeprefix("file:") in spark.sparkContext.getCheckpointDir()


def test_broadcast_limit_applies_to_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1_000)

    def is_broadcast(text_length: int) -> bool:
        right_df = spark.range(2).select(
            "id", struct(lit("x" * text_length).alias("text")).alias("nested")
        )
        joined_df = spark.range(10**9).join(runtime.broadcast_if_small(right_df), "id")
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert is_broadcast(400) and not is_broadcast(500)
    with pytest.raises(TypeError, match="Flatten"):
        runtime.broadcast_if_small(spark.range(1).selectExpr("array(id) AS ids"))


def test_compaction_derives_partition_count_from_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    overpartitioned_df = spark.range(0, 10 * cores, 1, 3 * cores)
    for rows_per_task, expected_partitions in [(1_000, cores), (5, 2 * cores)]:
        compacted_df, num_rows, max_id = runtime.materialize_and_compact(
            overpartitioned_df, rows_per_task, F.max("id")
        )
        assert (compacted_df.count(), num_rows, max_id) == (
            10 * cores,
            10 * cores,
            10 * cores - 1,
        )
        assert compacted_df.rdd.getNumPartitions() == expected_partitions


def test_actions_run_concurrently_and_all_finish_before_error_is_raised(spark):
    barrier, results = Barrier(2, timeout=30), []
    assert sorted(runtime.run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_session_settings_do_not_override_user_config(spark):
    user_set_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_values = spark.conf.get(user_set_key), spark.conf.get(unset_key)
    with runtime.session_settings(spark, {user_set_key: "UTC", unset_key: "7"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
            original_values[0],
            "7",
        )
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == original_values


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_context:
        first_context.enter_context(runtime.session_settings(spark, {conf_key: "7"}))
        with runtime.session_settings(spark, {conf_key: "7"}):
            first_context.close()
            assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key, None) is None


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    def yield_batches_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of the executor.")

    return df.mapInArrow(yield_batches_then_fail, df.schema)


def test_retried_write_tasks_do_not_duplicate_rows(spark, tmp_path):
    points_expr = "array(struct(0D AS lng, 0D AS lat), struct(double(id) AS lng, 1D AS lat)) AS points"
    streets_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id AS osm_id", "'primary' AS highway", "'Main' AS street_name", points_expr
    )
    extract = StoredTable(spark, str(tmp_path / "extract"))
    table = StoredTable(spark, str(tmp_path / "table"))
    table.replace(fail_first_task_attempt(streets_df))
    for stored_df in (
        store_extract(extract, fail_first_task_attempt(streets_df)),
        table.read(),
    ):
        assert tuple(stored_df.agg(count("*"), count_distinct("osm_id")).first()) == (
            60_000,
            60_000,
        )
    assert len(list(Path(extract.folder).glob("part-*"))) == 2
