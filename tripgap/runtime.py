"""Utilities for shared scratch space, checkpointing, size-checked broadcasts and concurrent actions.

All data is written under the cluster's ``spark.checkpoint.dir``, so it survives executor loss.
"""

import math
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, broadcast, count, expr, inline, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Broadcast size limits for in-memory rows and compressed files, respectively.
MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_FILE_BYTES = 8 << 20

_MAX_CONCURRENT_ACTIONS = 16

# A task with this many open files sorts its remaining rows by output partition. Spark's default of 0 sorts all rows.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Number of active ``session_settings`` contexts using each (session, config key) pair.
_SETTING_REF_COUNTS = Counter()
_SETTINGS_LOCK = Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. Only local sessions may fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tripgap-")
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """Return a unique path under the shared root for one run of ``job``."""
    return f"{get_shared_root(spark)}/tripgap/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that downstream consumers do not recompute it."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Checkpoint ``df`` and compute aggregate ``metrics`` (by default, the row count) in the same pass.

    Returns the checkpointed DataFrame followed by the metric values, with nulls replaced by 0.
    """
    observation = Observation()
    named_metrics = {
        f"measure_{i}": metric for i, metric in enumerate(metrics or [count("*")])
    }
    checkpointed_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in named_metrics.items()]
        )
    )
    metric_values = observation.get
    return checkpointed_df, *(metric_values[name] or 0 for name in named_metrics)


def materialize_and_compact(
    df: DataFrame, rows_per_partition: int, *metrics: Column
) -> tuple:
    """Checkpoint and coalesce a potentially small DataFrame, and return it with its row count and any ``metrics``.

    Targets one partition per ``rows_per_partition`` rows, and at least one per core, so that downstream stages do not
    run a task for every near-empty partition.
    """
    checkpointed_df, row_count, *metric_values = materialize_with_metrics(
        df, count("*"), *metrics
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_partition),
    )
    return checkpointed_df.coalesce(num_partitions), row_count, *metric_values


def _size_estimate_sql(column_path: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _size_estimate_sql(f"{column_path}.{field.name}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType | MapType):
        raise TypeError(f"Flatten {column_path} before its table is broadcast.")
    return (
        f"8L + coalesce(octet_length({column_path}), 0)"
        if isinstance(kind, StringType | BinaryType)
        else "8L"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a derived join input, estimate its size and add a broadcast hint if it is within the limit.

    Larger inputs use a sort-merge join. Once checkpointed, they reach the join through a plain shuffle exchange, which
    is the plan shape that adaptive query execution (AQE) needs to split skewed partitions.
    """
    row_size_sql = " + ".join(
        _size_estimate_sql(field.name, field.dataType) for field in df.schema
    )
    checkpointed_df, size_bytes = materialize_with_metrics(
        df, expr(f"sum({row_size_sql})")
    )
    return (
        broadcast(checkpointed_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else checkpointed_df.hint("merge")
    )


def broadcast_if_small_on_disk(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if plan statistics show that the table's files are small. Does not trigger a Spark job.

    Otherwise the table is returned unchanged, and AQE chooses the join strategy from its size at runtime.
    """
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return broadcast(table) if size_bytes <= MAX_BROADCAST_FILE_BYTES else table


def add_columns_without_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, so downstream filters do not re-evaluate them.

    Spark pushes filters through projections by inlining their expressions, but not through a generator.
    """
    struct_column = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(struct_column)))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, ahead of compute-heavy work on a small input.

    AQE coalesces partitions by data size and would otherwise run the work in a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently, so that a small one does not leave the cluster idle.

    Returns their results in order. If any fail, the others still finish before the first error is raised.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, skipping any that the user has already set.

    Contexts in different threads may overlap. A setting then keeps its first value until the last context exits.
    """
    acquired_keys = []
    try:
        with _SETTINGS_LOCK:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _SETTING_REF_COUNTS[spark, key]:
                    continue
                _SETTING_REF_COUNTS[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[int]:
    """Temporarily enable concurrent output writers, so a task can write several partitions without sorting.

    Yields the number of partitions that a task can write this way, which is at least one.
    """
    with session_settings(spark, {_MAX_WRITERS_SETTING: "64"}):
        yield max(1, int(spark.conf.get(_MAX_WRITERS_SETTING)) - 1)
