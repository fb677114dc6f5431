"""Helpers for collecting Spark task metrics and generating enough synthetic trips to make costs measurable."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import (
    LOOKUP,
    TRIP_SCHEMA,
    make_download_row,
    make_trip,
    write_parquet,
)
from tripgap.sources.trip_files import TRIP_COLUMNS

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class TaskMetrics(NamedTuple):
    shuffled_bytes: int
    # Peak execution memory (sorts, aggregations, joins) of any task that wrote files without reading shuffle data.
    writer_memory_bytes: int
    # Maximum number of rows written by a single task.
    writer_rows: int
    rows_read: int


def collect_task_metrics(
    spark: SparkSession, tmp_dir: Path, action: Callable[[], object]
) -> TaskMetrics:
    """Run ``action`` with an event log under ``tmp_dir`` and aggregate its task metrics."""
    log_dir = Path(tempfile.mkdtemp(dir=tmp_dir))
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    assert tasks
    tasks_without_shuffle_read = [
        task for task in tasks if not task["Shuffle Read Metrics"]["Total Records Read"]
    ]
    writer_tasks = [
        task
        for task in tasks_without_shuffle_read
        if task["Output Metrics"]["Records Written"]
    ]
    return TaskMetrics(
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
        max((task["Peak Execution Memory"] for task in writer_tasks), default=0),
        max(task["Output Metrics"]["Records Written"] for task in tasks),
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
    )


def generate_trips(spark: SparkSession, n_trips: int, n_months: int = 1) -> DataFrame:
    """Generate distinct, valid trips for one day, cycling ``file_month`` through the year's first ``n_months``."""
    defaults = make_trip()
    columns = {
        name: lit(defaults.get(name)).cast(dtype)
        for name, dtype in TRIP_COLUMNS.items()
    }
    overrides = {
        "vendorid": "id",
        "tpep_pickup_datetime": "TIMESTAMP_NTZ '2023-05-01 08:00:00'",
        "tpep_dropoff_datetime": "TIMESTAMP_NTZ '2023-05-01 08:10:00'",
        "pulocationid": "1 + pmod(xxhash64(id, 1), 3)",
        "dolocationid": "1 + pmod(xxhash64(id, 2), 3)",
        **{
            name: f"pmod(xxhash64(id, '{name}'), 999) / 100D"
            for name in ("extra", "tip_amount", "tolls_amount")
        },
        "file_month": f"format_string('2023-%02d', 1 + id % {n_months})",
    }
    columns |= {name: F.expr(expr) for name, expr in overrides.items()}
    return spark.range(0, n_trips, 1, 2).select(
        *[column.alias(name) for name, column in columns.items()]
    )


def write_trip_tables(spark: SparkSession, data_dir: Path, n_trips: int) -> str:
    """Write two file months of ``generate_trips`` output, their download records and the zone lookup to ``data_dir``."""
    generate_trips(spark, n_trips, 2).write.parquet(f"{data_dir}/trips.parquet")
    write_parquet(data_dir / "trips_legacy.parquet", TRIP_SCHEMA, [])
    write_parquet(
        data_dir / "trip_files.parquet",
        "trip_files",
        [make_download_row(n, f"2023-0{n}", None) for n in (1, 2)],
    )
    write_parquet(data_dir / "zone_lookup.parquet", "zone_lookup", LOOKUP)
    return str(data_dir)
