"""Skew-resistant group operations that stay distributed when one key holds a large share of the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, spark_partition_id

from tripgap.runtime import materialize

Aggregate = tuple[Callable[[Column], Column], Column]


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def with_group_totals(
    df: DataFrame, key: str, row_id: Column, **aggregates: Aggregate
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window aggregate, without shuffling a whole group to one task.

    Each aggregate pairs a function that can merge its own partial results (``sum``, ``min``, ``max``, ``bit_xor``)
    with its input column. Groups are salted by ``row_id``, so the final merge reads only one row per key and salt.
    Keys must not be null.
    """
    salted = df.withColumn(
        "salt", pmod(F.hash(row_id), lit(get_shuffle_partition_count(df.sparkSession)))
    )
    partials = salted.groupBy(key, "salt").agg(
        *[fn(value).alias(name) for name, (fn, value) in aggregates.items()]
    )
    totals = partials.withColumns(
        {
            name: fn(name).over(Window.partitionBy(key))
            for name, (fn, _) in aggregates.items()
        }
    )
    return salted.join(totals, [key, "salt"]).drop("salt")


def partition_by_range(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition ``df`` by ``order``, add the partition ID as ``range_no``, and materialize the result.

    Partitions are roughly equal in size and numbered in sort order.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("range_no", spark_partition_id())
    )


def with_running_total(
    df: DataFrame, key: str, order: list[str], output_col: str, value: Column
) -> DataFrame:
    """Add the cumulative sum of ``value`` per ``key``, up to and including the current row.

    ``range_no`` must number bounded-size ranges sorted by ``order``, as produced by ``partition_by_range``. The sum
    is computed within each range of a group, then offset by the total of that group's preceding ranges.
    """
    range_window = (
        Window.partitionBy(key, "range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_window = (
        Window.partitionBy(key)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = df.groupBy(key, "range_no").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        key,
        "range_no",
        coalesce(F.sum("total").over(offset_window), lit(0)).alias("carried"),
    )
    result = df.join(offsets, [key, "range_no"]).withColumn(
        output_col, col("carried") + F.sum(value).over(range_window)
    )
    return result.drop("carried")
