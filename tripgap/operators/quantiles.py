"""Exact quantiles from value histograms. Only the histogram is sorted, so a group's rows are never held in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column,
    **quantiles: float,
) -> DataFrame:
    """Compute exact weighted quantiles of ``value_col`` per group.

    ``quantiles`` maps output column names to fractions. Each result is the smallest value whose cumulative share of
    ``weight`` reaches that fraction. ``total_weight`` covers all rows and ``known_weight`` those with a non-null value.
    Intended for coarse units, such as cents or seconds, where cardinality stays bounded even for hot keys.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.sum(weight).alias("weight"))
    window = Window.partitionBy(*keys)
    non_null_weight = F.sum(expr(f"nvl2({value_col}, weight, 0)"))
    cumulative = histogram.withColumns(
        {
            "up_to": non_null_weight.over(window.orderBy(value_col)),
            "known": non_null_weight.over(window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("weight").alias("total_weight"),
        F.max("known").alias("known_weight"),
        *[
            expr(f"min({value_col}) FILTER (WHERE up_to >= {q} * known) AS {name}")
            for name, q in quantiles.items()
        ],
    )
