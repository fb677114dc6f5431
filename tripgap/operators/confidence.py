"""Estimate the confidence of each cell's status with a Poisson bootstrap.

Trips on the same day are correlated through weather and events, so whole days are resampled rather than single trips.
Weights are derived from a hash of the day and replicate, so they are consistent across cells and task retries.
"""

import math
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first, lit, percentile, pmod, when, xxhash64

from tripgap.functions.numbers import rounded_fraction
from tripgap.operators.gap import count_by_cell, classify_ratio
from tripgap.operators.timing import filter_reported_cells
from tripgap.operators.trips import PICKUP_TIME
from tripgap.runtime import repartition_across_cores
from tripgap.settings import GapRules

_DRAW_RANGE = 2**24

# The Poisson(1) CDF scaled to the draw range, for inverse transform sampling. The range cannot resolve values above 10.
_POISSON_CDF_THRESHOLDS = [
    round(_DRAW_RANGE * total / math.e)
    for total in accumulate(1 / math.factorial(k) for k in range(10))
]


def _sample_poisson(uniform_draw: Column) -> Column:
    return reduce(
        add,
        [
            (uniform_draw >= threshold).cast("int")
            for threshold in _POISSON_CDF_THRESHOLDS
        ],
    )


def bootstrap_status_confidence(
    trips: DataFrame,
    rules: GapRules = GapRules(),
    num_replicates: int = 200,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each reported cell's ratio, its confidence interval, and the fraction of replicates matching its status."""
    daily_counts = count_by_cell(trips, col(PICKUP_TIME).cast("date").alias("day"))
    reported_counts = filter_reported_cells(
        repartition_across_cores(daily_counts, "h3_cell"), rules
    )
    replicated_counts = reported_counts.selectExpr(
        "*", f"explode(sequence(0, {num_replicates})) AS replicate"
    ).withColumn("draw", pmod(xxhash64("day", "replicate", lit(seed)), _DRAW_RANGE))
    # Replicate 0 is the observed data.
    is_resampled = col("replicate") > 0
    weighted_counts = replicated_counts.withColumn(
        "weight", when(is_resampled, _sample_poisson(col("draw"))).otherwise(1)
    )
    supply, demand = (
        F.sum(col(col_name) * col("weight"))
        for col_name in ("supply_trips", "demand_trips")
    )
    ratios = weighted_counts.groupBy("h3_cell", "replicate").agg(
        rounded_fraction(supply, demand).alias("ratio")
    )

    status = classify_ratio(col("ratio"), rules.balanced_from, rules.balanced_to)
    cell_window = Window.partitionBy("h3_cell").orderBy("replicate")
    ratios_with_observed = ratios.withColumns(
        {
            "zone_status": first(status).over(cell_window),
            "supply_demand_ratio": first("ratio").over(cell_window),
        }
    )
    replicates_by_cell = ratios_with_observed.filter(is_resampled).groupBy(
        "h3_cell", "zone_status", "supply_demand_ratio"
    )
    return replicates_by_cell.agg(
        percentile("ratio", (1 - confidence_level) / 2).alias("ratio_low"),
        percentile("ratio", (1 + confidence_level) / 2).alias("ratio_high"),
        avg((status == col("zone_status")).cast("int")).alias("status_agreement"),
    )
