"""Incremental monthly updates to the gap table, without reprocessing earlier trips.

Each bucket stores the contribution of every ``file_month``, so a redelivered month can replace its previous counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from tripgap.operators.gap import BUCKET_KEYS, WEEK_HOUR_KEYS, add_gap, count_by_cell


def merge_month(existing: DataFrame | None, month: str, trips: DataFrame) -> DataFrame:
    """Merge the enriched ``trips`` into the gap table, replacing any previous contribution from ``month``.

    Existing buckets are updated, new ones are inserted, and those left with no contributions are dropped.
    """
    contribution = struct(
        lit(month).alias("file_month"), "demand_trips", "supply_trips"
    )
    buckets = count_by_cell(trips, *WEEK_HOUR_KEYS).select(
        *BUCKET_KEYS, array(contribution).alias("contributions")
    )
    if existing is not None:
        other_months = F.filter(
            "contributions", lambda entry: entry["file_month"] != month
        )
        joined = existing.select(*BUCKET_KEYS, other_months.alias("others")).join(
            buckets, BUCKET_KEYS, "full"
        )
        contributions_sql = "concat(coalesce(others, array()), coalesce(contributions, array())) AS contributions"
        buckets = joined.selectExpr(*BUCKET_KEYS, contributions_sql).filter(
            "size(contributions) > 0"
        )
    totals = [
        f"aggregate(contributions.{column}, 0L, (total, trips) -> total + trips) AS {column}"
        for column in ("demand_trips", "supply_trips")
    ]
    return add_gap(
        buckets.selectExpr(*BUCKET_KEYS, *totals, "contributions")
    ).selectExpr(
        "*",
        "size(contributions) AS source_months",
        "array_max(contributions.file_month) AS last_file_month",
    )
