"""Summary tables that are updated incrementally, one month at a time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripgap.operators.monthly import merge_month
from tripgap.operators.profiles import route_summaries
from tripgap.operators.trips import enrich_trips
from tripgap.settings import CleaningRules
from tripgap.sources.stored import StoredTable


def merge_delivery(
    table: StoredTable,
    month: str,
    trips: DataFrame,
    lookup: DataFrame,
    rules: CleaningRules = CleaningRules(),
) -> None:
    """Merge one month's raw ``trips`` into the stored gap table, replacing any previous load of that month."""
    table.replace(
        merge_month(
            table.read() if table.exists else None,
            month,
            enrich_trips(trips, lookup, rules),
        )
    )


def read_gap_table(table: StoredTable) -> DataFrame:
    """Read the gap table without its internal per-month ``contributions`` column."""
    return table.read().drop("contributions")


def store_route_summaries(table: StoredTable, enriched: DataFrame) -> None:
    """Overwrite the route summaries for each ``file_month`` in ``enriched``, leaving other months unchanged."""
    table.replace_parts(route_summaries(enriched), col("file_month"))
