"""Streaming jobs that append trips to a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, xxhash64

from tripgap.jobs import daily_trips
from tripgap.operators.trips import enrich_trips
from tripgap.settings import CleaningRules
from tripgap.streaming.runner import StreamJob


def enrich_new_trips(
    job: StreamJob,
    locations: Sequence[str],
    lookup: DataFrame,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Clean and enrich new trips, append them to a table partitioned by pickup day, and return the table."""
    enriched = daily_trips.rebalance_by_day(
        enrich_trips(job.read_trips(locations), lookup, rules)
    )
    job.append(enriched, "enriched_trips", [daily_trips.DAY_COLUMN])
    return job.read_appended(enriched, "enriched_trips")


def _row_hashes(df: DataFrame) -> dict[str, Column]:
    """Return two 64-bit hashes that match for equal rows, where null equals null, NaN equals NaN and -0.0 equals 0.0."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*df.columns, *[isnull(name) for name in df.columns]]
    return {
        "digest_a": xxhash64(*hash_inputs),
        "digest_b": xxhash64(*reversed(hash_inputs)),
    }


def append_distinct_trips(job: StreamJob, locations: Sequence[str]) -> DataFrame:
    """Append new records, deduplicated across all batches, and return the table.

    Duplicates can arrive arbitrarily late, so every record's hash is kept in an on-disk state store. Streaming
    deduplication only runs after the shuffle, so a heavily duplicated record would cause task skew. The file loader
    therefore deduplicates each batch first, which it can do before its own shuffle.
    """
    trips = job.read_trips(locations, distinct=True)
    hashes = _row_hashes(trips)
    # This is the only shuffle the stateful operator needs. Hashes do not compress, so add them after the shuffle.
    repartitioned = trips.repartition(*hashes.values())
    deduplicated = (
        repartitioned.withColumns(hashes).dropDuplicates(list(hashes)).drop(*hashes)
    )
    job.append(deduplicated, "distinct_trips")
    return job.read_appended(deduplicated, "distinct_trips")
