"""Key-based deduplication, upserts and filtering that are independent of partitioning and safe for hot keys."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    isnotnull,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from tripgap.runtime import materialize_with_metrics

# Target task sizes for duplicate detection: the number of hashes to count, or of full rows to compare.
HASHES_PER_TASK = 1_000_000
ROWS_PER_TASK = 250_000

DUPLICATE_CANDIDATE_FLAG = "is_suspect"


def _select_per_key(
    df: DataFrame, keys: Sequence[str], order: str, agg_func
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), order).alias("picked")
    )
    return selected.select(*keys, "picked.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the smallest ``order`` for each key. Each task shuffles only one row per key."""
    return _select_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the largest ``order`` for each key."""
    return _select_per_key(df, keys, order, max_by)


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``existing``, replacing rows with matching keys and inserting the rest."""
    return (
        existing.join(updates, list(keys), "left_anti")
        .unionByName(updates)
        .select(*updates.columns)
    )


def apply_bloom_filter(
    df: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    num_words: int = 1 << 22,
    how: str = "left_semi",
) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose key is in ``build_side``, plus a few false positives.

    The key types must match. Each key sets four bits of one 64-bit word of the Bloom filter. Only the words are
    broadcast, at most ``num_words`` of them. With the default, 30 million keys give a 3% false positive rate.
    ``how="left_anti"`` returns the exact complement, and ``how="left"`` returns all rows, with matches marked by
    ``DUPLICATE_CANDIDATE_FLAG``.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hashed, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    by_word = build_side.selectExpr(f"{hash_sql} AS hashed").groupBy(
        expr(f"pmod(hashed, {num_words}) AS word")
    )
    bloom_filter = broadcast(by_word.agg(expr(f"bit_or({mask_sql}) AS bits")))
    might_contain = expr(
        f"word = pmod(hashed, {num_words}) AND ({mask_sql}) & ~bits = 0"
    )
    joined = (
        df.withColumn("hashed", expr(hash_sql))
        .join(bloom_filter, might_contain, how)
        .drop("hashed")
    )
    return (
        joined.withColumn(DUPLICATE_CANDIDATE_FLAG, isnotnull("bits")).drop(
            "word", "bits"
        )
        if how == "left"
        else joined
    )


def _count_key_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            batch["key_hash"].value_counts().flatten(), ["key_hash", "copies"]
        )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], max_distinct_keys: int | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """Separate rows known to be unique from duplicate candidates: all duplicate keys plus a few false positives.

    Only a hash of each key is shuffled. Collisions only add candidates, so the caller must compare those in full.
    Returns all rows with ``DUPLICATE_CANDIDATE_FLAG``, the candidates alone, and the number of tasks needed to
    compare them.

    ``df`` is scanned once for its hashes, and again for each result that is used. It is also counted to size the
    tasks, unless ``max_distinct_keys`` gives an upper estimate of the number of distinct keys.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    max_distinct_keys = df.count() if max_distinct_keys is None else max_distinct_keys
    hashed = df.withColumn("key_hash", xxhash64(*keys))
    # Counting per batch reduces hot-key skew like a partial aggregate, without buffering a task's whole input.
    batch_counts = hashed.select("key_hash").mapInArrow(
        _count_key_hashes, "key_hash bigint, copies bigint"
    )
    partitioned_counts = batch_counts.repartition(
        max(parallelism, math.ceil(max_distinct_keys / HASHES_PER_TASK)), "key_hash"
    )
    totals = partitioned_counts.groupBy("key_hash").agg(F.sum("copies").alias("copies"))
    duplicate_hashes, duplicate_row_count = materialize_with_metrics(
        totals.filter("copies > 1"), F.sum("copies")
    )
    flagged, candidates = (
        apply_bloom_filter(hashed, duplicate_hashes, ["key_hash"], how=how).drop(
            "key_hash"
        )
        for how in ("left", "left_semi")
    )
    return (
        flagged,
        candidates,
        max(parallelism, math.ceil(duplicate_row_count / ROWS_PER_TASK)),
    )
