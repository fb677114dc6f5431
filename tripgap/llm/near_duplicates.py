"""Cluster near-duplicate documents with MinHash LSH, using odd sketches to filter the candidates.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two documents
cancel in the XOR of their sketches, so its population count estimates how many differ. The sketch is most accurate
when few samples differ, and stores 512 samples in the space of 32.

1. Deduplicate documents with identical shingle sets.
2. Treat sets that match in an LSH band as candidates, and cluster those with similar sketches.
3. Shuffle the text of cluster members only, and verify each edge against the full shingle sets.

No final edge relies on an estimate alone. With the default rules, the false negative rate is three in a million for a
pair exactly at the threshold, and two in a billion for a pair with similarity 0.85.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from tripgap.llm.batches import (
    binary_array,
    get_binary_buffers,
    list_array,
    splitmix64_finalize,
    lengths_to_offsets,
    iter_text_slices,
    iter_text_spans,
)
from tripgap.llm.linking import find_spanning_edges
from tripgap.llm.words import tokenize_on_whitespace, compute_rolling_hashes
from tripgap.operators.graphs import connected_components
from tripgap.operators.skew import with_group_totals
from tripgap.runtime import broadcast_if_small, materialize_and_compact

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024

# Multiplying by an odd number permutes the 32-bit values.
_PERMUTATIONS = (
    splitmix64_finalize(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    | 1
)
_SHINGLE_BATCH_SIZE = 128

# Materialized rows read per task. Wide rows carry a text or signature; narrow rows have only a few numeric columns.
_WIDE_ROWS = 10_000
_NARROW_ROWS = 250_000


@dataclass(frozen=True)
class SimilarityRules:
    """Settings for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. A task compares at most about twice ``block_rows`` documents, or twice ``block_bytes`` of
    text.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_rows: int = 6
    block_rows: int = 512
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and 0 < self.bands * self.band_rows <= NUM_PERMUTATIONS
        ):
            raise ValueError(
                f"Need a word per shingle, a percentage, and at most {NUM_PERMUTATIONS} samples in all bands."
            )

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to remain a candidate.

        This is the threshold minus 6.5 MinHash standard errors, or five standard errors of MinHash and sketch combined.
        """
        threshold = self.min_percent / 100
        return threshold - 6.5 * math.sqrt(
            threshold * (1 - threshold) / NUM_PERMUTATIONS
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes. A text under ``shingle_size`` words forms one shingle."""
    tokens = tokenize_on_whitespace(texts)
    padded_hashes = np.insert(
        tokens.hashes(), np.repeat(tokens.offsets[1:], shingle_size - 1), 0
    )
    window_hashes = compute_rolling_hashes(padded_hashes, shingle_size)
    shingle_sets = []
    starts = tokens.offsets[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    for start, length in zip(starts.tolist(), tokens.lengths.tolist()):
        shingles = np.sort(
            window_hashes[
                start : start + max(length - shingle_size + 1, min(length, 1))
            ]
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def compute_minhashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's MinHash signature, hashing each minimum together with its permutation index."""
    min_values = np.full((len(shingle_sets), NUM_PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    for row, shingles in zip(min_values, shingle_sets):
        values = (shingles.astype(np.uint32) | 1)[:, None]
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (values[start : start + _SHINGLE_BATCH_SIZE] * _PERMUTATIONS).min(
                    axis=0
                ),
                out=row,
            )
    return splitmix64_finalize(
        np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32 | min_values
    )


def build_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Return one sketch per row, packed as 64-bit words. A bit is set if an odd number of samples map to it."""
    bit_positions = (minhashes % SKETCH_BITS).astype(np.int64) + np.arange(
        len(minhashes)
    )[:, None] * SKETCH_BITS
    parity = (
        np.bincount(
            bit_positions.ravel(), minlength=len(minhashes) * SKETCH_BITS
        ).astype(np.uint8)
        & 1
    )
    return (
        np.packbits(parity).view(np.uint64).reshape(len(minhashes), SKETCH_BITS // 64)
    )


def estimate_jaccard_similarity(hamming_distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    unsaturated_fraction = np.maximum(
        1 - 2 * hamming_distances / SKETCH_BITS,
        math.exp(-4 * NUM_PERMUTATIONS / SKETCH_BITS),
    )
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(unsaturated_fraction)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], rules: SimilarityRules
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in iter_text_spans(batch["text"]):
            shingle_sets = compute_shingle_sets(
                batch["text"][span], rules.shingle_words
            )
            minhashes = compute_minhashes(shingle_sets)
            row_offsets = np.arange(len(shingle_sets) + 1)
            band_hashes = (
                minhashes[:, : rules.bands * rules.band_rows]
                .reshape(-1, rules.band_rows)
                .sum(axis=1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][span],
                    "text_hash": batch["text_hash"][span],
                    "n_bytes": batch["n_bytes"][span],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "bands": list_array(
                        row_offsets * rules.bands, band_hashes.view(np.int64)
                    ),
                    "sketch": binary_array(
                        row_offsets * SKETCH_BITS // 8, build_odd_sketches(minhashes)
                    ),
                }
            )


def _make_sketch_matcher(
    rows: pa.RecordBatch, rules: SimilarityRules
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = (
        get_binary_buffers(rows["sketch"])[1].view(np.uint64).reshape(rows.num_rows, -1)
    )
    meets_threshold = (
        estimate_jaccard_similarity(np.arange(SKETCH_BITS + 1)) >= rules.least_estimate
    )
    return lambda row_idx, candidates: candidates[
        meets_threshold[
            np.bitwise_count(sketches[candidates] ^ sketches[row_idx]).sum(axis=1)
        ]
    ]


def _make_exact_matcher(
    rows: pa.RecordBatch, rules: SimilarityRules
) -> Callable[[int, np.ndarray], np.ndarray]:
    filter_by_sketch = _make_sketch_matcher(rows, rules)
    shingle_sets = [
        shingles
        for texts in iter_text_slices([rows["text"]])
        for shingles in compute_shingle_sets(texts, rules.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    def find_matches(row_idx: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates := filter_by_sketch(row_idx, candidates)):
            return candidates
        candidate_shingles = np.concatenate(
            [shingle_sets[candidate] for candidate in candidates.tolist()]
        )
        is_shared = (
            shingle_sets[row_idx].take(
                np.searchsorted(shingle_sets[row_idx], candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * n_shared
            >= rules.min_percent * (sizes[row_idx] + sizes[candidates] - n_shared)
        ]

    return find_matches


def _compute_document_signatures(
    texts_df: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return one signature per ``doc_id``, along with the number of rows that share the ID."""
    signature_fields = (
        "n_shingles long, set_digest binary, bands array<long>, sketch binary"
    )
    schema = f"doc_id long, text_hash long, n_bytes int, {signature_fields}"
    signatures_df = texts_df.withColumn("n_bytes", octet_length("text")).mapInArrow(
        partial(_compute_signatures, rules=rules), schema
    )
    canonical_row = min_by(struct(*signatures_df.columns[1:]), "text_hash").alias("row")
    return (
        signatures_df.groupBy("doc_id")
        .agg(canonical_row, count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "row.*")
    )


def _find_candidate_edges(
    signatures_df: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return edges connecting shingle sets that share an LSH bucket and have similar sketches."""
    bands_df = signatures_df.select(explode("bands").alias("group_id"), "doc_id")
    buckets_df = bands_df.groupBy("group_id").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("oldest"),
        bit_xor(xxhash64("doc_id")).alias("roll"),
    )
    # Near duplicates collide in most bands, so deduplicate buckets that have identical members.
    unique_buckets_df = (
        buckets_df.filter("size > 1")
        .groupBy("size", "oldest", "roll")
        .agg(F.min("group_id").alias("group_id"))
    )
    members_df = bands_df.join(
        broadcast_if_small(unique_buckets_df.drop("roll")), "group_id"
    )
    members_df = members_df.join(
        signatures_df.select("doc_id", "sketch"), "doc_id"
    ).withColumns(
        {
            "load": lit(1 / rules.block_rows),
            "group_load": col("size") / rules.block_rows,
        }
    )
    return find_spanning_edges(
        members_df, ["sketch"], partial(_make_sketch_matcher, rules=rules), _NARROW_ROWS
    )


def _get_cluster_members(
    signatures_df: DataFrame, clusters_df: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return the cluster members with every column that ``find_spanning_edges`` needs except ``text``."""
    load = greatest(
        col("n_bytes") / rules.block_bytes, lit(1 / rules.block_rows)
    ).alias("load")
    members_df = signatures_df.join(
        clusters_df.selectExpr("vertex AS doc_id", "component AS group_id"), "doc_id"
    )
    members_df, _ = materialize_and_compact(
        members_df.select("group_id", "doc_id", "text_hash", "sketch", load),
        _NARROW_ROWS,
    )
    doc_id = col("doc_id")
    return with_group_totals(
        members_df,
        "group_id",
        doc_id,
        size=(F.sum, lit(1)),
        group_load=(F.sum, col("load")),
        oldest=(F.min, doc_id),
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum ID in its connected component) and
    ``kept`` (true for the document with that ID).

    The full ``text`` is tokenized on ASCII whitespace with A-Z lowercased. Null or blank texts have no shingles and
    never match. Rows with a null ID are excluded. Rows that share an ID are counted in ``n_rows`` and treated as one
    document, represented by the text with the lowest hash. Other columns are ignored.
    """
    texts_df = docs_df.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    texts_df = texts_df.filter("doc_id IS NOT NULL")
    signatures_df, _, max_rows_per_id = materialize_and_compact(
        _compute_document_signatures(texts_df, rules), _WIDE_ROWS, F.max("n_rows")
    )
    unique_signatures_df = (
        signatures_df.filter("n_shingles > 0")
        .groupBy("set_digest", "bands", "sketch")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    unique_signatures_df, _ = materialize_and_compact(
        unique_signatures_df.drop("set_digest"), _WIDE_ROWS
    )

    clusters_df = connected_components(
        _find_candidate_edges(unique_signatures_df, rules)
    )
    members_df = texts_df.join(
        broadcast_if_small(_get_cluster_members(signatures_df, clusters_df, rules)),
        ["doc_id", "text_hash"],
    )
    if max_rows_per_id > 1:
        members_df = members_df.distinct()
    edges_df = find_spanning_edges(
        members_df,
        ["sketch", "text"],
        partial(_make_exact_matcher, rules=rules),
        _WIDE_ROWS,
    )

    components_df = signatures_df.join(
        connected_components(edges_df).withColumnRenamed("vertex", "doc_id"),
        "doc_id",
        "left",
    )
    components_df = components_df.selectExpr(
        "doc_id",
        "n_shingles",
        "n_rows",
        "coalesce(component, doc_id) AS reached",
        "if(n_shingles > 0, set_digest, unhex(hex(doc_id))) AS copies",
    )
    components_df, _ = materialize_and_compact(components_df, _NARROW_ROWS)
    groups_df = with_group_totals(
        components_df, "copies", col("doc_id"), component_id=(F.min, col("reached"))
    )
    return groups_df.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs_df: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Keep one row per group, with the lowest ``doc_id``. All columns and all rows with a null ID are preserved."""
    duplicates_df = find_near_duplicate_groups(docs_df, rules).filter(
        "NOT kept OR n_rows > 1"
    )
    duplicate_ids_df = broadcast_if_small(duplicates_df.select("doc_id", "kept"))
    join_condition = docs_df["doc_id"] == duplicate_ids_df["doc_id"]
    repeated_rows_df = docs_df.join(
        duplicate_ids_df, join_condition & duplicate_ids_df["kept"], "left_semi"
    )
    deduplicated_df = (
        repeated_rows_df.groupBy("doc_id")
        .agg(min_by(struct("*"), xxhash64("text")).alias("row"))
        .select("row.*")
    )
    return docs_df.join(duplicate_ids_df, join_condition, "left_anti").union(
        deduplicated_df
    )
