"""Compute the corpus-wide counts of the n-grams ending at each token.

Joining one row per token and order to a table of counts would shuffle many times the corpus size, and frequent n-grams
would skew a few tasks. Instead, the corpus is split into *slices*. A slice sends each distinct n-gram once, with its
local count, to the *shard* that the n-gram hashes to. A shard sums the counts and responds in request order, so
responses need not include the n-grams. Even an n-gram that makes up a third of the text is just one entry per slice.

Each request from a slice to a shard is a single row of packed integers. To keep those small, frequent words are
encoded by frequency rank. All other words are encoded by hash, so the vocabulary is unbounded and counts stay exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from tripgap.llm.batches import (
    list_array,
    splitmix64_finalize,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    find_run_starts,
    iter_text_spans,
    split_by_weight,
    rebatch_by_key,
)
from tripgap.llm.words import tokenize_on_whitespace, hash_strings
from tripgap.operators.skew import get_shuffle_partition_count
from tripgap.runtime import materialize_with_metrics

_TOKEN_BATCH_SIZE = 1 << 17
_START_TOKEN = 0
_UNRANKED_FLAG = np.uint64(1 << 63)


class DocumentRole(IntEnum):
    """A document's data split. All are scored; ``KEPT`` and ``HELD`` are training data, with ``HELD`` held out."""

    UNSEEN = 0
    KEPT = 1
    HELD = 2


@dataclass(frozen=True)
class MemoryLimits:
    """Limits on memory usage. They do not affect the counts."""

    slice_bytes: int = 6 << 20
    shard_tokens: int = 1 << 20
    ranked_words: int = 1 << 21


class TokenCounts(NamedTuple):
    """Per-token counts for a batch of documents. Row ``k`` holds the counts of the ``k + 1``-gram and its context."""

    doc_ids: pa.Array
    roles: np.ndarray
    lengths: np.ndarray
    matches: np.ndarray
    contexts: np.ndarray


def pack_integers(*columns: np.ndarray) -> bytes:
    """Encode unsigned integers as 7-bit varints, grouped by byte position, and compress them with Zstandard."""
    values = np.concatenate(columns, dtype=np.uint64, casting="unsafe")
    groups = [len(values).to_bytes(8, "little")]
    while len(values):
        has_more = values > 0x7F
        groups.append(values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7)
        values = values[np.flatnonzero(has_more)] >> 7
    return zstandard.compress(b"".join(groups), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_integers`` into one array of the concatenated columns."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    values = np.zeros(int.from_bytes(data[:8].tobytes(), "little"), np.uint64)
    indices = np.arange(len(values))
    data = data[8:]
    shift = 0
    while len(indices):
        group = data[: len(indices)]
        data = data[len(indices) :]
        values[indices] |= (group & 0x7F).astype(np.uint64) << shift
        indices = indices[np.flatnonzero(group > 0x7F)]
        shift = shift + 7
    return values


def _tokenize_slices(
    batches: Iterator[pa.RecordBatch], sizing: MemoryLimits
) -> Iterator[tuple]:
    """Yield each slice's documents, vocabulary hashes, tokens as vocabulary indices, and document lengths."""
    for batch in batches:
        for span in iter_text_spans(batch["text"], sizing.slice_bytes):
            words = tokenize_on_whitespace(batch["text"][span])
            # The end-of-document token uses the hash of a newline, which can never be a word.
            hashes = (
                np.append(
                    hash_strings(words.vocabulary), hash_strings(pa.array(["\n"]))
                )
                | _UNRANKED_FLAG
            )
            yield batch[span], hashes, np.insert(
                words.codes, words.offsets[1:], len(hashes) - 1
            ), words.lengths + 1


def _count_words(
    batches: Iterator[pa.RecordBatch], sizing: MemoryLimits
) -> Iterator[pa.RecordBatch]:
    for _, hashes, tokens, _ in _tokenize_slices(batches, sizing):
        counts = np.bincount(tokens)
        yield pa.record_batch(
            {"word": hashes.view(np.int64)[counts > 0], "count": counts[counts > 0]}
        )


def _make_rank_lookup(by_rank: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    hashes = np.append(np.uint64(_START_TOKEN), by_rank.view(np.uint64))
    ranks = np.argsort(hashes)
    hashes, ranks = hashes[ranks], ranks.astype(np.uint32)

    def encode_words(word_hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(hashes, word_hashes, "right") - 1
        return np.where(hashes[indices] == word_hashes, ranks[indices], word_hashes)

    return encode_words


def _encode_slices(
    batches: Iterator[pa.RecordBatch], lookup: Callable, sizing: MemoryLimits
) -> Iterator[pa.RecordBatch]:
    for docs, hashes, tokens, lengths in _tokenize_slices(batches, sizing):
        list_columns = [
            list_array([0, len(docs)], values)
            for values in (docs["doc_id"], docs["role"], lengths)
        ]
        body = pa.array([pack_integers(lookup()(hashes)[tokens])])
        yield pa.record_batch(
            [*list_columns, body], ["doc_ids", "roles", "lengths", "body"]
        )


def _hash_ngrams(columns: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda acc, codes: splitmix64_finalize(acc ^ codes), columns, np.uint64(1 << 62)
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int32)
    ranks[order[1:]] = np.cumsum(np.diff(keys[order]) > 0, dtype=np.int32)
    return ranks


class _CorpusSlice:
    """A decoded slice with start tokens before each document. Requests and responses share one n-gram ordering."""

    def __init__(self, row: pa.RecordBatch, order: int, shards: int):
        self._order, self._shards = order, shards
        self._doc_ids = row["doc_ids"].flatten()
        self._doc_roles = row["roles"].flatten().to_numpy()
        self._lengths = row["lengths"].flatten().to_numpy()
        start_positions = np.repeat(lengths_to_offsets(self._lengths)[:-1], order - 1)
        self._codes = np.insert(
            unpack_integers(row["body"][0].as_py()), start_positions, _START_TOKEN
        )
        self._roles = np.repeat(self._doc_roles, self._lengths + order - 1)
        # Count only a document's last start token, since it ends the context of the first word.
        self._roles[
            (self._codes == _START_TOKEN) & (np.roll(self._codes, -1) == _START_TOKEN)
        ] = DocumentRole.UNSEEN

    def _grams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each order, yield the id of the n-gram ending at each position, and one end position and shard per id.

        Ids are indices into the sorted distinct n-grams.
        """
        word_ids, vocabulary = pd.factorize(self._codes, sort=True, size_hint=1 << 16)
        ngram_ids = word_ids = word_ids.astype(np.int32)
        for order in range(1, self._order + 1):
            if order > 1:
                ngram_ids = _dense_ranks(
                    np.roll(ngram_ids, 1) * np.int64(len(vocabulary)) + word_ids
                )
            ends = np.empty(ngram_ids.max() + 1, np.int32)
            ends[ngram_ids] = np.arange(len(ngram_ids), dtype=np.int32)
            shards = _hash_ngrams(self._words_before(ends, order)) % self._shards
            yield ngram_ids, ends, shards.astype(np.min_scalar_type(self._shards))

    def _words_before(self, ends: np.ndarray, order: int) -> Iterator[np.ndarray]:
        return (self._codes[ends - lag] for lag in reversed(range(order)))

    def requests(self) -> Iterator[tuple[int, int, bytes]]:
        """Yield order, shard and packed n-grams with training and held-out counts. Each order has its own shards."""
        for order, (ngram_ids, ends, shards) in enumerate(self._grams(), 1):
            role_masks = (
                self._roles != DocumentRole.UNSEEN,
                self._roles == DocumentRole.HELD,
            )
            training, held = (
                np.bincount(ngram_ids[mask], minlength=len(ends)) for mask in role_masks
            )
            by_shard = np.argsort(shards, kind="stable")
            for indices in np.split(by_shard, find_run_starts(shards[by_shard])[1:]):
                first, *rest = self._words_before(ends[indices], order)
                body = pack_integers(
                    np.diff(first, prepend=np.uint64(0)),
                    *rest,
                    training[indices],
                    held[indices],
                )
                yield order, (order - 1) * self._shards + int(shards[indices[0]]), body

    def counts(
        self, responses: pa.RecordBatch, n_tokens: int, held: bool
    ) -> Iterator[TokenCounts]:
        """Yield batches of token counts for all documents, or only held-out documents if ``held`` is set."""
        by_position = []
        for order, (ngram_ids, _, shards) in enumerate(self._grams(), 1):
            bodies = (
                responses["body"]
                .filter(responses["order"].to_numpy() == order)
                .to_pylist()
            )
            counts = np.empty(len(shards))
            counts[np.argsort(shards, kind="stable")] = np.concatenate(
                [unpack_integers(body).reshape(2, -1)[int(held)] for body in bodies]
            )
            by_position.append(counts[ngram_ids])
        selected = np.flatnonzero((self._doc_roles == DocumentRole.HELD) | (not held))
        doc_ends = np.cumsum(self._lengths + self._order - 1)
        for docs in (
            selected[span]
            for span in split_by_weight(self._lengths[selected], _TOKEN_BATCH_SIZE)
        ):
            lengths = self._lengths[docs]
            positions = concat_ranges(doc_ends[docs] - lengths, lengths)
            matches = np.stack([counts[positions] for counts in by_position])
            contexts = np.stack(
                [
                    np.full(len(positions), n_tokens),
                    *[counts[positions - 1] for counts in by_position[:-1]],
                ]
            )
            yield TokenCounts(
                self._doc_ids.take(docs),
                self._doc_roles[docs],
                lengths,
                matches,
                contexts,
            )


_MESSAGE_SCHEMA = pa.schema(
    {
        "slice_id": pa.int64(),
        "order": pa.int32(),
        "shard": pa.int64(),
        "body": pa.binary(),
    }
)
_MESSAGE_DDL = "slice_id bigint, order int, shard bigint, body binary"


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, slice_id in enumerate(batch["slice_id"].to_pylist()):
            requests = [
                (slice_id, *request)
                for request in _CorpusSlice(
                    batch.slice(row, 1), order, shards
                ).requests()
            ]
            yield pa.record_batch(
                list(map(list, zip(*requests))), schema=_MESSAGE_SCHEMA
            )


def _build_count_responses(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's training count and, if it occurs in the slice's ``HELD`` documents, its ``KEPT`` count."""
    for rows, shards in rebatch_by_key(batches, "shard"):
        for requests in (rows[shard] for shard in shards):
            order = requests["order"][0].as_py()
            hashes = []
            counts = []
            for body in requests["body"].to_pylist():
                columns = unpack_integers(body).reshape(order + 2, -1)
                hashes.append(_hash_ngrams([np.cumsum(columns[0]), *columns[1:order]]))
                counts.append(columns[order:].astype(np.int64))
            ngram_ids, _ = pd.factorize(np.concatenate(hashes))
            training, held = np.concatenate(counts, axis=1)
            total = np.bincount(ngram_ids, training)[ngram_ids]
            global_counts = np.stack(
                [
                    total,
                    np.where(
                        held > 0, total - np.bincount(ngram_ids, held)[ngram_ids], 0
                    ),
                ]
            )
            parts = np.split(
                global_counts, np.cumsum(list(map(len, hashes)))[:-1], axis=1
            )
            yield requests.set_column(
                3, "body", pa.array([pack_integers(*part) for part in parts])
            )


@dataclass(frozen=True)
class CountedCorpus:
    """Slices co-partitioned with their count responses. ``n_tokens`` and ``n_types`` describe the training data."""

    slices: DataFrame
    order: int
    shards: int
    n_tokens: int
    n_kept_tokens: int
    n_types: int

    def map(
        self,
        func: Callable[[TokenCounts], pa.RecordBatch],
        schema: str,
        held: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to all documents with training counts or, if ``held``, to ``HELD`` ones with ``KEPT`` counts."""
        order = self.order
        shards = self.shards
        n_tokens = self.n_kept_tokens if held else self.n_tokens

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, spans in rebatch_by_key(batches, "slice_id"):
                for group in (rows[span] for span in spans):
                    yield from map(
                        func,
                        _CorpusSlice(group[:1], order, shards).counts(
                            group[1:], n_tokens, held
                        ),
                    )

        return self.slices.mapInArrow(map_partition, schema)


@contextmanager
def _cache_in_memory(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` so jobs reuse its upstream shuffle. Evicted or lost partitions are recomputed from that shuffle."""
    try:
        yield df.persist(StorageLevel.MEMORY_ONLY)
    finally:
        df.unpersist()


@contextmanager
def counted_corpus(
    docs: DataFrame, order: int, sizing: MemoryLimits = MemoryLimits()
) -> Iterator[CountedCorpus]:
    """Count the n-grams up to ``order`` in ``docs``, which has ``doc_id`` (long), ``text`` and ``role`` (byte)."""
    spark = docs.sparkSession
    training = docs.filter(col("role") != int(DocumentRole.UNSEEN)).select("text")
    partial_counts = training.mapInArrow(
        partial(_count_words, sizing=sizing), "word bigint, count bigint"
    )
    with _cache_in_memory(
        partial_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    ) as word_counts:
        # Safe to collect: N tokens have fewer than sqrt(2N) distinct word frequencies.
        spectrum = (
            word_counts.groupBy("uses")
            .count()
            .toArrow()
            .sort_by([("uses", "descending")])
        )
        frequencies = spectrum["uses"].to_numpy()
        type_counts = spectrum["count"].to_numpy()
        cutoff = int(
            frequencies[np.cumsum(type_counts) > sizing.ranked_words].max(initial=0)
        )
        ranked = (
            word_counts.filter(col("uses") > cutoff)
            .toArrow()
            .sort_by([("uses", "descending")])
        )
    lookup = cache_per_worker(spark, _make_rank_lookup, ranked["word"].to_numpy())

    schema = "doc_ids array<bigint>, roles array<tinyint>, lengths array<bigint>, body binary"
    slices, total_tokens, kept_tokens = materialize_with_metrics(
        docs.mapInArrow(
            partial(_encode_slices, lookup=lookup, sizing=sizing), schema
        ).withColumn("slice_id", monotonically_increasing_id()),
        expr("sum(aggregate(lengths, 0L, (a, b) -> a + b))"),
        expr(
            f"sum(aggregate(zip_with(lengths, roles, (n, r) -> if(r = {DocumentRole.KEPT}, n, 0)), 0L, (a, b) -> a + b))"
        ),
    )
    shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_tokens / sizing.shard_tokens),
    )
    requests = slices.mapInArrow(
        partial(_build_count_requests, order=order, shards=shards), _MESSAGE_DDL
    )
    n_partitions = max(get_shuffle_partition_count(spark), shards)
    responses = (
        requests.repartition(n_partitions, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_build_count_responses, _MESSAGE_DDL)
    )
    combined = slices.unionByName(responses, allowMissingColumns=True).repartition(
        n_partitions, "slice_id"
    )
    with _cache_in_memory(combined.sortWithinPartitions("slice_id", "shard")) as cached:
        yield CountedCorpus(
            cached,
            order,
            shards,
            int(frequencies @ type_counts),
            kept_tokens,
            int(type_counts.sum()),
        )
