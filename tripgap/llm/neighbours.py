"""Approximate nearest neighbours by inner product, using balanced posting lists (based on SPANN, Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to a few more.
The lists are stored as a table in shared storage; only the centroids and their graph are held in memory. A query
searches the graph, probes the lists whose centroid is within a ratio of the nearest centroid's distance, and is
cogrouped with them in a shuffle. The ratio is calibrated against brute-force search on a sample of queries, as the
smallest value that reaches the target recall.

To reduce maximum inner product search to Euclidean search, vectors are scaled into the unit ball and mapped onto a
sphere with one extra coordinate (Bachrach et al., 2014). This only affects routing. Scores use the original vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    hypot,
    lit,
    pmod,
    size,
    xxhash64,
)

from tripgap.llm.batches import (
    list_array,
    list_parts,
    lengths_to_offsets,
    cache_per_worker,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
)
from tripgap.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    select_diverse_centroids,
)
from tripgap.operators.skew import get_shuffle_partition_count
from tripgap.runtime import broadcast_if_small, materialize

_HITS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class IndexConfig:
    """Sizing and replication settings for the vector index.

    Posting lists target ``list_size`` vectors each, until the centroid matrix reaches ``centroid_numbers`` elements.
    Centroids are fitted on a sample matrix of at most ``sample_numbers`` elements. A vector is assigned to at most
    ``replicas`` lists, within ``replica_ratio`` of its nearest centroid's distance. A task processes a page of about
    ``page_rows`` postings, and at most about as many queries.
    """

    list_size: int = 64
    centroid_numbers: int = 1 << 21
    sample_numbers: int = 1 << 23
    replicas: int = 4
    replica_ratio: float = 1.1
    page_rows: int = 1 << 13


class _Hits(NamedTuple):
    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> "_Hits":
        """Return each query's top ``k`` deduplicated hits by descending score, breaking ties by smaller id."""
        order = np.lexsort((-self.scores, self.vec_ids, self.query_ids))
        order = order[find_run_starts(self.query_ids[order], self.vec_ids[order])]
        order = order[np.lexsort((-self.scores[order], self.query_ids[order]))]
        sorted_query_ids = self.query_ids[order]
        order = order[
            np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids)
            < k
        ]
        return _Hits(*(column[order] for column in self))

    def per_query(self) -> pa.RecordBatch:
        starts = find_run_starts(self.query_ids)
        list_columns = [
            list_array(np.append(starts, len(self.scores)), column)
            for column in self[1:]
        ]
        return pa.record_batch(
            [self.query_ids[starts], *list_columns], ["query_id", "vec_ids", "scores"]
        )


_EMPTY_HITS = _Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_parts(vectors)[1].astype(np.float64).reshape(len(vectors), -1)


def _augment_vectors(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0.0))]
    )


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    return np.pad(
        vectors / np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0.0),
        ((0, 0), (0, 1)),
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Vectors":
        return cls(rows.column(0).to_numpy(), _to_matrix(rows.column(1)))


def _select_top_k(
    queries: _Vectors, candidates: _Vectors, estimates: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` candidates for each query, excluding self-matches.

    ``estimates`` holds the inner products of eligible pairs and ``-inf`` elsewhere. Rounding in a matrix product
    varies by position, so the estimates only shortlist pairs, which are then rescored individually.
    """
    estimates[queries.ids[:, None] == candidates.ids] = -np.inf
    kth = max(0, len(candidates.ids) - k)
    tol = (
        1e-12
        * np.abs(queries.matrix).sum(axis=1, keepdims=True)
        * np.abs(candidates.matrix).max()
    )
    rows, columns = np.nonzero(
        (estimates > -np.inf)
        & ~(estimates < np.partition(estimates, kth)[:, kth, None] - tol)
    )
    scores = np.zeros(len(rows))
    for left, right in zip(queries.matrix.T, candidates.matrix.T):
        scores += left[rows] * right[columns]
    return _Hits(queries.ids[rows], candidates.ids[columns], scores).best(k).per_query()


def _search_page(queries: pa.Table, page: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits from the posting lists it probes in this page."""
    _, first_rows, columns = np.unique(
        page["vec_id"].to_numpy(), return_index=True, return_inverse=True
    )
    candidates = _Vectors.of(page.take(first_rows))
    members = dict(_group_by_key(page["list_id"].to_numpy(), columns))
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_vectors, (offsets, list_ids) = _Vectors.of(batch), list_parts(
            batch["lists"]
        )
        estimates = np.full((len(batch), len(first_rows)), -np.inf)
        for list_id, rows in _group_by_key(
            list_ids, lengths_to_run_ids(np.diff(offsets))
        ):
            if (list_columns := members.get(list_id)) is not None:
                estimates[np.ix_(rows, list_columns)] = (
                    query_vectors.matrix[rows] @ candidates.matrix[list_columns].T
                )
        yield _select_top_k(query_vectors, candidates, estimates, k)


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(values[order], starts[1:]))


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by query into one per query, buffering only the last query's top ``k`` between batches."""
    pending = _EMPTY_HITS
    for batch in filter(len, batches):
        offsets, vec_ids = list_parts(batch["vec_ids"])
        new_hits = (
            np.repeat(batch["query_id"].to_numpy(), np.diff(offsets)),
            vec_ids,
            list_parts(batch["scores"])[1],
        )
        hits = _Hits(*map(np.concatenate, zip(pending, new_hits))).best(k)
        last_query_start = np.searchsorted(hits.query_ids, hits.query_ids[-1])
        pending = _Hits(*(column[last_query_start:] for column in hits))
        yield _Hits(*(column[:last_query_start] for column in hits)).per_query()
    yield pending.per_query()


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    sorted_hits = hits.repartition(
        get_shuffle_partition_count(hits.sparkSession), "query_id"
    ).sortWithinPartitions("query_id")
    top_hits = sorted_hits.mapInArrow(partial(_merge_top_k, k=k), _HITS_SCHEMA)
    exploded = top_hits.selectExpr(
        "query_id", "posexplode(arrays_zip(vec_ids, scores)) AS (place, hit)"
    )
    return exploded.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_ids AS vec_id", "hit.scores AS score"
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector with no null elements.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return (
        vectors.filter(f"vec_id IS NOT NULL AND {is_valid}")
        .groupBy(col("vec_id").cast("bigint"))
        .agg(F.max("embedding").alias("embedding"))
    )


class VectorIndex:
    """Posting-list index over the output of ``filter_valid_vectors``. Only the most common dimension is indexed."""

    def __init__(self, vectors: DataFrame, config: IndexConfig = IndexConfig()):
        self._shape = config
        self._spark = vectors.sparkSession
        valid_df = materialize(filter_valid_vectors(vectors))
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        dim_stats = valid_df.groupBy(size("embedding").alias("size")).agg(
            count("*").alias("rows"), F.max(norm)
        )
        self._size, self._rows, self._radius = dim_stats.orderBy(
            desc("rows"), "size"
        ).first() or (1, 0, 1.0)
        self._vectors = valid_df.filter(size("embedding") == self._size)
        self.graph = CentroidGraph.build(self._fit_centroids())
        self._shared_graph = cache_per_worker(self._spark, CentroidGraph, *self.graph)
        self.postings = materialize(self._post())
        self._layout = self._lay_out_pages()

    def _fit_centroids(self) -> np.ndarray:
        if not self._rows:
            return np.zeros((1, self._size + 1))
        config = self._shape
        max_samples = max(1, config.sample_numbers // self._size)
        oversampled = self._vectors.filter(
            pmod(xxhash64("vec_id"), lit(self._rows)) < 2 * max_samples + 32
        )
        sample = _to_matrix(
            oversampled.orderBy(xxhash64("vec_id"))
            .limit(max_samples)
            .toArrow()["embedding"]
        )
        n_centroids = min(
            math.ceil(self._rows / config.list_size),
            max(1, config.centroid_numbers // self._size),
            len(sample),
        )
        return fit_balanced_centroids(
            _augment_vectors(sample, self._radius),
            n_centroids,
            np.random.default_rng(0),
        )

    def _post(self) -> DataFrame:
        graph = self._shared_graph
        radius = self._radius
        config = self._shape

        def assign_to_lists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _augment_vectors(_to_matrix(batch["embedding"]), radius)
                rows, list_ids = select_diverse_centroids(
                    points, graph().centroids, config.replicas, config.replica_ratio
                )
                yield batch.take(rows).append_column("list_id", pa.array(list_ids))

        return self._vectors.mapInArrow(
            assign_to_lists, f"{self._vectors.schema.toDDL()}, list_id bigint"
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        return (
            filter_valid_vectors(queries)
            .filter(size("embedding") == self._size)
            .toDF("query_id", "query")
        )

    def _scan(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact nearest neighbours of a bounded number of queries in one full scan of the vectors."""
        broadcast_queries = self._spark.sparkContext.broadcast(queries)
        page_rows = self._shape.page_rows

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_vectors = _Vectors.of(broadcast_queries.value)
            for batch in batches:
                for start in range(0, len(batch), page_rows):
                    candidates = _Vectors.of(batch.slice(start, page_rows))
                    yield _select_top_k(
                        query_vectors,
                        candidates,
                        query_vectors.matrix @ candidates.matrix.T,
                        k,
                    )

        return _rank_hits(self._vectors.mapInArrow(scan_partition, _HITS_SCHEMA), k)

    def ratio_for_recall(
        self, queries: DataFrame, k: int, recall: float, trials: int = 256
    ) -> float:
        """Return the smallest distance ratio that reaches ``recall`` on a sample of up to ``trials`` queries."""
        sample = (
            self._queries(queries).orderBy(xxhash64("query_id")).limit(trials).toArrow()
        )
        if not len(sample):
            return 1.0
        ground_truth = self.postings.select("vec_id", "list_id").join(
            broadcast(self._scan(sample, k)), "vec_id"
        )
        assignments = ground_truth.select("query_id", "vec_id", "list_id").toPandas()
        points = dict(
            zip(
                sample["query_id"].to_pylist(),
                _augment_queries(_to_matrix(sample["query"])),
            )
        )
        ratios = [1.0]
        for query_id, group in assignments.groupby("query_id"):
            distances = (
                np.linalg.norm(self.graph.centroids - points[query_id], axis=1) + 1e-12
            )
            ratios.extend(
                group.assign(far=distances[group["list_id"]] / distances.min())
                .groupby("vec_id")["far"]
                .min()
            )
        return float(np.quantile(ratios, recall, method="higher")) * (1 + 1e-9)

    def _lay_out_pages(self) -> pa.Table:
        """Return each list's ``size``, ``first_page`` and ``pages``.

        Adjacent lists share a page; an oversized list spans several.
        """
        list_counts = self.postings.groupBy("list_id").count().toArrow()
        sizes = np.zeros(len(self.graph.centroids), np.int64)
        sizes[list_counts["list_id"].to_numpy()] = list_counts["count"].to_numpy()
        first_page = lengths_to_offsets(sizes)[:-1] // self._shape.page_rows
        n_pages = -(-sizes // self._shape.page_rows)
        return pa.table(
            {
                "list_id": np.arange(len(sizes)),
                "size": sizes,
                "first_page": first_page,
                "pages": n_pages,
            }
        )

    def _route(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return one row per query and required ``page``, with the ``lists`` to probe in that page."""
        graph = self._shared_graph
        min_postings = (k + 1) * self._shape.replicas
        sizes, first_page, n_pages = (
            self._layout[name].to_numpy() for name in ("size", "first_page", "pages")
        )

        def select_lists(point: np.ndarray, min_lists: int = 1) -> np.ndarray:
            list_ids = graph().within_ratio(point, ratio, min_lists)
            done = sizes[list_ids].sum() >= min_postings or len(list_ids) == len(sizes)
            return list_ids if done else select_lists(point, 2 * len(list_ids))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk
                for batch in batches
                for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE)
            ):
                lists_per_query = map(
                    select_lists, _augment_queries(_to_matrix(chunk["query"]))
                )
                probes = [
                    (row, *probe)
                    for row, list_ids in enumerate(lists_per_query)
                    for probe in _group_by_key(
                        concat_ranges(first_page[list_ids], n_pages[list_ids]),
                        np.repeat(list_ids, n_pages[list_ids]),
                    )
                ]
                if probes:
                    rows, page_ids, list_ids = map(pa.array, zip(*probes))
                    yield chunk.take(rows).append_column(
                        "page", page_ids
                    ).append_column("lists", list_ids)

        repartitioned = materialize(queries).repartition(
            get_shuffle_partition_count(self._spark), "query_id"
        )
        return repartitioned.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, page bigint, lists array<bigint>"
        )

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` hits in the lists within ``ratio``.

        A query probes additional lists, nearest first, until they are guaranteed to contain ``k`` other vectors.
        """

        def search_tile(tile_queries: pa.Table, page: pa.Table) -> pa.Table:
            hits = (
                _search_page(tile_queries, page, k)
                if len(tile_queries) and len(page)
                else [_EMPTY_HITS.per_query()]
            )
            return pa.Table.from_batches(hits)

        probes = materialize(self._route(self._queries(queries), k, ratio))
        # Salt hot pages to limit skew: split a page's queries into buckets and replicate the page to each bucket.
        salt_counts = probes.groupBy("page").agg(
            ceil(count("*") / self._shape.page_rows).alias("parties")
        )
        salt_counts = broadcast_if_small(salt_counts)
        salted_queries = probes.join(salt_counts, "page").selectExpr(
            "query_id",
            "query",
            "lists",
            "xxhash64(page, pmod(xxhash64(query_id), parties)) AS asked_tile",
        )
        paged = self.postings.join(
            broadcast(self._spark.createDataFrame(self._layout)), "list_id"
        )
        paged = paged.withColumn(
            "page", expr("first_page + pmod(xxhash64(vec_id), pages)")
        ).join(salt_counts, "page")
        tile_expr = "explode(transform(sequence(0, parties - 1), party -> xxhash64(page, party))) AS tile"
        candidates = paged.selectExpr("vec_id", "embedding", "list_id", tile_expr)
        n_partitions = get_shuffle_partition_count(self._spark)
        grouped = salted_queries.repartition(n_partitions, "asked_tile").groupBy(
            "asked_tile"
        )
        grouped = grouped.cogroup(
            candidates.repartition(n_partitions, "tile").groupBy("tile")
        )
        return _rank_hits(grouped.applyInArrow(search_tile, _HITS_SCHEMA), k)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours by inner product for each query, excluding self-matches.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Scores are summed in double precision,
    and ties go to the smaller id. Rows rejected by ``filter_valid_vectors`` are dropped from both tables, and
    duplicate rows count once. If either table is empty, the result is empty.
    """
    index = VectorIndex(vectors, config)
    return index.search(queries, k, index.ratio_for_recall(queries, k, recall))
