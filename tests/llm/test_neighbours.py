import numpy as np
from pyspark.sql.functions import lit

from tripgap.llm import queries
from tripgap.llm.centroids import CentroidGraph, fit_balanced_centroids
from tripgap.llm.neighbours import IndexConfig, VectorIndex, find_nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        rows += [
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        ]
    return sorted(rows)


def recall(actual, expected) -> float:
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(count: int, dim: int = 16) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, dim))[rng.zipf(1.5, count) % 30] + rng.normal(
        0, 0.15, (count, dim)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_centroid_graph_search_has_high_recall_against_brute_force():
    points = generate_clustered_vectors(20_000)
    graph = CentroidGraph.build(
        fit_balanced_centroids(points, 1_000, np.random.default_rng(0))
    )
    hit_count = expected_count = 0
    for point in points[:200]:
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        expected = set(np.flatnonzero(distances <= 1.2 * distances.min()))
        hit_count = hit_count + len(expected & set(graph.within_ratio(point, 1.2)))
        expected_count = expected_count + len(expected)
    assert hit_count > 0.97 * expected_count


def test_posting_lists_are_balanced_complete_and_mostly_pruned(spark):
    points = generate_clustered_vectors(6_000)
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = VectorIndex(vectors)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    postings = index.postings.select("vec_id", "list_id").toPandas()
    replica_counts = postings["vec_id"].value_counts()
    list_sizes = postings["list_id"].value_counts()
    assert (
        len(replica_counts) == 6_000
        and replica_counts.min() == 1
        and 1 < replica_counts.max() <= 4
        and list_sizes.max() < 4 * list_sizes.mean()
    )

    ratio = index.ratio_for_recall(query_vectors, 10, 0.97, trials=100)
    expected = brute_force_knn(dict(enumerate(points)), range(0, 6_000, 10), 10)
    assert recall(index.search(query_vectors, 10, ratio).collect(), expected) > 0.93
    probe_counts = [
        len(index.graph.within_ratio(np.append(point, 0), ratio))
        for point in points[::10]
    ]
    assert np.mean(probe_counts) < 0.25 * len(list_sizes)


def test_duplicate_vectors_are_paged_and_ties_break_by_lowest_id(spark):
    points = generate_clustered_vectors(600) * np.random.default_rng(1).uniform(
        0.2, 5.0, (600, 1)
    )
    points[::3] = 5 * generate_clustered_vectors(1)
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    actual = VectorIndex(vectors, IndexConfig(page_rows=40)).search(
        vectors.filter("vec_id % 4 = 0"), 5, np.inf
    )
    assert sorted(actual.collect()) == brute_force_knn(
        dict(enumerate(points)), range(0, 600, 4), 5
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [-3.0, 0.5], 2: [1e-30, 0.0], 3: [1e30, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"score": lit(1), "list_id": lit(1)}
    )
    assert sorted(
        find_nearest_neighbours(vectors, vectors, 20).collect()
    ) == brute_force_knn(valid_vectors, valid_vectors, 20)


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    for rows in [], [(0, [1.0])]:
        vectors = spark.createDataFrame(rows, SCHEMA)
        assert find_nearest_neighbours(vectors, vectors, 3).collect() == []


def test_embedding_neighbours_query_meets_recall_target(spark, data_dir):
    vectors = dict(
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.embedding_neighbours(spark, data_dir).collect()
    assert (
        sorted(row[:2] for row in actual) == [row[:2] for row in expected]
        and recall(actual, expected) >= 0.95
    )
