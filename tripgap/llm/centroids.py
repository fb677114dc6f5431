"""Vector index components replicated to every worker: balanced centroids and a graph for searching them."""

from typing import NamedTuple

import numpy as np

from tripgap.llm.batches import lengths_to_offsets, concat_ranges, split_by_weight

_DISTANCE_BATCH_SIZE = 1 << 21
_REFINEMENT_ITERATIONS = 8
_BOUNDARY_RATIO = 1.01


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("id,id->i", points, points)[:, None] + np.einsum(
        "jd,jd->j", others, others
    )
    return np.maximum(squared_norms - 2 * points @ others.T, 0.0)


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the centroids of ``n_clusters`` equal-sized clusters using bisecting k-means with proportional splits."""
    if n_clusters == 1:
        return sample.mean(axis=0, keepdims=True)
    split_idx = len(sample) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=sample.shape[1])
    for _ in range(_REFINEMENT_ITERATIONS):
        left, right = np.split(
            sample[np.argpartition(sample @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    splits = (left, n_clusters // 2), (right, n_clusters - n_clusters // 2)
    return np.vstack([fit_balanced_centroids(*split, rng) for split in splits])


def select_diverse_centroids(
    points: np.ndarray,
    centroids: np.ndarray,
    max_per_point: int,
    ratio: float,
    skip: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``max_per_point`` centroids for each point, within ``ratio`` times the distance to the nearest.

    Returns parallel arrays of point and centroid indices. To spread the selection across directions, a candidate is
    pruned if it is closer to an already selected centroid than to the point, unless it is nearly tied with the
    nearest. The ``skip`` nearest centroids are excluded.
    """
    n_candidates = min(len(centroids), 4 * max_per_point + skip)
    pairs = [(np.empty(0, np.int64),) * 2]
    cost = np.full(
        len(points) * (n_candidates > skip),
        len(centroids) + n_candidates * centroids.shape[1],
    )
    for span in split_by_weight(cost, _DISTANCE_BATCH_SIZE):
        distances = _squared_distances(points[span], centroids)
        nearest = np.sort(
            np.argpartition(distances, n_candidates - 1)[:, :n_candidates]
        )
        order = np.argsort(np.take_along_axis(distances, nearest, 1), kind="stable")[
            :, skip:
        ]
        nearest = np.take_along_axis(nearest, order, 1)
        distances = np.take_along_axis(distances, nearest, 1)
        vectors = centroids[nearest]
        eligible = distances / ratio**2 <= distances[:, :1]
        rows = np.arange(len(nearest))
        on_boundary = distances < _BOUNDARY_RATIO**2 * distances[:, :1]
        for _ in range(max_per_point):
            selected = eligible.argmax(axis=1)
            has_candidate = eligible[rows, selected]
            pairs.append(
                (
                    span.start + rows[has_candidate],
                    nearest[rows, selected][has_candidate],
                )
            )
            eligible &= on_boundary | (
                np.square(vectors - vectors[rows, selected][:, None]).sum(axis=2)
                > distances
            )
            eligible[rows, selected] = False
    return tuple(map(np.concatenate, zip(*pairs)))


class CentroidGraph(NamedTuple):
    """A relative neighbourhood graph in CSR format: centroid ``i`` links to ``links[offsets[i]:offsets[i + 1]]``."""

    centroids: np.ndarray
    offsets: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 16) -> "CentroidGraph":
        count = len(centroids)
        edges = np.stack(
            select_diverse_centroids(centroids, centroids, degree, np.inf, skip=1)
        )
        # Consecutive centroids come from the same split. Linking them keeps distant clusters reachable.
        edges = np.hstack([edges, [np.arange(count - 1), np.arange(1, count)]])
        sources, targets = np.divmod(
            np.unique([edges[0] * count + edges[1], edges[1] * count + edges[0]]), count
        )
        return cls(
            centroids,
            lengths_to_offsets(np.bincount(sources, minlength=count)),
            targets,
        )

    def within_ratio(
        self,
        point: np.ndarray,
        ratio: float,
        min_results: int = 1,
        beam_width: int = 32,
    ) -> np.ndarray:
        """Search for centroids within ``ratio`` times the distance to the nearest, returning at least ``min_results``.

        The beam search starts from evenly spaced centroid indices and expands every visited centroid that is within
        the ratio or among the ``beam_width`` nearest so far. Returns centroid indices sorted by distance.
        """
        count = len(self.centroids)
        visited = np.zeros(count, bool)
        expanded = np.zeros(count, bool)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        to_visit = np.arange(0, count, -(-count // beam_width))
        while len(to_visit):
            visited[to_visit] = True
            candidates = np.append(candidates, to_visit)
            distances = np.append(
                distances, np.linalg.norm(self.centroids[to_visit] - point, axis=1)
            )
            order = np.argsort(distances, kind="stable")
            n_results = max(
                min_results, np.count_nonzero(distances / ratio <= distances[order[0]])
            )
            frontier = candidates[order[: max(n_results, beam_width)]]
            frontier = frontier[~expanded[frontier]]
            expanded[frontier] = True
            adjacent = self.links[
                concat_ranges(
                    self.offsets[frontier],
                    self.offsets[frontier + 1] - self.offsets[frontier],
                )
            ]
            to_visit = np.unique(adjacent[~visited[adjacent]])
        return candidates[order[:n_results]]
