"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of a uniform distribution and the maximum-likelihood estimates of each order.
The reliability of a long context depends on how often it was observed, so contexts are bucketed by frequency and each
bucket has its own weights. The weights are fitted by expectation-maximisation (EM) on a subset of the training text
that is held out from the counts. The final estimates use all training text.

Text is tokenized on ASCII whitespace with A-Z lowercased, and one end token is appended per document. The uniform
distribution covers the training vocabulary plus one out-of-vocabulary token, so the probabilities sum to one.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tripgap.llm.batches import lengths_to_run_ids
from tripgap.llm.ngram_counts import (
    CountedCorpus,
    DocumentRole,
    MemoryLimits,
    TokenCounts,
    counted_corpus,
)
from tripgap.runtime import materialize

# A bucket ID is ``LEVELS`` times the highest order with an observed context, plus log2 of that context's count.
LEVELS = 64
MAX_ORDER = 4
BASE_SMOOTHING = 0.1

# Bound the EM input size by aggregating held-out tokens whose estimates fall in the same half-octave (0.5 log2) bins.
_CELLS_PER_OCTAVE = 2
_CELL_BITS = 6


class ScoredCorpus(NamedTuple):
    """Document scores and fitted mixture weights.

    ``weights[bucket]`` holds the weight of the uniform distribution, followed by one weight per order starting at 1.
    """

    scores: DataFrame
    weights: np.ndarray


def _estimate_probabilities(
    counts: TokenCounts, n_types: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and a probability matrix with one row per mixture component."""
    highest_order = (counts.contexts > 0).sum(axis=0)
    context_counts = counts.contexts[highest_order - 1, np.arange(len(highest_order))]
    buckets = highest_order * LEVELS + np.where(
        highest_order > 1, np.frexp(context_counts)[1] - 1, 0
    )
    uniform_probs = np.full(len(highest_order), 1 / (n_types + 1))
    return buckets, np.vstack(
        [uniform_probs, counts.matches / np.maximum(counts.contexts, 1)]
    )


def _aggregate_held_out_cells(counts: TokenCounts, n_types: int) -> pa.RecordBatch:
    buckets, estimates = _estimate_probabilities(counts, n_types)
    ratios = estimates / estimates.max(axis=0)
    bins = np.minimum(
        -_CELLS_PER_OCTAVE * np.log2(np.maximum(ratios, 1e-300)), 2**_CELL_BITS - 1
    ).astype(np.int64)
    keys = buckets << _CELL_BITS * len(ratios) | (
        bins << _CELL_BITS * np.arange(len(ratios))[:, None]
    ).sum(axis=0)
    cells, first_indices, cell_indices, token_counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    ratio_sums = {
        f"part_{i}": np.bincount(cell_indices, ratio).astype(float)
        for i, ratio in enumerate(ratios)
    }
    return pa.record_batch(
        {"bucket": buckets[first_indices], "cell": cells, "tokens": token_counts}
        | ratio_sums
    )


def fit_mixture_weights(
    estimates: np.ndarray, token_counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Fit mixture weights for the rows of ``estimates`` by EM, weighting the columns by ``token_counts``.

    A pseudocount of one is split evenly across the components to keep every weight positive.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    while True:
        expected_counts = weights * (
            estimates @ (token_counts / (weights @ estimates))
        ) + 1 / len(estimates)
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < tolerance:
            return weights


def _fit_bucket(cells: pa.Table) -> pa.Table:
    bucket = cells["bucket"][0].as_py()
    token_counts = cells["tokens"].to_numpy()
    estimates = np.stack(
        [
            cells[f"part_{i}"].to_numpy() / token_counts
            for i in range(bucket // LEVELS + 1)
        ]
    )
    return pa.table(
        {"bucket": [bucket], "weights": [fit_mixture_weights(estimates, token_counts)]}
    )


def learn_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit each bucket's mixture weights on the held-out tokens.

    A bucket with no held-out tokens falls back to the nearest fitted bucket of the same order, or to equal weights if
    there is none.
    """
    component_columns = [f"part_{i}" for i in range(corpus.order + 1)]
    schema = "bucket bigint, cell bigint, tokens bigint, " + ", ".join(
        f"{name} double" for name in component_columns
    )
    cells_df = corpus.map(
        partial(_aggregate_held_out_cells, n_types=corpus.n_types), schema, held=True
    )
    cells_df = cells_df.groupBy("bucket", "cell").agg(
        *[F.sum(name).alias(name) for name in ["tokens", *component_columns]]
    )
    fitted_weights = dict(
        cells_df.groupBy("bucket")
        .applyInArrow(_fit_bucket, "bucket bigint, weights array<double>")
        .collect()
    )

    weights = np.zeros((len(component_columns) * LEVELS, len(component_columns)))
    for bucket, bucket_weights in enumerate(weights):
        bucket_order = bucket // LEVELS
        candidates = sorted(
            (abs(other - bucket), other)
            for other in fitted_weights
            if other // LEVELS == bucket_order
        )
        bucket_weights[: bucket_order + 1] = (
            fitted_weights[candidates[0][1]] if candidates else 1 / (bucket_order + 1)
        )
    return weights


def _score_batch(
    counts: TokenCounts, weights: np.ndarray, n_tokens: int, n_types: int
) -> pa.RecordBatch:
    buckets, estimates = _estimate_probabilities(counts, n_types)
    mixture_probs = sum(
        estimate * weight[buckets] for estimate, weight in zip(estimates, weights.T)
    )
    unigram_probs = (counts.matches[0] + BASE_SMOOTHING) / (
        n_tokens + BASE_SMOOTHING * (n_types + 1)
    )
    sum_by_document = partial(np.bincount, lengths_to_run_ids(counts.lengths))
    return pa.record_batch(
        {
            "doc_id": counts.doc_ids,
            "trained_on": counts.roles != DocumentRole.UNSEEN,
            "n_tokens": counts.lengths,
            "n_known": sum_by_document(counts.matches[0] > 0).astype(np.int64),
            "train_tokens": np.full(len(counts.lengths), n_tokens),
            "base_score": sum_by_document(np.log10(unigram_probs)),
            "score": sum_by_document(np.log10(mixture_probs)),
        }
    )


def score_documents(
    docs_df: DataFrame,
    training: Column,
    deleted: Column,
    order: int = 3,
    sizing: MemoryLimits = MemoryLimits(),
) -> ScoredCorpus:
    """Train an n-gram model on the rows matching ``training`` and score every row of ``docs_df``.

    Training rows that also match ``deleted`` form the held-out set used to fit the mixture weights.

    The scores have one row per input row: ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens`` (training set size), ``base_score`` (log10 probability under additively smoothed unigrams),
    ``score`` (log10 probability under the model) and ``perplexity``.

    Texts are never truncated, and a null or empty text consists of the end token only. Null conditions are treated as
    false. Duplicate rows are counted and scored separately, and IDs may be null. With no training text, every token is
    out of vocabulary and scores are 0. Empty input produces no rows. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    role = (
        when(training & deleted, int(DocumentRole.HELD))
        .when(training, int(DocumentRole.KEPT))
        .otherwise(int(DocumentRole.UNSEEN))
    )
    tagged_df = docs_df.select(
        col("doc_id").cast("bigint"), "text", role.cast("tinyint").alias("role")
    )
    schema = (
        "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    with counted_corpus(tagged_df, order, sizing) as corpus:
        weights = learn_weights(corpus)
        score_fn = partial(
            _score_batch,
            weights=weights,
            n_tokens=corpus.n_tokens,
            n_types=corpus.n_types,
        )
        scores_df = materialize(corpus.map(score_fn, schema))
    return ScoredCorpus(
        scores_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)")), weights
    )
