"""Score texts for toxicity with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector. A text's logit is the sum of its term weights and the pairwise inner
products of their vectors. Unlike a linear model, it can learn interactions, such as an insult that is only toxic
alongside the mention of a group. All pairwise interactions are computed in linear time (Rendle, 2010).

A text's terms are its distinct words and their prefixes, so rare inflections share features with their stems. A term's
feature value is its *relevance*, a lower confidence bound on its absolute log odds ratio between the labels, plus
``1 / sqrt(n)`` for a text with ``n`` terms. A single insult therefore keeps its full weight at any text length, while
the remaining words are length-normalized and contribute no more in a long text than in a short one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    log,
    sqrt,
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
    iter_text_slices,
    iter_text_spans,
)
from tripgap.llm.words import tokenize_normalized, hash_strings
from tripgap.runtime import materialize_with_metrics, materialize

STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the sample size per label, and ``max_terms`` the vocabulary size.

    Relevance is a term's absolute log odds ratio minus ``standard_errors`` standard errors. Each step drops a
    ``dropout`` fraction of the terms, so the model learns to detect one insult from examples that contain several.
    """

    max_examples: int = 15_000
    max_terms: int = 1 << 16
    factors: int = 8
    standard_errors: float = 1.5
    steps: int = 1_000
    batch_size: int = 32
    learning_rate: float = 0.5
    decay: float = 1e-4
    dropout: float = 0.2
    seed: int = 7


class TermLists(NamedTuple):
    """Indices into a term hash vocabulary, in CSR layout: text ``i`` has ``terms[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    terms: np.ndarray

    def select(self, row_indices: np.ndarray) -> "TermLists":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return TermLists(
            lengths_to_offsets(lengths),
            self.terms[concat_ranges(self.offsets[row_indices], lengths)],
        )

    def keep(self, mask: np.ndarray) -> "TermLists":
        return TermLists(lengths_to_offsets(mask)[self.offsets], self.terms[mask])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text along the last axis, which is aligned with ``terms``."""
        totals = np.zeros((*values.shape[:-1], len(self.offsets) - 1), values.dtype)
        non_empty = np.diff(self.offsets) > 0
        totals[..., non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], axis=-1
        )
        return totals


def _hash_word_terms(words: pa.Array) -> np.ndarray:
    """Return one row of term hashes per word. A stem covering the word and its end marker hashes the same as the word."""
    terminated_words = pc.binary_join_element_wise(words.cast(pa.string()), " ", "")
    columns = [hash_strings(terminated_words)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terminated_words, 0, length).dictionary_encode()
        columns.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    return np.stack(columns, axis=1).view(np.int64)


def extract_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, TermLists]:
    """Return the term hash ``vocabulary`` (built from ``texts`` if omitted) and each text's distinct term indices."""
    words = tokenize_normalized(texts)
    hashes = _hash_word_terms(words.vocabulary)
    vocabulary = (
        pc.unique(hashes.ravel()).to_numpy() if vocabulary is None else vocabulary
    )
    term_indices = (
        pc.index_in(hashes.ravel(), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )
    # Out-of-vocabulary terms have index -1 (all bits set), so their packed pairs are negative and get filtered out.
    pairs = (
        lengths_to_run_ids(words.lengths)[:, None] << 32 | term_indices[words.codes]
    ).ravel()
    pairs = np.sort(pairs[pairs >= 0])
    pairs = pairs[find_run_starts(pairs)]
    return vocabulary, TermLists(
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32), pairs.astype(np.int32)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass
class FactorizationMachine:
    """Toxicity model. ``relevance``, ``weights`` and the columns of ``factors`` are aligned with the term ``hashes``."""

    hashes: np.ndarray
    relevance: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def _forward(self, term_lists: TermLists) -> tuple[np.ndarray, ...]:
        lengths = np.diff(term_lists.offsets)
        values = self.relevance[term_lists.terms] + np.repeat(
            np.maximum(lengths, 1) ** -0.5, lengths
        )
        vectors = self.factors.take(term_lists.terms, axis=1) * values
        vector_sums = term_lists.sums(vectors)
        interactions = 0.5 * (
            np.square(vector_sums).sum(axis=0)
            - term_lists.sums(np.einsum("ft,ft->t", vectors, vectors))
        )
        return (
            self.bias
            + term_lists.sums(self.weights[term_lists.terms] * values)
            + interactions,
            values,
            vectors,
            vector_sums,
        )

    def probabilities(self, term_lists: TermLists) -> np.ndarray:
        return _sigmoid(self._forward(term_lists)[0])

    def descend(
        self,
        term_lists: TermLists,
        labels: np.ndarray,
        learning_rate: float,
        weight_decay: float,
    ) -> None:
        """Take one gradient descent step on the mean logistic loss, clipping the gradient to unit norm."""
        logits, values, vectors, vector_sums = self._forward(term_lists)
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        lengths = np.diff(term_lists.offsets)
        weight_grads = np.repeat(logit_grads, lengths) * values
        param_grads = [
            weight_grads,
            *((np.repeat(vector_sums, lengths, axis=1) - vectors) * weight_grads),
        ]
        gradient = np.stack(
            [
                np.bincount(term_lists.terms, grad, len(self.hashes))
                for grad in param_grads
            ]
        )
        step_size = learning_rate / max(
            1.0, math.sqrt(np.einsum("ft,ft->", gradient, gradient))
        )
        self.bias -= step_size * logit_grads.sum()
        self.weights = (
            1 - learning_rate * weight_decay
        ) * self.weights - step_size * gradient[0]
        self.factors = (
            1 - learning_rate * weight_decay
        ) * self.factors - step_size * gradient[1:]

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the toxicity probability of each full text. Null and empty texts are scored as having no known terms."""
        get_model = cache_per_worker(spark, FactorizationMachine, *vars(self).values())

        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                yield pa.array(
                    get_model().probabilities(
                        extract_terms(texts, get_model().hashes)[1]
                    )
                )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each predicate on the score.
        return arrow_udf(predict_toxicity, "double").asNondeterministic()(text)


def fit_factorization_machine(
    hashes: np.ndarray,
    relevance: np.ndarray,
    term_lists: TermLists,
    indices_by_label: dict[int, np.ndarray],
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit the model using SGD with class-balanced mini-batches and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    factors = rng.normal(0.0, 0.05, (config.factors, len(hashes))) / (1 + relevance)
    model = FactorizationMachine(hashes, relevance, np.zeros(len(hashes)), factors, 0.0)
    labels = np.repeat(list(indices_by_label), config.batch_size // 2)
    for step in range(config.steps if indices_by_label else 0):
        sampled_indices = [
            rng.choice(indices, config.batch_size // 2)
            for indices in indices_by_label.values()
        ]
        batch = term_lists.select(np.concatenate(sampled_indices))
        batch = batch.keep(rng.random(len(batch.terms)) >= config.dropout)
        model.descend(
            batch,
            labels,
            config.learning_rate * (1 - step / config.steps),
            config.decay,
        )
    return model


def _build_term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in iter_text_spans(batch["text"]):
            hashes, term_lists = extract_terms(batch["text"][span])
            is_toxic = np.repeat(
                batch["toxic"][span].to_numpy() == 1, np.diff(term_lists.offsets)
            )
            counts = [
                np.bincount(term_lists.terms[mask], minlength=len(hashes))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([hashes, *counts], ["term", "toxic", "clean"])


def _select_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> pa.Table:
    """Select the most relevant and the most frequent terms among those that occur in at least two examples.

    Frequent terms are included because they may matter only through pairwise interactions.
    """
    partial_counts = examples.mapInArrow(
        _build_term_rows, "term bigint, toxic bigint, clean bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    a = toxic + 0.5
    b = n_toxic - toxic + 0.5
    c = clean + 0.5
    d = n_clean - clean + 0.5
    lower_bound = F.abs(log(a * d / (b * c))) - config.standard_errors * sqrt(
        1 / a + 1 / b + 1 / c + 1 / d
    )
    scored_terms = term_counts.select(
        "term",
        greatest(lower_bound, lit(0.0)).alias("relevance"),
        (toxic + clean).alias("examples"),
    )
    scored_terms = materialize(scored_terms.filter("examples >= 2"))
    top_terms = [
        scored_terms.orderBy(desc(metric), "term").limit(config.max_terms // 2)
        for metric in ("relevance", "examples")
    ]
    return top_terms[0].union(top_terms[1]).distinct().toArrow().sort_by("term")


def _collect_examples(
    examples: DataFrame, hashes: np.ndarray
) -> tuple[TermLists, dict[int, np.ndarray]]:
    """Collect each example's term indices, plus each label's row indices in an order independent of partitioning."""

    def extract_term_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield list_array(*extract_terms(texts, hashes)[1])

    term_indices = arrow_udf(extract_term_indices, "array<int>")("text")
    table = examples.select(
        xxhash64("text").alias("place"), "toxic", term_indices.alias("terms")
    ).toArrow()
    order = np.argsort(table["place"].to_numpy())
    labels = table["toxic"].to_numpy()
    indices_by_label = {
        label: order[labels[order] == label] for label in np.unique(labels)
    }
    return TermLists(*list_parts(table["terms"].combine_chunks())), indices_by_label


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a model to the ``text`` of the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Samples at most ``config.max_examples`` documents per label by ID hash and collects only their in-vocabulary terms
    to the driver. Null IDs and other label values are ignored, documents with conflicting labels are treated as
    toxic, and texts are deduplicated per label. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    clean_labels, toxic_labels = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
        for label in (0, 1)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .select("text", "toxic")
    )
    examples, n_toxic, n_clean = materialize_with_metrics(
        sample.distinct(), F.sum("toxic"), F.sum(1 - col("toxic"))
    )
    terms = _select_terms(examples, n_toxic, n_clean, config)
    hashes = terms["term"].to_numpy()
    model = fit_factorization_machine(
        hashes,
        terms["relevance"].to_numpy(),
        *_collect_examples(examples, hashes),
        config,
    )
    pa.default_memory_pool().release_unused()
    return model
