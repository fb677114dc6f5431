import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, reference_tokenize
from tripgap.llm import queries
from tripgap.llm.language_model import LEVELS, fit_mixture_weights, score_documents
from tripgap.llm.ngram_counts import MemoryLimits, pack_integers, unpack_integers


def extract_ngrams(text, order):
    tokens = ["start"] * (order - 1) + reference_tokenize(text) + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        ngrams = [
            window[start:]
            for text in texts
            for window in extract_ngrams(text, order)
            for start in range(order)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.types = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(self, window):
        suffixes = [
            window[start:]
            for start in reversed(range(len(window)))
            if self.contexts[window[start:-1]]
        ]
        level = (
            self.contexts[suffixes[-1][:-1]].bit_length() - 1
            if len(suffixes) > 1
            else 0
        )
        probs = [self.grams[ngram] / self.contexts[ngram[:-1]] for ngram in suffixes]
        return len(suffixes) * LEVELS + level, [1 / (self.types + 1), *probs]

    def base_columns(self, text):
        counts = [self.grams[window] for window in extract_ngrams(text, 1)]
        total = self.contexts[()]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (self.types + 1)))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, base_score


def generate_markov_text(seed, n_words):
    """Generate text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(n_words):
        words.append(
            (words[-1] * 7 + words[-2]) % 40
            if rng.random() < 0.6
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"W{word}" for word in words)


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_integers_round_trip(values):
    assert (
        unpack_integers(pack_integers(np.array(values, np.uint64))).tolist() == values
    )


def test_em_recovers_known_mixture_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0.0, 0.0], [0.0, 0.1, 0.9, 0.0]]
    )
    true_weights = np.array([0.2, 0.5, 0.3])
    assert fit_mixture_weights(
        components, 1e6 * true_weights @ components
    ) == pytest.approx(true_weights, abs=1e-4)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_and_weights_match_reference_regardless_of_slicing(spark, order):
    texts = (
        [generate_markov_text(seed, 150) for seed in range(120)]
        + EDGE_CASE_TEXTS * 3
        + [generate_markov_text(0, 20_000)]
    )
    docs = make_documents(spark, texts).withColumns(
        {"role": lit("mine"), "score": lit(0)}
    )
    limits = MemoryLimits(slice_bytes=4_000, shard_tokens=3_000, ranked_words=30)
    result = score_documents(
        docs, expr("doc_id % 5 != 0"), expr("doc_id % 5 = 1"), order, limits
    )

    model = ReferenceLanguageModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 5], order
    )
    rows = sorted(result.scores.collect())
    for row, text in zip(rows, texts, strict=True):
        estimates = map(model.estimates, extract_ngrams(text, order))
        interpolated = (
            result.weights[bucket, : len(probs)] @ probs for bucket, probs in estimates
        )
        assert row[2:7] == pytest.approx(
            (*model.base_columns(text), sum(map(math.log10, interpolated))), rel=1e-9
        )

    train_model = ReferenceLanguageModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 5 > 1], order
    )
    held_out_probs = defaultdict(list)
    for bucket, probs in (
        train_model.estimates(window)
        for text in texts[1::5]
        for window in extract_ngrams(text, order)
    ):
        held_out_probs[bucket].append(probs)
    for bucket, probs in held_out_probs.items():
        expected_weights = fit_mixture_weights(np.array(probs).T, np.ones(len(probs)))
        assert result.weights[bucket, : len(expected_weights)] == pytest.approx(
            expected_weights, abs=0.02
        )
    assert result.weights.sum(axis=1) == pytest.approx(1.0)


def test_handles_empty_training_set_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, "a b"), (1, None), (1, None)], "doc_id int, text string"
    )
    scores = score_documents(docs, lit(None).cast("boolean"), lit(True)).scores
    assert sorted(row[1:] for row in scores.collect()) == [
        (False, n_tokens, 0, 0, 0.0, 0.0, 1.0) for n_tokens in (1, 1, 3)
    ]
    assert score_documents(docs.limit(0), lit(True), lit(True)).scores.collect() == []


def test_query_counts_are_exact_and_scores_beat_unigram_baseline_on_held_out_text(
    spark, data_dir
):
    texts = dict(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 1
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    for row in rows:
        assert row[2:6] == pytest.approx(
            model.base_columns(texts[row.doc_id]), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
