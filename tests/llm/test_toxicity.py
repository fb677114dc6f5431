import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tripgap.llm import queries
from tripgap.llm.toxicity import (
    FactorizationMachine,
    TermLists,
    TrainingConfig,
    train_toxicity,
)

FAST_TRAINING = TrainingConfig(steps=300)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")


def scores(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            make_documents(spark, texts)
            .select("doc_id", model.score(spark, "text"))
            .collect()
        )
    ]


def test_logit_sums_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    model = FactorizationMachine(np.arange(6), rng.random(6), weights, factors, -1.0)
    terms = [0, 2, 3, 5]
    features = model.relevance + len(terms) ** -0.5
    logit = model.bias + sum(model.weights[i] * features[i] for i in terms)
    logit += sum(
        model.factors[:, i] @ model.factors[:, j] * features[i] * features[j]
        for i in terms
        for j in terms
        if i < j
    )
    actual = model.probabilities(TermLists(np.array([0, 0, 4, 4]), np.array(terms)))
    assert actual == pytest.approx(1 / (1 + np.exp(-np.array([-1.0, logit, -1.0]))))


def test_group_specific_toxicity_requires_pairwise_interactions(spark):
    # Each made-up word is toxic with one group and harmless with the other, so no term is predictive on its own.
    rng = random.Random(3)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1_200)]
    words = ["blorp", "snarf"]
    groups = ["quibbles", "zonkers"]
    texts = [
        f"{words[a]} {generate_text(n, 4, 60)} {groups[b]}"
        for n, (a, b) in enumerate(pairs)
    ]
    labels = [int(a == b) for a, b in pairs]

    def evaluate_accuracy(config):
        model = train_toxicity(
            make_documents(spark, texts), make_labels_df(spark, labels[:1_000]), config
        )
        return np.mean(
            (np.array(scores(spark, model, texts[1_000:])) >= 0.5) == labels[1_000:]
        )

    assert evaluate_accuracy(TrainingConfig()) > 0.95
    assert evaluate_accuracy(replace(FAST_TRAINING, factors=0)) < 0.7


def test_handles_edge_case_documents_and_labels(spark):
    # "blorp" is a made-up insult.
    texts = [generate_text(n, 30, 300) + " blorp" * (n % 2) for n in range(200)]
    docs = make_documents(spark, texts + EDGE_CASE_TEXTS).withColumns(
        {"toxic": lit(1), "terms": lit("mine")}
    )
    labels = make_labels_df(spark, [n % 2 for n in range(200)] + [0, 0, None, 7])
    model = train_toxicity(
        docs.union(docs),
        labels.union(labels).withColumn("text", lit("mine")),
        FAST_TRAINING,
    )
    long_text = generate_text(999, 400_000, 300)
    null, empty, clean, toxic, uppercase = scores(
        spark, model, [None, "", long_text, f"{long_text} blorp", "BLORP!!"]
    )
    assert null == empty < 0.5 and clean < 0.5 and min(toxic, uppercase) >= 0.7
    assert scores(spark, model, []) == []

    retrained_model = train_toxicity(docs.repartition(3), labels, FAST_TRAINING)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_all_scores_are_one_half_without_training_data(spark):
    assert scores(
        spark,
        train_toxicity(make_documents(spark, []), make_labels_df(spark, [])),
        ["any text", None],
    ) == [0.5, 0.5]


def test_classifies_held_out_documents(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    assert len(rows) == 1_000 and rows["score"].between(0, 1).all()
    toxic, clean = (
        rows[rows["held_out"] & (rows["toxic"] == label)] for label in (1, 0)
    )
    assert (
        toxic["score"].to_numpy()[:, None] > clean["score"].to_numpy()
    ).mean() > 0.95
    assert toxic["predicted"].mean() > 0.7 and clean["predicted"].mean() < 0.03
