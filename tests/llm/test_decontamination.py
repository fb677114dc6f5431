import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tripgap.llm import bm25, queries
from tripgap.llm.batches import lengths_to_offsets
from tripgap.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize(
    "threshold, block_size", [(0.05, 8), (0.4, 1), (0.4, 8), (0.7, 64), (1.0, 8)]
)
def test_wand_matches_exhaustive_scoring(threshold, block_size, monkeypatch):
    monkeypatch.setattr(bm25, "_BLOCKS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 400 for _ in range(150)]
    query_terms = [set(rng.zipf(1.2, size) % 450) for size in range(0, 400, 4)] + [
        set(entry) for entry in entries[:20]
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(1 + (150 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        for query, terms in enumerate(query_terms):
            score = sum(weights[term] for term in terms & weights.keys()) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                expected[query, entry_id] = score

    lengths = np.array(list(map(len, entries)))
    index = bm25.Bm25Index(
        np.concatenate(entries).astype(np.uint64), lengths, block_size=block_size
    )
    terms = [index.terms(np.array(list(words), np.uint64)) for words in query_terms]
    terms = [term_ids[term_ids >= 0] for term_ids in terms]
    query, entry, score = index.search(
        lengths_to_offsets(np.array(list(map(len, terms)))),
        np.concatenate(terms),
        threshold,
    )
    assert len(score) == len(expected) and dict(
        zip(zip(query, entry), score)
    ) == pytest.approx(expected)


def test_splits_text_into_question_and_answer(spark):
    texts = ["Why? How? Thus.", "First line\nsecond\n", "Only a question? ", "", None]
    items = split_questions_and_answers(
        spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    )
    assert [row[1:] for row in sorted(items.collect())] == [
        ("Why? How?", " Thus."),
        ("First line\n", "second\n"),
        ("Only a question? ", ""),
        ("", ""),
        ("", ""),
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 500])
def test_detects_leaks_at_any_position_and_ignores_incidental_word_overlap(
    spark, index_bytes
):
    question = generate_text(1, 40)
    answer = generate_text(2, 20)
    long_question = generate_text(3, 300)
    rows = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, None),
        (3, generate_text(4, 12), "yes"),
        (4, "no", None),
    ]
    items = spark.createDataFrame([*rows, (5, None, None), (None, "", "")], ITEM_SCHEMA)
    texts = [
        f"{generate_text(10, 150_000)} {question}\n{answer}",
        f"{generate_text(11, 50)} {question.upper().replace(' ', '!! ')} {generate_text(12, 50)}",
        f"{generate_text(13, 120)} {answer}",
        apply_random_edits(long_question, 0, 3),
        f"{generate_text(4, 12)}? Yes.",
        f"{generate_text(14, 40)} {' '.join(long_question.split()[101:114])} {generate_text(15, 40)}",
        " ".join(sorted(question.split() + answer.split())),
        " ".join(question.split()[:12]),
        "yes no",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, texts).withColumn("item_id", lit(-1))
    leaks = find_leaks(docs.union(docs), items, index_bytes=index_bytes).drop(
        "bm25_score"
    )
    assert sorted(leaks.collect()) == [
        (0, 1, 1.0, 1.0),
        (1, 1, 1.0, 0.0),
        (2, 1, 0.0, 1.0),
        (3, 2, 0.99, None),
        (4, 3, 1.0, 1.0),
        (5, 2, 13 / 300, None),
    ]


def test_item_gets_full_score_regardless_of_passage_boundaries(spark):
    question = generate_text(1, 20)
    docs = make_documents(
        spark,
        [
            f"{generate_text(7, offset)} {question} {generate_text(8, offset % 70)}"
            for offset in range(200)
        ],
    )
    scores = [
        row.bm25_score
        for row in find_leaks(
            docs, spark.createDataFrame([(1, question, "")], ITEM_SCHEMA)
        ).collect()
    ]
    assert scores == pytest.approx([1.0] * 200)


def test_drops_rows_by_text_not_id_and_handles_empty_inputs(spark):
    question = generate_text(1, 20)
    rows = [
        (1, question),
        (1, "clean"),
        (None, question),
        (None, "clean too"),
        (2, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, question, "")], ITEM_SCHEMA)
    assert set(drop_contaminated(docs, items).collect()) == {rows[1], rows[3], rows[4]}
    assert drop_contaminated(docs, items.limit(0)).count() == 5
    assert drop_contaminated(docs.limit(0), items).count() == 0
    report = contamination_report(docs, find_leaks(docs, items))
    assert {row[:4] for row in report.collect()} == {
        (1, True, 1, 7),
        (None, True, 1, 7),
        (2, False, 0, None),
    }


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    def read_normalized_texts(table):
        rows = queries.read_corpus_table(spark, data_dir, table).collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    report = queries.benchmark_contamination(spark, data_dir)
    assert (
        any(expected.values())
        and dict(report.select("doc_id", "contaminated").collect()) == expected
    )
