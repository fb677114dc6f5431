from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    reference_tokenize,
    generate_text,
)
from tripgap.llm import near_duplicates as near
from tripgap.llm import queries
from tripgap.llm.batches import rebatch_by_key


def reference_near_duplicates(texts: dict, shingle_size: int) -> list[tuple]:
    shingles, docs_by_shingle, group_ids = (
        {},
        defaultdict(list),
        {doc_id: doc_id for doc_id in texts},
    )
    for doc_id, text in texts.items():
        words = reference_tokenize(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        }
        for shingle in shingles[doc_id]:
            docs_by_shingle[shingle].append(doc_id)
    for a, b in {
        pair
        for doc_ids in set(map(tuple, docs_by_shingle.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if group_ids[a] != group_ids[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= 80 * len(shingles[a] | shingles[b]):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
            1,
        )
        for doc_id in texts
    )


def test_sketches_accurately_estimate_high_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(
        2**64, size=(300, 1_000), dtype=np.uint64
    )
    for n_omitted, similarity, max_std in [(100, 0.8, 0.024), (25, 0.95, 0.012)]:
        overlapping = hashes[:, n_omitted:], hashes[:, :-n_omitted]
        a, b = (
            near.build_odd_sketches(near.compute_minhashes(list(hash_sets)))
            for hash_sets in overlapping
        )
        estimates = near.estimate_jaccard_similarity(
            np.bitwise_count(a ^ b).sum(axis=1)
        )
        assert (
            estimates.mean() == pytest.approx(similarity, abs=0.005)
            and estimates.std() < max_std
        )
        assert estimates.min() > near.SimilarityRules().least_estimate


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batch_keys = [1, 1], [], [1, 2], [3], [3, 3], [4, 5]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    key_groups = [
        batch["key"][span].to_pylist()
        for batch, spans in rebatch_by_key(batches, "key")
        for span in spans
    ]
    assert key_groups == [[1, 1, 1], [2], [3, 3, 3], [4], [5]]


def test_groups_match_brute_force_with_small_blocks(spark):
    base_text = generate_text(0, 120)
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 60_000)
    texts = [
        *[apply_random_edits(base_text, seed, seed % 6) for seed in range(5, 155)],
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 8)],
        # The first pair shares 8 of 10 shingles (exactly at the threshold); the second shares only 7 of 10.
        *[" ".join("abcdefghijklm"[:size]) for size in (13, 11)],
        *[" ".join("nopqrstuvwxyz"[:size]) for size in (13, 10)],
        *[
            "Two Words",
            " two\twords ",
            "words two",
            "É",
            "é",
            long_text,
            apply_random_edits(long_text, 0, 500),
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = make_documents(spark, texts).withColumns(
        {name: lit(1) for name in ("sketch", "kept", "load", "text_hash")}
    )
    groups = near.find_near_duplicate_groups(
        docs, near.SimilarityRules(shingle_words=4, block_rows=12, block_bytes=100_000)
    )
    assert sorted(groups.collect()) == reference_near_duplicates(
        dict(enumerate(texts)), 4
    )


def test_keeps_one_row_per_group_and_per_id(spark):
    text = generate_text(3, 200)
    other_text = generate_text(4, 200)
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, apply_random_edits(text, 0, 1), "b"),
        (3, other_text, "c"),
    ]
    rows += [(None, text, "d"), (4, None, "e")]
    deduplicated_df = near.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    )
    assert deduplicated_df.orderBy("kept").collect() == [rows[0], *rows[3:]]


def test_empty_input_returns_no_groups(spark):
    assert near.find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.near_duplicates(spark, data_dir).collect()
    ) == reference_near_duplicates(texts, 4)
