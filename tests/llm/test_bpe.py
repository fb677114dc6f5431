import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, get_executed_plan
from tripgap.llm import bpe, queries, tokens


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = bpe.parse_ranks(tokens.read_vocabulary(request.param))
    return bpe._build_chunked_encoder(ranks), make_tiktoken_encoding(ranks)


def assert_same_ids(encoders, texts):
    encoder, reference = encoders
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference.encode_ordinary, texts)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\u0085  　'stelé中😀01.-=", max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_for_mixed_whitespace_and_characters(encoders, texts):
    assert_same_ids(encoders, texts)


def test_encoding_matches_tiktoken_for_very_long_words(encoders):
    assert_same_ids(
        encoders,
        ["".join(random.Random(1).choices("aabeinrst", k=30_000)), "=" * 20_001],
    )


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_CHUNKS", 3)
    for text in ["one two three four", "four five six one", "one two three four"]:
        assert_same_ids(encoders, [text])


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_is_exact_for_arbitrary_ranks(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b", b"c"]
    for _ in range(40):
        vocab.append(rng.choice(vocab)[:3] + rng.choice(vocab)[:3])
    rng.shuffle(vocab)
    ranks = {
        token: rank
        for rank, token in enumerate(
            dict.fromkeys([bytes([byte]) for byte in range(256)] + vocab)
        )
    }
    texts = ["".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(200)]
    assert_same_ids(
        (bpe._build_chunked_encoder(ranks), make_tiktoken_encoding(ranks)), texts
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.parse_ranks(base64.b64encode(b"a") + b" 0\n")


def test_edge_case_texts_round_trip_and_preserve_other_columns(spark):
    codec = bpe.BytePairCodec(spark, tokens.read_vocabulary(queries.RANK_FILE))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:3], "long text. " * 500_000]
    docs = make_documents(spark, texts).withColumn("bpe_encode", lit("mine"))
    decoded_df = docs.withColumn("back", codec.decode(codec.encode("text"))).drop(
        "text"
    )
    assert sorted(decoded_df.collect()) == [
        (doc_id, "mine", (text or "").encode()) for doc_id, text in enumerate(texts)
    ]
    assert (
        make_documents(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )


def test_round_trip_matches_separate_encode_and_decode(spark):
    codec = bpe.BytePairCodec(spark, tokens.read_vocabulary(queries.RANK_FILE))
    round_trip_cols = codec.round_trip("text"), codec.round_trip("text", packed=True)
    rows = (
        make_documents(spark, EDGE_CASE_TEXTS * 2)
        .coalesce(1)
        .select("text", codec.encode("text"), *round_trip_cols)
        .collect()
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for text, ids, unpacked, packed in rows:
        assert unpacked == (ids, (text or "").encode())
        assert packed == (np.array(ids, "<u4").tobytes(), unpacked.decoded)
    assert make_documents(spark, []).select(*round_trip_cols).collect() == []


def test_unknown_ids_decode_to_the_replacement_character(spark):
    codec = bpe.BytePairCodec(spark, tokens.read_vocabulary(queries.RANK_FILE))
    ids_df = spark.createDataFrame(
        [([64, None, -5, 10**6],), (None,)], "ids array<int>"
    )
    assert [
        row[0].decode() for row in ids_df.select(codec.decode("ids")).collect()
    ] == ["a���", ""]


def test_query_matches_tiktoken_without_shuffle(spark, small_data_dir):
    reference = make_tiktoken_encoding(
        bpe.parse_ranks(tokens.read_vocabulary(queries.RANK_FILE))
    )
    expected = []
    for row in queries.read_corpus_table(spark, small_data_dir, "documents").collect():
        ids = np.array(reference.encode_ordinary(row.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        ]
        expected.append((row.doc_id, len(ids), *digests))
    result = queries.bpe_round_trip(spark, small_data_dir)
    assert sorted(result.collect()) == sorted(expected)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("bpe_round_trip(") == 1
    )
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
