import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tripgap.llm import queries
from tripgap.llm.sequence_files import (
    SequenceDataset,
    SequenceLayout,
    read_documents,
    write_sequences,
)
from tripgap.llm.tokens import LibraryEncoder, read_vocabulary
from tripgap.runtime import session_settings

SMALL_LAYOUT = SequenceLayout(
    end_id=2, pad_id=9, sequence_length=16, sequences_per_batch=3
)


def make_reference_encoder(tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return LibraryEncoder(read_vocabulary(request.param)), make_reference_encoder(
        request.param
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\u0085  　'stelé中😀01.-=", max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write several sequence files; return their directory and the expected (doc_id, token ids) pairs in order."""
    rows = [
        (i - 5, text, "mine")
        for i, text in enumerate(
            EDGE_CASE_TEXTS + [generate_text(n, 9 * n) for n in range(40)]
        )
    ]
    rows = [(None, "no id", None), rows[0], *rows]
    docs = spark.createDataFrame(rows[::-1], "doc_id int, text string, tie string")
    output_dir = tmp_path_factory.mktemp("sequences") / "out"
    encode = make_reference_encoder()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            write_sequences(
                docs,
                str(output_dir),
                read_vocabulary(queries.TOKENIZER_FILE),
                SMALL_LAYOUT,
            ).count()
            > 1
        )
    return output_dir, [(doc_id, encode(text) + [2]) for doc_id, text, _ in rows]


def test_documents_round_trip_in_order(spark, written):
    output_dir, expected = written
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    rows = read_documents(spark, str(output_dir)).orderBy("start").collect()
    assert rows == [
        (doc_id, start, ids) for (doc_id, ids), start in zip(expected, starts)
    ]


def test_files_are_arrow_ipc_streams_with_fixed_batch_size(written):
    for path in written[0].glob("*.arrows"):
        batches = list(pa.ipc.open_stream(path))
        assert batches[0].schema.types[:2] == [
            pa.list_(pa.uint16(), 16),
            pa.list_(pa.bool_(), 16),
        ]
        assert {batch.num_rows for batch in batches[:-1]} <= {3}


def test_dataset_supports_zero_copy_random_access(written):
    output_dir, expected = written
    dataset = SequenceDataset(str(output_dir))
    allocated_before = pa.total_allocated_bytes()
    sequences = [dataset[index] for index in reversed(range(len(dataset)))][::-1]
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and not sequences[0][0].flags.owndata
    )
    ids = np.concatenate([ids for ids, _ in sequences])
    mask = np.concatenate([mask.to_pylist() for _, mask in sequences])
    assert ids[mask].tolist() == [token for _, tokens in expected for token in tokens]
    assert set(ids[~mask]) == {9}
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_empty_input_writes_no_files_and_existing_output_is_rejected(spark, tmp_path):
    args = (
        make_documents(spark, []),
        str(tmp_path / "out"),
        read_vocabulary(queries.TOKENIZER_FILE),
        SMALL_LAYOUT,
    )
    assert write_sequences(*args).count() == read_documents(spark, args[1]).count() == 0
    assert len(SequenceDataset(args[1])) == 0
    with pytest.raises(FileExistsError):
        write_sequences(*args)


def test_token_file_contents_query_matches_per_document_encoding(spark, small_data_dir):
    encode = make_reference_encoder()
    expected = []
    start = 0
    for row in (
        queries.read_corpus_table(spark, small_data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array(encode(row.text) + [2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(queries.token_file_contents(spark, small_data_dir).collect()) == expected
    )
