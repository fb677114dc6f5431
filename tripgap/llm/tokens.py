"""Shared tokenization utilities: vocabulary loading, cached word encoding, and token ID packing."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tripgap.llm.batches import (
    binary_array,
    get_binary_buffers,
    list_parts,
    iter_list_slices,
    lengths_to_offsets,
)
from tripgap.runtime import MAX_BROADCAST_BYTES

TOKEN_ID_DTYPE = np.dtype("<u4")

# A full cache uses about 45 MB per worker.
CACHED_CHUNKS = 300_000
MAX_CACHED_CHUNK_BYTES = 64

_CHUNKS_PER_CALL = 256

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from a local ``folder`` (default ``$TOKENIZER_DIR``). Raise if too large to broadcast."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    if path.stat().st_size > MAX_BROADCAST_BYTES:
        raise ValueError(f"{path} is too large to send to every executor.")
    return path.read_bytes()


def _chunk_offsets(text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before each space or line feed that follows non-whitespace.

    The byte-level pre-tokenizer regex never matches or looks across these offsets, so chunks encode independently.
    """
    separator_offsets = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    prev_bytes = data[separator_offsets - 1]
    may_follow_space = (prev_bytes <= 0x20) | (
        (prev_bytes >= 0x80)
        & np.isin(data[separator_offsets - 2], _UNICODE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separator_offsets[~may_follow_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkedEncoder:
    """Byte-level BPE encoder that caches token IDs per word to avoid re-tokenizing frequent words.

    ``encode_chunks`` maps a list of UTF-8 chunks to a list of their token IDs, each packed as ``TOKEN_ID_DTYPE``.
    """

    def __init__(self, encode_chunks: Callable[[list[bytes]], list[bytes]]):
        self._encode_chunks = encode_chunks
        self._cache: dict[bytes, bytes] = {}

    def _ids_of(self, chunks: list[bytes]) -> pa.Array:
        packed_ids = list(map(self._cache.get, chunks))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        if len(self._cache) + len(miss_indices) > CACHED_CHUNKS:
            self._cache = {
                chunk: ids for chunk, ids in zip(chunks, packed_ids) if ids is not None
            }
        for i, ids in zip(
            miss_indices,
            self._encode_chunks([chunks[i] for i in miss_indices]),
            strict=True,
        ):
            packed_ids[i] = ids
            if len(chunks[i]) <= MAX_CACHED_CHUNK_BYTES:
                self._cache[chunks[i]] = ids
        return pa.array(packed_ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and flattened token IDs. ``texts`` must not contain nulls."""
        text_offsets, data = get_binary_buffers(texts)
        chunk_offsets = _chunk_offsets(text_offsets, data)
        chunks = binary_array(chunk_offsets, data).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        offsets, ids = get_binary_buffers(
            self._ids_of(unique_chunks).take(chunks.indices)
        )
        return offsets[
            np.searchsorted(chunk_offsets, text_offsets)
        ] // TOKEN_ID_DTYPE.itemsize, ids.view(TOKEN_ID_DTYPE)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


class LibraryEncoder:
    """Text encoder backed by a ``tokenizers`` JSON file. Special token strings are encoded as ordinary text.

    A plain byte-level BPE uses ``ChunkedEncoder``, which produces the same IDs several times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        supports_chunking = _is_plain_byte_level(json.loads(self._tokenizer.to_str()))
        self._chunked = (
            ChunkedEncoder(self._encode_chunks) if supports_chunking else None
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return lengths_to_offsets(np.fromiter(map(len, ids), np.int64)), np.fromiter(
            chain.from_iterable(ids), TOKEN_ID_DTYPE
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Concatenate independent chunks to encode them in one call, then split the IDs using token byte lengths."""
        offsets, data = get_binary_buffers(pa.array(chunks, pa.large_binary()))
        split_mask = ~np.isin(offsets, _chunk_offsets(offsets[:1], data))
        split_mask[::_CHUNKS_PER_CALL] = True
        _, ids = self._encode_whole(
            binary_array(offsets[split_mask], data).cast(pa.string())
        )
        packed_offsets = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * TOKEN_ID_DTYPE.itemsize
        )
        packed_ids = ids.tobytes()
        return [
            packed_ids[start:stop] for start, stop in pairwise(packed_offsets.tolist())
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and flattened token IDs. ``texts`` must not contain nulls."""
        return (
            self._chunked.encode(texts) if self._chunked else self._encode_whole(texts)
        )


def _pack_id_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for offsets, ids in map(list_parts, iter_list_slices(batches)):
        yield binary_array(
            offsets * TOKEN_ID_DTYPE.itemsize, ids.astype(TOKEN_ID_DTYPE)
        )


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack an array of token IDs as little-endian uint32 for checksums. A null array yields empty bytes."""
    return arrow_udf(_pack_id_batches, "binary")(token_ids)
