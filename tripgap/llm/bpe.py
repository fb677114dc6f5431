"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: running BPE on
just that pair's bytes returns the same two tokens. This avoids applying merges to the full text. An Aho-Corasick
automaton finds the longest token at each position. The encoder tries successively shorter tokens until one is
compatible, and backtracks to the previous token if none is.
"""

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tripgap.llm.batches import (
    binary_array,
    get_binary_buffers,
    list_array,
    iter_list_slices,
    lengths_to_offsets,
    cache_per_worker,
    set_default_arrow_batch_size,
    iter_text_slices,
)
from tripgap.llm.tokens import TOKEN_ID_DTYPE, ChunkedEncoder

# Pre-tokenization pattern for byte-level rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Together, these caches use about 70 MB per worker.
_PAIR_CACHE_SIZE = 1 << 17
_PIECE_CACHE_SIZE = 1 << 18


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, in which each line contains a Base64-encoded token and its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


class BacktrackingEncoder:
    """A per-worker BPE tokenizer. Bytes are stored as Latin-1 strings because the automaton only accepts strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._piece_ids = lru_cache(_PIECE_CACHE_SIZE)(self._encode_piece)
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        # The automaton reports end positions, so match in reverse to get start positions.
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()

    def _longest_prefix(self, token: str) -> str:
        """Return the longest proper prefix of ``token`` in the vocabulary, or an empty string for a single byte."""
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self._ranks
            ),
            "",
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether running BPE on the concatenated bytes of two tokens returns the same two tokens.

        Merges are applied lowest rank first, then leftmost. ``left`` is empty at the start of a piece.
        """
        parts = list(left + right)
        get_rank = self._ranks.get
        merge_ranks = [get_rank(a + b, inf) for a, b in pairwise(parts)]
        while (min_rank := min(merge_ranks, default=inf)) < inf:
            idx = merge_ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
            del merge_ranks[idx]
            if idx > 0:
                merge_ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], inf)
            if idx < len(merge_ranks):
                merge_ranks[idx] = get_rank(parts[idx] + parts[idx + 1], inf)
        return parts == ([left, right] if left else [right])

    def _tokens(self, piece: str) -> list[str]:
        """Tokenize a piece by longest match with backtracking.

        Only one compatible sequence can reach a given position, so no match needs to be tried twice.
        """
        if piece in self._ranks:
            return [piece]
        # Positions count down to 0 at the last byte. The longest match at each position is reported first.
        candidates = dict(reversed([*self._automaton.iter(piece[::-1])]))
        tokens = [""]
        pos = len(piece) - 1
        prefixes = self._shorter
        is_compatible = self._compatible
        while pos >= 0:
            if not (candidate := candidates[pos]):
                pos += len(tokens.pop())
                continue
            candidates[pos] = prefixes[candidate]
            if is_compatible(tokens[-1], candidate):
                tokens.append(candidate)
                pos -= len(candidate)
        return tokens[1:]

    def _encode_piece(self, piece: str) -> bytes:
        return array(
            "I",
            [
                self._ranks[token]
                for token in self._tokens(piece.encode().decode("latin-1"))
            ],
        ).tobytes()

    def encode(self, text: str) -> bytes:
        """Encode ``text`` into token IDs, packed as unsigned 32-bit integers."""
        return b"".join(map(self._piece_ids, self._split(text)))


def _build_chunked_encoder(ranks: dict[bytes, int]) -> ChunkedEncoder:
    encode = BacktrackingEncoder(ranks).encode
    return ChunkedEncoder(lambda chunks: [encode(chunk.decode()) for chunk in chunks])


def _build_token_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup table from token ID to bytes. Unused IDs and a trailing fallback entry map to U+FFFD."""
    tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _decode(table: pa.Array, token_ids: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    offsets, data = get_binary_buffers(
        table.take(np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1))
    )
    return binary_array(offsets[lengths_to_offsets(lengths)], data)


class BytePairCodec:
    """BPE column functions for a vocabulary loaded from the contents of a ``.tiktoken`` rank file.

    All functions are row-wise and need no shuffle, so other columns, duplicate rows and empty inputs are unaffected.
    Text is never truncated. Letter and digit classes follow the Unicode version used by ``regex``.
    Creating a codec calls ``set_default_arrow_batch_size`` on the session.
    """

    def __init__(self, spark: SparkSession, rank_file: bytes):
        ranks = parse_ranks(rank_file)
        set_default_arrow_batch_size(spark)
        self._encoder = cache_per_worker(spark, _build_chunked_encoder, ranks)
        self._table = cache_per_worker(spark, _build_token_table, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode text as ``array<int>`` token IDs, with no special tokens. Null or empty text gives an empty array."""
        get_encoder = self._encoder

        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                offsets, ids = get_encoder().encode(texts)
                yield list_array(offsets, ids.view(np.int32))

        # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each derived column.
        return arrow_udf(bpe_encode, "array<int>").asNondeterministic()(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to bytes. A null array decodes to empty bytes, and a null or unknown ID to U+FFFD."""
        get_table = self._table

        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in iter_list_slices(batches):
                yield _decode(get_table(), id_lists)

        return arrow_udf(bpe_decode, "binary")(token_ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in a single Python worker, returning a struct of ``token_ids`` and ``decoded`` bytes.

        With ``packed``, the IDs are returned as a single binary value of little-endian unsigned 32-bit integers.
        """
        get_encoder = self._encoder
        get_table = self._table

        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_slices(batches):
                offsets, ids = get_encoder().encode(texts)
                id_lists = list_array(offsets, ids.view(np.int32))
                token_ids = (
                    binary_array(offsets * TOKEN_ID_DTYPE.itemsize, ids)
                    if packed
                    else id_lists
                )
                yield pa.StructArray.from_arrays(
                    [token_ids, _decode(get_table(), id_lists)],
                    ["token_ids", "decoded"],
                )

        return_type = f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
        return arrow_udf(bpe_round_trip, return_type).asNondeterministic()(text)
