"""Tokenize and hash batches of texts, processing each distinct word only once in Python."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripgap.llm.batches import splitmix64_finalize, lengths_to_offsets, concat_ranges

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def _split(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no tokens."""
    return _split(pc.ascii_lower(texts.fill_null("")))


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase, NFKC-normalized runs of letters, marks and digits. Null texts produce no tokens."""
    tokens = tokenize_on_whitespace(texts)
    normalized_vocabulary = pc.utf8_lower(pc.utf8_normalize(tokens.vocabulary, "NFKC"))
    subtokens = _split(
        pc.replace_substring_regex(normalized_vocabulary, r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    counts = subtokens.lengths[tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[tokens.codes], counts)]
    return TokenizedTexts(
        subtokens.vocabulary, codes, lengths_to_offsets(counts)[tokens.offsets]
    )


def compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash for each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(0, len(hashes) - window_size + 1)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _ROLLING_HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return splitmix64_finalize(window_hashes)
