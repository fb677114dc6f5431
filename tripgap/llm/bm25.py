"""An in-memory BM25 index with threshold search using block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks at the same entry ID boundaries, and each block stores its maximum score. A query
first sums those maxima, which prunes most blocks without reading any postings. In the remaining blocks, WAND selects a
pivot from the block maxima and advances the cursors to it. Each step is vectorized across all queries in a batch.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tripgap.llm.batches import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
    split_by_weight,
)

# Target number of blocks evaluated per query batch.
_BLOCKS_AT_ONCE = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """A BM25 index over concatenated word ``hashes``, where entry ``i`` consists of the next ``lengths[i]`` words.

    ``hashes`` must not be empty. Scores are normalized by each entry's score against its own words, so a single
    threshold applies to all entries.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        lengths: np.ndarray,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 8,
    ):
        self._size = size = len(lengths)
        terms, vocabulary = pd.factorize(hashes)
        self._vocabulary = pd.Index(vocabulary)
        self._keys, term_freq = np.unique(
            terms * size + lengths_to_run_ids(lengths), return_counts=True
        )
        posting_terms, self._entry = np.divmod(self._keys, size)
        doc_freq = np.bincount(posting_terms)[posting_terms]
        saturation = (
            term_freq
            * (k1 + 1)
            / (term_freq + k1 * (1 - b + b * lengths[self._entry] / lengths.mean()))
        )
        scores = np.log1p((size - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
        self._score = scores / np.bincount(self._entry, scores)[self._entry]

        block_starts = find_run_starts(posting_terms, self._entry // block_size)
        self._block_count = -(-size // block_size)
        self._block_bounds = np.append(block_starts, len(posting_terms))
        self._block_no = self._entry[block_starts] // block_size
        self._block_max = np.maximum.reduceat(self._score, block_starts)
        self._term_blocks = lengths_to_offsets(np.bincount(posting_terms[block_starts]))

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each word hash, or -1 for out-of-vocabulary words."""
        return self._vocabulary.get_indexer(hashes)

    def search(
        self, offsets: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, entry IDs and scores of all matches scoring at least ``threshold``.

        Query ``i`` consists of the distinct ``terms[offsets[i]:offsets[i + 1]]``. ``threshold`` must be positive.
        """
        threshold -= _ROUNDING_TOLERANCE
        first_blocks = self._term_blocks[terms]
        blocks_per_term = self._term_blocks[terms + 1] - first_blocks
        blocks_per_query = np.diff(lengths_to_offsets(blocks_per_term)[offsets])
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for span in split_by_weight(
            blocks_per_query + self._block_count, _BLOCKS_AT_ONCE
        ):
            term_span = slice(offsets[span.start], offsets[span.stop])
            blocks = concat_ranges(first_blocks[term_span], blocks_per_term[term_span])
            search_ids = (
                lengths_to_run_ids(blocks_per_query[span]) * self._block_count
                + self._block_no[blocks]
            )
            is_candidate = (
                np.bincount(search_ids, self._block_max[blocks]) >= threshold
            )[search_ids]
            for matched_ids, entries, scores in self._wand(
                search_ids[is_candidate], blocks[is_candidate], threshold
            ):
                matches.append(
                    (span.start + matched_ids // self._block_count, entries, scores)
                )
        return tuple(map(np.concatenate, zip(*matches)))

    def _wand(
        self, search_ids: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND and yield the search IDs, entry IDs and scores of the matches.

        A search is one query over one range of entries, with a cursor in each of its terms' ``blocks``.
        """
        cursors = self._block_bounds[blocks]
        while len(cursors):
            order = np.argsort(
                search_ids * self._size + self._entry[cursors], kind="stable"
            )
            search_ids = search_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self._entry[cursors]
            starts = find_run_starts(search_ids)
            cursor_counts = np.diff(starts, append=len(search_ids))

            # The pivot is the first entry at which the cumulative score upper bound reaches the threshold.
            upper_bound = np.cumsum(self._block_max[blocks])
            upper_bound -= np.repeat(np.append(0.0, upper_bound)[starts], cursor_counts)
            pivots = np.minimum.reduceat(
                np.where(upper_bound >= threshold, entries, self._size), starts
            )
            cursor_pivots = np.repeat(pivots, cursor_counts)

            lagging = np.flatnonzero(
                (entries < cursor_pivots) & (cursor_pivots < self._size)
            )
            target_keys = (
                self._keys[cursors[lagging]] + cursor_pivots[lagging] - entries[lagging]
            )
            cursors[lagging] = np.searchsorted(self._keys, target_keys)
            block_ends = self._block_bounds[blocks + 1]
            on_pivot = (cursors < block_ends) & (
                self._entry.take(cursors, mode="clip") == cursor_pivots
            )
            scores = np.add.reduceat(
                self._score.take(cursors, mode="clip") * on_pivot, starts
            )
            is_match = scores >= threshold
            yield search_ids[starts][is_match], pivots[is_match], scores[is_match]

            cursors += on_pivot
            is_active = (cursors < block_ends) & (cursor_pivots < self._size)
            search_ids = search_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
