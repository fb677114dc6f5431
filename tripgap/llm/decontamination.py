"""Detect training documents that contain benchmark questions or answers.

Benchmark items are stored in a BM25 index, which is queried with every passage of every document. Each candidate item
is then verified against the full document by measuring how much of its question and answer is covered by shared word
n-grams. Matching ignores case, punctuation and whitespace. The corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    pmod,
    regexp_extract,
    struct,
    substr,
    when,
    xxhash64,
)

from tripgap.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
    iter_text_spans,
    split_by_weight,
)
from tripgap.llm.bm25 import Bm25Index
from tripgap.llm.words import (
    TokenizedTexts,
    tokenize_normalized,
    hash_strings,
    compute_rolling_hashes,
)
from tripgap.runtime import broadcast_if_small, materialize

_NUM_HASH_BUCKETS = 1 << 16
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "bm25_score": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
}
_LEAK_SCHEMA = "doc_id bigint, item_id bigint, bm25_score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked.

    Items are indexed as overlapping chunks of ``piece_words`` words. Passages start every ``stride`` words and are
    twice that long, so any chunk in a document fits entirely within some passage. An item becomes a candidate if a
    passage scores at least ``min_score`` times a chunk's BM25 score against itself.

    A candidate has leaked if shared n-grams of ``run_words`` words cover at least ``min_overlap`` of its question, its
    answer or both combined, and that coverage is at least ``min_words`` words or the whole item. It has also leaked if
    they cover ``excerpt_words`` consecutive words. Items shorter than ``run_words`` words never match.
    """

    piece_words: int = 20
    stride: int = 32
    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    excerpt_words: int = 13

    def __post_init__(self):
        if not (
            0 < self.run_words <= self.excerpt_words <= self.piece_words <= self.stride
            and self.min_score > 0
        ):
            raise ValueError(
                "Runs, excerpts, pieces and strides must grow in that order, and scores be positive."
            )


def split_questions_and_answers(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` columns.

    The split is made after the last question mark or newline that is followed by more text. If there is none, the
    whole text is the question and the answer is empty.
    """
    text = coalesce("text", lit(""))
    question_match = regexp_extract(text, r"(?s)^(.*[?\n])\s*+\S", 1)
    question = when(question_match == "", text).otherwise(question_match)
    answer = substr(text, F.length(question) + 1)
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


class ItemIndex:
    """Worker-local search index over one shard of benchmark items."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        tokens = tokenize_normalized(
            pa.array([part for pair in qa_pairs for part in pair], pa.string())
        )
        self._hashes = tokens.hashes()
        self._bounds = tokens.offsets
        self._runs = compute_rolling_hashes(self._hashes, rules.run_words)
        # Short chunks score high per word. Sort by length so they inflate the maximum scores of only a few blocks.
        chunks = sorted(self._pieces())
        lengths, starts, self._piece_items = np.array(chunks, np.int64).reshape(-1, 3).T
        self._index = (
            Bm25Index(self._hashes[concat_ranges(starts, lengths)], lengths)
            if chunks
            else None
        )

    def _pieces(self) -> Iterator[tuple[int, int, int]]:
        """Yield (length, start offset, item index) for each chunk to index.

        The question and answer are chunked together if either is shorter than ``min_words``.
        """
        rules = self._rules
        step = rules.piece_words - rules.excerpt_words + 1
        for item_idx in range(len(self._item_ids)):
            start, answer_start, stop = self._bounds[
                2 * item_idx : 2 * item_idx + 3
            ].tolist()
            chunk_separately = (
                min(answer_start - start, stop - answer_start) >= rules.min_words
            )
            for begin, end in (
                [(start, answer_start), (answer_start, stop)]
                if chunk_separately
                else [(start, stop)]
            ):
                if (length := min(end - begin, rules.piece_words)) >= rules.run_words:
                    yield from (
                        (length, offset, item_idx)
                        for offset in [*range(begin, end - length, step), end - length]
                    )

    def _retrieve(
        self, tokens: TokenizedTexts, vocab_hashes: np.ndarray
    ) -> list[tuple[tuple[int, int], float]]:
        """Return the sorted (text index, item index) candidate pairs, each with its highest BM25 score."""
        stride = self._rules.stride
        lengths = tokens.lengths
        passage_counts = np.maximum(1, -(-lengths // stride) - 1)
        term_ids = self._index.terms(vocab_hashes)[tokens.codes]
        positions = np.flatnonzero(term_ids >= 0)
        text_ids = lengths_to_run_ids(lengths)[positions]
        first_passage = lengths_to_offsets(passage_counts)
        stride_ids = (
            first_passage[text_ids] + (positions - tokens.offsets[text_ids]) // stride
        )
        passage_ids = np.stack(
            [
                np.minimum(stride_ids, first_passage[text_ids + 1] - 1),
                np.maximum(stride_ids - 1, first_passage[text_ids]),
            ],
            axis=1,
        )
        passage_terms = np.sort((passage_ids << 32 | term_ids[positions, None]).ravel())
        passage_terms = passage_terms[find_run_starts(passage_terms)]
        offsets = np.searchsorted(passage_terms, np.arange(first_passage[-1] + 1) << 32)
        hit_passages, hit_chunks, scores = self._index.search(
            offsets, passage_terms & 0xFFFFFFFF, self._rules.min_score
        )
        score_order = np.argsort(scores)
        keys = zip(
            lengths_to_run_ids(passage_counts)[hit_passages[score_order]].tolist(),
            self._piece_items[hit_chunks[score_order]].tolist(),
        )
        return sorted(dict(zip(keys, scores[score_order].tolist())).items())

    def _verify(
        self, text_ngrams: np.ndarray, item_idx: int
    ) -> tuple[float | None, float | None] | None:
        """Return the question and answer overlap ratios, or None if the item has not leaked.

        ``text_ngrams`` holds the document's n-gram hashes and must be sorted.
        """
        rules = self._rules
        start, answer_start, stop = self._bounds[
            2 * item_idx : 2 * item_idx + 3
        ].tolist()
        item_ngrams = self._runs[start : stop - rules.run_words + 1]
        is_shared = np.searchsorted(
            text_ngrams, item_ngrams, "right"
        ) > np.searchsorted(text_ngrams, item_ngrams)
        if not is_shared.any():
            return None
        is_covered = np.convolve(is_shared, np.ones(rules.run_words)) > 0
        parts = np.split(is_covered, [answer_start - start])
        min_covered = min(rules.min_words, stop - start)
        has_excerpt = (
            np.convolve(is_covered, np.ones(rules.excerpt_words)).max()
            >= rules.excerpt_words
        )
        if not has_excerpt and all(
            part.sum() < max(min_covered, rules.min_overlap * len(part))
            for part in [*parts, is_covered]
        ):
            return None
        return tuple(float(part.mean()) if len(part) else None for part in parts)

    def leaks(self, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        tokens = tokenize_normalized(texts)
        vocab_hashes = hash_strings(tokens.vocabulary)
        row_indices = []
        leak_records = []
        candidates = self._retrieve(tokens, vocab_hashes) if self._index else []
        for row_idx, row_candidates in groupby(
            candidates, lambda candidate: candidate[0][0]
        ):
            hashes = vocab_hashes[
                tokens.codes[tokens.offsets[row_idx] : tokens.offsets[row_idx + 1]]
            ]
            text_ngrams = np.sort(compute_rolling_hashes(hashes, self._rules.run_words))
            for (_, item_idx), score in row_candidates:
                if overlaps := self._verify(text_ngrams, item_idx):
                    row_indices.append(row_idx)
                    leak_records.append(
                        dict(
                            zip(
                                _LEAK_FIELDS,
                                (self._item_ids[item_idx], score, *overlaps),
                            )
                        )
                    )
        batch = pa.RecordBatch.from_pylist(leak_records, pa.schema(_LEAK_FIELDS))
        return batch.add_column(
            0, "doc_id", doc_ids.take(pa.array(row_indices, pa.int64()))
        )


def _find_shard_leaks(
    texts_df: DataFrame, items: pa.Table, rules: LeakRules
) -> DataFrame:
    get_index = cache_per_worker(
        texts_df.sparkSession, partial(ItemIndex, rules=rules), items
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_text_spans(batch["text"]):
                yield get_index().leaks(batch["doc_id"][span], batch["text"][span])

    return texts_df.mapInArrow(search_partition, _LEAK_SCHEMA)


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``bm25_score``, ``question_overlap`` and ``answer_overlap`` per ``doc_id`` and leaked ``item_id``.

    ``items_df`` must have ``item_id``, ``question`` and ``answer``. Items are hashed into small buckets and sent to the
    executors in shards of ``index_bytes``, plus or minus one bucket. Each shard requires one scan of the corpus.

    Null or empty texts, questions and answers never match, and an empty question or answer has a null overlap. Rows
    with duplicate IDs, including null, are reported once with the maximum of each metric. The result is empty if
    either input is empty. Other columns are ignored.
    """
    texts_df = docs_df.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    items_df = items_df.selectExpr(
        "CAST(item_id AS bigint) AS item_id", "question", "answer"
    ).distinct()
    item_bytes = expr(
        "8 + coalesce(octet_length(question), 0) + coalesce(octet_length(answer), 0)"
    )
    items_df = materialize(
        items_df.withColumn(
            "lot", pmod(xxhash64(*items_df.columns), lit(_NUM_HASH_BUCKETS))
        )
    )
    buckets = (
        items_df.groupBy("lot")
        .agg(F.sum(item_bytes).alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    shard_starts = [
        buckets["lot"][span.start].as_py()
        for span in split_by_weight(buckets["size"].to_numpy(), index_bytes)
    ]
    shard_bounds = pairwise([0, *shard_starts[1:], _NUM_HASH_BUCKETS])
    shards = (
        items_df.filter(col("lot").between(start, stop - 1)).toArrow()
        for start, stop in shard_bounds
    )
    leaks_df = reduce(
        DataFrame.union, (_find_shard_leaks(texts_df, shard, rules) for shard in shards)
    )
    return leaks_df.groupBy("doc_id", "item_id").agg(
        *[F.max(name).alias(name) for name in leaks_df.columns[2:]]
    )


def contamination_report(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, leak count ``n_items`` and its top-scoring leak."""
    leak_columns = leaks_df.columns[1:]
    top_leak = max_by(struct(*leak_columns), struct("bm25_score", "item_id"))
    summary_df = leaks_df.groupBy(col("doc_id").alias("leaking")).agg(
        count("*").alias("n_items"), top_leak.alias("leak")
    )
    report_df = (
        docs_df.select("doc_id")
        .distinct()
        .join(summary_df, expr("doc_id <=> leaking"), "left")
    )
    return report_df.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "leak.*",
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each row is checked on its own text, regardless of its ID."""
    row_key = xxhash64(docs_df["doc_id"], docs_df["text"])
    leaks_df = find_leaks(
        docs_df.select(row_key.alias("doc_id"), "text"), items_df, rules
    )
    contaminated_keys_df = broadcast_if_small(leaks_df.select("doc_id").distinct())
    return docs_df.join(
        contaminated_keys_df, row_key == contaminated_keys_df["doc_id"], "left_anti"
    )
