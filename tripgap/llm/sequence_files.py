"""Read and write training token ids as Arrow stream files of fixed-length sequences.

Documents are concatenated in id order and split into sequences. Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of the narrowest unsigned type that holds the vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false on the padding at the end of a file;
- ``documents``: ``doc_id``, ``position`` and ``n_tokens`` of each document that starts in the sequence.

Files are uncompressed and all batches but the last have the same number of rows, so a trainer can memory-map a file
for zero-copy access to any sequence. The ``manifest`` table is written last and lists the files in order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tripgap.llm.batches import (
    list_array,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_spans,
)
from tripgap.llm.tokens import LibraryEncoder
from tripgap.sources.files import (
    get_arrow_fs_and_path,
    make_dir,
    qualify_path,
    task_output,
)

_FILE_SCHEMA = "file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, first_sequence bigint, first_token bigint"


@dataclass(frozen=True)
class SequenceLayout:
    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256

    def __post_init__(self):
        if (
            min(self.end_id, self.pad_id) < 0
            or min(self.sequence_length, self.sequences_per_batch) < 1
        ):
            raise ValueError("Ids must not be negative, and sizes must be positive.")


class _TokenBuffer:
    """FIFO buffer of token ids and document boundaries, used when reading or writing a file."""

    def __init__(self, dtype: np.dtype, first_token: int = 0):
        self.ids = np.empty(0, dtype)
        self.first_token = first_token
        self.doc_ids = pa.array([], pa.int64())
        self.bounds = np.array([first_token])

    def add(self, ids: np.ndarray, doc_ids: pa.Array, lengths: np.ndarray) -> None:
        self.ids = np.concatenate(
            [self.ids, ids], dtype=self.ids.dtype, casting="unsafe"
        )
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        self.bounds = np.concatenate(
            [self.bounds[:-1], self.bounds[-1] + lengths_to_offsets(lengths)]
        )

    def take(self, count: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Pop the first ``count`` token ids, with the documents that start in them and their relative offsets."""
        ids, self.ids = self.ids[:count], self.ids[count:]
        offsets = self.bounds - self.first_token
        n_docs = int(np.searchsorted(offsets[:-1], len(ids)))
        doc_ids, self.doc_ids, self.bounds = (
            self.doc_ids[:n_docs],
            self.doc_ids[n_docs:],
            self.bounds[n_docs:],
        )
        self.first_token += len(ids)
        return ids, doc_ids, offsets[: n_docs + 1]


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, offsets: np.ndarray, layout: SequenceLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.pad_id)
    starts = offsets[:-1]
    documents = pa.StructArray.from_arrays(
        [doc_ids, pa.array(starts % length, pa.int32()), pa.array(np.diff(offsets))],
        ["doc_id", "position", "n_tokens"],
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), length
            ),
            "documents": list_array(
                np.searchsorted(starts, np.arange(0, len(padded) + 1, length)),
                documents,
            ),
        }
    )


def _iter_sequence_batches(
    batches: Iterable[pa.RecordBatch], encoder: LibraryEncoder, layout: SequenceLayout
) -> Iterator[pa.RecordBatch]:
    buffer = _TokenBuffer(
        np.min_scalar_type(max(encoder.largest_id, layout.end_id, layout.pad_id))
    )
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    for batch in batches:
        for span in iter_text_spans(batch["text"]):
            offsets, ids = encoder.encode(batch["text"][span])
            ids_with_eos = np.insert(ids, offsets[1:], layout.end_id)
            buffer.add(ids_with_eos, batch["doc_id"][span], np.diff(offsets) + 1)
            while len(buffer.ids) >= tokens_per_batch:
                yield _build_sequence_batch(*buffer.take(tokens_per_batch), layout)
    if len(buffer.ids):
        yield _build_sequence_batch(*buffer.take(tokens_per_batch), layout)


def _write_file(
    folder: str, name: str, sequences: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the sequences to a file and yield its manifest row. Do nothing if there are no sequences."""
    first_batch = next(sequences, None)
    if first_batch is None:
        return
    summary = {"file": name, "n_documents": 0, "n_sequences": 0, "n_tokens": 0}
    with task_output(f"{folder}/{name}") as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            summary["n_documents"] += len(batch["documents"].flatten())
            summary["n_sequences"] += batch.num_rows
            summary["n_tokens"] += batch["attention_mask"].flatten().true_count
    yield pa.RecordBatch.from_pylist([summary])


def write_sequences(
    docs: DataFrame, folder: str, tokenizer_json: bytes, layout: SequenceLayout
) -> DataFrame:
    """Tokenize each document's full ``text``, append the EOS token, and write packed sequences to a new ``folder``.

    Each task writes one file for a range of ``doc_id``; a retry writes the same bytes under the same name. Returns
    the manifest. Null or empty text produces only the EOS token. Duplicate rows are kept; equal ids are ordered by
    text hash, and null ids sort first. An empty table produces no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    make_dir(spark, folder)
    encoder = cache_per_worker(spark, LibraryEncoder, tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"tokens-{TaskContext.get().partitionId():08d}.arrows"
        return _write_file(
            folder, name, _iter_sequence_batches(batches, encoder(), layout)
        )

    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "xxhash64(text) AS tie",
        "coalesce(text, '') AS text",
    )
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = ordered.mapInArrow(write_partition, _FILE_SCHEMA).withColumns(
        {
            f"first_{unit}": coalesce(F.sum(f"n_{unit}s").over(preceding), lit(0))
            for unit in ("sequence", "token")
        }
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file, with its counts and its global sequence and token offsets."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _read_file_documents(path: str, first_token: int) -> Iterator[pa.RecordBatch]:
    fs, fs_path = get_arrow_fs_and_path(path)
    buffer = _TokenBuffer(np.dtype(np.int32), first_token)
    with fs.open_input_stream(fs_path, compression=None) as source:
        for batch in pa.ipc.open_stream(source):
            mask = batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
            doc_ids, _, lengths = batch["documents"].flatten().flatten()
            buffer.add(
                batch["input_ids"].flatten().to_numpy()[mask],
                doc_ids,
                lengths.to_numpy(),
            )
            start = buffer.first_token
            last_complete_end = buffer.bounds[buffer.bounds <= start + len(buffer.ids)][
                -1
            ]
            ids, doc_ids, offsets = buffer.take(last_complete_end - start)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "token_ids": list_array(offsets, ids),
                }
            )
    if len(buffer.doc_ids):
        raise ValueError(f"{path} ends inside a document.")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``token_ids`` (including EOS) and global token offset ``start``.

    Offsets exclude padding.
    """
    folder = qualify_path(spark, folder)
    files = read_manifest(spark, folder).select("file", "first_token")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file_documents(
                    f"{folder}/{entry['file']}", entry["first_token"]
                )

    schema = "doc_id bigint, start bigint, token_ids array<int>"
    return files.repartition(max(1, files.count())).mapInArrow(read_partition, schema)


class SequenceDataset:
    """Training dataset with memory-mapped random access to sequences. The folder must be on a mounted filesystem."""

    def __init__(self, folder: str, max_open_files: int = 256):
        manifest = pq.read_table(f"{folder}/manifest").sort_by("file")
        self._paths = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._bounds = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._batches = lru_cache(max_open_files)(self._map)

    def _map(self, file_index: int) -> list[pa.RecordBatch]:
        return list(pa.ipc.open_stream(pa.memory_map(self._paths[file_index])))

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = int(np.searchsorted(self._bounds, index, "right")) - 1
        batches = self._batches(file_index)
        batch_index, row = divmod(
            index - int(self._bounds[file_index]), batches[0].num_rows
        )
        batch = batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )
