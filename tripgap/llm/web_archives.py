"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files as a DataFrame.

ARC has no record IDs, types or digests, so the converter generates them. Each ID is a name-based UUID derived from the
ARC file name and record offset, so reruns and task retries produce byte-identical output.

Payloads are never shuffled. The first pass indexes the digests, Spark selects the original record for each payload,
and the second pass writes one WARC file per ARC file. Each task streams one record at a time.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct, substr
from pyspark.sql.pandas.types import from_arrow_schema

from tripgap.llm.archive_records import (
    ArcRecord,
    CorruptArchiveError,
    read_arc_records,
    open_decompressed,
    split_http,
    encode_warc_record,
    read_warc_records,
)
from tripgap.llm.batches import SLICE_BYTES
from tripgap.operators.skew import get_shuffle_partition_count
from tripgap.runtime import materialize
from tripgap.sources.files import (
    get_arrow_fs_and_path,
    list_files,
    make_dir,
    qualify_path,
    task_output,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)
_TEXT, _NUMBER = pa.string(), pa.int64()
_CAPTURE_FIELDS = {
    "file": _TEXT,
    "record_id": _TEXT,
    "url": _TEXT,
    "date": _TEXT,
    "http_head": _TEXT,
}
_PAYLOAD_FIELDS = {"payload_digest": _TEXT, "payload_bytes": _NUMBER}
_ARC_INDEX_SCHEMA = pa.schema(_CAPTURE_FIELDS | _PAYLOAD_FIELDS | {"offset": _NUMBER})
_WARC_SCHEMA = pa.schema(
    _CAPTURE_FIELDS
    | _PAYLOAD_FIELDS
    | {"record_type": _TEXT, "refers_to": _TEXT, "payload": pa.binary()}
)
_REPORT_SCHEMA = pa.schema(
    {
        "file": _TEXT,
        "warc_file": _TEXT,
        "n_captures": _NUMBER,
        "n_revisits": _NUMBER,
        "damage": _TEXT,
    }
)


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    fs, fs_path = get_arrow_fs_and_path(path)
    with fs.open_input_file(fs_path) as source:
        yield open_decompressed(source)


def _list_archive_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List the archives under a fully qualified ``folder`` as relative paths in a ``file`` column."""
    listing = list_files(spark, folder, f"*.{{{extension},{extension}.gz}}")
    return listing.select(substr("path", lit(len(folder) + 2)).alias("file"))


def _flat_map_files(
    files: DataFrame, read_rows: Callable[[str], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for name in batch["file"].to_pylist()
            for row in read_rows(name)
        ):
            buffer.append(row)
            buffered_bytes += (
                1000 + len(row["http_head"]) + len(row.get("payload") or b"")
            )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return files.repartition(
        get_shuffle_partition_count(files.sparkSession)
    ).mapInArrow(read_partition, from_arrow_schema(schema))


def _make_record_id(file: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'filedesc://{file}#{offset}').urn}>"


def _encode_target_uri(record: ArcRecord) -> str:
    return re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), record.url)


def _compute_digest_header(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_arc_index_rows(folder: str, file: str) -> Iterator[dict]:
    """Yield one index row per capture. Stop silently on corruption, which the conversion pass reports."""
    with _open_archive(f"{folder}/{file}") as stream:
        try:
            for record in read_arc_records(stream):
                if not record.url.startswith("filedesc:"):
                    http_head, payload = split_http(record.content)
                    capture_fields = (
                        file,
                        _make_record_id(file, record.offset),
                        _encode_target_uri(record),
                        record.date,
                        http_head.decode("latin-1"),
                    )
                    index_fields = (
                        hashlib.sha1(payload).hexdigest(),
                        len(payload),
                        record.offset,
                    )
                    yield dict(
                        zip(_ARC_INDEX_SCHEMA.names, capture_fields + index_fields)
                    )
        except _CORRUPTION_ERRORS:
            return


def index_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per capture in the ``.arc`` and ``.arc.gz`` files under ``folder``, excluding payloads.

    The columns are ``file``, ``offset``, ``record_id`` (the generated WARC ID), ``url``, ``date``, ``http_head``,
    ``payload_digest`` (hex SHA-1) and ``payload_bytes``.
    """
    folder = qualify_path(spark, folder)
    return _flat_map_files(
        _list_archive_files(spark, folder, "arc"),
        partial(_read_arc_index_rows, folder),
        _ARC_INDEX_SCHEMA,
    )


def _to_warc_record(
    file: str, record: ArcRecord, original: Mapping[str, str] | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC headers and a content block."""
    headers = {
        "WARC-Record-ID": _make_record_id(file, record.offset),
        "WARC-Date": record.date,
    }
    if record.url.startswith("filedesc:"):
        version = record.content[:1].decode()
        block = f"format: WARC File Format 1.1\r\nsource: {_encode_target_uri(record)}\r\narc-version: {version}\r\n".encode()
        return {"WARC-Type": "warcinfo"} | headers | {
            "Content-Type": "application/warc-fields"
        }, block
    http_head, payload = split_http(record.content)
    record_type, block = (
        ("revisit", http_head)
        if original
        else ("response" if http_head else "resource", record.content)
    )
    media_type = (
        record.media_type if "/" in record.media_type else "application/octet-stream"
    )
    headers |= {
        "WARC-Target-URI": _encode_target_uri(record),
        "WARC-IP-Address": None if record.ip in ("-", "0", "0.0.0.0") else record.ip,
        "WARC-Payload-Digest": _compute_digest_header(payload),
        "WARC-Block-Digest": _compute_digest_header(block),
        "Content-Type": (
            "application/http;msgtype=response" if http_head else media_type
        ),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    return {"WARC-Type": record_type} | headers, block


def _convert_file(
    source: str,
    target: str,
    compression_level: int,
    files: pa.Table,
    revisits: pa.Table,
) -> pa.Table:
    file = files["file"][0].as_py()
    originals_by_offset = dict(
        zip(revisits["offset"].to_pylist(), revisits["original"].to_pylist())
    )
    report = {
        "file": file,
        "warc_file": quote(file, safe="") + ".warc.gz",
        "n_captures": 0,
        "n_revisits": 0,
    }
    with _open_archive(f"{source}/{file}") as stream, task_output(
        f"{target}/{report['warc_file']}"
    ) as sink:
        try:
            for record in read_arc_records(stream):
                headers, block = _to_warc_record(
                    file, record, originals_by_offset.get(record.offset)
                )
                sink.write(encode_warc_record(headers, block, compression_level))
                report["n_captures"] += headers["WARC-Type"] != "warcinfo"
                report["n_revisits"] += headers["WARC-Type"] == "revisit"
        except _CORRUPTION_ERRORS as error:
            report["damage"] = str(error)
    return pa.Table.from_pylist([report], _REPORT_SCHEMA)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 1000,
    compression_level: int = 4,
) -> DataFrame:
    """Convert the ARC files under ``source`` to WARC in a new ``target`` directory and return a per-file report.

    A version block becomes a ``warcinfo`` record, an HTTP capture a ``response``, and any other a ``resource``.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the highest ``precedence`` keeps the
    payload and the rest become ``revisit`` records. ``precedence`` is an expression over the ``index_arc`` columns,
    with nulls ranked last. On ties, or if it is omitted, the earliest capture by date, file and offset is chosen.

    The report has ``file``, ``warc_file``, ``n_captures``, ``n_revisits`` and ``damage``. A corrupt file is converted
    up to the first error, which is recorded in ``damage``. An empty input file produces an empty output file, and an
    empty directory produces no rows.
    """
    source, target = qualify_path(spark, source), qualify_path(spark, target)
    make_dir(spark, target)
    eligible_captures = index_arc(spark, source).filter(
        col("payload_bytes") >= min_revisit_bytes
    )
    # Wrap the precedence in a struct to make comparisons null-safe.
    ranked_captures = eligible_captures.withColumn(
        "rank", struct((lit(0) if precedence is None else precedence).alias("value"))
    )
    captures = materialize(ranked_captures.drop("http_head"))
    max_ranks = captures.groupBy("payload_digest").agg(
        F.max("rank").alias("rank"), count("*").alias("copies")
    )
    max_ranks = materialize(max_ranks.filter("copies > 1"))
    top_captures = materialize(
        captures.join(max_ranks, ["payload_digest", "rank"], "left_semi")
    )
    earliest_capture = F.min(
        struct("date", "file", "offset", "record_id", "url")
    ).alias("original")
    # Materialize both sides so AQE's skew join optimization can split heavily duplicated digests.
    duplicates = captures.join(
        materialize(top_captures.groupBy("payload_digest").agg(earliest_capture)),
        "payload_digest",
    )
    revisits = duplicates.filter("record_id != original.record_id").selectExpr(
        "file AS home", "offset", "original"
    )

    def convert_group(files: pa.Table, file_revisits: pa.Table) -> pa.Table:
        return _convert_file(source, target, compression_level, files, file_revisits)

    num_partitions = get_shuffle_partition_count(spark)
    grouped_files = (
        _list_archive_files(spark, source, "arc")
        .repartition(num_partitions, "file")
        .groupBy("file")
    )
    cogrouped = grouped_files.cogroup(
        revisits.repartition(num_partitions, "home").groupBy("home")
    )
    return materialize(
        cogrouped.applyInArrow(convert_group, from_arrow_schema(_REPORT_SCHEMA))
    )


def _digest_to_hex(digest_header: str | None) -> str | None:
    """Convert a base32 or base16 SHA-1 digest header to hex. Return None if it is missing or uses another algorithm."""
    algorithm, _, value = (digest_header or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _read_warc_rows(folder: str, with_payloads: bool, file: str) -> Iterator[dict]:
    with _open_archive(f"{folder}/{file}") as stream:
        for headers, block in read_warc_records(stream):
            record_id, record_type = headers.get("warc-record-id"), headers.get(
                "warc-type"
            )
            if _digest_to_hex(headers.get("warc-block-digest")) not in (
                None,
                hashlib.sha1(block).hexdigest(),
            ):
                raise CorruptArchiveError(
                    f"Record {record_id} of {file} does not match its digest."
                )
            http_head, payload = (
                split_http(block)
                if record_type in ("response", "revisit")
                else (b"", block)
            )
            if record_type == "revisit":
                payload_fields, payload = (
                    _digest_to_hex(headers.get("warc-payload-digest")),
                    None,
                ), None
            else:
                payload_fields = hashlib.sha1(payload).hexdigest(), len(payload)
            capture_fields = (
                file,
                record_id,
                headers.get("warc-target-uri"),
                headers.get("warc-date"),
                http_head.decode("latin-1"),
            )
            record_fields = (
                record_type,
                headers.get("warc-refers-to"),
                payload if with_payloads else None,
            )
            yield dict(
                zip(_WARC_SCHEMA.names, capture_fields + payload_fields + record_fields)
            )


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, one row per record. Corrupt records raise an error.

    The columns are ``file``, ``record_id``, ``url``, ``date``, ``http_head``, ``payload_digest`` (hex SHA-1),
    ``payload_bytes``, ``record_type``, ``refers_to`` and ``payload``. Revisit records carry the original payload's
    digest, with null ``payload`` and ``payload_bytes``.
    """
    folder = qualify_path(spark, folder)
    return _flat_map_files(
        _list_archive_files(spark, folder, "warc"),
        partial(_read_warc_rows, folder, with_payloads),
        _WARC_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add the referenced record to each ``read_warc`` row as an ``original`` struct, or null if there is no match."""
    records = materialize(records)
    originals = records.select(
        col("record_id").alias("wanted"), struct("*").alias("original")
    )
    # Give records without a reference a unique, non-matching join key to avoid null-key skew.
    join_key = coalesce("refers_to", concat_ws(" ", lit("none for"), "record_id"))
    return (
        records.withColumn("wanted", join_key)
        .join(originals, "wanted", "left")
        .drop("wanted")
    )
