"""Read Parquet schemas from file footers on the executors."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tripgap.sources import files
from tripgap.sources.trip_files import extract_month_from_path

_FOOTER_SCHEMA = "struct<footer_columns: array<struct<col_name: string, col_type: string>>, geo: string>"
_ARROW_FOOTER_TYPE = pa.struct(
    {
        "footer_columns": pa.list_(
            pa.struct({"col_name": pa.string(), "col_type": pa.string()})
        ),
        "geo": pa.string(),
    }
)


def _read_footer(path: str) -> dict:
    fs, arrow_path = files.get_arrow_fs_and_path(path)
    with fs.open_input_file(arrow_path) as input_file:
        try:
            schema = pq.read_schema(input_file)
        except (pa.ArrowInvalid, OSError):
            return {}
    columns = [
        {"col_name": field.name, "col_type": str(field.type)} for field in schema
    ]
    return {"footer_columns": columns, "geo": (schema.metadata or {}).get(b"geo")}


def _add_footers_to_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        footers = pa.array(
            [_read_footer(path) for path in batch["path"].to_pylist()],
            _ARROW_FOOTER_TYPE,
        )
        yield batch.append_column("footer", footers)


def add_footers(files_df: DataFrame) -> DataFrame:
    """Add ``footer_columns`` and ``geo`` metadata from the footer of the file at each ``path``.

    Both are null if the file cannot be read as Parquet.
    """
    footers_df = files_df.mapInArrow(
        _add_footers_to_batches, f"{files_df.schema.toDDL()}, footer {_FOOTER_SCHEMA}"
    )
    return footers_df.select(*files_df.columns, "footer.*")


def read_footers(spark: SparkSession, directory: str) -> DataFrame:
    """List the Parquet files under a directory with ``list_files`` and add their footer metadata."""
    return add_footers(files.list_files(spark, directory, "*.parquet"))


def build_download_log(spark: SparkSession, directory: str) -> DataFrame:
    """List a directory of monthly trip files with the ``trip_files`` columns, so the same audits apply to both.

    The file path is used as the ``download_id``.
    """
    return read_footers(spark, directory).select(
        col("path").alias("download_id"),
        extract_month_from_path(col("path")).alias("file_month"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modified_at").alias("fetched_at"),
        "size_bytes",
        "footer_columns",
    )
