"""Read and write street lines as GeoParquet 1.1: a WKB column described by ``geo`` metadata in each file footer."""

import json
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object
from pyspark.sql.pandas.types import to_arrow_schema

from tripgap.functions.wkb import decode_line, encode_line
from tripgap.sources import files
from tripgap.sources.footers import read_footers

# When "crs" is omitted, GeoParquet defaults to OGC:CRS84, which is WGS84 with longitude first.
_GEO_METADATA = {
    "version": "1.1.0",
    "primary_column": "geometry",
    "columns": {"geometry": {"encoding": "WKB", "geometry_types": ["LineString"]}},
}
_WGS84_CODES = ("CRS84", "4326")
_ROW_GROUP_BYTES = 64 << 20


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def write_geoparquet(lines_df: DataFrame, path: str) -> None:
    """Write one file per non-empty partition to a new directory, encoding ``points`` as a WKB ``geometry`` column.

    Spark's Parquet writer cannot add custom footer metadata, so the tasks write with PyArrow.
    """
    spark = lines_df.sparkSession
    encoded_df = lines_df.withColumn("geometry", encode_line(col("points"))).drop(
        "points"
    )
    schema = to_arrow_schema(encoded_df.schema).with_metadata(
        {"geo": json.dumps(_GEO_METADATA)}
    )
    output_dir = files.qualify_path(spark, path)
    files.make_dir(spark, output_dir)

    def write_part_file(partition_id: int, row_groups: Iterator[pa.Table]) -> None:
        with files.task_output(
            f"{output_dir}/part-{partition_id:05d}.parquet"
        ) as stream:
            with pq.ParquetWriter(stream, schema, compression="snappy") as writer:
                for row_group in row_groups:
                    writer.write_table(row_group.cast(schema))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            write_part_file(
                TaskContext.get().partitionId(),
                _iter_row_groups(chain([first_batch], batches)),
            )
            yield pa.record_batch({"written": [True]})

    if encoded_df.mapInArrow(write_partition, "written boolean").count() == 0:
        write_part_file(0, iter(()))


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and add the decoded ``points``. Raise ``ValueError`` if any file is not WKB GeoParquet in WGS84."""
    crs = get_json_object("geo", "$.columns.geometry.crs")
    is_wgs84 = crs.isNull() | get_json_object(crs, "$.id.code").isin(*_WGS84_CODES)
    is_valid = (
        get_json_object("geo", "$.columns.geometry.encoding") == "WKB"
    ) & is_wgs84
    invalid_path = (
        read_footers(spark, path)
        .filter(~is_valid.eqNullSafe(True))
        .agg(F.min("path"))
        .first()[0]
    )
    if invalid_path:
        raise ValueError(f"{invalid_path} has no WKB column named geometry in WGS84.")
    return spark.read.parquet(path).withColumn("points", decode_line(col("geometry")))
