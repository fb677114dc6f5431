"""Read and write GeoJSON: single documents for zones and outlines, and newline-delimited Features for streets."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from tripgap.functions import geojson
from tripgap.sources import files

_STREET_FEATURE_SCHEMA = (
    "type string, properties struct<osm_id: bigint, highway: string, street_name: string>, "
    "geometry struct<type: string, coordinates: array<array<double>>>"
)


def write_document(document_df: DataFrame, output_dir: str, file_name: str) -> None:
    """Write the text of a single-row, single-column DataFrame verbatim to ``file_name`` in a new directory."""
    spark = document_df.sparkSession
    files.make_dir(spark, output_dir)
    path = files.qualify_path(spark, f"{output_dir}/{file_name}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                with files.task_output(path) as stream:
                    stream.write(text.as_buffer())
                yield pa.record_batch({"written": [True]})

    if document_df.mapInArrow(write_partition, "written boolean").count() != 1:
        raise ValueError("A document must be exactly one row.")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files with the columns of the ``zone_files`` table, using the file path as the ``download_id``."""
    return spark.read.load(path, format="binaryFile").select(
        col("path").alias("download_id"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("payload"),
    )


def write_street_features(streets_df: DataFrame, path: str) -> None:
    """Write newline-delimited UTF-8 GeoJSON to a new directory, so web mapping tools can split and stream it."""
    features_df = streets_df.select(
        lit("Feature").alias("type"),
        struct("osm_id", "highway", "street_name").alias("properties"),
        geojson.line_string(col("points")).alias("geometry"),
    )
    features_df.write.json(path, encoding="UTF-8", ignoreNullFields=False)


def read_street_features(spark: SparkSession, path: str) -> DataFrame:
    """Read exported street Features, returning their properties, ``points`` and the geometry as ``geom_json``."""
    features_df = spark.read.json(path, _STREET_FEATURE_SCHEMA, mode="FAILFAST")
    geometry = col("geometry")
    return features_df.select(
        "properties.*",
        geojson.line_points(geometry).alias("points"),
        to_json(geometry).alias("geom_json"),
    )
