"""Read and write the zone-to-cell lookup as CSV, the format in which users maintain and share it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

LOOKUP_COLUMNS = {
    "location_id": "bigint",
    "h3_res8": "string",
    "zone_name": "string",
    "borough": "string",
}

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is always read as null. Overriding nullValue keeps a quoted "" as an empty string.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\0",
}


def write_lookup_csv(lookup: DataFrame, path: str) -> None:
    """Write the location ID, H3 cell and any zone and borough names to a new directory as CSV with a header."""
    columns = [name for name in LOOKUP_COLUMNS if name in lookup.columns]
    lookup.select(*columns).sortWithinPartitions("location_id").write.csv(
        path, **_CSV_OPTIONS
    )


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV, matching columns by header name regardless of order, case and underscores.

    The zone name and borough are optional, and unknown columns are dropped. Malformed rows and mismatched headers
    would silently drop a zone's trips, and duplicate IDs would fan them out in joins, so each raises an error.
    """
    header = spark.read.csv(path, **_CSV_READ_OPTIONS).columns or list(LOOKUP_COLUMNS)
    canonical_names = {name.replace("_", ""): name for name in LOOKUP_COLUMNS}
    column_names = [
        canonical_names.get(name.strip().lower().replace("_", ""), name)
        for name in header
    ]
    if missing_columns := [
        name for name in ("location_id", "h3_res8") if name not in column_names
    ]:
        raise ValueError(
            f"The lookup {path} lacks the column {' and '.join(missing_columns)}."
        )
    dtypes = [
        LongType() if name == "location_id" else StringType() for name in column_names
    ]
    typed_df = spark.read.csv(
        path,
        StructType(list(map(StructField, header, dtypes))),
        enforceSchema=False,
        **_CSV_READ_OPTIONS,
    )
    lookup_df = typed_df.toDF(*column_names).select(
        *[name for name in LOOKUP_COLUMNS if name in column_names]
    )
    if (
        duplicate := lookup_df.groupBy("location_id")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"The lookup {path} lists the location id {duplicate['location_id']} more than once."
        )
    return lookup_df
