"""Read monthly trip files, handling schema drift in column types and column name casing."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from tripgap.functions.clock import to_utc_timestamp_ntz
from tripgap.runtime import run_concurrently
from tripgap.sources import files
from tripgap.sources.stored import StoredTable

# The canonical trip schema, with types wide enough for every month's values.
TRIP_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Fee columns added over the years. They are filled with nulls for older files that lack them.
OPTIONAL_COLUMNS = ("improvement_surcharge", "congestion_surcharge", "airport_fee")

# Matches a path through the last segment that contains a month, formatted as 2023-01 or year=2023/month=01.
_MONTH_PATH_PATTERN = r"^(.*(?<![0-9A-Za-z])(\d{4})(?:-(?=\d\d)|/month=)(0?[1-9]|1[0-2])(?![0-9A-Za-z])%s[^/]*)"
# A month in a directory name takes precedence, unless it is part of a full date. The file name is the fallback.
_MONTH_FOLDER = _MONTH_PATH_PATTERN % r"(?!-\d\d)" + "/"
_MONTH_FILE = _MONTH_PATH_PATTERN % "" + "$"


class MonthRange(NamedTuple):
    """An inclusive range of ``YYYY-MM`` months from ``first`` to ``last``. Unbounded by default."""

    first: str = "0000-00"
    last: str = "9999-99"

    @classmethod
    def chosen(cls, first: str | None, last: str | None) -> "MonthRange":
        """Build a range: ``first`` alone selects one month, ``last`` alone all up to it, and neither all months."""
        return cls(first or cls().first, last or first or cls().last)

    def covers(self, month: Column) -> Column:
        return month.between(self.first, self.last)


def normalize_trips(raw_df: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Cast trips to the canonical schema, matching names case-insensitively, and append the ``keep`` columns."""
    source_columns = {name.lower(): (name, dtype) for name, dtype in raw_df.dtypes}
    missing_columns = [
        name
        for name in TRIP_COLUMNS
        if name not in source_columns and name not in OPTIONAL_COLUMNS
    ]
    if missing_columns:
        raise ValueError(f"The trips lack the columns {', '.join(missing_columns)}.")

    def cast_column(name: str, dtype: str) -> Column:
        if name not in source_columns:
            return expr(f"CAST(NULL AS {dtype}) AS {name}")
        source_name, source_dtype = source_columns[name]
        if source_dtype == "timestamp":
            return to_utc_timestamp_ntz(col(source_name)).alias(name)
        return expr(f"CAST({source_name} AS {dtype}) AS {name}")

    return raw_df.select(
        *[cast_column(name, dtype) for name, dtype in TRIP_COLUMNS.items()], *keep
    )


def union_trips(
    raw_dfs: Iterable[DataFrame], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Normalize and union batch or streaming trips with different schemas, without cleaning or deduplicating."""
    return reduce(
        DataFrame.unionByName, [normalize_trips(raw_df, keep) for raw_df in raw_dfs]
    )


def create_empty_trips(spark: SparkSession, **extra_columns: str) -> DataFrame:
    """Create an empty DataFrame with the trip schema plus ``extra_columns``, given as ``name=type``."""
    return spark.createDataFrame(
        [],
        ", ".join(
            f"{name} {dtype}" for name, dtype in (TRIP_COLUMNS | extra_columns).items()
        ),
    )


def _split_by_schema(
    spark: SparkSession, paths: list[str]
) -> list[tuple[list[str], DataFrame]]:
    """Split the files at ``paths`` into schema-compatible groups, each readable in one scan without losing columns.

    The executors merge the schemas from all file footers, which works on any storage Spark can read. On a type
    conflict, the files are sorted by path and recursively bisected, since consecutive months usually share a schema.
    """
    try:
        df = spark.read.parquet(*paths)
        return [
            (
                paths,
                (
                    df
                    if len(df.inputFiles()) == 1
                    else spark.read.parquet(*paths, mergeSchema=True)
                ),
            )
        ]
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    file_paths = sorted(
        files.literal(path)
        for (path,) in files.list_files(spark, paths).select("path").collect()
    )
    halves = file_paths[: len(file_paths) // 2], file_paths[len(file_paths) // 2 :]
    return sum(
        run_concurrently(
            spark, *[partial(_split_by_schema, spark, half) for half in halves]
        ),
        [],
    )


def read_trips_by_schema(
    spark: SparkSession, locations: Sequence[str]
) -> list[DataFrame]:
    """Read Parquet files or directories into one DataFrame per distinct schema.

    Spark cannot merge bigint and double columns, so each schema needs a separate scan.
    """
    if not locations:
        raise ValueError("No trip files were given.")
    groups_by_schema = defaultdict(list)
    for location_groups in run_concurrently(
        spark, *[partial(_split_by_schema, spark, [location]) for location in locations]
    ):
        for paths, trips_df in location_groups:
            groups_by_schema[trips_df.schema].append((paths, trips_df))
    return [
        (
            spark.read.schema(schema).parquet(
                *[path for paths, _ in groups for path in paths],
                recursiveFileLookup=True,
            )
            if len(groups) > 1
            else groups[0][1]
        )
        for schema, groups in groups_by_schema.items()
    ]


def read_trip_files(
    spark: SparkSession, locations: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Read Parquet files or directories with varying schemas into one DataFrame with the canonical trip schema."""
    return union_trips(read_trips_by_schema(spark, locations), keep)


def add_month_partition_columns(trips_df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` partition columns, derived from ``file_month`` rather than the trip timestamps."""
    return trips_df.withColumns(
        {"year": substring("file_month", 1, 4), "month": substring("file_month", 6, 2)}
    )


def list_month_partitions(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Map each ``YYYY-MM`` month to its directories in a landed trips table or plain ``year=YYYY/month=MM`` tree."""
    table = StoredTable(spark, root)
    dirs_by_month = defaultdict(list)
    if table.exists:
        return {month: table.folders([month]) for month in table.parts}
    for year in files.list_names(spark, table.path):
        for month in files.list_names(spark, f"{table.path}/{year}"):
            if match := re.fullmatch(r"year=(\d{4})/month=(\d\d?)", f"{year}/{month}"):
                dirs_by_month[f"{match[1]}-{match[2]:0>2}"].append(
                    f"{table.path}/{match[0]}"
                )
    if not dirs_by_month:
        raise FileNotFoundError(
            f"{root} holds neither landed trips nor year=/month= folders."
        )
    return dict(dirs_by_month)


def read_trip_months(
    spark: SparkSession, root: str, months: MonthRange = MonthRange()
) -> DataFrame:
    """Read the trip partitions within ``months``, adding each partition's month as ``file_month``.

    Partitions outside the range are pruned, and missing months are skipped.
    """
    selected_dirs = [
        dirs
        for month, dirs in list_month_partitions(spark, root).items()
        if months.first <= month <= months.last
    ]
    if not (locations := sum(selected_dirs, [])):
        return create_empty_trips(spark, file_month="string")
    # This is evaluated for every row, so parse the path without a regular expression.
    year, month = (
        substring_index("_metadata.file_path", f"/{name}=", -1)
        for name in ("year", "month")
    )
    file_month = concat_ws(
        "-", substring(year, 1, 4), lpad(substring_index(month, "/", 1), 2, "0")
    )
    return read_trip_files(spark, locations, [file_month.alias("file_month")])


def _match_month_pattern(path: Column, group_index: int) -> Column:
    dir_match, file_match = (
        regexp_extract(path, pattern, group_index)
        for pattern in (_MONTH_FOLDER, _MONTH_FILE)
    )
    return when(dir_match != "", dir_match).when(file_match != "", file_match)


def extract_month_from_path(path: Column) -> Column:
    """Extract the ``YYYY-MM`` month from the directory, falling back to the file name. Null if neither has one."""
    return concat(
        _match_month_pattern(path, 2),
        lit("-"),
        lpad(_match_month_pattern(path, 3), 2, "0"),
    )


def extract_delivery_from_path(path: Column) -> Column:
    """Extract a file's delivery ID: its month directory, or else its own path with any ``part`` number removed."""
    return regexp_replace(
        _match_month_pattern(path, 1), r"(?i)[-_.]part[-_]?\d+(?=[^/]*$)", ""
    )
