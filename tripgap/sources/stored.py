"""Versioned tables with atomic commits, so an interrupted job leaves the last committed snapshot intact.

Each write goes to a new ``load-*`` directory. A numbered JSON manifest under ``_commits`` then lists the current
directories. Nothing is ever deleted: readers of an older snapshot can finish, and unreferenced directories are left
to the storage lifecycle policy. Only one job may write to a table at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripgap.runtime import run_concurrently
from tripgap.sources import files

# The single partition key used for an unpartitioned output.
DEFAULT_PARTITION = "all"


class StoredTable:
    """The table at ``path``, as of its latest commit when opened or any later commit made through this instance.

    ``parts`` maps each independently replaceable partition, such as a month, to its directories. ``note`` holds
    arbitrary commit metadata, such as the writer's progress.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Loads are immutable once written, so their directory listings can be cached.
        self._names_in = cache(partial(files.list_names, spark))
        commits = files.list_names(spark, f"{self.path}/_commits")
        self._state = {"version": 0, "parts": {}, "schema": None, "note": {}}
        if commits:
            self._state = json.loads(
                files.read_text(spark, f"{self.path}/_commits/{commits[-1]}")
            )

    @property
    def exists(self) -> bool:
        return self._state["version"] > 0

    @property
    def parts(self) -> dict[str, list[str]]:
        return self._state["parts"]

    @property
    def note(self) -> dict:
        return self._state["note"]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    @property
    def folder(self) -> str:
        """The single current directory of an output that is always fully overwritten."""
        (directory,) = self.folders()
        return directory

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the current directories of the given partitions (all by default)."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been committed at {self.path}.")
        partitions = self.parts if parts is None else parts
        return [
            f"{self.path}/{directory}"
            for partition in partitions
            for directory in self.parts.get(partition, [])
        ]

    @property
    def partition_column(self) -> str | None:
        """The name of the partition column, if the table has one."""
        return self._state.get("partition_column")

    def loads(self, parts: Iterable[str] | None = None) -> dict[str, list[str]]:
        """Return a partitioned table's current partition directories, grouped by load directory."""
        dirs_by_load = defaultdict(list)
        for partition_dir in self.folders(parts):
            dirs_by_load[partition_dir.rpartition("/")[0]].append(partition_dir)
        return dict(dirs_by_load)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""

        def read_load(load_dir: str, partition_dirs: list[str]) -> DataFrame:
            all_selected = len(partition_dirs) == len(self._names_in(load_dir))
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", load_dir)
                .parquet(*[load_dir] if all_selected else partition_dirs)
            )
            return df.select(*self.schema.names)

        if self.partition_column and (dirs_by_load := self.loads(parts)):
            return reduce(
                DataFrame.union, [read_load(*load) for load in dirs_by_load.items()]
            )
        directories = self.folders(parts)
        return self.spark.read.schema(self.schema).parquet(*directories)

    def replace(
        self,
        rows: DataFrame,
        partition_column: str | None = None,
        note: dict | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        parts = (
            self.write_partitions(rows, partition_column)
            if partition_column
            else {DEFAULT_PARTITION: [self.write_load(rows)]}
        )
        self.commit(parts, rows.schema, note, partition_column)

    def append(self, rows: DataFrame) -> None:
        """Append rows to an unpartitioned table without rewriting it."""
        self.commit(
            {
                DEFAULT_PARTITION: self.parts.get(DEFAULT_PARTITION, [])
                + [self.write_load(rows)]
            },
            rows.schema,
            self.note,
        )

    def replace_parts(
        self, rows: DataFrame, partition_key: Column, note: dict | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows``. Partition key values must be valid in directory names."""
        parts = self.write_partitions(
            rows.withColumn("part", partition_key).hint("rebalance", "part"), "part"
        )
        self.commit(self.parts | parts, rows.schema, note)

    @contextmanager
    def replacing(self, note: dict | None = None) -> Iterator[str]:
        """Yield a new path for output in any format, and commit it as a full overwrite if the block succeeds."""
        load_id = _new_load_id()
        yield f"{self.path}/{load_id}"
        self.commit({DEFAULT_PARTITION: [load_id]}, note=note)

    def write_load(
        self, rows: DataFrame, partition_by: Sequence[str] = (), below: str = ""
    ) -> str:
        """Write Snappy Parquet to a new load directory and return its name. Readers ignore it until it is committed.

        If ``below`` is given, the rows are written to that subdirectory of the load.
        """
        load_id = _new_load_id()
        rows.write.parquet(
            f"{self.path}/{load_id}/{below}",
            partitionBy=list(partition_by),
            compression="snappy",
        )
        return load_id

    def write_partitions(self, rows: DataFrame, column: str) -> dict[str, list[str]]:
        """Write a load partitioned by ``column`` and return its directories by partition value, ready to commit."""
        load_id = self.write_load(rows, [column])
        dir_names = self._names_in(f"{self.path}/{load_id}")
        return {
            name.removeprefix(f"{column}="): [f"{load_id}/{name}"] for name in dir_names
        }

    def write_each(
        self,
        get_partition_df: Callable[[str], DataFrame],
        column: str,
        parts: list[str],
    ) -> dict[str, list[str]]:
        """Write already split partitions concurrently. ``get_partition_df`` returns each one without ``column``."""
        load_id = _new_load_id()

        def write_partition(partition: str) -> list[str]:
            partition_dir = f"{load_id}/{column}={partition}"
            get_partition_df(partition).write.parquet(
                f"{self.path}/{partition_dir}", compression="snappy"
            )
            return [partition_dir]

        return dict(
            zip(
                parts,
                run_concurrently(
                    self.spark,
                    *[partial(write_partition, partition) for partition in parts],
                ),
            )
        )

    def commit(
        self,
        parts: dict[str, list[str]],
        schema: StructType | None = None,
        note: dict | None = None,
        partition_column: str | None = None,
    ) -> None:
        """Atomically commit the given directories as the current snapshot."""
        version = self._state["version"] + 1
        state = {
            "version": version,
            "parts": parts,
            "schema": schema and schema.jsonValue(),
            "note": note or {},
        }
        state["partition_column"] = partition_column
        files.write_text_atomic(
            self.spark, f"{self.path}/_commits/{version:010d}.json", json.dumps(state)
        )
        self._state = state

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes, which can be deleted once their readers finish."""
        active_load_ids = {
            directory.split("/")[0]
            for directories in self.parts.values()
            for directory in directories
        }
        load_ids = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("load-")
        ]
        unused_dirs = [
            f"{self.path}/{name}" for name in load_ids if name not in active_load_ids
        ]
        for load_dir, current_dirs in (
            self.loads().items() if self.partition_column else ()
        ):
            unused_dirs += sorted(
                {f"{load_dir}/{name}" for name in self._names_in(load_dir)}
                - set(current_dirs)
            )
        return unused_dirs


def resolve_current_dirs(spark: SparkSession, locations: Iterable[str]) -> list[str]:
    """Resolve each stored table in ``locations`` to its current directories, passing other paths through."""
    tables = [StoredTable(spark, location) for location in locations]
    return [
        directory
        for table in tables
        for directory in (table.folders() if table.exists else [table.path])
    ]


def _new_load_id() -> str:
    return f"load-{uuid.uuid4().hex}"
