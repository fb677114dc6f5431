"""Register stored tables in the Spark catalog so that SQL users and dashboards can query them by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripgap.runtime import new_work_dir
from tripgap.sources import files
from tripgap.sources.stored import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose table data is stored under ``root``."""

    spark: SparkSession
    root: str
    database: str = "tripgap"

    def __post_init__(self):
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a plain database name.")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {self._literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, job_name: str) -> "Warehouse":
        """Create an empty warehouse in the shared work directory for a single job run."""
        root = new_work_dir(spark, job_name)
        return cls(spark, root, database=root.rsplit("/", 1)[-1].replace("-", "_"))

    def stored(self, name: str) -> StoredTable:
        """Return the ``StoredTable`` backing the named table."""
        return StoredTable(self.spark, f"{self.root}/{name}")

    def full_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.full_name(name))

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_column: str | None = None,
        note: dict | None = None,
    ) -> DataFrame:
        """Overwrite and register a table, then read it back. Readers see the old data until the write completes."""
        self.stored(name).replace(df, partition_column, note)
        self.register(name)
        return self.table(name)

    def register(self, name: str, stored_table: StoredTable | None = None) -> None:
        """Point a catalog entry at a stored table's current files, defaulting to this warehouse's table ``name``.

        The entry is never a managed table and is updated atomically: an unpartitioned table gets a new location,
        and a partitioned table is exposed as a view over one external table per load. An unpartitioned table has
        to be dropped and recreated if its schema changes.
        """
        stored_table = stored_table or self.stored(name)
        table_name = self.full_name(name)
        catalog = self.spark.catalog
        table_type = (
            catalog.getTable(table_name).tableType
            if catalog.tableExists(table_name)
            else None
        )
        if table_type not in (None, "EXTERNAL", "VIEW"):
            raise ValueError(
                f"{table_name} exists and was not published by this library."
            )
        if stored_table.partition_column:
            query = self._select_partitions(table_name, stored_table)
            if table_type == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {table_name}")
            self.register_view(name, query)
        elif (
            table_type == "EXTERNAL"
            and self.spark.table(table_name).schema == stored_table.schema.toNullable()
        ):
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {self._literal(stored_table.folder)}"
            )
        else:
            if table_type:
                self.spark.sql(
                    f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table_name}"
                )
            self._create(table_name, stored_table, stored_table.folder)

    def _create(self, table_name: str, stored_table: StoredTable, path: str) -> None:
        schema_ddl = stored_table.schema.toNullable().toDDL()
        location = self._literal(path)
        partition_clause = (
            f"PARTITIONED BY ({stored_table.partition_column})"
            if stored_table.partition_column
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet {partition_clause} LOCATION {location}"
        )

    def _select_partitions(self, table_name: str, stored_table: StoredTable) -> str:
        """Register each load as an external table and return a query that unions their current partitions."""
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in stored_table.schema
        )
        queries = [f"SELECT {null_columns} WHERE false"]
        for load_dir, partition_dirs in stored_table.loads().items():
            load_table = f"{table_name}_{load_dir.rpartition('-')[2]}"
            self._create(load_table, stored_table, load_dir)
            self.spark.catalog.recoverPartitions(load_table)
            partition_values = ", ".join(
                f"'{path.rpartition('=')[2]}'" for path in partition_dirs
            )
            all_partitions_current = len(partition_dirs) == len(
                files.list_names(self.spark, load_dir)
            )
            predicate = (
                "true"
                if all_partitions_current
                else f"{stored_table.partition_column} IN ({partition_values})"
            )
            queries.append(
                f"SELECT {', '.join(stored_table.schema.names)} FROM {load_table} WHERE {predicate}"
            )
        return " UNION ALL ".join(queries)

    def register_view(self, name: str, query: str) -> None:
        """Create or replace a view from a SELECT statement."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def _literal(self, path: str) -> str:
        escaped = (
            files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"'{escaped}'"
