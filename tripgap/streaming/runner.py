"""Run streaming queries that write to stored tables with exactly-once semantics.

Each streaming job owns one directory, which must be on storage shared by all executors. By default a job processes
all available data and exits; given an interval, it polls for new files until it is stopped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tripgap.runtime import materialize, session_settings
from tripgap.sources import files
from tripgap.sources.stored import StoredTable
from tripgap.sources.trip_files import create_empty_trips
from tripgap.streaming.intake import IncrementalFileLoader

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    _CHANGELOG_CHECKPOINTING_SETTING: "true",
    # Tracking the row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The state store settings apply session-wide during query startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's checkpoint and table locations, trigger interval and batch limits.

    A backlog is processed in batches of ``bytes_per_batch``, or of ``files_per_batch`` if set, so a restart
    reprocesses at most one batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval_s: int | None = None
    bytes_per_batch: int = 16 << 30
    _intakes: dict[str, IncrementalFileLoader] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def reader(self) -> DataStreamReader:
        # By default a file stream skips files over a week older than its newest file, which could drop backfills.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch)

    def read_trips(self, locations: Sequence[str], distinct: bool = False) -> DataFrame:
        """Read the Parquet files arriving in ``locations`` as a single stream, normalized to the common schema.

        The directories may be empty. If ``distinct`` is set, records are deduplicated within each ingestion batch.
        """
        staging_dir = f"{self.folder}/intake"
        loader = IncrementalFileLoader(
            self.spark,
            staging_dir,
            locations,
            self.bytes_per_batch,
            self.files_per_batch,
            distinct,
        )
        loader.take_in()
        self._intakes[staging_dir] = loader
        return (
            self.reader()
            .schema(create_empty_trips(self.spark).schema)
            .parquet(loader.ready)
        )

    def run(
        self, writer: DataStreamWriter, catch_up: Callable[[], None] = lambda: None
    ) -> None:
        """Run a streaming query until it terminates, calling ``catch_up`` periodically and once more at the end.

        State is stored in RocksDB unless the session sets another provider, since these queries never evict state.
        """
        trigger = (
            {"processingTime": f"{self.interval_s} seconds"}
            if self.interval_s
            else {"availableNow": True}
        )
        with _QUERY_START_LOCK, session_settings(self.spark, _STATE_STORE_SETTINGS):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            while not query.awaitTermination(self.interval_s or 60):
                catch_up()
                for loader in self._intakes.values() if self.interval_s else ():
                    loader.take_in()
        finally:
            query.stop()
        catch_up()

    def append(
        self,
        stream_df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        **run_options,
    ) -> None:
        """Append a stream to the Parquet table ``name``. The sink's metadata log hides uncommitted files."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        self.run(writer.partitionBy(*partition_by), **run_options)

    def read_appended(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Read the rows appended to the table ``name``, using the schema of ``stream_df``."""
        return self.spark.read.schema(stream_df.schema).parquet(f"{self.folder}/{name}")

    def finished_batches(self) -> list[int]:
        """Return the sorted IDs of the committed batches still retained in the checkpoint."""
        return sorted(
            int(name)
            for name in files.list_names(self.spark, f"{self.checkpoint}/commits")
        )


@dataclass(frozen=True)
class RunningCounts:
    """A streaming aggregation whose changes are published to stored tables.

    Counts are held in Spark's state store, which is checkpointed with the source offsets, so no batch is counted
    twice. There is no watermark, so late trips are never dropped; the state has one row per group, not per trip.
    Tables are updated from the state store's change feed rather than within a micro-batch. A slow table write
    therefore does not block the aggregation, and one rewrite can apply several batches.
    """

    job: StreamJob
    counts: DataFrame

    def run(
        self, publishers: dict[str, Callable[[StoredTable, DataFrame, dict], None]]
    ) -> None:
        """Run the aggregation and update each named table through its publisher.

        A publisher receives the table, the current counts of the groups changed since its last commit, and the
        commit metadata. If the job stops before the publisher commits, the next run replays the same changes.
        """

        def catch_up() -> None:
            batch_ids = self.job.finished_batches()
            for name, publish in publishers.items():
                table = self.job.table(name)
                start_batch_id = table.note.get("batch", -1) + 1
                if batch_ids and start_batch_id <= batch_ids[-1]:
                    publish(
                        table,
                        self._changes(start_batch_id, batch_ids),
                        {"batch": batch_ids[-1]},
                    )
                elif not table.exists:
                    publish(
                        table,
                        self.job.spark.createDataFrame([], self.counts.schema),
                        {},
                    )

        self.job.run(
            self.counts.writeStream.format("noop").outputMode("update"), catch_up
        )

    def _changes(self, start_batch_id: int, batch_ids: list[int]) -> DataFrame:
        """Return the groups changed from ``start_batch_id`` onward, or all groups if the change feed is unavailable."""
        state_reader = self.job.spark.read.format("statestore").option(
            "path", self.job.checkpoint
        )
        if start_batch_id > batch_ids[0] and self._keeps_changes():
            change_feed = state_reader.load(
                readChangeFeed=True,
                changeStartBatchId=start_batch_id,
                changeEndBatchId=batch_ids[-1],
            )
            groups = materialize(
                change_feed.groupBy("key").agg(
                    max_by("value", "batch_id").alias("value")
                )
            )
        else:
            groups = state_reader.load(batchId=batch_ids[-1])
        num_key_columns = len(groups.schema["key"].dataType)
        key_schema = self.counts.schema[:num_key_columns].toNullable()
        value_schema = self.counts.schema[num_key_columns:].toNullable()
        return groups.select(
            col("key").cast(key_schema), col("value").cast(value_schema)
        ).select("key.*", "value.*")

    def _keeps_changes(self) -> bool:
        return (
            self.job.spark.conf.get(_CHANGELOG_CHECKPOINTING_SETTING, None) != "false"
        )
