"""Normalize incoming trip files to a common schema so that a single stream can read them.

A file stream has a fixed schema, and no schema can read a column stored as both bigint and double, so each new file
is first rewritten with the common schema. The rewritten files are committed together with their source paths, and
only then moved to the stream's input directory. An interruption at any point neither loses nor duplicates rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripgap.operators.keys import DUPLICATE_CANDIDATE_FLAG, split_duplicate_candidates
from tripgap.runtime import session_settings, unsorted_writes
from tripgap.sources import files
from tripgap.sources.stored import DEFAULT_PARTITION, StoredTable
from tripgap.sources.trip_files import read_trip_files

# Assume a distinct trip takes at least as many bytes on disk as its hash. Only used to size tasks.
_MIN_RECORD_BYTES = 8


@dataclass(frozen=True)
class IncrementalFileLoader:
    """Ingests files from ``locations``, with at most ``batch_files`` files and about ``batch_bytes`` per commit.

    If ``distinct`` is set, records are deduplicated within each batch.
    """

    spark: SparkSession
    folder: str
    locations: Sequence[str]
    batch_bytes: int
    batch_files: int | None = None
    distinct: bool = False

    @property
    def ready(self) -> str:
        """The output directory for normalized files, which are immutable once added."""
        return f"{self.folder}/ready"

    def take_in(self) -> None:
        """Ingest all unprocessed files, oldest first."""
        ingest_log = StoredTable(self.spark, f"{self.folder}/taken")
        files.make_dir(self.spark, self.ready, may_exist=True)
        if ingest_log.exists:
            self._hand_over(ingest_log)
        source_files = files.list_files(self.spark, self.locations)
        new_files = (
            source_files.join(ingest_log.read(), "path", "left_anti")
            if ingest_log.exists
            else source_files
        )
        batch, total_bytes = [], 0
        for path, file_bytes, _ in sorted(
            new_files.collect(), key=lambda row: (row["modified_at"], row["path"])
        ):
            batch = [*batch, path]
            total_bytes = total_bytes + file_bytes
            if total_bytes >= self.batch_bytes or len(batch) == self.batch_files:
                self._pass_on(ingest_log, batch, total_bytes)
                batch, total_bytes = [], 0
        if batch:
            self._pass_on(ingest_log, batch, total_bytes)

    def _pass_on(
        self, ingest_log: StoredTable, paths: list[str], total_bytes: int
    ) -> None:
        patterns = list(map(files.literal, paths))
        trips = read_trip_files(self.spark, patterns)
        paths_df = files.list_files(self.spark, patterns).select("path")
        load_dir = (
            self._write_distinct(ingest_log, trips, total_bytes)
            if self.distinct
            else ingest_log.write_load(trips)
        )
        log_dirs = ingest_log.parts.get(DEFAULT_PARTITION, []) + [
            ingest_log.write_load(paths_df.coalesce(1))
        ]
        ingest_log.commit(
            {DEFAULT_PARTITION: log_dirs}, paths_df.schema, {"trips": load_dir}
        )
        self._hand_over(ingest_log)

    def _write_distinct(
        self, ingest_log: StoredTable, trips: DataFrame, total_bytes: int
    ) -> str:
        """Write deduplicated trips and return their directory, relative to ``ingest_log``.

        A single scan writes duplicate candidates to their own partition, and only those are read back and deduplicated.
        If the session allows just one open writer per task, that would sort all trips, so a second scan is used instead.
        """
        flagged, candidates, _ = split_duplicate_candidates(
            trips, trips.columns, total_bytes // _MIN_RECORD_BYTES
        )
        with unsorted_writes(self.spark) as max_writers:
            if max_writers == 1:
                return ingest_log.write_load(
                    flagged.filter(f"NOT {DUPLICATE_CANDIDATE_FLAG}")
                    .drop(DUPLICATE_CANDIDATE_FLAG)
                    .union(candidates.distinct())
                )
            load_dir = ingest_log.write_load(flagged, [DUPLICATE_CANDIDATE_FLAG])
        output_dir = f"{load_dir}/{DUPLICATE_CANDIDATE_FLAG}=false"
        candidates_path = (
            f"{ingest_log.path}/{load_dir}/{DUPLICATE_CANDIDATE_FLAG}=true"
        )
        if candidate_files := files.list_names(self.spark, candidates_path):
            # Use one task per file so that no task has to hold the candidates from many input splits.
            with session_settings(
                self.spark,
                {"spark.sql.files.minPartitionNum": str(len(candidate_files))},
            ):
                deduplicated = (
                    self.spark.read.schema(trips.schema)
                    .parquet(candidates_path)
                    .distinct()
                )
                deduplicated.write.parquet(
                    f"{ingest_log.path}/{output_dir}",
                    mode="append",
                    compression="snappy",
                )
        return output_dir

    def _hand_over(self, ingest_log: StoredTable) -> None:
        """Move the last commit's trip files to ``ready``, resuming the move if it was interrupted."""
        files.move_files(
            self.spark, f"{ingest_log.path}/{ingest_log.note['trips']}", self.ready
        )
