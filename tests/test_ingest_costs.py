"""Tests for the memory usage of monthly ingestion."""

from tests.costs import collect_task_metrics, generate_trips
from tripgap.streaming import ingest
from tripgap.streaming.runner import StreamJob


def test_ingest_writer_memory_does_not_grow_with_row_count(spark, tmp_path):
    def measure_writer_memory(num_rows: int) -> int:
        input_dir = f"{tmp_path}/inbox{num_rows}"
        job = StreamJob(spark, f"{tmp_path}/job{num_rows}")
        generate_trips(spark, num_rows, 2).write.partitionBy("file_month").parquet(
            input_dir
        )
        metrics = collect_task_metrics(
            spark, tmp_path, lambda: ingest.ingest_months(job, input_dir)
        )
        assert job.table(ingest.RAW_TRIPS).read().count() == num_rows
        return metrics.writer_memory_bytes

    assert measure_writer_memory(100) == measure_writer_memory(60_000)
