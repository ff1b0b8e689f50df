"""Reading files as they arrive, and replaying stored tables through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vivier.filesystem import exists, folder_bytes, make_folder, move
from vivier.scratch import create_scratch_dir
from vivier.session import changed_settings, run_concurrently, get_shuffle_partitions
from vivier.sources.appended import READ_ALL_FILES_OPTIONS

StreamingJob = StreamingQuery | list[StreamingQuery]

# A backlog is processed in micro-batches of this size, which bounds the input of any one task.
MAX_BYTES_PER_TRIGGER = 64 * 1024**3

# Below this much input per partition, opening the state store takes longer than the processing.
MIN_BYTES_PER_PARTITION = 512 * 1024


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    max_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read the Parquet files that arrive anywhere under ``inbox_dir`` as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, **READ_ALL_FILES_OPTIONS
    )
    return reader.parquet(inbox_dir, recursiveFileLookup=True)


def await_job(job: StreamingJob) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others."""
    active_queries = list(job) if isinstance(job, list) else [job]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def replay(
    start_job: Callable[..., StreamingJob], *tables: DataFrame, nb_batches: int = 3
) -> None:
    """Replay stored tables through the job started by ``start_job``, one stream per table.

    Rows are assigned to micro-batches regardless of event time, so rows arrive late and duplicates
    span batches. The job stops after each micro-batch and resumes from its checkpoint.
    """
    spark = tables[0].sparkSession
    staging_dirs = run_concurrently(
        spark, *[partial(_stage_micro_batches, table, nb_batches) for table in tables]
    )
    streams = [
        read_inbox_stream(spark, f"{staging_dir}/inbox", table.schema)
        for table, staging_dir in zip(tables, staging_dirs, strict=True)
    ]
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            _estimate_state_partitions(spark, staging_dirs)
        )
    }
    for batch_index in range(nb_batches):
        for staging_dir in staging_dirs:
            if exists(
                spark, pending_dir := f"{staging_dir}/waiting/increment={batch_index}"
            ):
                move(spark, pending_dir, f"{staging_dir}/inbox/{batch_index}")
        with changed_settings(spark, shuffle_settings):
            job = start_job(*streams)
        await_job(job)


def _stage_micro_batches(table: DataFrame, nb_batches: int) -> str:
    """Create a scratch directory with the table's batches in ``waiting`` and an empty inbox."""
    staging_dir = create_scratch_dir(table.sparkSession, "replay")
    batched_df = table.withColumn(
        "increment", F.monotonically_increasing_id() % nb_batches
    )
    batched_df.write.parquet(f"{staging_dir}/waiting", partitionBy="increment")
    make_folder(table.sparkSession, f"{staging_dir}/inbox")
    return staging_dir


def _estimate_state_partitions(spark: SparkSession, input_dirs: Sequence[str]) -> int:
    """Choose the state partition count from the input size, as Spark never coalesces them."""
    total_bytes = sum(folder_bytes(spark, input_dir) for input_dir in input_dirs)
    return min(
        get_shuffle_partitions(spark), 1 + total_bytes // MIN_BYTES_PER_PARTITION
    )
