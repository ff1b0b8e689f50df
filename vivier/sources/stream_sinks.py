"""Streaming sinks that can be stopped and resumed without data loss or duplicates.

By default a query processes all available data and then stops, which suits scheduled jobs. With an
``interval`` such as ``"1 minute"`` it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vivier.session import changed_settings, get_unset_settings
from vivier.sources.appended import AppendOnlyTable

# No job drops late rows, so state never expires. Keep it on disk and checkpoint only the changes.
# Tracking its row count for progress metrics would cost a read before each write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_single_join_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use one state store per join task instead of four, for streams started in this context.

    Only RocksDB supports this, so a session configured with another provider is left unchanged.
    """
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    uses_rocksdb = spark.conf.get(provider_key, None) in (
        None,
        STATE_SETTINGS[provider_key],
    )
    settings = (
        {"spark.sql.streaming.join.stateFormatVersion": "3"} if uses_rocksdb else {}
    )
    return changed_settings(spark, get_unset_settings(spark, settings))


def use_state_snapshots(
    spark: SparkSession, interval: str | None
) -> AbstractContextManager[None]:
    """Checkpoint state as RocksDB snapshots, not a changelog, for streams started in this context.

    With a changelog, each restart would replay the rows of earlier runs. A stream with an
    ``interval`` restarts rarely and commits often, so it keeps changelog checkpointing.
    """
    changelog_key = (
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    )
    return changed_settings(
        spark, get_unset_settings(spark, {} if interval else {changelog_key: "false"})
    )


def _start_query(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = stream_df.sparkSession
    with changed_settings(spark, get_unset_settings(spark, STATE_SETTINGS)):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_append_sink(
    stream_df: DataFrame,
    table: AppendOnlyTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each row exactly once. This query must be the table's only writer."""
    writer = stream_df.select(*table.schema.names).writeStream.format(table.file_format)
    writer = writer.options(path=table.path, **table.write_options).partitionBy(
        *table.partitions
    )
    return _start_query(stream_df, writer, checkpoint_dir, interval)


def start_foreach_batch_sink(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as failed batches rerun."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda df, _: process_batch(df)
    )
    return _start_query(stream_df, writer, checkpoint_dir, interval)
