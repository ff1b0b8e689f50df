"""Intermediate tables, stored in the cluster's checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from vivier.filesystem import folder_for_block, create_temp_folder
from vivier.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vivier-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the checkpoint directory that lasts until Spark exits."""
    return create_temp_folder(spark, _get_checkpoint_dir(spark), purpose)


def temporary_scratch_dir(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Like :func:`create_scratch_dir`, but delete the directory when the context exits."""
    return folder_for_block(spark, _get_checkpoint_dir(spark), purpose)


def stage(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch table and return that table.

    This permanently truncates the lineage, lets several consumers reuse one computation, and gives
    the optimizer the actual size, so that it broadcasts the table only if it really is small.
    """
    return _materialize_as_parquet(
        rows, create_scratch_dir(rows.sparkSession, purpose), compression
    )


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the table on exit so long-running jobs do not leak storage."""
    with temporary_scratch_dir(rows.sparkSession, purpose) as scratch_dir:
        yield _materialize_as_parquet(rows, scratch_dir)


def _materialize_as_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, mode="append", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
