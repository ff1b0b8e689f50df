"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of each expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One daily run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults applied unless the session already sets them. Only the first affects results.
OVERRIDABLE_DEFAULTS = {
    # Duplicate keys are valid JSON, so keep the last value instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Searching and parsing text costs far more per byte than opening a file does. A lower value
    # spreads small inputs over more tasks, and packs more small archive files into one.
    "spark.sql.files.openCostInBytes": "256k",
    # The JVM lower-cases accented text by the same Unicode rules as ICU, four times as fast.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the settings that the jobs expect; the cluster supplies the rest."""
    builder = SparkSession.builder.appName("vivier").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return prepare_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply any ``OVERRIDABLE_DEFAULTS`` that an existing session has not set."""
    for key, value in get_unset_settings(spark, OVERRIDABLE_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same settings but isolated temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` whose keys are not set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the ``PYTHONPATH`` of a local session's Python workers.

    On a cluster, the package has to be installed on the executors or sent with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and import_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
