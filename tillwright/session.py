"""Spark session setup, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark averages block sizes, which would hide a skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates several hundred classes; the default cache size of 100 forces recompiles.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

PARQUET_CODEC = "zstd"

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("tillwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in one JVM, so that local paths and embedded databases work."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tillwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write three output partitions concurrently, unless a limit is already configured.

    Otherwise Spark sorts each task's rows by partition and spills them all if they exceed memory.
    The setting is never reset, as that would break writes that other threads have planned with it.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
        # Spark falls back to sort-based writing as soon as this many files are open.
        spark.conf.set(_MAX_FILE_WRITERS_CONF, 4)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the data survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet.

    Later reads benefit from column pruning and row group skipping. Joins are planned on the actual
    table size, whereas a checkpoint inherits a size estimate whose error compounds in a loop.
    """
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> dict[T, R]:
    """Run one independent Spark action per item concurrently and return results keyed by item.

    If an action fails, the others run to completion before the error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
