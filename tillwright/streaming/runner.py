"""Write streams to the warehouse with exactly-once semantics, and replay tables as streams."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwright.operators.frames import union_by_name
from tillwright.session import run_concurrently, is_local_mode, scratch_folder
from tillwright.sources.files import Folder, temporary_folder
from tillwright.sources.warehouse import Transaction, Warehouse

REPLAY_BATCHES = 3
# Maximum micro-batch size when processing a backlog.
BATCH_BYTES = 16 << 30
# State grows with key cardinality, so keep it on disk in RocksDB with changelog checkpointing.
# Explicit session settings take precedence over these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_IS_STATE = "_is_state"
_START_LOCK = threading.Lock()
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read Parquet files arriving in a folder or its subfolders as a stream."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(f"{path}/*")


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], None],
    *,
    stateful: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch in one warehouse transaction.

    The commit records the batch ID, so a committed batch that is retried after a crash is skipped.
    Offsets and state are checkpointed in the warehouse, so reusing a `name` resumes the query.
    A `stateful` stream emits the aggregate rows updated by each batch. Without a trigger
    `interval` such as "1 minute", the query processes all available data and then stops.
    """
    marker_key = f"stream.{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.snapshot().marks.get(marker_key, -1):
            with warehouse.transaction() as tx:
                apply_batch(tx, batch)
                for table in tx.tables:
                    tx.combine_small_parts(table)
                tx.marks[marker_key] = batch_id

    def materialize_and_commit(batch: DataFrame, batch_id: int) -> None:
        # State advances when a batch is evaluated, which must happen exactly once, even if it
        # is skipped. Reading it back outside the stream's session restores adaptive execution.
        with temporary_folder(warehouse.spark) as folder:
            batch.write.parquet(f"{folder}/batch")
            commit_batch(
                warehouse.spark.read.schema(batch.schema).parquet(f"{folder}/batch"),
                batch_id,
            )

    writer = (
        stream.writeStream.foreachBatch(
            materialize_and_commit if stateful else commit_batch
        )
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", warehouse.folder.path(f"streams/{name}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _START_LOCK, _stream_defaults(stream.sparkSession):
        return writer.start()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a stream copies at startup."""
    defaults = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Streams never coalesce, so an untuned local session gets one state partition per core.
        defaults[_SHUFFLE_PARTITIONS_CONF] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def union_with_state(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Union the input `rows` with updates from `state`, a streaming aggregation of those rows.

    Each batch can then be compared with all earlier rows at a cost proportional to the batch, not
    the history. Unlike per-key state functions, this pre-aggregates hot keys before the shuffle.
    """
    return union_by_name([rows, state.withColumn(_IS_STATE, F.lit(True))])


def split_state(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a `union_with_state` batch into input rows and updated state rows."""
    return batch.filter(F.isnull(_IS_STATE)), batch.filter(_IS_STATE)


def batch_by_hash(column: str) -> Column:
    """Assign replay batch IDs by hashing `column`, so that rows arrive out of order."""
    return F.pmod(F.xxhash64(column), F.lit(REPLAY_BATCHES))


def batch_by_range(rows: DataFrame, column: str) -> Column:
    """Assign replay batch IDs by quantile of a numeric column, so that batches follow its order."""
    probabilities = [i / REPLAY_BATCHES for i in range(1, REPLAY_BATCHES)]
    boundaries = rows.approxQuantile(column, probabilities, 0.01)
    return sum(
        ((F.col(column) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def replay(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    feeds: Mapping[str, tuple[DataFrame, Column]],
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Backfill a streaming job from static tables, each paired with a batch ID expression.

    `start` takes one stream per feed as a keyword argument. The query restarts for each batch and
    resumes from its checkpoint, as a scheduled run would. A batch larger than `batch_bytes` is
    split into micro-batches with no ordering guarantee.
    """
    folder = Folder(spark, scratch_folder(spark, "replay"))

    def stage_feed(name: str) -> None:
        rows, batch_expr = feeds[name]
        rows.withColumn("batch", batch_expr).write.parquet(
            folder.path(name), partitionBy="batch"
        )

    run_concurrently(spark, stage_feed, feeds)
    streams = {
        name: read_inbox(spark, folder.path(f"inbox/{name}"), rows.schema, batch_bytes)
        for name, (rows, _) in feeds.items()
    }
    for batch_id in range(REPLAY_BATCHES):
        for name in feeds:
            if folder.exists(f"{name}/batch={batch_id}"):
                folder.move(f"{name}/batch={batch_id}", f"inbox/{name}/{batch_id}")
        start(**streams).awaitTermination()
