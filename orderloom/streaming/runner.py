"""Write a stream to a store, applying each micro-batch exactly once.

None of these jobs sets a watermark, because a change may arrive weeks late and must still be processed.
State therefore grows with the number of keys and is kept on disk, in RocksDB or in the store's own tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import is_local_mode
from orderloom.sources import files
from orderloom.sources.scratch import staged, temporary_folder
from orderloom.sources.store import Release, Store
from orderloom.sources.warehouse import refresh_views

ApplyBatch = Callable[[Release, DataFrame], object]

_LAST_BATCH = "last_batch"
_PROGRESS_FOLDER = "_stream"
_MIN_CLUSTER_PARTITIONS = 200
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Run with ``stateful=True``.

    ``dropDuplicates`` sends every copy of a row to one task, whereas an aggregation combines them before
    the shuffle. In a stream, ``current_timestamp`` is the batch timestamp and is stable across replays,
    so a row is new when its first-seen and last-seen timestamps are equal.
    """
    return (
        stream_df.withColumn("_seen", current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def start(
    stream_df: DataFrame,
    target: str,
    apply_batch: ApplyBatch,
    stateful: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store in ``target``, resuming from its checkpoint.

    ``every`` is the trigger interval of a long-running query, such as ``"5 minutes"``. If it is omitted, the
    query processes the available data and stops. Set ``stateful`` for aggregations, which run in update mode.

    The batch ID is committed atomically with the batch's writes, so a batch that is replayed after a
    failure is detected and skipped.
    """
    spark = stream_df.sparkSession
    store = Store(spark, target)
    if _LAST_BATCH in store.notes and not files.list_matching_names(
        spark, store.root, _PROGRESS_FOLDER
    ):
        raise RuntimeError(
            f"{target} has lost its {_PROGRESS_FOLDER} folder, so the stream cannot resume there"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(_LAST_BATCH, -1):
            with store.release() as release:
                apply_batch(release, batch_df)
                release.notes[_LAST_BATCH] = batch_id
        refresh_views(store)

    def stage_and_commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State advances only if the batch is fully materialized, even on replay. Reading it back from
        # Parquet also restores adaptive query execution, which is disabled for stateful plans.
        with temporary_folder(spark, "batch") as folder:
            commit_batch(staged(batch_df, folder, spark), batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(
            stage_and_commit_batch if stateful else commit_batch
        )
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", files.join(store.root, _PROGRESS_FOLDER))
    )
    with _apply_state_defaults(spark):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so that a query copies them at startup."""
    # The state partition count is fixed on the first run, when a cluster may not have all its executors yet.
    min_partitions = 1 if is_local_mode(spark) else _MIN_CLUSTER_PARTITIONS
    defaults = _STATE_DEFAULTS | {
        "spark.sql.shuffle.partitions": max(
            spark.sparkContext.defaultParallelism, min_partitions
        )
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
